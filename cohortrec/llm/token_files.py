"""Training files of token ids: rANS-coded segments in document order, stored as Parquet rows.

A file's rows are segments of about ``SEGMENT_TOKENS`` tokens.  Each holds the
documents' keys and lengths, one frequency table and the blocks coded with it
(see :mod:`cohortrec.llm.rans`), so readers decode segments in parallel and a
lost task repeats only its own part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cohortrec.llm import rans
from cohortrec.llm.tokens import shared_encoder

SEGMENT_TOKENS = 1 << 21
CODED = "n_tokens bigint, symbols binary, frequencies binary, states binary, words binary, " \
        "block_words array<bigint>, block_crc32 array<bigint>"


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write the ids in ascending key order.

    A NULL or empty text is just the end id; repeated keys are kept, in text
    order.  Only the two named columns are read.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    key_type = docs.schema[key].dataType
    schema = T.StructType.fromDDL(f"part int, segment int, {CODED}, lengths array<bigint>").add("keys", T.ArrayType(key_type))
    arrow_schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, count = shared_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys, texts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            coded = rans.encode(np.frombuffer(b"".join(texts), "<u4"))._asdict()
            row = coded | {"part": part, "segment": count, "lengths": [len(t) // 4 for t in texts], "keys": keys}
            return pa.RecordBatch.from_pylist([row], arrow_schema)

        for batch in batches:
            for k, ids in zip(batch.column(0), encoder.each(batch.column(1))):
                texts.append(ids + end)
                keys.append(k.as_py())
                size += len(texts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    keys, texts, size, count = [], [], 0, count + 1
        if keys:
            yield segment()

    (docs.select(F.col(key), F.col(text)).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
     .mapInArrow(encode, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(part, segment, place, key, n_tokens, ids)`` per document, decoded and checked against the checksums.

    ``ids`` are little-endian unsigned 32-bit integers; ``place`` is how many
    ids precede the document in its segment.
    """
    stored = spark.read.parquet(path)
    key_type = stored.schema["keys"].dataType.elementType
    schema = T.StructType.fromDDL("part int, segment int, place bigint, n_tokens bigint, ids binary").add(key, key_type)
    arrow_schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = rans.decode(rans.Segment(**{f: row[f] for f in rans.Segment._fields})).tobytes()
                ends = np.cumsum(row["lengths"])
                places = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(ends), "segment": [row["segment"]] * len(ends), "place": places,
                    "n_tokens": row["lengths"], "ids": [ids[4 * a: 4 * b] for a, b in zip(places.tolist(), ends.tolist())],
                    key: row["keys"]}, arrow_schema)

    return stored.mapInArrow(decode, schema)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(part, segment, first)``: how many ids all earlier segments hold, from the segment headers alone."""
    sizes = spark.read.parquet(path).select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    return (sizes.withColumn("inside", inside).join(parts.select("part", before.alias("before")), "part")
            .select("part", "segment", (F.col("before") + F.col("inside")).alias("first")))


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and the crc32 of its ids, as read back."""
    found = read_token_files(spark, path, key).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (found.join(segment_starts(spark, path), ["part", "segment"])
            .select(key, (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))
