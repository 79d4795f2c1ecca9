"""Draw the documents that look most like a target corpus, by importance over hashed words and word pairs.

Every run of one or two words falls into a bucket by its CRC-32.  A bucket's gain is
the log ratio of its share in the target texts to its share in the documents; a
document's weight is the mean gain of its runs.  Random noise on the weights
(Gumbel's, drawn from the document's key) turns taking the highest scores into
sampling without replacement in proportion to the weights.

The words of a block of texts make up an Aho-Corasick dictionary, each bounded by a
delimiter on either side and carrying its CRC and length.  One scan of a text emits
these payloads in order; the CRC of two adjacent words follows from their payloads,
so no pair is ever spelled out or hashed as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrec.llm.order import global_rank
from cohortrec.session import cut_lineage

BUCKETS = 10_000
#: Noise and gains are kept as whole thousandths.
SCALE = 1000
#: Bytes of texts that share one dictionary.
BLOCK = 1 << 24
#: Letters lower-cased, digits and bytes beyond ASCII as they are, everything else a delimiter.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x100)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))


def _zero_bytes(doublings: int) -> np.ndarray:
    """What appending 1, 2, 4, ... zero bytes makes of a CRC: for each, 256 values for each of its four bytes."""

    def apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]

    crc = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = [crc]
    for _ in range(doublings - 1):
        tables.append(apply(tables[-1], tables[-1]))
    return np.array(tables)


ZERO_BYTES = _zero_bytes(31)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row from each one's CRC and the second one's length in bytes."""
    first = first.copy()
    for doubling in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> doubling & 1)
        crc, table = first[some], ZERO_BYTES[doubling]
        first[some] = table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]
    return first ^ second


def _scan(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the buckets of all runs: of single words text by text, then of pairs, with the pairs' texts."""
    from ahocorasick import STORE_INTS, Automaton

    # One character for each byte, as the automaton reads characters.
    bounded = [b" %b " % (text or "").encode().translate(WORD_BYTES) for text in texts]
    words = list(set(b"".join(bounded).split()))
    if not words:
        return np.zeros(len(texts), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    dictionary = Automaton(STORE_INTS)
    for number, word in enumerate(words):
        dictionary.add_word(f" {word.decode('latin-1')} ", number)
    dictionary.make_automaton()
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    opening = np.fromiter((zlib.crc32(b" ", c) for c in crc.tolist()), np.uint32, len(words))  # the word and a space
    length = np.fromiter(map(len, words), np.int64, len(words))

    found = [np.fromiter(map(itemgetter(1), dictionary.iter(text.decode("latin-1"))), np.int64) for text in bounded]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    found = np.concatenate(found)
    text = np.repeat(np.arange(len(texts)), counts)
    inner = np.flatnonzero(text[1:] == text[:-1])
    left, right = found[inner], found[inner + 1]
    pairs = joined_crc(opening[left], crc[right], length[right])
    return counts, np.concatenate((crc[found], pairs)).astype(np.int64) % buckets, np.concatenate((text, text[inner]))


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of about ``BLOCK`` characters together; a longer text is a block of its own."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, n)``: how many runs of one or two words of all texts fall into each bucket that has any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            rows = batch["text"].tolist()
            for block in _blocks(rows):
                totals += np.bincount(_scan(rows[block], buckets)[1], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": held, "n": totals[held]})

    return (texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
                 buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain, floored to thousandths; both shares are smoothed by one run in every bucket."""
    raw = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
    both = (raw.join(bucket_counts(docs, text, buckets).withColumnRenamed("n", "s"), "bucket", "left")
            .join(bucket_counts(target, target_text, buckets).withColumnRenamed("n", "t"), "bucket", "left").na.fill(0))
    counts = both.select("bucket", "s", "t").toPandas().sort_values("bucket")
    s, t = counts["s"].to_numpy(float), counts["t"].to_numpy(float)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``struct<n_words, n_features, weight>`` of each text; the weight is the floored mean gain of its runs, or 0."""
    buckets = len(gains)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weighed(rows: pd.Series) -> pd.DataFrame:
        parts, rows = [np.empty((3, 0), np.int64)], rows.tolist()
        for block in _blocks(rows):
            words, found, of = _scan(rows[block], buckets)
            features = np.bincount(of, minlength=len(words))
            total = np.zeros(len(words), np.int64)
            np.add.at(total, of, gains[found])
            parts.append(np.array([words, features, total // np.maximum(features, 1)]))
        return pd.DataFrame(np.concatenate(parts, 1).T, columns=["n_words", "n_features", "weight"])

    return weighed(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in floored thousandths, the same for every run with the same ``seed``; a NULL key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             key: str = "doc_id", text: str = "text", target_text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with ``least_words`` or more, the ``percent`` (rounded down)
    with the highest scores are drawn and ranked from 1, ties by key; all others
    have no rank.  NULL and empty texts have no runs and weigh 0.  Rows that share
    a key are documents of their own.  Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(docs, target, text, target_text, buckets)
    weighed = docs.select(F.col(key).alias("key"), weigh(F.col(text), gains).alias("found")).select("key", "found.*")
    # Written, as ranking reads it twice: to choose the ranges and to sort them.
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed)), "scored")
    able = F.col("n_words") >= least_words
    ranked = global_rank(scored, [F.when(able, F.col("score")).desc_nulls_last(), F.col("key").asc()])
    drawn = ranked.where(able).count() * percent // 100
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score",
                         F.when(able & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
