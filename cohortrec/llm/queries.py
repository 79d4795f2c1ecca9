"""Each operator applied to the corpus tables under one folder, as functions of a session and that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm import bpe, decontamination, mixing, resampling, simhash, token_files, toxicity, whitening
from cohortrec.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id files and list each document's place, length and checksum as read back."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, root, "documents"), path)
    return token_files.token_index(spark, path)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages of ten words and the benchmark items they come from."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(key: Column) -> Column:
    """Whether a row's label is kept back to measure models: one key in five, by its crc32."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels that are not held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 1, 2, 3 in turn takes."""
    mixed = mixing.mix(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    file = token_files.default_tokenizer()
    encoded = _table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), file).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), file))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the quarter drawn by it."""
    drawn = resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the leading principal components, scaled to unit variance, one row per component."""
    found = whitening.whiten(_table(spark, root, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return (found.select("vec_id", "n", "deviation", "identity_error", parts)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained",
                    "identity_error"))
