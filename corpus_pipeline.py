"""Prepare a training corpus: from raw documents to token-id files.

Each stage takes the documents its predecessor kept and returns what it keeps;
the last one writes the token files and returns their index.  NULL texts count as
empty, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm import decontamination, mixing, simhash, token_files, toxicity
from cohortrec.llm.queries import held_out
from cohortrec.session import remove_tables, scratch_path, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the labels that are not held out, is below a half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, labels.where(~held_out(F.col("doc_id"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by at most two differing bits."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words that the benchmark holds too; rows with one id stay or go together."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: repeated rows are wanted here."""
    return mixing.take_mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place, length and checksum of every document in the token-id files, which stay in the shared folder."""
    path = scratch_path(spark, "token-ids", keep=True)
    token_files.write_token_files(docs, path)
    return token_files.token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is written before the next stage reads it.

    Only the token files and their index are left when it returns.
    """
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        written.append(scratch_path(spark, name.replace(" ", "-"), keep=True))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(written[-1])
        docs = spark.read.parquet(written[-1])
        remove_tables(spark, written[:-1])
        written = written[-1:]
    return docs
