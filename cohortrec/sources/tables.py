"""Read the daily input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.sources.schemas import REQUIRED, TABLES


class MissingColumnsError(ValueError):
    """A source lacks columns that its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table under ``root`` with its declared schema.

    The stored schema is checked first (footer metadata only): a missing
    required column raises instead of silently reading as NULL.  Columns are
    then cast to the declared types, which Parquet resolves at the scan so
    projection and filter pushdown still apply.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    stored = spark.read.parquet(path)
    present = set(stored.columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} at {path} lacks required columns {missing}")
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return stored.select(*cols)


@dataclass(frozen=True)
class Tables:
    """The recommender's inputs for one day, as lazily read DataFrames."""

    usage_log: DataFrame
    item_groups: DataFrame
    group_catalog: DataFrame
    grade_rules: DataFrame
    user_grades: DataFrame
    user_segments: DataFrame
    exclusions: DataFrame
    prior_item_factors: DataFrame | None = None
    prior_user_factors: DataFrame | None = None


def read_tables(spark: SparkSession, root: str, with_factors: bool = True) -> Tables:
    """Open every input table under ``root`` (nothing is scanned yet)."""
    names = [n for n in TABLES if with_factors or not n.startswith("prior_")]
    return Tables(**{n: read_table(spark, root, n) for n in names})
