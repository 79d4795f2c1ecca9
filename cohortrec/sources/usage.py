"""Ingest of the raw usage feed.

The feed redelivers events (a repeated ``log_id`` repeats its whole row),
carries unreadable ids and delivers the score as free text.  Ingest keeps one
row per ``log_id`` among rows with both ids, types the score, and routes rows
missing an id to a quarantine side output with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.functions.scores import parse_score

INGESTED_COLUMNS = ["log_id", "user_id", "item_id", "period", "score", "logged_at"]


def has_ids() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def type_usage(usage: DataFrame) -> DataFrame:
    """Rows with both ids, score typed; redelivered copies still present."""
    return usage.where(has_ids()).select(
        "log_id", "user_id", "item_id", "period",
        parse_score("score").alias("score"), "logged_at",
    )


def ingest_usage(usage: DataFrame) -> DataFrame:
    """One row per distinct ``log_id`` with both ids and a typed score.

    Copies of a ``log_id`` are identical whole rows, so a whole-row
    ``distinct`` equals a dedup on ``log_id``; it plans as a hash aggregate
    with map-side combine (a dedup keeping ``first`` of text columns would
    need a sort-based aggregate), and the score is parsed after the dedup.
    """
    attributable = usage.where(has_ids()).select(*INGESTED_COLUMNS).distinct()
    return attributable.select("log_id", "user_id", "item_id", "period",
                               parse_score("score").alias("score"), "logged_at")


def quarantine_usage(usage: DataFrame) -> DataFrame:
    """Every stored row missing an id, repeats kept, with the first reason."""
    reason = F.when(F.col("user_id").isNull(), F.lit("missing_user_id")).otherwise(F.lit("missing_item_id"))
    return usage.where(~has_ids()).select(
        "log_id", "user_id", "item_id", "period", "score", "logged_at", reason.alias("reason"),
    )


@dataclass(frozen=True)
class IngestReport:
    rows_read: int
    rows_kept: int
    rows_quarantined: int


def ingest_snapshot(usage: DataFrame, quarantine_path: str | None = None) -> tuple[DataFrame, IngestReport]:
    """Ingest with side effects: write the quarantine, count rows read/kept/quarantined.

    The three counts come from one aggregate pass over the feed (kept rows are
    the distinct ``log_id`` among attributable rows), so the report costs a
    single scan plus the dedup shuffle.
    """
    if quarantine_path is not None:
        quarantine_usage(usage).write.mode("overwrite").parquet(quarantine_path)
    counts = usage.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct(F.when(has_ids(), F.col("log_id"))).alias("rows_kept"),
        F.sum(F.when(has_ids(), 0).otherwise(1)).alias("rows_quarantined"),
    ).first()
    report = IngestReport(int(counts["rows_read"]), int(counts["rows_kept"]), int(counts["rows_quarantined"] or 0))
    return ingest_usage(usage), report


# Reference SQL (DuckDB) for the ingest, over a view named usage_log.
INGEST_SQL = r"""
SELECT log_id, any_value(user_id) AS user_id, any_value(item_id) AS item_id,
       any_value(period) AS period,
       any_value(CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'),
                                             '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                      THEN CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS score,
       any_value(logged_at) AS logged_at
FROM usage_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY log_id
"""

QUARANTINE_SQL = r"""
SELECT log_id, user_id, item_id, period, score, logged_at,
       CASE WHEN user_id IS NULL THEN 'missing_user_id' ELSE 'missing_item_id' END AS reason
FROM usage_log
WHERE user_id IS NULL OR item_id IS NULL
"""
