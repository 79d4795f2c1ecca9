"""Anchor choice: the item each segment member used most recently.

The anchor is an arg-max per (segment, user), written as ``max`` of an
ordering struct.  A hash aggregation first keeps the lowest item per period, so
that the struct maximum, which Spark sorts for, sees few rows per member.  Unlike a ``row_number`` window this aggregates partially
on the map side, so a very active user never lands whole in one sort
buffer.  Struct comparison puts NULL fields lowest, which is exactly "NULL
period sorts last"; the item id enters bit-inverted so that the maximum
picks the lowest id without any risk of overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.functions.scores import qualified
from cohortrec.operators.segments import INTERACTIONS_STEPS
from cohortrec.sql import with_steps

LATEST = "latest"
QUALIFIED_FIRST = "qualified_first"


def recent_anchor(interactions: DataFrame, threshold: float = 70.0, policy: str = LATEST,
                  by: tuple[str, ...] = ("segment_id", "user_id")) -> DataFrame:
    """One anchor row per (segment_id, user_id), or whatever ``by`` names, having usage.

    ``latest``: latest period (text order, NULL lowest), qualified rows first
    within it, then the lowest item id.  ``qualified_first``: any qualified
    row beats every unqualified one, then as ``latest``.
    """
    rows = interactions.select(*by, "item_id", F.col("period").alias("p"),
                               qualified("score", threshold).alias("q"))
    if not interactions.isStreaming:  # a stream allows one aggregation only
        rows = rows.groupBy(*by, "p", "q").agg(F.min("item_id").alias("item_id"))
    p, q = F.col("p"), F.col("q")
    inv_item = F.bitwise_not("item_id").alias("i")
    if policy == LATEST:
        key = F.struct(p, q, inv_item)
    elif policy == QUALIFIED_FIRST:
        key = F.struct(q, p, inv_item)
    else:
        raise ValueError(f"unknown anchor policy {policy!r}")
    best = rows.groupBy(*by).agg(F.max(key).alias("best"))
    return best.select(
        *by,
        F.bitwise_not(F.col("best.i")).alias("item_id"),
        F.col("best.p").alias("period"),
        F.col("best.q").alias("qualified"))


def anchors_of_members(usage: DataFrame, members: DataFrame, threshold: float = 70.0, policy: str = LATEST) -> DataFrame:
    """:func:`recent_anchor` of the users in ``members`` (segment_id, user_id) from typed ``usage``.

    A user's anchor is the same in every segment, so it is chosen first and only
    one row per user meets the members.
    """
    return members.join(recent_anchor(usage, threshold, policy, ("user_id",)), "user_id").select(
        "segment_id", "user_id", "item_id", "period", "qualified")


def anchor_policy_differences(latest: DataFrame, qualified_first: DataFrame) -> DataFrame:
    """Members whose anchor item depends on the policy, with both choices."""
    a = latest.select("segment_id", "user_id", F.col("item_id").alias("latest_item_id"),
                      F.col("period").alias("latest_period"))
    b = qualified_first.select("segment_id", "user_id", F.col("item_id").alias("qualified_first_item_id"),
                               F.col("period").alias("qualified_first_period"))
    return a.join(b, ["segment_id", "user_id"]).where(
        F.col("latest_item_id") != F.col("qualified_first_item_id")).select(
        "segment_id", "user_id", "latest_item_id", "latest_period",
        "qualified_first_item_id", "qualified_first_period")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _anchor_step(order: str) -> str:
    return f"""
SELECT segment_id, user_id, item_id, period, qualified FROM (
  SELECT segment_id, user_id, item_id, period, coalesce(score >= 70, false) AS qualified,
         row_number() OVER (PARTITION BY segment_id, user_id ORDER BY {order}) AS rn
  FROM interactions) t
WHERE rn = 1"""


LATEST_ORDER = "period DESC NULLS LAST, coalesce(score >= 70, false) DESC, item_id ASC"
QUALIFIED_FIRST_ORDER = "coalesce(score >= 70, false) DESC, period DESC NULLS LAST, item_id ASC"

ANCHOR_STEPS = {
    **INTERACTIONS_STEPS,
    "anchors": _anchor_step(LATEST_ORDER),
    "anchors_qf": _anchor_step(QUALIFIED_FIRST_ORDER),
}

RECENT_ANCHOR_SQL = with_steps(ANCHOR_STEPS, "SELECT * FROM anchors")
RECENT_ANCHOR_QUALIFIED_FIRST_SQL = with_steps(ANCHOR_STEPS, "SELECT * FROM anchors_qf")
ANCHOR_POLICY_DIFFERENCES_SQL = with_steps(ANCHOR_STEPS, """
SELECT a.segment_id, a.user_id, a.item_id AS latest_item_id, a.period AS latest_period,
       b.item_id AS qualified_first_item_id, b.period AS qualified_first_period
FROM anchors a JOIN anchors_qf b USING (segment_id, user_id)
WHERE a.item_id <> b.item_id""")
