"""Eligibility, candidate expansion, exclusions and per-user top-k.

These are the plain compositions: every candidate row of every member is
formed, then filtered and ranked.  ``cohortrec.plans.recommend`` computes the
same final lists without expanding each member's full candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_COLUMNS = ["segment_id", "user_id", "anchor_item_id", "item_id", "similarity", "grade_label",
                     "group_id", "candidate_rank"]
RESULT_COLUMNS = ["segment_id", "user_id", "anchor_item_id", "item_id", "similarity", "grade_label", "rank"]

def rank_order() -> list[F.Column]:
    """Similarity descending, then item and group ascending."""
    return [F.desc("similarity"), F.asc("item_id"), F.asc("group_id")]


def eligible_items(item_groups: DataFrame, group_catalog: DataFrame, grade_rules: DataFrame) -> DataFrame:
    """(item_id, group_id, grade_label) for every matching link x catalog x rule row.

    Codes match by exact text; repeated input rows repeat in the output.
    """
    return (item_groups.select("item_id", "group_id")
            .join(group_catalog.select("group_id", "grade_code"), "group_id")
            .join(grade_rules.select("grade_code", "grade_label"), "grade_code")
            .select("item_id", "group_id", "grade_label"))


def member_anchors(anchors: DataFrame, labels: DataFrame) -> DataFrame:
    """(segment_id, user_id, anchor_item_id, grade_label) of anchored members."""
    return anchors.select("segment_id", "user_id", F.col("item_id").alias("anchor_item_id")).join(
        labels.select("segment_id", "user_id", "grade_label"), ["segment_id", "user_id"])


def anchor_candidates(anchored: DataFrame, anchor_sims: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every similar, grade-eligible item of each member's anchor, ranked.

    ``anchored``: (segment_id, user_id, anchor_item_id, grade_label);
    ``anchor_sims``: (segment_id, anchor_item_id, item_id, similarity).
    """
    rows = (anchored.join(anchor_sims, ["segment_id", "anchor_item_id"])
            .join(eligible, ["item_id", "grade_label"]))
    w = Window.partitionBy("segment_id", "user_id").orderBy(*rank_order())
    return rows.withColumn("candidate_rank", F.row_number().over(w)).select(*CANDIDATE_COLUMNS)


def exclusion_pairs(exclusions: DataFrame) -> DataFrame:
    """(user_id, group_id) pairs to withhold; a NULL group withholds nothing."""
    return exclusions.where(F.col("group_id").isNotNull()).select("user_id", "group_id")


def apply_exclusions(candidates: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Candidate rows whose (user_id, group_id) is not excluded, unchanged."""
    return candidates.join(exclusion_pairs(exclusions), ["user_id", "group_id"], "left_anti").select(
        *candidates.columns)


def top_k(candidates: DataFrame, k: int = 150, distinct_items: bool = False) -> DataFrame:
    """Number each (segment, user) list without gaps and keep ranks up to ``k``.

    With ``distinct_items`` each item keeps one row first; its rows agree on
    every output column, so which one survives does not matter.
    """
    rows = candidates
    order = rank_order()
    if distinct_items:
        rows = rows.dropDuplicates(["segment_id", "user_id", "item_id"])
        order = [F.desc("similarity"), F.asc("item_id")]
    w = Window.partitionBy("segment_id", "user_id").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*RESULT_COLUMNS)
