"""Bring published lists up to date by working out again only those whose inputs changed.

Beside the lists of a day lies one small row per anchored member with what their
list depends on: anchor item, grade label, and digests of the anchor's vector, of
the items offered to that label in the segment, and of the member's exclusions.
A refresh compares these rows with today's.  Lists with equal inputs are carried
over as published; only the others are paired and ranked.  Lists depend on the
settings too: after changing those, publish a full run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, RecommendConfig
from cohortrec.operators.ranking import exclusion_pairs
from cohortrec.operators.similarity import item_vectors
from cohortrec.plans.recommend import Prepared, prepare, recommend
from cohortrec.plans.serving import published_list_changes_sql
from cohortrec.session import cut_lineage
from cohortrec.sinks.files import read_recommendations, write_recommendations
from cohortrec.sources.schemas import RECOMMENDATION_COLUMNS
from cohortrec.sources.tables import Tables

MEMBER = ["segment_id", "user_id"]
INPUTS = ["anchor_item_id", "grade_label", "anchor_vector", "offered", "excluded"]


def _digest(*cols: str) -> F.Column:
    """A sum of row hashes: the same for every order of the rows, repeats counted."""
    return F.sum(F.xxhash64(*cols).cast("decimal(20,0)"))


def list_inputs(p: Prepared, vectors: DataFrame, exclusions: DataFrame) -> DataFrame:
    """One row per anchored member: the member and ``INPUTS``."""
    offered = (p.eligible.join(vectors.select("segment_id", "item_id", "v"), "item_id")
               .groupBy("segment_id", "grade_label").agg(_digest("item_id", "group_id", "v").alias("offered")))
    own = vectors.select("segment_id", F.col("item_id").alias("anchor_item_id"), F.xxhash64("v").alias("anchor_vector"))
    excluded = exclusion_pairs(exclusions).distinct().groupBy("user_id").agg(_digest("group_id").alias("excluded"))
    return (p.anchored.join(own, ["segment_id", "anchor_item_id"], "left").join(offered, ["segment_id", "grade_label"], "left")
            .join(excluded, "user_id", "left").select(*MEMBER, *INPUTS))


def store_inputs(p: Prepared, vectors: DataFrame, exclusions: DataFrame, root: str, run_date: dt.date) -> None:
    """Keep what the lists published for ``run_date`` were made from."""
    list_inputs(p, vectors, exclusions).write.mode("overwrite").parquet(_inputs_path(root, run_date))


def _inputs_path(root: str, run_date: dt.date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date.isoformat()}"


def same_inputs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Members whose inputs are equal in both; a member with several labels has a row for each and needs all equal."""
    def per_member(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*MEMBER).agg(F.sort_array(F.collect_list(F.struct(*INPUTS))).alias(name))
    return (per_member(old, "old").join(per_member(new, "new"), MEMBER)
            .where(F.col("old") == F.col("new")).select(*MEMBER))


def _list_of_member(lists: DataFrame, name: str) -> DataFrame:
    """Each member's list as one array, of at most ``k`` rows; similarities play no part."""
    row = F.struct("rank", "anchor_item_id", "item_id", "grade_label")
    return lists.groupBy(*MEMBER).agg(F.sort_array(F.collect_list(row)).alias(name))


def refresh_lists(spark: SparkSession, t: Tables, out_root: str, inputs_root: str, published: dt.date, run_date: dt.date,
                  config: RecommendConfig = DEFAULT) -> DataFrame:
    """Publish for ``run_date`` the lists of ``published``, refreshed with ``t``; returns them with column ``changed``.

    ``changed`` marks lists that differ from the member's old one in length, anchor,
    items or label.  Members who no longer get a list have no rows.
    """
    p, vectors = prepare(t, config), item_vectors(t.prior_item_factors, config.rank)
    p = replace(p, anchored=cut_lineage(p.anchored, "anchored"))
    inputs = cut_lineage(list_inputs(p, vectors, t.exclusions), "list-inputs")
    same = cut_lineage(same_inputs(spark.read.parquet(_inputs_path(inputs_root, published)), inputs), "same-inputs")
    old = read_recommendations(spark, out_root, published).select(*RECOMMENDATION_COLUMNS)

    stale = replace(p, anchored=p.anchored.join(same, MEMBER, "left_anti"))
    again = cut_lineage(recommend(stale, vectors, t.exclusions, config).select(*RECOMMENDATION_COLUMNS), "refreshed-lists")
    before = old.join(again.select(*MEMBER).distinct(), MEMBER, "left_semi")
    differs = (_list_of_member(again, "new").join(_list_of_member(before, "old"), MEMBER, "left")
               .select(*MEMBER, (~F.col("new").eqNullSafe(F.col("old"))).alias("changed")))
    kept = old.join(same, MEMBER, "left_semi").withColumn("changed", F.lit(False))
    lists = cut_lineage(kept.unionByName(again.join(differs, MEMBER)), "lists")

    # One row per segment: segments whose last list went must end up empty.
    segments = [r[0] for r in old.select("segment_id").distinct().collect()]
    write_recommendations(lists, out_root, run_date, config.min_files_per_segment, config.rows_per_file, segments,
                          stored=True)
    inputs.write.mode("overwrite").parquet(_inputs_path(inputs_root, run_date))
    return lists.select(*MEMBER, "rank", "anchor_item_id", "item_id", "similarity", "grade_label", "changed")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): both days' lists in full.

def refresh_changed_lists_sql(since: dt.datetime) -> str:
    from cohortrec.plans.recommend import RECOMMEND_WITH_PUBLISHED_FACTORS_SQL as lists
    return f"""
WITH changes AS ({published_list_changes_sql(since)}), lists AS ({lists})
SELECT segment_id, user_id, rank, anchor_item_id, item_id, similarity, grade_label,
       EXISTS (SELECT 1 FROM changes c WHERE c.segment_id = l.segment_id AND c.user_id = l.user_id) AS changed
FROM lists l"""
