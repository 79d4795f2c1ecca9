"""The recommendation job: anchors -> similar eligible items -> exclusions -> top k.

For each processed segment and each member with an anchor, the job pairs the
anchor with every other item of positive cosine, keeps the items eligible
for the member's grade label (one row per eligible group), drops rows whose
group the member excluded, and keeps the best ``k`` by similarity, item and
group.

Scale notes.  The expensive parts are bounded explicitly:

* Similarity is formed only from distinct anchors to items (tiled per
  segment), never for all item pairs.
* Candidate lists are ranked once per distinct (segment, anchor, label) key,
  not once per member.  A member needs only the first ``k + E`` positions
  of their key's list, where ``E`` bounds the candidate rows that their
  exclusions can remove.  The first ``k`` survivors always lie inside them, so
  the result is exact.  Only that much of a list leaves the task that scores it.
* A key's list travels to its members as one array and is spread into rows last,
  so that the rows of the result are never shuffled.
* Usage redeliveries need no dedup here: anchors (a maximum) and ratings
  (distinct pairs) are both insensitive to repeated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, RecommendConfig
from cohortrec.operators.anchors import LATEST, QUALIFIED_FIRST, _anchor_step, recent_anchor
from cohortrec.operators.ranking import (CANDIDATE_COLUMNS, RESULT_COLUMNS, eligible_items, exclusion_pairs,
                                        member_anchors)
from cohortrec.operators.segments import KEPT_TEXT_STEP, SIZES_STEP, member_labels, select_segments
from cohortrec.functions.vectors import dot
from cohortrec.operators.best_pairs import best_pairs
from cohortrec.operators.pairs import tiled_pairs
from cohortrec.operators.similarity import VECTORS_STEP, _dot_sql, item_vectors
from cohortrec.session import cut_lineage
from cohortrec.sources.tables import Tables
from cohortrec.sources.usage import INGEST_SQL, type_usage
from cohortrec.sql import with_steps

KEY = ["segment_id", "anchor_item_id", "grade_label"]


@dataclass(frozen=True)
class Prepared:
    """Per-run inputs shared by the job and its reports."""

    members: DataFrame       # (segment_id, user_id) of processed segments
    interactions: DataFrame  # typed usage of those members, tagged with the segment
    anchors: DataFrame       # (segment_id, user_id, item_id, period, qualified)
    labels: DataFrame        # (segment_id, user_id, grade_label)
    anchored: DataFrame      # (segment_id, user_id, anchor_item_id, grade_label)
    eligible: DataFrame      # (item_id, group_id, grade_label)


def prepare(t: Tables, config: RecommendConfig = DEFAULT, policy: str = LATEST,
            compare: str = "text") -> Prepared:
    members = select_segments(t.user_segments, config.segment_cutoff, compare)
    interactions = type_usage(t.usage_log).join(members, "user_id")
    anchors = recent_anchor(interactions, config.qualify_threshold, policy)
    labels = member_labels(members, t.user_grades, config)
    return Prepared(members, interactions, anchors, labels, member_anchors(anchors, labels),
                    eligible_items(t.item_groups, t.group_catalog, t.grade_rules))


def _sides(anchored: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct keys with their anchor's vector, and the items of each segment with theirs."""
    keys = anchored.select(*KEY).distinct().join(
        vectors.select("segment_id", F.col("item_id").alias("anchor_item_id"), F.col("v").alias("a"),
                       F.col("norm").alias("na")), ["segment_id", "anchor_item_id"])
    return keys, vectors.select("segment_id", "item_id", F.col("v").alias("b"), F.col("norm").alias("nb"))


def candidate_lists(anchored: DataFrame, vectors: DataFrame, eligible: DataFrame, depths: DataFrame,
                    config: RecommendConfig = DEFAULT) -> DataFrame:
    """(key, matches): the first ``depth`` items of each key's candidates with their groups, best first.

    A key's items leave the task that scores them as one array, already in order.
    """
    keys, items = _sides(anchored, vectors)
    offered = eligible.groupBy("item_id", "grade_label").agg(F.sort_array(F.collect_list("group_id")).alias("groups"))
    parts = best_pairs(keys.join(depths, KEY), offered.join(items, "item_id").select("segment_id", "grade_label", "item_id", "groups", "b", "nb"),
                       ["segment_id", "grade_label"], "anchor_item_id", "item_id", config.rank, matches="part")
    merged = F.sort_array(F.transform(F.flatten("parts"), lambda x: F.struct(
        x["score"].alias("score"), F.bitwise_not(x["item_id"]).alias("last"), x["groups"].alias("groups"))), asc=False)
    in_order = F.transform(merged, lambda x: F.struct(
        x["score"].alias("score"), F.bitwise_not(x["last"]).alias("item_id"), x["groups"].alias("groups")))
    # A segment with very many items is searched in parts, each with its own best.
    return parts.groupBy(*KEY).agg(F.collect_list("part").alias("parts")).select(
        *KEY, F.when(F.size("parts") == 1, F.element_at("parts", 1)).otherwise(in_order).alias("matches"))


def candidate_pool(anchored: DataFrame, vectors: DataFrame, eligible: DataFrame,
                   config: RecommendConfig = DEFAULT, approximate: bool = False,
                   depths: DataFrame | None = None) -> DataFrame:
    """Candidates per distinct (segment, anchor, label) key.

    Columns: key, item_id, group_id, similarity.  Tiles pair each key with
    the eligible (item, group) rows of its own label in its segment, so the
    tile output is already the candidate set: no shuffle of raw pairs to
    attach labels or groups afterwards.

    With ``depths`` (key, depth) a key's candidates beyond its first ``depth`` items may be missing.
    """
    if depths is not None and not approximate:
        best = candidate_lists(anchored, vectors, eligible, depths, config).select(*KEY, F.explode("matches").alias("row"))
        return best.select(*KEY, "row.item_id", F.explode("row.groups").alias("group_id"), F.col("row.score").alias("similarity"))
    keys, items = _sides(anchored, vectors)
    together = ["segment_id", "grade_label"]
    targets = eligible.join(items, "item_id")
    if approximate:
        keys, targets = _in_near_cells(keys, targets, vectors, config)
        together = [*together, "cell"]
    pairs = tiled_pairs(keys, targets, together, "anchor_item_id", "item_id", config.pair_block_rows)
    sim = dot("a", "b", config.rank) / F.col("na") / F.col("nb")
    return (pairs.where(F.col("anchor_item_id") != F.col("item_id"))
            .select(*KEY, "item_id", "group_id", sim.alias("similarity"))
            .where(F.col("similarity") > 0))


def _in_near_cells(keys: DataFrame, targets: DataFrame, vectors: DataFrame, config: RecommendConfig) -> tuple[DataFrame, DataFrame]:
    """``keys`` once per cell near their anchor and ``targets`` with their own cell, both as column ``cell``."""
    from cohortrec.operators.approx import cell_centres, nearest_cells
    centres = cut_lineage(cell_centres(vectors), "centres")
    anchors = keys.select("segment_id", F.col("anchor_item_id").alias("item_id"), F.col("a").alias("v")).distinct()
    near = nearest_cells(anchors, centres, config.probed_cells, config.rank, config.pair_block_rows).select(
        "segment_id", F.col("item_id").alias("anchor_item_id"), "cell")
    homes = nearest_cells(vectors, centres, 1, config.rank, config.pair_block_rows).select("segment_id", "item_id", "cell")
    return keys.join(near, ["segment_id", "anchor_item_id"]), targets.join(homes, ["segment_id", "item_id"])


def member_candidates(anchored: DataFrame, pool: DataFrame) -> DataFrame:
    """Every member's full candidate list, numbered by similarity, item and group.

    The pool is built once per (segment, anchor, label) key and only then
    fanned out to the members sharing the key.
    """
    rows = anchored.join(pool, KEY)
    w = Window.partitionBy("segment_id", "user_id").orderBy(
        F.desc("similarity"), F.asc("item_id"), F.asc("group_id"))
    return rows.withColumn("candidate_rank", F.row_number().over(w)).select(*CANDIDATE_COLUMNS)


def _positions(units: DataFrame, order: list, limit: int) -> DataFrame:
    """``pos`` 1..limit per key; a literal limit plans as a partial window-group limit."""
    w = Window.partitionBy(*KEY).orderBy(*order)
    return units.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= limit)


def _reach(anchored: DataFrame, exclusions: DataFrame, eligible: DataFrame) -> DataFrame:
    """``anchored`` with the groups that each member excluded and the most candidate rows these can remove."""
    rows_of = eligible.groupBy("grade_label", "group_id").agg(F.count(F.lit(1)).alias("n"))
    asked = (anchored.join(exclusion_pairs(exclusions).distinct(), "user_id").join(rows_of, ["grade_label", "group_id"])
             .groupBy("segment_id", "user_id").agg(F.sum("n").alias("n_removable"), F.collect_set("group_id").alias("excluded")))
    return anchored.join(asked, ["segment_id", "user_id"], "left").withColumn("n_removable", F.coalesce("n_removable", F.lit(0)))


def list_depths(anchored: DataFrame, exclusions: DataFrame, eligible: DataFrame, k: int = 150) -> DataFrame:
    """(key, depth): how far into each key's list its members can need to look for ``k`` rows."""
    return _reach(anchored, exclusions, eligible).groupBy(*KEY).agg((k + F.max("n_removable")).alias("depth"))


def _first(rows: F.Column | str, n: F.Column) -> F.Column:
    return F.slice(rows, F.lit(1), n.cast("int"))


def _ranked_pool(members: DataFrame, pool: DataFrame, lists: DataFrame, k: int, distinct_items: bool) -> DataFrame:
    """``lists`` with the first ``depth`` rows of each key's ``pool`` as the array ``list``."""
    furthest = k + (members.agg(F.max("n_removable")).first()[0] or 0)
    order = [F.desc("similarity"), F.asc("item_id")]
    if distinct_items:
        units, groups = pool.groupBy(*KEY, "item_id").agg(F.max("similarity").alias("similarity"),
                                                          F.collect_set("group_id").alias("groups")), "groups"
    else:
        units, order, groups = pool, [*order, F.asc("group_id")], "group_id"
    ranked = _positions(units, order, furthest).join(lists, KEY).where(F.col("pos") <= F.col("depth"))
    return ranked.groupBy(*KEY, "copies").agg(F.sort_array(F.collect_list(F.struct("pos", "item_id", "similarity", groups))).alias("list"))


def _listed_matches(matches: DataFrame, lists: DataFrame, distinct_items: bool) -> DataFrame:
    """The same from :func:`candidate_lists`, whose items are in order already."""
    if distinct_items:
        rows = F.transform("matches", lambda x: F.struct(
            x["item_id"].alias("item_id"), x["score"].alias("similarity"), x["groups"].alias("groups")))
    else:
        rows = F.flatten(F.transform(_first("matches", F.col("depth")), lambda x: F.transform(x["groups"], lambda g: F.struct(
            x["item_id"].alias("item_id"), x["score"].alias("similarity"), g.alias("group_id")))))
    return matches.join(lists, KEY).select(*KEY, "copies", _first(rows, F.col("depth")).alias("list"))


def bounded_top_k(anchored: DataFrame, pool: DataFrame, exclusions: DataFrame, eligible: DataFrame, k: int = 150,
                  distinct_items: bool = False, members_per_copy: int = 10_000) -> DataFrame:
    """Per member: the first ``k`` non-excluded rows of their key's pool, ranked 1..n.

    ``pool`` has candidates as rows (:func:`candidate_pool`) or as lists (:func:`candidate_lists`).

    A member's exclusions remove at most as many rows as ``eligible`` holds for
    the excluded groups and the member's label.  That bounds how far into the
    key's list the member can need to look, and the largest bound how far any
    list is ranked, without forming the pool first.  Of each list only what its
    own members can need is passed on, as one array.  The lists of keys shared by
    many members are copied, one copy per ``members_per_copy``, so that no
    anchor's members meet in one task.
    """
    members = _reach(anchored, exclusions, eligible)
    lists = members.groupBy(*KEY).agg(F.ceil(F.count(F.lit(1)) / members_per_copy).alias("copies"),
                                      (k + F.max("n_removable")).alias("depth"))
    ranked = (_listed_matches(pool, lists, distinct_items) if "matches" in pool.columns
              else _ranked_pool(members, pool, lists, k, distinct_items))
    copies = ranked.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))).drop("copies")
    copy = F.pmod(F.xxhash64("user_id"), F.col("copies")).alias("copy")
    listed = members.join(lists, KEY).select(*members.columns, copy).join(copies, [*KEY, "copy"])

    def offered(row: F.Column) -> F.Column:
        if distinct_items:  # an item goes only when all its groups are excluded
            return F.size(F.array_except(row["groups"], "excluded")) > 0
        return ~F.coalesce(F.array_contains("excluded", row["group_id"]), F.lit(False))

    kept = F.when(F.col("excluded").isNull(), _first("list", F.lit(k))).otherwise(
        _first(F.filter(_first("list", k + F.col("n_removable")), offered), F.lit(k)))
    return (listed.select("segment_id", "user_id", "anchor_item_id", "grade_label", F.posexplode(kept).alias("at", "row"))
            .select("*", "row.item_id", "row.similarity", (F.col("at") + 1).alias("rank")).select(*RESULT_COLUMNS))


def recommend(prepared: Prepared, vectors: DataFrame, exclusions: DataFrame,
              config: RecommendConfig = DEFAULT, distinct_items: bool = False, approximate: bool = False) -> DataFrame:
    """Final lists for ``prepared`` members from usable item ``vectors``.

    ``approximate`` searches similar items in the cells near each anchor instead
    of comparing it with every item; similarities stay exact, some items may be missed.

    The anchored members (one row each) are written to the shared folder, as
    several steps read them.  Nothing is cached, so a later call in the same
    session always answers from the tables as they are then.
    """
    anchored = cut_lineage(prepared.anchored, "anchored")
    if approximate:
        pool = candidate_pool(anchored, vectors, prepared.eligible, config, approximate)
    else:
        depths = list_depths(anchored, exclusions, prepared.eligible, config.k)
        pool = candidate_lists(anchored, vectors, prepared.eligible, depths, config)
    return bounded_top_k(anchored, pool, exclusions, prepared.eligible, config.k, distinct_items)


def recommend_with_published_factors(t: Tables, config: RecommendConfig = DEFAULT, policy: str = LATEST,
                                     distinct_items: bool = False, approximate: bool = False) -> DataFrame:
    """The daily job on the previously published item vectors."""
    prepared = prepare(t, config, policy)
    vectors = item_vectors(t.prior_item_factors, config.rank)
    return recommend(prepared, vectors, t.exclusions, config, distinct_items, approximate)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the plain composition, every candidate formed.

def _recommend_steps(anchor_order: str) -> dict[str, str]:
    return {
        "ingested": INGEST_SQL,
        "sizes": SIZES_STEP,
        "kept": KEPT_TEXT_STEP,
        "selected": "SELECT DISTINCT s.segment_id, s.user_id FROM user_segments s JOIN kept USING (segment_id)",
        "interactions": "SELECT s.segment_id, i.* FROM ingested i JOIN selected s USING (user_id)",
        "anchors": _anchor_step(anchor_order),
        "labels": """
            SELECT s.segment_id, s.user_id, CASE g.grade WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END AS grade_label
            FROM selected s LEFT JOIN (SELECT DISTINCT user_id, grade FROM user_grades) g USING (user_id)""",
        "vectors": VECTORS_STEP,
        "eligible": """
            SELECT l.item_id, l.group_id, r.grade_label
            FROM item_groups l JOIN group_catalog c ON l.group_id = c.group_id
            JOIN grade_rules r ON c.grade_code = r.grade_code""",
        "candidates": f"""
            SELECT * FROM (
              SELECT a.segment_id, a.user_id, a.item_id AS anchor_item_id, b.item_id,
                     ({_dot_sql('va.v', 'b.v')}) / va.nrm / b.nrm AS similarity, lb.grade_label, e.group_id
              FROM anchors a JOIN labels lb USING (segment_id, user_id)
              JOIN vectors va ON va.segment_id = a.segment_id AND va.item_id = a.item_id
              JOIN vectors b ON b.segment_id = a.segment_id AND b.item_id <> a.item_id
              JOIN eligible e ON e.item_id = b.item_id AND e.grade_label = lb.grade_label) t
            WHERE similarity > 0""",
        "survivors": """
            SELECT * FROM candidates c
            WHERE NOT EXISTS (SELECT 1 FROM exclusions x WHERE x.user_id = c.user_id AND x.group_id = c.group_id)""",
    }


def _ranked(source: str, order: str) -> str:
    return f"""
SELECT segment_id, user_id, anchor_item_id, item_id, similarity, grade_label, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, user_id ORDER BY {order}) AS rank FROM {source}) t
WHERE rank <= 150"""


_LATEST_ORDER = "period DESC NULLS LAST, coalesce(score >= 70, false) DESC, item_id ASC"
_QF_ORDER = "coalesce(score >= 70, false) DESC, period DESC NULLS LAST, item_id ASC"
_RANK_ORDER = "similarity DESC, item_id ASC, group_id ASC"

RECOMMEND_STEPS = _recommend_steps(_LATEST_ORDER)

RECOMMEND_WITH_PUBLISHED_FACTORS_SQL = with_steps(RECOMMEND_STEPS, _ranked("survivors", _RANK_ORDER))

RECOMMEND_QUALIFIED_FIRST_PUBLISHED_SQL = with_steps(_recommend_steps(_QF_ORDER), _ranked("survivors", _RANK_ORDER))

RECOMMEND_DISTINCT_ITEMS_PUBLISHED_SQL = with_steps(
    {**RECOMMEND_STEPS,
     "distinct_survivors": """
        SELECT DISTINCT segment_id, user_id, anchor_item_id, item_id, similarity, grade_label FROM survivors"""},
    _ranked("distinct_survivors", "similarity DESC, item_id ASC"))

__all__ = ["LATEST", "QUALIFIED_FIRST", "Prepared", "prepare", "candidate_pool", "bounded_top_k", "recommend",
           "recommend_with_published_factors"]

_CANDIDATE_COLS = "segment_id, user_id, anchor_item_id, item_id, similarity, grade_label, group_id"

CANDIDATE_STEPS = {
    **RECOMMEND_STEPS,
    "ranked_candidates": f"""
        SELECT {_CANDIDATE_COLS},
               row_number() OVER (PARTITION BY segment_id, user_id ORDER BY {_RANK_ORDER})::INTEGER AS candidate_rank
        FROM candidates""",
    "kept_candidates": """
        SELECT * FROM ranked_candidates c
        WHERE NOT EXISTS (SELECT 1 FROM exclusions x WHERE x.user_id = c.user_id AND x.group_id = c.group_id)""",
    "recs": _ranked("survivors", _RANK_ORDER),
}

ELIGIBLE_ITEMS_SQL = RECOMMEND_STEPS["eligible"]
ANCHOR_CANDIDATES_SQL = with_steps(CANDIDATE_STEPS, "SELECT * FROM ranked_candidates")
APPLY_EXCLUSIONS_SQL = with_steps(CANDIDATE_STEPS, "SELECT * FROM kept_candidates")
TOP_K_RECOMMENDATIONS_SQL = RECOMMEND_WITH_PUBLISHED_FACTORS_SQL
TOP_K_DISTINCT_ITEMS_SQL = RECOMMEND_DISTINCT_ITEMS_PUBLISHED_SQL

ANCHOR_SIMILAR_ITEMS_SQL = with_steps(
    {
        "ingested": INGEST_SQL,
        "members": "SELECT DISTINCT segment_id, user_id FROM user_segments WHERE segment_id IS NOT NULL",
        "interactions": "SELECT m.segment_id, i.* FROM ingested i JOIN members m USING (user_id)",
        "anchors": _anchor_step(_LATEST_ORDER),
        "vectors": VECTORS_STEP,
        "pairs": f"""
            SELECT * FROM (
              SELECT a.segment_id, a.user_id, a.item_id AS anchor_item_id, b.item_id,
                     ({_dot_sql('va.v', 'b.v')}) / va.nrm / b.nrm AS similarity
              FROM anchors a
              JOIN vectors va ON va.segment_id = a.segment_id AND va.item_id = a.item_id
              JOIN vectors b ON b.segment_id = a.segment_id AND b.item_id <> a.item_id) t
            WHERE similarity > 0""",
    },
    """
SELECT segment_id, user_id, anchor_item_id, item_id, similarity, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, user_id ORDER BY similarity DESC, item_id ASC) AS rank
  FROM pairs) t
WHERE rank <= 150""")
