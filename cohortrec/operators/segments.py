"""Segment membership: sizes, selection, grades and member-tagged usage.

Segments are opaque text ids produced by an upstream clustering job.  Every
operator here keeps ``segment_id`` as a key column, so all segments are
handled by one plan instead of a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, RecommendConfig
from cohortrec.functions.ratings import grade_label
from cohortrec.sources.usage import INGEST_SQL
from cohortrec.sql import with_steps


def segment_sizes(user_segments: DataFrame) -> DataFrame:
    """Distinct users per segment; the NULL segment is a row of its own.

    ``count_distinct`` plans as two hash aggregates (dedupe (segment, user)
    with map-side combine, then count), so the shuffle carries only distinct
    pairs and never a whole segment's rows in one buffer.
    """
    return user_segments.groupBy("segment_id").agg(F.count_distinct("user_id").alias("user_count"))


def approx_segment_sizes(user_segments: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per segment.

    One aggregation stage with mergeable sketches: no (segment, user) shuffle
    at all, each task ships one fixed-size sketch per segment.
    """
    return user_segments.groupBy("segment_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("approx_user_count"))


def _below_text(col: F.Column, cutoff: str) -> F.Column:
    return col < F.lit(cutoff)


def _below_number(col: F.Column, cutoff: str) -> F.Column:
    """Whole decimal ids below ``cutoff``, compared digit-wise (no overflow)."""
    bound = str(int(cutoff))
    digits = F.regexp_replace(col, "^0+", "")
    return col.rlike("^[0-9]+$") & (
        (F.length(digits) < len(bound)) | ((F.length(digits) == len(bound)) & (digits < F.lit(bound))))


#: Ways to hold a segment id against the cutoff.
COMPARISONS = {"text": _below_text, "lexical": _below_text, "number": _below_number, "numeric": _below_number}


def kept_segments(user_segments: DataFrame, cutoff: str = "2000", compare: str = "text") -> DataFrame:
    """Segment ids to process: every segment tied for largest is dropped, then the cutoff applies.

    ``compare`` is one of ``COMPARISONS``.  The largest size is a scalar subquery, evaluated once and inlined as a
    literal; the table of sizes has one row per segment.
    """
    if compare not in COMPARISONS:
        raise ValueError(f"compare must be one of {sorted(COMPARISONS)}, not {compare!r}")
    sizes = segment_sizes(user_segments)
    largest = sizes.select(F.max("user_count")).scalar()
    return sizes.where(
        (F.col("user_count") < largest) & F.col("segment_id").isNotNull() & COMPARISONS[compare](F.col("segment_id"), cutoff)
    ).select("segment_id")


def memberships(user_segments: DataFrame) -> DataFrame:
    """Distinct (segment_id, user_id) pairs with a non-NULL segment."""
    return user_segments.where(F.col("segment_id").isNotNull()).select("segment_id", "user_id").distinct()


def select_segments(user_segments: DataFrame, cutoff: str = "2000", compare: str = "text") -> DataFrame:
    """Membership rows of the segments kept by :func:`kept_segments`.

    The kept-segment list is a per-segment aggregate, so the semi join lets
    adaptive execution broadcast it by its measured size.
    """
    kept = kept_segments(user_segments, cutoff, compare)
    return memberships(user_segments).join(kept, "segment_id", "left_semi")


def distinct_grades(user_grades: DataFrame) -> DataFrame:
    """One (user_id, grade) per user; repeated user rows are copies."""
    return user_grades.select("user_id", "grade").dropDuplicates(["user_id"])


def segment_grades(members: DataFrame, user_grades: DataFrame) -> DataFrame:
    """Distinct raw grade texts among the members of each segment."""
    return members.join(distinct_grades(user_grades), "user_id").select("segment_id", "grade").distinct()


def user_grade_labels(user_grades: DataFrame, user_segments: DataFrame,
                      config: RecommendConfig = DEFAULT) -> DataFrame:
    """Grade label of every user known to the grade master or the segments."""
    labelled = user_grades.select(
        "user_id", grade_label("grade", config.label_map(), config.fallback_label).alias("grade_label"))
    listed = user_segments.select("user_id", F.lit(None).cast("int").alias("grade_label"))
    return labelled.unionByName(listed).groupBy("user_id").agg(
        F.coalesce(F.max("grade_label"), F.lit(config.fallback_label)).cast("int").alias("grade_label"))


def member_labels(members: DataFrame, user_grades: DataFrame, config: RecommendConfig = DEFAULT) -> DataFrame:
    """(segment_id, user_id, grade_label) for members; users without a grade row get the fallback."""
    label = grade_label("grade", config.label_map(), config.fallback_label)
    return members.join(distinct_grades(user_grades), "user_id", "left").select(
        "segment_id", "user_id", label.alias("grade_label"))


def segment_interactions(ingested: DataFrame, members: DataFrame) -> DataFrame:
    """Ingested usage tagged with each segment its user belongs to.

    A join on ``user_id``; heavy users make some keys hot, which adaptive
    skew-join handling splits on the usage side.
    """
    return ingested.join(members, "user_id").select(
        "segment_id", "log_id", "user_id", "item_id", "period", "score", "logged_at")


def segment_membership_conflicts(user_segments: DataFrame) -> DataFrame:
    """Users listed under more than one distinct non-NULL segment."""
    return (user_segments.where(F.col("segment_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("segment_id").alias("segment_count"),
                 F.sort_array(F.collect_set("segment_id")).alias("segments"))
            .where(F.col("segment_count") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over views named after the input tables.

SIZES_STEP = "SELECT segment_id, count(DISTINCT user_id) AS user_count FROM user_segments GROUP BY segment_id"

SEGMENT_SIZES_SQL = SIZES_STEP

KEPT_TEXT_STEP = """
SELECT segment_id FROM sizes
WHERE user_count < (SELECT max(user_count) FROM sizes) AND segment_id IS NOT NULL AND segment_id < '2000'
"""

KEPT_NUMBER_STEP = """
SELECT segment_id FROM sizes
WHERE user_count < (SELECT max(user_count) FROM sizes) AND regexp_full_match(segment_id, '[0-9]+')
  AND CAST(segment_id AS HUGEINT) < 2000
"""

MEMBERS_STEP = "SELECT DISTINCT segment_id, user_id FROM user_segments WHERE segment_id IS NOT NULL"

SELECTED_STEPS = {
    "sizes": SIZES_STEP,
    "kept": KEPT_TEXT_STEP,
    "selected": "SELECT DISTINCT s.segment_id, s.user_id FROM user_segments s JOIN kept USING (segment_id)",
}

SELECT_SEGMENTS_SQL = with_steps(SELECTED_STEPS, "SELECT segment_id, user_id FROM selected")

SELECT_SEGMENTS_NUMERIC_SQL = with_steps(
    {**SELECTED_STEPS, "kept": KEPT_NUMBER_STEP}, "SELECT segment_id, user_id FROM selected")

SEGMENT_GRADES_SQL = with_steps(
    SELECTED_STEPS,
    "SELECT DISTINCT s.segment_id, g.grade FROM selected s JOIN user_grades g USING (user_id)")

USER_GRADE_LABELS_SQL = """
SELECT u.user_id, coalesce(max(CASE g.grade WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 3 END), 3)::INTEGER AS grade_label
FROM (SELECT user_id FROM user_grades UNION SELECT user_id FROM user_segments) u
LEFT JOIN user_grades g USING (user_id)
GROUP BY u.user_id
"""

INTERACTIONS_STEPS = {
    "ingested": INGEST_SQL,
    "members": MEMBERS_STEP,
    "interactions": "SELECT m.segment_id, i.* FROM ingested i JOIN members m USING (user_id)",
}

SEGMENT_INTERACTIONS_SQL = with_steps(
    INTERACTIONS_STEPS,
    "SELECT segment_id, log_id, user_id, item_id, period, score, logged_at FROM interactions")

SEGMENT_MEMBERSHIP_CONFLICTS_SQL = """
SELECT user_id, count(DISTINCT segment_id) AS segment_count, list_sort(list(DISTINCT segment_id)) AS segments
FROM user_segments WHERE segment_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT segment_id) > 1
"""
