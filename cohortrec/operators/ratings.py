"""Ratings derived from usage: category affinity and the 1-5 rating.

A user's affinity to a category is the number of distinct groups of that
category they reached through the items they used.  Each used item is rated
by the affinity of every category it belongs to, so an item spanning several
categories keeps one rating row per category: those repeats are deliberate
observations for the factor model and must not be collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.functions.ratings import rating_from_group_count
from cohortrec.operators.segments import INTERACTIONS_STEPS
from cohortrec.sql import with_steps


def item_group_categories(item_groups: DataFrame, group_catalog: DataFrame) -> DataFrame:
    """Distinct (item_id, group_id, category_id) over catalogued links.

    Catalog-side tables are one shared copy far smaller than the usage log;
    joins against them are left to adaptive execution, which broadcasts them
    when their measured size allows and otherwise splits hot item keys.
    """
    links = item_groups.where(F.col("group_id").isNotNull()).select("item_id", "group_id").distinct()
    cats = group_catalog.select("group_id", "category_id").distinct()
    return links.join(cats, "group_id").select("item_id", "group_id", "category_id")


def used_items(interactions: DataFrame) -> DataFrame:
    """Distinct (segment_id, user_id, item_id); period, score and repeats play no part."""
    return interactions.select("segment_id", "user_id", "item_id").distinct()


def category_affinity(interactions: DataFrame, item_groups: DataFrame, group_catalog: DataFrame) -> DataFrame:
    """Distinct groups reached per (segment_id, user_id, category_id)."""
    reached = used_items(interactions).join(item_group_categories(item_groups, group_catalog), "item_id")
    return reached.groupBy("segment_id", "user_id", "category_id").agg(
        F.count_distinct("group_id").alias("group_count"))


def build_ratings(interactions: DataFrame, item_groups: DataFrame, group_catalog: DataFrame,
                  bounds: tuple[int, ...] = (2, 3, 5, 7)) -> DataFrame:
    """One rating per distinct (segment_id, user_id, item_id, category_id).

    An item with no catalogued group has one NULL category; a NULL category
    never matches an affinity row and so always rates 1.
    """
    return ratings_from_used_items(used_items(interactions), item_groups, group_catalog, bounds)


def ratings_from_used_items(ui: DataFrame, item_groups: DataFrame, group_catalog: DataFrame,
                            bounds: tuple[int, ...] = (2, 3, 5, 7)) -> DataFrame:
    """:func:`build_ratings` from distinct (segment_id, user_id, item_id) rows."""
    igc = item_group_categories(item_groups, group_catalog)
    item_cats = igc.select("item_id", "category_id").distinct()
    affinity = ui.join(igc, "item_id").groupBy("segment_id", "user_id", "category_id").agg(
        F.count_distinct("group_id").alias("group_count"))
    rows = ui.join(item_cats, "item_id", "left")
    return rows.join(affinity, ["segment_id", "user_id", "category_id"], "left").select(
        "segment_id", "user_id", "item_id", "category_id",
        rating_from_group_count("group_count", bounds).alias("rating"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows, users and items per (segment_id, rating)."""
    return ratings.groupBy("segment_id", "rating").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"))


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(segment, user, item) pairs rated more than once, with their rating range."""
    return (ratings.groupBy("segment_id", "user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"))
            .where(F.col("rows") > 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RATINGS_STEPS = {
    **INTERACTIONS_STEPS,
    "used": "SELECT DISTINCT segment_id, user_id, item_id FROM interactions",
    "igc": """
        SELECT DISTINCT l.item_id, l.group_id, c.category_id
        FROM item_groups l JOIN group_catalog c ON l.group_id = c.group_id""",
    "affinity": """
        SELECT u.segment_id, u.user_id, g.category_id, count(DISTINCT g.group_id) AS group_count
        FROM used u JOIN igc g USING (item_id)
        GROUP BY ALL""",
    "ratings": """
        SELECT r.segment_id, r.user_id, r.item_id, r.category_id,
               CASE WHEN r.category_id IS NULL OR a.group_count IS NULL OR a.group_count <= 1 THEN 1
                    WHEN a.group_count = 2 THEN 2 WHEN a.group_count <= 4 THEN 3
                    WHEN a.group_count <= 6 THEN 4 ELSE 5 END::INTEGER AS rating
        FROM (SELECT DISTINCT u.segment_id, u.user_id, u.item_id, c.category_id
              FROM used u LEFT JOIN (SELECT DISTINCT item_id, category_id FROM igc) c USING (item_id)) r
        LEFT JOIN affinity a
          ON a.segment_id = r.segment_id AND a.user_id = r.user_id AND a.category_id = r.category_id""",
}

CATEGORY_AFFINITY_SQL = with_steps(
    RATINGS_STEPS, "SELECT segment_id, user_id, category_id, group_count FROM affinity")

BUILD_RATINGS_SQL = with_steps(
    RATINGS_STEPS, "SELECT segment_id, user_id, item_id, category_id, rating FROM ratings")

RATING_HISTOGRAM_SQL = with_steps(RATINGS_STEPS, """
SELECT segment_id, rating, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM ratings GROUP BY segment_id, rating""")

REPEATED_RATING_PAIRS_SQL = with_steps(RATINGS_STEPS, """
SELECT segment_id, user_id, item_id, count(*) AS rows, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY segment_id, user_id, item_id HAVING count(*) > 1""")
