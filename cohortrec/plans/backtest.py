"""Test the daily job on the past: what would it have recommended, and what did members go on to use?"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, RecommendConfig
from cohortrec.plans.publish import run_vectors
from cohortrec.plans.recommend import prepare, recommend
from cohortrec.plans.serving import popular_lists
from cohortrec.session import cut_lineage
from cohortrec.sources.tables import Tables
from cohortrec.sources.usage import type_usage

PAIR = ["segment_id", "user_id", "item_id"]
MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def backtest(t: Tables, cut: str = "202510", config: RecommendConfig = DEFAULT) -> DataFrame:
    """``(segment_id, test_users, new_pairs, hits, popular_hits)`` for every processed segment.

    Usage whose period is a month before ``cut`` is the past, on which models
    are fitted and lists made; usage from then on is the future.  A new pair is
    an item that a member with past usage first used in the future.  ``hits``
    counts those that were on the member's list, ``popular_hits`` those on a
    list of the segment's most used items.
    """
    start = dt.datetime(int(cut[:4]), int(cut[4:]), 1, tzinfo=dt.timezone.utc)
    dated = t.usage_log.where(F.col("period").rlike(MONTH))
    past = replace(t, usage_log=dated.where(F.col("period") < cut), exclusions=t.exclusions.where(F.col("listed_at") < F.lit(start)))
    p = prepare(past, config)
    known = cut_lineage(p.interactions.select(*PAIR).distinct(), "past-pairs")
    future = type_usage(dated.where(F.col("period") >= cut)).join(p.members, "user_id").select(*PAIR).distinct()
    new = cut_lineage(future.join(known, PAIR, "left_anti")
                      .join(known.select("segment_id", "user_id").distinct(), ["segment_id", "user_id"], "left_semi"), "new-pairs")

    lists = recommend(p, run_vectors(past, p.interactions, config, fitted=True), past.exclusions, config, distinct_items=True)
    popular = popular_lists(p, new.select("segment_id", "user_id").distinct(), past.exclusions, config)
    hit, popular_hit = (new.join(found.select(*PAIR), PAIR, "left_semi").groupBy("segment_id").agg(F.count(F.lit(1)).alias(name))
                        for found, name in ((lists, "hits"), (popular, "popular_hits")))
    sizes = new.groupBy("segment_id").agg(F.count_distinct("user_id").alias("test_users"), F.count(F.lit(1)).alias("new_pairs"))
    return (p.members.select("segment_id").distinct().join(sizes, "segment_id", "left").join(hit, "segment_id", "left")
            .join(popular_hit, "segment_id", "left").na.fill(0)
            .select("segment_id", "test_users", "new_pairs", "hits", "popular_hits"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the columns that do not depend on the fit, with the default cut.

def backtest_counts_sql() -> str:
    from cohortrec.operators.segments import SEGMENT_INTERACTIONS_SQL, SELECT_SEGMENTS_SQL, USER_GRADE_LABELS_SQL
    from cohortrec.plans.recommend import ELIGIBLE_ITEMS_SQL
    return f"""
WITH kept AS (SELECT DISTINCT segment_id FROM ({SELECT_SEGMENTS_SQL})),
dated AS (SELECT segment_id, user_id, item_id, period < '202510' AS past FROM ({SEGMENT_INTERACTIONS_SQL})
          WHERE regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])') AND segment_id IN (FROM kept)),
pairs AS (SELECT segment_id, user_id, item_id, bool_or(past) AS known FROM dated GROUP BY ALL),
new_pairs AS (SELECT segment_id, user_id, item_id FROM pairs WHERE NOT known
              AND (segment_id, user_id) IN (SELECT (segment_id, user_id) FROM pairs WHERE known)),
users_of AS (SELECT segment_id, item_id, count(*) AS users FROM pairs WHERE known GROUP BY ALL),
offered AS (SELECT DISTINCT n.segment_id, n.user_id, e.item_id, o.users
            FROM (SELECT DISTINCT segment_id, user_id FROM new_pairs) n
            JOIN ({USER_GRADE_LABELS_SQL}) l USING (user_id) JOIN ({ELIGIBLE_ITEMS_SQL}) e USING (grade_label)
            JOIN users_of o ON o.segment_id = n.segment_id AND o.item_id = e.item_id
            WHERE NOT EXISTS (FROM exclusions x WHERE x.user_id = n.user_id AND x.group_id = e.group_id
                              AND x.listed_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')),
popular AS (SELECT segment_id, user_id, item_id FROM offered
            QUALIFY row_number() OVER (PARTITION BY segment_id, user_id ORDER BY users DESC, item_id) <= 150)
SELECT k.segment_id, count(DISTINCT n.user_id) AS test_users, count(n.item_id) AS new_pairs, count(p.item_id) AS popular_hits
FROM kept k LEFT JOIN new_pairs n USING (segment_id)
LEFT JOIN popular p ON p.segment_id = n.segment_id AND p.user_id = n.user_id AND p.item_id = n.item_id
GROUP BY k.segment_id"""


BACKTEST_COUNTS_SQL = backtest_counts_sql()
