"""Lists held against later usage, lists for every member, and activity from stored summaries."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortrec.operators import activity
from cohortrec.operators.segments import SEGMENT_INTERACTIONS_SQL, kept_segments
from cohortrec.plans import jobs
from cohortrec.plans.backtest import BACKTEST_COUNTS_SQL, backtest
from cohortrec.sources.tables import read_tables
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtest_counts(spark, scale):
    root = tables_dir(scale)
    found = jobs.recommendation_backtest(spark, root).cache()
    assert_same(found.drop("hits"), duck(root), BACKTEST_COUNTS_SQL)
    assert found.where("hits < 0 OR hits > new_pairs").count() == 0


def test_backtest_fits_on_the_past_alone(spark):
    t = read_tables(spark, tables_dir("sf0.001"), with_factors=False)
    # With all later usage moved to other items of the catalog, nothing that was recommended may change.
    later = t.usage_log.where("period >= '202510'").withColumn("item_id", F.lit(-1).cast("bigint"))
    moved = replace(t, usage_log=t.usage_log.where("period < '202510'").union(later))
    assert {r.hits for r in backtest(moved).collect()} == {0}


def test_rolling_active_users(spark):
    root = tables_dir("sf0.001")
    found = jobs.rolling_active_users(spark, root).toPandas()
    exact = duck(root).execute(f"""
        WITH active AS (SELECT DISTINCT segment_id, CAST(timezone('UTC', logged_at) AS DATE) AS day, user_id FROM ({SEGMENT_INTERACTIONS_SQL}))
        SELECT a.segment_id, a.day, days, count(DISTINCT b.user_id) AS users
        FROM (SELECT DISTINCT segment_id, day FROM active) a, (VALUES (1), (7), (28)) r(days), active b
        WHERE b.segment_id = a.segment_id AND b.day BETWEEN a.day - days + 1 AND a.day GROUP BY ALL""").df()
    both = exact.assign(day=exact["day"].dt.date).merge(found, on=["segment_id", "day", "days"], how="outer")
    assert len(both) == len(exact) == len(found) and ((both["active_users"] / both["users"] - 1).abs() <= 0.05).all()


def test_summaries_stay_accurate_and_take_days_one_by_one(spark, tmp_path):
    # Made-up usage: 60,000 users, each active on two days in a row.
    usage = spark.range(60_000).select(
        F.lit("s").alias("segment_id"), F.col("id").alias("user_id"),
        F.explode(F.array(*[F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) + F.make_dt_interval(F.col("id") % 3 + d) for d in (0, 1)])).alias("logged_at"))
    for day in range(1, 5):
        activity.store_daily_summaries(usage.where(F.dayofmonth("logged_at") == day), str(tmp_path))
    found = activity.rolling_active_users(activity.read_daily_summaries(spark, str(tmp_path)), (1, 2, 4)).collect()
    exact = {1: [20, 40, 40, 20], 2: [20, 40, 60, 40], 4: [20, 40, 60, 60]}
    assert len(found) == 12
    for r in found:
        assert r.active_users == pytest.approx(1000 * exact[r.days][r.day.day - 1], rel=0.03)


def test_unknown_comparison_is_refused(spark):
    members = spark.createDataFrame([(1, "10"), (2, "9"), (3, "3000"), (4, "3000")], "user_id bigint, segment_id string")
    assert {r.segment_id for r in kept_segments(members, "2000", "lexical").collect()} == {"10"}
    assert {r.segment_id for r in kept_segments(members, "2000", "numeric").collect()} == {"10", "9"}
    with pytest.raises(ValueError):
        kept_segments(members, "2000", "alphabetic")
