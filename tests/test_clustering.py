"""User segments gather users of the same categories, and the daily job can read them."""

import datetime as dt

import numpy as np

from cohortrec.operators.clustering import build_user_segments, user_profiles
from cohortrec.operators.segments import kept_segments
from cohortrec.sources.tables import read_table
from cohortrec.sources.usage import type_usage
from tests.conftest import tables_dir


def _profiles(spark, root, usage=None):
    usage = read_table(spark, root, "usage_log") if usage is None else usage
    return user_profiles(type_usage(usage), read_table(spark, root, "item_groups"), read_table(spark, root, "group_catalog"))


def test_few_different_profiles_get_a_segment_each(spark):
    rows = [(user, [(user % 3, 1.0)]) for user in range(7)]
    profiles = spark.createDataFrame(rows, "user_id long, profile array<struct<category_id: long, share: double>>")
    segment = dict(map(tuple, build_user_segments(profiles).collect()))
    assert [segment[u] for u in range(7)] == [segment[u % 3] for u in range(7)]
    assert set(segment.values()) == {"1001", "1002", "1003"} and segment[0] == "1001"
    assert build_user_segments(profiles.limit(0)).isEmpty()


def test_repeated_usage_changes_no_profile(spark):
    root = tables_dir("sf0.001")
    usage = read_table(spark, root, "usage_log")
    once, twice = (_profiles(spark, root, u) for u in (usage, usage.unionByName(usage)))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
