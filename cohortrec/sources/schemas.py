"""Declared schemas of the recommender's daily input tables.

Each table maps to its columns and Spark types, and to the columns a job
cannot run without.  Reading with these schemas means a file whose types
drift is cast once at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_F = T.FloatType()

TABLES: dict[str, T.StructType] = {
    "usage_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "item_groups": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
    ]),
    "group_catalog": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("grade_code", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "grade_rules": T.StructType([
        T.StructField("grade_label", T.IntegerType()),
        T.StructField("grade_code", T.StringType()),
    ]),
    "user_grades": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("grade", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "user_segments": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_id", T.StringType()),
    ]),
    "exclusions": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "prior_item_factors": T.StructType([
        T.StructField("segment_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("features", T.ArrayType(_F)),
    ]),
    "prior_user_factors": T.StructType([
        T.StructField("segment_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("features", T.ArrayType(_F)),
    ]),
}

# Columns without which a table is unusable; optional ones (display names,
# timestamps of master rows) may be absent and then read as NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "usage_log": ("log_id", "user_id", "item_id", "period", "score", "logged_at"),
    "item_groups": ("item_id", "group_id"),
    "group_catalog": ("group_id", "category_id", "grade_code"),
    "grade_rules": ("grade_label", "grade_code"),
    "user_grades": ("user_id", "grade"),
    "user_segments": ("user_id", "segment_id"),
    "exclusions": ("user_id", "group_id"),
    "prior_item_factors": ("segment_id", "item_id", "features"),
    "prior_user_factors": ("segment_id", "user_id", "features"),
}

# Published recommendation rows (one list per segment member).
RECOMMENDATION = T.StructType([
    T.StructField("segment_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("anchor_item_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("grade_label", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
])

RECOMMENDATION_COLUMNS = [f.name for f in RECOMMENDATION.fields]
