"""Active users over any range of days, from one small stored sketch per segment and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's slots: at most 32 KB each, with a standard error of about 0.6%.
SKETCH_BITS = 15
MICROS_PER_DAY = 86_400_000_000


def daily_summaries(interactions: DataFrame) -> DataFrame:
    """``(segment_id, day, users)``: a sketch of the users active on each UTC day of ``logged_at``."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / MICROS_PER_DAY).cast("int"))
    return interactions.groupBy("segment_id", day.alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def store_daily_summaries(interactions: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``interactions``, each day whole; other stored days are neither read nor changed."""
    (daily_summaries(interactions).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("segment_id string, users binary, day date").parquet(path)


def rolling_active_users(summaries: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``(segment_id, day, days, active_users)``: users active in the ``days`` days up to each day with usage."""
    dated = summaries.withColumn("number", F.unix_date("day"))
    last = Window.partitionBy("segment_id").orderBy("number")
    estimates = [F.struct(F.lit(days).alias("days"),
                          F.hll_sketch_estimate(F.hll_union_agg("users").over(last.rangeBetween(1 - days, 0)))
                          .cast("double").alias("active_users")) for days in ranges]
    return dated.select("segment_id", "day", F.array(*estimates).alias("found")).select("segment_id", "day", F.inline("found"))
