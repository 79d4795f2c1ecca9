"""Rows in a global order, worked out range by range."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.session import cut_lineage


def global_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in ``order`` as ``rank``, from 1: sorted ranges, each starting where the one before ends."""
    row = F.monotonically_increasing_id()
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row), "ranked")
    placed = placed.withColumn("range", F.shiftright("row", 33))
    sizes = placed.groupBy("range").count().orderBy("range").collect()  # one row per task of the sort
    starts, before = [], 0
    for size in sizes:
        starts.append((size["range"], before - (size["range"] << 33) + 1))
        before += size["count"]
    starts = rows.sparkSession.createDataFrame(starts, "range bigint, shift bigint")
    return (placed.join(F.broadcast(starts), "range").withColumn("rank", F.col("row") + F.col("shift"))
            .drop("range", "row", "shift"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, next_text)``: each document with the text that follows it by descending id, the last with the first's.

    NULL texts are empty; ids are numbers, filled and unique.  Texts cross the
    network once, in ranges of neighbouring ids.  The range limits are
    quantiles, one per shuffle partition.  Each range also gets the first
    document of the range after it.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    place = F.col("doc_id").cast("double").alias("place")
    limits = docs.select(place).approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(limits or [0.0])), float("inf")]  # an empty table has no quantiles
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    firsts = cut.transform(docs.select("doc_id", place)).groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect()
    # One row per range: the document that opens it also closes the range above it, the very first closes the lowest.
    after = [(r.doc_id, firsts[(i + 1) % len(firsts)]["range"]) for i, r in enumerate(firsts)]
    opening = F.broadcast(spark.createDataFrame(after, "doc_id bigint, above double"))
    placed = cut.transform(docs.select("*", place)).join(opening, "doc_id", "left")
    copies = F.explode(F.array_compact(F.array(F.struct("range", F.lit(0).alias("copy")),
                                               F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(1).alias("copy"))))))
    rows = placed.select("doc_id", "text", copies.alias("to")).select("doc_id", "text", "to.*")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("copy", F.desc("doc_id"), "text"))
    return rows.withColumn("next_text", following).where("copy = 0").select("doc_id", "text", "next_text")
