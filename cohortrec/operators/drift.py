"""How far the item neighbours of one factor model moved from those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.operators.similarity import item_vectors, nearest_items

ITEM = ["segment_id", "item_id"]


def neighbour_drift(old: DataFrame, new: DataFrame, n: int = 20, dim: int = 10) -> DataFrame:
    """``(segment_id, shared_items, old_only_items, new_only_items, mean_overlap)`` of two sets of item vectors.

    Both inputs are ``(segment_id, item_id, features)``, one row per item.  An
    item's overlap is the share of the longer of its two lists of up to ``n``
    nearest shared items that is in both, 1 if both are empty; 0 to 1.
    """
    old, new = old.select(*ITEM, "features"), new.select(*ITEM, "features")
    found = old.select(*ITEM, F.lit(1).alias("in_old")).join(new.select(*ITEM, F.lit(1).alias("in_new")), ITEM, "full")
    shared = found.where("in_old = 1 AND in_new = 1").select(*ITEM)

    def lists(vectors: DataFrame, name: str) -> DataFrame:
        near = nearest_items(item_vectors(vectors.join(shared, ITEM, "left_semi"), dim), n, dim)
        return near.groupBy(*ITEM).agg(F.collect_set("other_item_id").alias(name))

    both = (shared.join(lists(old, "a"), ITEM, "left").join(lists(new, "b"), ITEM, "left")
            .select("segment_id", *[F.coalesce(c, F.array().cast("array<bigint>")).alias(c) for c in "ab"]))
    longer = F.greatest(F.size("a"), F.size("b"))
    overlap = F.when(longer == 0, 1.0).otherwise(F.size(F.array_intersect("a", "b")) / F.greatest(longer, F.lit(1)))
    counts = found.groupBy("segment_id").agg(F.count(F.col("in_old") + F.col("in_new")).alias("shared_items"),
                                             F.count_if(F.col("in_new").isNull()).alias("old_only_items"),
                                             F.count_if(F.col("in_old").isNull()).alias("new_only_items"))
    return counts.join(both.groupBy("segment_id").agg(F.avg(overlap).alias("mean_overlap")), "segment_id", "left")
