"""Approximate similar-item search over cells around sampled items.

Up to ``CELLS`` items of each segment, picked by a hash of their id, serve as
centres.  Every item lives in the cell of the centre with the highest cosine, and
an item's neighbours are looked for in the ``probes`` cells nearest to it.  Each
candidate's cosine is then computed exactly, so only recall is traded.

An item is compared with about ``probes / CELLS`` of its segment, whatever the
segment's size.  As centres are items, cells
follow the data, also where all vectors lean one way.  Cells are paired with the
same tiling as exact similarity, so a crowded one never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.functions.vectors import dot
from cohortrec.operators.pairs import tiled_pairs

CELLS = 128


def cell_centres(vectors: DataFrame, cells: int = CELLS, seed: int = 7) -> DataFrame:
    """(segment_id, cell, b, nb): the sampled items of each segment and their vectors."""
    w = Window.partitionBy("segment_id").orderBy(F.xxhash64("item_id", F.lit(seed)), "item_id")
    return (vectors.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= cells)
            .select("segment_id", F.col("item_id").alias("cell"), F.col("v").alias("b"), F.col("norm").alias("nb")))


def nearest_cells(vectors: DataFrame, centres: DataFrame, most: int, dim: int = 10,
                  block_rows: int = 256) -> DataFrame:
    """(segment_id, item_id, cell, place): each item's ``most`` nearest cells, its own at place 1."""
    items = vectors.select("segment_id", "item_id", F.col("v").alias("a"))
    pairs = tiled_pairs(items, centres, ["segment_id"], "item_id", "cell", block_rows)
    near = pairs.select("segment_id", "item_id", "cell", (dot("a", "b", dim) / F.col("nb")).alias("_near"))
    w = Window.partitionBy("segment_id", "item_id").orderBy(F.desc("_near"), "cell")
    return near.withColumn("place", F.row_number().over(w)).where(F.col("place") <= most).drop("_near")
