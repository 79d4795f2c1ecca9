"""Tiled pairing: every left row with every right row of the same key group.

Pairing all items of a segment (or all anchors with all items) on the
segment key alone would put a whole segment's quadratic work into one task.
Instead each side of a key group is cut into ``ceil(n / block_rows)`` blocks
by a hash of its id, and every (left block, right block) tile becomes its own
join key: left rows are copied once per right block and right rows once per
left block.  A tile holds about ``block_rows`` x ``block_rows`` pairs, more once
a side has ``MOST_BLOCKS`` blocks: no row is copied more often than that, so what
travels grows with the rows and not with their square.  The block counts adapt per
group from a small per-key count table.  Both sides are hash-partitioned on the
tile key, so the tiles of one group run in parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Blocks of one side of a group; 1,024 tiles keep a large cluster busy with one group.
MOST_BLOCKS = 32


def _blocks(n: F.Column, block_rows: int) -> F.Column:
    return F.least(F.lit(MOST_BLOCKS), F.greatest(F.lit(1), F.ceil(n / F.lit(float(block_rows))))).cast("int")


def tiled_pairs(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str,
                block_rows: int, without: DataFrame | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``keys``, tiled as described above.

    The result holds every (left row, right row) pair sharing ``keys``,
    exactly once, except those named in ``without`` (keys, left_id, right_id).
    Each of these travels only to its own tile, so no list of them outgrows a
    block.  Helper columns are dropped.
    """
    lcount = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    rcount = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    grid = lcount.join(rcount, keys).select(
        *keys, _blocks(F.col("_nl"), block_rows).alias("_lbs"), _blocks(F.col("_nr"), block_rows).alias("_rbs"))
    lt = (left.join(grid, keys)
          .withColumn("_lb", F.pmod(F.xxhash64(left_id), F.col("_lbs")).cast("int"))
          .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_rbs") - 1)))
          .drop("_lbs", "_rbs"))
    if without is not None:
        unwanted = (without.join(grid, keys).withColumn("_rb", F.pmod(F.xxhash64(right_id), F.col("_rbs")).cast("int"))
                    .groupBy(*keys, left_id, "_rb").agg(F.collect_set(right_id).alias("_without")))
        lt = lt.join(unwanted, [*keys, left_id, "_rb"], "left")
    rt = (right.join(grid, keys)
          .withColumn("_rb", F.pmod(F.xxhash64(right_id), F.col("_rbs")).cast("int"))
          .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_lbs") - 1)))
          .drop("_lbs", "_rbs"))
    # Partition both sides by tile so tiles spread over tasks whichever join
    # strategy runs; a sort-merge join reuses this partitioning as is.
    tile = [*keys, "_lb", "_rb"]
    pairs = lt.repartition(*tile).join(rt.repartition(*tile), tile).drop("_lb", "_rb")
    if without is None:
        return pairs
    return pairs.where(~F.coalesce(F.array_contains("_without", F.col(right_id)), F.lit(False))).drop("_without")
