"""Broadcast a table only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most_rows`` narrow rows, else unmarked.

    ``df`` should be a written table: its rows are counted here and read again by the join.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
