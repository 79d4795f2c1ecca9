"""Rating and grade-label expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_from_group_count(count: Column | str, bounds: Iterable[int]) -> Column:
    """1 plus the number of ``bounds`` the distinct-group count reaches.

    With bounds (2, 3, 5, 7): absent, 0 or 1 -> 1; 2 -> 2; 3-4 -> 3; 5-6 -> 4;
    7 or more -> 5.
    """
    c = F.col(count) if isinstance(count, str) else count
    r = F.lit(1)
    for b in bounds:
        r = r + F.when(c >= b, 1).otherwise(0)
    return r.cast("int")


def grade_label(grade: Column | str, labels: Mapping[str, int], fallback: int) -> Column:
    """Exact grade text -> label; other text, NULL and missing users -> fallback."""
    g = F.col(grade) if isinstance(grade, str) else grade
    expr = None
    for text, label in labels.items():
        expr = (F.when(g == text, F.lit(label)) if expr is None else expr.when(g == text, F.lit(label)))
    return (expr.otherwise(F.lit(fallback)) if expr is not None else F.lit(fallback)).cast("int")
