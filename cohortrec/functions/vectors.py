"""Factor-vector expressions: validity checks, dot products and norms.

Products are summed in index order in double precision and a cosine is
``dot / norm_a / norm_b``; with a fixed vector length the sums are unrolled
into plain arithmetic, which whole-stage codegen compiles without any
per-row function call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_nan(features: Column | str) -> Column:
    return F.exists(_c(features), lambda x: F.isnan(x))


def is_zero(features: Column | str) -> Column:
    return F.forall(_c(features), lambda x: x == F.lit(0.0))


def scorable_vector(features: Column | str, dim: int) -> Column:
    """Non-NULL, exactly ``dim`` elements, none NaN (zero vectors allowed)."""
    f = _c(features)
    return F.coalesce(f.isNotNull() & (F.size(f) == dim) & ~has_nan(f), F.lit(False))


def usable_vector(features: Column | str, dim: int) -> Column:
    """A vector that can take part in a cosine: scorable and not all zeros."""
    f = _c(features)
    return scorable_vector(f, dim) & F.coalesce(~is_zero(f), F.lit(False))


def as_doubles(features: Column | str) -> Column:
    return _c(features).cast("array<double>")


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    """Sum of element products in index order, both arrays of doubles."""
    a, b = _c(a), _c(b)
    return reduce(lambda acc, t: acc + t, [a[i] * b[i] for i in range(dim)])


def norm(a: Column | str, dim: int) -> Column:
    a = _c(a)
    return F.sqrt(dot(a, a, dim))
