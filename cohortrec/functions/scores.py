"""Typing of the delivered score text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  'NaN', 'N/A' and letters in place of digits do not match.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^\s+|\s+$"


def score_text(col: Column | str) -> Column:
    """The score text with surrounding white space removed."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def parse_score(col: Column | str) -> Column:
    """Score text -> double, NULL for anything that is not a decimal number."""
    text = score_text(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def unreadable_score(col: Column | str) -> Column:
    """True where non-NULL score text does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_score(c).isNull()


def qualified(score: Column | str, threshold: float) -> Column:
    """True when the typed score reaches ``threshold``; NULL scores never do."""
    s = F.col(score) if isinstance(score, str) else score
    return F.coalesce(s >= F.lit(threshold), F.lit(False))
