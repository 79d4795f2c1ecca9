"""cohortrec: a segment-aware item recommender built on Spark DataFrames.

From a usage log, an item catalog and precomputed user segments the library
derives 1-5 ratings, fits one explicit-feedback factor model per segment,
measures item-to-item cosine similarity and gives every segment member a
ranked list of items similar to the one they used most recently, filtered by
grade eligibility and per-user exclusions.

Every step is a DataFrame -> DataFrame function carrying ``segment_id`` as a
key column, so one plan serves all segments at once.
"""

from cohortrec.config import RecommendConfig

__all__ = ["RecommendConfig"]
