"""DataFrame -> DataFrame operators of the recommender, keyed by segment."""
