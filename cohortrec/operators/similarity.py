"""Item-to-item cosine similarity over factor vectors.

A usable vector is non-NULL, has exactly ``dim`` elements, none NaN, and is
not all zeros; others take part in no pair.  Norms are computed once per
item before pairing, and the cosine is ``dot / norm_a / norm_b`` in double
precision with the products summed in index order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.functions.vectors import as_doubles, dot, norm, usable_vector
from cohortrec.operators.best_pairs import best_pairs
from cohortrec.operators.pairs import tiled_pairs
from cohortrec.session import cut_lineage
from cohortrec.sql import with_steps


def item_vectors(factors: DataFrame, dim: int = 10, id_col: str = "item_id") -> DataFrame:
    """(segment_id, id, v array<double>, norm) for usable vectors only."""
    v = factors.where(usable_vector("features", dim)).select(
        "segment_id", id_col, as_doubles("features").alias("v"))
    return v.withColumn("norm", norm("v", dim))


def _cosine(dim: int) -> F.Column:
    return dot("a", "b", dim) / F.col("na") / F.col("nb")


def item_similarity(vectors: DataFrame, dim: int = 10, block_rows: int = 256) -> DataFrame:
    """Every ordered pair of different items of a segment with positive cosine."""
    left = vectors.select("segment_id", "item_id", F.col("v").alias("a"), F.col("norm").alias("na"))
    right = vectors.select("segment_id", F.col("item_id").alias("other_item_id"),
                           F.col("v").alias("b"), F.col("norm").alias("nb"))
    pairs = tiled_pairs(left, right, ["segment_id"], "item_id", "other_item_id", block_rows)
    return (pairs.where(F.col("item_id") != F.col("other_item_id"))
            .select("segment_id", "item_id", "other_item_id", _cosine(dim).alias("similarity"))
            .where(F.col("similarity") > 0))


def anchor_similarity(anchor_items: DataFrame, vectors: DataFrame, dim: int = 10,
                      block_rows: int = 256, targets: DataFrame | None = None) -> DataFrame:
    """Positive cosine from each distinct (segment_id, anchor_item_id) to the other items.

    Only the pairs that have an anchor on one side are formed, so the work is
    anchors x items per segment rather than items squared.  ``targets``
    (default: ``vectors``) restricts the items an anchor is compared with.
    """
    targets = vectors if targets is None else targets
    anchors = anchor_items.select("segment_id", "anchor_item_id").distinct().join(
        vectors.select("segment_id", F.col("item_id").alias("anchor_item_id"),
                       F.col("v").alias("a"), F.col("norm").alias("na")),
        ["segment_id", "anchor_item_id"])
    items = targets.select("segment_id", "item_id", F.col("v").alias("b"), F.col("norm").alias("nb"))
    pairs = tiled_pairs(anchors, items, ["segment_id"], "anchor_item_id", "item_id", block_rows)
    return (pairs.where(F.col("anchor_item_id") != F.col("item_id"))
            .select("segment_id", "anchor_item_id", "item_id", _cosine(dim).alias("similarity"))
            .where(F.col("similarity") > 0))


def top_neighbours(similarity: DataFrame, n: int = 20, *extra: str) -> DataFrame:
    """The ``n`` most similar other items of each item (similarity desc, id asc), with the columns ``extra``.

    A ``row_number <= n`` filter plans as a partial window-group limit before
    the shuffle, so each task forwards at most ``n`` rows per item.
    """
    w = Window.partitionBy("segment_id", "item_id").orderBy(F.desc("similarity"), F.asc("other_item_id"))
    return (similarity.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("segment_id", "item_id", "rank", "other_item_id", "similarity", *extra))


def nearest_items(vectors: DataFrame, n: int = 20, dim: int = 10) -> DataFrame:
    """:func:`top_neighbours` of :func:`item_similarity`, without handing on the pairs that are not among them."""
    left = vectors.select("segment_id", "item_id", F.col("v").alias("a"), F.col("norm").alias("na"), F.lit(n).alias("depth"))
    right = vectors.select("segment_id", F.col("item_id").alias("other_item_id"), F.col("v").alias("b"), F.col("norm").alias("nb"))
    best = best_pairs(left, right, ["segment_id"], "item_id", "other_item_id", dim, most=(131_072, 131_072))
    return top_neighbours(best.withColumnRenamed("score", "similarity"), n)


def anchor_similar_items(anchors: DataFrame, vectors: DataFrame, k: int = 150, dim: int = 10) -> DataFrame:
    """The ``k`` items most similar to each member's anchor, no other rules.

    The top ``k`` is taken once per distinct (segment, anchor) and only then
    fanned out to the members sharing that anchor.
    """
    keyed = anchors.select("segment_id", "user_id", F.col("item_id").alias("anchor_item_id"))
    left = keyed.select("segment_id", "anchor_item_id").distinct().join(
        vectors.select("segment_id", F.col("item_id").alias("anchor_item_id"), F.col("v").alias("a"),
                       F.col("norm").alias("na"), F.lit(k).alias("depth")), ["segment_id", "anchor_item_id"])
    right = vectors.select("segment_id", "item_id", F.col("v").alias("b"), F.col("norm").alias("nb"))
    sims = best_pairs(left, right, ["segment_id"], "anchor_item_id", "item_id", dim).withColumnRenamed("score", "similarity")
    w = Window.partitionBy("segment_id", "anchor_item_id").orderBy(F.desc("similarity"), F.asc("item_id"))
    top = sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return keyed.join(top, ["segment_id", "anchor_item_id"]).select(
        "segment_id", "user_id", "anchor_item_id", "item_id", "similarity", F.col("rank").cast("int"))


def approx_item_neighbours(vectors: DataFrame, n: int = 20, dim: int = 10, probes: int = 40,
                           block_rows: int = 256, seed: int = 7) -> DataFrame:
    """Top ``n`` neighbours per item among those in its ``probes`` nearest cells, with exact cosines."""
    from cohortrec.operators.approx import cell_centres, nearest_cells
    cells = cut_lineage(nearest_cells(vectors, cell_centres(vectors, seed=seed), probes, dim, block_rows), "cells")
    left = cells.select("segment_id", "item_id", "cell").join(
        vectors.select("segment_id", "item_id", F.col("v").alias("a"), F.col("norm").alias("na")), ["segment_id", "item_id"])
    right = cells.where("place = 1").select("segment_id", "item_id", "cell").join(
        vectors.select("segment_id", "item_id", F.col("v").alias("b"), F.col("norm").alias("nb")),
        ["segment_id", "item_id"]).withColumnRenamed("item_id", "other_item_id")
    pairs = tiled_pairs(left, right, ["segment_id", "cell"], "item_id", "other_item_id", block_rows)
    return top_neighbours(pairs.where(F.col("item_id") != F.col("other_item_id"))
                          .select("segment_id", "item_id", "other_item_id", _cosine(dim).alias("similarity"))
                          .where(F.col("similarity") > 0), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Elements are cast to double and summed in index
# order, matching the Spark expression bit for bit.

def _dot_sql(a: str, b: str, dim: int = 10) -> str:
    return " + ".join(f"{a}[{i}]::DOUBLE * {b}[{i}]::DOUBLE" for i in range(1, dim + 1))


VECTORS_STEP = f"""
SELECT segment_id, item_id, features AS v, sqrt({_dot_sql('features', 'features')}) AS nrm
FROM prior_item_factors
WHERE features IS NOT NULL AND len(features) = 10
  AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))
  AND list_bool_or(list_transform(features, lambda x: x <> 0))
"""

SIMILARITY_STEP = f"""
SELECT * FROM (
  SELECT a.segment_id, a.item_id, b.item_id AS other_item_id,
         ({_dot_sql('a.v', 'b.v')}) / a.nrm / b.nrm AS similarity
  FROM vectors a JOIN vectors b ON a.segment_id = b.segment_id AND a.item_id <> b.item_id) t
WHERE similarity > 0
"""

SIMILARITY_STEPS = {"vectors": VECTORS_STEP, "similarity": SIMILARITY_STEP}

ITEM_SIMILARITY_SQL = with_steps(SIMILARITY_STEPS, "SELECT * FROM similarity")

ITEM_NEIGHBOURS_TOP_N_SQL = with_steps(SIMILARITY_STEPS, """
SELECT segment_id, item_id, rank::INTEGER AS rank, other_item_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, item_id
                               ORDER BY similarity DESC, other_item_id ASC) AS rank
  FROM similarity) t
WHERE rank <= 20""")
