"""Whiten embeddings: rotate them onto their principal components and give each unit variance.

Rows often repeat a vector.  Identical vectors are grouped first, so that each
distinct one is centred, multiplied and whitened once, with its number of copies
(or one) as its weight in the fit; the results are joined back to the rows.

Vectors are compared and summed as whole numbers, ``floor(SCALE * entry) + SHIFT``,
which makes equality, sums and deviations exact in any order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrec.llm.sizes import broadcast_if_small
from cohortrec.session import cut_lineage

SCALE = 64
SHIFT = 1_000_000
#: Rows of one vector that are joined in one place; a vector with more is copied for each further lot.
LOT = 100_000
#: An eigenvalue below this share of the largest one is rounding, not variance.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """``n`` fitted vectors with sums ``sums``; columns of ``components`` by falling ``variances``, out of ``total``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, rounded once."""
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT)


def usable(vector: Column) -> Column:
    """Whether a vector is filled and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def weighted_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Weight and weighted sum of ``vectors (x, weight)``, exact for whole numbers."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                weight = batch["weight"].to_numpy()
                part = np.append(weight @ np.stack(batch["x"]), weight.sum())
                total = part if total is None else total + part
        yield pd.DataFrame({"place": np.arange(len(total)), "total": total} if total is not None else {"place": [], "total": []})

    kind = vectors.schema["x"].dataType.elementType.simpleString()
    parts = vectors.mapInPandas(add, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    total = parts.toPandas().sort_values("place")["total"].to_numpy()
    return (int(round(total[-1])), total[:-1]) if len(total) else (0, total)


def weighted_covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of ``vectors (x, weight)``, centred before multiplying, with their weight ``n`` as divisor."""
    d = len(sums)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                centred = (n * np.stack(batch["x"]) - sums) / n
                total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pd.DataFrame({"row": np.arange(d), "products": list(total)})

    products = vectors.mapInPandas(multiply, "row int, products array<double>")
    cells = products.select("row", F.posexplode("products").alias("column", "product"))
    summed = cells.groupBy("row", "column").agg(F.sum("product").alias("product")).toPandas()
    covariance = np.zeros((d, d))
    covariance[summed["row"], summed["column"]] = summed["product"] / n
    return (covariance + covariance.T) / 2


def fit(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """The whitening of ``vectors (x, weight)``; None if there are none.  Directions without variance are left out."""
    n, sums = weighted_sums(vectors)
    if not n:
        return None
    variances, components = np.linalg.eigh(weighted_covariance(vectors, n, sums))
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > NO_VARIANCE * max(variances.max(initial=0), 0)][:most_components]
    return Whitening(n, sums, components[:, order], variances[order], float(variances.sum()))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", most_components: int = 16,
           count_copies: bool = False) -> DataFrame:
    """``(key, n, deviation, whitened, explained, identity_error)`` for every row with a usable vector.

    ``n`` is the fit's weight: of the distinct vectors, or of all rows with
    ``count_copies``.  ``deviation`` is the exact squared distance from the mean,
    times ``n`` squared.  ``whitened`` and ``explained`` (shares of the whole
    variance) have an entry for each component with variance, at most
    ``most_components``; if all vectors are equal they are empty.
    ``identity_error`` is how far the whitened vectors' covariance is from the
    identity at most.  Rows whose vector is NULL, empty or holds NULL or
    non-finite entries are left out; repeated keys stay repeated; vectors of
    different lengths raise an error.
    """
    spark = rows.sparkSession
    x = whole_numbers(F.col(vector))
    # A digest stands for the vector in later joins, so that rows need not carry theirs.
    marked = cut_lineage(rows.where(usable(F.col(vector)) & (F.size(vector) > 0)).select(F.col(key).alias("key"), x.alias("x"))
                         .select("key", "x", F.sha2(F.array_join(F.transform("x", lambda c: c.cast("string")), ","), 256).alias("digest")),
                         "vectors")
    groups = cut_lineage(marked.groupBy("digest").agg(F.first("x").alias("x"), F.count("*").alias("copies")), "distinct-vectors")
    vectors = groups.select("digest", "x", "copies", (F.col("copies") if count_copies else F.lit(1).cast("bigint")).alias("weight"))
    model = fit(vectors.select("x", "weight"), most_components)
    names = "deviation bigint, whitened array<double>"
    if model is None:
        return spark.createDataFrame([], rows.select(F.col(key)).schema).selectExpr(
            f"`{key}`", "0L n", "0L deviation", "array(0D) whitened", "array(0D) explained", "0D identity_error")

    def whitened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"])
            away = model.n * x - model.sums
            if (np.square(away, dtype=float).sum(1) > 2**62).any():
                raise OverflowError("squared deviations do not fit 64 bits")
            yield batch[["digest", "copies", "weight"]].assign(deviation=np.square(away).sum(1), whitened=list(model.whiten(x)))

    done = cut_lineage(vectors.mapInPandas(whitened, f"digest string, copies bigint, weight bigint, {names}"), "whitened")
    error = 0.0
    if len(model.variances):
        fitted = done.select(F.col("whitened").alias("x"), "weight")
        error = float(np.abs(weighted_covariance(fitted, *weighted_sums(fitted)) - np.eye(len(model.variances))).max())

    # Rows of a vector with many copies meet it in lots; at most one vector for every LOT rows has that many.
    lots = F.ceil(F.col("copies") / LOT)
    frequent = broadcast_if_small(groups.where(F.col("copies") > LOT).select("digest", lots.alias("lots")))
    dealt = marked.select("key", "digest").join(frequent, "digest", "left").withColumn(
        "lot", F.pmod(F.xxhash64("key"), F.coalesce("lots", F.lit(1))))
    copied = done.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("bigint"), lots - 1)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (dealt.join(copied, ["digest", "lot"])
            .select(F.col("key").alias(key), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    explained.alias("explained"), F.lit(error).alias("identity_error")))
