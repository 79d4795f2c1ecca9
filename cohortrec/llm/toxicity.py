"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary text.

Both models predict a word's next letter from the ``ORDER - 1`` letters before it.
Their own counts come from labelled documents; what they have not seen is filled
in from shared backoff counts, gathered over every document: in how many
different longer contexts a letter sequence occurs.  Rare words, and words built
from known parts, therefore get sensible odds from either model.

A word's odds are the difference of its two log-likelihoods.  A document's score
compares the models per letter over its whole length and over its most toxic
words, as one insult in a long text still counts.  A logistic curve fitted on
labelled documents that the counts did not use turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.session import cut_lineage

ORDER = 8
#: Lengths of the shared backoff sequences, longest first.
SHARED = (5, 3, 1)
DISCOUNT = 0.75
#: Taken off the labelled counts: what only one document shows tells nothing about its class.
OWN_DISCOUNT = 1.0
#: Labelled documents used, at most, spread evenly by a hash of their key; they bound what is sent to tasks.
LABELLED_ROWS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")
START, STOP = "^", "$"
#: Odds above which a word counts towards a document's toxic words.
MARKED = 4.0
MOST_WORDS = 1_000_000


def _sequences(words: DataFrame) -> DataFrame:
    """``(gram, toxic, ordinary)``: each letter with the ``ORDER - 1`` before it, counted in documents of both classes."""
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(STOP))
    at = F.explode(F.sequence(F.lit(1), F.char_length("word") + 1))
    return (words.select("toxic", "ordinary", padded.alias("padded"), at.alias("at"))
            .groupBy(F.substring("padded", F.col("at"), F.lit(ORDER)).alias("gram"))
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _shared_probabilities(grams: DataFrame) -> DataFrame:
    """``(gram, shared)``: probability of each sequence's last letter from the shared counts of shorter sequences."""
    levels, longer = [], grams.select("gram")
    for size in SHARED:
        counts = longer.groupBy(F.substring("gram", -size, size).alias("gram")).agg(F.count("*").alias("n"))
        levels.append((size, counts))
        longer = counts
    letters = longer.select(F.substring("gram", -1, 1).alias("letter")).distinct().count()
    probability = None
    for size, counts in reversed(levels):
        before = F.substring("gram", 1, size - 1)
        totals = counts.groupBy(before.alias("before")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        level = counts.withColumn("before", before).join(totals, "before")
        if probability is None:
            level = level.withColumn("lower", F.lit(1.0 / max(1, letters)))
        else:
            short, lower = probability
            level = level.withColumn("end", F.substring("gram", -short, short)).join(lower, "end")
        shared = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")
        probability = size, level.select(F.col("gram").alias("end"), shared.alias("lower"))
    size, lower = probability
    return (grams.select("gram", F.substring("gram", -size, size).alias("end")).join(lower, "end")
            .select("gram", F.col("lower").alias("shared")))


class LetterOdds:
    """Log-odds (toxic over ordinary) of letter sequences, each under its own 64-bit hash.

    Even among ten million sequences, the chance that any two share a hash is below one in 100,000.
    """

    def __init__(self, hashes: np.ndarray, odds: np.ndarray):
        order = np.argsort(hashes)
        # The last entry stands for nothing: every search ends at an entry.
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.odds = np.append(odds[order], np.float32(np.nan))

    def find(self, sequences: list[str]) -> np.ndarray:
        """The odds of each sequence, NaN for those without an entry."""
        from xxhash import xxh64_intdigest

        wanted = np.fromiter((xxh64_intdigest(s.encode(), 42) for s in sequences), np.uint64, len(sequences))
        at = np.searchsorted(self.hashes, wanted)
        return np.where(self.hashes[at] == wanted, self.odds[at], np.nan).astype(np.float64)


def letter_odds(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> LetterOdds:
    """The odds of every letter sequence in ``labels`` that differ from those of the letters before its last.

    The whole corpus gives the shared counts; ``labels`` (at most
    ``LABELLED_ROWS`` rows) give those of the two models.
    """
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(labels.select(F.col(key).alias("key"), F.col(label).alias("label"))), "key", "left")
    found = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
    words = (marked.select("label", found.alias("word")).groupBy("word")
             .agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("toxic"),
                  F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("ordinary")))
    grams = cut_lineage(_sequences(words), "letters")
    own = grams.where("toxic + ordinary > 0").withColumn("before", F.substring("gram", 1, ORDER - 1))
    totals = own.groupBy("before").agg(*[f(F.when(F.col(c) > 0, F.col(c))).alias(f"{c}_{n}") for c in ("toxic", "ordinary")
                                         for n, f in (("total", F.sum), ("kinds", F.count))])

    def share(c: str) -> Column:
        return F.coalesce(OWN_DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total"), F.lit(1.0))

    def probability(c: str) -> Column:
        kept = F.greatest(F.col(c) - OWN_DISCOUNT, F.lit(0.0)) / F.col(f"{c}_total")
        return F.coalesce(kept, F.lit(0.0)) + share(c) * F.col("shared")

    before = F.log(share("toxic") / share("ordinary"))
    seen = own.join(_shared_probabilities(grams), "gram").join(totals, "before").select(
        F.xxhash64("gram").alias("hash"), F.log(probability("toxic") / probability("ordinary")).alias("odds"), before.alias("default"))
    unseen = totals.select(F.xxhash64("before").alias("hash"), before.alias("odds"), F.lit(0.0).alias("default"))
    # A sequence is left out only where its odds are, but for rounding, those that a search falls back to.
    told = seen.union(unseen).where(F.abs(F.col("odds") - F.col("default")) >= 1e-6)
    rows = told.select("hash", F.col("odds").cast("float").alias("odds")).toArrow()
    return LetterOdds(rows["hash"].to_numpy().view(np.uint64), rows["odds"].to_numpy())


class TextFeatures:
    """What the models say about a text, as numbers for the logistic curve; remembers the words it has met."""

    def __init__(self, table: LetterOdds):
        self.table = table
        self.known: dict[str, float] = {}

    def _odds(self, words: list[str]) -> list[float]:
        sequences = [padded[at: at + ORDER] for padded in (START * (ORDER - 1) + w + STOP for w in words)
                     for at in range(len(padded) - ORDER + 1)]
        odds = self.table.find(sequences)
        unseen = np.flatnonzero(np.isnan(odds))
        odds[unseen] = np.nan_to_num(self.table.find([sequences[i][:-1] for i in unseen]))
        return np.add.reduceat(odds, np.cumsum([0, *(len(w) + 1 for w in words[:-1])])).tolist()

    def __call__(self, text: str | None) -> list[float]:
        words = LETTERS.findall((text or "").lower())
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        if new := list(set(words).difference(self.known)):
            self.known.update(zip(new, self._odds(new)))
        odds = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
        top = np.sort(odds)[:-4:-1]
        letters = sum(map(len, words)) + len(words)
        return [odds.sum() / max(1, letters), top[1] if len(top) > 1 else 0.0, top.sum(),
                np.maximum(odds - MARKED, 0).sum(), np.log1p(len(words))]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (p - y) + ridge * weights)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Letter odds and the weights of a text's features, the constant last."""

    table: LetterOdds
    weights: np.ndarray

    def score(self, text: Column, spark: SparkSession) -> Column:
        """Probability between 0 and 1 that a text is toxic; NULL is scored like an empty text."""
        shared, weights = spark.sparkContext.broadcast(self.table), self.weights

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features = TextFeatures(shared.value)
            for texts in batches:
                x = np.array([[*features(t), 1.0] for t in texts]).reshape(-1, len(weights))
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

        return scores(text)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on the labelled rows of ``docs``: three quarters give the models' counts, the rest the logistic curve.

    ``labels (key, label)`` hold 0 or 1; NULLs are left out.  Without usable
    labels every score is near 0.
    """
    spark, hashed = docs.sparkSession, F.xxhash64(key)
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label).distinct()
    labels = cut_lineage(labels.orderBy(hashed, key).limit(LABELLED_ROWS), "labels")
    curve = F.pmod(hashed, F.lit(4)) == 0
    table = letter_odds(docs, labels.where(~curve), key, text, label)
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(shared.value)
        for texts in batches:
            yield pd.Series([features(t) for t in texts])

    rows = (docs.select(key, text).join(F.broadcast(labels.where(curve)), key)
            .select(described(F.col(text)).alias("features"), F.col(label).alias("label")).toArrow())
    if not rows.num_rows:
        return ToxicityModel(table, np.array([0.0] * 5 + [-30.0]))
    x = np.array(rows["features"].to_pylist())
    middle, spread = x.mean(0), x.std(0) + 1e-9
    weights = _logistic(np.c_[(x - middle) / spread, np.ones(len(x))], rows["label"].to_numpy().astype(float))
    slopes = weights[:-1] / spread
    return ToxicityModel(table, np.append(slopes, weights[-1] - slopes @ middle))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``most`` or more, by a model fitted on their labelled rows."""
    return docs.where(fit(docs, labels, key, text).score(F.col(text), docs.sparkSession) < most)
