"""Near-duplicate documents by SimHash, linked through an inverted index of fingerprint bytes.

A 64-bit fingerprint is eight positional bytes.  Two fingerprints at most two
bits apart differ in at most two of them, so they share at least six: that is
the number of matches a pair has to reach.  The index is therefore keyed by
every choice of six byte positions, which makes sharing a posting list the same
as reaching that count, and leaves two free bytes, so that no list can hold more
than 65,536 different fingerprints however many documents there are.  Inside a
list the bit distance is verified by looking up each value's neighbours, not by
comparing all pairs.  Copies of a text count as one fingerprint throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrec.llm.components import connected_components
from cohortrec.session import cut_lineage

SEED = 42
BLOCK = 1 << 16


def simhash_text(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text: bit ``i`` is set if it is set in over half of the shingle hashes.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words (or NULL)
    has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at: at + BLOCK].tolist(), ends[at: at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (bigint holding the 64 bits)."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _link_lists(free: list[tuple[int, ...]], distance: int):
    """Tie every fingerprint of a posting list to the smallest one it reaches in steps of ``distance`` bits.

    A list's fingerprints differ only in its free bytes, so a table over the
    values of those bytes finds all neighbours of a fingerprint directly.
    """
    width = 8 * distance
    masks = np.array([sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(width), k)])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.full(1 << width, np.iinfo(np.int64).max)
        for batch in batches:
            ties = [np.empty((0, 2), np.int64)]
            for choice, values in zip(batch["choice"], batch["fingerprints"]):
                values = np.sort(np.asarray(values, "<i8"))
                parts = values.view(np.uint8).reshape(-1, 8)
                rest = sum(parts[:, p].astype(np.int64) << (8 * i) for i, p in enumerate(free[choice]))
                near, label = rest[:, None] ^ masks, np.arange(len(values))
                while True:
                    table[rest] = label
                    lowest = table[near].min(1)
                    if (lowest == label).all():
                        break
                    label = lowest
                table[rest] = np.iinfo(np.int64).max
                ties.append(np.stack((values, values[label]), 1)[label != np.arange(len(values))])
            yield pd.DataFrame(np.concatenate(ties), columns=["u", "v"])

    return link


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(u, v)`` that connect distinct ``fingerprints (fingerprint)`` exactly as distances of ``max_bits`` do."""
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2: a posting list may leave at most two bytes free")
    free = list(combinations(range(8), max_bits))
    kept = [~sum(0xFF << (8 * p) for p in choice) & 0xFFFFFFFFFFFFFFFF for choice in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                                  for i, m in enumerate(signed)]))
    postings = fingerprints.select("fingerprint", entries.alias("key")).select("fingerprint", "key.*")
    lists = postings.groupBy("choice", "shared").agg(F.collect_list("fingerprint").alias("fingerprints"))
    return (lists.where(F.size("fingerprints") > 1).select("choice", "fingerprints")
            .mapInPandas(_link_lists(free, max_bits), "u bigint, v bigint").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Other columns
    of ``docs`` are not read; repeated rows stay repeated; texts without words
    are linked to each other like any equal fingerprints.
    """
    marked = cut_lineage(docs.select(F.col(key).alias("key"), simhash(F.col(text), shingle_words).alias("fingerprint")),
                         "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    chains = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    chained = (distinct.join(chains, distinct.fingerprint == chains.node, "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    lowest = chained.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = chained.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest key, a NULL key first.

    Keys may be NULL or repeated: rows with one key but different texts are documents of their own.
    """
    # The text's digest tells such rows apart; rows that are equal in both are copies.
    row_key = F.struct(F.col(key), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), row_key.alias("key"))
    found = near_duplicates(rows, "text", "key", shingle_words, max_bits)
    first = found.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.select("row", "key").join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
