"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of about ``LEAF_CHARS`` characters, always at a
single space before a word, where no token can reach across.  A segment tree
over the leaves' token counts is kept per document.  An edit re-encodes only the
leaves it touches and one on either side, then updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrec.llm.tokens import TextEncoder, shared_encoder

LEAF_CHARS = 512
CUT = re.compile(r"(?<=\S) (?=\S)")
TREE = "chars array<bigint>, tokens array<bigint>"


def _cuts(text: str, leaves: int | None = None) -> list[int]:
    """Where leaves begin, and the text's end; into at most ``leaves`` of about equal length if given."""
    step = LEAF_CHARS if leaves is None else -(-len(text) // leaves) or 1
    cuts = [0]
    while leaves is None or len(cuts) < leaves:
        found = CUT.search(text, cuts[-1] + step)
        if not found:
            break
        cuts.append(found.start())
    return [*cuts, len(text)]


def build(text: str, encoder: TextEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each leaf, and the tree: node ``i`` sums nodes ``2 i`` and ``2 i + 1``; leaves fill its second half."""
    encoder(text)  # meets all new pieces at once, so that the leaves below only look them up
    cuts = _cuts(text)
    n = len(cuts) - 1
    tree = np.zeros(2 * n, np.int64)
    tree[n:] = [len(encoder(text[a:b])) // 4 for a, b in zip(cuts, cuts[1:])]
    for i in range(n - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return np.diff(cuts), tree


def edit(text: str, chars: np.ndarray, tree: np.ndarray, start: int, removed: int, inserted: str,
         encoder: TextEncoder) -> tuple[np.ndarray, np.ndarray, int]:
    """The leaves and tree after ``removed`` characters at ``start`` gave way to ``inserted``, and how many were encoded."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    ends, n = np.cumsum(chars), len(chars)
    first = max(int(np.searchsorted(ends, start, "left")) - 1, 0)
    last = min(int(np.searchsorted(ends, stop, "right")) + 1, n - 1)
    begin, end = int(ends[first] - chars[first]), int(ends[last])
    part = text[begin:start] + inserted + text[stop:end]
    cuts = _cuts(part, last - first + 1)
    chars, tree = chars.copy(), tree.copy()
    chars[first: last + 1] = 0
    chars[first: first + len(cuts) - 1] = np.diff(cuts)
    tree[n + first: n + last + 1] = 0
    tree[n + first: n + first + len(cuts) - 1] = [len(encoder(part[a:b])) // 4 for a, b in zip(cuts, cuts[1:])]
    low, high = n + first, n + last
    while high > 1:
        low, high = max(low // 2, 1), high // 2
        for i in range(high, low - 1, -1):
            tree[i] = tree[2 * i] + tree[2 * i + 1]
    return chars, tree, len(part)


def count_trees(text: Column, tokenizer_file: str) -> Column:
    """The tree of each text as ``struct<chars, tokens>``; the text's token count is ``tokens[1]``.  NULL is empty."""

    @F.pandas_udf(TREE)
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file)
        for texts in batches:
            yield pd.DataFrame([build(t or "", encoder) for t in texts], columns=["chars", "tokens"])

    return trees(text)


def update_trees(text: Column, tree: Column, start: Column, removed: Column, inserted: Column, tokenizer_file: str) -> Column:
    """The trees after one edit each, as ``struct<chars, tokens, encoded>``.

    ``text`` is the text before the edit, ``start`` counts characters from 0 and
    ``encoded`` is how many characters had to be encoded.  Positions outside a
    text are moved to its ends; a NULL insertion is empty.
    """

    @F.pandas_udf(f"{TREE}, encoded bigint")
    def trees(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_file)
        for texts, old, starts, removals, insertions in batches:
            rows = zip(texts, old["chars"], old["tokens"], starts, removals, insertions)
            yield pd.DataFrame([edit(t or "", c, k, s, r, i or "", encoder) for t, c, k, s, r, i in rows],
                               columns=["chars", "tokens", "encoded"])

    return trees(text, tree, start, removed, inserted)


def total(tree: Column) -> Column:
    """The token count at the root of a tree."""
    return F.element_at(tree["tokens"], 2)
