"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

Every paragraph (line) is hashed to a vector by itself, and a document's
fingerprint is the sum of its paragraphs' vectors.  The order of paragraphs
therefore does not matter, and adding or removing one updates a fingerprint
without the rest of the text.

A vector has two parts.  Eight 64-bit digest lanes, summed modulo 2**64, decide
equality.  ``LANES`` 32-bit lanes, summed modulo 2**32, count the paragraph's
short byte runs with a hashed sign each; the angle between two such sums
estimates how much text two documents share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 256
#: Bytes of a run; a paragraph's last runs are shorter.
RUN = 8
EXACT = 8
BLOCK = 1 << 20


def vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Digest lanes and likeness lanes of a text; NULL is an empty text, which has one empty paragraph."""
    raw = (text or "").encode()
    paragraphs = raw.split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for p in paragraphs)
    exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(0, dtype=np.uint64)
    # Zeros between paragraphs keep runs from reaching into the next one.
    padded = np.frombuffer((b"\0" * RUN).join(paragraphs) + b"\0" * RUN, np.uint8)
    counts = np.zeros(2 * LANES)
    for at in range(0, len(padded) - RUN, BLOCK):
        part = np.ascontiguousarray(padded[at: at + BLOCK + RUN - 1])
        runs = np.lib.stride_tricks.sliding_window_view(part, RUN)[part[: len(part) - RUN + 1] > 0].view("<u8").ravel()
        mixed = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        counts += np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=2 * LANES)
    return exact, (counts[:LANES] - counts[LANES:]).astype(np.int64).astype("<u4")


def pack(exact: np.ndarray, lanes: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u8").tobytes() + lanes.astype("<u4").tobytes()).decode()


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: 8 * EXACT], "<u8"), np.frombuffer(raw[8 * EXACT:], "<u4")


def fingerprint_text(text: str | None) -> str:
    return pack(*vector(text))


def update(fingerprint: str, added: list[str] = (), removed: list[str] = ()) -> str:
    """The fingerprint after adding and removing whole paragraphs."""
    exact, lanes = (part.copy() for part in unpack(fingerprint))
    for paragraph in added:
        more = vector(paragraph)
        exact, lanes = exact + more[0], lanes + more[1]
    for paragraph in removed:
        less = vector(paragraph)
        exact, lanes = exact - less[0], lanes - less[1]
    return pack(exact, lanes)


def likeness(a: str, b: str) -> float:
    """Estimated share of text that two fingerprints have in common, 0 to 1; exactly 1 for equal ones.

    The estimate's standard error is about ``1 / sqrt(LANES)``.
    """
    if a == b:
        return 1.0
    x, y = (unpack(f)[1].view("<i4").astype(np.float64) for f in (a, b))
    both = x @ x + y @ y
    return float(np.clip(2 * (x @ y) / both, 0, 1)) if both else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text as base64; equal multisets of paragraphs have equal ones, NULL that of an empty text."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_text)

    return fingerprints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """:func:`likeness` of two fingerprint columns without NULLs."""

    @F.pandas_udf("double")
    def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return likenesses(a, b)
