"""Importance resampling against a plain version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from cohortrec.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, rank string, weight string, bucket string"


def features(text, buckets):
    words = WORD.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def drawn_plainly(docs, target, percent, least_words, seed, buckets):
    found = [(key, *features(text, buckets)) for key, text in docs]
    s, t = Counter(f for row in found for f in row[2]), Counter(f for text in target for f in features(text, buckets)[1])
    scale = (sum(s.values()) + buckets) / (sum(t.values()) + buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * scale)) for b in range(buckets)]
    rows = []
    for key, words, held in found:
        weight = sum(gain[f] for f in held) // len(held) if held else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, words, len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for place, row in enumerate(able[: len(able) * percent // 100], 1):
        row[5] = place
    return rows


@pytest.mark.parametrize("block", [1 << 24, 50])
def test_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    rng = random.Random(11)
    words = ["river", "Stone", "LIGHT", "Éclair", "garden", "the", "x1", "漢字", "a" * 3000, "_", "--", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "  ", texts[0], texts[0], "the river " * 4000]
    docs = list(enumerate(texts)) + [(None, texts[1]), (3, texts[3])]
    target = ["the river", None, "Stone-light"]
    rows = spark.createDataFrame([(*d, "clash", "clash", "clash") for d in docs], SCHEMA)
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, buckets=500)
    assert sorted(map(list, found.collect()), key=str) == sorted(drawn_plainly(docs, target, 30, 5, 7, 500), key=str)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one two", "", "", "")], SCHEMA)
    assert resampling.resample(none, some).collect() == []
    assert [r.rank for r in resampling.resample(some, none, 100, 1).collect()] == [1]


def test_joined_crc():
    pairs = [(b"a ", b"b"), (b"river ", b"stone" * 5000), (b"", b""), (b"x", b"")]
    first, second = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    joined = resampling.joined_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in pairs]
