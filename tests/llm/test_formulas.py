"""Fingerprint bits, copies in a mix, likeness to notices and letter odds against plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from cohortrec.llm import licenses, mixing, simhash, toxicity
from tests.llm.test_documents import SCHEMA, texts


def test_fingerprint_bits():
    for text in texts():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)
        assert simhash.simhash_text(text) & (2**64 - 1) == expected


def test_copies_are_boundaries_crossed(spark):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "clash", "clash", "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA)
    hashed = docs.selectExpr("doc_id", "pmod(xxhash64(doc_id, 42), 4096) AS shard",
                             "pmod(xxhash64(coalesce(concat('=', source), ''), 42), 1048576) / 1048576D AS offset").collect()
    mixed = mixing.mix(docs).select("document.doc_id", "document.source", "size", "source_size", "target", "copies").collect()
    shards, offsets = {r.doc_id: r.shard for r in hashed}, {r.doc_id: r.offset for r in hashed}
    expected = []
    for source in {r.source for r in mixed}:
        walk = sorted((math.floor(64 * math.log2(r["size"] + 1)), shards[r.doc_id], r["size"], r.doc_id, r.target / r.source_size)
                      for r in mixed if r.source == source)
        for step, (*_, doc_id, rate) in enumerate(walk):
            at = offsets[doc_id]
            expected.append((doc_id, min(3, math.floor((step + 1) * rate + at) - math.floor(step * rate + at))))
    assert Counter((r.doc_id, r.copies) for r in mixed) == Counter(expected)


def test_likeness_to_notices(spark):
    rng = random.Random(4)
    notices = [(2, "one", "alpha beta gamma delta alpha"), (2, "two", "gamma delta epsilon zeta")]
    vocabulary = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "river", "stone"]
    said = {str(i): " ".join(rng.choices(vocabulary, k=rng.randint(2, 8))) for i in range(60)}
    found = {r.path: r for r in licenses.scan_notices(
        spark.createDataFrame(list(said.items()), "path string, text string"), notices, least=0.7).collect()}
    files = Counter(w for text in said.values() for w in set(text.split()))
    weigh = lambda text: {w: n * math.log((2 + len(said)) / (1 + files[w])) for w, n in Counter(text.split()).items()}
    length = lambda weights: math.sqrt(sum(w * w for w in weights.values()))
    for path, text in said.items():
        own, best = weigh(text), (0, "")
        for _, name, notice in notices:
            other = weigh(notice)
            common = own.keys() & other.keys()
            if len(common) > 1:
                best = max(best, (sum(own[w] * other[w] for w in common) / length(own) / length(other), name))
        assert (path in found) == (best[0] >= 0.7)
        if path in found:
            assert (found[path].similarity, found[path].license) == (pytest.approx(best[0], abs=1e-8), best[1])


def test_letter_odds(spark):
    # Made-up words and labels; the last document has no label and counts only towards the shared sequences.
    docs = [(0, "Grunkol grunkal river", 1), (1, "grunkol stone", 1), (2, "river stone stones", 0), (3, "stone rivers", 0),
            (4, "grunt riverbed", None), (5, None, 0)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, toxic int")
    odds = toxicity.letter_odds(table.drop("toxic"), table.where("toxic IS NOT NULL").drop("text"))
    counts = {1: Counter(), 0: Counter(), None: Counter()}
    for _, text, label in docs:
        for word in set((text or "").lower().split()):
            padded = "^" * 7 + word + "$"
            counts[label].update(padded[i: i + 8] for i in range(len(word) + 1))
    longer, levels = {g for c in counts.values() for g in c}, {}
    for size in (5, 3, 1):
        levels[size] = Counter(g[-size:] for g in longer)
        longer = set(levels[size])

    def shared(gram, sizes=(5, 3, 1)):
        if not sizes:
            return 1 / len(levels[1])
        level, end = levels[sizes[0]], gram[-sizes[0]:]
        same = [n for g, n in level.items() if g[:-1] == end[:-1]]
        return (max(level[end] - 0.75, 0) + 0.75 * len(same) * shared(gram, sizes[1:])) / sum(same)

    for gram in counts[1] | counts[0]:
        probability, share = {}, {}
        for label in (1, 0):
            same = [n for g, n in counts[label].items() if g[:-1] == gram[:-1]]
            share[label] = len(same) / sum(same) if same else 1
            probability[label] = share[label] * shared(gram) + (max(counts[label][gram] - 1, 0) / sum(same) if same else 0)
        expected, default = math.log(probability[1] / probability[0]), math.log(share[1] / share[0])
        found = odds.find([gram])[0]
        assert found == pytest.approx(expected, abs=1e-5) if abs(expected - default) > 2e-6 else math.isnan(found)
