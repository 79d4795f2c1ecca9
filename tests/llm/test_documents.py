"""Corpus operators against brute-force versions on small tables with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrec.llm import components, decontamination, fingerprints, mixing, order, rans, simhash, token_files, toxicity

SCHEMA = "doc_id bigint, text string, source string, size string, component_id string, document string"


def texts():
    rng = random.Random(7)
    words = ["river", "stone", "light", "Éclair", "ÖL", "garden", "the", "of", "and", "x1"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    # Odd rows: NULL, empty, white space only, copies, a near copy, control characters and a very long text.
    return made + [None, "", " \n\t ", made[0], made[0], made[1] + " river", "a\x00b  c\n \n d", " ".join(words * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "clash", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(spark, docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    marks = {i: simhash.simhash_text(t) for i, t in enumerate(texts())}
    lowest = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= 2 and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    assert {i: r.component_id for i, r in found.items()} == lowest
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(lowest.values()))
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    values = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 60, 7) for b in range(0, 60, 11)} | {rng.getrandbits(63) for _ in range(50)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    lowest = {v: v for v in values}
    for _ in values:
        lowest = {a: min(lowest[b] for b in values if (a ^ b).bit_count() <= 2) for a in values}
    assert {v: found.get(v, v) for v in values} == lowest


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_contamination_equals_scanning(spark, docs):
    items = [(1, "river stone light the of"), (2, None), (3, texts()[2]), (4, "!!"), (5, "the THE the"), (6, "never seen words")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    runs = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 3) if w else 0):
            runs.setdefault(tuple(w[i: i + 4]), set()).add(str(item))
    expected = Counter()
    for i, text in [*enumerate(texts()), (3, texts()[3])]:
        w, hit, named = split(text), set(), set()
        for run, of in runs.items():
            for at in range(len(w) - len(run) + 1):
                if tuple(w[at: at + len(run)]) == run:
                    hit.update(range(at, at + len(run)))
                    named |= of
        expected[i, len(w), len(hit), tuple(sorted(named))] += 1
    found = decontamination.contamination(docs, bench, size=4).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == expected
    assert decontamination.contamination(empty(spark), bench).count() == 0
    assert decontamination.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_missing_and_repeated_keys_when_dropping(spark):
    passage = "river stone light the of garden and x1 never seen"
    rows = [(None, "only one of its kind"), (None, passage), (7, "first text here today"), (7, "quite another text stands there now"),
            (8, None), (9, "first text here today"), (9, "first text here today")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows[:5], key=str)
    bench = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    assert sorted(map(tuple, decontamination.drop_contaminated(docs, bench).collect()), key=str) == sorted(rows[2:], key=str)
    hits = decontamination.contamination(docs, bench).where("n_hit > 0").select("doc_id", "n_words", "n_hit").collect()
    assert sorted(map(tuple, hits)) == [(None, 5, 10), (None, 10, 10)]  # rows that share a key share their hits


def test_next_texts(spark):
    rows = [(i * i, None if i == 3 else f"text {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    down = sorted(((i, t or "") for i, t in rows), reverse=True)
    expected = [(i, t, after[1]) for (i, t), after in zip(down, down[1:] + down[:1])]
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert sorted(map(tuple, order.with_next_text(docs).collect()), reverse=True) == expected
            assert order.with_next_text(docs.limit(0)).collect() == []
            assert [tuple(r) for r in order.with_next_text(docs.limit(1)).collect()] == [(0, "text 0", "text 0")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)


def test_proximity_allows_misplaced_words(spark):
    docs = spark.createDataFrame([(1, "alpha big beta gamma"), (2, "alpha one two three four beta gamma")], "doc_id bigint, text string")
    searched = decontamination.phrases(spark.createDataFrame([(1, "alpha beta gamma")], "item_id bigint, text string"))
    index = decontamination.postings(docs, searched)
    assert decontamination.occurrences(index, searched).count() == 0
    assert {r.doc for r in decontamination.occurrences(index, searched, slack=1).collect()} == {1}


def test_mix_meets_targets(spark, docs):
    mixed = mixing.mix(docs).select("document.doc_id", "document.source", "size", "source_size", "target", "copies").collect()
    assert len(mixed) == docs.count()
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts()[r.doc_id] or "")) and 0 <= r.copies <= 3 for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        rows = [r for r in mixed if r.source == source]
        assert sum(r["size"] for r in rows) == size and target <= 3 * size
        assert abs(sum(r["size"] * r.copies for r in rows) - target) <= 1.1 * max(r["size"] for r in rows) + 1
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mixed)
    assert mixing.take_mix(empty(spark)).count() == 0


def test_targets_reshare_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(78), "b": 3, "c": 30, None: 0}


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    assert read == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts())}
    index = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.token_index(spark, str(tmp_path / "ids")).collect())
    assert [i for _, i, _ in index] == sorted(i for _, i, _ in index)
    assert all(a[0] + a[2] == b[0] for a, b in zip(index, index[1:])) and index[0][0] == 0
    token_files.write_token_files(empty(spark), str(tmp_path / "none"))
    assert token_files.token_index(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, rans.BLOCK, rans.BLOCK + 1, 5 * rans.BLOCK + 77])
def test_rans_round_trip_and_checksum(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 50_000).astype("<u4")
    coded = rans.encode(ids)
    assert (rans.decode(coded) == ids).all()
    if n:
        with pytest.raises(ValueError):
            rans.decode(coded._replace(block_crc32=[c ^ 1 for c in coded.block_crc32]))


def test_fingerprints_ignore_order_and_follow_edits(spark, docs):
    a, b = "first line\nsecond line\nthird", "third\nfirst line\nsecond line"
    mark = fingerprints.fingerprint_text
    assert mark(a) == mark(b) != mark("first line\nsecond line")
    assert fingerprints.update(mark(a), removed=["third"]) == mark("first line\nsecond line")
    assert fingerprints.update(mark("third"), added=["first line", "second line"]) == mark(a)
    long = texts()[-1]
    half = long[: len(long) // 2]
    assert fingerprints.likeness(mark(long), mark(long)) == 1 and fingerprints.likeness(mark(half), mark(long)) > 0.5
    got = {r.doc_id: r.mark for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("mark")).collect()}
    assert got == {i: mark(t) for i, t in enumerate(texts())} and got[40] == got[41]


def test_likeness_of_long_repetitive_texts():
    for text in ("a" * 100_000, "the same line again\n" * 100_000):
        cut = text[: len(text) * 2 // 3] + "some other words"
        assert fingerprints.likeness(fingerprints.fingerprint_text(text), fingerprints.fingerprint_text(cut)) > 0.6


def test_toxicity_learns_unseen_forms(spark):
    # Made-up labels: toxic texts hold a word that begins with "grunk".
    rng = random.Random(1)
    syllables = ["ba", "de", "fi", "go", "lu", "me"]
    word = lambda: "".join(rng.choices(syllables, k=3))
    rows = []
    for i in range(600):
        said = [word() for _ in range(30)]
        if i % 3 == 0:
            said[rng.randrange(30)] = "grunk" + word()
        rows.append((i, " ".join(said), int(i % 3 == 0)))
    table = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = table.where("doc_id % 5 = 0 AND doc_id < 1000").select("toxic", model.score(F.col("text"), spark).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score < 0.5 for r in table.where("doc_id >= 1000").select(model.score(F.col("text"), spark).alias("score")).collect())
    untaught = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert table.where(untaught.score(F.col("text"), spark) >= 0.5).count() == 0


def test_rare_toxic_sequences_keep_their_odds(spark):
    # Made-up words: the hash of each ordinary one's start has the same last 21 bits as that of a sequence in "grunk".
    ordinary = "aabidlm aadsuom aaesets aboiloa abuuibt adobaom"
    rows = [(i, "grunk", 1) for i in range(3)] + [(i, ordinary, 0) for i in range(3, 40)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    features = toxicity.TextFeatures(toxicity.letter_odds(table.drop("toxic"), table.drop("text")))
    assert features("grunk")[0] > 0 > max(features(word)[0] for word in ordinary.split())
