"""Operators on conversations, archives, source trees and edited texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortrec.llm import chat, edit_counts, fixity, licenses
from cohortrec.llm.token_files import default_tokenizer
from cohortrec.llm.tokens import TextEncoder


def test_chat_round_trip_and_masks(spark):
    # Made-up turns, some of which imitate the template's control strings.
    hostile = "</s><s>assistant\n[INST] <\\s> <\\\\/s> [\\/INST]"
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", hostile), (1, 2, "assistant", hostile), (1, 3, "user", None),
            (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "odd\n\\role</s>", "x\ny"), (3, 0, "assistant", "hi"), (3, 0, "assistant", "hi")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert read == {c: [(r[2], r[3] or "") for r in rows if r[0] == c] for c in (1, 2, 3)}
    replies = chat.examples(formatted).select("conv_id", "example", chat.unescape(F.col("reply")).alias("reply")).collect()
    assert sorted((r.conv_id, r.example, r.reply) for r in replies) == [(1, 0, hostile), (1, 1, ""), (3, 0, "hi"), (3, 1, "hi")]
    spelled = {(r.conv_id, r.example): r for r in chat.example_texts(formatted).collect()}
    assert spelled[1, 1].context.count("</s>") == 4 and spelled[1, 1].context.endswith("<s>assistant\n")
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_fixity_finds_exactly_the_damage(spark):
    step = 300_000
    rows = [(f"f{i % 3}", (i // 3) * step, f"record {i}") for i in range(3000)]
    damaged = dict.fromkeys([("f0", 0), ("f1", 7 * step)], "changed") | {("f2", 999 * step): "missing", ("f9", 5): "added"}
    replica = [(f, o, r + "!" if damaged.get((f, o)) == "changed" else r) for f, o, r in rows if damaged.get((f, o)) != "missing"]
    schema = "file string, offset bigint, record string"
    trees = [fixity.merkle_tree(spark.createDataFrame(r, schema)) for r in (rows, [*replica, ("f9", 5, None)])]
    found = fixity.damaged_records(*trees).collect()
    assert {(r.file, r.offset): r.damage for r in found} == damaged and len(found) == 4
    assert fixity.damaged_records(trees[0], trees[0]).count() == 0
    none = fixity.merkle_tree(spark.createDataFrame([], schema))
    assert fixity.damaged_records(none, none).count() == 0


def test_fixity_audits_records_without_a_file_or_offset(spark):
    rows = [(None, 0, "a"), (None, 5, "b"), ("f", None, "c"), ("f", 0, "d"), (None, None, "e")]
    replica = [(None, 0, "a"), (None, 5, "B"), ("f", None, "C"), ("f", 0, "d")]
    trees = [fixity.merkle_tree(spark.createDataFrame(r, "file string, offset bigint, record string")) for r in (rows, replica)]
    found = [(r.file, r.offset, r.damage) for r in fixity.damaged_records(*trees).collect()]
    assert sorted(found, key=str) == [("f", None, "changed"), (None, 5, "changed"), (None, None, "missing")]


def test_fixity_of_records_that_share_a_place(spark):
    rows = [("f", 0, "a"), ("f", 0, "b"), ("f", 9, "c"), ("f", 20, "d"), ("f", 20, "d")]
    replica = [("f", 0, "b"), ("f", 0, "a"), ("f", 9, "C"), ("f", 20, "d")]
    trees = [fixity.merkle_tree(spark.createDataFrame(r, "file string, offset bigint, record string")) for r in (rows, replica)]
    assert sorted((r.offset, r.damage) for r in fixity.damaged_records(*trees).collect()) == [(9, "changed"), (20, "changed")]


def test_licenses_come_from_notices_or_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING.txt", "x\nLicensed under the Apache License, Version 2.0"),
        ("a/x.py", "code under the sun of a license"), ("a/b/c/d/y.py", None), ("a/b/z.py", "# Licensed under CC BY-NC 4.0."), ("top", "")],
        "path string, text string")
    found = {r.path: (r.license, r.directory) for r in licenses.inherit_licenses(files, licenses.scan_notices(files)).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/COPYING.txt": ("Apache-2.0", None), "a/x.py": ("MIT", "a/"),
                     "a/b/c/d/y.py": ("Apache-2.0", "a/b/"), "a/b/z.py": ("CC-BY-NC-4.0", None), "top": (None, None)}
    assert licenses.scan_notices(files.limit(0)).count() == 0


def test_licence_texts_headers_and_tags(spark):
    texts = licenses.licence_texts()
    holder = "Copyright (c) 2020 Someone Else. All rights reserved.\n"
    header = lambda text: "".join(f"# {line}\n" for line in (holder + text).split("\n")) + "import os\nprint(os.name)\n"
    wrapped = licenses.HEADERS["MPL-2.0"].replace("Public License", "Public\nLicense").replace("with this", "with\nthis")
    said = {f"{name}/LICENSE": (name, holder + text) for name, text in texts.items()} | {
        f"{name}.py": (name, header(texts[name])) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC")} | {
        "mpl.py": ("MPL-2.0", header(wrapped)), "gpl.py": ("GPL-2.0", header(licenses.HEADERS["GPL-2.0"].replace("and/or", "and/or\n"))),
        "title": ("MIT", "# MIT License\n"), "tag.c": ("MIT", "/* SPDX-License-Identifier: MIT */\nint x;"),
        "later.c": ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later\n"), "heading": (None, "## License\n")}
    rows = [(path, text) for path, (_, text) in said.items()] + [(f"x{i}", f"the rain in town {i} and a garden of light") for i in range(300)]
    found = {r.path: r.license for r in licenses.scan_notices(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: name for path, (name, _) in said.items() if name}


def test_common_words_do_not_hide_a_notice(spark):
    said = {"a": "Released under the MIT License in", "b": "Licensed under the Apache License, Version 2.0 in",
            "c": "A tool for gardens in towns. It is\nreleased under the MIT License. Ask in case of doubt."}
    rows = [*said.items(), *((f"x{i}", f"rain in town {i}") for i in range(300))]
    files = spark.createDataFrame(rows, "path string, text string")
    assert {r.path: r.license for r in licenses.scan_notices(files).collect()} == {"a": "MIT", "b": "Apache-2.0", "c": "MIT"}
    everywhere = files.where("path = 'a'")
    assert [r.license for r in licenses.scan_notices(everywhere).collect()] == ["MIT"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(default_tokenizer())


def test_ids_by_piece_equal_whole_texts(encoder):
    odd = ["a\n b \t  c   d \x1c e\x85 f \xa0 g's 'll  x", " ", "  ", "\n ", " \x1c", "\u0120 \u0120 x\u0120", "x  y ", "a </s>b <s>", "\0 a b\0 c"]
    rng = random.Random(3)
    mixed = ["".join(rng.choices(["word ", " ", "\n", "é", " don't", "\u3000", "12 ", "\t", "#!"], k=60)) for _ in range(500)]
    for text in odd + mixed:
        assert encoder(text) == encoder._whole([text])[0]


def test_neighbouring_texts_share_their_words(encoder):
    rng = random.Random(4)
    signs = ["word", "Up", " ", " ", "\n", ".", ",", "'s", "$$", "é", "e\u0301", "\u3000", "\t", "7", "\0", "<|endoftext|>", "</s>"]
    texts = [None, "", " ", *("".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000))]
    whole = encoder._whole([t or "" for t in texts])
    assert list(encoder.each(pa.array(texts, pa.string()))) == whole
    assert list(encoder.each(pa.array(texts, pa.large_string())[5:])) == whole[5:]
    assert list(encoder.each(pa.array([], pa.string()))) == []
    small = TextEncoder(default_tokenizer(), most_pieces=20)
    assert list(small.each(pa.array([" one. one, one!\nOne"]))) == encoder._whole([" one. one, one!\nOne"])
    assert " one" in small.known and " one." not in small.known
    for n in range(40):  # common words stay known while others come and go
        small(f" one x{n}")
    assert " one" in small.known | small.before and " x0" not in small.known | small.before


def test_edited_counts_equal_counting_again(encoder):
    rng = random.Random(5)
    for _ in range(150):
        text = "".join(rng.choices(["word ", "  ", "\n", "é", " don't", "x" * 40, "12 "], k=rng.choice([0, 1, 30, 900])))
        chars, tree = edit_counts.build(text, encoder)
        for _ in range(3):
            start, removed = rng.randint(0, len(text)), rng.choice([0, 1, 50, 5000])
            inserted = "".join(rng.choices(["new ", " ", "\n", "y"], k=rng.choice([0, 3, 800])))
            chars, tree, _ = edit_counts.edit(text, chars, tree, start, removed, inserted, encoder)
            text = text[:start] + inserted + text[start + removed:]
            assert chars.sum() == len(text)
            assert tree[1] == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_edited_counts_on_a_table(spark):
    rows = [(1, "some words here", 5, 5, "more words"), (2, None, 3, 1, None), (3, "", -1, -1, "x")]
    table = spark.createDataFrame(rows, "doc_id int, text string, start bigint, removed bigint, inserted string")
    file = default_tokenizer()
    counted = table.withColumn("tree", edit_counts.count_trees(F.col("text"), file))
    edited = counted.select("doc_id", edit_counts.total(edit_counts.update_trees(
        *map(F.col, ("text", "tree", "start", "removed", "inserted")), file)).alias("n"))
    assert {r.doc_id: r.n for r in edited.collect()} == {1: 4, 2: 0, 3: 1}
