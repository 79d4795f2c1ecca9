"""Licences of files, from notices inside them or from the nearest licence file above.

Whole files, blocks of lines such as headers, single lines and sentences are
compared with licence texts, standard headers and short notices by the cosine of
their TF-IDF vectors, with document frequencies of all words over all files.
SPDX tags are taken at their word.
A file without a notice of its own takes the licence of the closest directory,
going up, whose licence file has one.
"""

from __future__ import annotations

from importlib import resources
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortrec.llm.decontamination import words
from cohortrec.llm.sizes import broadcast_if_small
from cohortrec.session import cut_lineage

#: Notices as their licences ask for them or as they are commonly written.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
}
#: Titles of licences, on a line of their own; those of the GNU licences do not tell the version.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: The paragraphs of standard file headers that name the licence or are found in no other.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                  "with the License. You may obtain a copy of the License at",
    "GPL-2.0": _GNU.format("program", "General Public", "2"),
    "GPL-3.0": _GNU.format("program", "General Public", "3"),
    "LGPL-2.1": _GNU.format("library", "Lesser General Public", "2.1"),
    "LGPL-3.0": _GNU.format("library", "Lesser General Public", "3"),
    "AGPL-3.0": _GNU.format("program", "Affero General Public", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                    "products derived from this software without specific prior written permission.",
}
#: Openings of licences without a standard header; that of the BSD licences decides only where no other clause does.
OPENINGS = {
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                    "the following conditions are met:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction',
}
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*\(?([\w.+() -]*[\w.+])"
#: What is not part of a word, within a line.
_GAP = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-][\w.-]+)?$"


def licence_texts() -> dict[str, str]:
    """Full texts by licence.

    Those of AGPL-3.0, CC-BY-4.0 and CC-BY-NC-4.0 are put together from the
    sibling licences they share nearly all their words with.
    """
    folder = resources.files(__package__) / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = (texts["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
                         .replace("GNU General Public", "GNU Affero General Public"))
    shared = [p for p in texts["CC-BY-SA-4.0"].split("\n\n")
              if not any(only in p for only in ("BY-SA", "b. ShareAlike", "License You apply"))]
    texts["CC-BY-4.0"] = "\n\n".join(shared).replace("Attribution-ShareAlike", "Attribution").replace("Attribution and ShareAlike", "Attribution")
    texts["CC-BY-NC-4.0"] = texts["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0") + (
        " NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation."
        " for NonCommercial purposes only; and for NonCommercial purposes only.")
    return texts


def known_notices() -> list[tuple[int, str, str]]:
    """``(rank, license, text)`` of everything files are compared with; the lowest rank found in a file decides."""
    ranked = [licence_texts(), HEADERS, NOTICES, OPENINGS, TITLES]
    return [(min(rank, 2), name, text) for rank, texts in enumerate(ranked) for name, text in texts.items()]


def _passages(text: Column) -> Column:
    """The parts of a text that are compared, in lower case and without lines that only name the holder of the copyright.

    These are the whole text; blocks between empty lines or up to the end of a
    comment; paragraphs between lines without words; lines; and sentences,
    which may run over lines.
    """
    lowered = F.concat(F.lit("\n"), F.translate(text, ascii_uppercase, ascii_lowercase))
    plain = F.regexp_replace(lowered, rf"\n{_GAP}(?:copyright (?:\(c\)|©|\d|the |<)|\(c\) |© |all rights reserved)[^\n]*", "\n*")
    parted = F.regexp_replace(plain, r"(\n[ \t]*(?:#|//|\*|;|--|%)[^\n]*|\*/|-->)(?=\n[ \t]*[^\s#/*;%-])", "$1\n")
    return F.array_distinct(F.concat(
        F.array(plain), F.split(parted, r"\n[ \t\r]*(?=\n|\z)"), F.split(plain, rf"\n{_GAP}(?=\n|\z)"),
        F.split(plain, "\n"), F.split(plain, r"[.;:!?]\s")))


def _telling(weights: list[Row], least: float) -> list[str]:
    """Terms of which every passage at least that similar to a notice holds one.

    A passage with only some of a notice's terms is at most as similar as those
    terms' share of the notice's length, so the heaviest terms are taken until
    the rest alone could not be similar enough.
    """
    squares: dict[int, list[tuple[float, str]]] = {}
    for r in weights:
        squares.setdefault(r.notice, []).append(((r.uses * r.idf) ** 2, r.term))
    telling = set()
    for terms in squares.values():
        rest = total = sum(square for square, _ in terms)
        for square, term in sorted(terms, reverse=True):
            if rest < (least**2 - 1e-6) * total:
                break
            telling.add(term)
            rest -= square
    return sorted(telling)


def scan_notices(files: DataFrame, notices: list[tuple[int, str, str]] | None = None, least: float = 0.8,
                 key: str = "path", text: str = "text") -> DataFrame:
    """``(key, license, similarity)``: the best notice of each file that has one of at least ``least``.

    An SPDX tag comes first, then full licence texts, standard headers and short
    notices (``known_notices``).  Word weights come from the number of files with
    each word, over all files.  Ties go to the first licence by name.  Texts are
    read whole; NULL has no lines.
    """
    spark = files.sparkSession
    notices = known_notices() if notices is None else notices
    uses = (spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, rank int, license string, said string")
            .select("notice", "rank", "license", F.explode(words(F.col("said"))).alias("term"))
            .groupBy("notice", "rank", "license", "term").agg(F.count("*").alias("uses")))
    n_files = files.count()
    having = cut_lineage(files.select(F.explode(F.array_distinct(words(F.col(text)))).alias("term"))
                         .groupBy("term").agg(F.count("*").alias("files")), "words")
    # Above zero even for words that all files have: a notice may be in every file.
    idf = F.log((2.0 + n_files) / (1.0 + F.coalesce("files", F.lit(0))))
    weights = cut_lineage(uses.join(having, "term", "left").select(*uses.columns, idf.alias("idf")), "notices")
    telling = F.array(*map(F.lit, _telling(weights.collect(), least)))

    passages = (files.where(F.arrays_overlap(words(F.col(text)), telling))
                .select(F.col(key).alias("file"), F.posexplode(_passages(F.col(text))).alias("passage", "said"))
                .select("file", "passage", words(F.col("said")).alias("terms")).where(F.arrays_overlap("terms", telling)))
    counted = (passages.select("file", "passage", F.explode("terms").alias("term"))
               .groupBy("file", "passage", "term").agg(F.count("*").alias("times")))
    weighed = counted.join(broadcast_if_small(having), "term").withColumn("weight", F.col("times") * idf)
    lengths = (weighed.groupBy("file", "passage")
               .agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("length"), F.collect_list(F.struct("term", "weight")).alias("terms")))
    notice_lengths = weights.groupBy("notice").agg(F.sqrt(F.sum(F.pow(F.col("uses") * F.col("idf"), F.lit(2)))).alias("notice_length"))
    products = (lengths.select("file", "passage", "length", F.inline("terms")).join(F.broadcast(weights), "term")
                .groupBy("file", "passage", "length", "notice", "rank", "license")
                .agg(F.sum(F.col("weight") * F.col("uses") * F.col("idf")).alias("product"), F.count("*").alias("common"))
                .join(F.broadcast(notice_lengths), "notice"))
    likeness = F.least(F.col("product") / (F.col("length") * F.col("notice_length")), F.lit(1.0))
    # One word in common, such as a heading "License", names no licence.
    alike = products.where((likeness >= least) & (F.col("common") > 1)).select("file", "rank", (-F.round(likeness, 9)).alias("order"), "license")
    tag = F.regexp_replace(F.regexp_extract(F.col(text), SPDX_TAG, 1), "-(only|or-later)\\b", "")
    tagged = files.select(F.col(key).alias("file"), F.lit(-1).alias("rank"), F.lit(-1.0).alias("order"), tag.alias("license")).where("license != ''")
    found = alike.union(tagged).groupBy("file").agg(F.min(F.struct("rank", "order", "license")).alias("best"))
    # Written, as callers read the few files found more than once and the texts should be scanned only for this.
    return cut_lineage(found.select(F.col("file").alias(key), "best.license", (-F.col("best.order")).alias("similarity")), "licences")


def inherit_licenses(files: DataFrame, found: DataFrame, key: str = "path") -> DataFrame:
    """``(key, license, similarity, directory)`` for every file; the last names the directory a licence came from.

    A licence file (``LICENSE``, ``COPYING`` and the like) with a notice covers
    its directory and all below it.  Files with a notice keep their own; those
    with neither have NULLs.
    """
    path = F.col(key)
    folder, name = F.regexp_extract(path, "^(.*/)?([^/]*)$", 1), F.regexp_extract(path, "^(.*/)?([^/]*)$", 2)
    covered = (found.where(name.rlike(LICENCE_FILE)).select(folder.alias("above"), "license")
               .groupBy("above").agg(F.min("license").alias("inherited")))
    folders = files.select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/"))))
    nearest = (folders.select("folder", F.explode(above).alias("above")).join(covered, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest"))
               .select("folder", "nearest.above", "nearest.inherited"))
    own = files.select(path.alias(key), folder.alias("folder")).join(found, key, "left")
    inherited = F.col("license").isNull()
    return own.join(nearest, "folder", "left").select(
        key, F.coalesce("license", "inherited").alias("license"), "similarity", F.when(inherited, F.col("above")).alias("directory"))
