"""Fixity audit of archive replicas with Merkle trees over byte ranges.

Every archived record is hashed.  A node of the first level covers the records
that start within ``RANGE`` bytes of a file, in order of offset; each node above
covers ``FANOUT`` times as many bytes, up to one root per file.  Two replicas are
compared from their roots down, and only ranges that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrec.session import cut_lineage

RANGE = 1 << 20
FANOUT = 256
#: Levels of ranges; the last one covers 16 TiB, more than any file.
LEVELS = 4


def _digest(children: DataFrame, place: str, span: int) -> DataFrame:
    listed = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), "digest")))
    line = F.transform("nodes", lambda n: F.concat_ws(":", n["place"], n["digest"]))
    return (children.groupBy("file", F.floor(F.col(place) / span).alias("range")).agg(listed.alias("nodes"))
            .select("file", "range", F.sha2(F.array_join(line, "\n"), 256).alias("digest")))


def merkle_tree(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> list[DataFrame]:
    """The tree's levels as written tables: records ``(file, offset, digest)`` first, then ranges, the roots last.

    ``records`` has one row for each record; one without content (NULL) hashes like an
    empty one.  Records that share a file and offset are one leaf, whose digest lists theirs.
    """
    hashed = records.select(F.col(file).alias("file"), F.col(offset).cast("bigint").alias("offset"),
                            F.sha2(F.coalesce(F.col(record).cast("binary"), F.lit(b"")), 256).alias("digest"))
    leaves = hashed.groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest"))
    levels = [cut_lineage(leaves, "records")]
    levels.append(cut_lineage(_digest(levels[0], "offset", RANGE), "ranges"))
    for _ in range(LEVELS - 1):
        levels.append(cut_lineage(_digest(levels[-1], "range", FANOUT), "ranges"))
    return levels


def _same(place: str) -> Column:
    """Whether rows aliased ``a`` and ``b`` have the same file and place; records may lack either, so NULLs are equal."""
    return F.col("a.file").eqNullSafe(F.col("b.file")) & F.col(f"a.{place}").eqNullSafe(F.col(f"b.{place}"))


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    both = ours.alias("a").join(theirs.alias("b"), _same(place), "full").where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
    return both.select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("file", place)],
                       F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))


def damaged_records(original: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """``(file, offset, damage, expected, found)`` for each place whose records differ between two trees.

    ``damage`` is ``changed``, ``missing`` (only in the original) or ``added``.
    Equal replicas, and empty ones, give no rows.
    """
    suspects = _differing(original[-1], replica[-1], "range").select("file", "range")
    for level in range(len(original) - 2, -1, -1):
        place, span = ("range", FANOUT) if level else ("offset", RANGE)
        within = F.floor(F.col(place) / span).alias("parent")
        parents = suspects.select("file", F.col("range").alias("parent"))
        opened = [tree[level].select("*", within).alias("a").join(parents.alias("b"), _same("parent"), "left_semi")
                  for tree in (original, replica)]
        found = _differing(*opened, place)
        suspects = found.select("file", place) if level else found
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return suspects.select("file", "offset", damage.alias("damage"), "expected", "found")
