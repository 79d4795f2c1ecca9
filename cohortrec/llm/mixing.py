"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often: target over
size.  Walking through the source, these expectations add up; with one random
offset per source, a document is taken once for each whole number its step
crosses.  Documents are walked by size, so the words taken miss the target by
little more than the source's longest document.  The walk is not a scan: sizes
are counted by group, prefix sums over the groups give each group's start, and
groups are small enough to be ranked on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Groups into which documents of one source and about one size are split, so that none grows large.
GROUPS = 4096
#: Two sizes fall in one class if they agree to about one part in this many.
SIZE_STEPS = 64
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn and share
    the total by weight.  No target passes ``most`` times its source's size;
    what is cut off is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("most", most * F.col("source_size").cast("double"))
    # Sources reach their limit in this order; the first one that does not sets the common rate.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    rated = (capped.withColumn("rate", (F.sum("source_size").over(everyone) - before) / left)
             .withColumn("rate", F.max(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))).over(everyone)))
    target = F.least(F.col("most"), F.coalesce(F.col("rate") * F.col("weight"), F.col("most")))
    return rated.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 42, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """``(document, size, source_size, target, copies)``; ``document`` holds the row's own columns.

    ``copies`` is how often the mix takes the row.  The same rows and seed give
    the same mix.  A NULL text has size 0; a source without words is not taken.
    """
    size_class = F.floor(SIZE_STEPS * F.log2(F.col("size") + 1))
    # A text source key, as NULL is a source of its own.
    sized = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), F.col(key).alias("key"),
                        word_count(F.col(text)).alias("size")).select(
        "*", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("name"),
        size_class.alias("class"), F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(GROUPS)).alias("group"))
    groups = cut_lineage(sized.groupBy("name", "class", "group").agg(
        F.first("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("words")), "sizes")

    def before(by: list[str], along: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*by).orderBy(along)) - F.col("n")

    classes = groups.groupBy("name", "class").agg(F.sum("n").alias("n")).select(
        "name", "class", before(["name"], "class").alias("class_start"))
    sources = groups.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights).select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("name"), "source_size", "target")
    starts = (groups.withColumn("start", before(["name", "class"], "group")).join(classes, ["name", "class"])
              .join(targets, "name")
              .select("name", "class", "group", (F.col("class_start") + F.col("start")).alias("start"), "source_size", "target"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("start") + F.row_number().over(Window.partitionBy("name", "class", "group").orderBy("size", "key"))
    crossed = F.floor(F.col("rank") * F.col("rate") + F.col("offset")) - F.floor((F.col("rank") - 1) * F.col("rate") + F.col("offset"))
    return (sized.join(starts, ["name", "class", "group"])
            .select("*", rate.alias("rate"), offset.alias("offset"), rank.alias("rank"))
            .select("document", "size", "source_size", "target", F.least(crossed, F.lit(MOST_COPIES)).alias("copies")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as :func:`mix` takes it."""
    taken = mix(docs, **options).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")
