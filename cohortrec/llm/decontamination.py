"""Benchmark passages inside training documents, found through a positional inverted index.

The index holds a posting (term, document, position) for every training word that
also occurs in the benchmark.  A phrase is looked up from its rarest terms: their
postings, shifted by the terms' places in the phrase, must name the same start.
Only the starts that survive are checked for the phrase's other, frequent terms.
``slack`` lets terms stand a few words from their places, which turns the exact
phrase search into a proximity search.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.llm.sizes import broadcast_if_small
from cohortrec.session import cut_lineage

#: Runs of digits, ASCII letters (lower-cased before) and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The entry after a document's last word; its position is the document's length.
END = ""
RAREST = 2
DOC_HASHES = 1 << 20


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def phrases(items: DataFrame, size: int = 10, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(item, phrase, terms)``: every run of ``size`` words of an item, or all words of a shorter one.

    Equal runs share their ``phrase`` id, so each is searched once.
    """
    split = items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    terms = split.select("item", "words", starts.alias("at")).select("item", F.slice("words", F.col("at"), size).alias("terms"))
    return terms.select("item", F.xxhash64("terms").alias("phrase"), "terms").distinct()


def postings(docs: DataFrame, searched: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index ``(term, doc, position)`` of ``docs`` for the terms of ``searched`` phrases, as a written table.

    Every row of ``docs`` also has one ``END`` posting, even if its text is NULL or empty.
    """
    terms = searched.select(F.explode("terms").alias("term")).union(
        searched.sparkSession.createDataFrame([(END,)], "term string")).distinct()
    vocabulary = broadcast_if_small(cut_lineage(terms, "terms"))
    entries = F.posexplode(F.concat(words(F.col(text)), F.array(F.lit(END)))).alias("position", "term")
    found = docs.select(F.col(key).alias("doc"), entries).join(vocabulary, "term")
    return cut_lineage(found.select("term", "doc", "position"), "postings")


def occurrences(index: DataFrame, searched: DataFrame, slack: int = 0) -> DataFrame:
    """``(doc, phrase, start, size)`` of each phrase in the indexed documents.

    With ``slack`` 0 these are exact occurrences; otherwise each term may stand
    up to ``slack`` words before or after its place.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    places = searched.select("phrase", "terms").distinct().select(
        "phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.coalesce("frequency", F.lit(0)), "place"))
    places = cut_lineage(places.join(frequency, "term", "left").withColumn("rank", rank), "places")
    shifts = F.explode(F.array(*[F.lit(d) for d in range(-slack, slack + 1)]))

    rare = broadcast_if_small(places.where(F.col("rank") <= RAREST))
    starts = (index.join(rare, "term")
              .select("doc", "phrase", "size", "rank", (F.col("position") - F.col("place")).alias("near"), shifts.alias("shift"))
              .groupBy("doc", "phrase", "size", (F.col("near") + F.col("shift")).alias("start"))
              .agg(F.bit_or(F.when(F.col("rank") == 1, 1).otherwise(2)).alias("found"))
              .where(F.col("found") == F.when(F.col("size") == 1, 1).otherwise(3)).drop("found"))
    starts = cut_lineage(starts, "starts")

    # The other terms are looked up only in documents that share a hash with one that still has a start.  There are
    # at most DOC_HASHES hashes, however many documents, so the broadcast is bounded.
    hashed = F.pmod(F.xxhash64("doc"), F.lit(DOC_HASHES)).alias("hash")
    inside = index.where(F.col("term") != END).join(F.broadcast(starts.select(hashed).distinct()), hashed == F.col("hash"), "left_semi")
    wanted = (starts.join(places.where(F.col("rank") > RAREST).select("phrase", "place", "term"), "phrase")
              .select("*", shifts.alias("shift"))
              .withColumn("position", F.col("start") + F.col("place") + F.col("shift")))
    complete = F.bit_count(F.bit_or(F.expr("shiftleft(1L, place)"))) == F.first("size") - RAREST
    rest = (wanted.join(inside.withColumnRenamed("doc", "holder"), ["position", "term"]).where("doc <=> holder")
            .groupBy("doc", "phrase", "start", "size").agg(complete.alias("complete")).where("complete").drop("complete"))
    return starts.where(F.col("size") <= RAREST).select("doc", "phrase", "start", "size").union(rest)


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a phrase and ``items``
    lists the items with occurring phrases as sorted strings.  Texts are read
    whole; NULL has no words.  Rows that share a key share their hits.
    """
    if size > 60:
        raise ValueError("phrases have at most 60 words")
    searched = cut_lineage(phrases(items, size, item, item_text), "phrases")
    index = postings(docs, searched, key, text)
    found = cut_lineage(occurrences(index, searched), "occurrences")
    end, order = F.col("start") + F.col("size"), Window.partitionBy("doc").orderBy("start", "size")
    before = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    covered = F.greatest(end - F.greatest(before, F.col("start")), F.lit(0))
    hits = (found.select("doc", "start", "size").distinct().select("doc", covered.alias("covered"))
            .groupBy("doc").agg(F.sum("covered").alias("covered")))
    named = found.select("doc", "phrase").distinct().join(searched.select("phrase", "item"), "phrase")
    marks = (hits.select("doc", "covered", F.lit(None).alias("item")).union(named.select("doc", F.lit(0), "item"))
             .groupBy(F.col("doc").alias("holder"))
             .agg(F.sum("covered").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    lengths = index.where(F.col("term") == END).select("doc", F.col("position").cast("bigint").alias("n_words"))
    return (lengths.join(marks, F.expr("doc <=> holder"), "left")
            .select(F.col("doc").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **names) -> DataFrame:
    """``docs`` without those that hold a benchmark phrase; rows that share a key, NULL included, stay or go together."""
    hit = contamination(docs, items, key=key, **names).where("n_hit > 0").select(F.col(key).alias("hit_key")).distinct()
    return docs.join(hit, docs[key].eqNullSafe(hit["hit_key"]), "left_anti")
