"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context and only the reply is trained on.  As each example is a prefix of its
conversation, the formatted conversation is stored once and an example is a
triple of positions in it, so storage grows with the turns and not with their
square.  :func:`example_texts` spells the examples out where a trainer wants them.

A turn is written ``<s>role``, a line break, its text and ``</s>``.  Control
strings inside roles and texts get a backslash after their first character, and
one more if they already had some, so they can neither open nor close a turn and
come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(/?(?:s>|INST\]))"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, text, examples)`` with one row per conversation.

    ``examples`` lists each assistant turn's ``context_end`` (characters before
    its turn), ``reply_start`` (from 1) and ``reply_chars``.  Turns are taken in
    order of ``turn`` (NULL last), then role and text; repeated turns are kept.  A NULL role
    or text is empty.  Conversations without a reply have no examples.
    """
    said = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("said")).select(
        "*", F.concat(F.lit("<s>"), _escape_role(F.col("role")), F.lit("\n")).alias("head"), escape(F.col("said")).alias("body"))
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    piece = F.concat("head", "body", F.lit("</s>"))
    placed = said.select("id", F.row_number().over(order).alias("place"), piece.alias("piece"), "role",
                         F.char_length("head").alias("head_chars"), F.char_length("body").cast("bigint").alias("reply_chars"),
                         (F.sum(F.char_length(piece)).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.char_length(piece)).alias("context_end"))
    reply = F.struct("context_end", (F.col("context_end") + F.col("head_chars") + 1).alias("reply_start"), "reply_chars")
    return placed.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("role") == ASSISTANT, reply))).alias("examples"),
    ).select(F.col("id").alias(conversation), F.array_join("pieces.piece", "").alias("text"), "examples")


def examples(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per assistant turn: its number, the positions of its context and reply, and the reply as formatted."""
    each = formatted.select(conversation, "text", F.posexplode("examples").alias("example", "at"))
    return each.select(conversation, "example", "at.*", F.substring("text", F.col("at.reply_start"), F.col("at.reply_chars")).alias("reply"))


def example_texts(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every example spelled out: its context with the opening of the reply's turn, and the reply to learn."""
    each = formatted.select(conversation, "text", F.posexplode("examples").alias("example", "at"))
    return each.select(conversation, "example", F.substring("text", F.lit(1), F.col("at.reply_start") - 1).alias("context"),
                       F.substring("text", F.col("at.reply_start"), F.col("at.reply_chars")).alias("reply"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``, unescaped."""
    bodies = F.regexp_extract_all(text, F.lit(r"(?s)<s>(.*?)</s>"), F.lit(1))
    return F.transform(bodies, lambda b: F.struct(
        _unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substring(b, F.instr(b, "\n") + 1, F.char_length(b))).alias("text")))
