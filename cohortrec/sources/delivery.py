"""Usage deliveries as text lines, of which some may be damaged.

A delivery is a folder of UTF-8 text files, each with a header line.  A line holds
comma-separated fields in table order.  Texts stand in double quotes, with quotes
doubled and backslashes, line feeds and carriage returns written as ``\\\\``, ``\\n`` and
``\\r``, so a line is always one row; an empty field without quotes is NULL.

Every line is judged by itself.  Sound ones are typed; damaged ones keep their text
and the first of these reasons: ``broken_quote``, ``too_few_fields``, ``too_many_fields``,
``bad_value`` (a field that its column's type cannot hold).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One field, with the comma before it; lines are read with a comma put first.
FIELD = r',("(?:[^"]|"")*+"|[^",]*+)'


def _text(field: Column) -> Column:
    """The text of a quoted field; NULL if it is empty, as it is without quotes."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    # Between escaped backslashes, every backslash belongs to a line feed or carriage return.
    parts = F.transform(F.split(inner, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(field.startswith('"'), F.array_join(parts, "\\"))


def read_lines(spark: SparkSession, path: str, schema: T.StructType, key: str = "log_id") -> DataFrame:
    """``schema``'s columns, ``reason`` and ``line`` for each distinct line; damaged lines keep only ``key`` of the columns.

    ``key``, the first column, is NULL where a damaged line does not begin with a value of its type.
    """
    header = ",".join(schema.names)
    lines = spark.read.text(path).where(F.col("value") != header).distinct()
    led = F.concat(F.lit(","), F.col("value"))
    split = lines.select("value", led.rlike(rf"\A(?:{FIELD})*\z").alias("whole"), F.regexp_extract_all(led, F.lit(FIELD), F.lit(1)).alias("fields"))
    values, bad = {}, []
    for n, column in enumerate(schema.fields):
        field = F.get("fields", F.lit(n))
        is_text = isinstance(column.dataType, T.StringType)
        values[column.name] = _text(field) if is_text else field.try_cast(column.dataType)
        # An empty field is NULL; any other must be quoted for a text, and give a value for another type.
        bad.append((field != "") & (~field.startswith('"') if is_text else values[column.name].isNull()))
    count = len(schema.fields)
    reason = (F.when(~F.col("whole"), "broken_quote").when(F.size("fields") < count, "too_few_fields")
              .when(F.size("fields") > count, "too_many_fields").when(reduce(or_, bad), "bad_value"))
    judged = split.withColumn("reason", reason)
    sound = F.col("reason").isNull()
    first = F.substring_index("value", ",", 1).try_cast(schema[key].dataType)
    return judged.select(*[(F.when(sound, v).otherwise(first) if name == key else F.when(sound, v)).alias(name) for name, v in values.items()],
                         "reason", F.when(~sound, F.col("value")).alias("line"))


def ingest_lines(spark: SparkSession, path: str, schema: T.StructType, quarantine_path: str) -> tuple[DataFrame, dict[str, int]]:
    """:func:`read_lines` of a delivery, its damaged lines also written to ``quarantine_path``, and how many lines were read, kept and quarantined."""
    from cohortrec.session import cut_lineage
    rows = cut_lineage(read_lines(spark, path, schema), "delivery")
    damaged = rows.where(F.col("reason").isNotNull())
    damaged.select(schema.names[0], "reason", "line").write.parquet(quarantine_path)
    header = ",".join(schema.names)
    read = spark.read.text(path).where(F.col("value") != header).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return rows, {"read": read, "kept": rows.count() - quarantined, "quarantined": quarantined}
