"""Typed rows from single CSV lines, with malformed lines set apart.

Each line is one record and is judged by itself, so a stray quote never swallows the lines
after it.  Fields are split and typed by column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navspark.functions.text import strip_ws

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def has_stray_quote(line: Column) -> Column:
    """Whether a quote is left once all fields that are wholly in quotes are taken out."""
    rest = F.regexp_replace(F.concat(F.lit(","), line), f",{_QUOTED}(?=,|\\z)", ",")
    return F.contains(rest, F.lit('"'))


def split_fields(line: Column) -> Column:
    """The fields of a line without stray quotes: NULL if empty, without their outer quotes."""
    # With a comma in front, each field is what follows a comma, the first one too.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f',({_QUOTED}|[^",]*+)'), 1)
    return F.transform(raw, lambda f: F.when(f.startswith('"'), _unquoted(f)).when(f != "", f))


def _unquoted(field: Column) -> Column:
    return F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))


def _typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; NULL if it isn't written as one."""
    if isinstance(kind, T.DoubleType):
        number = F.when(text.rlike(_NUMBER), text.try_cast(kind))
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(kind, T.LongType):
        return F.when(text.rlike(_NUMBER), text.try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(_DATE), text.try_cast(kind))
    return text


def parse_lines(lines: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """``lines`` with the values of its column ``line``, one column for each of ``fields``.

    ``problem`` is NULL for sound lines.  Else it is the first fault: ``quotes`` (one is unclosed
    or stands inside a field), ``fields`` (too few or too many) or ``value`` (no finite number, or
    no real date written YYYY-MM-DD); the line's values are NULL then and ``malformed_line`` has
    its text.  Lines that are NULL or only white space are left out.
    """
    rows = lines.where(strip_ws("line") != "").withColumn("_stray", has_stray_quote(F.col("line")))
    rows = rows.withColumn("_fields", F.when(~F.col("_stray"), split_fields(F.col("line"))))
    texts = [F.get("_fields", F.lit(i)) for i in range(len(fields))]
    rows = rows.withColumn(
        "_values", F.struct(*(_typed(text, f.dataType).alias(f.name) for text, f in zip(texts, fields, strict=True)))
    )
    misread = [text.isNotNull() & F.col("_values")[f.name].isNull() for text, f in zip(texts, fields, strict=True)]
    any_misread = misread[0]
    for one in misread[1:]:
        any_misread |= one
    problem = (
        F.when(F.col("_stray"), "quotes")
        .when(F.size("_fields") != len(fields), "fields")
        .when(any_misread, "value")
    )
    sound = F.col("problem").isNull()
    return rows.withColumn("problem", problem).select(
        *(F.col(c) for c in lines.columns if c != "line"),
        *(F.when(sound, F.col("_values")[f.name]).alias(f.name) for f in fields),
        "problem",
        F.when(~sound, F.col("line")).alias("malformed_line"),
    )
