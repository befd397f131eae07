"""Typing and comparison helpers for raw columns.

Strict casts fail the query on text that does not parse (Spark's ANSI mode); lenient ones
turn it into null so that bad rows can be counted or set aside instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.geometry import col

# Whole-second wall-clock timestamps as uploads write them.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def cast_columns(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Name ``df``'s columns by position after ``schema`` and cast each to its type.

    Extra columns are dropped. Lenient casts give null where strict ones would fail;
    timestamps go through ``parse_timestamp``.
    """
    names = [*schema.fieldNames(), *[f"_extra{i}" for i in range(len(df.columns) - len(schema.fields))]]
    named = df.toDF(*names[: len(df.columns)])
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        is_text = isinstance(named.schema[f.name].dataType, T.StringType)
        if isinstance(f.dataType, T.TimestampNTZType) and is_text:
            out.append(parse_timestamp(c, lenient).alias(f.name))
        elif lenient:
            out.append(c.try_cast(f.dataType).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return named.select(*out)


def parse_timestamp(c, lenient: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ.

    Strict parsing fails on bad text. Lenient parsing first checks the shape, because the
    parser alone would accept a bare year, and returns null for impossible dates.
    """
    c = col(c)
    if not lenient:
        return F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(c, start, length).try_cast("int") for start, length in spans]
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


def equality_flag(a, b) -> Column:
    """True when ``a`` equals ``b``, false otherwise, including when either is null."""
    return F.coalesce(col(a) == col(b), F.lit(False))


def on_weekdays(days, t="time") -> Column:
    """Date of ``t`` falls on one of ``days`` (1 Monday .. 7 Sunday)."""
    return (F.weekday(F.to_date(col(t))) + F.lit(1)).isin([int(d) for d in days])
