"""Strict and lenient typing of raw text columns. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from wayfarer.functions.columns import cast_columns, equality_flag, on_weekdays, parse_timestamp
from wayfarer.sources.tables import FIX_SCHEMA

TEXT = [("1", "7", "1.5", "2.5", "2009-01-01 10:00:00", "2009-01-01 10:00:05"),
        ("x", "7", "", "2.5", "2009", "2009-02-30 00:00:00")]


def test_lenient_cast_turns_bad_text_into_null(spark):
    df = spark.createDataFrame(TEXT, "a string, b string, c string, d string, e string, f string")
    rows = cast_columns(df, FIX_SCHEMA, lenient=True).collect()
    assert tuple(rows[0]) == (1, 7, 1.5, 2.5, dt.datetime(2009, 1, 1, 10), dt.datetime(2009, 1, 1, 10, 0, 5))
    assert tuple(rows[1]) == (None, 7, None, 2.5, None, None)


def test_strict_cast_fails_on_bad_text(spark):
    df = spark.createDataFrame(TEXT[1:], "a string, b string, c string, d string, e string, f string")
    with pytest.raises(Exception):
        cast_columns(df, FIX_SCHEMA).collect()


def test_strict_timestamp_parses_good_text(spark):
    df = spark.createDataFrame([("2009-03-08 02:30:00",)], "t string")
    assert df.select(parse_timestamp("t").alias("t")).first().t == dt.datetime(2009, 3, 8, 2, 30)


def test_equality_flag_and_day_sets(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2009, 3, 7)), (1, None, dt.datetime(2009, 3, 9))], "a int, b int, time timestamp_ntz")
    got = [(r.e, r.w) for r in df.select(equality_flag("a", "b").alias("e"), on_weekdays([6, 7]).alias("w")).collect()]
    assert got == [(True, True), (False, False)]
