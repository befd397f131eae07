"""Duplicate handling for fixes.

Two kinds of repeats reach the fixes table: exact copies of a row, and re-sent fixes that
differ only in ``received``. Grouping keys treat null as equal to null and NaN as equal to
NaN, which is the identity wanted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.sources.tables import FIX_COLUMNS, FIX_KEY


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; copies collapse on the map side before the shuffle."""
    return df.distinct()


def first_arrivals(fixes: DataFrame) -> DataFrame:
    """One row per fix ``(id, oid, lon, lat, time)`` with its earliest ``received``."""
    return fixes.groupBy(*FIX_KEY).agg(F.min("received").alias("received")).select(*FIX_COLUMNS)


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition equal on every key, null matching null."""
    return [left[k].eqNullSafe(right[k]) for k in keys]


def new_fixes(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Fixes of ``batch`` (first arrival within it) that ``target`` does not hold yet."""
    arrivals = first_arrivals(batch)
    known = target.select(*FIX_KEY)
    return arrivals.join(known, null_safe_match(arrivals, known, FIX_KEY), "left_anti")
