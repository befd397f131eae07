"""Curation keeps first arrivals and is idempotent; merging the same batch twice changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from wayfarer.operators.dedupe import first_arrivals
from wayfarer.plans.quality import curate, merge_batch
from wayfarer.sources.tables import FIX_SCHEMA

T = dt.datetime


def _fixes(spark, rows):
    return spark.createDataFrame(rows, FIX_SCHEMA)


ROWS = [
    (1, 7, 1.0, 2.0, T(2009, 1, 1), T(2009, 1, 1, 0, 1)),
    (1, 7, 1.0, 2.0, T(2009, 1, 1), T(2009, 1, 1, 0, 1)),
    (1, 7, 1.0, 2.0, T(2009, 1, 1), T(2009, 1, 3)),
    (1, 7, None, None, None, T(2009, 1, 2)),
    (1, 7, None, None, None, T(2009, 1, 1)),
    (2, 7, float("nan"), 2.0, T(2009, 1, 1), T(2009, 1, 5)),
    (2, 7, float("nan"), 2.0, T(2009, 1, 1), T(2009, 1, 4)),
]


def _set(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_first_arrival_per_fix(spark):
    got = _set(first_arrivals(_fixes(spark, ROWS)))
    assert got == sorted([
        (1, 7, 1.0, 2.0, T(2009, 1, 1), T(2009, 1, 1, 0, 1)),
        (1, 7, None, None, None, T(2009, 1, 1)),
        (2, 7, "nan", 2.0, T(2009, 1, 1), T(2009, 1, 4)),
    ], key=repr)


def test_curation_is_idempotent(spark, scratch):
    once = curate(_fixes(spark, ROWS), os.path.join(scratch, "a"))
    twice = curate(once, os.path.join(scratch, "b"))
    assert _set(once) == _set(twice)


def test_merge_adds_only_new_fixes_and_reruns_change_nothing(spark, scratch):
    path = os.path.join(scratch, "target")
    curate(_fixes(spark, ROWS[:3]), path)
    batch = _fixes(spark, ROWS[2:])
    after = _set(merge_batch(batch, path))
    again = _set(merge_batch(batch, path))
    assert after == again == _set(first_arrivals(_fixes(spark, ROWS)))
