"""Encounters equal a plain comparison of all fixes. The rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest

from wayfarer.plans import encounters as module
from wayfarer.plans.encounters import encounters
from wayfarer.sources.tables import FIX_SCHEMA

X, Y, START = -320_000.0, 4_460_000.0, datetime(2009, 5, 5, 22, 30)


def compared(rows, r=100.0):
    """Pairs of objects by comparing every fix with every other."""
    times = {}
    fixes = {row[1:5] for row in rows if None not in row[1:5]}
    for a, x, y, t in fixes:
        for b, u, v, later in fixes:
            if a != b and timedelta() <= later - t <= timedelta(hours=1) and (x - u) ** 2 + (y - v) ** 2 <= r * r:
                times.setdefault((min(a, b), max(a, b)), set()).add(t)
    return sorted((*pair, len({t.date() for t in at}), min(at), max(at)) for pair, at in times.items())


@pytest.mark.parametrize("rows_per_chunk", [100_000, 20])
def test_encounters_equal_all_pairs(spark, rows_per_chunk):
    draw = Random(5)
    # A logger that stays at one spot for days, and objects that pass it and each other.
    rows = [(1, 7, X + draw.randint(0, 9), Y, START + timedelta(minutes=7 * n), START) for n in range(500)]
    for n in range(400):
        oid, at = draw.randint(1, 12), START + timedelta(seconds=draw.randint(0, 200_000))
        rows.append((oid, oid, X + draw.randint(-900, 900), Y + draw.randint(-90, 90), at, START))
    rows += rows[:40] + [(3, 3, None, Y, START, START), (3, 3, X, Y, None, START), (4, 4, float("nan"), Y, START, START)]
    found = encounters(spark.createDataFrame(rows, FIX_SCHEMA), rows_per_chunk=rows_per_chunk)
    sound = [row for row in rows if row[2] == row[2]]
    assert sorted(tuple(r) for r in found.collect()) == compared(sound)


def test_an_hour_and_the_rim_are_included(spark):
    minutes = lambda m, s=0: START + timedelta(minutes=m, seconds=s)
    rows = [(1, 1, X, Y, minutes(0), START), (2, 2, X + 60, Y + 80, minutes(60), START), (3, 3, X, Y, minutes(60, 1), START), (4, 4, X - 101, Y, minutes(0), START)]
    found = encounters(spark.createDataFrame(rows, FIX_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 1, minutes(0), minutes(0)), (2, 3, 1, minutes(60), minutes(60))]
    assert encounters(spark.createDataFrame(rows[:1], FIX_SCHEMA)).count() == 0
    assert encounters(spark.createDataFrame([], FIX_SCHEMA)).count() == 0


def test_small_groups_are_compared_at_once_as_large_ones_are(spark, monkeypatch):
    rows = [(n, n, X + 500.0 * (n // 3), Y + 30.0 * (n % 3), START + timedelta(minutes=n % 3), START) for n in range(60)]
    fixes = spark.createDataFrame(rows, FIX_SCHEMA)
    monkeypatch.setattr(module, "met_in_group", None)
    assert sorted(tuple(r) for r in encounters(fixes).collect()) == compared(rows) and len(compared(rows)) == 60
