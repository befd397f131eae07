"""Sums within several radii equal a comparison of all pairs. The points are made up."""

from __future__ import annotations

from collections import Counter
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geometry import offsets_within
from wayfarer.operators import rings, skew
from wayfarer.operators.rings import ring_sums, sums_within

RADII = [100.0, 200.0, 500.0]


def points(n, seed):
    draw = Random(seed)
    spread = [(draw.uniform(-1500, 1500), draw.uniform(-1500, 1500)) for _ in range(n)]
    dense = [(float(draw.randrange(60)), float(draw.randrange(60))) for _ in range(n)]
    rim = [(60.0, 80.0), (160.0, -120.0), (300.0, 400.0), (0.0, 100.0), (-400.0, 0.0), (0.0, 0.0)]
    odd = [(None, 1.0), (float("nan"), 0.0), (float("inf"), 0.0), (1e17, 1e17), (1e17, 1e17 + 16), (1e12, 5.0), (1e12 + 99, 5.0), (4e9, 4e9), (4e9 + 300, 4e9 - 400)]
    return list(dict.fromkeys(spread + dense + rim + odd))


def brute(left, right):
    sound = lambda p: all(v is not None and isfinite(v) for v in p[:2])
    out = Counter()
    for a in filter(sound, left):
        for *b, month, weight in filter(sound, right):
            apart = (a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])
            for k, r in enumerate(RADII):
                if apart <= r * r:
                    out[(*a, month, k)] += weight
    return out


@pytest.mark.parametrize("rows_per_chunk", [100_000, 40])
def test_equals_all_pairs_also_where_blocks_are_split(spark, rows_per_chunk):
    left = points(120, 1)
    right = [(*p, [None, "01", "02"][n % 3], n % 5 + 1) for n, p in enumerate(points(150, 2))]
    found = ring_sums(
        spark.createDataFrame(left, "x double, y double"), spark.createDataFrame(right, "px double, py double, month string, n long"),
        RADII, right_xy=("px", "py"), keys=["month"], weight="n", rows_per_chunk=rows_per_chunk,
    )
    rows = found.collect()
    assert {(r.x, r.y, r.month, r.radius): r.w for r in rows} == brute(left, right) and len(rows) == len(brute(left, right))


def test_cells_never_change_a_sum():
    draw = np.random.default_rng(6)
    for scale in (30, 300, 3000):
        left, right = (tuple(np.round(draw.normal(size=(2, 200)) * scale)) for _ in range(2))
        weights = draw.integers(1, 9, (200, 2)).astype(float)
        apart = (left[0][:, None] - right[0]) ** 2 + (left[1][:, None] - right[1]) ** 2
        expected = np.stack([(apart <= r * r) @ weights for r in RADII], axis=1)
        assert np.array_equal(sums_within(left, right, weights, RADII), expected)


def test_only_points_near_a_rim_are_compared(monkeypatch):
    compared = []

    def counted(dx, dy, apart, r):
        compared.append(apart.size)
        return offsets_within(dx, dy, apart, r)

    monkeypatch.setattr(rings, "offsets_within", counted)
    x, y = np.random.default_rng(3).uniform(0, 400, (2, 20_000))
    sums_within((x[:500], y[:500]), (x, y), np.ones((len(x), 1)), [100.0])
    assert sum(compared) < 500 * len(x) / 20


def test_empty_sides_and_wrong_radii(spark):
    left, none = spark.createDataFrame([(0.0, 0.0)], "x double, y double"), spark.createDataFrame([], "x double, y double")
    assert ring_sums(left, none, RADII).collect() == ring_sums(none, left, RADII).collect() == []
    assert [(r.radius, r.w) for r in ring_sums(left, left, [1]).collect()] == [(0, 1)]
    for radii in ([], [0.0], [2.0, 1.0]):
        with pytest.raises(ValueError):
            ring_sums(left, left, radii)


def test_sparse_blocks_go_together_without_meeting(spark):
    apart = [(1000.0 * n, 1000.0 * (n % 7)) for n in range(3000)]
    points = spark.createDataFrame(apart + [(x + 60, y + 80) for x, y in apart], "x double, y double")
    found = ring_sums(points, points, [99.0, 100.0])
    assert {(r.radius, r.w, r["count"]) for r in found.groupBy("radius", "w").count().collect()} == {(0, 1, 6000), (1, 2, 6000)}
    left, right, group = skew.bundled_groups(points, points, ["x"], 1000)
    places = left.union(right).groupBy(*group).agg(F.countDistinct(skew.BUNDLE).alias("n"))
    assert places.where("n > 1").count() == 0 and left.select(skew.BUNDLE).distinct().count() <= skew.BUNDLES_PER_TASK


def test_work_is_spread_by_rows_however_few_bytes_they_have(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_BUNDLE", 50)
    rows = spark.range(1000).select((F.col("id") % 300).alias("x"), "id")
    left, right, _ = skew.bundled_groups(rows, rows, ["x"], 1000)
    assert left.rdd.getNumPartitions() == right.rdd.getNumPartitions() == 2000 // (50 * skew.BUNDLES_PER_TASK)
