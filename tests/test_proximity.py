"""Distance joins and radius sums equal brute force, including awkward points.

Inputs are small point sets built here: cell borders, repeats, a dense pile, nulls, NaN
and infinities. Brute force compares every pair in plain Python.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfarer.operators.proximity import distance_join, offset_classes, radius_sums


def _finite(p):
    return p[0] is not None and p[1] is not None and math.isfinite(p[0]) and math.isfinite(p[1])


def _near(a, b, r):
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= r * r


AWKWARD_LEFT = [(0.0, 0.0), (-1.0, -1.0), (-1e-20, 0.0), (None, 1.0), (float("nan"), 0.0), (float("inf"), 0.0), (250.0, 250.0)]
AWKWARD_RIGHT = [(60.0, 80.0), (60.0, 81.0), (1.0, 1.0), (100.0, 0.0), (100.0, 0.0), (0.0, None), (float("-inf"), 1.0), (250.0, 350.0)]


def _pairs(spark, left, right, r, rows_per_task=200_000):
    ldf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(left)], "lid long, lx double, ly double")
    rdf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(right)], "rid long, rx double, ry double")
    out = distance_join(ldf, rdf, r, left_xy=("lx", "ly"), right_xy=("rx", "ry"), rows_per_task=rows_per_task)
    return Counter((row.lid, row.rid) for row in out.collect())


def _brute_pairs(left, right, r):
    return Counter(
        (i, j) for i, a in enumerate(left) if _finite(a) for j, b in enumerate(right) if _finite(b) and _near(a, b, r)
    )


def test_distance_join_awkward_points(spark):
    assert _pairs(spark, AWKWARD_LEFT, AWKWARD_RIGHT, 100.0) == _brute_pairs(AWKWARD_LEFT, AWKWARD_RIGHT, 100.0)


def test_distance_join_repeated_rows_repeat_pairs(spark):
    ldf = spark.createDataFrame([(1, 0.0, 0.0)], "lid long, lx double, ly double")
    rdf = spark.createDataFrame([(7, 10.0, 0.0)] * 3 + [(8, 500.0, 0.0)], "rid long, rx double, ry double")
    out = distance_join(ldf, rdf, 100.0, left_xy=("lx", "ly"), right_xy=("rx", "ry"))
    assert sorted(r.rid for r in out.collect()) == [7, 7, 7]


def test_distance_join_empty_side(spark):
    ldf = spark.createDataFrame([(1, 0.0, 0.0)], "lid long, lx double, ly double")
    rdf = spark.createDataFrame([], "rid long, rx double, ry double")
    assert distance_join(ldf, rdf, 100.0, left_xy=("lx", "ly"), right_xy=("rx", "ry")).count() == 0


def test_distance_join_zero_radius_matches_equal_points(spark):
    left, right = [(5.0, 5.0), (1.0, 2.0)], [(5.0, 5.0), (5.0, 5.0000001)]
    assert _pairs(spark, left, right, 0.0) == _brute_pairs(left, right, 0.0)


def test_hot_cells_are_split_without_changing_pairs(spark):
    rng = random.Random(3)
    pile = [(rng.uniform(0, 30), rng.uniform(0, 30)) for _ in range(400)]
    left = [(rng.uniform(-150, 150), rng.uniform(-150, 150)) for _ in range(60)]
    assert _pairs(spark, left, pile, 100.0, rows_per_task=25) == _brute_pairs(left, pile, 100.0)


def test_distance_join_plan_has_no_nested_loop_or_python(spark):
    ldf = spark.createDataFrame([(1, 0.0, 0.0)], "lid long, lx double, ly double")
    rdf = spark.createDataFrame([(2, 1.0, 1.0)], "rid long, rx double, ry double")
    plan = distance_join(ldf, rdf, 100.0, left_xy=("lx", "ly"), right_xy=("rx", "ry"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


coordinate = st.one_of(
    st.integers(-400, 400).map(float),
    st.floats(-400, 400, allow_nan=False, allow_infinity=False),
    st.sampled_from([-100.0, 0.0, 100.0, 25.0, -25.0, -1e-20]),
)
points = st.lists(st.tuples(coordinate, coordinate), min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(left=points, right=points, r=st.sampled_from([1.0, 50.0, 100.0, 130.0]))
def test_distance_join_equals_filtered_cross_product(spark, left, right, r):
    assert _pairs(spark, left, right, r) == _brute_pairs(left, right, r)


def _sums(spark, left, right, r, fine):
    ldf = spark.createDataFrame(list(set(left)), "x double, y double")
    rdf = spark.createDataFrame([(x, y, k, w) for (x, y), k, w in right], "px double, py double, k string, wt long")
    out = radius_sums(ldf, rdf, r, left_xy=("x", "y"), right_xy=("px", "py"), keys=("k",), weight="wt", fine=fine)
    return {(row.x, row.y, row.k): row.w for row in out.collect()}


def _brute_sums(left, right, r):
    out = Counter()
    for a in set(left):
        for b, k, w in right:
            if _near(a, b, r):
                out[(a[0], a[1], k)] += w
    return dict(out)


@settings(max_examples=10, deadline=None)
@given(
    left=points,
    right=st.lists(st.tuples(st.tuples(coordinate, coordinate), st.sampled_from(["a", "b"]), st.integers(1, 5)), max_size=30),
    r=st.sampled_from([50.0, 100.0, 170.0]),
    fine=st.sampled_from([1, 2, 4, 8]),
)
def test_radius_sums_equal_brute_force(spark, left, right, r, fine):
    assert _sums(spark, left, right, r, fine) == _brute_sums(left, right, r)


def test_radius_sums_dense_pile(spark):
    rng = random.Random(11)
    pile = [((float(rng.randint(0, 40)), float(rng.randint(0, 40))), "a", 1) for _ in range(500)]
    spread = [((float(rng.randint(-300, 300)), float(rng.randint(-300, 300))), "b", 2) for _ in range(200)]
    left = [p for p, _, _ in pile[:80]] + [p for p, _, _ in spread[:40]]
    assert _sums(spark, left, pile + spread, 100.0, 4) == _brute_sums(left, pile + spread, 100.0)


@pytest.mark.parametrize("fine", [1, 2, 3, 4, 8])
def test_offset_classes_are_disjoint_and_symmetric(fine):
    inside, ring = offset_classes(fine)
    assert not set(inside) & set(ring)
    for dx, dy in inside + ring:
        assert (-dx, -dy) in inside + ring
    assert (0, 0) in inside or fine <= 1


def test_radius_sums_never_fall_as_radius_grows(spark):
    rng = random.Random(5)
    right = spark.createDataFrame([(rng.uniform(0, 500), rng.uniform(0, 500)) for _ in range(300)], "px double, py double")
    left = spark.createDataFrame([(rng.uniform(0, 500), rng.uniform(0, 500)) for _ in range(40)], "x double, y double")
    totals = []
    for r in (100.0, 200.0, 300.0):
        out = radius_sums(left, right, r, left_xy=("x", "y"), right_xy=("px", "py"))
        totals.append({(row.x, row.y): row.w for row in out.collect()})
    for small, big in zip(totals, totals[1:]):
        assert all(big.get(k, 0) >= v for k, v in small.items())


def test_zero_radius_with_a_hot_point_is_split(spark):
    left = [(5.0, 5.0), (6.0, 6.0)]
    right = [(5.0, 5.0)] * 50 + [(6.0, 6.0), (7.0, 7.0)]
    ldf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(left)], "lid long, lx double, ly double")
    rdf = spark.createDataFrame([(i % 3, x, y) for i, (x, y) in enumerate(right)], "rid long, rx double, ry double")
    out = distance_join(ldf, rdf, 0.0, left_xy=("lx", "ly"), right_xy=("rx", "ry"), rows_per_task=2)
    got = Counter((r.lid, r.rid) for r in out.collect())
    want = Counter((i, j % 3) for i, a in enumerate(left) for j, b in enumerate(right) if a == b)
    assert got == want


def test_different_points_far_from_the_origin_match_within_the_radius(spark):
    starts = [(1.2e17, 0.0), (-1.2e17, 1.2e17), (5e17, 3.0), (3e12, -3e12), (2.0**53 * 100, 0.0), (2e18, 0.0)]
    points = [(x + k * max(16.0, math.ulp(x)), y) for x, y in starts for k in range(-8, 9)]
    assert _pairs(spark, points, points, 100.0) == _brute_pairs(points, points, 100.0)
    weighted = [(p, "a", 1) for p in points]
    for fine in (1, 4):
        assert _sums(spark, points, weighted, 100.0, fine) == _brute_sums(points, weighted, 100.0)


def test_radius_sums_where_one_cell_holds_many_keys(spark):
    """A crowded spot of many trajectories is split over tasks without losing or repeating a sum."""
    right = [(float(n % 3), float(n % 5), n % 90) for n in range(450)]
    left = [(float(10 * n), 0.0) for n in range(12)]
    rdf = spark.createDataFrame(right, "px double, py double, who long")
    found = radius_sums(spark.createDataFrame(left, "x double, y double"), rdf, 50.0, right_xy=("px", "py"), keys=("who",), rows_per_task=7)
    expected = Counter((*a, who) for a in left for x, y, who in right if _near(a, (x, y), 50.0))
    assert {(r.x, r.y, r.who): r.w for r in found.collect()} == expected
