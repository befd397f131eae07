"""Keyed samples: repeatable under repartitioning, within the allowed size, copies intact."""

from __future__ import annotations

import math
from collections import Counter

from wayfarer.operators.sampling import bernoulli_sample, poisson_sample, poisson_thresholds


def _rows(spark, n, repeats=3):
    base = [(i % 997, i % 13, float(i), float(-i), None if i % 50 == 0 else i) for i in range(n)]
    return spark.createDataFrame(base + base[:repeats * 50], "id long, oid long, lon double, lat double, t long")


def test_bernoulli_is_repeatable_however_split(spark):
    df = _rows(spark, 4000)
    a = Counter(tuple(r) for r in bernoulli_sample(df, 0.1, 7).collect())
    b = Counter(tuple(r) for r in bernoulli_sample(df.repartition(7).orderBy("lon", ascending=False), 0.1, 7).collect())
    assert a == b


def test_bernoulli_size_and_copies(spark):
    df = _rows(spark, 20000)
    n = df.count()
    got = Counter(tuple(r) for r in bernoulli_sample(df, 0.1, 1).collect())
    source = Counter(tuple(r) for r in df.collect())
    k = sum(got.values())
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9) + 5
    assert all(source[row] >= c for row, c in got.items())


def test_bernoulli_full_fraction_returns_input(spark):
    df = _rows(spark, 300)
    assert Counter(tuple(r) for r in bernoulli_sample(df, 1.0, 3).collect()) == Counter(tuple(r) for r in df.collect())


def test_poisson_size_repeats_and_repeatability(spark):
    df = _rows(spark, 20000)
    n = df.count()
    first = Counter(tuple(r) for r in poisson_sample(df, 0.1, 5).collect())
    again = Counter(tuple(r) for r in poisson_sample(df.repartition(5), 0.1, 5).collect())
    assert first == again
    k = sum(first.values())
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 5
    source = Counter(tuple(r) for r in df.collect())
    assert set(first) <= set(source)
    twice = sum(1 for row, c in first.items() if c >= 2 * source[row] and c >= 2)
    assert twice / n <= 0.01 + 5 * math.sqrt(0.01 / n)


def test_poisson_thresholds_are_a_cdf():
    cdf = poisson_thresholds(0.1)
    assert abs(cdf[0] - math.exp(-0.1)) < 1e-15
    assert all(a < b for a, b in zip(cdf, cdf[1:])) and cdf[-1] > 1 - 1e-14


def test_large_piles_of_copies_expand_in_chunks(spark):
    from wayfarer.operators.skew import expand_copies

    df = spark.createDataFrame([("a", 2500), ("b", 3), ("c", 1)], "k string, n long")
    got = expand_copies(df, "n", index="i", per_task=1000)
    rows = Counter(r.k for r in got.collect())
    assert rows == {"a": 2500, "b": 3, "c": 1}
    assert sorted(r.i for r in got.where("k = 'a'").collect()) == list(range(1, 2501))
