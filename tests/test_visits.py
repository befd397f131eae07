"""Visitors near places equal a comparison of all pairs. The places and fixes are made up."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from wayfarer.operators.visits import visits


@pytest.mark.parametrize("rows_per_chunk", [500_000, 25])
def test_visitors_are_counted_without_listing_them(spark, rows_per_chunk):
    draw = Random(5)
    spot = lambda: (float(draw.randrange(-400, 400)), float(draw.randrange(-400, 400)))
    places = list({spot() for _ in range(40)} | {(60.0, 80.0), (1e17, 1e17), (4e12, 5.0)})
    fixes = [(*spot(), n % 3, n % 7 or None, n % 4 + 1) for n in range(400)]
    fixes += [(0.0, 0.0, 1, 1, 1), (1e17, 1e17, 1, 2, 3), (4e12 + 99, 5.0, 1, 1, 1), (None, 0.0, 1, 1, 1), (float("nan"), 0.0, 1, 1, 1)]
    seen, total = defaultdict(set), defaultdict(int)
    for x, y in places:
        for u, v, hour, who, n in fixes:
            if u is not None and (x - u) ** 2 + (y - v) ** 2 <= 10_000:
                seen[x, y, hour].add(who)
                total[x, y, hour] += n
    found = visits(
        spark.createDataFrame(places, "x double, y double"), spark.createDataFrame(fixes, "px double, py double, hour int, who long, n long"),
        100.0, who=["who"], keys=["hour"], weight="n", rows_per_chunk=rows_per_chunk,
    ).collect()
    sums = defaultdict(lambda: [0, 0])
    for row in found:
        sums[row.x, row.y, row.hour][0] += row.visitors
        sums[row.x, row.y, row.hour][1] += row.w
    assert sums == {key: [len(seen[key]), total[key]] for key in seen}
    if rows_per_chunk > len(fixes):
        assert len(found) == len(seen)
