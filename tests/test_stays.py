"""Stays equal a plain walk over each trajectory, however its fixes are cut into batches."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from random import Random

import pytest

from wayfarer.plans import city
from wayfarer.plans.stays import stay_points
from wayfarer.sources.tables import FIX_SCHEMA, read_fixes


def expected(fixes):
    box, by_id = city.CITY_BOX, {}
    for r in fixes.collect():
        if None not in (r.lon, r.lat, r.time) and box.x0 <= r.lon <= box.x1 and box.y0 <= r.lat <= box.y1:
            by_id.setdefault(r.id, set()).add((r.time, r.lon, r.lat))
    out = []
    for own, points in by_id.items():
        points, at = sorted(points), 0
        while at < len(points):
            time, x, y = points[at]
            end = at + 1
            while end < len(points) and (points[end][1] - x) ** 2 + (points[end][2] - y) ** 2 <= 100**2:
                end += 1
            taken = points[at:end]
            if taken[-1][0] - time >= timedelta(minutes=20):
                out.append((own, time, taken[-1][0], round(sum(p[1] for p in taken) / len(taken), 5), round(sum(p[2] for p in taken) / len(taken), 5), len(taken)))
                at = end
            else:
                at += 1
    return sorted(out)


def found(table):
    return sorted((r.id, r.start_time, r.end_time, round(r.lon, 5), round(r.lat, 5), r.fixes) for r in table.collect())


@pytest.mark.parametrize("batch", [7, 10_000])
def test_equals_a_plain_walk(spark, batch):
    draw, rows, start = Random(12), [], datetime(2009, 1, 1)
    for own in range(12):  # made-up walks that pause now and then; the last never moves
        x, y, time = -320_000.0, 4_460_000.0, start
        for _ in range(300):
            pace = 0 if own == 11 else draw.choice([0, 0, 5, 60, 130])
            x, y, time = x + draw.choice([-1, 1]) * pace, y + draw.choice([-1, 0, 1]) * pace, time + timedelta(seconds=draw.choice([1, 60, 200, 600]))
            rows.append((own, 1, x, y, time, start))
    fixes = spark.createDataFrame(rows + rows[:50] + [(1, 1, None, 0.0, start, start), (1, 1, 0.0, 0.0, None, start)], FIX_SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        assert found(stay_points(fixes)) == expected(fixes) and len(expected(fixes)) > 20
        assert stay_points(fixes.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_a_plain_walk_on_the_tables(spark, data_root, name):
    fixes = read_fixes(spark, os.path.join(data_root, name))
    assert found(stay_points(fixes)) == expected(fixes)
