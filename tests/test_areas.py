"""Components equal a plain search, and long chains of busy cells are one area. The rows are made up."""

from __future__ import annotations

import os
from datetime import datetime
from random import Random

import pytest

from tests.oracle import assert_same
from wayfarer.operators.components import components
from wayfarer.plans.areas import HOTSPOT_AREAS_SQL, hotspot_areas, hotspot_areas_job
from wayfarer.sources.tables import FIX_SCHEMA


def searched(links):
    near = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [] if start in roots else [start]
        while todo:
            if (node := todo.pop()) not in roots:
                roots[node] = start
                todo += near[node]
    return roots


DRAW = Random(8)
SHUFFLED = DRAW.sample(range(400), 400)
GRAPHS = {
    "none": [],
    "odd links": [(1, 1), (None, 3), (4, None), (5, 2), (2, 5), (5, 2)],
    "a rising chain": [(n, n + 1) for n in range(300)],
    "a shuffled chain": list(zip(SHUFFLED, SHUFFLED[1:])),
    "a star": [(250, n) for n in range(300)],
    "many small ones": [(DRAW.randrange(600), DRAW.randrange(600)) for _ in range(280)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_a_plain_search(spark, name):
    rows = components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == searched(GRAPHS[name]) and len(rows) == len({r.node for r in rows})


def test_a_chain_of_busy_cells_is_one_area(spark):
    x, y, at = -330_000.0, 4_450_000.0, datetime(2009, 3, 1)
    road = [(who, None, x + 100 * n, y + 100 * (n % 2), at, at) for n in range(12) for who in range(20)]
    square = [(who, 1, x + 5000, y, at, at) for who in range(30)] * 2
    quiet = [(1, 1, x + 200 * n, y + 9000, at, at) for n in range(120)]
    other = [(1, 1, x, y, datetime(2009, 7, 1), at), (1, 1, None, y, at, at), (1, 1, x, y, None, at)]
    fixes = spark.createDataFrame(road + square + quiet + other, FIX_SCHEMA)
    assert [tuple(r) for r in hotspot_areas(fixes).collect()] == [
        (-3250, 44500, 1, 30, 30, x + 5000, x + 5000, y, y),
        (-3300, 44500, 12, 20, 240, x, x + 1100, y, y + 100),
    ]
    assert hotspot_areas(fixes.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_areas_match_duckdb(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(hotspot_areas_job(spark, folder), folder, HOTSPOT_AREAS_SQL)
