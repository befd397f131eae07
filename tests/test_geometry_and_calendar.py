"""Boundary cases of the spatial and calendar predicates, on rows built by each test."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from random import Random

import numpy as np
from pyspark.sql import functions as F

from wayfarer.functions.calendar import hour_of_day, in_date_ranges, is_workday, weekday_name
from wayfarer.functions.geometry import grid_cell, in_box, in_circle, is_point, offsets_within, quadrant, within
from wayfarer.operators.selection import tags_contain
from wayfarer.plans import city

NAN, INF = float("nan"), float("inf")


def _points(spark, pts):
    return spark.createDataFrame(pts, "lon double, lat double")


def test_box_edges_are_included(spark):
    df = _points(spark, [(-339220.0, 4444725.0), (-309375.0, 4478070.0), (-339220.5, 4444725.0), (NAN, 4450000.0)])
    got = [r.ok for r in df.select((is_point() & in_box(city.CITY_BOX)).alias("ok")).collect()]
    assert got == [True, True, False, False]


def test_circle_rim_is_included_and_corners_are_not(spark):
    df = _points(spark, [(-321157.0, 4465008.0), (-321157.0, 4465009.0), (-320357.0, 4465408.0)])
    got = [r.ok for r in df.select(in_circle(city.WATCH_POINT).alias("ok")).collect()]
    assert got == [True, False, False]


def test_distances_are_compared_without_rounding(spark):
    draw = Random(3)
    pairs = []
    for n in range(6000):
        far = 20_000.0 if n % 2 else 1.0
        x, y, angle = far * draw.uniform(-400, -200), far * draw.uniform(200, 400), draw.uniform(0, 6.3)
        u, v = x + 100 * math.cos(angle), y + 100 * math.sin(angle)
        pairs.append((x, y, u, math.nextafter(v, draw.choice((0.0, 1e9)))))
    # Triangles with whole sides, their corners moved by the least step or not at all.
    for dx, dy in ((60.0, 80.0), (28.0, -96.0), (-0.0, -100.0)):
        pairs += [(x, 0.0, x + dx, near) for x in (0.0, 1024.0) for near in (dy, math.nextafter(dy, 0.0), math.nextafter(dy, 200.0), math.nextafter(dy, -200.0))]
    want = [(Fraction(x) - Fraction(u)) ** 2 + (Fraction(y) - Fraction(v)) ** 2 <= 10_000 for x, y, u, v in pairs]
    rounded = [(x - u) ** 2 + (y - v) ** 2 <= 10_000 for x, y, u, v in pairs]
    assert want != rounded
    rows = spark.createDataFrame(pairs, "x double, y double, u double, v double").coalesce(1)
    assert [r.ok for r in rows.select(within("x", "y", "u", "v", 100.0).alias("ok")).collect()] == want
    x, y, u, v = np.array(pairs).T
    assert offsets_within(x - u, y - v, (x - u) ** 2 + (y - v) ** 2, 100.0).tolist() == want


def test_quadrant_split_sends_lines_west_and_south(spark):
    df = _points(spark, [(-324297.5, 4461397.0), (-324297.5, 4461397.25), (-324297.0, 4461397.0), (-324297.0, 4461398.0)])
    got = [r.q for r in df.select(quadrant(*city.CITY_SPLIT).alias("q")).collect()]
    assert got == [0, 1, 2, 3]


def test_point_validity(spark):
    df = _points(spark, [(1.0, 2.0), (None, 2.0), (NAN, 2.0), (INF, 2.0), (1.0, -INF), (0.0, 0.0)])
    assert [r.ok for r in df.select(is_point().alias("ok")).collect()] == [True, False, False, False, False, True]


def test_grid_cells_round_toward_minus_infinity(spark):
    df = _points(spark, [(-0.5, 999.9), (-1000.0, 1000.0), (-1000.1, 0.0)])
    got = [(r.cx, r.cy) for r in df.select(grid_cell("lon", 1000).alias("cx"), grid_cell("lat", 1000).alias("cy")).collect()]
    assert got == [(-1, 0), (-1, 1), (-2, 0)]


def test_tag_match_is_case_sensitive_and_literal(spark):
    df = spark.createDataFrame([("restaurant",), ("restaurants",), ("Restaurant",), (None,), ("amenity=restaurant;name=X",)], "tags string")
    assert [r.tags for r in tags_contain(df, "restaurant").collect()] == ["restaurant", "restaurants", "amenity=restaurant;name=X"]


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "time timestamp_ntz")


def test_workdays_end_on_friday_midnight(spark):
    df = _times(spark, [dt.datetime(2009, 3, 6, 23, 59, 59), dt.datetime(2009, 3, 7, 0, 0, 0), None])
    got = [r.w for r in df.select(is_workday("time").alias("w")).collect()]
    assert got[:2] == [True, False] and not got[2]


def test_season_edges(spark):
    df = _times(spark, [
        dt.datetime(2009, 1, 31, 23, 59, 59), dt.datetime(2009, 2, 1, 0, 0, 0),
        dt.datetime(2009, 6, 30, 23, 59, 59), dt.datetime(2012, 3, 1, 0, 0, 0),
    ])
    assert [r.s for r in df.select(in_date_ranges(city.SEASON).alias("s")).collect()] == [False, True, True, False]


def test_labels_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = _times(spark, [dt.datetime(2009, 3, 8, 2, 30, 0)])
        row = df.select(hour_of_day().alias("h"), weekday_name().alias("d"), F.to_date("time").alias("day")).first()
        assert (row.h, row.d, row.day) == (2, "Sunday", dt.date(2009, 3, 8))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
