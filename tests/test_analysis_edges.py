"""Semantics of the analyses on tiny inputs built here: ties, repeats and co-located POIs."""

from __future__ import annotations

import datetime as dt
from wayfarer.plans.endpoints import same_quadrant_counts, same_quadrant_counts_one, trajectory_endpoints, trajectory_endpoints_one
from wayfarer.plans.popularity import poi_monthly_popularity
from wayfarer.plans.presence import workday_hourly_average
from wayfarer.sources.tables import FIX_SCHEMA, POI_SCHEMA

T = dt.datetime
R = T(2010, 1, 1)


def _fixes(spark, rows):
    return spark.createDataFrame([(*r, R) for r in rows], FIX_SCHEMA)


def test_tied_endpoints_multiply_or_pick_one(spark):
    start, end = T(2009, 3, 2, 8), T(2009, 3, 2, 9)
    rows = [(1, 7, -330000.0, 4450000.0, start), (1, 7, -320000.0, 4450000.0, start),
            (1, 7, -330000.0, 4470000.0, end), (1, 7, -320000.0, 4470000.0, end), (1, 7, -321000.0, 4470000.0, end),
            (1, 7, -325000.0, 4460000.0, T(2009, 3, 2, 8, 30))]
    df = _fixes(spark, rows)
    assert trajectory_endpoints(df).count() == 6
    one = trajectory_endpoints_one(df).collect()
    assert [(r.start_quadrant, r.end_quadrant) for r in one] == [(0, 3)]
    assert {r.same_quadrant: r["count"] for r in same_quadrant_counts(df).collect()} == {False: 6}


def test_single_fix_trajectory_counts_once_as_same_quadrant(spark):
    df = _fixes(spark, [(2, 7, -330000.0, 4450000.0, T(2009, 3, 2, 8)), (3, 7, None, 4450000.0, T(2009, 3, 2, 8)),
                        (4, 7, -330000.0, 4450000.0, None)])
    assert [tuple(r) for r in same_quadrant_counts(df).collect()] == [(True, 1)]
    assert [tuple(r) for r in same_quadrant_counts_one(df).collect()] == [(True, 1)]


def test_co_located_pois_add_up(spark):
    pois = spark.createDataFrame([(1, "amenity=cafe", -330000.0, 4450000.0), (2, None, -330000.0, 4450000.0)], POI_SCHEMA)
    fixes = _fixes(spark, [(6, 7, -330050.0, 4450050.0, T(2009, 3, 2, 8)), (6, 7, -330050.0, 4450050.0, T(2009, 3, 7, 8))])
    got = [tuple(r) for r in poi_monthly_popularity(pois, fixes).collect()]
    assert got == [("2009", -330000.0, 4450000.0, "03", 2)]


def test_average_of_no_hours_is_null(spark):
    df = _fixes(spark, [(7, 7, 0.0, 0.0, T(2009, 3, 2, 8))])
    assert workday_hourly_average(df).collect()[0].avg_count is None
