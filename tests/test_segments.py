"""Trajectory steps and POI categories on small rows that are made up for the test."""

import datetime as dt

from wayfarer.plans.popularity import poi_category_popularity
from wayfarer.plans.segments import trajectory_segments
from wayfarer.sources.tables import FIX_SCHEMA, POI_SCHEMA

START = dt.datetime(2009, 3, 2, 8)


def fix(number, x, y, seconds):
    return (number, 7, x, y, START + dt.timedelta(seconds=seconds), START)


def test_steps_and_glitches(spark):
    rows = [fix(1, 0.0, 0.0, 0), fix(1, 3.0, 4.0, 2), fix(1, 3.0, 4.0, 2), fix(1, 5000.0, 4.0, 3), fix(1, 5000.0, 5.0, 3), fix(2, 0.0, 0.0, 0), fix(3, None, 0.0, 0)]
    found = trajectory_segments(spark.createDataFrame(rows, FIX_SCHEMA)).orderBy("start_time", "start_lon", "start_lat").collect()
    assert [(r.id, r.seconds, r.metres, r.speed, r.glitch) for r in found] == [(1, 2.0, 5.0, 2.5, False), (1, 1.0, 4997.0, 4997.0, True), (1, 0.0, 1.0, None, False)]


def test_visits_by_category(spark):
    tags = [" Amenity = Cafe ;x=y", "amenity=cafe", "junk; =;a= ;k=v=w", None, "name"]
    pois = spark.createDataFrame([(n, t, float(n % 2), 0.0) for n, t in enumerate(tags)], POI_SCHEMA)
    fixes = spark.createDataFrame([fix(1, 50.0, 0.0, 0), fix(1, 50.0, 0.0, 0), fix(2, 60.0, 0.0, 0), fix(2, 900.0, 0.0, 0)], FIX_SCHEMA)
    found = {r.category: r["count"] for r in poi_category_popularity(pois, fixes).collect()}
    assert found == {"amenity=cafe": 4, "k=v=w": 2, None: 4}
