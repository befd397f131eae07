"""Laws the analyses must obey on the test tables: sums, monotonicity, symmetry and
agreement between related reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geometry import is_point
from wayfarer.plans import endpoints, layout, popularity, presence, quality, selection
from wayfarer.sources.tables import read_fixes, read_pois


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_density_counts_sum_to_point_rows(spark, data_dir):
    total = selection.point_density_grid_job(spark, data_dir).agg(F.sum("count")).first()[0]
    assert total == read_fixes(spark, data_dir).where(is_point("lon", "lat")).count()


def test_quadtree_leaves_partition_the_root(spark, data_dir):
    leaves = layout.quadtree_tiles_job(spark, data_dir).collect()
    fixes = read_fixes(spark, data_dir).where(is_point("lon", "lat"))
    inside = fixes.where((F.col("lon") >= -345000) & (F.col("lon") < -305000)
                         & (F.col("lat") >= 4440000) & (F.col("lat") < 4480000)).count()
    assert sum(r["count"] for r in leaves) == inside
    assert all(r["count"] <= 2000 or r.depth == 12 for r in leaves)
    for a in leaves:
        for b in leaves:
            if a is not b:
                assert a.x1 <= b.x0 or b.x1 <= a.x0 or a.y1 <= b.y0 or b.y1 <= a.y0


def test_weekday_hours_cover_workday_hours(spark, data_dir):
    workday = {r.hour: r["count"] for r in presence.workday_hourly_presence_job(spark, data_dir).collect()}
    by_day = presence.hourly_presence_by_weekday_job(spark, data_dir).where("weekday <= 5")
    summed = {r.hour: r.s for r in by_day.groupBy("hour").agg(F.sum("count").alias("s")).collect()}
    assert all(summed[h] >= c for h, c in workday.items())


def test_poi_self_pairs_are_symmetric(spark, data_dir):
    pairs = [(r.id, r.right_id) for r in popularity.distance_self_join_job(spark, data_dir).collect()]
    assert sorted(pairs) == sorted((b, a) for a, b in pairs)
    located = read_pois(spark, data_dir).where(is_point("lon", "lat")).count()
    assert sum(1 for a, b in pairs if a == b) == located


def test_late_counts_are_nested(spark, data_dir):
    rows = quality.late_arrival_summary_job(spark, data_dir).collect()
    assert all(r.late_day <= r.late_hour <= r.rows for r in rows)


def test_trip_ends_and_od_matrix_agree(spark, data_dir):
    density = endpoints.trip_endpoint_density_job(spark, data_dir).agg(F.sum("starts"), F.sum("ends")).first()
    timed = read_fixes(spark, data_dir).where(is_point("lon", "lat") & F.col("time").isNotNull())
    ids = timed.select("id").distinct().count()
    assert tuple(density) == (ids, ids)
    matrix = endpoints.od_quadrant_matrix_job(spark, data_dir).collect()
    same = {r.same_quadrant: r["count"] for r in endpoints.same_quadrant_counts_one_job(spark, data_dir).collect()}
    assert sum(r.trajectories for r in matrix if r.start_quadrant == r.end_quadrant) == same.get(True, 0)
    assert sum(r.trajectories for r in matrix) == sum(same.values())


def test_restaurants_are_a_subset_of_the_pois(spark, data_dir):
    found = {tuple(r) for r in selection.restaurants_in_box_job(spark, data_dir).collect()}
    pois = {tuple(r) for r in read_pois(spark, data_dir).select("id", "tags", "lon", "lat").collect()}
    assert found and found <= pois
