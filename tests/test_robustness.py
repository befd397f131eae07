"""Inputs at the edge of what the tables can hold. All rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.proximity import distance_join, radius_sums
from wayfarer.operators.sampling import poisson_thresholds
from wayfarer.plans import ingest, layout
from wayfarer.sources.lines import classify_fix_lines, classify_poi_lines
from wayfarer.sources.tables import FIX_SCHEMA, FIXES


def test_long_quoted_tags_and_stray_line_ends(spark):
    tag = 'a,""b"" ' * 12_500
    lines = [(1, f'5,"{tag}",1.0,2.0\r'), (2, "5,x,1.0,2.0\r\r"), (3, "5,x,1.0\r,2.0"), (4, "5,x,1.0,2.0\n")]
    found = {r.line_no: r for r in classify_poi_lines(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert found[1].outcome == "valid" and found[1].tags == tag.replace('""', '"')
    assert [found[n].outcome for n in (2, 3, 4)] == ["invalid"] * 3
    fixes = [("f", 1, "1,7,1.0,2.0,2009-01-01 00:00:00\r"), ("f", 2, "1,7,1.0,2.0,2009-01-01 00:00:00\r\r"), ("f", 3, "1\n,7,1.0,2.0,2009-01-01 00:00:00")]
    found = classify_fix_lines(spark.createDataFrame(fixes, "file_name string, line_no long, line string")).orderBy("line_no").collect()
    assert [r.outcome for r in found] == ["valid", "invalid", "invalid"]


def test_both_sides_of_an_ingestion_and_empty_ones(spark, scratch):
    lines = spark.createDataFrame([(1, "id,tags,lon,lat"), (2, "7,cafe,1,2"), (3, "x")], "line_no long, line string")
    lines.write.parquet(f"{scratch}/poi_lines.parquet")
    typed, rejected = ingest.ingest_poi_lines_job(spark, scratch), ingest.poi_lines_quarantine_job(spark, scratch)
    assert [r.id for r in typed.collect()] == [7] and [r.line for r in rejected.collect()] == ["x"]
    assert ingest.ingest_poi_lines(lines.limit(1), f"{scratch}/header-only").count() == 0
    nowhere = spark.createDataFrame([(1, 1, None, None, None, None)], FIX_SCHEMA)
    assert layout.spatial_partition(nowhere, f"{scratch}/no-tiles").count() == 0


def test_extreme_coordinates_match_only_themselves(spark):
    points = [(0.0, 0.0), (60.0, 0.0), (1e300, 5.0), (1e300, 50.0), (-1e300, 5.0), (1e300, 1e300), (1e17, 0.0), (3.0, -1e250)]
    near = lambda p, q: max(abs(p[0] - q[0]), abs(p[1] - q[1])) <= 100  # no two of these lie at a corner
    expected = {(a, b) for a, p in enumerate(points) for b, q in enumerate(points) if near(p, q)}
    rows = [(n, *p) for n, p in enumerate(points)]
    left, right = spark.createDataFrame(rows, "a long, x double, y double"), spark.createDataFrame(rows, "b long, px double, py double")
    joined = distance_join(left, right, 100.0, ("x", "y"), ("px", "py"))
    assert {(r.a, r.b) for r in joined.collect()} == expected
    sums = radius_sums(left, right, 100.0, ("x", "y"), ("px", "py"))
    assert {r.a: r.w for r in sums.collect()} == {n: sum(a == n for a, _ in expected) for n in range(len(points))}


def test_a_tiled_store_is_built_once_and_again_for_a_changed_table(spark, scratch):
    rows = [(n, 1, -320000.0 + 37 * n, 4450000.0 + 53 * n, None, None) for n in range(500)]
    table = os.path.join(scratch, f"{FIXES}.parquet")
    spark.createDataFrame(rows, FIX_SCHEMA).write.parquet(table)
    first = layout.tiled_store(spark, scratch)
    assert layout.tiled_store(spark, scratch) == first
    found = layout.box_range_on_tiles_job(spark, scratch)
    read = {p.split("tile=")[1].split("/")[0] for p in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert found.count() and len(read) < 64
    spark.createDataFrame(rows[:1], FIX_SCHEMA).write.mode("append").parquet(table)
    assert layout.tiled_store(spark, scratch) != first


def test_a_mean_too_large_to_sample_is_an_error():
    assert poisson_thresholds(500.0)[-1] == pytest.approx(1.0)
    with pytest.raises(ValueError):
        poisson_thresholds(1000.0)
