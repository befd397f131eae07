"""CSV export round trips exactly, and the well-formed reader keeps the same lines
however the result is used. The lines are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wayfarer.functions.columns import cast_columns
from wayfarer.sources.csv import read_csv_strings, read_csv_typed, read_csv_wellformed, write_headerless, write_report
from wayfarer.sources.tables import POI_SCHEMA

TRICKY = [
    (1, "amenity=restaurant;name=A, B", -1.0, 2.0),
    (2, '  spaced "quoted" ', -1.5, 2.5),
    (3, "北京饭店", -3.0, 4.0),
    (4, None, -5.0, 6.0),
    (5, "line\nbreak", -7.0, 8.0),
]


def test_headerless_export_round_trips(spark, scratch):
    path = os.path.join(scratch, "pois")
    write_headerless(spark.createDataFrame(TRICKY, POI_SCHEMA), path)
    back = read_csv_typed(spark, path, POI_SCHEMA, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(TRICKY)


def test_every_reader_returns_an_export_unchanged(spark, scratch):
    rows = [r for r in TRICKY if "\n" not in (r[1] or "")] + [(6, '"' + ', "' * 50_000, 0.5, 1.5), (7, "", 0.0, 0.0)]
    path = os.path.join(scratch, "one-line-records")
    write_headerless(spark.createDataFrame(rows, POI_SCHEMA), path)
    strings = read_csv_strings(spark, path, POI_SCHEMA.names)
    for back in (read_csv_typed(spark, path, POI_SCHEMA), read_csv_wellformed(spark, path, POI_SCHEMA), cast_columns(strings, POI_SCHEMA)):
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_a_large_file_is_split_over_tasks(spark, scratch):
    path = os.path.join(scratch, "large.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.writelines(f"{i},cafe,1.0,2.0\n" for i in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        found = read_csv_typed(spark, path, POI_SCHEMA)
        assert found.select(F.spark_partition_id()).distinct().count() > 1 and found.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_is_one_sorted_file_with_header(spark, scratch):
    path = os.path.join(scratch, "report")
    df = spark.createDataFrame([(float(i), float(-i), i % 7) for i in range(200)], "lon double, lat double, count long")
    write_report(df.repartition(5), path, ["count", "lon"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "lon,lat,count"
    counts = [int(line.split(",")[2]) for line in lines[1:]]
    assert counts == sorted(counts) and len(counts) == 200


MALFORMED = [
    "1,1,1.0,2.0,2009-01-01 00:00:00",
    "2,1,x,2.0,2009-01-01 00:00:00",
    "3,1,1.0",
    "4,1,,2.0,2009-01-01 00:00:00",
    "5,1,1.0,2.0,2009-01-01 00:00:00,extra",
]


def test_wellformed_reader_is_stable_under_pruning(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(MALFORMED) + "\n")
    schema = "id long, oid long, lon double, lat double, time timestamp_ntz"
    from pyspark.sql.types import _parse_datatype_string

    df = read_csv_wellformed(spark, path, _parse_datatype_string(schema))
    assert sorted(r.id for r in df.collect()) == [1, 4]
    assert df.count() == 2
    assert sorted(r.id for r in df.select("id").collect()) == [1, 4]


def test_string_scan_renames_by_position_then_types(spark, scratch):
    from wayfarer.sources.tables import FIX_SCHEMA

    path = os.path.join(scratch, "fixes.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,7,-1.5,2.5,2009-01-01 10:00:00,2009-01-01 10:00:09\n2,7,,2.5,bad,2009-01-01 10:00:09\n")
    raw = read_csv_strings(spark, path, ["id", "oid", "lon", "lat", "time", "received"])
    assert raw.columns == ["id", "oid", "lon", "lat", "time", "received"]
    typed = sorted(tuple(r) for r in cast_columns(raw, FIX_SCHEMA, lenient=True).collect())
    assert typed[0][:4] == (1, 7, -1.5, 2.5) and typed[1][2] is None and typed[1][4] is None
