"""Line parsing: each malformed shape gets the right reason. The lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wayfarer.sources.lines import classify_fix_lines, classify_poi_lines

FIX_CASES = [
    ("5000,7,-1.5,2.25,2009-01-01 00:00:00", "valid", None),
    ("\ufeff5000,7,-1.5,2.25,2009-01-01 00:00:01\r", "valid", None),
    (' "5000" , "7" ,1e3,.5,2009-01-01 00:00:02 ', "valid", None),
    ("5000,7,,2.0,2009-01-01 00:00:03", "valid", None),
    ("", "skipped", None),
    ("id,oid,lon,lat,time", "skipped", None),
    ("5000,7,1.0", "invalid", "field_count"),
    ("5000,7,1.0,2.0,2009-01-01 00:00:00,extra", "invalid", "field_count"),
    ("50x0,7,1.0,2.0,2009-01-01 00:00:00", "invalid", "bad_id"),
    ("99999999999999999999,7,1.0,2.0,2009-01-01 00:00:00", "invalid", "bad_id"),
    ("5000,7,x,2.0,2009-01-01 00:00:00", "invalid", "bad_coordinate"),
    ("5000,7,1e999,2.0,2009-01-01 00:00:00", "invalid", "bad_coordinate"),
    ("5000,7,1.0,2.0,2009", "invalid", "bad_time"),
    ("5000,7,1.0,2.0,2009-01-01T00:00:00", "invalid", "bad_time"),
    ("5000,7,1.0,2.0,2009-02-30 00:00:00", "invalid", "bad_time"),
    ("5000,7,1.0,2.0,2009-01-01 24:00:00", "invalid", "bad_time"),
    ("5000,7,1.0,2.0,2009-01-01 23:59:60", "invalid", "bad_time"),
]


def test_fix_line_reasons(spark):
    rows = [("upload/7/a.plt.csv", i + 1, line) for i, (line, _, _) in enumerate(FIX_CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.outcome, r.reason) for r in classify_fix_lines(df).collect()}
    assert got == {i + 1: (o, why) for i, (_, o, why) in enumerate(FIX_CASES)}


def test_fix_line_values_and_least_text_wins(spark):
    rows = [
        ("f", 1, "5000,7,-1.5,2.25,2009-01-01 00:00:00"),
        ("f", 1, "5000,7,-1.5,2.25,2009-01-01 00:00:00"),
        ("f", 2, "6000,8,1.0,2.0,2010-05-05 05:05:05"),
        ("f", 2, "5999,8,1.0,2.0,2010-05-05 05:05:05"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.id, r.oid, r.lon, r.lat, r.time) for r in classify_fix_lines(df).collect()}
    assert got == {
        1: (5000, 7, -1.5, 2.25, dt.datetime(2009, 1, 1)),
        2: (5999, 8, 1.0, 2.0, dt.datetime(2010, 5, 5, 5, 5, 5)),
    }


POI_CASES = [
    ('1,amenity=restaurant;name=Yu,-1.0,2.0', "valid", "amenity=restaurant;name=Yu"),
    ('2,"name=A, ""quoted"" text",-1.0,2.0', "valid", 'name=A, "quoted" text'),
    ('3,  spaced tags ,-1.0,2.0\r', "valid", "  spaced tags "),
    ('4,,,', "valid", None),
    ("id,tags,lon,lat", "skipped", None),
    ("", "skipped", None),
    ('5,name=A, unquoted comma,-1.0,2.0', "invalid", "field_count"),
    ('6,"unclosed,-1.0,2.0', "invalid", "field_count"),
    ('7,"closed"junk,-1.0,2.0', "invalid", "field_count"),
    ('8,a,b', "invalid", "field_count"),
    ('9x,a,-1.0,2.0', "invalid", "bad_id"),
    ('10,a,-1.0,NaN', "invalid", "bad_coordinate"),
]


def test_poi_line_reasons_and_tags(spark):
    df = spark.createDataFrame([(i + 1, line) for i, (line, _, _) in enumerate(POI_CASES)], "line_no long, line string")
    got = {r.line_no: (r.outcome, r.tags if r.outcome == "valid" else r.reason) for r in classify_poi_lines(df).collect()}
    assert got == {i + 1: (o, v) for i, (_, o, v) in enumerate(POI_CASES)}
