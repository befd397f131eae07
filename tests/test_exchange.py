"""Exchanged CSV files keep every value, wherever a file is split. The rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from wayfarer.plans.exchange import FIX_FILE_SCHEMA, csv_exchange, export_city, load_city
from wayfarer.sources.csv import read_csv_exchange
from wayfarer.sources.records import read_records
from wayfarer.sources.tables import FIX_SCHEMA, POI_SCHEMA

TAGS = [None, "", " ", '"', '""', '","', ",", "\n", "\r", "\r\n", "a\r", "\na", '"\n"', "\\", '\\"', "\\n", "\t x ", "'", "#", "NULL", "\0", "﻿", " ", "北京,饭店\n🙂", "x" * 5000 + '\n"' * 3000]
NUMBERS = [None, 0.0, -0.0, 0.1, 1e300, 5e-324, 1 / 3, float("inf"), float("-inf")]
TIMES = [None, datetime(2009, 1, 2, 3, 4, 5), datetime(2009, 1, 2, 3, 4, 5, 120_000), datetime(1, 1, 1, 0, 0, 0, 1), datetime(9999, 12, 31, 23, 59, 59, 999_999)]


@pytest.fixture()
def small_splits(spark):
    """Files are cut every few dozen bytes, so that most records lie across borders."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def tables(spark):
    pois = [(n, tag, NUMBERS[n % 9], NUMBERS[n % 7]) for n, tag in enumerate(TAGS * 3)]
    fixes = [(n % 3, None if n % 5 == 0 else -n, NUMBERS[n % 9], NUMBERS[n % 8], TIMES[n % 5], None) for n in range(90)]
    return spark.createDataFrame(pois, POI_SCHEMA).coalesce(2), spark.createDataFrame(fixes, FIX_SCHEMA).coalesce(1)


def test_every_value_survives_and_a_second_exchange_changes_nothing(spark, scratch, small_splits):
    pois, fixes = tables(spark)
    once = csv_exchange(pois, fixes, f"{scratch}/once")
    expected = [("poi", r.id, None, r.tags, r.lon, r.lat, None) for r in pois.collect()] + [("fix", r.id, r.oid, None, r.lon, r.lat, r.time) for r in fixes.collect()]
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, expected))
    parts = [once.where(f"source = '{name}'") for name in ("poi", "fix")]
    assert sorted(map(repr, csv_exchange(*parts, f"{scratch}/twice").collect())) == sorted(map(repr, once.collect()))


def test_empty_tables_are_exchanged(spark, scratch):
    pois, fixes = tables(spark)
    export_city(pois.limit(0), fixes.limit(0), scratch + "/none")
    assert load_city(spark, scratch + "/none").collect() == []


def test_records_of_other_systems(spark, scratch):
    path = os.path.join(scratch, "odd.csv")
    lines = ["1,a,1.0,2.0", '2,"b\r\nc",1.0,2.0', "3,too few,1.0", "4,x,1.0,2.0,5", "x5,no number,1.0,2.0", '6,stray "quotes",1.0,2.0', "", "7,last,NaN,"]
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\r\n".join(lines))
    found = read_csv_exchange(spark, path, POI_SCHEMA)
    assert sorted((r.id, r.tags) for r in found.collect()) == [(1, "a"), (2, "b\r\nc"), (6, 'stray "quotes"'), (7, "last")]
    assert found.count() == 4


def test_fields_are_found_once_for_each_record(spark, scratch, capsys):
    pois, fixes = tables(spark)
    export_city(pois, fixes, scratch + "/once")
    read_csv_exchange(spark, scratch + "/once/fixes", FIX_FILE_SCHEMA).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("regexp_extract_all") == 1


def test_a_quote_that_is_never_closed_is_an_error(spark, scratch, small_splits):
    path = os.path.join(scratch, "open.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('1,"open,1.0,2.0\n' + "2,b,1.0,2.0\n" * 2000)
    assert read_records(spark, path).count() == 1
    with pytest.raises(Exception, match="isn't closed within 1000 bytes"):
        read_records(spark, path, longest=1000).count()
