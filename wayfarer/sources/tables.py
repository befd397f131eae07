"""Readers for the Parquet tables the analyses run on.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

- ``gps_fixes``: ``id, oid, lon, lat, time, received``, one GPS measurement per row.
- ``poi_places``: ``id, tags, lon, lat``, points of interest.
- ``fix_lines``: ``file_name, line_no, line``, raw lines of uploaded trajectory files.
- ``poi_lines``: ``line_no, line``, raw lines of a POI export.

Readers only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIXES = "gps_fixes"
POIS = "poi_places"
FIX_LINES = "fix_lines"
POI_LINES = "poi_lines"

FIX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("oid", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("received", T.TimestampNTZType()),
    ]
)

POI_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tags", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

# The identity of a fix: re-sent copies differ only in `received`.
FIX_KEY = ["id", "oid", "lon", "lat", "time"]
FIX_COLUMNS = [f.name for f in FIX_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIXES)


def read_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POIS)
