"""Handing the tables over as headerless CSV files, and loading such files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.session import fresh_path
from wayfarer.sources.csv import read_csv_exchange, write_headerless
from wayfarer.sources.tables import FIX_KEY, FIX_SCHEMA, POI_SCHEMA, read_fixes, read_pois

FIX_FILE_SCHEMA = T.StructType([f for f in FIX_SCHEMA.fields if f.name in FIX_KEY])


def export_city(pois: DataFrame, fixes: DataFrame, path: str) -> None:
    """Write POIs (id, tags, lon, lat) and fixes (id, oid, lon, lat, time) to ``pois`` and ``fixes`` in ``path``."""
    write_headerless(pois.select(*POI_SCHEMA.names), f"{path}/pois")
    write_headerless(fixes.select(*FIX_FILE_SCHEMA.names), f"{path}/fixes")


def load_city(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an export as one table: ``source`` is poi or fix, and a column that a source lacks is null."""
    pois = read_csv_exchange(spark, f"{path}/pois", POI_SCHEMA).withColumn("source", F.lit("poi"))
    fixes = read_csv_exchange(spark, f"{path}/fixes", FIX_FILE_SCHEMA).withColumn("source", F.lit("fix"))
    return pois.unionByName(fixes, allowMissingColumns=True).select("source", "id", "oid", "tags", "lon", "lat", "time")


def csv_exchange(pois: DataFrame, fixes: DataFrame, path: str) -> DataFrame:
    """Export both tables to ``path`` and return what a receiver of the files loads: every row, unchanged."""
    export_city(pois, fixes, path)
    return load_city(pois.sparkSession, path)


def csv_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand all POIs and fixes over as CSV files and load them back."""
    return csv_exchange(read_pois(spark, data_dir), read_fixes(spark, data_dir), fresh_path(spark, "exchange"))


# DuckDB reference query over the same tables, used by the tests.

CSV_EXCHANGE_SQL = """
SELECT 'poi' AS source, id, CAST(NULL AS BIGINT) AS oid, tags, lon, lat, CAST(NULL AS TIMESTAMP) AS time FROM poi_places
UNION ALL
SELECT 'fix', id, oid, NULL, lon, lat, time FROM gps_fixes
"""
