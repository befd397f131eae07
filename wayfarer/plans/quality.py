"""Curation and data-quality reports over the fixes table.

Curation keeps each fix once, at its first arrival, and writes it as a table; merging a
later batch appends only fixes the table lacks, so running the same merge again changes
nothing. The reports profile the raw table: missing or broken positions, copies,
re-sends, late arrivals, and per-object and per-trajectory summaries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.calendar import year_month_label
from wayfarer.functions.geometry import is_point
from wayfarer.operators.dedupe import distinct_rows, first_arrivals, new_fixes
from wayfarer.session import fresh_path
from wayfarer.sources.tables import FIX_COLUMNS, FIX_KEY, read_fixes

# Fixes received before this moment form the stored table; later ones arrive as a batch.
MERGE_CUTOFF = datetime(2010, 1, 1)


def fix_quality_summary(fixes: DataFrame) -> DataFrame:
    """One row: rows, missing positions, non-finite positions, missing times, exact copies
    and re-sent rows.

    Rows are first collapsed to distinct whole rows with their multiplicity (a map-side
    partial aggregation), then to fixes with their number of distinct arrivals, and the
    global totals are summed from those.
    """
    lon, lat = F.col("lon"), F.col("lat")
    no_position = lon.isNull() | lat.isNull()
    non_finite = lon.isNotNull() & lat.isNotNull() & ~is_point("lon", "lat")
    rows = fixes.groupBy(*FIX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_fix = rows.groupBy(*FIX_KEY).agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_fix.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.when(no_position, F.col("_rows")).otherwise(0)).cast("long").alias("no_position"),
        F.sum(F.when(non_finite, F.col("_rows")).otherwise(0)).cast("long").alias("non_finite"),
        F.sum(F.when(F.col("time").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("no_time"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("exact_repeats"),
        (F.sum("_distinct") - F.count(F.lit(1))).cast("long").alias("resent"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["rows", "no_position", "non_finite", "no_time", "exact_repeats", "resent"]]
    )


def late_arrival_summary(fixes: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month of ``time``: rows, rows received over an hour late and over a day late."""
    t, r = F.col("time"), F.col("received")
    return (
        fixes.where(t.isNotNull())
        .groupBy(year_month_label("time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(r > t + F.expr("INTERVAL 1 HOUR"), 1)).alias("late_hour"),
            F.count(F.when(r > t + F.expr("INTERVAL 24 HOURS"), 1)).alias("late_day"),
        )
    )


def object_activity(fixes: DataFrame) -> DataFrame:
    """Per object: distinct trajectories, rows, and first and last fix time."""
    return fixes.groupBy("oid").agg(
        F.count_distinct("id").alias("trajectories"),
        F.count(F.lit(1)).alias("rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def trajectory_bounding_boxes(fixes: DataFrame) -> DataFrame:
    """Per (id, oid): bounding rectangle and row count of its point fixes."""
    return (
        fixes.where(is_point("lon", "lat"))
        .groupBy("id", "oid")
        .agg(
            F.min("lon").alias("min_x"),
            F.max("lon").alias("max_x"),
            F.min("lat").alias("min_y"),
            F.max("lat").alias("max_y"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def trajectory_time_span(fixes: DataFrame) -> DataFrame:
    """Per trajectory id: earliest and latest non-null fix time."""
    return fixes.groupBy("id").agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"))


def curate(fixes: DataFrame, path: str) -> DataFrame:
    """Write each fix once with its first ``received`` to ``path``; return the stored table."""
    first_arrivals(fixes).write.mode("errorifexists").parquet(path)
    return fixes.sparkSession.read.parquet(path)


def merge_batch(batch: DataFrame, path: str) -> DataFrame:
    """Append to the stored table at ``path`` the fixes of ``batch`` it does not hold yet.

    The stored table's file list is fixed when the plan is made, so the appended files do
    not feed back into the same merge; a rerun finds every fix present and appends nothing.
    """
    spark = batch.sparkSession
    target = spark.read.parquet(path)
    new_fixes(batch, target).select(*FIX_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Jobs over a data folder.

def distinct_fixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct fixes."""
    return distinct_rows(read_fixes(spark, data_dir))


def curate_fixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each fix once at its first arrival and return the stored table."""
    return curate(read_fixes(spark, data_dir), fresh_path(spark, "curated_fixes"))


def merge_fix_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fixes received before the cutoff, then merge the later ones into them."""
    fixes = read_fixes(spark, data_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    path = fresh_path(spark, "merged_fixes")
    curate(fixes.where(F.col("received") < cutoff), path)
    batch = fixes.where(F.col("received") >= cutoff)
    merge_batch(batch, path)
    return merge_batch(batch, path)


def fix_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, missing positions, non-finite positions, missing times, exact copies and
    re-sent rows."""
    return fix_quality_summary(read_fixes(spark, data_dir))


def late_arrival_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 'yyyy-MM' month of ``time``: rows, rows received over an hour late and over a day
    late."""
    return late_arrival_summary(read_fixes(spark, data_dir))


def object_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: distinct trajectories, rows, and first and last fix time."""
    return object_activity(read_fixes(spark, data_dir))


def trajectory_bounding_boxes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (id, oid): bounding rectangle and row count of its point fixes."""
    return trajectory_bounding_boxes(read_fixes(spark, data_dir))


def trajectory_time_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trajectory id: earliest and latest non-null fix time."""
    return trajectory_time_span(read_fixes(spark, data_dir))


# DuckDB reference queries over the same tables, used by the tests.

DISTINCT_FIXES_SQL = "SELECT DISTINCT * FROM gps_fixes"

CURATED_FIXES_SQL = "SELECT id, oid, lon, lat, time, min(received) AS received FROM gps_fixes GROUP BY ALL"

FIX_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS no_position,
       count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (isfinite(lon) AND isfinite(lat))) AS non_finite,
       count(*) FILTER (WHERE time IS NULL) AS no_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_fixes)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM gps_fixes))
         - (SELECT count(*) FROM (SELECT DISTINCT id, oid, lon, lat, time FROM gps_fixes)) AS resent
FROM gps_fixes
"""

LATE_ARRIVAL_SUMMARY_SQL = """
SELECT strftime(time, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE received - time > INTERVAL 1 HOUR) AS late_hour,
       count(*) FILTER (WHERE received - time > INTERVAL 24 HOUR) AS late_day
FROM gps_fixes WHERE time IS NOT NULL GROUP BY 1
"""

OBJECT_ACTIVITY_SQL = """
SELECT oid, count(DISTINCT id) AS trajectories, count(*) AS rows, min(time) AS first_time, max(time) AS last_time
FROM gps_fixes GROUP BY oid
"""

TRAJECTORY_BOUNDING_BOXES_SQL = """
SELECT id, oid, min(lon) AS min_x, max(lon) AS max_x, min(lat) AS min_y, max(lat) AS max_y, count(*) AS rows
FROM gps_fixes WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
GROUP BY id, oid
"""

TRAJECTORY_TIME_SPAN_SQL = "SELECT id, min(time) AS start_time, max(time) AS end_time FROM gps_fixes GROUP BY id"
