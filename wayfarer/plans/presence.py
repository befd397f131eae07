"""How many trajectories pass near a place, by hour, weekday, date or month.

A trajectory is counted as a distinct ``(id, oid)`` pair. Spark plans the distinct count
as a partial aggregation on ``(group, id, oid)`` before the shuffle, so a trajectory with
millions of fixes near the place costs one row per map task, not one per fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.calendar import (
    date_label,
    hour_of_day,
    is_workday,
    month_label,
    weekday_name,
    weekday_number,
    year_label,
    year_month_label,
)
from wayfarer.functions.geometry import Box, Circle
from wayfarer.operators.selection import box_range, circle_range
from wayfarer.plans import city
from wayfarer.sources.tables import read_fixes


def _near(fixes: DataFrame, circle: Circle) -> DataFrame:
    return circle_range(fixes, circle).where(F.col("time").isNotNull())


def workday_hourly_presence(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Per hour of day, trajectories near the place on Monday to Friday, dates pooled."""
    return (
        _near(fixes, circle)
        .where(is_workday("time"))
        .groupBy(hour_of_day("time").alias("hour"))
        .agg(F.count_distinct("id", "oid").alias("count"))
        .orderBy("hour")
    )


def workday_hourly_average(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Mean of the hourly workday counts over the hours that have one; null if none."""
    return workday_hourly_presence(fixes, circle).agg(F.avg("count").cast("double").alias("avg_count"))


def approx_workday_hourly_presence(fixes: DataFrame, circle: Circle = city.WATCH_POINT, rsd: float = 0.01) -> DataFrame:
    """As ``workday_hourly_presence`` with a HyperLogLog++ estimate per hour.

    The sketch is merged from partial aggregates, so no shuffle of (id, oid) pairs is
    needed; duplicates never change it.
    """
    return (
        _near(fixes, circle)
        .where(is_workday("time"))
        .groupBy(hour_of_day("time").alias("hour"))
        .agg(F.approx_count_distinct(F.struct("id", "oid"), rsd).alias("count"))
        .orderBy("hour")
    )


def daily_hourly_presence(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Trajectories near the place per calendar date and hour, every day of the week."""
    return (
        _near(fixes, circle)
        .groupBy(F.to_date("time").alias("date"), hour_of_day("time").alias("hour"))
        .agg(F.count_distinct("id", "oid").alias("count"))
    )


def hourly_presence_by_weekday(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Trajectories near the place per weekday (1 Monday .. 7 Sunday) and hour."""
    return (
        _near(fixes, circle)
        .groupBy(weekday_number("time").alias("weekday"), hour_of_day("time").alias("hour"))
        .agg(F.count_distinct("id", "oid").alias("count"))
    )


def monthly_box_trajectories(fixes: DataFrame, box: Box = city.CITY_BOX) -> DataFrame:
    """Distinct trajectory ids seen in the rectangle per 'yyyy-MM' month."""
    return (
        box_range(fixes, box)
        .where(F.col("time").isNotNull())
        .groupBy(year_month_label("time").alias("month"))
        .agg(F.count_distinct("id").alias("trajectories"))
    )


def fix_calendar_enrichment(fixes: DataFrame) -> DataFrame:
    """Every timed fix with weekday name, 'dd-MM-yyyy' date, 'MM' month, 'yyyy' year and hour."""
    return fixes.where(F.col("time").isNotNull()).select(
        "id",
        "oid",
        "lon",
        "lat",
        "time",
        weekday_name("time").alias("day"),
        date_label("time").alias("date"),
        month_label("time").alias("month"),
        year_label("time").alias("year"),
        hour_of_day("time").alias("hour"),
    )


# Jobs over a data folder.

def workday_hourly_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day, trajectories near the place on Monday to Friday, dates pooled."""
    return workday_hourly_presence(read_fixes(spark, data_dir))


def workday_hourly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the hourly workday counts over the hours that have one; null if none."""
    return workday_hourly_average(read_fixes(spark, data_dir))


def approx_workday_hourly_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``workday_hourly_presence`` with a HyperLogLog++ estimate per hour."""
    return approx_workday_hourly_presence(read_fixes(spark, data_dir))


def daily_hourly_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories near the place per calendar date and hour, every day of the week."""
    return daily_hourly_presence(read_fixes(spark, data_dir))


def hourly_presence_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories near the place per weekday (1 Monday .. 7 Sunday) and hour."""
    return hourly_presence_by_weekday(read_fixes(spark, data_dir))


def monthly_box_trajectories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trajectory ids seen in the rectangle per 'yyyy-MM' month."""
    return monthly_box_trajectories(read_fixes(spark, data_dir))


def fix_calendar_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed fix with weekday name, 'dd-MM-yyyy' date, 'MM' month, 'yyyy' year and hour."""
    return fix_calendar_enrichment(read_fixes(spark, data_dir))


# DuckDB reference queries over the same tables, used by the tests.

NEAR_WATCH_POINT = """
lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND time IS NOT NULL
AND (lon + 322357) * (lon + 322357) + (lat - 4463408) * (lat - 4463408) <= 4000000
"""

WORKDAY_HOURLY_PRESENCE_SQL = f"""
SELECT CAST(hour(time) AS INTEGER) AS hour, count(DISTINCT (id, oid)) AS count
FROM gps_fixes WHERE {NEAR_WATCH_POINT} AND isodow(time) <= 5 GROUP BY 1
"""

WORKDAY_HOURLY_AVERAGE_SQL = f"SELECT CAST(avg(count) AS DOUBLE) AS avg_count FROM ({WORKDAY_HOURLY_PRESENCE_SQL})"

DAILY_HOURLY_PRESENCE_SQL = f"""
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, count(DISTINCT (id, oid)) AS count
FROM gps_fixes WHERE {NEAR_WATCH_POINT} GROUP BY 1, 2
"""

HOURLY_PRESENCE_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour,
       count(DISTINCT (id, oid)) AS count
FROM gps_fixes WHERE {NEAR_WATCH_POINT} GROUP BY 1, 2
"""

MONTHLY_BOX_TRAJECTORIES_SQL = """
SELECT strftime(time, '%Y-%m') AS month, count(DISTINCT id) AS trajectories
FROM gps_fixes
WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND time IS NOT NULL
  AND lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070
GROUP BY 1
"""

FIX_CALENDAR_ENRICHMENT_SQL = """
SELECT id, oid, lon, lat, time, strftime(time, '%A') AS day, strftime(time, '%d-%m-%Y') AS date,
       strftime(time, '%m') AS month, strftime(time, '%Y') AS year, CAST(hour(time) AS INTEGER) AS hour
FROM gps_fixes WHERE time IS NOT NULL
"""
