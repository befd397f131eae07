"""Steps between the consecutive fixes of each trajectory, with position glitches flagged.

A misplaced fix (a tenfold coordinate, a jump across the city) shows as a step far longer than
anything moves in its time; usually both the step to it and the step from it are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.geometry import is_point
from wayfarer.sources.tables import read_fixes

# Metres per second beyond which a step is a glitch; steps under a second count as one.
GLITCH_SPEED = 100.0


def trajectory_segments(fixes: DataFrame, glitch_speed: float = GLITCH_SPEED) -> DataFrame:
    """One row per two consecutive distinct fixes of a trajectory, by (time, lon, lat).

    ``speed`` is null where no time passes. Nothing is removed.
    """
    points = fixes.where(is_point("lon", "lat") & F.col("time").isNotNull()).select("id", "time", "lon", "lat").distinct()
    after = Window.partitionBy("id").orderBy("time", "lon", "lat")
    steps = points.select(
        "id",
        *(F.col(c).alias(f"start_{c}") for c in ("time", "lon", "lat")),
        *(F.lead(c).over(after).alias(f"end_{c}") for c in ("time", "lon", "lat")),
    ).where(F.col("end_time").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    measured = steps.withColumn("seconds", micros / F.lit(1e6)).withColumn(
        "metres", F.hypot(F.col("end_lon") - F.col("start_lon"), F.col("end_lat") - F.col("start_lat"))
    )
    return measured.withColumn("speed", F.when(F.col("seconds") > 0, F.col("metres") / F.col("seconds"))).withColumn(
        "glitch", F.col("metres") > glitch_speed * F.greatest("seconds", F.lit(1.0))
    )


def trajectory_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of all trajectories with their length, speed and whether they are glitches."""
    return trajectory_segments(read_fixes(spark, data_dir))


# DuckDB reference query over the same table, used by the tests.
TRAJECTORY_SEGMENTS_SQL = """
WITH p AS (SELECT DISTINCT id, time, lon, lat FROM gps_fixes
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND time IS NOT NULL),
s AS (SELECT id, time AS start_time, lon AS start_lon, lat AS start_lat,
             lead(time) OVER w AS end_time, lead(lon) OVER w AS end_lon, lead(lat) OVER w AS end_lat
      FROM p WINDOW w AS (PARTITION BY id ORDER BY time, lon, lat)),
m AS (SELECT *, date_diff('microsecond', start_time, end_time) / 1e6 AS seconds,
             sqrt((end_lon - start_lon) * (end_lon - start_lon) + (end_lat - start_lat) * (end_lat - start_lat)) AS metres
      FROM s WHERE end_time IS NOT NULL)
SELECT *, CASE WHEN seconds > 0 THEN metres / seconds END AS speed, metres > 100 * greatest(seconds, 1) AS glitch FROM m
"""
