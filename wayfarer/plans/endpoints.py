"""Where trajectories start and end: quadrants of the city rectangle and density cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.columns import equality_flag
from wayfarer.functions.geometry import Box, grid_cell, is_point, quadrant
from wayfarer.operators.selection import box_range
from wayfarer.operators.trajectories import endpoint_pair_counts, endpoint_pairs, first_last
from wayfarer.plans import city
from wayfarer.sources.tables import read_fixes


def _labelled(fixes: DataFrame, box: Box, split) -> DataFrame:
    return (
        box_range(fixes, box)
        .where(F.col("time").isNotNull())
        .select("id", "time", "lon", "lat", quadrant(split[0], split[1]).alias("quadrant"))
    )


def trajectory_endpoints(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """Each trajectory's first and last fix inside the rectangle with their quadrants,
    one row per combination of tied start and end fixes."""
    return endpoint_pairs(_labelled(fixes, box, split), "quadrant")


def trajectory_endpoints_one(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """One start and one end per trajectory, ties broken by (time, lon, lat)."""
    ends = first_last(_labelled(fixes, box, split), keep=("quadrant",))
    return ends.select(
        "id",
        F.col("start.time").alias("start_time"),
        F.col("end.time").alias("end_time"),
        F.col("start.quadrant").alias("start_quadrant"),
        F.col("end.quadrant").alias("end_quadrant"),
    )


def same_quadrant_counts(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """Endpoint rows (ties multiplied) starting and ending in the same quadrant, or not."""
    pairs = endpoint_pair_counts(_labelled(fixes, box, split), "quadrant")
    return pairs.groupBy(equality_flag("start_quadrant", "end_quadrant").alias("same_quadrant")).agg(
        F.sum("pairs").cast("long").alias("count")
    )


def same_quadrant_counts_one(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """Trajectories whose single start and end lie in the same quadrant, or not."""
    ends = trajectory_endpoints_one(fixes, box, split)
    return ends.groupBy(equality_flag("start_quadrant", "end_quadrant").alias("same_quadrant")).agg(
        F.count(F.lit(1)).alias("count")
    )


def od_quadrant_matrix(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """Trajectories per (start quadrant, end quadrant)."""
    ends = trajectory_endpoints_one(fixes, box, split)
    return ends.groupBy("start_quadrant", "end_quadrant").agg(F.count(F.lit(1)).alias("trajectories"))


def trip_endpoint_density(fixes: DataFrame, cell: float = city.DENSITY_CELL) -> DataFrame:
    """Trajectory starts and ends per grid cell, anywhere, one start and end per trajectory."""
    timed = fixes.where(is_point("lon", "lat") & F.col("time").isNotNull()).select("id", "time", "lon", "lat")
    ends = first_last(timed)
    starts = ends.select(
        grid_cell("start.lon", cell).alias("cell_x"), grid_cell("start.lat", cell).alias("cell_y"),
        F.lit(1).alias("s"), F.lit(0).alias("e"),
    )
    finishes = ends.select(
        grid_cell("end.lon", cell).alias("cell_x"), grid_cell("end.lat", cell).alias("cell_y"),
        F.lit(0).alias("s"), F.lit(1).alias("e"),
    )
    return starts.unionByName(finishes).groupBy("cell_x", "cell_y").agg(
        F.sum("s").cast("long").alias("starts"), F.sum("e").cast("long").alias("ends")
    )


# Jobs over a data folder.

def trajectory_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trajectory's first and last fix inside the rectangle with their quadrants, one row
    per combination of tied start and end fixes."""
    return trajectory_endpoints(read_fixes(spark, data_dir))


def trajectory_endpoints_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One start and one end per trajectory, ties broken by (time, lon, lat)."""
    return trajectory_endpoints_one(read_fixes(spark, data_dir))


def same_quadrant_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint rows (ties multiplied) starting and ending in the same quadrant, or not."""
    return same_quadrant_counts(read_fixes(spark, data_dir))


def same_quadrant_counts_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories whose single start and end lie in the same quadrant, or not."""
    return same_quadrant_counts_one(read_fixes(spark, data_dir))


def od_quadrant_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectories per (start quadrant, end quadrant)."""
    return od_quadrant_matrix(read_fixes(spark, data_dir))


def trip_endpoint_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory starts and ends per grid cell, anywhere, one start and end per trajectory."""
    return trip_endpoint_density(read_fixes(spark, data_dir))


# DuckDB reference queries over the same tables, used by the tests.

LABELLED_SQL = """
SELECT id, time, lon, lat,
       CAST(CASE WHEN lon <= -324297.5 AND lat <= 4461397 THEN 0 WHEN lon <= -324297.5 THEN 1
                 WHEN lat <= 4461397 THEN 2 ELSE 3 END AS INTEGER) AS q
FROM gps_fixes
WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND time IS NOT NULL
  AND lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070
"""

TRAJECTORY_ENDPOINTS_SQL = f"""
WITH f AS ({LABELLED_SQL}), s AS (SELECT id, min(time) AS t0, max(time) AS t1 FROM f GROUP BY id)
SELECT s.id, s.t0 AS start_time, s.t1 AS end_time, a.q AS start_quadrant, b.q AS end_quadrant
FROM s JOIN f a ON a.id = s.id AND a.time = s.t0 JOIN f b ON b.id = s.id AND b.time = s.t1
"""

SAME_QUADRANT_COUNTS_SQL = f"""
SELECT start_quadrant = end_quadrant AS same_quadrant, count(*) AS count
FROM ({TRAJECTORY_ENDPOINTS_SQL}) GROUP BY 1
"""

TRAJECTORY_ENDPOINTS_ONE_SQL = f"""
WITH f AS ({LABELLED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY time, lon, lat) AS up,
                row_number() OVER (PARTITION BY id ORDER BY time DESC, lon DESC, lat DESC) AS down FROM f)
SELECT a.id, a.time AS start_time, b.time AS end_time, a.q AS start_quadrant, b.q AS end_quadrant
FROM r a JOIN r b ON a.id = b.id AND a.up = 1 AND b.down = 1
"""

SAME_QUADRANT_COUNTS_ONE_SQL = f"""
SELECT start_quadrant = end_quadrant AS same_quadrant, count(*) AS count
FROM ({TRAJECTORY_ENDPOINTS_ONE_SQL}) GROUP BY 1
"""

OD_QUADRANT_MATRIX_SQL = f"""
SELECT start_quadrant, end_quadrant, count(*) AS trajectories
FROM ({TRAJECTORY_ENDPOINTS_ONE_SQL}) GROUP BY 1, 2
"""

TRIP_ENDPOINT_DENSITY_SQL = """
WITH f AS (
  SELECT id, time, lon, lat FROM gps_fixes
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY time, lon, lat) AS up,
                row_number() OVER (PARTITION BY id ORDER BY time DESC, lon DESC, lat DESC) AS down FROM f),
e AS (SELECT CAST(floor(lon / 1000) AS BIGINT) AS cell_x, CAST(floor(lat / 1000) AS BIGINT) AS cell_y,
             CAST(up = 1 AS INTEGER) AS s, CAST(down = 1 AS INTEGER) AS e FROM r WHERE up = 1 OR down = 1)
SELECT cell_x, cell_y, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends FROM e GROUP BY 1, 2
"""
