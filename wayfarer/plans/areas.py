"""Busy areas of the season: neighbouring busy cells reported as one place.

A busy square or road covers many adjacent cells. Fixes are reduced to one row per cell and visitor
before anything else, so a logger that never moves counts as one visitor and one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.calendar import in_date_ranges
from wayfarer.functions.geometry import Box
from wayfarer.operators.components import components
from wayfarer.operators.selection import box_range
from wayfarer.plans import city
from wayfarer.session import materialize
from wayfarer.sources.tables import FIX_KEY, read_fixes

AREA_CELL = 100.0
# A cell is busy from this many times the mean visitors of a cell on.
BUSY = 5
# The neighbours that follow a cell; the others are reached from their side.
FOLLOWING = [(0, 1), (1, -1), (1, 0), (1, 1)]


def hotspot_areas(fixes: DataFrame, season=city.SEASON, box: Box = city.CITY_BOX, side: float = AREA_CELL, busy: int = BUSY) -> DataFrame:
    """One row per area, the most visited first, named by its least cell.

    Visitors are distinct pairs of trajectory and object, and a missing id is a value like others.
    Cells that touch at a side or corner belong together, through chains of any length.
    """
    cell = F.struct(*(F.floor(F.col(c) / F.lit(side)).alias(name) for c, name in (("lon", "x"), ("lat", "y"))))
    extent = [F.min("lon").alias("min_x"), F.max("lon").alias("max_x"), F.min("lat").alias("min_y"), F.max("lat").alias("max_y")]
    wider = [f(c).alias(c) for f, c in ((F.min, "min_x"), (F.max, "max_x"), (F.min, "min_y"), (F.max, "max_y"))]
    points = box_range(fixes, box).where(in_date_ranges(season, "time")).select(*FIX_KEY).distinct()
    visits = materialize(points.groupBy(cell.alias("cell"), "id", "oid").agg(F.count("*").alias("fixes"), *extent))

    cells = visits.groupBy("cell").agg(F.count("*").alias("visitors"))
    every, visitors = cells.agg(F.count("*"), F.sum("visitors")).first()
    crowded = materialize(cells.where(F.col("visitors") * F.lit(every) >= F.lit(busy * (visitors or 0))).select("cell"))
    near = F.explode(F.array(*(F.struct((F.col("cell.x") + dx).alias("x"), (F.col("cell.y") + dy).alias("y")) for dx, dy in FOLLOWING)))
    links = crowded.select(F.col("cell").alias("from"), near.alias("cell")).join(crowded, "cell").select("from", "cell")
    roots = components(links).withColumnRenamed("node", "cell")
    areas = materialize(crowded.join(roots, "cell", "left").select("cell", F.coalesce("root", "cell").alias("area")))

    seen = visits.join(areas, "cell").groupBy("area", "id", "oid").agg(F.sum("fixes").alias("fixes"), *wider)
    whole = seen.groupBy("area").agg(F.count("*").alias("visitors"), F.sum("fixes").alias("fixes"), *wider)
    sizes = areas.groupBy("area").agg(F.count("*").alias("cells"))
    return whole.join(sizes, "area").select(
        F.col("area.x").alias("cell_x"), F.col("area.y").alias("cell_y"), "cells", "visitors", "fixes", "min_x", "max_x", "min_y", "max_y"
    ).orderBy(F.desc("visitors"), "cell_x", "cell_y")


def hotspot_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of busy cells in the city rectangle, February to June of 2007 to 2011."""
    return hotspot_areas(read_fixes(spark, data_dir))


# DuckDB reference query over the same tables, used by the tests.
HOTSPOT_AREAS_SQL = """
WITH RECURSIVE f AS (
  SELECT DISTINCT id, oid, lon, lat, time, CAST(floor(lon / 100) AS BIGINT) AS x, CAST(floor(lat / 100) AS BIGINT) AS y FROM gps_fixes
  WHERE lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070 AND month(time) BETWEEN 2 AND 6 AND year(time) BETWEEN 2007 AND 2011),
v AS (SELECT x, y, count(*) AS visitors FROM (SELECT DISTINCT x, y, id, oid FROM f) GROUP BY x, y),
busy AS (SELECT x, y FROM v WHERE visitors * (SELECT count(*) FROM v) >= 5 * (SELECT sum(visitors) FROM v)),
reach AS (SELECT x, y, x AS x0, y AS y0 FROM busy
          UNION SELECT b.x, b.y, r.x0, r.y0 FROM reach r JOIN busy b ON abs(b.x - r.x) <= 1 AND abs(b.y - r.y) <= 1),
area AS (SELECT x, y, min((x0, y0)) AS a FROM reach GROUP BY x, y),
seen AS (SELECT a, f.* FROM f JOIN area USING (x, y))
SELECT a[1] AS cell_x, a[2] AS cell_y, (SELECT count(*) FROM area WHERE area.a = seen.a) AS cells,
       (SELECT count(*) FROM (SELECT DISTINCT s.id, s.oid FROM seen s WHERE s.a = seen.a)) AS visitors,
       count(*) AS fixes, min(lon) AS min_x, max(lon) AS max_x, min(lat) AS min_y, max(lat) AS max_y
FROM seen GROUP BY a
"""
