"""Selections of fixes and POIs by place and text, and where the points lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.geometry import Box, Circle, grid_cell
from wayfarer.operators.selection import box_range, circle_range, label_quadrants, tags_contain, with_points
from wayfarer.plans import city
from wayfarer.session import fresh_path
from wayfarer.sources.csv import write_headerless
from wayfarer.sources.tables import POI_SCHEMA, read_fixes, read_pois


def fixes_in_box(fixes: DataFrame, box: Box = city.CITY_BOX) -> DataFrame:
    """Fixes whose point lies in the rectangle; all columns, repeats kept."""
    return box_range(fixes, box)


def fixes_in_circle(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Fixes within the circle, rim included; all columns, repeats kept."""
    return circle_range(fixes, circle)


def quadrants_in_box(fixes: DataFrame, box: Box = city.CITY_BOX, split=city.CITY_SPLIT) -> DataFrame:
    """Fixes in the rectangle with the quadrant of their point around ``split``."""
    return label_quadrants(box_range(fixes, box), split)


def restaurants_in_box(pois: DataFrame, box: Box = city.CITY_BOX, text: str = city.RESTAURANT) -> DataFrame:
    """POIs in the rectangle whose tags contain ``text``.

    Columns are taken by position and cast to the declared POI schema, so a source whose
    columns carry other names is read the same way.
    """
    typed = pois.toDF(*POI_SCHEMA.fieldNames()[: len(pois.columns)]).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in POI_SCHEMA.fields]
    )
    return tags_contain(box_range(typed, box), text).select("id", "tags", "lon", "lat")


def colocated_pois(pois: DataFrame) -> DataFrame:
    """Exact locations held by two or more POIs, with their ids in ascending order."""
    return (
        with_points(pois)
        .groupBy("lon", "lat")
        .agg(F.count(F.lit(1)).alias("places"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("places") >= 2)
    )


def point_density_grid(fixes: DataFrame, cell: float = city.DENSITY_CELL) -> DataFrame:
    """Rows per grid cell of side ``cell`` metres, repeats included."""
    return (
        with_points(fixes)
        .select(grid_cell("lon", cell).alias("cell_x"), grid_cell("lat", cell).alias("cell_y"))
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# Jobs over a data folder.

def box_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose point lies in ``box``, edges included."""
    return fixes_in_box(read_fixes(spark, data_dir))


def circle_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose point lies within ``circle.r`` of its centre, rim included."""
    return fixes_in_circle(read_fixes(spark, data_dir))


def quadrant_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixes in the city rectangle with their quadrant."""
    return quadrants_in_box(read_fixes(spark, data_dir))


def restaurants_in_box_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the restaurants and export them as headerless CSV under the shared folder."""
    found = restaurants_in_box(read_pois(spark, data_dir))
    write_headerless(found, fresh_path(spark, "restaurants_in_box"))
    return found


def colocated_pois_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact locations held by two or more POIs, with their ids in ascending order."""
    return colocated_pois(read_pois(spark, data_dir))


def point_density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per grid cell of side ``cell`` metres, repeats included."""
    return point_density_grid(read_fixes(spark, data_dir))


# DuckDB reference queries over the same tables, used by the tests.

POINT = "lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)"
IN_CITY = "lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070"

FIXES_IN_BOX_SQL = f"SELECT * FROM gps_fixes WHERE {POINT} AND {IN_CITY}"

FIXES_IN_CIRCLE_SQL = f"""
SELECT * FROM gps_fixes
WHERE {POINT} AND (lon + 322357) * (lon + 322357) + (lat - 4463408) * (lat - 4463408) <= 4000000
"""

QUADRANTS_IN_BOX_SQL = f"""
SELECT *, CAST(CASE WHEN lon <= -324297.5 AND lat <= 4461397 THEN 0
                    WHEN lon <= -324297.5 THEN 1
                    WHEN lat <= 4461397 THEN 2 ELSE 3 END AS INTEGER) AS quadrant
FROM gps_fixes WHERE {POINT} AND {IN_CITY}
"""

RESTAURANTS_IN_BOX_SQL = f"""
SELECT id, tags, lon, lat FROM poi_places
WHERE {POINT} AND {IN_CITY} AND strpos(tags, 'restaurant') > 0
"""

COLOCATED_POIS_SQL = f"""
SELECT lon, lat, count(*) AS places, list_sort(list(id)) AS ids
FROM poi_places WHERE {POINT} GROUP BY lon, lat HAVING count(*) >= 2
"""

POINT_DENSITY_GRID_SQL = f"""
SELECT CAST(floor(lon / 1000) AS BIGINT) AS cell_x, CAST(floor(lat / 1000) AS BIGINT) AS cell_y, count(*) AS count
FROM gps_fixes WHERE {POINT} GROUP BY 1, 2
"""
