"""Presence that can be published: places are coarsened until enough people share each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.calendar import hour_of_day
from wayfarer.functions.geometry import Box, grid_cell
from wayfarer.operators.selection import box_range
from wayfarer.plans import city
from wayfarer.session import fresh_path, materialize
from wayfarer.sources.csv import write_report
from wayfarer.sources.tables import FIX_KEY, read_fixes

# Side of the smallest cells in metres. Each next size is twice as wide.
SMALLEST = 250
SIZES = 8
# Objects that must share a cell before it is released.
SHARED_BY = 5
RELEASED = "hour int, size int, cell_x long, cell_y long, objects long, fixes long"


def anonymous_presence(fixes: DataFrame, shared_by: int = SHARED_BY, smallest: int = SMALLEST, sizes: int = SIZES, box: Box = city.CITY_BOX) -> DataFrame:
    """Objects and distinct fixes per hour of the day and cell, each fix in at most one row.

    A cell is released at the smallest size at which ``shared_by`` objects share what smaller cells
    didn't release. Fixes left after the largest size are withheld. Cells of one size make up those
    of the next, so after the first size only counts per cell and object are carried on.
    """
    cell = ["hour", "cell_x", "cell_y"]
    rows = box_range(fixes, box).where(F.col("time").isNotNull()).select(*FIX_KEY).distinct()
    places = [hour_of_day("time").alias("hour"), grid_cell("lon", smallest).alias("cell_x"), grid_cell("lat", smallest).alias("cell_y")]
    left = rows.groupBy(*places, "oid").agg(F.count("*").alias("fixes"))
    released = []
    for n in range(sizes):
        left = materialize(left)
        cells = materialize(left.groupBy(*cell).agg(F.count("oid").alias("objects"), F.sum("fixes").alias("fixes")))
        enough = F.col("objects") >= shared_by
        released.append(cells.where(enough).select("hour", F.lit(smallest << n).alias("size"), "cell_x", "cell_y", "objects", "fixes"))
        wider = ["hour", *(F.floor(F.col(c) / 2).alias(c) for c in cell[1:]), "oid"]
        left = left.join(cells.where(~enough).select(*cell), cell, "left_semi").groupBy(*wider).agg(F.sum("fixes").alias("fixes"))
    out = released[0]
    for part in released[1:]:
        out = out.union(part)
    return out


def anonymous_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the releasable presence in the city as one CSV report with a header and return it."""
    path = fresh_path(spark, "anonymous_presence")
    write_report(anonymous_presence(read_fixes(spark, data_dir)), path, ["hour", "size", "cell_x", "cell_y"])
    return spark.read.schema(RELEASED).csv(path, header=True)
