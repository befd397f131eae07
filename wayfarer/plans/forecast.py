"""Which part of the city a moving object enters next, learned from where earlier trajectories went."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.geometry import Box, grid_cell
from wayfarer.plans import city
from wayfarer.plans.trips import city_fixes
from wayfarer.session import materialize
from wayfarer.sources.tables import read_fixes

# Trajectories that began before this day are learned from, the others forecast.
LEARNED_UNTIL = date(2009, 7, 1)


def cell_paths(fixes: DataFrame, size: float, box: Box = city.CITY_BOX) -> DataFrame:
    """The cells each trajectory entered: (id, fix, cell), fix being the first (time, lon, lat) there.

    A trajectory can be very long, so fixes that stay in their cell are left out within each hour
    first, and then over the whole path.
    """
    cell = F.struct(grid_cell("lon", size).alias("x"), grid_cell("lat", size).alias("y")).alias("cell")
    hour = F.struct(F.to_date("time"), F.hour("time")).alias("hour")
    rows = city_fixes(fixes, box).select("id", hour, F.struct("time", "lon", "lat").alias("fix"), cell)
    for part in (["id", "hour"], ["id"]):
        before = F.lag("cell").over(Window.partitionBy(*part).orderBy("fix"))
        rows = rows.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("cell"))).drop("before")
    return rows.drop("hour")


def next_area_forecast(fixes: DataFrame, learned_until: date = LEARNED_UNTIL, size: float = city.DENSITY_CELL, box: Box = city.CITY_BOX) -> DataFrame:
    """For every cell on the later paths but their last: the next cell, and the one forecast on entry.

    The forecast is the cell that most often followed this one on learned paths, the least in ties.
    Where none did, the object is taken to go straight on; on a path's first cell it is then null.
    """
    path = Window.partitionBy("id").orderBy("fix")
    around = [F.lag("cell").over(path).alias("before"), F.lead("cell").over(path).alias("next"), F.first("fix.time").over(path).alias("began")]
    steps = cell_paths(fixes, size, box).select("id", F.row_number().over(path).cast("long").alias("step"), "cell", *around)
    steps = materialize(steps.where(F.col("next").isNotNull()))
    early = F.col("began") < F.lit(learned_until).cast("timestamp_ntz")
    followed = steps.where(early).groupBy("cell", "next").agg((-F.count("*")).alias("order"))
    learned = followed.groupBy("cell").agg(F.min(F.struct("order", "next"))["next"].alias("guess"))
    # At most one row for each cell of the rectangle.
    told = steps.where(~early).join(F.broadcast(learned), "cell", "left")
    guess = [F.coalesce(F.col(f"guess.{v}"), 2 * F.col(f"cell.{v}") - F.col(f"before.{v}")).alias(f"guess_{v}") for v in "xy"]
    return told.select("id", "step", *(F.col(f"{c}.{v}").alias(f"{c}_{v}") for c in ("cell", "next") for v in "xy"), *guess)


def next_area_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next cell of 1 km for all trajectories since July 2009, forecast from those before."""
    return next_area_forecast(read_fixes(spark, data_dir))
