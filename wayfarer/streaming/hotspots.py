"""Seasonal hotspot counts kept up to date while fixes stream in.

A location's count is its number of distinct seasonal fixes times the number of distinct fixes
around it, and each factor is a sum over fixes. So every micro-batch only adds what its new fixes
change: they raise the sums of the locations around them, and locations new to the season sum up
all fixes so far. The counts are read by adding up what the batches wrote.

Which fixes are new is decided from the state store. Each batch writes folders of its own and
reads only those of earlier batches, so one that is run again after a failure replaces its part.
"""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.calendar import in_date_ranges
from wayfarer.functions.geometry import is_point
from wayfarer.operators.rings import near, ring_sums
from wayfarer.plans import city
from wayfarer.plans.hotspots import ROWS_PER_TASK
from wayfarer.sources.tables import FIX_KEY, FIX_SCHEMA, FIXES
from wayfarer.streaming.jobs import batch_folder, place_of, run_available, table_stream

# Fixes per location, in and out of season.
POINTS = "x double, y double, seasonal long, fixes long"
# What a batch adds to a location: seasonal fixes there, and fixes around it.
SUMS = "x double, y double, seasonal long, around long"


def new_fixes_stream(fixes: DataFrame) -> DataFrame:
    """Each distinct fix with a position once, however often and late it is repeated."""
    plain_zero = {c: F.col(c) + F.lit(0.0) for c in ("lon", "lat")}  # -0.0 is the same place as 0.0
    return fixes.where(is_point("lon", "lat")).select(*FIX_KEY).withColumns(plain_zero).dropDuplicates(FIX_KEY)


def _written(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches wrote, or only those before a given one."""
    if before == 0:
        # Known to be empty when planning, so that joins with it are left out.
        return spark.createDataFrame([], schema).where(F.lit(False))
    rows = spark.read.schema(f"{schema}, batch long").parquet(path)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def hotspot_sink(path: str, r: float = city.PAIR_RADIUS, season: list[tuple[date, date]] = city.SEASON):
    """Add each batch of new fixes to the sums under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seasonal = F.count(F.when(in_date_ranges(season, "time"), 1)).alias("seasonal")
        points = batch.groupBy(F.col("lon").alias("x"), F.col("lat").alias("y")).agg(seasonal, F.count("*").alias("fixes"))
        points.write.mode("overwrite").parquet(batch_folder(f"{path}/points", batch_id))
        new = spark.read.schema(POINTS).parquet(batch_folder(f"{path}/points", batch_id))

        earlier = _written(spark, f"{path}/points", POINTS, batch_id)
        touched = near(earlier.where("seasonal > 0").select("x", "y"), new, r).distinct().persist()
        starting = new.where("seasonal > 0").select("x", "y").join(touched, ["x", "y"], "left_anti").persist()
        sums = ring_sums(touched.union(starting), new, [r], weight="fixes")
        sums = sums.union(ring_sums(starting, near(earlier, starting, r), [r], weight="fixes"))

        added = new.where("seasonal > 0").select("x", "y", "seasonal", F.lit(0).cast("long").alias("around"))
        added = added.union(sums.select("x", "y", F.lit(0).cast("long"), "w"))
        added.write.mode("overwrite").parquet(batch_folder(f"{path}/sums", batch_id))
        starting.unpersist()
        touched.unpersist()

    return write


def live_hotspots(spark: SparkSession, path: str) -> DataFrame:
    """The counts after the last batch: distinct fix pairs per seasonal location.

    The number of tasks follows from the number of rows, so that none of them holds more in time.
    """
    sums = _written(spark, f"{path}/sums", SUMS)
    sums = sums.repartition(max(1, ceil(sums.count() / ROWS_PER_TASK)), "x", "y").groupBy(F.col("x").alias("lon"), F.col("y").alias("lat"))
    return sums.agg((F.sum("seasonal") * F.sum("around")).alias("count"))


def stream_seasonal_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes into the seasonal hotspot counts and return them."""
    base = place_of(spark, "seasonal_hotspots", data_dir)
    stream = new_fixes_stream(table_stream(spark, data_dir, FIXES, FIX_SCHEMA))
    run_available(stream, "append", hotspot_sink(f"{base}/hotspots"), f"{base}/checkpoint")
    return live_hotspots(spark, f"{base}/hotspots")
