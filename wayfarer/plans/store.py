"""A lasting store of the fixes by spatial tile, which later arrivals are added to.

The first load sets the tiles; later ones are sorted into them, so stored rows never move. A load
covers the rows received from the end of the load before it up to its own end. Its files are written
first, to a folder of their own, and one row in the table ``loads`` then makes them part of the store:

- a load that was interrupted has no such row, and its files are never read;
- a load that is repeated finds its rows already covered and adds nothing;
- of two sessions that add the same rows at once, every reader picks the same one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.geometry import is_point
from wayfarer.operators.tiling import Cuts, find_cuts, write_by_tile
from wayfarer.plans import city
from wayfarer.sources.tables import FIX_SCHEMA

LOADS = "number int, attempt string, before timestamp_ntz, tiles int, x array<double>, y map<int,array<double>>"
STORED = T.StructType([*FIX_SCHEMA.fields, T.StructField("load", T.IntegerType()), T.StructField("attempt", T.StringType()), T.StructField("tile", T.IntegerType())])


class TiledStore:
    """The store in the folder ``path``, which any session can open, read and extend."""

    def __init__(self, spark: SparkSession, path: str, tiles: int = city.TILES):
        self.spark, self.path, self.tiles = spark, path, tiles

    def loads(self) -> list[Row]:
        """The loads that make up the store, in order; one short row each."""
        try:
            rows = self.spark.read.schema(LOADS).parquet(f"{self.path}/loads").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        found: dict[int, Row] = {}
        for row in sorted(rows, key=lambda r: (r.number, r.attempt)):
            found.setdefault(row.number, row)
        return list(found.values())

    def load(self, fixes: DataFrame, before: datetime | None = None) -> bool:
        """Add the fixes with a position that were received since the last load and before ``before``
        (by default all there are). Returns whether there was anything to cover.

        Rows must come in the order of ``received``: one that turns up with an earlier time than the
        end of a finished load is taken for stored.
        """
        known = self.loads()
        new = fixes.where(F.col("received") >= F.lit(known[-1].before)) if known else fixes
        if before is None:
            last = new.agg(F.max("received")).first()[0]
            before = last and last + timedelta(microseconds=1)
        if before is None or known and before <= known[-1].before:
            return False
        points = new.where(is_point("lon", "lat") & (F.col("received") < F.lit(before))).select(*FIX_SCHEMA.names)
        cuts = Cuts(known[0].tiles, list(known[0].x), dict(known[0].y)) if known else find_cuts(points, self.tiles)
        number, attempt = len(known), uuid.uuid4().hex
        write_by_tile(points.withColumn("tile", cuts.tile()), f"{self.path}/fixes/load={number}/attempt={attempt}", tiles=cuts.n)
        row = self.spark.createDataFrame([(number, attempt, before, cuts.n, cuts.x, cuts.y)], LOADS)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")
        return True

    def read(self) -> DataFrame:
        """All stored fixes with their ``tile`` and the number of their ``load``."""
        folders = [f"{self.path}/fixes/load={r.number}/attempt={r.attempt}" for r in self.loads()]
        if not folders:
            return self.spark.createDataFrame([], STORED).drop("attempt")
        return self.spark.read.schema(STORED).option("basePath", f"{self.path}/fixes").parquet(*folders).drop("attempt")

    def fill(self) -> DataFrame:
        """Per tile the rows of the first load and of later ones, and the rectangle around all of them."""
        return self.read().groupBy("tile").agg(
            F.count_if(F.col("load") == 0).alias("first_rows"),
            F.count_if(F.col("load") > 0).alias("added_rows"),
            F.min("lon").alias("min_x"),
            F.max("lon").alias("max_x"),
            F.min("lat").alias("min_y"),
            F.max("lat").alias("max_y"),
        )
