"""Spatial layout of the fixes: balanced tiles, their rectangles, quadtree cells and samples.

Tiling the fixes into compact tiles of similar row count and storing them by tile lets
later box queries skip whole tiles, and the tile rectangles show how the points are spread.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.geometry import Box, is_point
from wayfarer.operators.selection import box_range
from wayfarer.operators.sampling import bernoulli_sample, poisson_sample
from wayfarer.operators.tiling import assign_tiles, quadtree_leaves, tile_rectangles, write_by_tile
from wayfarer.plans import city
from wayfarer.plans.store import TiledStore
from wayfarer.session import fresh_path, materialize, output_path, state_path
from wayfarer.sources.csv import write_headerless
from wayfarer.sources.tables import FIX_COLUMNS, FIX_SCHEMA, FIXES, read_fixes, table_path

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
# The store that is extended starts with what was received before this time.
FIRST_LOAD_BEFORE = datetime(2010, 1, 1)


def spatial_partition(fixes: DataFrame, path: str, n: int = city.TILES, exact: bool = True) -> DataFrame:
    """Tile every fix with a point and store the fixes by tile at ``path``; return the table."""
    tiled = assign_tiles(fixes.where(is_point("lon", "lat")), n, exact=exact)
    write_by_tile(tiled, path, tiles=n)
    return read_by_tile(fixes.sparkSession, path)


def read_by_tile(spark: SparkSession, path: str) -> DataFrame:
    """The fixes stored by tile at ``path``, which may be none."""
    schema = T.StructType([*FIX_SCHEMA.fields, T.StructField("tile", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def partition_mbrs(fixes: DataFrame, n: int = city.TILES) -> DataFrame:
    """Rectangle, width, height and row count of every non-empty tile (exact cuts)."""
    rects = tile_rectangles(assign_tiles(fixes.where(is_point("lon", "lat")), n))
    return rects.select(
        "tile", "min_x", "max_x", "min_y", "max_y",
        (F.col("max_x") - F.col("min_x")).alias("width"),
        (F.col("max_y") - F.col("min_y")).alias("height"),
        "count",
    )


def partition_overview(
    fixes: DataFrame, path: str, n: int = city.TILES, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample the point fixes with replacement, tile the sample and report tile rectangles.

    The tiled sample is written once as a table, which cuts its lineage; the sampled
    points (x, y) and the rectangles (min_x, max_x, min_y, max_y) are exported from it as
    headerless CSV under ``path``.
    """
    spark = fixes.sparkSession
    sample = materialize(poisson_sample(fixes.where(is_point("lon", "lat")), fraction, seed))
    assign_tiles(sample, n).write.mode("errorifexists").parquet(f"{path}/sample")
    tiled = spark.read.parquet(f"{path}/sample")
    write_headerless(tiled.select(F.col("lon").alias("x"), F.col("lat").alias("y")), f"{path}/points")
    rects = tile_rectangles(tiled).select("tile", "min_x", "max_x", "min_y", "max_y", "count")
    rects.write.mode("errorifexists").parquet(f"{path}/rectangles")
    stored = spark.read.parquet(f"{path}/rectangles")
    write_headerless(stored.orderBy("tile").select("min_x", "max_x", "min_y", "max_y"), f"{path}/mbrs")
    return stored


def approx_spatial_partition(fixes: DataFrame, path: str, n: int = city.TILES) -> DataFrame:
    """Tile with approximate quantile cuts, store by tile, and summarise each tile."""
    stored = spatial_partition(fixes, path, n, exact=False)
    return tile_rectangles(stored).select("tile", "count", "min_x", "max_x", "min_y", "max_y")


def tiled_store(spark: SparkSession, data_dir: str) -> str:
    """The folder of a complete tiled store of the fixes as they are now.

    The store's name holds a digest of the table's files with their sizes and times, so a
    changed table gets a new store and an unchanged one is tiled once per shared folder. The
    tile rectangles are written last; a store without them was interrupted and is left alone.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, FIXES))
    listed = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    base = output_path(spark, "tiled_stores", f"{listed[0]}-{listed[1] & (1 << 64) - 1:016x}")
    complete = _complete_stores(spark, base)
    if complete:
        return complete[0]
    path = f"{base}/{uuid.uuid4().hex}"
    stored = spatial_partition(read_fixes(spark, data_dir), f"{path}/fixes")
    # One file, so that the rectangles are there as a whole or not at all.
    tile_rectangles(stored).repartition(1).write.mode("errorifexists").parquet(f"{path}/tiles")
    return path


def _complete_stores(spark: SparkSession, base: str) -> list[str]:
    """The stores under ``base`` whose tile rectangles are written."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*.parquet")
    try:
        found = files.load(base).where(F.col("path").contains("/tiles/part-")).select("path").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r.path.split("/tiles/part-")[0] for r in found)


def box_range_on_tiles(stored: DataFrame, rectangles: DataFrame, box: Box = city.CITY_BOX) -> DataFrame:
    """Fixes in ``box`` read from a store partitioned by tile.

    Only tiles whose rectangle meets the box are read: the matching tile numbers (at most
    one per tile) become a filter on the partition column, so Spark lists and scans only
    those folders, and the sorted files let Parquet statistics skip row groups within them.
    """
    meets = (
        (F.col("min_x") <= F.lit(box.x1)) & (F.col("max_x") >= F.lit(box.x0))
        & (F.col("min_y") <= F.lit(box.y1)) & (F.col("max_y") >= F.lit(box.y0))
    )
    tiles = [row.tile for row in rectangles.where(meets).select("tile").collect()]
    return box_range(stored.where(F.col("tile").isin(tiles)), box).select(*FIX_COLUMNS)


def quadtree_tiles(
    fixes: DataFrame,
    root: Box = city.QUADTREE_ROOT,
    max_rows: int = city.QUADTREE_MAX_ROWS,
    max_depth: int = city.QUADTREE_MAX_DEPTH,
) -> DataFrame:
    """Leaf cells of a quadtree over the city square, split where they hold too many fixes."""
    return quadtree_leaves(fixes, root, max_rows, max_depth)


# Jobs over a data folder.

def spatial_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile every fix with a point and store the fixes by tile at ``path``; return the table."""
    return spatial_partition(read_fixes(spark, data_dir), fresh_path(spark, "fixes_by_tile"))


def approx_spatial_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile with approximate quantile cuts, store by tile, and summarise each tile."""
    return approx_spatial_partition(read_fixes(spark, data_dir), fresh_path(spark, "fixes_by_approx_tile"))


def partition_mbrs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangle, width, height and row count of every non-empty tile (exact cuts)."""
    return partition_mbrs(read_fixes(spark, data_dir))


def partition_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the point fixes with replacement, tile the sample and report tile rectangles."""
    return partition_overview(read_fixes(spark, data_dir), fresh_path(spark, "partition_overview"))


def extend_tiled_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fixes received before 2010 by tile, add the later ones, and report how full the tiles are."""
    store = TiledStore(spark, state_path(spark, "tiled_fixes", table_path(data_dir, FIXES)))
    fixes = read_fixes(spark, data_dir)
    store.load(fixes, before=FIRST_LOAD_BEFORE)
    store.load(fixes)
    return store.fill()


def box_range_on_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the box query from the fixes stored by tile; build that store on the first call."""
    path = tiled_store(spark, data_dir)
    return box_range_on_tiles(read_by_tile(spark, f"{path}/fixes"), spark.read.parquet(f"{path}/tiles"))


def quadtree_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf cells of a quadtree over the city square, split where they hold too many fixes."""
    return quadtree_tiles(read_fixes(spark, data_dir))


def sample_bernoulli_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10 % Bernoulli sample of the fixes."""
    return bernoulli_sample(read_fixes(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def sample_with_replacement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable Poisson(0.1) sample of the fixes with replacement."""
    return poisson_sample(read_fixes(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


# DuckDB reference queries over the same tables, used by the tests. Cuts are found from
# running counts over the sorted values, as the definition states.

TILED_FIXES_SQL = """
WITH p AS (SELECT * FROM gps_fixes WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
hx AS (SELECT lon AS v, count(*) AS n FROM p GROUP BY lon),
cx AS (SELECT v, sum(n) OVER (ORDER BY v) AS cum, (SELECT count(*) FROM p) AS m FROM hx),
xc AS (SELECT k, min(v) AS cut FROM cx, range(1, 8) t(k) WHERE cum * 8 >= k * m GROUP BY k),
ps AS (SELECT p.*, (SELECT count(*) FROM xc WHERE xc.cut < p.lon) AS slab FROM p),
hy AS (SELECT slab, lat AS v, count(*) AS n FROM ps GROUP BY slab, lat),
cy AS (SELECT slab, v, sum(n) OVER (PARTITION BY slab ORDER BY v) AS cum,
              sum(n) OVER (PARTITION BY slab) AS m FROM hy),
yc AS (SELECT slab, k, min(v) AS cut FROM cy, range(1, 8) t(k) WHERE cum * 8 >= k * m GROUP BY slab, k)
SELECT id, oid, lon, lat, time, received,
       CAST(slab * 8 + (SELECT count(*) FROM yc WHERE yc.slab = ps.slab AND yc.cut < ps.lat) AS INTEGER) AS tile
FROM ps
"""

SPATIAL_PARTITION_SQL = TILED_FIXES_SQL

PARTITION_MBRS_SQL = f"""
SELECT tile, min(lon) AS min_x, max(lon) AS max_x, min(lat) AS min_y, max(lat) AS max_y,
       max(lon) - min(lon) AS width, max(lat) - min(lat) AS height, count(*) AS count
FROM ({TILED_FIXES_SQL}) GROUP BY tile
"""

EXTEND_TILED_STORE_SQL = """
WITH p AS (SELECT *, received < TIMESTAMP '2010-01-01' AS early FROM gps_fixes
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
hx AS (SELECT lon AS v, count(*) AS n FROM p WHERE early GROUP BY lon),
cx AS (SELECT v, sum(n) OVER (ORDER BY v) AS cum, (SELECT sum(n) FROM hx) AS m FROM hx),
xc AS (SELECT k, min(v) AS cut FROM cx, range(1, 8) t(k) WHERE cum * 8 >= k * m GROUP BY k),
ps AS (SELECT p.*, (SELECT count(*) FROM xc WHERE xc.cut < p.lon) AS slab FROM p),
hy AS (SELECT slab, lat AS v, count(*) AS n FROM ps WHERE early GROUP BY slab, lat),
cy AS (SELECT slab, v, sum(n) OVER (PARTITION BY slab ORDER BY v) AS cum, sum(n) OVER (PARTITION BY slab) AS m FROM hy),
yc AS (SELECT slab, k, min(v) AS cut FROM cy, range(1, 8) t(k) WHERE cum * 8 >= k * m GROUP BY slab, k)
SELECT CAST(slab * 8 + (SELECT count(*) FROM yc WHERE yc.slab = ps.slab AND yc.cut < ps.lat) AS INTEGER) AS tile,
       count(*) FILTER (WHERE early) AS first_rows, count(*) FILTER (WHERE NOT early) AS added_rows,
       min(lon) AS min_x, max(lon) AS max_x, min(lat) AS min_y, max(lat) AS max_y
FROM ps GROUP BY 1
"""

QUADTREE_TILES_SQL = """
WITH RECURSIVE p AS (
  SELECT lon, lat FROM gps_fixes
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)
    AND lon >= -345000 AND lon < -305000 AND lat >= 4440000 AND lat < 4480000),
cells(depth, x0, y0, size) AS (
  SELECT 0, -345000.0::DOUBLE, 4440000.0::DOUBLE, 40000.0::DOUBLE
  UNION ALL
  SELECT c.depth + 1, c.x0 + dx * c.size / 2, c.y0 + dy * c.size / 2, c.size / 2
  FROM cells c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) q(dx, dy)
  WHERE c.depth < 12 AND (SELECT count(*) FROM p WHERE lon >= c.x0 AND lon < c.x0 + c.size
                                                 AND lat >= c.y0 AND lat < c.y0 + c.size) > 2000),
counted AS (
  SELECT c.*, (SELECT count(*) FROM p WHERE lon >= c.x0 AND lon < c.x0 + c.size
                                     AND lat >= c.y0 AND lat < c.y0 + c.size) AS count FROM cells c)
SELECT CAST(depth AS INTEGER) AS depth, x0, y0, x0 + size AS x1, y0 + size AS y1, count
FROM counted WHERE count > 0 AND (count <= 2000 OR depth = 12)
"""
