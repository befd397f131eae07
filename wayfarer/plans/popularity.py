"""POI popularity: fixes and trajectories near points of interest.

A POI is the tuple ``(id, tags, lon, lat)`` and a fix ``(id, oid, lon, lat, time)``; each
pair counts once however often its rows repeat. Counts are grouped by POI location, so
POIs at the same coordinates add up. Pair counts never list pairs: both sides are
collapsed to weighted locations and summed with ``ring_sums``, for all radii in one pass, or
counted with ``visits`` where each trajectory counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.calendar import hour_of_day, in_years, is_workday, month_label, year_label
from wayfarer.functions.geometry import Box, is_point
from wayfarer.operators.proximity import distance_join
from wayfarer.operators.rings import ring_sums
from wayfarer.operators.selection import box_range, tags_contain
from wayfarer.operators.visits import visits
from wayfarer.plans import city
from wayfarer.session import fresh_path, materialize
from wayfarer.sources.tables import FIX_KEY, read_fixes, read_pois

REPORT_SCHEMA = "lon double, lat double, month string, count bigint, year int"


def _poi_locations(pois: DataFrame) -> DataFrame:
    """Distinct POIs with a point, as locations weighted by their number of POIs."""
    return (
        pois.where(is_point("lon", "lat"))
        .select("id", "tags", "lon", "lat")
        .distinct()
        .groupBy(F.col("lon").alias("x"), F.col("lat").alias("y"))
        .agg(F.count(F.lit(1)).alias("pois"))
    )


def _workday_fixes(fixes: DataFrame, years) -> DataFrame:
    return fixes.where(
        is_point("lon", "lat") & F.col("time").isNotNull() & is_workday("time") & in_years(years, "time")
    )


def _fix_locations(fixes: DataFrame, labels: dict) -> DataFrame:
    """Distinct fixes collapsed to (location, labels) with their number as weight."""
    return (
        fixes.select(*FIX_KEY)
        .distinct()
        .groupBy(F.col("lon").alias("px"), F.col("lat").alias("py"), *[v.alias(k) for k, v in labels.items()])
        .agg(F.count(F.lit(1)).alias("fw"))
    )


def _monthly_sides(fixes: DataFrame, pois: DataFrame, years) -> tuple[DataFrame, DataFrame]:
    """POI locations and workday fix locations by (year, month), each computed once and stored."""
    right = _fix_locations(_workday_fixes(fixes, years), {"year": year_label("time"), "month": month_label("time")})
    return materialize(_poi_locations(pois)), materialize(right)


def _monthly_counts(left: DataFrame, right: DataFrame, r: float) -> DataFrame:
    return _monthly_swept(left, right, [r]).drop("radius")


def _radius(radii) -> F.Column:
    """The radius that a row of ``ring_sums`` numbers."""
    return F.get(F.array(*(F.lit(int(r)) for r in radii)), F.col("radius").cast("int")).alias("radius")


def _monthly_swept(left: DataFrame, right: DataFrame, radii) -> DataFrame:
    sums = ring_sums(left, right, radii, right_xy=("px", "py"), keys=("year", "month"), weight="fw")
    return sums.select(
        _radius(radii), "year", F.col("x").alias("lon"), F.col("y").alias("lat"), "month", (F.col("pois") * F.col("w")).alias("count")
    )


def poi_monthly_popularity(pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS, years=city.POPULARITY_YEARS) -> DataFrame:
    """Per (year, POI location, month): distinct (POI, workday fix) pairs within ``r``."""
    return _monthly_counts(*_monthly_sides(fixes, pois, years), r)


def poi_monthly_popularity_sweep(pois: DataFrame, fixes: DataFrame, radii=city.SWEEP_RADII, years=city.POPULARITY_YEARS) -> DataFrame:
    """The monthly popularity at every radius of ``radii``, in one pass."""
    return _monthly_swept(*_monthly_sides(fixes, pois, years), radii)


def poi_monthly_top_k(pois: DataFrame, fixes: DataFrame, k: int = 10, r: float = city.PAIR_RADIUS, years=city.POPULARITY_YEARS) -> DataFrame:
    """The ``k`` most visited POI locations of each month, ranked by count, lon, lat.

    Spark limits each window group on the map side before the shuffle, so a month's
    group holds at most ``k`` rows per task.
    """
    ranked = poi_monthly_popularity(pois, fixes, r, years).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("year", "month").orderBy(F.desc("count"), "lon", "lat")),
    )
    return ranked.where(F.col("rank") <= k).select("year", "month", F.col("rank").cast("int"), "lon", "lat", "count")


def category(tags: str) -> F.Column:
    """The first ``key=value`` piece of POI tags, in lower case (A-Z) and without outer spaces."""
    pieces = F.transform(F.split(F.col(tags), ";"), lambda p: F.struct(F.trim(F.substring_index(p, "=", 1)).alias("key"), F.trim(F.regexp_replace(p, "^[^=]*+=?", "")).alias("value")))
    first = F.get(F.filter(pieces, lambda p: (p["key"] != "") & (p["value"] != "")), 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.concat(first["key"], F.lit("="), first["value"]), upper, upper.lower())


def poi_category_popularity(pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS, years=city.POPULARITY_YEARS) -> DataFrame:
    """Per month and POI category: (POI, workday fix) pairs within ``r``. Untagged POIs have no category."""
    right = materialize(_fix_locations(_workday_fixes(fixes, years), {"year": year_label("time"), "month": month_label("time")}))
    located = pois.where(is_point("lon", "lat")).select("lon", "lat", category("tags").alias("category"))
    located = materialize(located.groupBy("lon", "lat", "category").agg(F.count(F.lit(1)).alias("n")))
    places = located.select(F.col("lon").alias("x"), F.col("lat").alias("y")).distinct()
    near = ring_sums(places, right, [r], right_xy=("px", "py"), keys=("year", "month"), weight="fw")
    joined = located.join(near, (located["lon"] == near["x"]) & (located["lat"] == near["y"]))
    return joined.groupBy("year", "month", "category").agg(F.sum(F.col("n") * F.col("w")).cast("long").alias("count"))


def poi_radius_sweep(pois: DataFrame, fixes: DataFrame, radii=city.SWEEP_RADII) -> DataFrame:
    """Distinct (POI, fix) pairs within each radius, any time."""
    right = materialize(_fix_locations(fixes.where(is_point("lon", "lat")), {}))
    left = materialize(_poi_locations(pois))
    sums = ring_sums(left, right, radii, right_xy=("px", "py"), weight="fw").select(_radius(radii), (F.col("pois") * F.col("w")).alias("pairs"))
    every = pois.sparkSession.createDataFrame([(int(r), 0) for r in radii], "radius int, pairs long")
    return sums.union(every).groupBy("radius").agg(F.sum("pairs").cast("long").alias("pairs"))


def poi_visit_counts(pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS) -> DataFrame:
    """For every POI with a point: distinct trajectories and distinct fixes within ``r``."""
    located = pois.where(is_point("lon", "lat")).select("id", "lon", "lat")
    locations = located.select(F.col("lon").alias("x"), F.col("lat").alias("y")).distinct()
    right = materialize(_fix_locations(fixes.where(is_point("lon", "lat")), {"fid": F.col("id"), "foid": F.col("oid")}))
    near = visits(locations, right, r, who=("fid", "foid"), weight="fw")
    per_place = near.groupBy("x", "y").agg(F.sum("visitors").alias("visitors"), F.sum("w").alias("fixes"))
    joined = located.join(per_place, (located["lon"] == per_place["x"]) & (located["lat"] == per_place["y"]), "left")
    return joined.select(
        "id",
        F.coalesce(F.col("visitors"), F.lit(0)).cast("long").alias("visitors"),
        F.coalesce(F.col("fixes"), F.lit(0)).cast("long").alias("fixes"),
    )


def restaurant_hourly_presence(
    pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS, box: Box = city.CITY_BOX, text: str = city.RESTAURANT
) -> DataFrame:
    """Per restaurant in the rectangle and hour of day: distinct trajectories within ``r``
    on workdays, dates pooled."""
    restaurants = tags_contain(box_range(pois, box), text).select("id", "lon", "lat")
    locations = restaurants.select(F.col("lon").alias("x"), F.col("lat").alias("y")).distinct()
    timed = fixes.where(is_point("lon", "lat") & F.col("time").isNotNull() & is_workday("time"))
    right = materialize(
        timed.select(F.col("lon").alias("px"), F.col("lat").alias("py"), hour_of_day("time").alias("hour"),
                     F.col("id").alias("fid"), F.col("oid").alias("foid"))
        .distinct()
    )
    near = visits(locations, right, r, who=("fid", "foid"), keys=("hour",))
    per_place = near.groupBy("x", "y", "hour").agg(F.sum("visitors").alias("count"))
    joined = restaurants.join(per_place, (restaurants["lon"] == per_place["x"]) & (restaurants["lat"] == per_place["y"]))
    return joined.select("id", "hour", "count")


def poi_fix_pairs(pois: DataFrame, fixes: DataFrame, r: float = city.PAIR_RADIUS) -> DataFrame:
    """Every (POI, fix row) pair within ``r``; repeated fix rows give repeated pairs."""
    left = pois.select(F.col("id").alias("poi_id"), F.col("lon").alias("poi_lon"), F.col("lat").alias("poi_lat"))
    right = fixes.select("id", "oid", "lon", "lat", "time")
    return distance_join(left, right, r, left_xy=("poi_lon", "poi_lat"), right_xy=("lon", "lat"))


def poi_pairs(pois: DataFrame, r: float = city.PAIR_RADIUS) -> DataFrame:
    """Every ordered pair of POIs within ``r``, self pairs included."""
    left = pois.select("id", "lon", "lat")
    right = pois.select(F.col("id").alias("right_id"), F.col("lon").alias("right_lon"), F.col("lat").alias("right_lat"))
    return distance_join(left, right, r, left_xy=("lon", "lat"), right_xy=("right_lon", "right_lat"))


# Jobs over a data folder.

def poi_monthly_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV report per year, each sorted by count descending, and return them."""
    path = fresh_path(spark, "poi_monthly_popularity")
    result = poi_monthly_popularity(read_pois(spark, data_dir), read_fixes(spark, data_dir))
    (
        result.repartition("year")
        .sortWithinPartitions("year", F.desc("count"), "lon", "lat", "month")
        .write.partitionBy("year")
        .csv(path, header=True)
    )
    back = spark.read.schema(REPORT_SCHEMA).csv(path, header=True)
    return back.select(F.lpad(F.col("year").cast("string"), 4, "0").alias("year"), "lon", "lat", "month", "count")


def poi_monthly_popularity_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly popularity at every radius of ``radii``, in one plan over shared inputs."""
    return poi_monthly_popularity_sweep(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def poi_monthly_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most visited POI locations of each month, ranked by count, lon, lat."""
    return poi_monthly_top_k(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def poi_category_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workday visits per POI category and month."""
    return poi_category_popularity(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def poi_radius_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (POI, fix) pairs within each radius, any time."""
    return poi_radius_sweep(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def poi_visit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every POI with a point: distinct trajectories and distinct fixes within ``r``."""
    return poi_visit_counts(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def restaurant_hourly_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant in the rectangle and hour of day: distinct trajectories within ``r`` on
    workdays, dates pooled."""
    return restaurant_hourly_presence(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def distance_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (left row, right row) pair at Euclidean distance <= ``r``."""
    return poi_fix_pairs(read_pois(spark, data_dir), read_fixes(spark, data_dir))


def distance_self_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of POIs within 100 m, self pairs included."""
    return poi_pairs(read_pois(spark, data_dir))


# DuckDB reference queries over the same tables, used by the tests. They list pairs with a
# plain theta join, sharing no logic with the grid.

POINT = "lon IS NOT NULL AND lat IS NOT NULL AND isfinite(lon) AND isfinite(lat)"

POIS_SQL = f"SELECT DISTINCT id, tags, lon, lat FROM poi_places WHERE {POINT}"

WORKDAY_FIXES_SQL = f"""
SELECT DISTINCT id, oid, lon, lat, time FROM gps_fixes
WHERE {POINT} AND time IS NOT NULL AND isodow(time) <= 5 AND year(time) IN (2008, 2009)
"""


def near_sql(radius: int) -> str:
    return (
        f"f.lon BETWEEN p.lon - {radius} AND p.lon + {radius} AND f.lat BETWEEN p.lat - {radius} AND p.lat + {radius} "
        f"AND (p.lon - f.lon) * (p.lon - f.lon) + (p.lat - f.lat) * (p.lat - f.lat) <= {radius * radius}"
    )


def monthly_sql(radius: int) -> str:
    return f"""
SELECT strftime(f.time, '%Y') AS year, p.lon, p.lat, strftime(f.time, '%m') AS month, count(*) AS count
FROM ({POIS_SQL}) p JOIN ({WORKDAY_FIXES_SQL}) f ON {near_sql(radius)}
GROUP BY 1, 2, 3, 4
"""


POI_MONTHLY_POPULARITY_SQL = monthly_sql(100)

POI_MONTHLY_POPULARITY_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT CAST({r} AS INTEGER) AS radius, * FROM ({monthly_sql(r)})" for r in city.SWEEP_RADII
)

POI_MONTHLY_TOP_K_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, lon, lat, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY count DESC, lon, lat) AS rank
  FROM ({POI_MONTHLY_POPULARITY_SQL})) WHERE rank <= 10
"""

POI_RADIUS_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT CAST({r} AS INTEGER) AS radius, count(*) AS pairs
FROM ({POIS_SQL}) p JOIN (SELECT DISTINCT id, oid, lon, lat, time FROM gps_fixes WHERE {POINT}) f ON {near_sql(r)}"""
    for r in city.SWEEP_RADII
)

POI_VISIT_COUNTS_SQL = f"""
SELECT p.id, count(DISTINCT (f.id, f.oid)) FILTER (WHERE f.id IS NOT NULL) AS visitors,
       count(DISTINCT (f.id, f.oid, f.lon, f.lat, f.time)) FILTER (WHERE f.id IS NOT NULL) AS fixes
FROM (SELECT id, lon, lat FROM poi_places WHERE {POINT}) p
LEFT JOIN (SELECT DISTINCT id, oid, lon, lat, time FROM gps_fixes WHERE {POINT}) f ON {near_sql(100)}
GROUP BY p.id
"""

RESTAURANT_HOURLY_PRESENCE_SQL = f"""
SELECT p.id, CAST(hour(f.time) AS INTEGER) AS hour, count(DISTINCT (f.id, f.oid)) AS count
FROM (SELECT id, lon, lat FROM poi_places WHERE {POINT}
        AND lon BETWEEN -339220 AND -309375 AND lat BETWEEN 4444725 AND 4478070
        AND strpos(tags, 'restaurant') > 0) p
JOIN (SELECT * FROM gps_fixes WHERE {POINT} AND time IS NOT NULL AND isodow(time) <= 5) f ON {near_sql(100)}
GROUP BY 1, 2
"""

DISTANCE_JOIN_SQL = f"""
SELECT p.id AS poi_id, p.lon AS poi_lon, p.lat AS poi_lat, f.id, f.oid, f.lon, f.lat, f.time
FROM (SELECT * FROM poi_places WHERE {POINT}) p JOIN (SELECT * FROM gps_fixes WHERE {POINT}) f ON {near_sql(100)}
"""

DISTANCE_SELF_JOIN_SQL = f"""
SELECT p.id, p.lon, p.lat, f.id AS right_id, f.lon AS right_lon, f.lat AS right_lat
FROM (SELECT * FROM poi_places WHERE {POINT}) p JOIN (SELECT * FROM poi_places WHERE {POINT}) f ON {near_sql(100)}
"""
