"""Structured Streaming versions of ingestion, deduplication and the live reports.

Sources are Parquet tables, files or folders that grow as uploads arrive. With
``spark.wayfarer.state.dir`` set, every query keeps its progress and its result there, so a new
session resumes where the last one stopped; without it each run starts anew.

Sinks are idempotent per micro-batch, because a batch interrupted by a failure is run
again with the same id after a restart:

- reports keep their state in Spark's state store and rewrite their (small) result table
  from the complete aggregate after each batch;
- the deduplicated feed and the ingested lines are written to one folder per batch id
  (``batch=<id>``), overwritten if the batch runs again, so nothing is lost or doubled;
  which rows are new is decided from the state store, never by reading stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.calendar import hour_of_day, in_years, is_workday, month_label, year_label
from wayfarer.functions.geometry import Circle, in_circle, is_point, within
from wayfarer.operators.proximity import NEIGHBOURS, PAD, join_cell, offsets_array
from wayfarer.plans import city
from wayfarer.session import state_path
from wayfarer.sources.lines import FIX_LINE_SCHEMA, INVALID, SKIPPED, VALID, classify_fix_lines
from wayfarer.sources.tables import FIX_KEY, FIX_LINES, FIX_SCHEMA, FIXES, POI_SCHEMA, table_path

LINE_SCHEMA = "file_name string, line_no bigint, line string"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All parts of the state on an executor share one limited cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a table of ``folder``: its one file, or the part files arriving in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # For a path without a pattern the stream takes it as a base folder, which a file is not.
    return reader.parquet(table_path(folder, table)[:-1] + "[t]")


def run_available(stream: DataFrame, mode: str, batch_fn, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The state is kept on disk unless the session names another place for it: Spark's default
    holds every row of it in the executors' memory.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # A stream takes the settings that its session has when it starts.
    conf = stream.sparkSession.conf
    added = {} if conf.get(STATE_STORE, None) else STATE_ON_DISK
    for key, value in added.items():
        conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key in added:
            conf.unset(key)
    query.awaitTermination()


def overwrite_result(path: str):
    """Batch sink that replaces the result table with the batch's complete aggregate."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# Live reports.

def workday_hourly_presence_stream(fixes: DataFrame, circle: Circle = city.WATCH_POINT) -> DataFrame:
    """Distinct (id, oid) per hour near the place on workdays, all dates pooled.

    The state holds each (hour, id, oid) once, so the counts stay exact however late rows
    arrive; no row is dropped for lateness.
    """
    near = fixes.where(is_point("lon", "lat") & in_circle(circle) & F.col("time").isNotNull() & is_workday("time"))
    return (
        near.select(hour_of_day("time").alias("hour"), "id", "oid")
        .dropDuplicates(["hour", "id", "oid"])
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def on_time_hourly_counts_stream(fixes: DataFrame) -> DataFrame:
    """Rows per (date, hour) of measurement, split into on time (received at most an hour
    after measurement) and late. A row's class depends only on its own two times."""
    timed = fixes.where(F.col("time").isNotNull())
    on_time = F.col("received") <= F.col("time") + F.expr("INTERVAL 1 HOUR")
    return timed.groupBy(F.to_date("time").alias("date"), hour_of_day("time").alias("hour")).agg(
        F.count(F.when(on_time, 1)).alias("on_time"),
        F.count(F.when(~on_time, 1)).alias("late"),
    )


def area_visits_stream(fixes: DataFrame, circle: Circle = city.WATCH_POINT, pause: int = city.VISIT_PAUSE) -> DataFrame:
    """Each object's visits to the place: fixes in it at most ``pause`` minutes apart, one to the next.

    The state holds each distinct fix and the open and past visits, so a fix that comes late can
    still lengthen a visit or join two.
    """
    near = fixes.where(F.col("time").isNotNull() & is_point("lon", "lat") & in_circle(circle)).select(*FIX_KEY).dropDuplicates(FIX_KEY)
    # A window ends before its last fix's pause does, so that is a microsecond longer.
    visit = F.session_window("time", f"{pause} minutes 1 microsecond")
    return near.groupBy("oid", visit).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.size(F.collect_set("id")).cast("long").alias("trajectories"), F.count("*").alias("fixes"),
    ).drop("session_window")


def poi_monthly_popularity_stream(
    fixes: DataFrame, pois: DataFrame, r: float = city.PAIR_RADIUS, years=city.POPULARITY_YEARS
) -> DataFrame:
    """Monthly POI popularity kept up to date against a static POI table.

    Each distinct fix is let through once (state store), paired with the static POIs of its
    3 x 3 grid neighbourhood, and its pairs are added to the per-(year, location, month)
    counts, so a fix never counts twice.
    """
    c = float(r) * (1.0 + PAD)
    qualifying = fixes.where(
        is_point("lon", "lat") & F.col("time").isNotNull() & is_workday("time") & in_years(years, "time")
    )
    seen = qualifying.select(*FIX_KEY).dropDuplicates(FIX_KEY)
    located = seen.select(
        F.col("lon").alias("fx"), F.col("lat").alias("fy"),
        year_label("time").alias("year"), month_label("time").alias("month"),
        join_cell("lon", c).alias("_gx"), join_cell("lat", c).alias("_gy"),
    )
    places = (
        pois.where(is_point("lon", "lat"))
        .select("id", "tags", "lon", "lat")
        .distinct()
        .groupBy("lon", "lat")
        .agg(F.count(F.lit(1)).alias("pois"))
        .withColumn("_o", F.explode(offsets_array(NEIGHBOURS)))
        .select(
            "lon", "lat", "pois",
            (join_cell("lon", c) + F.col("_o.dx")).alias("_nx"),
            (join_cell("lat", c) + F.col("_o.dy")).alias("_ny"),
        )
    )
    pairs = located.join(
        places, (located["_gx"] == places["_nx"]) & (located["_gy"] == places["_ny"]), "inner"
    ).where(within("lon", "lat", "fx", "fy", float(r)))
    return pairs.groupBy("year", "lon", "lat", "month").agg(F.sum("pois").cast("long").alias("count"))


# Deduplicated feed and line ingestion, written per batch.

def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


def first_arrivals_stream(fixes: DataFrame) -> DataFrame:
    """Per fix: its earliest ``received`` so far and the first and latest batch that saw it.

    The state store holds one row per distinct fix, and a micro-batch only touches the
    fixes it carries. ``current_timestamp()`` is the micro-batch's own timestamp, recorded
    with its offsets, so a replayed batch sees the same value.
    """
    stamped = fixes.withColumn("_batch", F.current_timestamp())
    return stamped.groupBy(*FIX_KEY).agg(
        F.min("received").alias("received"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
    )


def dedupe_sink(path: str):
    """Append the fixes first seen in each micro-batch, at their earliest arrival.

    Fed by ``first_arrivals_stream`` in update mode: a fix updated in this batch is new
    exactly when this batch is also the first that saw it. Each batch writes its own folder,
    overwritten if the batch runs again after a failure.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(*FIX_SCHEMA.fieldNames())
        new.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def least_lines_stream(lines: DataFrame) -> DataFrame:
    """Per (file_name, line_no) the least text that any arrival gave, updated as lines arrive.

    A repeated upload gives the same text again, so the state store keeps it from being
    written twice: only lines first seen or replaced in a batch carry its timestamp.
    """
    stamped = lines.withColumn("_line", F.struct("line", F.current_timestamp().alias("seen")))
    least = stamped.groupBy("file_name", "line_no").agg(F.min("_line").alias("_least"), F.max("_line.seen").alias("_now"))
    return least.where(F.col("_least.seen") == F.col("_now")).select("file_name", "line_no", "_least.line")


def ingest_sink(path: str):
    """Append each batch's valid lines to a typed table and its invalid ones to a quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = classify_fix_lines(batch).persist()
        for outcome in (VALID, INVALID, SKIPPED):
            fields = FIX_LINE_SCHEMA.names if outcome == VALID else ["reason"] if outcome == INVALID else []
            part = lines.where(F.col("outcome") == outcome).select("file_name", "line_no", "line", *fields)
            part.write.mode("overwrite").parquet(batch_folder(f"{path}/{outcome}", batch_id))
        lines.unpersist()

    return write


def ingested(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """The typed table (``valid``) or the quarantine (``invalid``) of a streamed ingestion.

    A line number given anew with a lesser text is replaced; such rows are rare, and only
    they need the comparison with what other batches and outcomes hold for their line.
    """
    extra = {VALID: FIX_LINE_SCHEMA.fields, INVALID: [T.StructField("reason", T.StringType())], SKIPPED: []}
    line = T.StructType.fromDDL(LINE_SCHEMA).fields
    tables = {o: spark.read.schema(T.StructType([*line, *fields])).parquet(f"{path}/{o}") for o, fields in extra.items()}
    key = ["file_name", "line_no"]
    texts = tables[VALID].select(*key, "line").union(tables[INVALID].select(*key, "line")).union(tables[SKIPPED].select(*key, "line"))
    replaced = texts.groupBy(*key).agg(F.min("line").alias("_least"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    found = tables[outcome].join(replaced, key, "left")
    return found.where(F.col("_least").isNull() | (F.col("_least") == F.col("line"))).drop("_least")


def curated_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[f.name for f in FIX_SCHEMA.fields])


# Jobs over a data folder: each streams the folder's table through to the end and returns
# the result table. Checkpoints and results lie together in one folder, keyed by the
# source folder (see ``session.state_path``).

def place_of(spark: SparkSession, name: str, data_dir: str) -> str:
    return state_path(spark, f"streams/{name}", data_dir)


def stream_workday_hourly_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes into the live workday presence report and return it."""
    base = place_of(spark, "workday_hourly_presence", data_dir)
    stream = table_stream(spark, data_dir, FIXES, FIX_SCHEMA)
    report = workday_hourly_presence_stream(stream)
    run_available(report, "complete", overwrite_result(f"{base}/result"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result").select(F.col("hour").cast("int"), F.col("count").cast("long"))


def stream_on_time_hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes into the on-time and late hourly counts and return them."""
    base = place_of(spark, "on_time_hourly_counts", data_dir)
    stream = table_stream(spark, data_dir, FIXES, FIX_SCHEMA)
    report = on_time_hourly_counts_stream(stream)
    run_available(report, "complete", overwrite_result(f"{base}/result"), f"{base}/checkpoint")
    result = spark.read.parquet(f"{base}/result")
    return result.select("date", F.col("hour").cast("int"), F.col("on_time").cast("long"), F.col("late").cast("long"))


def stream_area_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes into the log of visits to the watched place and return it."""
    base = place_of(spark, "area_visits", data_dir)
    report = area_visits_stream(table_stream(spark, data_dir, FIXES, FIX_SCHEMA))
    run_available(report, "complete", overwrite_result(f"{base}/result"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result").select("oid", "start_time", "end_time", "trajectories", "fixes")


def stream_poi_monthly_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes into the monthly POI popularity report and return it."""
    base = place_of(spark, "poi_monthly_popularity", data_dir)
    stream = table_stream(spark, data_dir, FIXES, FIX_SCHEMA)
    pois = spark.read.schema(POI_SCHEMA).parquet(f"{data_dir.rstrip('/')}/poi_places.parquet")
    report = poi_monthly_popularity_stream(stream, pois)
    run_available(report, "complete", overwrite_result(f"{base}/result"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result").select("year", "lon", "lat", "month", "count")


def stream_dedupe_fixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fixes through the live dedupe and return the deduplicated feed."""
    base = place_of(spark, "dedupe_fixes", data_dir)
    stream = table_stream(spark, data_dir, FIXES, FIX_SCHEMA)
    run_available(first_arrivals_stream(stream), "update", dedupe_sink(f"{base}/fixes"), f"{base}/checkpoint")
    return curated_feed(spark, f"{base}/fixes")


def stream_ingest_fix_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the upload lines into a typed table and a quarantine; return the typed table."""
    base = place_of(spark, "ingest_fix_lines", data_dir)
    stream = least_lines_stream(table_stream(spark, data_dir, FIX_LINES, LINE_SCHEMA))
    run_available(stream, "update", ingest_sink(f"{base}/lines"), f"{base}/checkpoint")
    return ingested(spark, f"{base}/lines", VALID).select("file_name", "line_no", *FIX_LINE_SCHEMA.names)


# DuckDB reference query for the on-time counts, used by the tests.

ON_TIME_HOURLY_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       count(*) FILTER (WHERE received - time <= INTERVAL 1 HOUR) AS on_time,
       count(*) FILTER (WHERE received - time > INTERVAL 1 HOUR) AS late
FROM gps_fixes WHERE time IS NOT NULL GROUP BY 1, 2
"""

AREA_VISITS_SQL = """
WITH f AS (SELECT DISTINCT id, oid, lon, lat, time FROM gps_fixes WHERE time IS NOT NULL AND isfinite(lon) AND isfinite(lat)
             AND (lon + 322357) * (lon + 322357) + (lat - 4463408) * (lat - 4463408) <= 4000000),
b AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY oid ORDER BY time) > INTERVAL 30 MINUTE, true) AS begins FROM f),
v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY oid ORDER BY time) AS visit FROM b)
SELECT oid, min(time) AS start_time, max(time) AS end_time, count(DISTINCT id) AS trajectories, count(*) AS fixes FROM v GROUP BY oid, visit
"""
