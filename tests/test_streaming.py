"""Streaming jobs resume from their checkpoint: files arriving after a stop are processed
once, and the final tables equal the batch results over all rows. Rows are made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wayfarer.operators.dedupe import first_arrivals
from wayfarer.plans import ingest, popularity, presence, quality
from wayfarer.plans.presence import workday_hourly_presence
from wayfarer.sources.lines import classify_fix_lines
from wayfarer.sources.tables import FIX_SCHEMA, FIXES
from wayfarer.streaming import hotspots, jobs

FIX_ARROW = pa.schema([
    ("id", pa.int64()), ("oid", pa.int64()), ("lon", pa.float64()), ("lat", pa.float64()),
    ("time", pa.timestamp("us")), ("received", pa.timestamp("us")),
])


def _fix_rows(n=600, seed=1):
    rng = random.Random(seed)
    base = dt.datetime(2009, 3, 2, 6, 0, 0)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(minutes=7 * i)
        fix = (i % 40, 7 if i % 3 else 100, -322357.0 + rng.randint(-1500, 1500), 4463408.0 + rng.randint(-1500, 1500), t)
        rows.append((*fix, t + dt.timedelta(seconds=rng.randint(1, 7200))))
        if i % 9 == 0:
            rows.append((*fix, t + dt.timedelta(days=2)))
        if i % 11 == 0:
            rows.append(rows[-1])
    rows.sort(key=lambda r: r[5])
    return rows


def _write_parts(folder, table, rows, schema, parts, start=0):
    folder = os.path.join(folder, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in schema]
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(folder, f"part-{start + k:03d}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedupe_resumes_without_loss_or_repeats(spark, scratch):
    rows = _fix_rows()
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    half = len(rows) // 2
    _write_parts(src, FIXES, rows[:half], FIX_ARROW, 3)
    stream = jobs.first_arrivals_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA, max_files=1))
    jobs.run_available(stream, "update", jobs.dedupe_sink(out), ck)
    _write_parts(src, FIXES, rows[half:], FIX_ARROW, 3, start=3)
    stream = jobs.first_arrivals_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA, max_files=1))
    jobs.run_available(stream, "update", jobs.dedupe_sink(out), ck)
    expected = first_arrivals(spark.createDataFrame(rows, FIX_SCHEMA))
    assert _rows(jobs.curated_feed(spark, out)) == _rows(expected)


def test_replayed_batch_overwrites_itself(spark, scratch):
    rows = _fix_rows(200, seed=4)
    out = os.path.join(scratch, "out")
    batch = spark.createDataFrame(rows, FIX_SCHEMA)
    same = F.lit("2024-01-01 00:00:00").cast("timestamp")
    update = first_arrivals(batch).withColumn("_first_batch", same).withColumn("_last_batch", same)
    sink = jobs.dedupe_sink(out)
    sink(update, 0)
    sink(update, 0)
    assert _rows(jobs.curated_feed(spark, out)) == _rows(first_arrivals(batch))


def test_live_presence_equals_batch_after_restart(spark, scratch):
    rows = _fix_rows(900, seed=2)
    src, res, ck = (os.path.join(scratch, d) for d in ("src", "res", "ck"))
    os.makedirs(src)
    _write_parts(src, FIXES, rows[:400], FIX_ARROW, 2)
    report = jobs.workday_hourly_presence_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA, max_files=1))
    jobs.run_available(report, "complete", jobs.overwrite_result(res), ck)
    _write_parts(src, FIXES, rows[400:], FIX_ARROW, 2, start=2)
    report = jobs.workday_hourly_presence_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA, max_files=1))
    jobs.run_available(report, "complete", jobs.overwrite_result(res), ck)
    batch = workday_hourly_presence(spark.createDataFrame(rows, FIX_SCHEMA))
    assert _rows(spark.read.parquet(res).select("hour", "count")) == _rows(batch)


def test_late_fixes_lengthen_and_join_visits(spark, scratch):
    x, y, start = -322357.0, 4463408.0, dt.datetime(2009, 3, 2, 6)
    fix = lambda minute, id=1, far=0.0: (id, 5, x + far, y, start + dt.timedelta(minutes=minute), start)
    src, res, ck = (os.path.join(scratch, d) for d in ("src", "res", "ck"))
    at = lambda minute: start + dt.timedelta(minutes=minute)
    steps = [
        ([fix(0), fix(60), fix(60), fix(91)], [(5, at(0), at(0), 1, 1), (5, at(60), at(60), 1, 1), (5, at(91), at(91), 1, 1)]),
        ([fix(30, id=2), fix(0), fix(75, far=2000.5)], [(5, at(0), at(60), 2, 3), (5, at(91), at(91), 1, 1)]),
    ]
    for n, (rows, visits) in enumerate(steps):
        _write_parts(src, FIXES, rows, FIX_ARROW, 2, start=2 * n)
        report = jobs.area_visits_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA, max_files=1))
        jobs.run_available(report, "complete", jobs.overwrite_result(res), ck)
        assert _rows(spark.read.parquet(res)) == visits


def test_state_is_on_disk_and_tasks_that_read_sums_follow_rows(spark, scratch, monkeypatch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    _write_parts(src, FIXES, _fix_rows(100, seed=9), FIX_ARROW, 1)
    jobs.run_available(hotspots.new_fixes_stream(jobs.table_stream(spark, src, FIXES, FIX_SCHEMA)), "append", hotspots.hotspot_sink(out), ck)
    kinds = {os.path.splitext(name)[1] for _, _, names in os.walk(os.path.join(ck, "state")) for name in names}
    assert kinds & {".zip", ".changelog"} and ".delta" not in kinds
    assert spark.conf.get(jobs.STATE_STORE, None) is None
    monkeypatch.setattr(hotspots, "ROWS_PER_TASK", 10)
    rows = spark.read.parquet(f"{out}/sums").count()
    assert hotspots.live_hotspots(spark, out).rdd.getNumPartitions() == -(-rows // 10) > 8


def test_streamed_lines_equal_batch_ingestion(spark, scratch):
    # Made-up upload lines, including a header, a blank, a bad time and a repeated line number.
    lines = [("f1", 1, "id,oid,lon,lat,time"), ("f1", 2, "1,7,1.0,2.0,2009-01-01 00:00:00"),
             ("f1", 3, ""), ("f1", 4, "1,7,1.0,2.0,2009-13-01 00:00:00"), ("f2", 1, "2,8,,3.0,2009-01-02 00:00:00"),
             ("f2", 2, "3,8,4.0,3.0,2009-01-02 00:00:09"), ("f2", 2, "2,8,4.0,3.0,2009-01-02 00:00:09")]
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    _write_parts(src, "fix_lines", lines[:5], schema, 2)
    stream = lambda: jobs.least_lines_stream(jobs.table_stream(spark, src, "fix_lines", jobs.LINE_SCHEMA, 1))
    jobs.run_available(stream(), "update", jobs.ingest_sink(out), ck)
    _write_parts(src, "fix_lines", lines[5:] + lines[:2], schema, 2, start=2)
    jobs.run_available(stream(), "update", jobs.ingest_sink(out), ck)
    streamed = jobs.ingested(spark, out, "valid").select("file_name", "line_no", "id", "oid", "lon", "lat", "time")
    rejected = jobs.ingested(spark, out, "invalid").select("file_name", "line_no", "reason")
    assert _rows(rejected) == [("f1", 4, "bad_time")]
    batch = classify_fix_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    expected = batch.where("outcome = 'valid'").select("file_name", "line_no", "id", "oid", "lon", "lat", "time")
    assert _rows(streamed) == _rows(expected)
    assert len(_rows(expected)) == 3


POI_ARROW = pa.schema([("id", pa.int64()), ("tags", pa.string()), ("lon", pa.float64()), ("lat", pa.float64())])
LINE_ARROW = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def test_every_job_resumes_in_a_new_session(spark, scratch):
    """Each job runs in one session, more files arrive, and another session ends with what the
    batch job gives over all rows."""
    rows = _fix_rows(500, seed=3)
    lines = [(f"f{i % 9}", i, f"{r[0]},{r[1]},{r[2]},{r[3]},{r[4]}" if i % 7 else "made-up junk") for i, r in enumerate(rows)]
    _write_parts(scratch, "poi_places", [(1, "a", -322357.0, 4463408.0), (2, None, -322300.0, 4463500.0)], POI_ARROW, 1)
    pairs = [
        (jobs.stream_workday_hourly_presence_job, presence.workday_hourly_presence_job),
        (jobs.stream_dedupe_fixes_job, quality.curate_fixes_job),
        (jobs.stream_ingest_fix_lines_job, ingest.ingest_fix_lines_job),
        (jobs.stream_poi_monthly_popularity_job, popularity.poi_monthly_popularity_job),
    ]
    sessions = [spark.newSession(), spark.newSession()]
    for session, part in zip(sessions, (slice(0, 300), slice(300, None))):
        session.conf.set("spark.wayfarer.state.dir", os.path.join(scratch, "state"))
        session.conf.set("spark.sql.shuffle.partitions", "4")
        _write_parts(scratch, FIXES, rows[part], FIX_ARROW, 2, start=part.start)
        _write_parts(scratch, "fix_lines", lines[part], LINE_ARROW, 2, start=part.start)
        results = [_rows(job(session, scratch)) for job, _ in pairs]
        on_time = jobs.stream_on_time_hourly_counts_job(session, scratch).agg(F.sum("on_time"), F.sum("late")).first()
    for result, (_, batch) in zip(results, pairs):
        assert result == _rows(batch(spark, scratch))
    late = sum(r[5] > r[4] + dt.timedelta(hours=1) for r in rows)
    assert tuple(on_time) == (len(rows) - late, late)
