"""Ingestion of raw upload lines into typed tables with a quarantine for bad lines.

One pass classifies every line and writes the valid and the invalid lines in one job, as
two folders of one table partitioned by outcome. Every run writes a folder of its own and
returns it once complete, so a rerun after a stop adds no row to an earlier result and takes
none from it. The per-file report is aggregated from the same classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import fresh_path
from wayfarer.sources.lines import INVALID, SKIPPED, VALID, classify_fix_lines, classify_poi_lines
from wayfarer.sources.tables import FIX_LINES, POI_LINES, read_table

FIX_COLUMNS = ["file_name", "line_no", "id", "oid", "lon", "lat", "time"]
FIX_QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
POI_COLUMNS = ["line_no", "id", "tags", "lon", "lat"]
POI_QUARANTINE_COLUMNS = ["line_no", "line", "reason"]


def ingest(classified: DataFrame, path: str) -> DataFrame:
    """Write valid and invalid lines as ``outcome=valid`` and ``outcome=invalid`` folders of a
    new table at ``path``; return the table, which may have no rows."""
    # Each task writes its own rows of both outcomes; no shuffle onto the few outcome values.
    classified.where(F.col("outcome") != SKIPPED).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return classified.sparkSession.read.schema(classified.schema).parquet(path)


def ingest_fix_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse trajectory lines into typed fixes at ``path``; return the typed table."""
    return ingest(classify_fix_lines(lines), path).where(F.col("outcome") == VALID).select(*FIX_COLUMNS)


def ingest_poi_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse POI lines into typed POIs at ``path``; return the typed table."""
    return ingest(classify_poi_lines(lines), path).where(F.col("outcome") == VALID).select(*POI_COLUMNS)


def ingest_file_report(lines: DataFrame) -> DataFrame:
    """Per uploaded file: processed lines, valid, invalid and skipped ones, and the time
    range of its valid fixes."""
    def lines_with(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, 1))

    return classify_fix_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        lines_with(VALID).alias("valid"),
        lines_with(INVALID).alias("invalid"),
        lines_with(SKIPPED).alias("skipped"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


# Jobs over a data folder.

def ingest_fix_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trajectory lines into typed fixes at ``path``; return the typed table."""
    return ingest_fix_lines(read_table(spark, data_dir, FIX_LINES), fresh_path(spark, "fix_lines_ingest"))


def fix_lines_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload lines and return the quarantined ones with their reasons."""
    lines = ingest(classify_fix_lines(read_table(spark, data_dir, FIX_LINES)), fresh_path(spark, "fix_lines_ingest"))
    return lines.where(F.col("outcome") == INVALID).select(*FIX_QUARANTINE_COLUMNS)


def ingest_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: processed lines, valid, invalid and skipped ones, and the time range
    of its valid fixes."""
    return ingest_file_report(read_table(spark, data_dir, FIX_LINES))


def ingest_poi_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse POI lines into typed POIs at ``path``; return the typed table."""
    return ingest_poi_lines(read_table(spark, data_dir, POI_LINES), fresh_path(spark, "poi_lines_ingest"))


def poi_lines_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the POI lines and return the quarantined ones with their reasons."""
    lines = ingest(classify_poi_lines(read_table(spark, data_dir, POI_LINES)), fresh_path(spark, "poi_lines_ingest"))
    return lines.where(F.col("outcome") == INVALID).select(*POI_QUARANTINE_COLUMNS)


# DuckDB reference queries over the same tables, used by the tests.

def _clean(col: str) -> str:
    unbom = f"CASE WHEN starts_with({col}, chr(65279)) THEN substr({col}, 2) ELSE {col} END"
    return f"CASE WHEN ends_with({unbom}, chr(13)) THEN substr({unbom}, 1, length({unbom}) - 1) ELSE {unbom} END"


def _field(i: int) -> str:
    f = f"trim(parts[{i}])"
    unq = f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') THEN substr({f}, 2, length({f}) - 2) ELSE {f} END"
    return f"trim({unq})"


_COORD_OK = (
    "({f} = '' OR (regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST({f} AS DOUBLE))))"
)
_INT_OK = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_TIME = (
    "CASE WHEN regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    " THEN try_strptime(f4, '%Y-%m-%d %H:%M:%S') END"
)

CLASSIFIED_FIX_LINES_SQL = f"""
WITH picked AS (SELECT file_name, line_no, min(line) AS line FROM fix_lines GROUP BY 1, 2),
t AS (SELECT *, {_clean('line')} AS text FROM picked),
s AS (SELECT *, string_split(text, ',') AS parts FROM t),
f AS (SELECT file_name, line_no, line, text, len(parts) AS n,
             {_field(1)} AS f0, {_field(2)} AS f1, {_field(3)} AS f2, {_field(4)} AS f3, {_field(5)} AS f4 FROM s),
c AS (SELECT *, {_TIME} AS ts,
        CASE WHEN text = '' OR text = 'id,oid,lon,lat,time' THEN NULL
             WHEN n <> 5 THEN 'field_count'
             WHEN NOT ({_INT_OK.format(f='f0')} AND {_INT_OK.format(f='f1')}) THEN 'bad_id'
             WHEN NOT ({_COORD_OK.format(f='f2')} AND {_COORD_OK.format(f='f3')}) THEN 'bad_coordinate'
             WHEN {_TIME} IS NULL THEN 'bad_time' END AS reason
      FROM f)
SELECT *, CASE WHEN text = '' OR text = 'id,oid,lon,lat,time' THEN 'skipped'
               WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS outcome
FROM c
"""

INGEST_FIX_LINES_SQL = f"""
SELECT file_name, line_no, CAST(f0 AS BIGINT) AS id, CAST(f1 AS BIGINT) AS oid,
       CAST(NULLIF(f2, '') AS DOUBLE) AS lon, CAST(NULLIF(f3, '') AS DOUBLE) AS lat, ts AS time
FROM ({CLASSIFIED_FIX_LINES_SQL}) WHERE outcome = 'valid'
"""

FIX_LINES_QUARANTINE_SQL = f"SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_FIX_LINES_SQL}) WHERE outcome = 'invalid'"

INGEST_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE outcome = 'valid') AS valid,
       count(*) FILTER (WHERE outcome = 'invalid') AS invalid, count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       min(ts) FILTER (WHERE outcome = 'valid') AS first_time, max(ts) FILTER (WHERE outcome = 'valid') AS last_time
FROM ({CLASSIFIED_FIX_LINES_SQL}) GROUP BY file_name
"""

_POI_FIELD = '("(?:[^"]|"")*"|(?:[^,"][^,]*)?)'
_POI_LINE = f"^{_POI_FIELD},{_POI_FIELD},{_POI_FIELD},{_POI_FIELD}$"


def _poi_field(i: int) -> str:
    raw = f"regexp_extract(text, '{_POI_LINE}', {i})"
    return f"CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"


CLASSIFIED_POI_LINES_SQL = f"""
WITH t AS (SELECT line_no, line, {_clean('line')} AS text FROM poi_lines),
f AS (SELECT *, regexp_matches(text, '{_POI_LINE}') AS shape,
             trim({_poi_field(1)}) AS f1, {_poi_field(2)} AS f2, trim({_poi_field(3)}) AS f3, trim({_poi_field(4)}) AS f4
      FROM t),
c AS (SELECT *,
        CASE WHEN text = '' OR text = 'id,tags,lon,lat' THEN NULL
             WHEN NOT shape THEN 'field_count'
             WHEN NOT {_INT_OK.format(f='f1')} THEN 'bad_id'
             WHEN NOT ({_COORD_OK.format(f='f3')} AND {_COORD_OK.format(f='f4')}) THEN 'bad_coordinate' END AS reason
      FROM f)
SELECT *, CASE WHEN text = '' OR text = 'id,tags,lon,lat' THEN 'skipped'
               WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS outcome
FROM c
"""

INGEST_POI_LINES_SQL = f"""
SELECT line_no, CAST(f1 AS BIGINT) AS id, NULLIF(f2, '') AS tags,
       CAST(NULLIF(f3, '') AS DOUBLE) AS lon, CAST(NULLIF(f4, '') AS DOUBLE) AS lat
FROM ({CLASSIFIED_POI_LINES_SQL}) WHERE outcome = 'valid'
"""

POI_LINES_QUARANTINE_SQL = f"SELECT line_no, line, reason FROM ({CLASSIFIED_POI_LINES_SQL}) WHERE outcome = 'invalid'"
