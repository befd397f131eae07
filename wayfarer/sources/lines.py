"""Parsing raw upload lines into typed rows, with a reason for every rejected line.

Trajectory lines are ``id,oid,lon,lat,yyyy-MM-dd HH:mm:ss``; POI lines are
``id,tags,lon,lat`` with CSV quoting. Each line is classified as ``valid``, ``invalid``
(with the first failing check as its reason) or ``skipped`` (blank or a header). All checks
are Spark expressions evaluated in whole-stage generated code: regular expressions for the
shapes, ``try_cast`` for 64-bit range and ``try_make_timestamp_ntz`` for real calendar
dates, which never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIX_HEADER = "id,oid,lon,lat,time"
POI_HEADER = "id,tags,lon,lat"

# The typed fields of a trajectory line, in order.
FIX_LINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("oid", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
CLOCK = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# A POI field: quoted (doubled quotes inside) or unquoted (not starting with a quote). The
# possessive repeats keep the regular expression from recursing once per character.
POI_FIELD = r'("(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?)'
POI_LINE = rf"^{POI_FIELD},{POI_FIELD},{POI_FIELD},{POI_FIELD}\z"

VALID, INVALID, SKIPPED = "valid", "invalid", "skipped"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def _unquote_col(field: Column) -> Column:
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(wrapped, F.substring(field, F.lit(2), F.length(field) - F.lit(2))).otherwise(field)


def _trim_spaces(field: Column) -> Column:
    return F.trim(field)


def _coordinate_ok(field: Column) -> Column:
    value = field.try_cast("double")
    return (field == F.lit("")) | (field.rlike(DECIMAL) & value.isNotNull() & (F.abs(value) < F.lit(float("inf"))))


def _coordinate(field: Column) -> Column:
    return F.when(field == F.lit(""), F.lit(None).cast("double")).otherwise(field.try_cast("double"))


def _clock(field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, as TIMESTAMP_NTZ, else null.

    The shape check fixes every component's position, so plain substrings extract them.
    """
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(field, start, length).try_cast("int") for start, length in spans]
    return F.when(field.rlike(CLOCK), F.try_make_timestamp_ntz(*parts))


def classify_fix_lines(lines: DataFrame) -> DataFrame:
    """Classify trajectory upload lines.

    Input: ``file_name, line_no, line``. Identical rows count once, and of different texts
    sharing ``(file_name, line_no)`` only the least (in code-point order) is processed.
    Output: ``file_name, line_no, line, outcome, reason`` and the typed fields of
    ``FIX_LINE_SCHEMA`` (null unless valid).

    Each step is its own projection over named columns, so no expression is repeated
    inside another and the generated code stays small.
    """
    picked = lines.groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    keep = ["file_name", "line_no", "line"]
    cleaned = picked.select(*keep, clean_line(F.col("line")).alias("_text"))
    split = cleaned.select(
        *keep, "_text",
        F.transform(F.split(F.col("_text"), ",", -1), lambda p: _trim_spaces(_unquote_col(_trim_spaces(p)))).alias("_parts"),
    )
    fields = split.select(
        *keep, "_text", F.size("_parts").alias("_n"), *[F.get(F.col("_parts"), i).alias(f"_f{i}") for i in range(5)]
    )
    typed = fields.select(
        *keep, "_text", "_n",
        (F.col("_f0").rlike(INTEGER) & F.col("_f1").rlike(INTEGER)).alias("_int_shape"),
        F.col("_f0").try_cast("bigint").alias("id"),
        F.col("_f1").try_cast("bigint").alias("oid"),
        (_coordinate_ok(F.col("_f2")) & _coordinate_ok(F.col("_f3"))).alias("_coords_ok"),
        _coordinate(F.col("_f2")).alias("lon"),
        _coordinate(F.col("_f3")).alias("lat"),
        _clock(F.col("_f4")).alias("time"),
    )
    skipped = (F.col("_text") == "") | (F.col("_text") == FIX_HEADER)
    reasoned = typed.select(
        *keep, "id", "oid", "lon", "lat", "time",
        skipped.alias("_skipped"),
        F.when(skipped, F.lit(None))
        .when(F.col("_n") != 5, F.lit("field_count"))
        .when(~(F.col("_int_shape") & F.col("id").isNotNull() & F.col("oid").isNotNull()), F.lit("bad_id"))
        .when(~F.col("_coords_ok"), F.lit("bad_coordinate"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .alias("reason"),
    )
    judged = reasoned.select(
        *keep, "reason", "id", "oid", "lon", "lat", "time",
        F.when(F.col("_skipped"), F.lit(SKIPPED))
        .when(F.col("reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID))
        .alias("outcome"),
    )
    valid = F.col("outcome") == VALID
    return judged.select(
        *keep, "outcome", "reason",
        *[F.when(valid, F.col(f.name)).cast(f.dataType).alias(f.name) for f in FIX_LINE_SCHEMA.fields],
    )


def _poi_unquote(field: Column) -> Column:
    """A quoted POI field loses its quotes; doubled quotes inside stand for one."""
    quoted = field.startswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def classify_poi_lines(lines: DataFrame) -> DataFrame:
    """Classify POI export lines.

    Input: ``line_no, line``. Output: ``line_no, line, outcome, reason, id, tags, lon, lat``
    with the typed fields null unless valid. An unclosed quote, text after a closing quote
    or an unquoted comma in the tags breaks the four-field shape ('field_count').
    """
    text = clean_line(F.col("line"))

    def raw(i: int) -> Column:
        return F.regexp_extract(F.col("_text"), POI_LINE, i)

    staged = lines.select("line_no", "line", text.alias("_text")).select(
        "line_no", "line", "_text",
        F.col("_text").rlike(POI_LINE).alias("_shape"),
        *[_poi_unquote(raw(i)).alias(f"_f{i}") for i in range(1, 5)],
    )
    id_text = F.trim(F.col("_f1"))
    lon_text, lat_text = F.trim(F.col("_f3")), F.trim(F.col("_f4"))
    id_ = id_text.try_cast("bigint")
    skipped = (F.col("_text") == "") | (F.col("_text") == POI_HEADER)
    reason = (
        F.when(skipped, F.lit(None))
        .when(~F.col("_shape"), F.lit("field_count"))
        .when(~(id_text.rlike(INTEGER) & id_.isNotNull()), F.lit("bad_id"))
        .when(~(_coordinate_ok(lon_text) & _coordinate_ok(lat_text)), F.lit("bad_coordinate"))
    )
    outcome = F.when(skipped, F.lit(SKIPPED)).when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(INVALID))
    valid = outcome == VALID
    return staged.select(
        "line_no", "line", outcome.alias("outcome"), reason.alias("reason"),
        F.when(valid, id_).alias("id"),
        F.when(valid & (F.col("_f2") != ""), F.col("_f2")).alias("tags"),
        F.when(valid, _coordinate(lon_text)).alias("lon"),
        F.when(valid, _coordinate(lat_text)).alias("lat"),
    )
