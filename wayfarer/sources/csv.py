"""Headerless CSV scans and sinks.

Text fields are written exactly: surrounding white space is kept, and a field holding a
comma, quote or line break is quoted with quotes doubled inside, so the files read back
unchanged. Times keep any fraction of a second and have none otherwise.

Files are split over tasks at line ends. For files whose quoted fields may hold line breaks there is
``read_csv_exchange``; the other readers need ``multi_line`` there, which gives each file to one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sources.records import read_records

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # Stands for a field with nothing in it, which is null; a quoted empty text stays a text.
    "nullValue": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]",
}


# A quoted field with doubled quotes inside, a plain one, or nothing. Possessive repeats keep
# the matcher from recursing on long fields.
FIELD = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def read_csv_strings(spark: SparkSession, path: str, names: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Headerless CSV with every column a string, optionally renamed by position."""
    df = spark.read.options(**READ_OPTIONS).csv(path, header=False, multiLine=multi_line)
    return df.toDF(*names) if names else df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Headerless CSV read against a declared schema, positionally."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path, header=False, multiLine=multi_line)


def read_csv_wellformed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV keeping only lines that parse into ``schema``.

    The reader's own malformed-line dropping depends on which columns a query selects;
    parsing each line with ``from_csv`` and a corrupt-record column keeps the same lines
    whether rows are collected, counted or reduced to one column. A record is one line, so the
    parts of one that a line break inside quotes tears apart are malformed.
    """
    corrupt = "_corrupt"
    parse_schema = T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())])
    lines = spark.read.text(path)
    # A line with too few fields parses without complaint and leaves trailing nulls, so the
    # fields are counted separately; commas inside quotes part no fields.
    whole = F.col("value").rlike(f"\\A{FIELD}(?:,{FIELD}){{{len(schema.fields) - 1}}}\\z")
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt}
    parsed = lines.where(whole).select(F.from_csv("value", parse_schema.simpleString(), options).alias("r"))
    return parsed.where(F.col(f"r.{corrupt}").isNull()).select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])


def read_csv_exchange(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless CSV with every value as ``write_headerless`` was given it, line breaks included.

    Fields are taken by position. A record with another number of fields, or with one that is no
    value of its column's type, is dropped. A field with nothing in it is null, a quoted empty one
    an empty text. Large files stay split over tasks.
    """
    # Files of other systems may end their lines with a carriage return, which is no part of a value.
    record = F.regexp_replace("value", "\r\\z", "")
    whole = record.rlike(f"\\A{FIELD}(?:,{FIELD}){{{len(schema.fields) - 1}}}\\z")
    # With a comma before the first field as well, no match is empty and none is passed over.
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    # Without quotes every comma parts two fields; that is told much faster.
    fields = F.when(~record.contains('"'), F.split(record, ",", -1)).when(whole, quoted)

    def text(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != "", field)

    # Each step is an array of one row or none, so that it is computed once, however often the next uses it.
    texts = F.transform(F.filter(F.array(fields), lambda of: F.size(of) == len(schema.fields)), lambda of: F.transform(of, text))
    typed = lambda of: F.struct(of.alias("texts"), *(F.get(of, F.lit(n)).try_cast(f.dataType).alias(f"value{n}") for n, f in enumerate(schema.fields)))
    sound = lambda row: reduce(and_, (row[f"value{n}"].isNotNull() | F.get(row["texts"], F.lit(n)).isNull() for n in range(len(schema.fields))))
    values = F.filter(F.transform(texts, typed), sound)
    rows = read_records(spark, path).select(F.inline(values))
    return rows.select(*(F.col(f"value{n}").alias(f.name) for n, f in enumerate(schema.fields)))


def _exact(df: DataFrame) -> DataFrame:
    """Times as text with as many digits as they have; the CSV writer knows only fixed formats."""
    return df.select(*(F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f"`{f.name}`") for f in df.schema))


def write_headerless(df: DataFrame, path: str) -> None:
    """Distributed headerless CSV export: one part file per task, no driver round trip."""
    _exact(df).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path, header=False)


def write_report(df: DataFrame, path: str, order: list | None = None) -> None:
    """One CSV file with a header, rows sorted by ``order``.

    The rows are shuffled into one partition and sorted there: the plan above the shuffle
    keeps its parallelism (``coalesce(1)`` would run it in one task), and no range
    sampling pass recomputes it. For reports only: one task writes every row.
    """
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    _exact(single).write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path, header=True)
