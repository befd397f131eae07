"""Web archives (WARC): writing pages as records, and a data source that reads them.

The reader plans one partition per file, parses a record's headers first and steps over the content
of records that a filter on their headers rules out, or of all if no payload is asked for.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from wayfarer.llm.corpus import read_table
from wayfarer.session import fresh_path, materialize

LINE = "\r\n"
RECORD_END = LINE + LINE
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
BUFFER = 1 << 20

#: The header behind each column of the data source.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def arrow_uri(path: str) -> str:
    """Arrow's name for a path: it knows S3 by one scheme only."""
    return re.sub("^s3[an]://", "s3://", path)


class FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests of header columns."""
        for test in filters:
            values = {test.value} if isinstance(test, EqualTo) else set(test.value) if isinstance(test, In) else None
            if values is None or len(test.attribute) != 1 or test.attribute[0] not in HEADERS:
                yield test
            else:
                header = HEADERS[test.attribute[0]]
                self.wanted[header] = self.wanted.get(header, values) & values

    def partitions(self) -> list[FilePartition]:
        files, root = fs.FileSystem.from_uri(arrow_uri(self.path))
        found = files.get_file_info(fs.FileSelector(root, recursive=True)) if files.get_file_info(root).type == fs.FileType.Directory else [files.get_file_info(root)]
        listed = [f for f in found if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))]
        return [FilePartition(f.path) for f in sorted(listed, key=lambda f: (-f.size, f.path))]

    def read(self, partition: FilePartition) -> Iterator[tuple]:
        files, _ = fs.FileSystem.from_uri(arrow_uri(self.path))
        with files.open_input_file(partition.path) as file:
            stream = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file
            yield from self.records(io.BufferedReader(stream, BUFFER))

    def records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {line[:40]!r}")
            headers = parse_headers(iter(stream.readline, b""))
            length = int(headers["content-length"])
            if any(headers.get(name) not in values for name, values in self.wanted.items()):
                skip(stream, length)
                continue
            http, payload = {}, None
            if headers.get("content-type", "").startswith("application/http"):
                start = iter(stream.readline, b"")
                status = next(start)
                lines = [status, *until_blank(start)]
                http = parse_headers(iter(lines[1:]))
                length -= sum(map(len, lines))
            if self.payload and headers.get("warc-type") != "revisit":
                payload = stream.read(length)
                if len(payload) < length:
                    raise ValueError("a record ends before its length")
            else:
                skip(stream, length)
            # Real servers send all sorts of lengths; one that is no number says nothing.
            said = http.get("content-length", "")
            size = int(said) if said.isascii() and said.isdigit() else length
            yield *(headers.get(h) for h in HEADERS.values()), size, payload


def until_blank(lines: Iterator[bytes]) -> Iterator[bytes]:
    """The lines up to the first empty one, which is included."""
    for line in lines:
        yield line
        if not line.strip():
            return


def parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    parted = (line.decode("utf-8", "replace").partition(":") for line in until_blank(lines) if line.strip())
    return {name.strip().lower(): value.strip() for name, _, value in parted}


def skip(stream: io.BufferedReader, length: int) -> None:
    if length:
        stream.seek(length, io.SEEK_CUR)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``: one row per record. ``payload`` false leaves payloads null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of a WARC file or folder, plain or gzipped, on any file system that Arrow opens.

    ``payload_length`` is that of the full payload, also for revisits. Equality filters on the
    header columns reach the reader; for that, a setting of the whole session is switched on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line ends in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\\r\\n]+", " "), F.lit(LINE)), F.lit(""))


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page holds too: (page_id, digest, refers_to), the largest id of those."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = materialize(pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES).select("page_id", F.sha1(payload).alias("digest")))
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return large.join(stored, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files, one record each.

    Of equal payloads of ``MIN_REVISIT_BYTES`` or more, the page with the largest id is stored and
    the others revisit it. A null html is an empty payload. Rows that repeat an id are records of
    their own, each judged by its own payload.

    Spark compresses each file as a whole and names it ``.txt.gz``. Readers that jump to single
    records expect ``.warc.gz`` with every record compressed on its own, and may refuse such a file.
    """
    payload = F.coalesce("html", F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    urn = lambda page: F.concat(F.lit(f"<{PAGE_ID}"), page, F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"), header("Content-Length", F.octet_length(payload)), F.lit(LINE))
    content = F.concat(http, F.when(revisit, "").otherwise(payload))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("page_id"))),
        header("WARC-Date", F.lit(f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", urn(F.col("refers_to"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        header("Content-Length", F.octet_length(content)),
        F.lit(LINE),
        content,
    )
    digest = F.sha1(payload.cast("binary"))
    marked = pages.select("page_id", "url", "html", digest.alias("digest")).join(revisits(pages), ["page_id", "digest"], "left")
    marked.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages, read the archives back and list their records.

    Sizes and digests of stored payloads are computed from what was read.
    """
    spark = pages.sparkSession
    path = fresh_path(spark, "archives")
    write_warc(pages, path)
    page = lambda name: F.regexp_extract(name, f"{PAGE_ID}(-?[0-9]+)", 1).cast("long")
    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records."""
    return archived_pages(read_table(spark, data_dir, "pages"))
