"""Archives read back what was written. The pages are made up for the test."""

import gzip
import hashlib
import os
from datetime import datetime, timedelta, timezone

from wayfarer.llm.warc import archived_pages, arrow_uri, read_warc, write_warc

PAGES = [(1, "http://a.example/", "x" * 2000, 0), (2, None, "x" * 2000, 0), (3, "http://c.example/\r\nX: y", "WARC/1.1\r\n\r\n" * 200, 0), (4, "u", None, 0), (5, "u", "", 0), (6, "u", "é" * 999, 0), (7, "u", "short", 0), (8, "u", "short", 0)]
SCHEMA = "page_id long, url string, html string, refers_to int"


def test_round_trip_and_revisits(spark):
    found = {r.page_id: r for r in archived_pages(spark.createDataFrame(PAGES, SCHEMA)).collect()}
    for page, _, html, _ in PAGES:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 2) if page == 1 else ("response", None))
    assert archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_reach_the_reader_and_plain_files_work(spark, scratch):
    write_warc(spark.createDataFrame(PAGES, SCHEMA).drop("refers_to"), f"{scratch}/gzipped")
    os.makedirs(f"{scratch}/plain")
    for name in os.listdir(f"{scratch}/gzipped"):
        if name.endswith(".gz"):
            with gzip.open(f"{scratch}/gzipped/{name}") as packed, open(f"{scratch}/plain/{name}.warc", "wb") as out:
                out.write(packed.read())
    for folder in ("gzipped", "plain"):
        records = read_warc(spark, f"{scratch}/{folder}", payload=False)
        assert [r.refers_to for r in records.where("record_type = 'revisit'").collect()] == ["<urn:page:2>"]
        assert sorted(r.payload_length for r in records.where("record_type IN ('response')").collect()) == [0, 0, 5, 5, 1998, 2000, 2400]


def test_rows_that_repeat_an_id_are_judged_by_their_own_payload(spark):
    rows = [(1, "a", "x" * 1200), (1, "a", "y" * 1200), (2, "b", "x" * 1200), (None, None, None)]
    found = archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found if r.page_id != 1) == [(0, "response", None), (2, "response", None)]
    assert sorted((r.record_type, r.refers_to or 0) for r in found if r.page_id == 1) == [("response", 0), ("revisit", 2)]


def test_dates_are_utc_and_broken_lengths_are_passed_over(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_warc(spark.createDataFrame(PAGES[:1], SCHEMA).drop("refers_to"), f"{scratch}/dated")
        written = datetime.fromisoformat(read_warc(spark, f"{scratch}/dated").first().date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(datetime.now(timezone.utc) - written) < timedelta(minutes=5)
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5, 5\r\n\r\nhello"
    with open(f"{scratch}/odd.warc", "wb") as out:
        out.write(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http))
    assert [(r.payload_length, bytes(r.payload)) for r in read_warc(spark, f"{scratch}/odd.warc").collect()] == [(5, b"hello")]


def test_names_of_s3_paths():
    assert [arrow_uri(p) for p in ("s3a://b/x", "s3n://b", "s3://b", "file:///s3a://")] == ["s3://b/x", "s3://b", "s3://b", "file:///s3a://"]
