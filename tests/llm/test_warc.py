import gzip
import hashlib
import os
from base64 import b32encode

from pyspark.sql import functions as F

from trendwise.llm.warc import base32_sha1, parse_records, read_archives, write_archives

# Made-up pages; one payload holds what looks like a record of its own.
PAGES = [(1, "http://a.com/", "<p>same</p>"), (2, "http://b.com/", "<p>same</p>"), (7, "http://c.com/", "<p>same</p>"),
         (3, None, None), (4, "http://d.com/\r\nX: y", ""), (5, "http://e.com/", "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"),
         (6, "http://f.com/", "long " * 100_000), (8, "http://g.com/", "<p>other</p>"), (8, "http://g.com/", "<p>other</p>")]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{scratch}/a", archive_bytes=200_000)
    rows = read_archives(spark, f"{scratch}/a").collect()
    assert sorted(r.page_id for r in rows) == [1, 2, 3, 4, 5, 6, 7, 8, 8]
    html = {i: (h or "").encode() for i, _, h in PAGES}
    for row in rows:
        body = html[row.page_id]
        assert row.payload_bytes == len(body)
        assert row.payload_digest == b32encode(hashlib.sha1(body).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == body
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(1, 7), (2, 7), (3, 4)}
    assert next(r.url for r in rows if r.page_id == 4) == "http://d.com/X: y"


def test_small_payloads_stay_responses(spark, scratch):
    write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{scratch}/a", min_payload_bytes=1)
    assert {r.page_id for r in read_archives(spark, f"{scratch}/a").collect() if r.record_type == "revisit"} == {1, 2}


def test_records_are_well_formed(spark, scratch):
    write_archives(spark.createDataFrame(PAGES[:3], SCHEMA), f"{scratch}/a")
    files = [f for f in os.listdir(f"{scratch}/a") if f.startswith("part-")]
    data = gzip.decompress(b"".join(open(f"{scratch}/a/{f}", "rb").read() for f in files))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")
    records = list(parse_records(data))
    assert len(records) == 3
    assert all({"warc-record-id", "warc-date", "warc-target-uri", "content-type"} <= headers.keys() for headers, _ in records)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0


def test_digest(spark):
    for text in ("", "abc", "é" * 99):
        digest = spark.range(1).select(base32_sha1(F.lit(text))).first()[0]
        assert digest == b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_one_record_by_its_offset(spark, scratch):
    write_archives(spark.createDataFrame(PAGES[:3], SCHEMA), f"{scratch}/a", compression="none")
    assert read_archives(spark, f"{scratch}/a").count() == 3
    data = b"".join(open(f"{scratch}/a/{f}", "rb").read() for f in os.listdir(f"{scratch}/a") if f.startswith("part-"))
    headers, _ = next(parse_records(data[data.rindex(b"WARC/1.1\r\n"):]))
    assert headers["warc-type"] in ("response", "revisit") and not headers["warc-date"].startswith("2000-")
