"""WARC archives in which repeated payloads are revisit records.

Payload digests are grouped first, without the payloads; then every page is
written once, in full or as a revisit of the page that keeps the payload.
Spark's text writer does the writing, one record per row, so archives go to any
file system Spark knows and a lost task is simply run again.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.llm.common import written

_RECORD_ID = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, the digest form of WARC headers."""
    digits = F.sha1(payload)
    # 20 bits are five hexadecimal and four base-32 digits; conv writes the latter as 0-9A-V.
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str | None = None, min_payload_bytes: int = 0,
                   archive_bytes: int = 32 << 20, compression: str = "gzip", page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes one record per page into WARC files of about ``archive_bytes`` below ``path``.

    Of pages with equal payloads (the html in UTF-8, null as empty) of at least
    ``min_payload_bytes``, the one with the largest id is a response and the
    others are revisits of it. Repeated rows of that page are responses too. A
    page without an id revisits any that has one. ``date`` is the capture
    time, such as ``2030-01-31T12:00:00Z``; without it records carry the time of writing.

    A gzipped archive is one stream, to be read from its start. For tools that
    seek single records by their offset, write with ``compression="none"``.
    """
    crlf = "\r\n"
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(page_id).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload")).withColumns({
            "bytes": F.octet_length("payload"), "digest": base32_sha1(F.col("payload"))})
    repeated = written(
        rows.where(F.col("bytes") >= min_payload_bytes).groupBy("digest")
        .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept"),
        "repeated-payloads")
    size = rows.agg(F.sum(F.col("bytes").cast("long"))).first()[0] or 0
    files = max(1, -(-size // archive_bytes))
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(name + ": "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit(crlf))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + crlf), line("Content-Type", "text/html; charset=utf-8"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(crlf))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    number = F.coalesce(F.col("id").cast("string"), F.lit(""))
    records = rows.join(repeated, "digest", "left").withColumns({"block": block, "revisit": revisit}).select(
        F.xxhash64("id", "digest").alias("spread"),
        F.concat(
            F.lit("WARC/1.1" + crlf),
            line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            line("WARC-Record-ID", f"<{_RECORD_ID}", number, ">"),
            line("WARC-Date", date),
            line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
            line("WARC-Payload-Digest", "sha1:", F.col("digest")),
            F.when(F.col("revisit"), F.concat(
                line("WARC-Profile", _REVISIT_PROFILE),
                line("WARC-Refers-To", f"<{_RECORD_ID}", F.col("kept").cast("string"), ">"))).otherwise(F.lit("")),
            line("Content-Type", "application/http; msgtype=response"),
            line("Content-Length", F.octet_length("block").cast("string")),
            F.lit(crlf), F.col("block")).alias("value"))
    # Every record ends with two line ends.
    records.repartition(files, "spread").select("value").write.option("lineSep", 2 * crlf).option(
        "compression", compression).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a plain or gzipped archive."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record of the archives below ``path``.

    ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id),
    ``payload_bytes``, ``payload_digest`` and ``payload``. Size and digest of
    a response are taken from its payload as read; those of a revisit, which
    has none, are the ones it declares. Archives are streamed record by record.
    """
    def number(record_id: str) -> int | None:
        digits = record_id.strip("<>").removeprefix(_RECORD_ID)
        return int(digits) if digits else None

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                out, held = [], 0
                for headers, block in parse_records(archive):
                    if headers.get("warc-type") not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["warc-type"] == "response":
                        length, digest, refers = len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), None
                    else:
                        declared = dict(x.lower().split(b": ", 1) for x in http.split(b"\r\n")[1:] if b": " in x)
                        length = int(declared[b"content-length"])
                        digest = headers["warc-payload-digest"].partition(":")[2]
                        refers = number(headers["warc-refers-to"])
                        payload = None
                    out.append((number(headers["warc-record-id"]), headers.get("warc-target-uri"),
                                headers["warc-type"], refers, length, digest, payload))
                    held += len(payload or b"")
                    if held > 8 << 20:
                        yield frame(out)
                        out, held = [], 0
                yield frame(out)

    def frame(out: list[tuple]) -> pd.DataFrame:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        return pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(
        rows, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
