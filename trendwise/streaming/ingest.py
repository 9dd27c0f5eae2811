"""Exactly-once streaming ingest of landed log files and topic records.

One query writes accepted events and rejected input as two partitions of one
table, so the input is read and parsed once. Spark's Parquet file sink lands
every micro-batch exactly once through its commit log. Progress lives in the
checkpoint, so a stopped job resumes where it left off: no input is lost and
none is written twice, whatever the micro-batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwise.sources.kafka import BROKER_SCHEMA, INGEST_KEYS, INGEST_KEYS_SCHEMA, decode_records
from trendwise.sources.lines import (EVENT_SCHEMA, LINE_KEYS, LINE_KEYS_SCHEMA, LineIngest, ingest_lines, ingest_rows, number_lines,
                                     parse_lines, read_ingest, split_lines)
from trendwise.streaming.files import read_landed_lines
from trendwise.streaming.sinks import BatchTables


@dataclass
class IngestStream:
    """Events and rejects tables below ``folder``, fed by a streaming source."""

    spark: SparkSession
    folder: str
    rows_of: Callable[[], DataFrame]
    keys: list[str]
    keys_schema: str
    extra_schema: str = ""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingesting: all that is there now, or, with a time between batches, until stopped."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (self.rows_of().writeStream.format("parquet").outputMode("append").partitionBy("table")
                .option("path", f"{self.folder}/ingest").option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger).start())

    def run_available(self) -> None:
        """Ingest everything available now, then stop."""
        query = self.start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    def _tables(self) -> LineIngest:
        return read_ingest(self.spark, self.keys, self.keys_schema, f"{self.folder}/ingest", self.extra_schema)

    def events(self) -> DataFrame:
        return self._tables().events

    def rejects(self) -> DataFrame:
        return self._tables().rejects


def file_ingest(spark: SparkSession, landing: str, folder: str,
                files_per_trigger: int | None = None) -> IngestStream:
    """Ingest of log files landing in ``landing``; each file is read whole, in landing order."""
    return IngestStream(
        spark, folder.rstrip("/"),
        lambda: ingest_rows(parse_lines(read_landed_lines(spark, landing, None, files_per_trigger)), LINE_KEYS),
        LINE_KEYS, LINE_KEYS_SCHEMA)


@dataclass
class TextLogIngestStream:
    """Events and rejects tables below ``folder``, fed by plain-text log files landing in ``landing``.

    Files of any size are read in splits. A micro-batch holds whole files, so
    their lines are numbered within it. ``files_per_trigger`` bounds how many
    files it takes at a time.
    """

    spark: SparkSession
    landing: str
    folder: str
    files_per_trigger: int | None = None
    max_file_age: str = "36500d"

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        self.tables = BatchTables(self.spark, f"{self.folder}/tables", {
            "events": f"{LINE_KEYS_SCHEMA}, {EVENT_SCHEMA}", "rejects": f"{LINE_KEYS_SCHEMA}, value string, reason string"})
        self.tables.create()

    def _write_batch(self, lines: DataFrame, batch_id: int) -> None:
        if not self.tables.committed(batch_id):
            found = ingest_lines(number_lines(lines, self.landing))
            self.tables.write(batch_id, {"events": found.events, "rejects": found.rejects})

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingesting: all that is there now, or, with a time between batches, until stopped."""
        reader = self.spark.readStream.option("maxFileAge", self.max_file_age)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return (split_lines(reader, self.landing).writeStream.foreachBatch(self._write_batch)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**({"processingTime": every} if every else {"availableNow": True})).start())

    def run_available(self) -> None:
        """Ingest everything available now, then stop."""
        query = self.start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    def events(self) -> DataFrame:
        return self.tables.read("events")

    def rejects(self) -> DataFrame:
        return self.tables.read("rejects")


def record_ingest(spark: SparkSession, records: Callable[[], DataFrame], folder: str) -> IngestStream:
    """Ingest of topic records from ``records()``, a streaming DataFrame in Kafka's shape.

    In production ``records`` is ``lambda: read_topic_stream(spark, servers,
    topic, starting_offsets=...)``; the starting position only applies to a
    fresh checkpoint.
    """
    return IngestStream(
        spark, folder.rstrip("/"),
        lambda: ingest_rows(parse_lines(decode_records(records())), INGEST_KEYS, extra=[F.col("broker_time")]),
        INGEST_KEYS, INGEST_KEYS_SCHEMA, BROKER_SCHEMA)
