"""Topic ingest that leaves out what producers send again.

A producer that misses an acknowledgement sends its record again, under a new
offset. Each micro-batch stores, per partition, a digest of the records that may
still be sent again, and the next one compares itself with them, so a stop
between a record and its resend changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwise.settings import parse_duration
from trendwise.sources.kafka import BROKER_SCHEMA, INGEST_KEYS_SCHEMA, RECORD_KEYS, accepted_records, rejected_records
from trendwise.sources.lines import EVENT_SCHEMA
from trendwise.streaming.sinks import BatchTables

_LOG = ["topic", "partition"]
_RECENT_SCHEMA = "topic string, partition int, digest string, timestamp timestamp"


def mark_resends(records: DataFrame, recent: DataFrame, within_s: int) -> DataFrame:
    """``records`` with ``digest`` and ``resent``.

    A record is resent if one before it in its partition, or among the
    ``recent`` ones, has the same key and value and is at most ``within_s``
    seconds older. That one may be a resend itself.
    """
    # Hexadecimal digits cannot be mistaken for the marks of a null or the end of the key.
    content = F.concat_ws(":", *[F.coalesce(F.hex(name), F.lit("-")) for name in ("key", "value")])
    seen = recent.withColumns({"offset": F.lit(-1).cast("long")})
    both = records.withColumn("digest", F.sha2(content.cast("binary"), 256)).unionByName(seen, allowMissingColumns=True)
    earlier = Window.partitionBy(*_LOG, "digest").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    age = F.unix_micros("timestamp") - F.unix_micros(F.max("timestamp").over(earlier))
    return both.withColumn("resent", F.coalesce(age <= within_s * 1_000_000, F.lit(False))).where("offset >= 0")


def still_recent(marked: DataFrame, recent: DataFrame, within_s: int) -> DataFrame:
    """What later records must be compared with: the last ``within_s`` seconds of every partition."""
    last = marked.select(*recent.columns).unionByName(recent).groupBy(*_LOG, "digest").agg(F.max("timestamp").alias("timestamp"))
    newest = last.groupBy(*_LOG).agg(F.max("timestamp").alias("newest"))
    return last.join(newest, _LOG).where(
        F.unix_micros("newest") - F.unix_micros("timestamp") <= within_s * 1_000_000).select(*recent.columns)


@dataclass
class DeduplicatedIngestStream:
    """Events and rejects tables below ``folder``, fed by topic records without resends.

    ``records`` returns a streaming DataFrame in Kafka's shape. Times are
    compared within a partition, where the broker appends in order, so one
    partition may lag behind the others. Rejected records are all kept.
    """

    spark: SparkSession
    records: Callable[[], DataFrame]
    folder: str
    resent_within: str = "10 minutes"

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        self.tables = BatchTables(self.spark, f"{self.folder}/tables", {
            "events": f"{INGEST_KEYS_SCHEMA}, {EVENT_SCHEMA}, {BROKER_SCHEMA}",
            "rejects": f"partition int, offset bigint, value string, reason string, {BROKER_SCHEMA}",
            "recent": _RECENT_SCHEMA})
        self.tables.create()

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        within_s, recent = parse_duration(self.resent_within), self.tables.read_last("recent")
        marked = mark_resends(records, recent, within_s).persist()
        try:
            self.tables.write(batch_id, {
                "events": accepted_records(marked.where("NOT resent")), "rejects": rejected_records(marked),
                "recent": still_recent(marked, recent, within_s)})
        finally:
            marked.unpersist()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingesting: all that is there now, or, with a time between batches, until stopped."""
        return (self.records().writeStream.foreachBatch(self._write_batch)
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
        return self.tables.read("rejects").select(*RECORD_KEYS, "value", "reason", "broker_time")
