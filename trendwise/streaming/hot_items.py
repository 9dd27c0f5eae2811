"""Streaming view counts and top-N rankings per sliding window.

Counting query, one landed file per micro-batch: parse lines -> keep
accepted lines -> watermark on event time -> keep views -> count per
(window, item) in append mode. Each (item, window) count is emitted once,
when the watermark passes the window end, and its state is dropped.

All items of a window are emitted in the same micro-batch, so a window's
ranking can be computed from that batch alone with batch operators
(``WindowGroupLimit`` top-N), never holding a window's item list in state.
Two ways to publish:

* ``chained`` (default): the counting query writes the counts table through
  Spark's exactly-once Parquet file sink; a second, stateless query reads
  the committed count files and writes rankings, lists and reports. A
  commit of the counting query holds whole windows, so the second query can
  take any number of files per micro-batch.
* ``per_batch``: one ``foreachBatch`` writes the counts and the derived
  tables from the same micro-batch output, through
  :class:`~trendwise.streaming.sinks.BatchTables`, replay-safe by batch id.

Event time: every accepted line moves the watermark, views or not; rejected
lines do not. Spark drops a late row from a window when the window end is at
or before the watermark of the previous micro-batch; with one landed file per
micro-batch and no delay, file ``k`` loses the windows ending at or before
the greatest event time of files ``1..k-2``.

Restarts: no-data micro-batches are disabled while files are processed, so a
stop between files does not insert an extra watermark step and the late-row
decisions are the same as in one uninterrupted run. Closing the input
(:meth:`WindowRankingStream.close_input`) lands the end-of-input marker and runs
with no-data batches enabled, which emits every remaining window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendwise.functions.console import print_rows
from trendwise.operators.changelog import ranking_changelog
from trendwise.operators.ranking import ordering, top_n, top_list
from trendwise.functions.text import leaderboard_text
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_TOP_N, DEFAULT_WINDOWS, WindowSpec, new_run_dir
from trendwise.sources import kafka
from trendwise.sources.lines import LINE_KEYS, accepted, parse_lines, rejected
from trendwise.streaming.files import ensure_folder, read_landed_lines, write_end_of_input
from trendwise.streaming.sinks import BatchTables

COUNTS_SCHEMA = "item_id bigint, window_end timestamp, cnt bigint"
RANKING_SCHEMA = "item_id bigint, window_end timestamp, cnt bigint, row_num int"
LIST_SCHEMA = "window_end timestamp, top array<struct<item_id:bigint,cnt:bigint>>"
REPORT_SCHEMA = "window_end timestamp, report string"
REJECTS_SCHEMA = "file_name string, line_no bigint, value string, reason string"
CHANGELOG_SCHEMA = "is_add boolean, item_id bigint, window_end timestamp, cnt bigint, row_num int"

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def view_after_watermark(behavior: str) -> Column:
    """The view predicate, tied to the event-time column.

    A plain ``behavior = 'pv'`` would be pushed below the watermark by the
    optimizer, and then only views would move event time.
    """
    return F.when(F.col("event_time").isNotNull(), F.col("behavior")) == F.lit(behavior)


def windowed_view_counts(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR,
                         spec: WindowSpec = DEFAULT_WINDOWS, delay: str = "0 seconds") -> DataFrame:
    """Streaming ``item_id, window_end, cnt`` for accepted events with ``event_time``."""
    counted = (events.withWatermark("event_time", delay)
               .where(view_after_watermark(behavior) & F.col("item_id").isNotNull())
               .groupBy(F.window("event_time", spec.size, spec.slide), "item_id")
               .agg(F.count(F.lit(1)).alias("cnt")))
    return counted.select("item_id", F.col("window.end").alias("window_end"), "cnt")


def rank_batch(counts: DataFrame, n: int) -> DataFrame:
    """Top ``n`` per window of one micro-batch's final counts."""
    return top_n(counts, ["window_end"], ordering(), n).select("item_id", "window_end", "cnt", "row_num")


@dataclass
class WindowRankingStream:
    """Streaming window counts and top-N rankings over log files landing in ``landing``.

    ``outputs`` chooses the tables among ``counts``, ``ranking``, ``lists``,
    ``reports`` and ``changelog``; in ``chained`` mode the counts table is
    always written, as the source of the others. Everything the job owns
    (checkpoints, control folder, tables, rejects) lives below ``folder``.
    ``state_partitions`` fixes the number of state partitions on the first
    run (it is kept in the checkpoint afterwards). With more than one of
    ``files_per_trigger`` the stream catches up faster, and event time moves in
    larger steps.
    """

    spark: SparkSession
    landing: str
    folder: str
    outputs: tuple[str, ...] = ("counts", "ranking")
    behavior: str = DEFAULT_BEHAVIOR
    spec: WindowSpec = DEFAULT_WINDOWS
    n: int = DEFAULT_TOP_N
    delay: str = "0 seconds"
    quarantine: bool = True
    state_partitions: int | None = None
    publish: str = "chained"
    landing_format: str = "parquet"
    files_per_trigger: int = 1
    console: bool = False
    state_store: str | None = None
    tables: BatchTables | None = field(default=None, init=False)

    schemas: ClassVar[dict[str, str]] = {"counts": COUNTS_SCHEMA, "ranking": RANKING_SCHEMA, "lists": LIST_SCHEMA,
                                         "reports": REPORT_SCHEMA, "changelog": CHANGELOG_SCHEMA}
    output_mode: ClassVar[str] = "append"

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        if self.publish not in ("chained", "per_batch"):
            raise ValueError("publish is 'chained' or 'per_batch'")
        derived = [name for name in self.outputs if self.publish == "per_batch" or name != "counts"]
        self.tables = BatchTables(self.spark, f"{self.folder}/tables", {name: self.schemas[name] for name in derived})
        self.tables.create()
        ensure_folder(self.spark, self.control)

    @property
    def control(self) -> str:
        return f"{self.folder}/control"

    @property
    def rejects_path(self) -> str:
        return f"{self.folder}/rejects"

    def _parsed(self, files_per_trigger: int | None) -> DataFrame:
        lines = read_landed_lines(self.spark, self.landing, self.control, files_per_trigger,
                                  landing_format=self.landing_format)
        return parse_lines(lines)

    def events_stream(self) -> DataFrame:
        """Accepted events, ``files_per_trigger`` landed files per micro-batch."""
        return accepted(self._parsed(self.files_per_trigger), LINE_KEYS, quarantine=self.quarantine)

    def rejects_stream(self) -> DataFrame:
        return rejected(self._parsed(None), LINE_KEYS)

    def counts_stream(self) -> DataFrame:
        return windowed_view_counts(self.events_stream(), self.behavior, self.spec, self.delay)

    def _ranked(self, counts: DataFrame) -> DataFrame:
        """The top ``n`` of the windows that a micro-batch has closed."""
        return rank_batch(counts, self.n)

    def _derived(self, counts: DataFrame) -> dict[str, DataFrame]:
        out: dict[str, DataFrame] = {}
        if "counts" in self.tables.schemas:
            out["counts"] = counts
        ranked = self._ranked(counts)
        if "ranking" in self.tables.schemas:
            out["ranking"] = ranked
        if "changelog" in self.tables.schemas:
            # Windows close once, so every message adds a final ranked row.
            out["changelog"] = ranking_changelog(ranked.limit(0), ranked)
        if {"lists", "reports"} & set(self.tables.schemas):
            lists = top_list(ranked)
            if "lists" in self.tables.schemas:
                out["lists"] = lists
            if "reports" in self.tables.schemas:
                out["reports"] = lists.select(
                    "window_end", leaderboard_text("window_end", "top").alias("report"))
        return out

    def _write_batch(self, counts: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            # Consume the replayed batch so the state store can commit.
            counts.write.format("noop").mode("overwrite").save()
            return
        counts = counts.persist()
        try:
            # An empty check reads every partition when there are no rows; when
            # there are, the writes below read them all.
            if counts.isEmpty():
                return
            derived = self._derived(counts)
            self.tables.write(batch_id, derived)
            if self.console:
                self._print(derived)
        finally:
            counts.unpersist()

    def _print(self, derived: dict[str, DataFrame]) -> None:
        for name, rows in derived.items():
            print_rows(rows, name)

    @property
    def counts_path(self) -> str:
        return f"{self.folder}/counts"

    def _start(self, no_data_batches: bool, trigger: dict) -> list[StreamingQuery]:
        """Start counting, and setting rejects aside, with the given trigger."""
        conf = self.spark.conf
        settings = {NO_DATA_BATCHES: "true" if no_data_batches else "false"}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.state_store == "rocksdb":
            # Window state off the JVM heap, spilled to local disk and
            # checkpointed incrementally: the choice for many open windows.
            settings[STATE_STORE_PROVIDER] = ROCKSDB_PROVIDER
        previous = {key: conf.get(key, None) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            writer = (self.counts_stream().writeStream.outputMode(self.output_mode)
                      .option("checkpointLocation", f"{self.folder}/checkpoints/counts")
                      .trigger(**trigger))
            if self.publish == "per_batch":
                counting = writer.foreachBatch(self._write_batch).start()
            else:
                counting = writer.format("parquet").option("path", self.counts_path).start()
        finally:
            for key, value in previous.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
        queries = [counting]
        if self.quarantine:
            rejects = (self.rejects_stream().writeStream.format("parquet").partitionBy(*self.rejects_partition)
                       .option("checkpointLocation", f"{self.folder}/checkpoints/rejects")
                       .option("path", self.rejects_path)
                       .trigger(**trigger).start())
            queries.append(rejects)
        return queries

    def _run(self, no_data_batches: bool) -> None:
        for query in self._start(no_data_batches, {"availableNow": True}):
            query.awaitTermination()
            if query.exception():
                raise query.exception()
        if self.publish == "chained" and self.tables.schemas:
            self._publish_counts()

    def _publish_counts(self) -> None:
        """Rank the newly committed count files into the derived tables."""
        counts = self.spark.readStream.schema(COUNTS_SCHEMA).parquet(self.counts_path)
        query = (counts.writeStream.foreachBatch(self._write_batch)
                 .option("checkpointLocation", f"{self.folder}/checkpoints/publish")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if query.exception():
            raise query.exception()

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Keep reading new input and publish closed windows, until the queries are stopped.

        Needs ``publish="per_batch"``, which ranks the windows of a micro-batch
        within that batch. A window is published with the first input after that
        which closed it: micro-batches without input would let the moment of a
        stop decide which views are late. A later start resumes from the checkpoint.
        """
        if self.publish != "per_batch":
            raise ValueError("a job that keeps running publishes per batch")
        return self._start(False, {"processingTime": every})

    def run_available(self) -> None:
        """Process every file landed so far, one per micro-batch, then stop."""
        self._run(no_data_batches=False)

    def close_input(self) -> None:
        """Declare the input finished: emit every window still open."""
        write_end_of_input(self.spark, self.control)
        self._run(no_data_batches=True)

    def table(self, name: str) -> DataFrame:
        """Rows written so far to output ``name``."""
        if name == "counts" and self.publish == "chained":
            return self.spark.read.schema(COUNTS_SCHEMA).parquet(self.counts_path)
        return self.tables.read(name)

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(self.rejects_schema).parquet(self.rejects_path)

    rejects_schema = REJECTS_SCHEMA
    rejects_partition: ClassVar[tuple[str, ...]] = ()


@dataclass
class TopicWindowRankingStream(WindowRankingStream):
    """The hot-items job fed by topic records instead of landed files.

    ``records`` returns a streaming DataFrame in Kafka's shape (see
    :func:`trendwise.sources.kafka.read_topic_stream`). Records of several
    partitions interleave out of event-time order, so ``delay`` should cover
    the spread between partitions. Windows are emitted as the watermark passes
    them. A live topic has no end, but :meth:`close_input` can end the job for
    good: the end-of-input marker is read beside the topic.
    """

    records: Callable[[], DataFrame] | None = None
    max_ahead_of_broker: str | None = "1 day"

    def events_stream(self) -> DataFrame:
        """Accepted events; events stamped far ahead of their broker time are set aside.

        A record whose time was written in milliseconds parses as a date tens
        of thousands of years ahead and would move the watermark past every
        real window; ``max_ahead_of_broker`` (None to disable) bounds how far
        an event may be ahead of its broker append time. Those beyond it are in
        :meth:`set_aside`.
        """
        events = kafka.accepted_records(self.records(), quarantine=self.quarantine)
        if self.max_ahead_of_broker:
            events = events.where(kafka.near_broker_time(F.col("event_time"), self.max_ahead_of_broker))
        columns = ["item_id", "behavior", "event_time"]
        markers = accepted(parse_lines(read_landed_lines(self.spark, self.control)), LINE_KEYS)
        return events.select(*columns).unionByName(markers.select(*columns))

    def rejects_stream(self) -> DataFrame:
        """Rejected records and events set aside, each kind in a partition of its own."""
        rejects = kafka.rejected_records(self.records(), self.max_ahead_of_broker)
        return rejects.withColumn("kind", F.when(F.col("reason") == kafka.AHEAD_OF_BROKER, "set_aside").otherwise("rejects"))

    rejects_partition: ClassVar[tuple[str, ...]] = ("kind",)
    rejects_schema = "partition int, offset bigint, value string, reason string, broker_time timestamp, kind string"

    def rejects(self) -> DataFrame:
        return super().rejects().where("kind = 'rejects'").drop("kind")

    def set_aside(self) -> DataFrame:
        """Records of events stamped too far ahead of their broker time to be counted."""
        return super().rejects().where("kind = 'set_aside'").drop("kind", "reason")


def run_to_end(spark: SparkSession, landing: str, outputs: tuple[str, ...], folder: str | None = None,
               **params) -> WindowRankingStream:
    """Run the stream over everything in ``landing`` and close the input."""
    job = WindowRankingStream(spark, landing, folder or new_run_dir(spark, "hot_items_stream"), outputs, **params)
    job.run_available()
    job.close_input()
    return job
