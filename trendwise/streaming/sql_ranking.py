"""The streaming ranking as one SQL statement over a named view of events."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.functions.console import print_rows
from trendwise.functions.time import epoch_to_time, floor_div
from trendwise.streaming.hot_items import CHANGELOG_SCHEMA, WindowRankingStream
from trendwise.streaming.steps import StepwiseEvents

# Counts views per window and ranks each window's items. The counts of a closed
# window are ranked in heats first, each over the items of one hash value, so no list
# holds all items of a window, and only the winners of the heats meet.
# The view's behaviour depends on the time column to keep the filter above the watermark.
STREAM_HOT_ITEMS_SQL = """
WITH counts AS (
  SELECT window(event_time, '{size}', '{slide}') AS hour, item_id, count(*) AS cnt
  FROM {events_view}
  WHERE CASE WHEN event_time IS NOT NULL THEN behavior END = :behavior AND item_id IS NOT NULL
  GROUP BY window(event_time, '{size}', '{slide}'), item_id
), heats AS (
  SELECT hour, slice(sort_array(collect_list(struct(-cnt AS minus_cnt, item_id))), 1, :n) AS best
  FROM counts
  GROUP BY hour, pmod(xxhash64(item_id), {heats})
), finals AS (
  SELECT hour, slice(sort_array(flatten(collect_list(best))), 1, :n) AS best
  FROM heats
  GROUP BY hour
)
SELECT item.item_id, hour.end AS window_end, -item.minus_cnt AS cnt, place + 1 AS row_num
FROM finals LATERAL VIEW posexplode(best) AS place, item
"""


@dataclass
class SqlRankingStream(WindowRankingStream):
    """Publishes each closed window's top N, found by :data:`STREAM_HOT_ITEMS_SQL`, as a changelog.

    Input, event time, rejects, restarts and :meth:`close_input` are those of
    :class:`~trendwise.streaming.hot_items.WindowRankingStream`. A window closes
    once, so every message adds a row. Spark's file sink writes each message
    once; with ``console`` a second query prints them.
    """

    outputs: tuple[str, ...] = ("counts",)
    heats: int = 256

    @property
    def counts_path(self) -> str:
        return f"{self.folder}/changelog"

    def counts_stream(self) -> DataFrame:
        """The rows that the statement returns for windows as they close, as messages."""
        view = f"events_{uuid.uuid4().hex}"
        events = self.events_stream().select("item_id", "behavior", "event_time")
        events.withWatermark("event_time", self.delay).createOrReplaceTempView(view)
        statement = STREAM_HOT_ITEMS_SQL.format(events_view=view, size=self.spec.size, slide=self.spec.slide, heats=int(self.heats))
        ranked = self.spark.sql(statement, args={"behavior": self.behavior, "n": int(self.n)})
        self.spark.catalog.dropTempView(view)
        return ranked.select(F.lit(True).alias("is_add"), "item_id", "window_end", "cnt", "row_num")

    def _run(self, no_data_batches: bool) -> None:
        super()._run(no_data_batches)
        if self.console:
            query = (self.spark.readStream.schema(CHANGELOG_SCHEMA).parquet(self.counts_path).writeStream
                     .foreachBatch(lambda changes, _: print_rows(changes, "result"))
                     .option("checkpointLocation", f"{self.folder}/checkpoints/console").trigger(availableNow=True).start())
            query.awaitTermination()
            if query.exception():
                raise query.exception()

    def changelog(self) -> DataFrame:
        return self.spark.read.schema(CHANGELOG_SCHEMA).parquet(self.counts_path)

    def ranking(self) -> DataFrame:
        """What the changelog adds up to."""
        return self.changelog().where("is_add").drop("is_add")


# The same for many files at once. The view also has ``open_from``, the end of the first
# window that an event isn't late for. Views are counted per slide-long pane; a pane adds
# its count to the windows from ``since`` on and takes it away at ``until``, and a running
# sum over an item's changes gives every window.
STEP_HOT_ITEMS_SQL = """
WITH panes AS (
  SELECT item_id, greatest(window.end, open_from) AS since, window.end + INTERVAL '{size_s}' SECOND AS until, count(*) AS cnt
  FROM (SELECT * FROM {events_view} WHERE behavior = :behavior AND item_id IS NOT NULL DISTRIBUTE BY item_id)
  GROUP BY item_id, window(event_time, '{slide}'), open_from
), changes AS (
  SELECT item_id, at, change
  FROM panes LATERAL VIEW stack(2, since, cnt, until, -cnt) AS at, change
  WHERE since < until
), sums AS (
  SELECT item_id, at AS since, lead(at) OVER (PARTITION BY item_id ORDER BY at) AS until,
         sum(change) OVER (PARTITION BY item_id ORDER BY at ROWS UNBOUNDED PRECEDING) AS cnt
  FROM changes
), counts AS (
  SELECT item_id, window_end, cnt
  FROM sums LATERAL VIEW explode(sequence(since, until - INTERVAL '{slide_s}' SECOND, INTERVAL '{slide_s}' SECOND)) AS window_end
  WHERE cnt > 0 AND since < until AND unix_seconds(window_end) <= :closed_s
), ranked AS (
  SELECT item_id, window_end, cnt, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INT) AS row_num
  FROM counts
)
SELECT item_id, window_end, cnt, row_num FROM ranked WHERE row_num <= :n
"""


@dataclass
class SqlStepRankingStream(StepwiseEvents, WindowRankingStream):
    """The changelog of :class:`SqlRankingStream`, by :data:`STEP_HOT_ITEMS_SQL`, from any number of files per micro-batch.

    The statement reads the new events and those of windows still open, which every
    micro-batch stores for the next. The order of files and what is late are those of
    :class:`~trendwise.streaming.steps.FileStepRankingStream`.
    """

    outputs: tuple[str, ...] = ("changelog",)
    publish: str = "per_batch"
    files_per_trigger: int | None = 1000

    open_schema: ClassVar[str] = "item_id bigint, behavior string, epoch_s bigint, late_s bigint"

    def _settled(self, events: DataFrame, late: int) -> dict[str, DataFrame]:
        """What the statement returns for the windows that end by ``late``, and the events that later ones hold."""
        slide = self.spec.slide_s
        known = events.select("item_id", "behavior", "epoch_s", "late_s").unionByName(self.tables.read_last("open"))
        view = f"events_{uuid.uuid4().hex}"
        known.select("item_id", "behavior", epoch_to_time("epoch_s").alias("event_time"),
                     epoch_to_time((floor_div(F.col("late_s"), slide) + 1) * slide).alias("open_from")).createOrReplaceTempView(view)
        statement = STEP_HOT_ITEMS_SQL.format(events_view=view, slide=self.spec.slide, slide_s=slide, size_s=self.spec.size_s)
        ranked = self.spark.sql(statement, args={"behavior": self.behavior, "n": int(self.n), "closed_s": late})
        self.spark.catalog.dropTempView(view)
        last_end = (floor_div(F.col("epoch_s"), slide) + self.spec.panes) * slide
        held = known.where((F.col("behavior") == F.lit(self.behavior)) & (last_end > late))
        return {"changelog": ranked.select(F.lit(True).alias("is_add"), "item_id", "window_end", "cnt", "row_num"),
                "open": held.withColumn("late_s", F.greatest("late_s", F.lit(late).cast("long")))}

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        super()._write_batch(rows, batch_id)
        if self.console:
            print_rows(self.tables.read_last("changelog"), "result")

    def changelog(self) -> DataFrame:
        return self.table("changelog")

    def ranking(self) -> DataFrame:
        """What the changelog adds up to."""
        return self.changelog().where("is_add").drop("is_add")
