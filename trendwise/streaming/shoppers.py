"""Shoppers' visits and the views behind their purchases, from log files as they land.

A micro-batch may take any number of waiting files. What is late is worked out for each
of them (:mod:`trendwise.streaming.steps`), so the rows are those of a job that takes one
file at a time. Every micro-batch stores the events that later files may still change.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.time import TIME_LIMIT_S, epoch_to_time
from trendwise.settings import parse_duration
from trendwise.sources.tables import stored
from trendwise.streaming.hot_items import WindowRankingStream
from trendwise.streaming.steps import StepwiseEvents


@dataclass
class SessionStream(StepwiseEvents, WindowRankingStream):
    """Publishes each user's visits once they have ended.

    A visit ends after more than ``gap_s`` seconds without an event. ``delay`` is
    how long it waits for late events; later ones are dropped. Input, rejects,
    restarts and :meth:`close_input` are those of
    :class:`~trendwise.streaming.steps.FileStepRankingStream`.
    """

    outputs: tuple[str, ...] = ("visits",)
    publish: str = "per_batch"
    files_per_trigger: int = 1000
    delay: str = "1 hour"
    gap_s: int = 1800

    schemas: ClassVar[dict[str, str]] = {"visits": "user_id bigint, session_start timestamp, session_end timestamp, events bigint, "
                                                   "views bigint, items bigint, buys bigint"}
    open_schema: ClassVar[str] = "user_id bigint, epoch_s bigint, seen bigint, known_s bigint, events bigint, views bigint, buys bigint"

    def _settled(self, events: DataFrame, late: int) -> dict[str, DataFrame]:
        """Visits that have ended, and the events of the others.

        Visits that ended before ``known_s`` were published before the event was read.
        An event goes on in the same visit if another one, at most a gap later, was read before that.
        """
        viewed = F.col("behavior") == F.lit(self.behavior)
        new = events.withColumn("known_s", F.col("late_s") - self.gap_s).where("epoch_s >= known_s").groupBy(
            "user_id", "epoch_s", F.when(viewed, F.col("item_id")).alias("seen")).agg(
            F.min("known_s").alias("known_s"), F.count(F.lit(1)).alias("events"), F.count_if(viewed).alias("views"),
            F.count_if(F.col("behavior") == "buy").alias("buys"))
        in_time = Window.partitionBy("user_id").orderBy("epoch_s")
        goes_on = F.coalesce(F.min("known_s").over(in_time.rangeBetween(1, self.gap_s)) <= F.col("epoch_s"), F.lit(False))
        joined = (F.lag("epoch_s").over(in_time) == F.col("epoch_s")) | F.lag("_goes_on").over(in_time)
        starts = new.unionByName(self.tables.read_last("open")).withColumn("_goes_on", goes_on).withColumn(
            "_first", F.when(~F.coalesce(joined, F.lit(False)), F.col("epoch_s")))
        visits = starts.withColumn("_start", F.max("_first").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        placed = stored(visits.withColumn("_end", F.max("epoch_s").over(Window.partitionBy("user_id", "_start"))), "step_visits")
        ended = F.col("_end") < late - self.gap_s
        published = placed.where(ended).groupBy("user_id", "_start", "_end").agg(
            F.sum("events").alias("events"), F.sum("views").alias("views"), F.count_distinct("seen").alias("items"), F.sum("buys").alias("buys"))
        return {"visits": published.select("user_id", epoch_to_time("_start").alias("session_start"),
                                           epoch_to_time("_end").alias("session_end"), "events", "views", "items", "buys"),
                "open": placed.where(~ended).select("user_id", "epoch_s", "seen", F.lit(-TIME_LIMIT_S).alias("known_s"),
                                                    "events", "views", "buys")}

    def sessions(self) -> DataFrame:
        return self.table("visits")


@dataclass
class PurchaseAttributionStream(StepwiseEvents, WindowRankingStream):
    """Credits each purchase to the shopper's last view of the item, at most ``reach`` before it.

    A purchase is published once no earlier view can arrive any more: ``delay``
    is how long events may be late. Views are forgotten when no purchase can
    reach them. Input, rejects, restarts and :meth:`close_input` are those of
    :class:`~trendwise.streaming.steps.FileStepRankingStream`.
    """

    outputs: tuple[str, ...] = ("purchases",)
    publish: str = "per_batch"
    files_per_trigger: int = 1000
    delay: str = "1 hour"
    reach: str = "24 hours"

    schemas: ClassVar[dict[str, str]] = {"purchases": "file_name string, line_no bigint, user_id bigint, item_id bigint, "
                                                      "bought_at timestamp, viewed_at timestamp"}
    open_schema: ClassVar[str] = "file_name string, line_no bigint, user_id bigint, item_id bigint, epoch_s bigint"

    def _settled(self, events: DataFrame, late: int) -> dict[str, DataFrame]:
        """Purchases that no view can reach any more, the other ones, and the views that may still count."""
        kept, columns = events.where("epoch_s > late_s"), ["user_id", "item_id", "epoch_s"]
        bought = kept.where(F.col("behavior") == "buy").select(F.col("step_name").alias("file_name"), "line_no", *columns)
        # A view has no file name.
        seen = kept.where(F.col("behavior") == F.lit(self.behavior)).select(*columns).distinct()
        known = bought.unionByName(seen, allowMissingColumns=True).unionByName(self.tables.read_last("open"))
        is_view, reach = F.col("file_name").isNull(), parse_duration(self.reach)
        so_far = Window.partitionBy("user_id", "item_id").orderBy("epoch_s", F.col("file_name").asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        credited = stored(known.withColumn("_viewed", F.max(F.when(is_view, F.col("epoch_s"))).over(so_far)), "step_purchases")
        published = credited.where(~is_view & (F.col("epoch_s") <= late)).select(
            "file_name", "line_no", "user_id", "item_id", epoch_to_time("epoch_s").alias("bought_at"),
            epoch_to_time(F.when(F.col("_viewed") >= F.col("epoch_s") - reach, F.col("_viewed"))).alias("viewed_at"))
        waiting = F.when(is_view, F.col("epoch_s") > late - reach).otherwise(F.col("epoch_s") > late)
        return {"purchases": published, "open": credited.where(waiting).drop("_viewed")}

    def purchases(self) -> DataFrame:
        return self.table("purchases")
