"""Window rankings that take any number of waiting files in one micro-batch.

Which views are late depends on the order of the files: file ``k`` counts in the windows
ending after ``M(k)``, the greatest event time of files ``1..k-2``, less the delay.
:class:`~trendwise.streaming.hot_items.WindowRankingStream` gets that from Spark's
watermark, which moves once per micro-batch, and so needs a micro-batch for every file.
Here each micro-batch works out ``M`` for its own files and gives the same rows, however
many files it takes: a job that was stopped catches up in a few micro-batches.

Every micro-batch stores, beside its closed windows, the counts of those still open and
how far event time has come, and the next one goes on from there. They are committed with
the outputs, so a repeated micro-batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.parsing import guard_accepted
from trendwise.functions.time import TIME_LIMIT_S, epoch_to_time, floor_div, is_event_time
from trendwise.operators.ranking import top_counts
from trendwise.operators.windows import spans_to_windows
from trendwise.settings import parse_duration
from trendwise.sources import kafka
from trendwise.sources.lines import parse_lines
from trendwise.sources.tables import stored
from trendwise.streaming.files import END_OF_INPUT_FILE, read_landed_lines
from trendwise.streaming.hot_items import COUNTS_SCHEMA, TopicWindowRankingStream, WindowRankingStream

# A step is a file, or a stretch of a topic; ``place`` orders what is known of earlier steps before new ones.
STEP = ["step_time", "step_name"]
PROGRESS_SCHEMA = "place int, latest_s bigint, steps bigint"


class Stepwise:
    """What is late at each step, and how far event time has come, for jobs that take many steps per micro-batch."""

    open_schema: ClassVar[str] = COUNTS_SCHEMA

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.publish != "per_batch":
            raise ValueError("counting by steps publishes per batch")
        self.tables.schemas |= {"open": self.open_schema, "progress": PROGRESS_SCHEMA}

    def _steps(self, rows: DataFrame) -> DataFrame:
        """Each new step with its number ``seq`` and ``late_s``, the greatest event time up to the last but one before it."""
        new = rows.groupBy(*STEP).agg(F.max("latest_s").alias("latest_s")).withColumns({"place": F.lit(2), "steps": F.lit(1).cast("long")})
        earlier = self.tables.read_last("progress")
        known = new.unionByName(earlier, allowMissingColumns=True)
        # One row per step: few enough for one task.
        together = Window.partitionBy(F.lit(0))
        order = together.orderBy("place", F.col("step_time").asc_nulls_last(), "step_name")
        back = together.orderBy(F.desc("place"), F.col("step_time").desc_nulls_first(), F.desc("step_name"))
        return known.withColumn("late_s", F.max("latest_s").over(order.rowsBetween(Window.unboundedPreceding, -2))).withColumn(
            "seq", F.sum("steps").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
            "from_end", F.row_number().over(back))

    @staticmethod
    def _reached(steps: DataFrame) -> tuple[int | None, bool]:
        """``late_s`` of the step to come, and whether the input has ended."""
        seen, ended = steps.agg(F.max(F.when(F.col("from_end") > 1, F.col("latest_s"))),
                                F.max(F.coalesce(F.col("step_name") == END_OF_INPUT_FILE, F.lit(False)))).first()
        return seen, bool(ended)

    @staticmethod
    def _progress(steps: DataFrame) -> DataFrame:
        """What the next micro-batch must know of all steps so far."""
        return steps.groupBy(F.when(F.col("from_end") > 1, 0).otherwise(1).alias("place")).agg(
            F.max("latest_s").alias("latest_s"), F.sum("steps").alias("steps"))


class StepwiseEvents(Stepwise):
    """Hands the events of each micro-batch, with their file's ``late_s``, to :meth:`_settled`."""

    def counts_stream(self) -> DataFrame:
        """All lines; ``epoch_s`` is null for those that are no events."""
        reason, behavior, epoch_s = F.col("_event.reason"), F.col("_event.behavior"), F.col("_event.epoch_s")
        if not self.quarantine:
            behavior = guard_accepted(reason, behavior, F.concat_ws(":", "file_name", F.col("line_no").cast("string")))
        return self._parsed(self.files_per_trigger).select(
            F.col("file_mtime").alias("step_time"), F.col("file_name").alias("step_name"), "line_no", "_event.user_id", "_event.item_id",
            behavior.alias("behavior"), F.when(reason.isNull() & is_event_time(epoch_s), epoch_s).alias("epoch_s"))

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        rows = stored(rows, "step_events", self.spark)
        steps = stored(self._steps(rows.withColumnRenamed("epoch_s", "latest_s")), "steps")
        seen, ended = self._reached(steps)
        events = rows.where((F.col("step_name") != END_OF_INPUT_FILE) & F.col("epoch_s").isNotNull()).join(
            F.broadcast(steps.where("place = 2").select(*STEP, "late_s")), STEP)
        # Up to this time events of the files to come are late.
        late = 2 * TIME_LIMIT_S if ended else -TIME_LIMIT_S if seen is None else seen - parse_duration(self.delay)
        late_s = F.coalesce(F.col("late_s") - parse_duration(self.delay), F.lit(-TIME_LIMIT_S))
        self.tables.write(batch_id, self._settled(events.withColumn("late_s", late_s), late) | {"progress": self._progress(steps)})


class StepwiseCounting(Stepwise):
    """Counts windows over rows of ``step_time, step_name, epoch_s, item_id``.

    ``epoch_s`` is null for input that isn't an event, ``item_id`` for events that aren't counted.
    """

    def _counted(self, parsed: DataFrame, time: Column, name: Column, label: Column, known: Column | None = None) -> DataFrame:
        reason, behavior, epoch_s = F.col("_event.reason"), F.col("_event.behavior"), F.col("_event.epoch_s")
        if not self.quarantine:
            behavior = guard_accepted(reason, behavior, label)
        event = reason.isNull() & is_event_time(epoch_s) & (known if known is not None else F.lit(True))
        return parsed.select(time.alias("step_time"), name.alias("step_name"), F.when(event, epoch_s).alias("epoch_s"),
                             F.when(event & (behavior == F.lit(self.behavior)), F.col("_event.item_id")).alias("item_id"))

    def _ranked(self, counts: DataFrame) -> DataFrame:
        """Ranked once for all outputs: many files close windows of very many items."""
        ranked = top_counts(counts, ["window_end"], self.n)
        return stored(ranked.select("item_id", "window_end", "cnt", "row_num"), "step_ranking")

    def _panes(self, rows: DataFrame) -> DataFrame:
        """Counts per step, item and slide-long pane, with each one's latest event."""
        return stored(rows.groupBy(*STEP, "item_id", floor_div(F.col("epoch_s"), self.spec.slide_s).alias("_pane")).agg(
            F.count(F.lit(1)).alias("cnt"), F.max("epoch_s").alias("latest_s")), "step_panes", self.spark)

    def _in_time(self, panes: DataFrame, steps: DataFrame) -> DataFrame:
        """``seq, item_id, cnt`` and the windows, ``_from`` to below ``_to``, that each count isn't late for."""
        first_open = floor_div(F.col("late_s") - parse_duration(self.delay), self.spec.slide_s) + 1
        views = panes.where("item_id IS NOT NULL AND _pane IS NOT NULL").drop("latest_s").join(
            F.broadcast(steps.where("place = 2").select(*STEP, "seq", "late_s")), STEP)
        return views.select("seq", "item_id", "cnt", F.greatest(F.col("_pane") + 1, first_open).alias("_from"),
                            (F.col("_pane") + 1 + self.spec.panes).alias("_to")).where("_from < _to")

    def _open_before(self) -> DataFrame:
        """Counts of the windows that earlier micro-batches left open."""
        end = floor_div(F.unix_seconds("window_end"), self.spec.slide_s)
        return self.tables.read_last("open").select("item_id", "cnt", end.alias("_from"), (end + 1).alias("_to"))

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        panes = self._panes(rows)
        steps = stored(self._steps(panes), "steps")
        seen, ended = self._reached(steps)
        spans = self._in_time(panes, steps).drop("seq").unionByName(self._open_before())
        counts = stored(spans_to_windows(spans.repartition("item_id"), ["item_id"], ["cnt"], self.spec), "step_counts")
        closed = F.lit(ended) if ended or seen is None else F.col("window_end") <= epoch_to_time(
            F.lit(seen - parse_duration(self.delay)).cast("long"))
        derived = self._derived(counts.where(closed))
        self.tables.write(batch_id, derived | {"open": counts.where(~closed), "progress": self._progress(steps)})
        if self.console:
            self._print(derived)


@dataclass
class FileStepRankingStream(StepwiseCounting, WindowRankingStream):
    """The rankings of log files in order of ``file_mtime``, then ``file_name``.

    A file must land whole, and after all files before it in that order. Without
    ``files_per_trigger`` a micro-batch takes all that wait, and :meth:`close_input`
    can take the last files along with the end of the input.
    """

    publish: str = "per_batch"
    files_per_trigger: int | None = 1000

    def counts_stream(self) -> DataFrame:
        return self._counted(self._parsed(self.files_per_trigger), F.col("file_mtime"), F.col("file_name"),
                             F.concat_ws(":", "file_name", F.col("line_no").cast("string")))


@dataclass
class TopicStepRankingStream(StepwiseCounting, TopicWindowRankingStream):
    """The rankings of a topic, ``step_s`` seconds of broker time being one step.

    A stretch of broker time that arrives in two micro-batches counts as two steps.
    """

    publish: str = "per_batch"
    step_s: int = 3600

    def counts_stream(self) -> DataFrame:
        parsed = parse_lines(kafka.decode_records(self.records()))
        near = kafka.near_broker_time(epoch_to_time("_event.epoch_s"), self.max_ahead_of_broker) if self.max_ahead_of_broker else None
        step = epoch_to_time(floor_div(F.unix_seconds("broker_time"), self.step_s) * self.step_s)
        label = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
        markers = parse_lines(read_landed_lines(self.spark, self.control))
        return self._counted(parsed, step, F.lit("topic"), label, near).unionByName(
            self._counted(markers, F.col("file_mtime"), F.col("file_name"), F.col("file_name")))
