"""Window counts built one day of log files at a time, merged by addition.

Each run parses one date's files, counts their views per item and window and
stores that date's contribution under a new run folder; a log of applied
runs records which dates were applied. The counts table is the sum of the
latest applied contribution of every date, so windows spanning two dates get
both parts, and rerunning a date replaces its contribution instead of adding
it twice. Nothing is deleted: superseded runs are simply no longer read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators.windows import window_counts
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_WINDOWS, WindowSpec, new_run_dir
from trendwise.sources.lines import ingest_lines
from trendwise.sources.tables import BEHAVIOR_LINES_SCHEMA, behavior_lines

CONTRIBUTION_SCHEMA = "item_id bigint, window_end timestamp, cnt bigint, date string, run string"
APPLIED_SCHEMA = "date string, run string, applied_at timestamp"
FILE_DATE = r"(\d{4}-\d{2}-\d{2})"


def file_date(file_name: str = "file_name"):
    """The ``YYYY-MM-DD`` folder of a log file's name; ``undated`` when it has none."""
    date = F.regexp_extract(F.col(file_name), FILE_DATE, 1)
    return F.when(date == "", F.lit("undated")).otherwise(date)


class IncrementalWindowCounts:
    """A window counts table maintained one date of files per run, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, behavior: str = DEFAULT_BEHAVIOR,
                 spec: WindowSpec = DEFAULT_WINDOWS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.behavior = behavior
        self.spec = spec

    @property
    def _contributions(self) -> str:
        return f"{self.folder}/contributions"

    @property
    def _applied(self) -> str:
        return f"{self.folder}/applied"

    def apply_date(self, date: str, lines: DataFrame) -> str:
        """Count the views of one date's lines and record the contribution; returns the run id."""
        run = uuid.uuid4().hex
        events = ingest_lines(lines).events
        counts = window_counts(events, self.behavior, self.spec)
        counts.write.mode("errorifexists").parquet(f"{self._contributions}/date={date}/run={run}")
        (self.spark.range(1)
         .select(F.lit(date).alias("date"), F.lit(run).alias("run"), F.current_timestamp().alias("applied_at"))
         .write.mode("append").parquet(self._applied))
        return run

    def applied(self) -> DataFrame:
        """``date, run``: the latest applied run of every date."""
        log = self.spark.read.schema(APPLIED_SCHEMA).parquet(self._applied)
        return log.groupBy("date").agg(F.max_by("run", "applied_at").alias("run"))

    def counts(self) -> DataFrame:
        """``item_id, window_end, cnt``: the sum of every date's latest contribution."""
        contributions = self.spark.read.schema(CONTRIBUTION_SCHEMA).parquet(self._contributions)
        current = contributions.join(self.applied(), ["date", "run"], "left_semi")
        return current.groupBy("item_id", "window_end").agg(F.sum("cnt").alias("cnt"))


def incremental_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts of all raw lines, built date by date in date order.

    The lines are laid out by file date once, as landed logs are; each run then
    reads only its date's partition.
    """
    path = new_run_dir(spark, "lines_by_date")
    behavior_lines(spark, folder).withColumn("file_date", file_date()).write.partitionBy("file_date").parquet(path)
    dated = spark.read.schema(f"{BEHAVIOR_LINES_SCHEMA}, file_date string").parquet(path)
    dates = [r["file_date"] for r in dated.select("file_date").distinct().orderBy("file_date").collect()]
    table = IncrementalWindowCounts(spark, new_run_dir(spark, "incremental_window_counts"))
    for date in dates:
        table.apply_date(date, dated.where(F.col("file_date") == date).drop("file_date"))
    return table.counts()
