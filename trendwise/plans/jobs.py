"""Whole batch jobs from raw log lines: leaderboard reports, counts ranked by SQL.

Each job reads the lines with an explicit schema, parses them (failing on the
first rejected line unless quarantine mode is on, in which case rejected lines
are written to a rejects table), and publishes its result. The behaviour,
window size and slide, and N are parameters with the usual defaults.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendwise.functions.console import print_rows
from trendwise.operators.changelog import ranking_changelog
from trendwise.operators.windows import window_counts
from trendwise.plans.hot_items import RANKED, reports_of, top_items_of
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_TOP_N, DEFAULT_WINDOWS, WindowSpec, new_run_dir
from trendwise.sources.lines import LineIngest, run_line_ingest
from trendwise.sources.tables import table_path

# Spark SQL that ranks a view of window counts (item_id, window_end, cnt).
RANK_COUNTS_SQL = """
SELECT item_id, window_end, cnt, row_num
FROM (
  SELECT item_id, window_end, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INT) AS row_num
  FROM {counts_view}
)
WHERE row_num <= {n}
"""

# Spark SQL that counts and ranks in one statement over a view of parsed
# events (item_id, behavior, event_time). Views are counted per slide-long pane
# before each pane is added to the windows that hold it.
HOT_ITEMS_SQL = """
WITH panes AS (
  SELECT item_id, window.end AS pane_end, count(*) AS cnt
  FROM {events_view}
  WHERE behavior = :behavior AND item_id IS NOT NULL
  GROUP BY item_id, window(event_time, '{slide}')
), counts AS (
  SELECT item_id, window_end, sum(cnt) AS cnt
  FROM panes
  LATERAL VIEW explode(sequence(
    pane_end, pane_end + INTERVAL '{later}' SECOND, INTERVAL '{slide_s}' SECOND)) AS window_end
  GROUP BY item_id, window_end
), ranked AS (
  SELECT item_id, window_end, cnt,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INT) AS row_num
  FROM counts
)
SELECT item_id, window_end, cnt, row_num FROM ranked WHERE row_num <= :n
"""


@dataclass
class JobOutput:
    """Where a job wrote its tables."""

    folder: str
    result: DataFrame


def _ingest(spark: SparkSession, input_path: str, quarantine: bool, run: str, input_format: str) -> LineIngest:
    """Parse once; events and rejects are written below ``run/ingest`` and read back pruned."""
    return run_line_ingest(spark, input_path, f"{run}/ingest", quarantine=quarantine, input_format=input_format)


def _view(rows: DataFrame, name: str) -> str:
    """Register ``rows`` under a view name of this run, leaving the session's other views alone."""
    name = f"{name}_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(name)
    return name


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and continue from the written table (no recomputation)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_items_report_job(spark: SparkSession, input_path: str, output: str | None = None,
                         behavior: str = DEFAULT_BEHAVIOR, spec: WindowSpec = DEFAULT_WINDOWS,
                         n: int = DEFAULT_TOP_N, quarantine: bool = False,
                         console: bool = False, input_format: str = "parquet") -> JobOutput:
    """Raw lines -> one leaderboard text report per window with views.

    Reports are written to ``output/reports`` (Parquet: window_end, report)
    and, with ``console``, printed. ``input_format`` is ``parquet`` for a table
    of lines or ``text`` for log files, here and in the other jobs.
    """
    run = output or new_run_dir(spark, "hot_items_report")
    events = _ingest(spark, input_path, quarantine, run, input_format).events
    reports = reports_of(top_items_of(events, n, behavior, spec))
    reports.write.mode("errorifexists").parquet(f"{run}/reports")
    result = spark.read.parquet(f"{run}/reports")
    if console:
        print_rows(result.orderBy("window_end"), "report")
    return JobOutput(run, result)


def counts_with_sql_ranking_job(spark: SparkSession, input_path: str, output: str | None = None,
                                behavior: str = DEFAULT_BEHAVIOR, spec: WindowSpec = DEFAULT_WINDOWS,
                                n: int = DEFAULT_TOP_N, quarantine: bool = True,
                                console: bool = False, input_format: str = "parquet") -> JobOutput:
    """Raw lines -> window counts table, and a SQL top-N ranking of those counts.

    The counts are computed once, written, and the written table is registered
    as a view that the ranking SQL reads, so both outputs come from the same
    counts and each count is written once. The ranking is
    published as a changelog (``is_add``); in one batch every row is an add.
    """
    run = output or new_run_dir(spark, "counts_with_sql_ranking")
    events = _ingest(spark, input_path, quarantine, run, input_format).events
    window_counts(events, behavior, spec).write.mode("errorifexists").parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    view = _view(counts, "agg")
    ranking = _written(spark.sql(RANK_COUNTS_SQL.format(counts_view=view, n=int(n))), f"{run}/ranking")
    spark.catalog.dropTempView(view)
    ranking_changelog(ranking.limit(0), ranking).write.mode("errorifexists").parquet(f"{run}/ranking_changelog")
    if console:
        print_rows(counts, "agg")
        print_rows(ranking.orderBy("window_end", "row_num"), "result")
    return JobOutput(run, ranking.select(*RANKED))


def sql_hot_items_job(spark: SparkSession, input_path: str, output: str | None = None,
                      behavior: str = DEFAULT_BEHAVIOR, spec: WindowSpec = DEFAULT_WINDOWS,
                      n: int = DEFAULT_TOP_N, quarantine: bool = True,
                      console: bool = False, input_format: str = "parquet") -> JobOutput:
    """Raw lines -> a named view of parsed events -> one SQL statement for the top N.

    The result is published as a changelog with an ``is_add`` flag.
    """
    run = output or new_run_dir(spark, "sql_hot_items")
    events = _ingest(spark, input_path, quarantine, run, input_format).events
    view = _view(events.select("item_id", "behavior", "event_time"), "events")
    statement = HOT_ITEMS_SQL.format(events_view=view, slide=spec.slide, slide_s=spec.slide_s, later=spec.size_s - spec.slide_s)
    ranking = _written(spark.sql(statement, args={"behavior": behavior, "n": int(n)}), f"{run}/ranking")
    spark.catalog.dropTempView(view)
    if console:
        print_rows(ranking.orderBy("window_end", "row_num"), "result")
    ranking_changelog(ranking.limit(0), ranking).write.mode("errorifexists").parquet(f"{run}/changelog")
    return JobOutput(run, ranking)


# ---- queries over the raw lines table -------------------------------------------------

def file_hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard reports from the raw log lines, rejected lines quarantined."""
    return hot_items_report_job(spark, table_path(folder, "behavior_lines"), quarantine=True).result


def table_counts_with_sql_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Counts from the raw log, published, then ranked by a SQL query."""
    return counts_with_sql_ranking_job(spark, table_path(folder, "behavior_lines")).result


def sql_hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top items of every window from one SQL statement over the parsed log."""
    return sql_hot_items_job(spark, table_path(folder, "behavior_lines")).result
