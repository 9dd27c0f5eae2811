"""Batch analyses of how the file stream treats the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators.changelog import ranking_changelog
from trendwise.settings import DEFAULT_TOP_N
from trendwise.sources.tables import behavior_lines
from trendwise.streaming import lateness


def stream_late_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every (view, window) pair the stream drops because the view came too late."""
    return lateness.late_views(behavior_lines(spark, folder))


def stream_lateness_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: event-time progress, threshold and late views."""
    return lateness.lateness_by_file(behavior_lines(spark, folder))


def stream_window_emission(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: the landed file after which its count and ranking are final."""
    return lateness.window_emission(behavior_lines(spark, folder))


def stream_batch_ranking_diff(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Ranked rows present in only one of the batch and the stream top lists."""
    batch, stream = lateness.batch_and_stream_rankings(behavior_lines(spark, folder), n)
    diff = ranking_changelog(batch, stream)
    return diff.select(F.when(F.col("is_add"), F.lit("stream")).otherwise(F.lit("batch")).alias("side"),
                       "window_end", "row_num", "item_id", "cnt")
