"""Data-quality profiles of the event log, the raw lines and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time
from trendwise.settings import DEFAULT_BEHAVIOR

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]


def behavior_profile(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Rows per exact behaviour value (null included) and whether it is a view."""
    return events.groupBy("behavior").agg(F.count(F.lit(1)).alias("rows")).select(
        "behavior", "rows", (F.col("behavior") == F.lit(behavior)).alias("is_view"))


def duplicate_rows(events: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """Distinct rows occurring more than once, with ``copies``; nulls compare equal."""
    return (events.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def line_quality(parsed: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Per file: lines, accepted, rejected, views and accepted event-time range.

    ``parsed`` comes from :func:`trendwise.sources.lines.parse_lines`.
    """
    ok = F.col("_event.reason").isNull()
    event_time = F.when(ok, epoch_to_time("_event.epoch_s"))
    return parsed.groupBy("file_name").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & (F.col("_event.behavior") == F.lit(behavior))).alias("views"),
        F.min(event_time).alias("min_event_time"),
        F.max(event_time).alias("max_event_time"))


def partition_progress(parsed_records: DataFrame) -> DataFrame:
    """Per topic partition: offsets, record counts and latest broker and event times.

    ``parsed_records`` are decoded, parsed records (see :mod:`trendwise.sources.kafka`).
    """
    ok = F.col("_event.reason").isNull()
    return parsed_records.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok).alias("accepted"),
        F.max("broker_time").alias("max_broker_time"),
        F.max(F.when(ok, epoch_to_time("_event.epoch_s"))).alias("max_event_time"))


def category_conflicts(events: DataFrame) -> DataFrame:
    """Items written with more than one category, and their usual one.

    ``usual_category`` has the most rows of the item (ties: smallest id);
    ``conflicting_rows`` counts the item's rows with another non-null
    category. Per-category rankings count such rows under the category
    written on each row, so these items can appear in two categories.
    """
    from pyspark.sql import Window

    per_pair = (events.where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
                .groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("_rows")))
    usual = Window.partitionBy("item_id").orderBy(F.col("_rows").desc(), F.col("category_id").asc())
    ranked = per_pair.withColumn("_rank", F.row_number().over(usual))
    return (ranked.groupBy("item_id").agg(
                F.max(F.when(F.col("_rank") == 1, F.col("category_id"))).alias("usual_category"),
                F.count(F.lit(1)).alias("categories"),
                F.sum("_rows").alias("rows"),
                F.sum(F.when(F.col("_rank") > 1, F.col("_rows")).otherwise(0)).alias("conflicting_rows"))
            .where(F.col("categories") > 1))
