"""Partial-count merging and maintenance of the published ranking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators import merging
from trendwise.operators.changelog import ranking_changelog
from trendwise.plans.hot_items import rank_windows, top_items_of
from trendwise.settings import DEFAULT_TOP_N
from trendwise.sources.tables import (PUBLISHED_TOP_ITEMS_SCHEMA, behavior_log, published_top_items, stored,
                                     view_counts_partial)


def window_counts_merged(spark: SparkSession, folder: str) -> DataFrame:
    """One count per item and window from partial per-batch counts, replays counted once."""
    return merging.merge_partial_counts(view_counts_partial(spark, folder))


def merged_top_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top items per window ranked from the merged partial counts."""
    merged = merging.merge_partial_counts(view_counts_partial(spark, folder))
    return rank_windows(merged, n).select("item_id", "window_end", "cnt", "row_num")


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream micro-batches whose partial counts were written more than once."""
    return merging.replayed_batches(view_counts_partial(spark, folder))


def published_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published version of each window's ranking, without repeats."""
    return merging.latest_version(published_top_items(spark, folder))


def published_changelog(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Changes that bring the published ranking up to date with the event log.

    Only windows up to the last published window are compared; the bound is
    a scalar subquery, evaluated once.
    """
    published = published_top_items(spark, folder)
    old = merging.latest_version(published).select("item_id", "window_end", "cnt", "row_num")
    last_published = published.select(F.max("window_end")).scalar()
    new = top_items_of(behavior_log(spark, folder), n).where(F.col("window_end") <= last_published)
    return ranking_changelog(old, new)


def upsert_published_top_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The published ranking with every freshly computed window replaced whole."""
    current = merging.latest_version(published_top_items(spark, folder)).drop("published_at")
    fresh = stored(top_items_of(behavior_log(spark, folder), n), "fresh_top_items")
    return merging.upsert_windows(current, fresh)


def publish_merged(spark: SparkSession, published_path: str, fresh: DataFrame, output_path: str,
                   published_at: str) -> DataFrame:
    """Job: merge ``fresh`` rankings into the published table, writing a new version.

    ``fresh`` holds ``window_end, row_num, item_id, cnt``. Windows present in
    ``fresh`` are replaced whole and stamped ``published_at`` (UTC,
    ``yyyy-MM-dd HH:mm:ss``); the other windows keep their latest version.
    The output has the published table's columns, so it can be merged into
    again, and merging the same rows with the same stamp reproduces it.
    """
    current = merging.latest_version(spark.read.schema(PUBLISHED_TOP_ITEMS_SCHEMA).parquet(published_path))
    stamp = F.to_utc_timestamp(F.to_timestamp(F.lit(published_at), "yyyy-MM-dd HH:mm:ss"),
                               spark.conf.get("spark.sql.session.timeZone"))
    merged = merging.upsert_windows(current.drop("published_at"), fresh)
    kept_stamps = current.select("window_end", "row_num", F.col("published_at").alias("_kept_at"))
    versioned = (merged.join(kept_stamps, ["window_end", "row_num"], "left")
                 .select("window_end", "row_num", "item_id", "cnt",
                         F.when(F.col("source") == "new", stamp).otherwise(F.col("_kept_at")).alias("published_at")))
    versioned.write.mode("errorifexists").parquet(output_path)
    return spark.read.schema(PUBLISHED_TOP_ITEMS_SCHEMA).parquet(output_path)
