"""Merging partial counts and maintaining a published ranking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTRIBUTION = ["batch_id", "item_id", "window_end"]


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """One count per item and window from per-batch partial counts.

    A batch that was written twice repeats its rows unchanged, so each
    (batch, item, window) is one contribution, counted once; contributions
    add up. The first aggregation removes replays with map-side partial
    aggregation; the second sums per (item, window) on the same keys' prefix.
    """
    contributions = partials.groupBy(*CONTRIBUTION).agg(F.max("cnt").alias("cnt"))
    return contributions.groupBy("item_id", "window_end").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("batches"))


def replayed_batches(partials: DataFrame) -> DataFrame:
    """Batches in which some (item, window) was written more than once."""
    per_pair = partials.groupBy(*CONTRIBUTION).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_pair.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").alias("copies"))
    return per_batch.where(F.col("copies") > 1)


def latest_version(published: DataFrame) -> DataFrame:
    """Each window's most recently published ranking, repeats removed.

    Earlier versions are dropped whole. A window holds a handful of versions
    of at most N rows, so the per-window step is small.
    """
    newest = Window.partitionBy("window_end")
    latest = (published.withColumn("_newest", F.max("published_at").over(newest))
              .where(F.col("published_at") == F.col("_newest")))
    return (latest.dropDuplicates(["window_end", "row_num"])
            .select("window_end", "row_num", "item_id", "cnt", "published_at"))


def upsert_windows(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace every window present in ``fresh`` by its fresh rows.

    ``current`` is ``window_end, row_num, item_id, cnt``; windows only in it
    keep their rows (source 'published'), the others take the fresh ranking
    (source 'new'). Merging the same fresh rows again changes nothing.
    """
    fresh_rows = fresh.select("window_end", "row_num", "item_id", "cnt", F.lit("new").alias("source"))
    kept = (current.join(fresh.select("window_end").distinct(), ["window_end"], "left_anti")
            .select("window_end", "row_num", "item_id", "cnt", F.lit("published").alias("source")))
    return kept.unionByName(fresh_rows)
