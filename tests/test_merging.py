"""Partial-count merging, published rankings and incremental counts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_folder
from trendwise.operators import merging
from trendwise.plans.incremental import IncrementalWindowCounts, file_date
from trendwise.plans.published import upsert_published_top_items
from trendwise.sources.tables import behavior_lines
from trendwise.operators.windows import window_counts
from trendwise.sources.lines import ingest_lines

END = dt.datetime(2024, 1, 1, 1, 0)


def test_replayed_batch_counts_once(spark):
    rows = [(1, 7, END, 2), (1, 7, END, 2), (2, 7, END, 3), (2, 8, END, 1)]
    partials = spark.createDataFrame(rows, "batch_id bigint, item_id bigint, window_end timestamp, cnt bigint")
    merged = {r.item_id: (r.cnt, r.batches) for r in merging.merge_partial_counts(partials).collect()}
    assert merged == {7: (5, 2), 8: (1, 1)}
    replays = merging.replayed_batches(partials).collect()
    assert [(r.batch_id, r.rows, r.distinct_rows, r.copies) for r in replays] == [(1, 2, 1, 2)]


def test_upsert_is_idempotent(spark):
    folder = data_folder("sf0.01")
    once = upsert_published_top_items(spark, folder)
    fresh = once.where(F.col("source") == "new").drop("source")
    twice = merging.upsert_windows(once.drop("source"), fresh)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.groupBy("window_end", "row_num").count().where("count > 1").count() == 0


def test_incremental_counts_rerun_replaces(spark, scratch):
    lines = behavior_lines(spark, data_folder("sf0.01")).withColumn("_date", file_date())
    dates = sorted(r["_date"] for r in lines.select("_date").distinct().collect())[:3]
    table = IncrementalWindowCounts(spark, scratch)
    for date in dates + dates[:1]:
        table.apply_date(date, lines.where(F.col("_date") == date).drop("_date"))
    chosen = lines.where(F.col("_date").isin(dates)).drop("_date")
    expected = window_counts(ingest_lines(chosen).events)
    assert sorted(table.counts().collect()) == sorted(expected.collect())
    assert table.applied().count() == 3


def test_publish_job_is_idempotent_and_keeps_the_table_shape(spark, scratch):
    from trendwise.plans.hot_items import top_items_of
    from trendwise.plans.published import publish_merged
    from trendwise.sources.tables import behavior_log, published_top_items

    folder = data_folder("sf0.01")
    fresh = top_items_of(behavior_log(spark, folder)).where(
        F.col("window_end") < F.lit("2026-03-03 00:00:00").cast("timestamp")).select(
        "window_end", "row_num", "item_id", "cnt")
    published_top_items(spark, folder).write.parquet(f"{scratch}/v0")
    first = publish_merged(spark, f"{scratch}/v0", fresh, f"{scratch}/v1", "2026-03-10 00:00:00")
    second = publish_merged(spark, f"{scratch}/v1", fresh, f"{scratch}/v2", "2026-03-10 00:00:00")
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.groupBy("window_end", "row_num").count().where("count > 1").count() == 0
    stamped = first.where(F.col("published_at") == F.lit("2026-03-10 00:00:00").cast("timestamp"))
    assert sorted(stamped.drop("published_at").collect()) == sorted(fresh.collect())
