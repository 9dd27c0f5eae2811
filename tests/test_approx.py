"""Guarantees of the small-memory approximations against exact results."""

from pyspark.sql import functions as F

from tests.conftest import data_folder
from trendwise.operators.ranking import ordering, top_n
from trendwise.operators.sketches import approx_top_items
from trendwise.operators.windows import window_counts
from trendwise.plans.hot_items import approx_distinct_items_per_window, approx_hot_items
from trendwise.sources.tables import behavior_log

EPS = 0.001


def test_approx_hot_items_bounds(spark):
    folder = data_folder("sf0.01")
    counts = window_counts(behavior_log(spark, folder))
    exact = {(r.window_end, r.item_id): r.cnt for r in counts.collect()}
    volume = {r.window_end: r.v for r in counts.groupBy("window_end").agg(F.sum("cnt").alias("v")).collect()}
    fifth = {r.window_end: r.cnt for r in top_n(counts, ["window_end"], ordering(), 5)
             .where("row_num = 5").collect()}
    approx = approx_hot_items(spark, folder).collect()
    chosen = {}
    for r in approx:
        chosen.setdefault(r.window_end, []).append(r)
        assert abs(r.est_cnt - exact[(r.window_end, r.item_id)]) <= EPS * volume[r.window_end]
    for end, rows in chosen.items():
        rows.sort(key=lambda r: r.row_num)
        assert [r.row_num for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.est_cnt >= b.est_cnt for a, b in zip(rows, rows[1:]))
    for (end, item), cnt in exact.items():
        if end not in fifth:
            continue
        slack = 2 * EPS * volume[end]
        ids = {r.item_id for r in chosen.get(end, [])}
        if cnt > fifth[end] + slack:
            assert item in ids
        if cnt < fifth[end] - slack:
            assert item not in ids


def test_summaries_truncate_and_stay_within_bounds(spark):
    # Made-up views: one window, 40 items with counts 1..40, summarised with 8 counters.
    rows = [(item, 1704067200) for item in range(1, 41) for _ in range(item)]
    frame = spark.createDataFrame(rows, "item_id long, epoch_s long").repartition(3)
    total = len(rows)
    result = approx_top_items(frame, n=5, eps=1 / 8).where("window_end = timestamp'2024-01-01 00:05:00'").collect()
    assert len(result) == 5
    for r in result:
        assert r.item_id - total / 9 <= r.est_cnt <= r.item_id


def test_small_windows_are_exact(spark):
    rows = [(1, 1704067200), (1, 1704067201), (2, 1704067202)]
    frame = spark.createDataFrame(rows, "item_id long, epoch_s long")
    got = {(r.row_num, r.item_id, r.est_cnt) for r in approx_top_items(frame).collect()}
    assert got == {(1, 1, 2), (2, 2, 1)}


def test_approx_distinct_within_five_percent(spark):
    folder = data_folder("sf0.01")
    exact = {r.window_end: r.items for r in window_counts(behavior_log(spark, folder))
             .groupBy("window_end").agg(F.count(F.lit(1)).alias("items")).collect()}
    estimates = {r.window_end: r.est_items for r in approx_distinct_items_per_window(spark, folder).collect()}
    assert estimates.keys() == exact.keys()
    for end, items in exact.items():
        assert abs(estimates[end] - items) <= 0.05 * items
