"""Small-memory approximations for windows with very many items.

Distinct items per window: one HyperLogLog sketch per pane (built with
map-side partial aggregation), and each window's estimate is the union of the
sketches of its panes. Only one sketch per pane is shuffled, however many
views or items there are.

Heavy hitters per window: one frequent-items sketch per pane, built as views are
scanned and merged into the windows that hold the pane. A sketch tracks a fixed
number of items, so no step counts every item. Its estimates are off by at most
3.5 / (map size) of the views, merged sketches included, which gives the number
of items to track for a wanted error. Windows with fewer items are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time, is_event_time
from trendwise.operators.windows import pane_index
from trendwise.settings import DEFAULT_WINDOWS, WindowSpec


def approx_distinct_per_window(rows: DataFrame, key: str = "item_id", spec: WindowSpec = DEFAULT_WINDOWS,
                               lg_config_k: int = 14) -> DataFrame:
    """``window_end, est_items``: estimated distinct ``key`` values per window.

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%, and small
    windows are counted exactly by the sketch's list mode.
    """
    panes = rows.where(is_event_time("epoch_s")).groupBy(pane_index(spec=spec).alias("_pane")).agg(
        F.hll_sketch_agg(key, lg_config_k).alias("_sketch"))
    per_window = (panes.select(F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + spec.panes)).alias("_end"),
                               "_sketch")
                  .groupBy("_end").agg(F.hll_union_agg("_sketch").alias("_sketch")))
    return per_window.select(epoch_to_time(F.col("_end") * spec.slide_s).alias("window_end"),
                             F.hll_sketch_estimate("_sketch").cast("double").alias("est_items"))


def tracked_items(eps: float) -> int:
    """Items a sketch must track so that estimates stay well within ``eps`` of the views."""
    # A sketch's map has a power of two as size and is filled to three quarters. Twice the size
    # that the bound asks for halves the error, as merged panes bring their errors along.
    return max(8, 2 ** math.ceil(math.log2(7 / eps))) * 3 // 4


def approx_top_items(view_rows: DataFrame, n: int = 5, eps: float = 0.001,
                     spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``window_end, row_num, item_id, est_cnt``: approximate top ``n`` per window.

    ``view_rows`` holds one row per view with ``item_id`` and ``epoch_s``.
    """
    tracked = max(tracked_items(eps), n)
    panes = view_rows.where(is_event_time("epoch_s")).groupBy(pane_index(spec=spec).alias("_pane")).agg(
        F.expr(f"approx_top_k_accumulate(item_id, {tracked})").alias("_sketch"))
    windows = panes.select("_sketch", F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + spec.panes)).alias("_end")
                           ).groupBy("_end").agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"))
    best = windows.select("_end", F.posexplode(F.array_sort(
        F.expr(f"approx_top_k_estimate(_sketch, {int(n)})"),
        lambda a, b: F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
                      .when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0))).alias("_at", "_best"))
    return best.select(epoch_to_time(F.col("_end") * spec.slide_s).alias("window_end"), (F.col("_at") + 1).alias("row_num"),
                       F.col("_best.item").alias("item_id"), F.col("_best.count").alias("est_cnt"))
