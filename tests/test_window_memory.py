"""Rankings and counts per sliding window need memory for panes, not for windows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import T0
from trendwise.operators.ranking import ordering, top_counts, top_n
from trendwise.operators.windows import sliding_counts, views
from trendwise.plans import hot_items, published, stream_analysis
from trendwise.sources.lines import ingest_lines
from trendwise.sources.tables import behavior_lines, behavior_log


def report_of_lines(spark, folder):
    """Leaderboards of raw log lines."""
    return hot_items.reports_of(hot_items.top_items_of(ingest_lines(behavior_lines(spark, folder)).events))


# Each counts per sliding window; none may hold a table of all windows of all keys.
COUNTING = [
    published.upsert_published_top_items,
    hot_items.top_items_changelog,
    hot_items.rising_items,
    hot_items.bot_filtered_top_items,
    hot_items.most_active_users,
    hot_items.hot_items_by_behavior,
    hot_items.top_items_list,
    hot_items.top_items,
    hot_items.item_top5_history,
    hot_items.top_items_report,
    hot_items.top5_entries_exits,
    hot_items.item_behavior_window_counts,
    hot_items.hot_items_per_category,
    stream_analysis.stream_batch_ranking_diff,
    published.published_changelog,
    hot_items.window_counts,
    hot_items.top_cutoff_ties,
    hot_items.window_totals,
    report_of_lines,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of made-up events: items seen in some panes, one of them far later."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(user, item, item % 3, kind, T0 + 200 * user * item) for user in range(1, 9) for item in range(1, 9) for kind in ("pv", "buy")]
    rows.append((1, 1, 1, "pv", T0 + 900_000))
    log = spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint")
    log.write.parquet(f"{path}/behavior_log.parquet")
    log.select(F.lit("a.csv").alias("file_name"), F.monotonically_increasing_id().alias("line_no"),
               F.lit("2024-01-01").cast("timestamp").alias("file_mtime"), F.concat_ws(",", *log.columns).alias("value")).write.parquet(
        f"{path}/behavior_lines.parquet")
    spark.createDataFrame([], "window_end timestamp, row_num int, item_id bigint, cnt bigint, published_at timestamp").write.parquet(
        f"{path}/published_top_items.parquet")
    return path


@pytest.mark.parametrize("query", COUNTING)
def test_windows_are_not_hashed(spark, folder, capsys, query):
    rows = query(spark, folder)
    capsys.readouterr()
    rows.explain()
    assert not re.search(r"keys=\[[^\]]*(?<!\w)_end#", capsys.readouterr().out)
    assert rows.columns


def test_top_counts_equals_top_n_with_ties_and_null_groups(spark):
    rows = [(window, item, item * 7 % 4) for window in (None, 1, 2) for item in range(12)] + [(3, 1, 5)]
    counts = spark.createDataFrame(rows, "window_end int, item_id int, cnt int")
    some, plain = top_counts(counts, ["window_end"], 5), top_n(counts, ["window_end"], ordering(), 5)
    assert some.count() == 16 and some.exceptAll(plain).isEmpty()


def test_full_ranking_shuffles_its_rows_once(spark, folder, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "-1")         # as for tables too large to be broadcast
        ranks = hot_items.window_ranks(spark, folder)
        capsys.readouterr()
        ranks.explain()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert ranks.count() == hot_items.window_counts(spark, folder).count()


def test_items_are_ranked_by_category_where_they_are_counted(spark, folder, capsys):
    ranked = hot_items.hot_items_per_category(spark, folder, 2)
    capsys.readouterr()
    ranked.explain()
    assert not re.search(r"hashpartitioning\([^)]*window_end", capsys.readouterr().out)
    counts = sliding_counts(views(behavior_log(spark, folder)), ["category_id", "item_id"])
    plain = top_n(counts, ["window_end", "category_id"], ordering(), 2).select(*ranked.columns)
    assert sorted(ranked.collect()) == sorted(plain.collect())
