"""Sliding-window view counts and top-N rankings over the typed event log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.functions.text import leaderboard_text
from trendwise.functions.time import utc_date
from trendwise.operators import ranking, windows
from trendwise.operators.changelog import ranking_changelog
from trendwise.operators.ranking import ordering, top_counts, top_n
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_TOP_N, DEFAULT_WINDOWS, WindowSpec
from trendwise.sources.tables import behavior_log, stored

RANKED = ["item_id", "window_end", "cnt", "row_num"]


def rank_windows(counts: DataFrame, n: int = DEFAULT_TOP_N, key: str = "item_id") -> DataFrame:
    """Top ``n`` rows of each window by count descending, then ``key`` ascending."""
    return top_counts(counts, ["window_end"], n, key)


def top_items_of(events: DataFrame, n: int = DEFAULT_TOP_N, behavior: str = DEFAULT_BEHAVIOR,
                 spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``item_id, window_end, cnt, row_num``: the ``n`` most viewed items per window."""
    return rank_windows(windows.window_counts(events, behavior, spec), n).select(*RANKED)


def top_lists_of(ranked: DataFrame) -> DataFrame:
    """``window_end, top``: each window's ranked items as an ordered array."""
    return ranking.top_list(ranked)


def reports_of(ranked: DataFrame) -> DataFrame:
    """``window_end, report``: each window's leaderboard text."""
    return top_lists_of(ranked).select("window_end", leaderboard_text("window_end", "top").alias("report"))


# ---- queries over the typed event log -------------------------------------------------

def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view events with their event time."""
    return windows.page_views(behavior_log(spark, folder))


def window_assign(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Every page view placed in each sliding window that contains it."""
    return windows.window_assign(windows.views(behavior_log(spark, folder)), spec)


def window_counts(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Page views per item and sliding window."""
    return windows.window_counts(behavior_log(spark, folder), spec=spec)


def pane_view_counts(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Page views per item and five-minute pane."""
    return windows.pane_view_counts(behavior_log(spark, folder), spec=spec)


def window_totals(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Total views and distinct items viewed per sliding window."""
    return windows.window_totals(windows.window_counts(behavior_log(spark, folder), spec=spec))


def item_behavior_window_counts(spark: SparkSession, folder: str,
                                spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Views, carts, favourites and purchases per item and window, in one pass."""
    return windows.item_behavior_window_counts(behavior_log(spark, folder), spec)


def window_ranks(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Every item of every window numbered by descending count (no limit)."""
    counts = windows.window_counts(behavior_log(spark, folder), spec=spec)
    return ranking.rank_within(counts, "window_end", ordering()).select(*RANKED)


def top_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
              spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """The ``n`` most viewed items of every sliding window."""
    return top_items_of(behavior_log(spark, folder), n, spec=spec)


def top_items_list(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each window's top items as one ordered array of (item_id, cnt)."""
    return top_lists_of(top_items_of(behavior_log(spark, folder), n))


def top_items_report(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each window's top items rendered as the fixed leaderboard text."""
    return reports_of(top_items_of(behavior_log(spark, folder), n))


def top_cutoff_ties(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Windows whose n-th and (n+1)-th items tie, so the tie-break decides the list."""
    return ranking.cutoff_ties(windows.window_counts(behavior_log(spark, folder)), n)


def hot_items_by_behavior(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                          behaviors: tuple[str, ...] = windows.BEHAVIOR_KINDS) -> DataFrame:
    """Top items per window, separately for each behaviour."""
    events = behavior_log(spark, folder)
    rows = events.where(F.col("behavior").isNotNull() & F.col("behavior").isin(*behaviors) & F.col("item_id").isNotNull())
    counts = windows.sliding_counts(rows, ["behavior", "item_id"])
    return (top_counts(counts, ["behavior", "window_end"], n)
            .select("behavior", "window_end", "row_num", "item_id", "cnt"))


def hot_categories(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The most viewed categories of every window (category as written on the row)."""
    events = behavior_log(spark, folder)
    rows = events.where(windows.is_behavior() & F.col("category_id").isNotNull())
    counts = windows.sliding_counts(rows, ["category_id"])
    return (top_counts(counts, ["window_end"], n, "category_id")
            .select("window_end", "row_num", "category_id", "cnt"))


def hot_items_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The most viewed items of each category in every window."""
    rows = windows.views(behavior_log(spark, folder)).where(F.col("category_id").isNotNull())
    counts = windows.sliding_counts_by_stretch(rows, "category_id", "item_id")
    return (top_n(counts, ["category_id", "_stretch", "window_end"], ordering(), n)
            .select("window_end", "category_id", "row_num", "item_id", "cnt"))


def most_active_users(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The users with the most views in every window, to spot bots."""
    events = behavior_log(spark, folder)
    rows = events.where(windows.is_behavior() & F.col("user_id").isNotNull())
    counts = windows.sliding_counts(rows, ["user_id"])
    return (top_counts(counts, ["window_end"], n, "user_id")
            .select("window_end", "row_num", "user_id", "cnt"))


def item_top5_history(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per item: how often and how high it ranked in the window top lists."""
    return ranking.rank_history(top_items_of(behavior_log(spark, folder), n))


def top5_entries_exits(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                       spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Items entering or leaving the top list from one window to the next."""
    return ranking.entries_exits(top_items_of(behavior_log(spark, folder), n, spec=spec), spec.slide_s)


def daily_top_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most viewed items of each UTC calendar day."""
    view_rows = windows.views(behavior_log(spark, folder))
    counts = view_rows.groupBy(utc_date("epoch_s").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["day"], ordering(), n).select("day", "row_num", "item_id", "cnt")


def all_time_top_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most viewed items over the whole log."""
    counts = windows.views(behavior_log(spark, folder)).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, [], ordering(), n).select("row_num", "item_id", "cnt")


def top_items_changelog(spark: SparkSession, folder: str, cutoff: str = "2026-03-05 00:00:00",
                        n: int = DEFAULT_TOP_N, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Add / retract messages from the ranking of events before ``cutoff`` (UTC) to all events.

    Both rankings come from one scan: pane counts carry the full count and
    the count of events before the cutoff side by side.
    """
    cutoff_epoch = utc_epoch(cutoff)
    view_rows = windows.views(behavior_log(spark, folder))
    counts = windows.sliding_counts(
        view_rows, ["item_id"], {"cnt": None, "old": F.col("epoch_s") < F.lit(cutoff_epoch)}, spec)
    new = rank_windows(counts.select("item_id", "window_end", "cnt"), n)
    old = rank_windows(counts.where(F.col("old") > 0).select("item_id", "window_end", F.col("old").alias("cnt")), n)
    return ranking_changelog(old, new)


def utc_epoch(text: str) -> int:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` UTC time."""
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp())


def behavior_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact behaviour value, flagging the one counted as a view."""
    from trendwise.operators.profiling import behavior_profile
    return behavior_profile(behavior_log(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log rows that occur more than once, with their multiplicity."""
    from trendwise.operators.profiling import duplicate_rows
    return duplicate_rows(behavior_log(spark, folder))


def approx_distinct_items_per_window(spark: SparkSession, folder: str,
                                     spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Estimated distinct items viewed per window, from per-pane sketches."""
    from trendwise.operators.sketches import approx_distinct_per_window
    return approx_distinct_per_window(windows.views(behavior_log(spark, folder)), spec=spec)


def approx_hot_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                     eps: float = 0.001, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Approximate top items per window from mergeable bounded summaries."""
    from trendwise.operators.sketches import approx_top_items
    return approx_top_items(windows.views(behavior_log(spark, folder)), n, eps, spec)


def item_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose rows disagree on the category, with the usual category."""
    from trendwise.operators.profiling import category_conflicts
    return category_conflicts(behavior_log(spark, folder))


def rising_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                 spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Per window, the items whose views grew most against the previous non-overlapping window."""
    return ranking.rising(windows.compared_counts(windows.views(behavior_log(spark, folder)), ["item_id"], spec.size_s, spec), n)


def bot_filtered_top_items(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                           max_user_views: int = 30, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Top items per window after removing the views of users acting as bots there.

    A user is a bot in a window when their page views in it (null items
    included) exceed ``max_user_views``. Their views of items in that window
    are subtracted from the item counts before ranking; ``bot_views`` says how
    many were removed. Only users flagged in some window are re-counted per
    (user, item), so the extra work follows bot traffic, not all traffic.
    """
    events = behavior_log(spark, folder)
    user_counts = windows.sliding_counts(
        events.where(windows.is_behavior() & F.col("user_id").isNotNull()), ["user_id"], spec=spec)
    bots = stored(user_counts.where(F.col("cnt") > max_user_views).select("user_id", "window_end"), "bots")
    bot_rows = windows.views(events).join(bots.select("user_id").distinct(), ["user_id"], "left_semi")
    bot_pairs = windows.sliding_counts(bot_rows, ["user_id", "item_id"], spec=spec)
    removed = stored(bot_pairs.join(bots, ["user_id", "window_end"], "left_semi")
                     .groupBy("item_id", "window_end").agg(F.sum("cnt").alias("bot_views")), "bot_views")
    clean = windows.counts_less(windows.views(events), removed, "item_id", "bot_views", spec).where(F.col("cnt") > 0)
    return (rank_windows(clean, n)
            .select("window_end", "row_num", "item_id", "cnt", "bot_views"))


def category_share_of_views(spark: SparkSession, folder: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Per window and category, its share of all the window's views and the change in an hour.

    ``share`` is the category's views over all views of the window (views
    without a category included in the total); ``previous_share`` is the
    same for the window ``spec.size`` earlier, 0 when the category had none.
    """
    view_rows = behavior_log(spark, folder).where(windows.is_behavior())
    per_category = windows.sliding_counts(view_rows.where(F.col("category_id").isNotNull()),
                                          ["category_id"], spec=spec).withColumnRenamed("cnt", "views")
    totals = windows.sliding_counts(view_rows, [], spec=spec).withColumnRenamed("cnt", "_total")
    shares = per_category.join(totals, ["window_end"]).select(
        "window_end", "category_id", "views", (F.col("views") / F.col("_total")).alias("share"))
    previous = shares.select(
        (F.col("window_end") + F.expr(f"INTERVAL {spec.size_s} SECONDS")).alias("window_end"),
        "category_id", F.col("share").alias("previous_share"))
    return (shares.join(previous, ["window_end", "category_id"], "left")
            .withColumn("previous_share", F.coalesce("previous_share", F.lit(0.0)))
            .withColumn("change", F.col("share") - F.col("previous_share"))
            .select("window_end", "category_id", "views", "share", "previous_share", "change"))
