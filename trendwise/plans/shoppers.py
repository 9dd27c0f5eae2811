"""What shoppers do with the items they view: purchases, next views and visits.

A user may hold a large share of all events (bots do), so a user's events are
never ordered in one task. They are cut into stretches of time instead, and
what lies just across a cut is copied or carried over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time, floor_div
from trendwise.operators.ranking import ordering, top_n
from trendwise.operators.windows import is_behavior, views
from trendwise.sources.tables import behavior_log

STRETCH_S = 4 * 3600


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, its viewers, and how many of them carted or bought it no earlier than they first saw it."""
    events = behavior_log(spark, folder).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    per_user = events.groupBy("item_id", "user_id").agg(
        F.min(F.when(is_behavior("pv"), F.col("epoch_s"))).alias("seen"),
        F.max(F.when(is_behavior("cart"), F.col("epoch_s"))).alias("carted"),
        F.max(F.when(is_behavior("buy"), F.col("epoch_s"))).alias("bought")).where("seen IS NOT NULL")
    return per_user.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("seen")).alias("carted"),
        F.count_if(F.col("bought") >= F.col("seen")).alias("bought")).withColumn(
        "conversion", F.col("bought") / F.col("viewers"))


def next_viewed_items(spark: SparkSession, folder: str, n: int = 5, max_gap_s: int = 1800,
                      stretch_s: int = STRETCH_S) -> DataFrame:
    """Per item, the ``n`` other items that users most often view next, within ``max_gap_s`` seconds."""
    seen = views(behavior_log(spark, folder)).where("user_id IS NOT NULL").select("user_id", "item_id", "epoch_s").distinct()
    stretch = floor_div(F.col("epoch_s"), stretch_s)
    # A view can follow one of the stretch before only if it is close to the cut.
    near_cut = F.pmod("epoch_s", F.lit(stretch_s)) <= max_gap_s
    placed = seen.select("*", F.explode(F.when(near_cut, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))).alias("_in"))
    order = Window.partitionBy("user_id", "_in").orderBy("epoch_s", "item_id")
    steps = placed.select("item_id", "epoch_s", (F.col("_in") == stretch).alias("_own"),
                          F.lead("item_id").over(order).alias("next_item_id"), F.lead("epoch_s").over(order).alias("_next_s"))
    counts = steps.where((F.col("next_item_id") != F.col("item_id")) & (F.col("_next_s") - F.col("epoch_s") <= max_gap_s)
                         & F.col("_own")).groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["item_id"], ordering("cnt", "next_item_id"), n).select("item_id", "row_num", "next_item_id", "cnt")


def user_sessions(spark: SparkSession, folder: str, max_gap_s: int = 1800, stretch_s: int = STRETCH_S) -> DataFrame:
    """Each user's visits: stretches of events no more than ``max_gap_s`` seconds apart."""
    events = behavior_log(spark, folder).where("user_id IS NOT NULL").withColumn("_in", floor_div(F.col("epoch_s"), stretch_s))
    # Seconds with events, once each; the last one before a cut is carried over it.
    seconds = events.select("user_id", "_in", "epoch_s").distinct()
    users = Window.partitionBy("user_id").orderBy("_in")
    last = seconds.groupBy("user_id", "_in").agg(F.max("epoch_s").alias("_last")).select(
        "user_id", "_in", F.lag("_last").over(users).alias("_before"))
    within = Window.partitionBy("user_id", "_in").orderBy("epoch_s")
    previous = F.coalesce(F.lag("epoch_s").over(within), F.col("_before"))
    starts = seconds.join(last, ["user_id", "_in"]).withColumn("_previous", previous).withColumn(
        "_start", F.when(F.col("_previous").isNull() | (F.col("epoch_s") - F.col("_previous") > max_gap_s), F.col("epoch_s")))
    open_since = starts.groupBy("user_id", "_in").agg(F.max("_start").alias("_latest")).select(
        "user_id", "_in", F.max("_latest").over(users.rowsBetween(Window.unboundedPreceding, -1)).alias("_open"))
    sessions = starts.join(open_since, ["user_id", "_in"]).select(
        "user_id", "epoch_s", F.coalesce(F.max("_start").over(within.rowsBetween(Window.unboundedPreceding, 0)), "_open").alias("_session"))
    view = is_behavior("pv")
    return events.join(sessions, ["user_id", "epoch_s"]).groupBy("user_id", "_session").agg(
        F.max("epoch_s").alias("_end"), F.count(F.lit(1)).alias("events"), F.count_if(view).alias("views"),
        F.count_distinct(F.when(view, F.col("item_id"))).alias("items"), F.count_if(is_behavior("buy")).alias("buys")).select(
        "user_id", epoch_to_time("_session").alias("session_start"), epoch_to_time("_end").alias("session_end"),
        "events", "views", "items", "buys")


def shopper_recommendations(spark: SparkSession, folder: str, n: int = 10, parts: int = 16) -> DataFrame:
    """Up to ``n`` items for every shopper that they don't know yet, scored by how often others view them next after the shopper's items."""
    events = behavior_log(spark, folder).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    # A hot item's viewers are spread over several tasks, each with a copy of the few items listed for it.
    listed = next_viewed_items(spark, folder).drop("row_num").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    viewed = views(events).select("user_id", "item_id").distinct().withColumn("_part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    scores = viewed.join(listed, ["item_id", "_part"]).groupBy("user_id", F.col("next_item_id").alias("item_id")).agg(F.sum("cnt").alias("score"))
    unknown = scores.join(events.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    return top_n(unknown, ["user_id"], ordering("score"), n).select("user_id", "row_num", "item_id", "score")


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of first visit, how many shoppers come back on each later day, and their share."""
    days = behavior_log(spark, folder).where("user_id IS NOT NULL").select(
        "user_id", floor_div(F.col("epoch_s"), 86400).alias("day")).distinct()
    # A user has no more rows here than days, however many events.
    visits = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    counts = visits.groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    newcomers = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counts.select(F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"), "days_after", "visitors",
                         (F.col("visitors") / newcomers).alias("share"))
