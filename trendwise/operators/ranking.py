"""Top-N and full rankings within groups (normally one group per window).

``top_n`` is a ``row_number`` filtered by rank, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only
its N best rows per group, so a group with millions of items sends N rows per
task over the network. Each task sorts all its rows for that, so ``top_counts``
first leaves out those that cannot be among the N.

``rank_within`` numbers every row. A plain window function would put a whole
group in one task, which fails when one window holds a third of the data, so
it range-partitions on (group, order) instead: a large group spans several
tasks, each numbers its rows locally, and per-task offsets (one small row per
task and group) are added back. The numbered rows are stored before the offsets
are taken from them: two range shuffles of the same rows may draw their
boundaries differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.sources.tables import stored


def ordering(value: str = "cnt", key: str = "item_id") -> list[Column]:
    """Descending value, then ascending key: a total order within a group."""
    return [F.col(value).desc(), F.col(key).asc()]


def top_n(rows: DataFrame, group: list[str], order: list[Column], n: int,
          rank: str = "row_num") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by it)."""
    spec = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(spec)).where(F.col(rank) <= n)


def top_counts(counts: DataFrame, group: list[str], n: int, key: str = "item_id", value: str = "cnt",
               rank: str = "row_num") -> DataFrame:
    """The rows of ``top_n`` by :func:`ordering`, for groups of very many rows.

    A first pass counts each group's rows per value, which gives the value of its
    n-th row. The second sorts only the rows that reach it. The groups must be few
    enough to be broadcast with one number each, as windows are.
    """
    histogram = counts.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    floors = histogram.withColumn("_ahead", F.coalesce(F.sum("_rows").over(ahead), F.lit(0))).where(F.col("_ahead") < n).groupBy(
        *group).agg(F.min(value).alias("_floor"))
    reaching = counts.join(F.broadcast(floors), group, "left").where(F.coalesce(F.col(value) >= F.col("_floor"), F.lit(True)))
    return top_n(reaching.select(*counts.columns), group, ordering(value, key), n, rank)


def rank_within(rows: DataFrame, group: str, order: list[Column], rank: str = "row_num",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within ``group`` by ``order``, skew-safe.

    The rows are shuffled once; the offsets, a row for every task and group in it, are broadcast.
    """
    spark = rows.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(group).asc()] + order
    positioned = stored(
        rows.repartitionByRange(parts, *sort_keys).sortWithinPartitions(*sort_keys)
        .withColumn("_task", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()),
        "ranked_rows")
    spans = positioned.groupBy("_task", group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_task", group, "_first",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (positioned.join(F.broadcast(offsets), ["_task", group])
            .withColumn(rank, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_task", "_pos", "_first", "_before"))


def top_list(ranked: DataFrame, group: str = "window_end", fields: tuple[str, ...] = ("item_id", "cnt"),
             rank: str = "row_num", name: str = "top") -> DataFrame:
    """One row per group with its ranked rows as an ordered array of structs.

    ``ranked`` must already be limited to N rows per group, so each array is
    bounded by N.
    """
    collected = ranked.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("_rank"), *fields))).alias("_top"))
    return collected.select(group, F.transform("_top", lambda e: F.struct(
        *[e[f].alias(f) for f in fields])).alias(name))


def cutoff_ties(counts: DataFrame, n: int = 5, group: str = "window_end",
                key: str = "item_id", value: str = "cnt") -> DataFrame:
    """Groups whose n-th and (n+1)-th ranked rows tie on ``value``.

    Returns ``group, cnt, tied_items`` (rows of the group with that value) and
    ``ranked_in`` (how many of them rank within n). Built from a histogram of
    values per group (one row per distinct value, far fewer than rows): the
    rows ahead of a value bucket are a running sum, and ranks n and n+1 tie
    exactly when one bucket spans both.
    """
    histogram = counts.groupBy(group, value).agg(F.count(F.lit(1)).alias("tied_items"))
    ahead = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = histogram.withColumn("_ahead", F.coalesce(F.sum("tied_items").over(ahead), F.lit(0)))
    spans = (F.col("_ahead") < n) & (F.col("_ahead") + F.col("tied_items") > n)
    return buckets.where(spans).select(
        group, value, "tied_items", (F.lit(n) - F.col("_ahead")).cast("long").alias("ranked_in"))


def rank_history(ranked: DataFrame, key: str = "item_id") -> DataFrame:
    """Per key: windows ranked in, best rank, first and last window, largest count."""
    return ranked.groupBy(key).agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("row_num").alias("best_rank"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.max("cnt").alias("max_cnt"))


def entries_exits(ranked: DataFrame, slide_s: int, key: str = "item_id") -> DataFrame:
    """Keys entering or leaving the ranking between consecutive windows.

    Each window is compared with the one ``slide_s`` earlier (a missing window
    has no keys): ``enter`` rows carry the rank and count of the later window,
    ``exit`` rows those of the earlier one.
    """
    current = ranked.select("window_end", key, F.col("row_num").alias("_r"), F.col("cnt").alias("_c"))
    previous = ranked.select(
        (F.col("window_end") + F.expr(f"INTERVAL {slide_s} SECONDS")).alias("window_end"),
        key, F.col("row_num").alias("_pr"), F.col("cnt").alias("_pc"))
    both = current.join(previous, ["window_end", key], "full_outer")
    return (both.where(F.col("_r").isNull() | F.col("_pr").isNull())
            .select("window_end", key,
                    F.when(F.col("_r").isNotNull(), F.lit("enter")).otherwise(F.lit("exit")).alias("change"),
                    F.coalesce("_r", "_pr").alias("row_num"),
                    F.coalesce("_c", "_pc").alias("cnt")))


def rising(compared: DataFrame, n: int, key: str = "item_id") -> DataFrame:
    """Keys whose count grew most against an earlier window.

    ``compared`` has ``window_end, key, cnt, previous_cnt``. Returns ``window_end,
    row_num, key, cnt, previous_cnt, growth`` for the top ``n`` positive growths
    (ties: smaller key first).
    """
    grown = compared.withColumn("growth", F.col("cnt") - F.col("previous_cnt")).where((F.col("cnt") > 0) & (F.col("growth") > 0))
    ranked = top_counts(grown, ["window_end"], n, key, "growth")
    return ranked.select("window_end", "row_num", key, "cnt", "previous_cnt", "growth")
