"""What the file stream does with each view, computed in batch.

The streaming hot-items job takes one landed file per micro-batch, in order
of landing time then name. File ``k`` counts its views only in windows ending
after ``M(k)``, the greatest event time of accepted lines in files
``1..k-2`` (the watermark Spark applies to late rows). These functions
rebuild that order and threshold from a table of lines, so a data team can
see which views a stream drops, how far event time has moved per file, which
file closes a window, and how the stream's ranking differs from batch.

All steps are distributed: the file order is a range-partitioned ranking,
running maxima are two-level prefix scans (per block, then across block
summaries), and window closing positions come from ranking windows among
the running maxima rather than from a join of every window with every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time, floor_div, is_event_time
from trendwise.operators.ranking import rank_within, top_counts
from trendwise.operators.windows import spans_to_windows
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_TOP_N, DEFAULT_WINDOWS, WindowSpec
from trendwise.sources.lines import parse_lines
from trendwise.sources.tables import stored


def running_max(rows: DataFrame, order: str, value: str, out: str, block: int = 4096) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with ``order`` <= this row's.

    ``order`` is a dense 1-based sequence. Rows are scanned in blocks of
    ``block``; each block adds the maximum of all earlier blocks.
    """
    blocked = rows.withColumn("_block", floor_div(F.col(order), block))
    summary = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_block", F.max("_block_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = blocked.withColumn("_in_block", F.max(value).over(within))
    return (scanned.join(carried, ["_block"])
            .withColumn(out, F.greatest("_in_block", "_carry"))
            .drop("_block", "_in_block", "_carry"))


def file_progress(lines: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Per landed file, in stream order.

    Columns: ``seq`` (1-based order by landing time, then name),
    ``file_name``, ``file_max_s`` (greatest accepted event time of the
    file), ``seen_max_s`` (greatest over files 1..seq), ``threshold_s``
    (``M(seq)``, greatest over files 1..seq-2) and ``views``. The lines are
    read once: all that follows works on one stored row per file.
    """
    parsed = parse_lines(lines)
    ok = F.col("_event.reason").isNull() & is_event_time("_event.epoch_s")
    per_file = parsed.groupBy("file_name").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.max(F.when(ok, F.col("_event.epoch_s"))).alias("file_max_s"),
        F.count_if(ok & (F.col("_event.behavior") == F.lit(behavior))).alias("views"))
    ordered = rank_within(per_file.withColumn("_all", F.lit(0)), "_all",
                          [F.col("file_mtime").asc(), F.col("file_name").asc()], rank="seq").drop("_all")
    ordered = ordered.withColumn("seq", F.col("seq").cast("long"))
    scanned = running_max(ordered, "seq", "file_max_s", "seen_max_s")
    shifted = scanned.select((F.col("seq") + 2).alias("seq"), F.col("seen_max_s").alias("threshold_s"))
    progress = scanned.join(shifted, ["seq"], "left").select(
        "seq", "file_name", "file_mtime", "file_max_s", "seen_max_s", "threshold_s", "views")
    return stored(progress, "file_progress")


def views_with_threshold(lines: DataFrame, progress: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Accepted views of the lines with their file's ``seq`` and ``threshold_s``."""
    parsed = parse_lines(lines)
    views = parsed.where(F.col("_event.reason").isNull() & (F.col("_event.behavior") == F.lit(behavior))
                         & is_event_time("_event.epoch_s")).select(
        "file_name", "line_no", F.col("_event.item_id").alias("item_id"), F.col("_event.epoch_s").alias("epoch_s"))
    return views.join(progress.select("file_name", "seq", "threshold_s"), ["file_name"])


def dropped_windows(epoch_s: Column, threshold_s: Column, spec: WindowSpec) -> Column:
    """How many of a view's windows end at or before the threshold (0..panes)."""
    first_end = floor_div(epoch_s, spec.slide_s)
    closed = floor_div(threshold_s, spec.slide_s) - first_end
    return F.coalesce(F.least(F.greatest(closed, F.lit(0)), F.lit(spec.panes)), F.lit(0))


def late_views(lines: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, behavior: str = DEFAULT_BEHAVIOR,
               progress: DataFrame | None = None) -> DataFrame:
    """One row per (view, window) pair the stream drops as late."""
    progress = progress if progress is not None else file_progress(lines, behavior)
    views = views_with_threshold(lines, progress, behavior).withColumn(
        "_dropped", dropped_windows(F.col("epoch_s"), F.col("threshold_s"), spec))
    late = views.where(F.col("_dropped") > 0)
    ends = F.explode(F.sequence(floor_div(F.col("epoch_s"), spec.slide_s) + 1,
                                floor_div(F.col("epoch_s"), spec.slide_s) + F.col("_dropped")))
    return late.select("file_name", "line_no", "item_id", "epoch_s", "threshold_s", ends.alias("_end")).select(
        "file_name", "line_no", epoch_to_time(F.col("_end") * spec.slide_s).alias("window_end"), "item_id",
        epoch_to_time("epoch_s").alias("event_time"), epoch_to_time("threshold_s").alias("threshold"))


def batch_and_stream_counts(lines: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                            behavior: str = DEFAULT_BEHAVIOR, progress: DataFrame | None = None) -> DataFrame:
    """``item_id, window_end, cnt, stream_cnt``: all views, and those the stream keeps.

    Views are counted per (file, item, pane) first, so a hot item or file
    collapses before the windows are expanded; pane rows are then grouped by
    item so each item's windows are summed without another shuffle.
    """
    progress = progress if progress is not None else file_progress(lines, behavior)
    views = views_with_threshold(lines, progress, behavior)
    panes = views.groupBy("seq", "threshold_s", "item_id",
                          floor_div(F.col("epoch_s"), spec.slide_s).alias("_pane")).agg(
        F.count(F.lit(1)).alias("cnt"))
    first, closed = F.col("_pane") + 1, floor_div(F.col("threshold_s"), spec.slide_s) + 1
    after = F.col("_pane") + 1 + spec.panes

    def span(start: Column, end: Column, kept: Column) -> Column:
        return F.struct(start.alias("_from"), end.alias("_to"), F.col("cnt").alias("cnt"), kept.alias("stream_cnt"))

    # A late pane is in no count of the stream up to the first window that was still open.
    opened = F.when(closed.isNotNull(), F.least(closed, after))
    spans = panes.repartition("item_id").select("item_id", F.explode(
        F.when(opened > first, F.array(span(first, opened, F.lit(0).cast("long")), span(opened, after, F.col("cnt"))))
        .otherwise(F.array(span(first, after, F.col("cnt"))))).alias("_span"))
    return spans_to_windows(spans.select("item_id", "_span.*"), ["item_id"], ["cnt", "stream_cnt"], spec)


def stream_counts(lines: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, behavior: str = DEFAULT_BEHAVIOR,
                  progress: DataFrame | None = None) -> DataFrame:
    """``item_id, window_end, cnt`` as the stream counts them, late pairs dropped."""
    both = batch_and_stream_counts(lines, spec, behavior, progress)
    return both.where(F.col("stream_cnt") > 0).select("item_id", "window_end", F.col("stream_cnt").alias("cnt"))


def lateness_by_file(lines: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                     behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Per file: position, event-time progress, threshold, views and late views."""
    progress = file_progress(lines, behavior)
    views = views_with_threshold(lines, progress, behavior).withColumn(
        "_dropped", dropped_windows(F.col("epoch_s"), F.col("threshold_s"), spec))
    per_file = views.groupBy("seq").agg(F.count_if(F.col("_dropped") > 0).alias("late_views"),
                                        F.sum("_dropped").cast("long").alias("dropped_pairs"))
    return progress.join(per_file, ["seq"], "left").select(
        "seq", "file_name", epoch_to_time("seen_max_s").alias("max_event_time"),
        epoch_to_time("threshold_s").alias("threshold"), "views",
        F.coalesce("late_views", F.lit(0)).alias("late_views"),
        F.coalesce("dropped_pairs", F.lit(0)).cast("long").alias("dropped_pairs"))


def window_emission(lines: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                    behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Per window of the stream's counts: the file after which it is final.

    A window closes after the first file whose running greatest event time
    reaches its end. Running maxima grow with the file order, so that file's
    position is one plus the number of files whose running maximum is below
    the end (files before the first accepted line never close anything).
    """
    progress = file_progress(lines, behavior)
    counts = stream_counts(lines, spec, behavior, progress)
    ends = counts.select(F.unix_seconds("window_end").alias("_t")).distinct()
    unseen = progress.where(F.col("seen_max_s").isNull()).count()
    files = progress.where(F.col("seen_max_s").isNotNull()).select(
        F.col("seen_max_s").alias("_t"), F.lit(1).alias("_kind"))
    both = ends.select("_t", F.lit(0).alias("_kind")).unionByName(files).withColumn("_all", F.lit(0))
    order = [F.col("_t").asc(), F.col("_kind").asc()]
    in_union = rank_within(both, "_all", order, "_r_all").where(F.col("_kind") == 0)
    among_ends = rank_within(ends.withColumn("_all", F.lit(0)), "_all", [F.col("_t").asc()], "_r_ends")
    positions = in_union.join(among_ends.select("_t", "_r_ends"), ["_t"]).select(
        "_t", (F.col("_r_all") - F.col("_r_ends") + unseen + 1).cast("long").alias("closed_seq"))
    total = progress.count()
    positions = positions.withColumn(
        "closed_seq", F.when(F.col("closed_seq") <= total, F.col("closed_seq")))
    named = positions.join(progress.select(F.col("seq").alias("closed_seq"), F.col("file_name").alias("closed_by")),
                           ["closed_seq"], "left")
    return named.select(epoch_to_time("_t").alias("window_end"), "closed_by", "closed_seq")


def stream_ranking(lines: DataFrame, n: int = DEFAULT_TOP_N, spec: WindowSpec = DEFAULT_WINDOWS,
                   behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Top ``n`` per window of the stream's counts."""
    counts = stream_counts(lines, spec, behavior)
    return top_counts(counts, ["window_end"], n).select("item_id", "window_end", "cnt", "row_num")


def batch_and_stream_rankings(lines: DataFrame, n: int = DEFAULT_TOP_N, spec: WindowSpec = DEFAULT_WINDOWS,
                              behavior: str = DEFAULT_BEHAVIOR) -> tuple[DataFrame, DataFrame]:
    """Top ``n`` per window of all accepted views (batch) and of the stream's counts, from one pass."""
    both = batch_and_stream_counts(lines, spec, behavior)
    columns = ["item_id", "window_end", "cnt", "row_num"]
    batch = top_counts(both.select("item_id", "window_end", "cnt"), ["window_end"], n).select(*columns)
    stream = top_counts(both.where(F.col("stream_cnt") > 0).select("item_id", "window_end", F.col("stream_cnt").alias("cnt")),
                        ["window_end"], n).select(*columns)
    return batch, stream
