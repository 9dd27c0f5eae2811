"""Page views, sliding-window assignment and counting.

Counting uses panes ("No Pane, No Gain", Li et al., SIGMOD Record 2005): rows
are first counted per key and slide-long pane, with map-side partial
aggregation, and running sums over a key's panes give the ``size / slide``
windows that contain them. A raw row is hashed once instead of once per
window, and a hot key collapses to one row per pane, which keeps the shuffle,
the sorting and the memory proportional to the number of distinct (key, pane)
pairs rather than 12x the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time, floor_div, is_event_time
from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_WINDOWS, WindowSpec
from trendwise.sources.tables import stored

STRETCH = 48                # slides; four hours with the default windows
PANES_PER_TASK = 250_000    # a pane gives up to ``size / slide`` rows to sort


def is_behavior(behavior: str = DEFAULT_BEHAVIOR) -> Column:
    """Exact, case-sensitive, untrimmed match of the behaviour column."""
    return F.col("behavior") == F.lit(behavior)


def views(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Rows of ``events`` with ``behavior`` exactly as given and a known item."""
    return events.where(is_behavior(behavior) & F.col("item_id").isNotNull())


def page_views(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR) -> DataFrame:
    """Views with their event time: ``item_id, user_id, category_id, event_time``."""
    return views(events, behavior).select(
        "item_id", "user_id", "category_id", epoch_to_time("epoch_s").alias("event_time"))


def pane_index(epoch_s: Column | str = "epoch_s", spec: WindowSpec = DEFAULT_WINDOWS) -> Column:
    """Index of the pane holding an epoch second (pane i covers [i*slide, (i+1)*slide))."""
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return floor_div(epoch_s, spec.slide_s)


def window_assign(view_rows: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                  keep: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """One row per view and window holding it: ``keep``, event_time, window_start, window_end.

    Views whose time no timestamp can hold are in no window.
    """
    end = F.explode(F.sequence(pane_index(spec=spec) + 1, pane_index(spec=spec) + spec.panes))
    return (view_rows.where(is_event_time("epoch_s")).select(*keep, "epoch_s", end.alias("_end"))
            .select(*keep,
                    epoch_to_time("epoch_s").alias("event_time"),
                    epoch_to_time(F.col("_end") * spec.slide_s - spec.size_s).alias("window_start"),
                    epoch_to_time(F.col("_end") * spec.slide_s).alias("window_end")))


def pane_counts(rows: DataFrame, keys: list[str], measures: dict[str, Column | None],
                spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Per key and pane, one count per measure; ``_pane`` is the pane index.

    A measure of ``None`` counts every row; otherwise it counts rows where the
    given condition is true. Rows whose time no timestamp can hold are left out.
    """
    aggregates = [
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
        for name, cond in measures.items()]
    return rows.where(is_event_time("epoch_s")).groupBy(*keys, pane_index(spec=spec).alias("_pane")).agg(*aggregates)


def spans_to_windows(spans: DataFrame, keys: list[str], measures: list[str],
                     spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Sum counts over the windows that each of them belongs to.

    A row of ``spans`` counts in the windows whose end, in slides since the epoch, is at
    least ``_from`` and below ``_to``. It is turned into two changes, one that adds its
    measures and one that takes them away, and a running sum over a key's changes in
    time order gives every window. So the rows that are sorted do not multiply with the
    number of windows, and no table of sums is held in memory. ``spans`` should come
    partitioned by the keys alone, or twice the rows are shuffled. Returns ``keys,
    window_end, measures``; windows whose measures are all zero are left out.
    """
    changes = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("_from").alias("_end"), *measures),
        F.struct(F.col("_to").alias("_end"), *[(-F.col(m)).alias(m) for m in measures]))).alias("_change")).select(*keys, "_change.*")
    in_time = Window.partitionBy(*keys).orderBy("_end")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = changes.select(*keys, "_end", F.lead("_end").over(in_time).alias("_next"), *[F.sum(m).over(so_far).alias(m) for m in measures])
    nonzero = F.greatest(*[F.col(m) for m in measures]) > 0 if len(measures) > 1 else F.col(measures[0]) > 0
    lasting = summed.where((F.col("_next") > F.col("_end")) & nonzero)
    return lasting.select(*keys, F.explode(F.sequence("_end", F.col("_next") - 1)).alias("_end"), *measures).select(
        *keys, epoch_to_time(F.col("_end") * spec.slide_s).alias("window_end"), *measures)


def panes_to_windows(panes: DataFrame, keys: list[str], measures: list[str],
                     spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Sum pane counts into every sliding window that covers the pane.

    A key holds at most one row per pane, so even the hottest item adds only
    (time span / slide) rows to its task. Returns ``keys, window_end, measures``;
    rows whose measures are all zero are dropped.
    """
    if keys:
        panes = panes.repartition(*keys)
    spans = panes.select(*keys, *measures, (F.col("_pane") + 1).alias("_from"), (F.col("_pane") + 1 + spec.panes).alias("_to"))
    return spans_to_windows(spans, keys, measures, spec)


def sliding_counts(rows: DataFrame, keys: list[str],
                   measures: dict[str, Column | None] | None = None,
                   spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Counts per key and sliding window, built from pane counts.

    ``rows`` needs ``epoch_s`` and the ``keys``; the default measure ``cnt``
    counts every row. Windows without rows give no output.
    """
    measures = measures or {"cnt": None}
    panes = pane_counts(rows, keys, measures, spec)
    return panes_to_windows(panes, keys, list(measures), spec)


def sliding_counts_by_stretch(rows: DataFrame, group: str, key: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``group, _stretch, key, window_end, cnt``: sliding counts, placed for comparing a group's keys.

    All windows of a group that end in the same :data:`STRETCH` are in one task, so ranking them
    moves no row again, and a group with very many rows still takes many tasks. The number
    of tasks follows from the panes, which keeps the rows that one task sorts bounded.
    """
    panes = stored(pane_counts(rows, [group, key], {"cnt": None}, spec), "group_panes")
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), panes.count() // PANES_PER_TASK)
    first, last = F.col("_pane") + 1, F.col("_pane") + spec.panes
    begin = F.col("_stretch") * STRETCH
    spans = panes.select(group, key, "cnt", "_pane", F.explode(F.sequence(floor_div(first, STRETCH), floor_div(last, STRETCH))).alias("_stretch")).select(
        group, "_stretch", key, "cnt", F.greatest(first, begin).alias("_from"), F.least(last + 1, begin + STRETCH).alias("_to"))
    return spans_to_windows(spans.repartition(parts, group, "_stretch"), [group, "_stretch", key], ["cnt"], spec)


def counts_less(rows: DataFrame, removed: DataFrame, key: str, measure: str, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``key, window_end, cnt, measure``: sliding counts of ``rows`` less those in ``removed``.

    ``removed`` has ``key, window_end, measure``. Both are summed together, which spares a
    join of the windows of every key.
    """
    none = F.lit(0).cast("long")
    panes = pane_counts(rows, [key], {"cnt": None}, spec).select(
        key, "cnt", none.alias(measure), (F.col("_pane") + 1).alias("_from"), F.lit(spec.panes).alias("_windows"))
    end = floor_div(F.unix_seconds("window_end"), spec.slide_s)
    taken = removed.select(key, (-F.col(measure)).alias("cnt"), measure, end.alias("_from"), F.lit(1).alias("_windows"))
    both = panes.unionByName(taken).repartition(key).withColumn("_to", F.col("_from") + F.col("_windows"))
    return spans_to_windows(both, [key], ["cnt", measure], spec)


def compared_counts(rows: DataFrame, keys: list[str], lag_s: int, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``keys, window_end, cnt, previous_cnt``: counts beside those of the window ``lag_s`` seconds earlier.

    Each pane is added to the windows that hold it and to the later windows
    compared with those, in one grouping. ``lag_s`` must be a multiple of the slide.
    """
    lag = lag_s // spec.slide_s
    panes = pane_counts(rows, keys, {"cnt": None}, spec).repartition(*keys)
    # A pane counts as present in the windows that hold it and as past in those ``lag`` slides later.
    spans = panes.select(*keys, F.explode(F.array(*[
        F.struct((F.col("_pane") + 1 + later).alias("_from"), (F.col("_pane") + 1 + later + spec.panes).alias("_to"),
                 (F.col("cnt") if not later else F.lit(0).cast("long")).alias("cnt"),
                 (F.col("cnt") if later else F.lit(0).cast("long")).alias("previous_cnt")) for later in (0, lag)])).alias("_span"))
    return spans_to_windows(spans.select(*keys, "_span.*"), keys, ["cnt", "previous_cnt"], spec)


def window_counts(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR,
                  spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``item_id, window_end, cnt``: views of each item in each sliding window."""
    return sliding_counts(views(events, behavior), ["item_id"], spec=spec)


def pane_view_counts(events: DataFrame, behavior: str = DEFAULT_BEHAVIOR,
                     spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """``item_id, pane_end, cnt``: views of each item in each pane."""
    panes = pane_counts(views(events, behavior), ["item_id"], {"cnt": None}, spec)
    return panes.select("item_id", epoch_to_time((F.col("_pane") + 1) * spec.slide_s).alias("pane_end"), "cnt")


def window_totals(counts: DataFrame) -> DataFrame:
    """``window_end, views, items`` from per-item window counts."""
    return counts.groupBy("window_end").agg(
        F.sum("cnt").alias("views"), F.count(F.lit(1)).alias("items"))


BEHAVIOR_KINDS = ("pv", "cart", "fav", "buy")


def item_behavior_window_counts(events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS,
                                behaviors: tuple[str, ...] = BEHAVIOR_KINDS) -> DataFrame:
    """Per item and window, one count column per behaviour, in a single pass."""
    rows = events.where(F.col("behavior").isin(*behaviors) & F.col("item_id").isNotNull())
    return sliding_counts(rows, ["item_id"], {b: is_behavior(b) for b in behaviors}, spec)
