"""Rankings of windows that are still filling, with retractions.

A micro-batch may take any number of waiting files, and still publishes what each of
them changes. Counts only grow, so a window's top N after a file is among its top N
before it and the N largest of the counts that the file changed. Those few rows per file
and window are all that is replayed in order. The published ranking, N rows per window,
is stored with every batch and read by the next.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby, zip_longest
from typing import ClassVar

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.functions.console import print_rows
from trendwise.functions.time import epoch_to_time, floor_div
from trendwise.operators.changelog import RANKED_COLUMNS
from trendwise.operators.ranking import ordering, top_n
from trendwise.operators.windows import spans_to_windows
from trendwise.settings import parse_duration
from trendwise.sources.tables import stored
from trendwise.streaming.hot_items import CHANGELOG_SCHEMA, RANKING_SCHEMA
from trendwise.streaming.steps import FileStepRankingStream

# Without ``is_add``, a row of the ranking after the last file.
REPLAYED_SCHEMA = "seq bigint, is_add boolean, end_s bigint, row_num int, item_id bigint, cnt bigint"


def replay_window(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Takes a window's largest changed counts (``end_s, seq, item_id, cnt``) file by file; those of ``seq`` 0 are its old ranking."""

    def replay(window: pd.DataFrame) -> pd.DataFrame:
        end_s, ranked, out = int(window["end_s"].iloc[0]), [], []
        rows = sorted(zip(window["seq"].tolist(), window["item_id"].tolist(), window["cnt"].tolist()))
        for seq, changed in groupby(rows, key=lambda row: row[0]):
            counts = dict(ranked) | {item: cnt for _, item, cnt in changed}
            new = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:n]
            for place, (old, now) in enumerate(zip_longest(ranked, new), 1):
                if seq and old != now:
                    out += [(seq, is_add, end_s, place, *row) for is_add, row in ((False, old), (True, now)) if row]
            ranked = new
        out += [(None, None, end_s, place, *row) for place, row in enumerate(ranked, 1)]
        return pd.DataFrame(out, columns=["seq", "is_add", "end_s", "row_num", "item_id", "cnt"]).astype(
            {"seq": "Int64", "is_add": "boolean"})

    return replay


@dataclass
class ProvisionalRankingStream(FileStepRankingStream):
    """Publishes what each landed file changes in the top N of every window.

    ``table("changelog")`` holds the messages with ``seq``, the number of the
    file from 1. Applying them in order, retractions first, gives the ranking of
    all counted views; :meth:`ranking` is its latest state. The order of files and
    what is late are those of :class:`~trendwise.streaming.steps.FileStepRankingStream`.
    """

    outputs: tuple[str, ...] = ("changelog", "ranking")

    schemas: ClassVar[dict[str, str]] = {"changelog": f"seq bigint, {CHANGELOG_SCHEMA}", "ranking": RANKING_SCHEMA}

    def _grown(self, spans: DataFrame) -> DataFrame:
        """``seq, window_end, item_id, cnt``: an item's count in a window after each file that changed it."""
        by_file = spans_to_windows(spans.repartition("item_id"), ["item_id", "seq"], ["cnt"], self.spec)
        so_far = Window.partitionBy("item_id", "window_end").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return by_file.withColumn("cnt", F.sum("cnt").over(so_far)).where("seq > 0")

    def _write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        panes = self._panes(rows)
        steps = stored(self._steps(panes), "steps")
        seen, _ = self._reached(steps)
        spans = self._in_time(panes, steps).unionByName(self._open_before().withColumn("seq", F.lit(0).cast("long")))
        largest = top_n(self._grown(spans), ["seq", "window_end"], ordering(), self.n).drop("row_num")
        old = self.tables.read_last("ranking").withColumn("seq", F.lit(0).cast("long"))
        both = largest.unionByName(old.select(*largest.columns)).withColumn("end_s", F.unix_seconds("window_end")).drop("window_end")
        replayed = stored(both.groupBy("end_s").applyInPandas(replay_window(self.n), REPLAYED_SCHEMA), "step_changes").withColumn(
            "window_end", epoch_to_time("end_s"))
        changes = replayed.where("is_add IS NOT NULL").select("seq", "is_add", *RANKED_COLUMNS)
        still_open = spans
        if seen is not None:
            first_open = floor_div(F.lit(seen - parse_duration(self.delay)).cast("long"), self.spec.slide_s) + 1
            still_open = spans.withColumn("_from", F.greatest("_from", first_open)).where("_from < _to")
        counts = spans_to_windows(still_open.drop("seq").repartition("item_id"), ["item_id"], ["cnt"], self.spec)
        self.tables.write(batch_id, {"changelog": changes, "ranking": replayed.where("is_add IS NULL").select(*RANKED_COLUMNS),
                                     "open": counts, "progress": self._progress(steps)})
        if self.console:
            print_rows(changes, "result")

    def ranking(self) -> DataFrame:
        return self.tables.read_last("ranking")

    def close_input(self) -> None:
        """Nothing is left to publish: the messages of the last file complete the ranking."""
