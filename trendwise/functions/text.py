"""The fixed multi-line leaderboard text published for each window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwise.functions.time import utc_text

# Leaderboard layout, in the order it is printed: the rule line, the label
# before the window end ("window end time", with a full-width colon U+FF1A),
# and the per-item line "NO<rank from 0>,商品id:<item>,商品count：<count>"
# ("item id" with an ASCII colon, "item count" with a full-width colon).
REPORT_RULE = "========"
REPORT_WINDOW_END_LABEL = "窗口结束时间："
REPORT_ITEM_LINE = "NO%d,商品id:%d,商品count：%d\n"
REPORT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.S"


def leaderboard_text(window_end: Column | str, top: Column | str) -> Column:
    """Render one window's report from its end and its ordered top list.

    ``top`` is an array of ``struct(item_id, cnt)`` in rank order; items are
    numbered from 0. Every line, the last included, ends in a newline.
    """
    top = F.col(top) if isinstance(top, str) else top
    item_lines = F.array_join(
        F.transform(top, lambda entry, rank: F.format_string(
            REPORT_ITEM_LINE, rank, entry["item_id"], entry["cnt"])), "")
    return F.concat(
        F.lit(REPORT_RULE + "\n" + REPORT_WINDOW_END_LABEL),
        utc_text(window_end, REPORT_TIME_PATTERN),
        F.lit("\n"),
        item_lines,
    )
