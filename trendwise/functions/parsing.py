"""Parsing of raw event lines ``user,item,category,behavior,epoch_s``.

The rules follow a plain ``String.split(",")``: no quoting and no trimming,
trailing empty fields dropped, fields past the fifth ignored. Whole numbers
are an optional sign and ASCII digits that fit the column's type; anything
else (padding, decimals, dates, a trailing newline) rejects the line. The
first field that fails is reported as the line's ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendwise.functions.time import epoch_to_time, is_event_time

# Field names of an event line, in the order they are written and checked.
EVENT_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")

# A whole number: optional sign, ASCII digits, nothing else. ``\z`` anchors
# at the very end, so a trailing newline does not match.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _whole(field: Column, spark_type: str) -> tuple[Column, Column]:
    """(valid flag never null, parsed value or null) for a numeric field."""
    parsed = F.when(field.rlike(WHOLE_NUMBER), field.try_cast(spark_type))
    return F.coalesce(parsed.isNotNull(), F.lit(False)), parsed


def parse_event_text(text: Column) -> Column:
    """Parse event text into a struct of the five typed fields and ``reason``.

    ``reason`` is null for an accepted line, else the first failing field
    name. A null text is parsed as an empty line.
    """
    text = F.coalesce(text, F.lit(""))
    fields = F.split(F.rtrim(text, F.lit(",")), ",", -1)
    count = F.size(fields)
    ok_user, user_id = _whole(F.get(fields, 0), "bigint")
    ok_item, item_id = _whole(F.get(fields, 1), "bigint")
    ok_category, category_id = _whole(F.get(fields, 2), "int")
    ok_epoch, epoch_s = _whole(F.get(fields, 4), "bigint")
    reason = (F.when(~ok_user, F.lit("user_id"))
              .when(~ok_item, F.lit("item_id"))
              .when(~ok_category, F.lit("category_id"))
              .when(count < 4, F.lit("behavior"))
              .when(~ok_epoch, F.lit("epoch_s")))
    return F.struct(
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        F.get(fields, 3).alias("behavior"),
        epoch_s.alias("epoch_s"),
        reason.alias("reason"),
    )


def event_columns(parsed: str = "_event", behavior: Column | None = None) -> list[Column]:
    """Typed event columns, plus ``event_time``, from a parsed struct column.

    ``behavior`` replaces the plain behaviour column (used for the fail-fast guard).
    Times that no event can have leave ``event_time`` null, and so count in no window.
    """
    columns = [F.col(f"{parsed}.{name}").alias(name) for name in EVENT_FIELDS]
    if behavior is not None:
        columns[EVENT_FIELDS.index("behavior")] = behavior.alias("behavior")
    epoch_s = F.col(f"{parsed}.epoch_s")
    return columns + [F.when(is_event_time(epoch_s), epoch_to_time(epoch_s)).alias("event_time")]


def guard_accepted(reason: Column, value: Column, label: Column) -> Column:
    """``value``, but fail the job on a rejected line (fail-fast ingest mode)."""
    return F.when(reason.isNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("rejected event line ("), reason,
                               F.lit("): "), label)))
