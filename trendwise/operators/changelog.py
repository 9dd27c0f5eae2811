"""Add / retract messages between two versions of a ranking.

Spark has no retract output mode. A ranking is a table keyed by
(window_end, row_num); the changelog between an old and a new version is
computed as a full outer join on that key (one shuffle, each key at most
once per side, so no skew): a slot whose row changed retracts the old row and
adds the new one, and identical rows produce nothing. Applying the
retractions, then the additions, to the old ranking yields the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKED_COLUMNS = ["item_id", "window_end", "cnt", "row_num"]
CHANGE_COLUMNS = ["is_add", "item_id", "window_end", "cnt", "row_num"]


def ranking_changelog(old: DataFrame, new: DataFrame,
                      key: tuple[str, ...] = ("window_end", "row_num"),
                      values: tuple[str, ...] = ("item_id", "cnt")) -> DataFrame:
    """``is_add`` plus the ranked row, for every row that differs between versions."""
    o = old.select(*key, *[F.col(v).alias(f"_old_{v}") for v in values], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_in_new"))
    joined = o.join(n, list(key), "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_old_{v}").eqNullSafe(F.col(f"_new_{v}"))
    changed = joined.where(~(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull() & same))
    retract = F.struct(F.lit(False).alias("is_add"), *[F.col(f"_old_{v}").alias(v) for v in values])
    add = F.struct(F.lit(True).alias("is_add"), *[F.col(f"_new_{v}").alias(v) for v in values])
    messages = F.filter(
        F.array(F.when(F.col("_in_old").isNotNull(), retract), F.when(F.col("_in_new").isNotNull(), add)),
        lambda m: m.isNotNull())
    exploded = changed.select(*key, F.explode(messages).alias("_m"))
    return exploded.select(F.col("_m.is_add").alias("is_add"),
                           *[F.col(f"_m.{v}").alias(v) for v in values], *key).select(*CHANGE_COLUMNS)


def apply_changelog(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Old ranking with retractions removed and additions appended."""
    retractions = changes.where(~F.col("is_add")).select(*RANKED_COLUMNS)
    additions = changes.where(F.col("is_add")).select(*RANKED_COLUMNS)
    return old.select(*RANKED_COLUMNS).exceptAll(retractions).unionByName(additions)
