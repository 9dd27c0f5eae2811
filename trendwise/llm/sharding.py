"""Cutting a corpus into shards of near-equal size without splitting copies.

Documents with equal texts form a group that stays in one shard. Groups are
ordered by a hash of their text, and each shard takes a contiguous range of
them. Binary search finds the smallest capacity that suffices for all shards:
a greedy pass fills one shard after the other and tells whether a capacity is
feasible.

The pass needs running totals only where it may cut. It starts with the bytes
of 65,536 ranges of hashes. Ranges that a cut may fall into are split further
until the smallest capacity is certain, so neither the driver nor a task ever
holds all groups.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwise.llm.common import written

_HASH_BITS = 63
_FIRST_BITS = 16        # the first ranges share so many bits of the hash
_MORE_BITS = 8          # each split tells so many more
_SPLIT_AT_ONCE = 256


@dataclass(frozen=True)
class HashRange:
    """The texts whose hashes begin with the same ``bits`` bits, ``prefix``, and their ``size``."""

    prefix: int
    bits: int
    size: int
    groups: int     # 1 for a single text, else 2

    @property
    def start(self) -> int:
        return self.prefix << _HASH_BITS - self.bits

    @property
    def splits(self) -> bool:
        return self.groups > 1 and self.bits < _HASH_BITS


class Cutter:
    """Contiguous shards over hash ranges whose groups are known only in part."""

    def __init__(self, ranges: list[HashRange], shards: int):
        self.ranges, self.shards = ranges, shards
        self.totals = [0, *accumulate(part.size for part in ranges)]

    def fill(self, capacity: int, hopeful: bool) -> list[int]:
        """The running total at the end of each shard, every shard taking all that fits.

        A range that may still be split is taken whole or not at all or, if
        ``hopeful``, up to the last byte that fits. No true filling ends before
        the first answer or after the second.
        """
        ends, at = [], 0
        for _ in range(self.shards):
            i = bisect_right(self.totals, at + capacity) - 1
            inside = hopeful and i < len(self.ranges) and self.ranges[i].splits
            at = at + capacity if inside else self.totals[i]
            ends.append(at)
        return ends

    def smallest_capacity(self, hopeful: bool) -> int:
        low, high = 0, self.totals[-1]
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, hopeful)[-1] == self.totals[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self) -> list[HashRange]:
        """Ranges to split before the smallest capacity is certain, the largest first; none if it is."""
        least, enough = self.smallest_capacity(True), self.smallest_capacity(False)
        if least == enough:
            return []
        spans = list(zip(self.fill(least, False), self.fill(enough, True)))
        found = {i for first, last in spans for i in range(bisect_right(self.totals, first) - 1, bisect_right(self.totals, last))
                 if i < len(self.ranges) and self.ranges[i].splits}
        return sorted((self.ranges[i] for i in found), key=lambda part: -part.size)

    def starts(self) -> list[int]:
        """The hashes with which the shards after the first begin; fewer if the last shards stay empty."""
        ends = self.fill(self.smallest_capacity(False), False)
        return [self.ranges[self.totals.index(end)].start for end in ends if end < self.totals[-1]]


def minimax_starts(sizes: DataFrame, shards: int) -> list[int]:
    """Where to cut documents, given by ``hash`` (63 bits) and ``size``, into ``shards`` contiguous ranges of hashes.

    The largest shard is as small as it can be without splitting equal hashes.
    """

    def measure(rows: DataFrame, bits: int) -> list[HashRange]:
        found = rows.groupBy(F.shiftright("hash", _HASH_BITS - bits).alias("prefix")).agg(
            F.sum("size").alias("size"), F.when(F.min("hash") == F.max("hash"), 1).otherwise(2).alias("groups")).collect()
        return [HashRange(row["prefix"], bits, row["size"], row["groups"]) for row in found]

    ranges = measure(sizes, _FIRST_BITS)
    while True:
        cutter = Cutter(sorted(ranges, key=lambda part: part.start), shards)
        unclear = cutter.unclear()[:_SPLIT_AT_ONCE]
        if not unclear:
            return cutter.starts()
        alike = defaultdict(list)
        for part in unclear:
            alike[part.bits].append(part.prefix)
        split = set(unclear)
        ranges = [part for part in ranges if part not in split]
        for bits, prefixes in alike.items():
            ranges += measure(sizes.where(F.shiftright("hash", _HASH_BITS - bits).isin(prefixes)), min(_HASH_BITS, bits + _MORE_BITS))


def text_size(text: str | Column) -> Column:
    """The bytes of a text in UTF-8 and of the separator after it."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def write_shards(docs: DataFrame, path: str, shards: int = 16, text: str = "text") -> DataFrame:
    """Writes ``docs`` below ``path``, a folder per shard, and returns them as written.

    Adds ``shard`` (int, from 0) and ``slot`` (long), the row's place in its
    shard, gapless from 0 and in the order of the input. Existing columns of
    these names are replaced. Documents with equal texts share a shard; null
    and empty texts are equal. Shards differ in bytes only as far as groups of
    copies force them to, and stay empty where there are fewer groups than
    shards. An empty table gives an empty result.
    """
    digest = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND((1 << _HASH_BITS) - 1)
    sizes = written(docs.select(digest.alias("hash"), text_size(text).alias("size")), "text_sizes")
    shard = F.lit(0)
    for start in minimax_starts(sizes, shards):
        shard = shard + (digest >= start).cast("int")
    rows = docs.drop("slot").withColumn("shard", shard).withColumn("_read", F.monotonically_increasing_id())
    # One group may fill a shard, so rows are dealt out by their place in the input, not by text.
    dealt = rows.repartitionByRange("shard", "_read").sortWithinPartitions("shard", "_read").drop("_read")
    placed = dealt.withColumn("_file", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    placed.write.partitionBy("shard").parquet(path)
    stored = docs.sparkSession.read.schema(placed.schema).parquet(path)
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("shard", "_file").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "shard", "_file", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # There are no more files than shuffle partitions and shards together.
    return stored.join(F.broadcast(files), ["shard", "_file"]).withColumn("slot", F.col("_row") + F.col("_shift")).select(
        *docs.drop("shard", "slot").columns, "shard", "slot")
