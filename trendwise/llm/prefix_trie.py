"""The prefix trie of conversations, for training on shared beginnings once.

Conversations that start with the same turns share a path in the trie. Spark
deals them out in ranges of their turn sequences, so most nodes lie in one
range. A task lays its range out as matrices of turn ids, padded with zeros:
a lexical sort brings equal beginnings together, changes between neighbouring
rows, accumulated from left to right, mark where nodes start, and ``reduceat``
sums up the nodes of every depth.

Only nodes on the path of a range's first or last conversation can reach into
another range. Their parts are put together afterwards. There are as many of them
as ranges times turns, however many conversations a node has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwise.llm.common import written

_WIDTH = 32     # turns compared at once


@dataclass
class PrefixTrie:
    """Nodes, named by their depth and the smallest conversation through them.

    ``nodes``: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_chars``, the characters that the
    node's subtree need not hold again. ``ends``: the conversations that end at
    a node in ascending order, as one or more rows ``conv_id``, ``depth``,
    ``run`` and ``ends``; later runs continue earlier ones.
    """

    nodes: DataFrame
    ends: DataFrame


def sort_sequences(ids: np.ndarray, first: np.ndarray, convs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences, shorter ones first, and how many items each shares with the one before it (-1 for none before).

    Sequence ``i`` is ``ids[first[i]:first[i + 1]]``, without zeros; equal ones are in order of ``convs``.
    """
    sizes = np.diff(first)
    order, shared = np.arange(len(sizes)), np.full(len(sizes), -1)
    places, group, depth = order.copy(), np.zeros(len(sizes), dtype=np.int64), 0
    while len(places):
        rows = order[places]
        width = int(np.clip(sizes[rows].max() - depth, 1, _WIDTH))
        columns = depth + np.arange(width)
        known = columns < sizes[rows][:, None]
        matrix = np.zeros((len(rows), width), dtype=np.uint64)
        matrix[known] = ids[(first[rows][:, None] + columns)[known]]
        by = np.lexsort((convs[rows], *matrix.T[::-1], group))
        order[places], matrix, group = rows[by], matrix[by], group[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        beside = group[1:] == group[:-1]
        equal = np.minimum(depth + (~changed).sum(axis=1), sizes[order[places]][1:])
        shared[places[1:][beside]] = equal[beside]
        # Runs of equal rows that go on are compared further.
        run = np.concatenate(([0], np.cumsum(changed[:, -1] | ~beside)))
        going_on = (matrix[:, -1] != 0) & (np.bincount(run)[run] > 1)
        places, group, depth = places[going_on], run[going_on], depth + width
    return order, shared


def _path_keys(ids: np.ndarray) -> list[bytes]:
    """A key for each beginning of a sequence, from none of its items to all."""
    digest = blake2b(digest_size=16)
    keys = [digest.digest()]
    for item in ids:
        digest.update(item.tobytes())
        keys.append(digest.digest())
    return keys


def range_nodes(shard: int, ids: np.ndarray, chars: np.ndarray, first: np.ndarray, convs: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nodes of one range of conversations, a table per depth.

    Nodes that may reach into another range have their ``path``. What ``joined``
    nodes need in addition: ``above`` and ``below``, the characters before
    and after the last turn of the range's first conversation, and ``tail``,
    whether the range's last conversation ends there.
    """
    order, shared = sort_sequences(ids, first, convs)
    sizes, convs, starts_at = np.diff(first)[order], convs[order], first[:-1][order]
    before = np.concatenate(([0], np.cumsum(chars)))
    chars_before = before[starts_at]
    chars_shared = before[starts_at + np.maximum(shared, 0)] - chars_before
    last_of_leaf = np.append(shared[1:], -1) < sizes
    edges = [_path_keys(ids[starts_at[i]:starts_at[i] + sizes[i]]) for i in (0, -1)]
    rows, node_of, parents = np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64), None
    for depth in range(int(sizes.max()) + 1):
        rows = rows[sizes[rows] >= depth]
        starts = np.flatnonzero(shared[rows] < depth)
        above = before[starts_at[rows] + max(depth - 1, 0)] - chars_before[rows]
        nodes = pd.DataFrame({
            "shard": shard, "depth": depth, "conv_id": np.minimum.reduceat(convs[rows], starts),
            "n_convs": np.diff(np.append(starts, len(rows))),
            "n_children": np.add.reduceat(((sizes[rows] > depth) & (shared[rows] <= depth)).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(last_of_leaf[rows].astype(np.int64), starts),
            "saved_chars": np.add.reduceat(np.where(shared[rows] >= depth, chars_shared[rows] - above, 0), starts)})
        parent = node_of[rows[starts]]
        nodes["parent_conv_id"] = pd.array(parents["conv_id"].to_numpy()[parent] if depth else [None], dtype="Int64")
        nodes["parent_path"] = parents["path"].to_numpy()[parent] if depth else None
        path = np.full(len(nodes), None, dtype=object)
        for edge, at in zip(edges, (0, -1)):
            if depth < len(edge):
                path[at] = edge[depth]
        nodes["path"] = path
        opens = depth < len(edges[0])
        nodes["above"] = int(above[0]) if opens else 0
        nodes["below"] = int(before[starts_at[0] + depth] - chars_before[0]) if opens else 0
        nodes["tail"] = (np.arange(len(nodes)) == len(nodes) - 1) & (sizes[-1] == depth)
        node_of[rows] = np.repeat(np.arange(len(nodes)), nodes["n_convs"])
        ending = rows[sizes[rows] == depth]
        ends = np.full(len(nodes), None, dtype=object)
        if len(ending):
            owners, cuts = np.unique(node_of[ending], return_index=True)
            for owner, found in zip(owners, np.split(convs[ending], cuts[1:])):
                ends[owner] = found
        nodes["ends"] = ends
        parents = nodes
        yield nodes


_PARTS = ("shard int, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, parent_conv_id long, "
          "parent_path binary, path binary, above long, below long, tail boolean, ends array<long>")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")


def _joined(parts: DataFrame) -> DataFrame:
    """Nodes that reach over several ranges, put together by their path.

    Where a range's first conversation goes on from the one before it, the
    ranges counted shared nodes twice: a child, a leaf that is none, and
    characters that are shared after all.
    """
    in_order = Window.partitionBy("path").orderBy("shard")
    parts = parts.select("shard", "depth", "path", "parent_path", "conv_id", "above", "below", *_SUMS,
                         F.lag("tail").over(in_order).alias("goes_on"))     # null in the first range of a node
    borders = parts.where("goes_on IS NOT NULL").groupBy("shard").agg(
        F.max("depth").alias("shared"), F.max_by("below", "depth").alias("reach"), F.max("goes_on").alias("no_leaf"))
    inside = F.col("goes_on").isNotNull()
    mended = parts.join(borders, "shard", "left").withColumns({
        "n_children": F.col("n_children") - F.when(inside & (F.col("shared") > F.col("depth")), 1).otherwise(0),
        "n_leaves": F.col("n_leaves") - F.when(inside & F.col("no_leaf"), 1).otherwise(0),
        "saved_chars": F.col("saved_chars") + F.when(inside, F.col("reach") - F.col("above")).otherwise(0)})
    return mended.groupBy("path").agg(F.first("depth").alias("depth"), F.first("parent_path").alias("parent_path"),
                                      F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in _SUMS])


def prefix_trie(turns: DataFrame, turns_per_range: int = 1_000_000) -> PrefixTrie:
    """The trie of all conversations in ``turns``: ``conv_id``, ``position``, ``role`` and ``text``.

    Turns are in order of ``position``; those at the same position are in a fixed
    order of their own. A row without a position only says that its conversation
    exists, so a conversation may have no turns. Null roles and texts are empty, repeated
    rows are repeated turns, and rows without ``conv_id`` belong to no
    conversation. Other columns are ignored. An empty table has no nodes.

    A task holds about ``turns_per_range`` turns, as two numbers each, and at least one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Zero pads the matrices, so no turn has it as its id.
    turn = F.struct("position", F.lpad(F.hex(F.xxhash64(role, text).bitwiseOR(1)), 16, "0").alias("id"), F.length(text).alias("chars"))
    conversations = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), turn))).alias("_turns")).select(
        "conv_id", F.unhex(F.array_join("_turns.id", "")).alias("sequence"), F.col("_turns.chars").alias("chars"))
    stored = written(conversations, "turn_sequences")
    held = stored.agg(F.sum(F.octet_length("sequence") / 8 + 1)).first()[0] or 0
    parallel = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]
        if found:
            rows = pd.concat(found)
            ids = np.frombuffer(b"".join(rows["sequence"]), dtype=">u8").astype(np.uint64)
            first = np.concatenate(([0], np.cumsum(rows["sequence"].map(len).to_numpy() // 8)))
            yield from range_nodes(TaskContext.get().partitionId(), ids, np.concatenate(rows["chars"].tolist()).astype(np.int64), first,
                                   rows["conv_id"].to_numpy())

    dealt = stored.repartitionByRange(max(parallel, int(held // turns_per_range) + 1), "sequence", "conv_id")
    parts = written(dealt.mapInPandas(run, _PARTS), "trie_parts")
    joined = written(_joined(parts.where("path IS NOT NULL")), "joined_nodes")
    names = joined.select("path", F.col("conv_id").alias("joined_id"))
    above = names.select(F.col("path").alias("parent_path"), F.col("joined_id").alias("parent_conv_id"))
    # Children of a joined node may be most of a depth, so each range looks its own joined nodes up.
    own = parts.where("path IS NOT NULL").select("shard", "path").join(names, "path")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    whole = parts.where("path IS NULL").join(
        own.select("shard", F.col("path").alias("parent_path"), "joined_id"), ["shard", "parent_path"], "left").withColumn(
        "parent_conv_id", F.coalesce("joined_id", "parent_conv_id"))
    nodes = whole.select(*columns).unionByName(joined.join(above, "parent_path", "left").select(*columns))
    ends = parts.where("ends IS NOT NULL").join(own, ["shard", "path"], "left").select(
        F.coalesce("joined_id", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("run"), "ends")
    return PrefixTrie(nodes, ends)
