"""Packing documents into fixed-length token sequences as a cutting-stock problem.

Documents are cut into pieces of one full sequence each and a remainder, which
is cut in half if it would fill more than half a sequence: pieces that leave room
for one another can be packed almost without padding. Only
the histogram of piece lengths, in steps of a few tokens, reaches the driver.
There a linear program over packing patterns is solved by column generation: a
knapsack over the dual prices proposes the next pattern. Rounded patterns are
then handed out to the pieces by their rank within their length class.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendwise.llm.common import written

#: Splits text into the pieces that byte-pair merges stay within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(ranks: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks the file ``ranks`` lists, with the added tokens of the JSON file beside it."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks)[0] + ".json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=added)


@cache
def _load_tokenizer(ranks: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The ids of a text. Very long runs of white space are beyond the fast encoder; the tokenizer's JSON file gives the same ids."""
    try:
        return load_encoding(ranks).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(_load_tokenizer(ranks).encode(text, add_special_tokens=False).ids, dtype="<u4")


def _knapsack(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths 1..len(values) that fits, and its value."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        fits = min(room, len(values))
        worth = values[:fits] + best[room - fits:room][::-1]
        item = int(worth.argmax())
        if worth[item] > best[room - 1] + 1e-12:
            best[room], choice[room] = worth[item], item + 1
        else:
            best[room], choice[room] = best[room - 1], 0
    pattern, room = Counter(), capacity
    while room > 0:
        if choice[room]:
            pattern[int(choice[room])] += 1
        room -= int(choice[room]) or 1
    return float(best[capacity]), pattern


def packing_patterns(demand: dict[int, int], capacity: int, gap: float = 5e-4, max_rounds: int = 4000
                     ) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{length: pieces}`` with their number of sequences, covering ``demand`` exactly.

    Column generation stops once the patterns are within ``gap`` of the linear
    program's optimum. Whole multiples of the patterns are kept; the few pieces
    that rounding leaves over, no more than the patterns hold once, are packed
    longest first into the fullest sequence with room.
    """
    lengths = sorted(n for n, count in demand.items() if count > 0)
    left = {n: demand[n] for n in lengths}
    if not lengths:
        return []
    at = {n: i for i, n in enumerate(lengths)}
    patterns = [{n: capacity // n} for n in lengths]
    inverse = np.diag([1.0 / (capacity // n) for n in lengths])
    amounts = inverse @ np.array([float(demand[n]) for n in lengths])
    for _ in range(max_rounds):
        values = np.zeros(capacity)
        values[np.array(lengths) - 1] = inverse.sum(axis=0)
        worth, pattern = _knapsack(values, capacity)
        # Dividing the dual prices by the best pattern's worth gives a lower bound.
        if worth <= 1 + 1e-9 or amounts.sum() * (1 - 1 / worth) <= max(0.5, gap * amounts.sum()):
            break
        column = np.zeros(len(lengths))
        for n, count in pattern.items():
            column[at[n]] = count
        change = inverse @ column
        ratios = np.divide(amounts, change, out=np.full(len(lengths), np.inf), where=change > 1e-9)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[out] = dict(pattern)
    result = []
    for pattern, amount in zip(patterns, amounts):
        times = min(int(amount + 1e-6), *(left[n] // count for n, count in pattern.items()))
        if times > 0:
            result.append((pattern, times))
            for n, count in pattern.items():
                left[n] -= count * times
    return result + [(pattern, 1) for pattern in _best_fit(left, capacity)]


def _best_fit(left: dict[int, int], capacity: int) -> list[dict[int, int]]:
    """Packs single pieces, longest first, each into the fullest sequence that has room."""
    by_room: list[list[Counter]] = [[] for _ in range(capacity + 1)]
    for n in sorted(left, reverse=True):
        for _ in range(left[n]):
            room = next((r for r in range(n, capacity + 1) if by_room[r]), None)
            sequence = by_room[room].pop() if room is not None else Counter()
            sequence[n] += 1
            by_room[(capacity if room is None else room) - n].append(sequence)
    return [dict(sequence) for sequences in by_room for sequence in sequences]


def _slots(patterns: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Which ranks of each size go to which sequences, a row per pattern and size."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in patterns:
        for n, count in sorted(pattern.items(), reverse=True):
            rows.append((n, used[n], used[n] + count * times, count, sequence))
            used[n] += count * times
        sequence += times
    return pd.DataFrame(rows, columns=["size", "from_rank", "to_rank", "per_sequence", "first_sequence"])


def _cuts(tokens: int, capacity: int, step: int) -> Iterator[tuple[int, int]]:
    full = tokens // capacity * capacity
    yield from ((start, start + capacity) for start in range(0, full, capacity))
    middle = full + (tokens - full) // 2 // step * step
    if 2 * (tokens - full) > capacity and middle > full:
        yield full, middle
        full = middle
    if tokens > full:
        yield full, tokens


def cut_documents(docs: DataFrame, ranks: str, capacity: int, step: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """One row per piece of each document, numbered within its task and size.

    The size is the length in steps of ``step`` tokens, rounded up.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = os.path.expandvars(ranks)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(body or "", path), np.uint32(end_id)).astype("<u4")
                for start, end in _cuts(len(ids), capacity, step):
                    piece = ids[start:end]
                    size = -(-len(piece) // step)
                    rows.append((key, start, len(piece), zlib.crc32(piece), len(ids), size, task, seen[size]))
                    seen[size] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "task", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, task int, nth long")


def pack_documents(docs: DataFrame, ranks: str = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken", capacity: int = 1024, step: int = 4,
                   end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs every document, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Pieces of a sequence lie
    side by side from offset 0. Lengths are planned in steps of ``step`` tokens,
    which must divide ``capacity``; a piece wastes less than one step. A null or empty text is a document of just
    ``end_id``; repeated rows are packed as often as they occur; an empty
    table gives an empty result. ``ranks`` names the vocabulary file on every
    machine and may hold environment variables; the tokenizer's JSON file of the
    same name lies beside it. Its added tokens are recognised in the texts.
    """
    pieces = written(cut_documents(docs, ranks, capacity, step, end_id, doc_id, text), "pieces")
    by_task = pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {row["size"]: row["n"] for row in by_task.groupBy("size").agg(F.sum("pieces").alias("n")).collect()}
    # A row per pattern and size: bounded by the capacity, not by the documents.
    slots = pieces.sparkSession.createDataFrame(
        _slots(packing_patterns(histogram, capacity // step)),
        "size int, from_rank long, to_rank long, per_sequence long, first_sequence long")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("size", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["size", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(slots), "size").where("rank >= from_rank AND rank < to_rank").withColumn(
        "sequence_id", (F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("per_sequence"))).cast("long"))
    left_of = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("doc_id").alias(doc_id), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(left_of), F.lit(0)).alias("offset"))
