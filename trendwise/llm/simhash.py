"""Near-duplicate documents by SimHash and bit-sliced comparison.

Two fingerprints that differ in at most r bits agree on at least two of r + 2
equal pieces, so they meet under one of the keys made of two pieces. Under a
key, fingerprints are stored as 64 bit planes: one word operation updates the
distances of 64 fingerprints at once in carry-save counters, and a block is
abandoned as soon as all its distances exceed r.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import written
from trendwise.llm.components import connected_components

_SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    Shingles are hashed with XXH64 (seed 42). A bit is set if more than half of
    the hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, width = b" ".join(words), min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def within_radius(fingerprints: np.ndarray, radius: int, queries_at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints lie within ``radius`` bits of each other, and how many bit planes each was compared in.

    The first is a bit matrix with one row per fingerprint and 64 columns a word.
    A fingerprint's comparison with the block is abandoned once all others are
    further away.
    """
    n = len(fingerprints)
    lanes = -(-n // 64)
    bits = np.zeros((lanes * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Plane k holds bit k of every fingerprint.
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    real = np.packbits(np.arange(lanes * 64) < n, bitorder="little").view("<u8")
    flip = (bits[:n].T.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF))
    found, planes_read = np.empty((n, lanes), dtype=np.uint64), np.full(n, 64)
    digits = (radius + 1).bit_length()
    head_start = (1 << digits) - 1 - radius   # so that a counter overflows just beyond the radius
    for at in range(0, n, queries_at_once):
        rows = np.arange(at, min(n, at + queries_at_once))
        shape = (len(rows), lanes)
        own = np.zeros(shape, dtype=np.uint64)
        own[np.arange(len(rows)), rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)
        counters = [np.full(shape, 0xFFFFFFFFFFFFFFFF if head_start >> d & 1 else 0, dtype=np.uint64)
                    for d in range(digits)]
        beyond = np.zeros(shape, dtype=np.uint64)
        for k in range(64):
            carry = planes[k][None, :] ^ flip[k, rows][:, None]
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            beyond |= carry
            if k % 8 == 7 and k < 63:
                near = (~beyond & real & ~own).any(axis=1)
                if not near.all():
                    found[rows[~near]], planes_read[rows[~near]] = own[~near], k + 1
                    rows, own, beyond, counters = rows[near], own[near], beyond[near], [c[near] for c in counters]
                if not len(rows):
                    break
        found[rows] = ~beyond & real
    return found, planes_read


def _stars(fingerprints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links of each linked group to its first member, as two lists of positions."""
    near, _ = within_radius(fingerprints, radius)
    members, roots = [], []
    unseen = np.full(near.shape[1], 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    for root in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1).tolist():
        if not int(unseen[root // 64]) >> root % 64 & 1:
            continue
        wave = np.array([root])
        unseen[root // 64] &= ~np.uint64(1 << root % 64)
        while len(wave):
            reached = np.bitwise_or.reduce(near[wave], axis=0) & unseen
            unseen &= ~reached
            wave = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
            members += wave.tolist()
            roots += [root] * len(wave)
    return members, roots


def _keys(radius: int) -> tuple[list[int], list[list[int]]]:
    """Bit masks under which near fingerprints agree, and for each the finer masks of full keys."""
    pieces = np.array_split(np.arange(64), radius + 2)
    masks, finer = [], []
    for kept in combinations(pieces, 2):
        fixed = [int(b) for piece in kept for b in piece]
        free = np.array_split([b for b in range(64) if b not in fixed], 8 if radius < 8 else radius + 1)
        masks.append(sum(1 << b for b in fixed))
        finer.append([masks[-1] | sum(1 << int(b) for i, piece in enumerate(free) if i not in out for b in piece)
                      for out in combinations(range(len(free)), radius)])
    return masks, finer


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, radius: int, full_key: int = 4096, block: int = 256) -> DataFrame:
    """Links (a, b) that join all ``prints`` (bits, node) within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints. Keys with more than ``full_key``
    of them are split by finer keys, which at radius 2 fix 56 bits and so hold
    at most 256 fingerprints. The links are stars, not all pairs, and keep
    every group connected.
    """
    masks, finer = _keys(radius)

    def key(i, mask):
        return F.xxhash64(i, F.col("bits").bitwiseAND(mask))

    keyed = prints.select("bits", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), key(F.lit(i), F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)
    ])).alias("k")).select("bits", "node", "k.i", "k.key")
    full = keyed.groupBy("key").count().where(F.col("count") > full_key).select("key", F.lit(True).alias("full"))
    fine = F.array(*[F.array(*[F.lit(_signed(m)) for m in row]) for row in finer])
    keyed = keyed.join(full, "key", "left").select("bits", "node", F.explode(
        F.when(F.col("full"), F.transform(F.get(fine, F.col("i")), lambda m: key(m, m))).otherwise(F.array("key"))
    ).alias("key"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < block:
                continue
            now = pd.concat(held)
            keys = now["key"].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            done = int(cuts[-1]) if len(cuts) else 0
            yield from blocks(now[:done], cuts)
            held, rows = [now[done:]], len(now) - done
        if rows:
            now = pd.concat(held)
            keys = now["key"].to_numpy()
            yield from blocks(now, np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(now)))

    def blocks(now: pd.DataFrame, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Whole keys, several small ones together: a comparison too many finds only true links."""
        bits, node, at = now["bits"].to_numpy().astype(np.uint64), now["node"].to_numpy(), 0
        for cut in cuts.tolist():
            if cut - at >= block or cut == len(now):
                members, roots = _stars(bits[at:cut], radius)
                if members:
                    yield pd.DataFrame({"a": node[at:cut][members], "b": node[at:cut][roots]})
                at = cut

    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Documents are linked if their SimHash fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest id that links lead to, the
    document's own included. Texts without words, null ones too, share
    fingerprint 0. A row without an id keeps its fingerprint and gets the
    component of its fingerprint, if any row with an id has it.
    """
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="uint64").astype("int64")

    prints = written(docs.select(F.col(doc_id).alias("doc_id"), F.pandas_udf(column, "long")(F.col(text)).alias("bits")),
                     "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.where("node IS NOT NULL"), radius))
    groups = distinct.join(linked, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
