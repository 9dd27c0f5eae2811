"""Finds benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of items and documents are joined by hash, both as templates and as
plain words, so that an exact copy never depends on what counts as a name. Where
template windows line up, the values that fill the placeholders are compared: a
re-parameterised question replaces each value by the same other value
throughout, while chance matches of a template do not.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import written
from trendwise.llm.words import WordCodes, window_hashes

#: Units of measure and money that may follow a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz pound pounds gram grams ton tons "
    "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years % percent degrees c f k usd eur gbp dollar dollars euro euros cent cents mph kmh".split())
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th)?[%$€£]?")
_PUNCTUATION = ".,;:!?\"'()[]{}<>«»“”‘’„…*#|&-–—¿¡"
_LITERAL, _NUMBERED, _UNIT, _CAPITAL = range(4)
_FILTER_BITS = 1 << 24


def _typed(word: str) -> int:
    """CRC of the bare word, its kind, and whether it ends a sentence."""
    bare = word.strip(_PUNCTUATION)
    if not bare:
        return -1
    if _NUMBER.fullmatch(bare):
        kind = _NUMBERED
    elif bare.lower() in UNITS:
        kind = _UNIT
    else:
        kind = _CAPITAL if bare[0].isupper() and not (len(bare) > 1 and bare.isupper()) else _LITERAL
    ends = word.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":")
    return zlib.crc32(bare.lower().encode("utf-8", "replace")) | kind << 32 | ends << 34


def template(text: str | None, codes: WordCodes, after_end: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template codes, word codes and placeholder marks of a text's words.

    Capitalised words count as names unless they begin a sentence; words in
    capitals throughout are ordinary words, and units need a number before them.
    ``after_end`` tells whether the text's first word begins a sentence.
    """
    typed = codes.of(text)
    typed = typed[typed >= 0]
    words, kind, ends = typed & 0xFFFFFFFF, typed >> 32 & 3, typed >> 34 & 1
    number = kind == _NUMBERED
    name = (kind == _CAPITAL) & (np.append(int(after_end), ends)[:-1] == 0)
    unit = (kind == _UNIT) & np.append(False, number)[:-1]
    slot = number | name | unit
    return np.where(slot, (1 << 33) + number + 2 * name + 3 * unit, words), words, slot


def _windows(rows: DataFrame, size: int, sizes: list[int], passes: np.ndarray | None) -> DataFrame:
    """``(key, size, hash, at, usable, of, whole, places, slots)`` of each row's windows.

    Every window is returned as plain words, without ``slots``, and if it has
    placeholders, but no more than ordinary words, also as a template.
    ``usable`` windows are those whose template can be sought; a row has ``of``
    of them among its ``whole`` number. ``passes`` marks the hashes worth
    returning, by their low bits; None returns the windows of a benchmark item,
    whole if it is shorter than ``size``. An item's first word may follow a
    heading in a document, so the item's beginning is also returned with that
    word as a name.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes(_typed)
        for batch in batches:
            out = []
            for key, text in zip(batch["key"], batch["text"]):
                masked, words, slot = template(text, codes)
                forms = [(words, np.zeros(len(words), dtype=bool), None), (masked, slot, None)]
                if passes is None:
                    named, _, name_slot = template(text, codes, after_end=False)
                    if not np.array_equal(named, masked):
                        forms.append((named, name_slot, 1))
                # A number is told from a name by the bit above its code.
                values = words + ((masked == (1 << 33) + 1).astype(np.int64) << 32)
                filled = np.append(0, np.cumsum(slot))
                for width in ([min(size, len(masked))] if passes is None else sizes):
                    if not min(sizes) <= width <= len(masked):
                        continue
                    usable = 2 * (filled[width:] - filled[:-width]) <= width
                    of, whole = int(usable.sum()), len(usable)
                    for form, slots, first in forms:
                        hashes = window_hashes(form, width).view(np.int64)[:first]
                        good = np.ones(len(hashes), dtype=bool)
                        if form is not words:
                            count = np.append(0, np.cumsum(slots))
                            count = (count[width:] - count[:-width])[:first]
                            good = (count > 0) & (2 * count <= width)
                        if passes is not None:
                            low = hashes & (_FILTER_BITS - 1)
                            good &= (passes[low >> 3] >> (low & 7) & 1).astype(bool)
                        for at in np.flatnonzero(good).tolist():
                            places = at + np.flatnonzero(slots[at:at + width])
                            out.append((key, width, int(hashes[at]), at, bool(usable[at]), of, whole, places, values[places]))
            yield pd.DataFrame(out, columns=["key", "size", "hash", "at", "usable", "of", "whole", "places", "slots"]).astype(
                {"key": "Int64"})

    return rows.mapInPandas(windows, "key long, size int, hash long, at int, usable boolean, of int, whole int, "
                                     "places array<int>, slots array<long>")


def accepted_windows(windows: list) -> tuple[list[int], list[int], int]:
    """The windows of one alignment that may be the item's, the usable ones among them, and the number of changed values.

    A window with the item's own values is accepted as it is. One with others is
    dropped if it replaces a name or unit otherwise than most places do. Equal
    numbers may stand for different quantities, so they may change apart.
    """
    filled = {place: pair for w in windows for place, *pair in zip(w["places"], w["item_slots"], w["slots"])}
    counts: dict[int, Counter] = defaultdict(Counter)
    for _, (old, new) in sorted(filled.items()):
        counts[old][new] += 1
    usual = {old: new.most_common(1)[0][0] for old, new in counts.items()}
    found, usable, changed = set(), set(), set()
    for window in windows:
        pairs = {(old, new) for old, new in zip(window["item_slots"], window["slots"])}
        others = {(old, new) for old, new in pairs if old != new}
        if others and any(new != usual[old] and not old >> 32 for old, new in pairs):
            continue
        found.add(window["item_at"])
        changed |= others
        if window["usable"]:
            usable.add(window["item_at"])
    return sorted(found), sorted(usable), len(changed)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 5,
                         min_coverage: float = 0.5, doc_id: str = "doc_id", item_id: str = "item_id",
                         text: str = "text") -> DataFrame:
    """``(doc_id, item_id, coverage, changed_values)`` of every document that holds a benchmark item.

    An item is found if ``min_coverage`` of its windows, or of those that can be
    sought as templates, lie in the document, word for word or with
    placeholders filled consistently; ``changed_values`` counts
    the values that differ from the item's. Items of fewer than ``window``
    words are sought whole. Items of fewer than ``min_words`` words, which
    cannot be told from ordinary language, null texts and rows without an id
    match nothing. Repeated rows count once.

    Only windows that may be an item's leave the scan of the documents: a bit
    map of fixed size, set for the items' hashes, is sent along with the task.
    """
    short = list(range(min_words, window + 1))
    items = written(_windows(benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("long").alias("key"), F.col(text).alias("text")), window, short, None).distinct(), "item-windows")
    # At most one row per bit of the map, however many items there are.
    low = items.select("size", F.col("hash").bitwiseAND(F.lit(_FILTER_BITS - 1)).alias("low"))
    passes = np.zeros(_FILTER_BITS // 8, dtype=np.uint8)
    bits = low.select("low").distinct().toPandas()["low"].to_numpy(dtype=np.int64)
    np.bitwise_or.at(passes, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    sizes = sorted(row["size"] for row in low.select("size").distinct().collect())
    if not sizes:
        sizes = [window]
    seen = _windows(docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text")), window, sizes, passes)
    item = items.select("size", "hash", F.col("key").alias("item"), F.col("at").alias("item_at"), "usable", "of", "whole",
                        "places", F.col("slots").alias("item_slots"))

    def judge(alignments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([accepted_windows(list(windows)) for windows in alignments], columns=["found", "usable", "changed"])

    # One group per way an item lines up with a document, no larger than the item.
    lined_up = seen.select("size", "hash", "key", "at", "slots").join(item, ["size", "hash"]).groupBy(
        "key", "item", "of", "whole", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "usable", "places", "item_slots", "slots")).alias("windows"))
    judged = lined_up.withColumn("judged", F.pandas_udf(judge, "found array<int>, usable array<int>, changed int")("windows"))

    def distinct(name: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(f"judged.{name}"))))

    found = judged.where(F.size("judged.found") > 0).groupBy("key", "item", "of", "whole").agg(
        F.greatest(distinct("found") / F.col("whole"), F.try_divide(distinct("usable"), F.col("of"))).alias("coverage"),
        F.max("judged.changed").alias("changed"))
    return found.where(F.col("coverage") >= min_coverage).groupBy("key", "item").agg(
        F.max("coverage").alias("coverage"), F.min("changed").cast("long").alias("changed_values")).select(
        F.col("key").alias(doc_id), F.col("item").alias(item_id), "coverage", "changed_values")
