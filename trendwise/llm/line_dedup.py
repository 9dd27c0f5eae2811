"""Removes passages that repeat across documents, by winnowing.

Crawled passages begin and end anywhere in a line, so lines are laid anew: a
line is any stretch of 25 consecutive words. Every window of 50 words is filed
under the line in it with the smallest hash, and neighbouring windows of the
same line form a segment. A repeated window has a repeated line, so all others
are left out early. Of equal segments all but the earliest are copies
throughout; only where the same line stands in different segments are windows
compared one by one. Every window that occurs earlier is deleted, wherever
that is, so further documents never bring a deleted passage back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import written
from trendwise.llm.words import minima_and_windows, range_hashes, window_hashes, word_hashes


def _segments(docs: DataFrame, width: int) -> DataFrame:
    """``(line, hash, doc_id, start, end)`` of each segment: its line's hash, its own, and its words' places."""
    line = width // 2

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if len(words) < width:
                    continue
                lines = window_hashes(words, line)
                at, start = minima_and_windows(lines, width - line + 1)
                end = np.append(start[1:], len(words) - width + 1) + width - 1
                found.append((lines[at], range_hashes(words, start, end), np.full(len(at), key), start, end))
            if found:
                lines, hashes, keys, starts, ends = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"line": lines.view(np.int64), "hash": hashes.view(np.int64), "doc_id": keys,
                                    "start": starts.astype(np.int32), "end": ends.astype(np.int32)})

    return docs.mapInPandas(mark, "line long, hash long, doc_id long, start int, end int")


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """``(hash, doc_id, start, end)`` of each window in the ``segments`` of each document."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text, segments in zip(batch["doc_id"], batch["text"], batch["segments"]):
                hashes = window_hashes(word_hashes(text), width)
                inside = np.zeros(len(hashes), dtype=bool)
                for segment in segments:
                    inside[segment["start"]:segment["end"] - width + 1] = True
                at = np.flatnonzero(inside)
                found.append((hashes[at], np.full(len(at), key), at))
            if found:
                hashes, keys, starts = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"hash": hashes.view(np.int64), "doc_id": keys, "start": starts.astype(np.int32),
                                    "end": (starts + width).astype(np.int32)})

    return docs.mapInPandas(mark, "hash long, doc_id long, start int, end int")


def _copied(width: int) -> Column:
    """The words of a later copy; where it overlaps the ``first`` one in its own document, only those beyond that."""
    shift = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("start") - F.col("first.start")).otherwise(width)
    return F.struct((F.col("start") + F.greatest(F.lit(0), width - shift)).cast("int").alias("start"), "end")


def repeated_runs(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, runs)``: for each document the stretches of words that occur earlier.

    A run has its first word and the word after its last. Together the runs
    cover every window of ``width`` words that a document with a smaller id has,
    or that stands further up in the same document.
    """
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    place = F.struct("doc_id", "start")
    # Tables written before they are joined leave Spark free to split a passage that very many texts share.
    segments = written(_segments(texts, width), "segments")
    lines = written(segments.groupBy("line").count().where("count > 1").select("line"), "repeated-lines")
    found = written(segments.join(lines, "line"), "repeated-segments")
    first = written(found.groupBy("line", "hash").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n")), "first-segments")
    copies = found.join(first.where("n > 1").select("line", "hash", "first"), ["line", "hash"]).where(
        place > F.struct("first.doc_id", "first.start"))

    # The earliest of equal windows always lies in the earliest of equal segments.
    mixed = written(first.groupBy("line").count().where("count > 1").select("line"), "lines-of-several-segments")
    sought = first.join(mixed, "line").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first.start", "first.end")).alias("segments"))
    windows = written(_windows(texts.join(sought, "doc_id"), width), "windows")
    earliest = written(windows.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("hash", "first"), "first-windows")
    later = windows.join(earliest, "hash").where(place > F.col("first"))
    return copies.select("doc_id", _copied(width).alias("run")).union(
        later.select("doc_id", _copied(width).alias("run"))).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def cut_runs(text: str, runs: list, min_words: int) -> tuple[str, int]:
    """The text without its repeated stretches of at least ``min_words`` words, and the number of words removed."""
    spans: list[list[int]] = []
    for start, end in sorted((run["start"], run["end"]) for run in runs):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    spans = [s for s in spans if s[1] - s[0] >= min_words]
    if not spans:
        return text, 0
    kept, done, span, gap, removed = [], 0, 0, False, 0
    for i, word in enumerate(re.finditer(r"[^\x00-\x20]+", text)):
        while span < len(spans) and i >= spans[span][1]:
            span += 1
        inside = span < len(spans) and spans[span][0] <= i
        if inside and not gap:
            kept.append(text[done:word.start()])
        elif gap and not inside:
            done = word.start()
        gap = inside
        removed += inside
        if span == len(spans) and not inside:
            break
    if not gap:
        kept.append(text[done:])
    return "".join(kept).rstrip() if gap else "".join(kept), removed


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text",
                             removed: str = "removed_words") -> DataFrame:
    """``docs`` with every later copy of a run of ``min_words`` or more words deleted from ``text``.

    The copy in the document with the smallest id stays. All rows and columns
    come back, in any order; the number of ``removed`` words is added. A
    document that only repeats others keeps its row with an empty text. Rows
    with a null id or text are unchanged, and rows with the same id are taken as
    one document. An existing column named as ``removed`` is replaced; others
    may have any name.
    """
    runs = repeated_runs(docs, min_words, doc_id, text).select(F.col("doc_id").alias("_run_doc"), F.col("runs").alias("_runs"))

    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = [(t, 0) if r is None or t is None else cut_runs(t, list(r), min_words) for t, r in zip(texts, found)]
        return pd.DataFrame(out, columns=["text", "removed"])

    whole = docs.select(F.struct("*").alias("_row"))
    kept = {name: F.col("_row").getField(name) for name in docs.columns}
    joined = whole.join(runs, kept[doc_id] == F.col("_run_doc"), "left").withColumn(
        "_cut", F.pandas_udf(cut, "text string, removed long")(kept[text], "_runs"))
    kept |= {text: F.col("_cut.text"), removed: F.col("_cut.removed")}
    return joined.select(*[value.alias(name) for name, value in kept.items()])
