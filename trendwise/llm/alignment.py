"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers report the span of every token, one in characters and one in
bytes. Spans that end between characters are exact; tokens that end inside a
character (parts of multibyte characters, byte-fallback tokens) are placed by
the bytes they decode to. Wherever a token of each ends at the same byte, the
text is cut into groups, and the two tokens are linked.

How often two ids are linked in all texts says how well they translate each
other. Links are counted per chunk of texts first, so that only the different
links of a chunk are shuffled, each once, and the counts return to the chunk.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, processors

from trendwise.llm.common import written

_SPACES = "\t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Text up to the next space after a visible character, or point or comma after a letter. No token reaches over these places.
_INSIDE = f"(?:[^ {_SPACES}.,]++|(?<![{_LETTERS}])[.,]|[{_SPACES}][ {_SPACES}]*+)"
_STRETCH = re.compile(f"[ {_SPACES}]*+{_INSIDE}++|[.,]{_INSIDE}*+|[ {_SPACES}]++")
_REMEMBERED_CHARS = 12_000_000    # of different stretches; more end a chunk


def _byte_level_alphabet() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


class CharacterSpans:
    """A byte-level tokenizer of the ``tokenizers`` library; special tokens' strings are plain text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        alphabet = _byte_level_alphabet()
        self.decoded = {token_id: bytes(map(alphabet.__getitem__, token)) if all(c in alphabet for c in token) else token.encode()
                        for token, token_id in self._tokenizer.get_vocab().items()}

    def spans(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text and the byte at which each token ends."""
        for text, found in zip(texts, self._tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids, offsets = found.ids, found.offsets
            if text.isascii():
                yield ids, [end for _, end in offsets]
                continue
            byte_at = np.cumsum([0, *(len(c.encode()) for c in text)]).tolist() if len(text) > 40 else [
                0, *accumulate(len(c.encode()) for c in text)]
            ends, at = [], 0
            for i, token in enumerate(ids):
                end = offsets[i][1]
                split = i + 1 < len(ids) and offsets[i + 1][0] < end     # the next token has part of the same character
                at = at + len(self.decoded[token]) if split else byte_at[end]
                ends.append(at)
            yield ids, ends


class PieceSpans:
    """A ``sentencepiece`` model that encodes texts as they are, without a space put before them."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self._fallback = {i for i, piece in enumerate(model.pieces) if piece.type == piece.BYTE}
        self.decoded = {i: bytes([int(piece.piece[3:-1], 16)]) if i in self._fallback else piece.piece.replace("▁", " ").encode()
                        for i, piece in enumerate(model.pieces)}
        across = [piece for piece in self.decoded.values() if len(_STRETCH.findall(piece.decode(errors="replace"))) > 1]
        if across:
            raise ValueError(f"texts cannot be aligned word by word with pieces such as {across[0]}")

    def spans(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text and the byte at which each token ends."""
        for found in self._processor.encode(texts, num_threads=1, return_type="offset_mapping", return_bytes=True):
            ids, ends = found["ids"], [end for _, end in found["offsets"]]
            if not self._fallback.isdisjoint(ids):
                for i, token in enumerate(ids):
                    if token in self._fallback:
                        ends[i] = (ends[i - 1] if i else 0) + 1
            yield ids, ends


def align(a: tuple[list[int], list[int]], b: tuple[list[int], list[int]]) -> tuple[str, list[int]]:
    """The groups of two token lists with their ends, and the links: ``id of a * 2^32 + id of b``.

    Groups are written as ``a1,a2|b1;a3|b2,b3``.
    """
    (a_ids, a_ends), (b_ids, b_ends) = a, b
    if len(a_ids) == len(b_ids) == 1:
        return f"{a_ids[0]}|{b_ids[0]}", [a_ids[0] << 32 | b_ids[0]]
    a_names, b_names, b_at = list(map(str, a_ids)), list(map(str, b_ids)), dict(zip(b_ends, range(len(b_ends))))
    groups, links, from_a, from_b = [], [], 0, 0
    for i, end in enumerate(a_ends):
        if end in b_at:
            j = b_at[end]
            groups.append(f"{','.join(a_names[from_a:i + 1])}|{','.join(b_names[from_b:j + 1])}")
            links.append(a_ids[i] << 32 | b_ids[j])
            from_a, from_b = i + 1, j + 1
    return ";".join(groups), links


class _Numbers(dict):
    """Numbers stretches as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, stretch: str) -> int:
        number = self[stretch] = len(self)
        self.fresh.append(stretch)
        return number


class TextAligner:
    """Aligns texts stretch by stretch and remembers the stretches it has seen.

    A stretch is numbered when it is first seen. ``n_a``, ``n_b``, ``groups``
    and ``n_links`` hold its tokens, groups and links, ``links`` those of all
    stretches in a row. ``foreign`` names the stretches whose tokens do not
    give back their own bytes.
    """

    def __init__(self, a: CharacterSpans, b: PieceSpans):
        self._a, self._b = a, b
        self.clear()

    def clear(self) -> None:
        self._numbers = _Numbers()
        self.chars = 0
        self.foreign: set[int] = set()
        self.groups: list[str] = []
        self.n_a: list[int] = []
        self.n_b: list[int] = []
        self.n_links: list[int] = []
        self.links = array("q")

    def stretches(self, texts: Iterable[str | None]) -> list[list[int] | None]:
        """The numbers of each text's stretches; None for texts that have no tokens."""
        found = [list(map(self._numbers.__getitem__, _STRETCH.findall(f" {text}"))) if text else None for text in texts]
        fresh, self._numbers.fresh = self._numbers.fresh, []
        for at in range(0, len(fresh), 10_000):
            some = fresh[at:at + 10_000]
            for part, a, b in zip(some, self._a.spans(some), self._b.spans(some)):
                self.chars += len(part)
                own = part.encode()
                if b"".join(map(self._a.decoded.__getitem__, a[0])) != own or b"".join(map(self._b.decoded.__getitem__, b[0])) != own:
                    self.foreign.add(len(self.groups))
                groups, links = align(a, b)
                self.groups.append(groups)
                self.n_a.append(len(a[0]))
                self.n_b.append(len(b[0]))
                self.n_links.append(len(links))
                self.links.extend(links)
        return [numbers if numbers and self.foreign.isdisjoint(numbers) else None for numbers in found]


_DOCUMENTS = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, stretches binary"
_CHUNKS = "links array<long>, times array<long>, link_of binary, first_link binary"


def _tokenized(docs: DataFrame, byte_level: str, pieces: str, chunk_chars: int) -> DataFrame:
    """A row per document with its groups and stretches, and a row per chunk with the links of all its stretches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = TextAligner(CharacterSpans(os.path.expandvars(byte_level)), PieceSpans(os.path.expandvars(pieces)))
        names = [column.split()[0] for column in f"{_DOCUMENTS}, {_CHUNKS}".split(", ")]
        chunk, chars = TaskContext.get().partitionId() << 32, 0
        seen = array("i")

        def close() -> pd.DataFrame:
            """The chunk's own row: its different links, how often each occurs, and which of them every stretch has."""
            first = np.cumsum([0, *aligner.n_links])
            times = np.repeat(np.bincount(np.array(seen, dtype=np.int64), minlength=len(aligner.n_links)), aligner.n_links)
            links, link_of = np.unique(np.array(aligner.links, dtype=np.int64), return_inverse=True)
            counts = np.zeros(len(links), dtype=np.int64)
            np.add.at(counts, link_of, times)
            row = dict.fromkeys(names) | {"chunk": chunk, "links": links, "times": counts, "link_of": link_of.astype("<i4").tobytes(),
                                          "first_link": first.astype("<i4").tobytes()}
            del seen[:]
            aligner.clear()
            return pd.DataFrame([row], columns=names)

        for batch in batches:
            # A batch may hold many long texts: take it in parts of bounded size.
            sizes = batch["text"].str.len().fillna(0).cumsum() // 1_000_000
            for _, part in batch.groupby(sizes, sort=False):
                rows = []
                for doc_id, found in zip(part["doc_id"], aligner.stretches(part["text"])):
                    found = found or []
                    seen.extend(found)
                    n_links = sum(map(aligner.n_links.__getitem__, found))
                    rows.append((chunk, doc_id, sum(map(aligner.n_a.__getitem__, found)), sum(map(aligner.n_b.__getitem__, found)),
                                 n_links, n_links, ";".join(map(aligner.groups.__getitem__, found)),
                                 np.array(found, dtype="<i4").tobytes()))
                yield pd.DataFrame(rows, columns=names[:8]).assign(**dict.fromkeys(names[8:])).astype({"doc_id": "Int64"})
                chars += int(part["text"].str.len().fillna(0).sum())
                if chars >= chunk_chars or aligner.chars >= _REMEMBERED_CHARS:
                    yield close()
                    chunk, chars = chunk + 1, 0
        if chars:
            yield close()

    return docs.mapInPandas(run, f"{_DOCUMENTS}, {_CHUNKS}")


def _scored(documents: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Adds up what is known of each document's links, all from one chunk."""
    own = documents["links"].notna()
    docs, out = documents[~own], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    n_best, count_sum = np.zeros(len(docs), dtype=np.int64), np.zeros(len(docs), dtype=np.int64)
    if own.any() and len(counts):
        chunk, counts = documents[own].iloc[0], counts.sort_values("at")
        link_of, first = np.frombuffer(chunk["link_of"], "<i4"), np.frombuffer(chunk["first_link"], "<i4")
        sums = [np.concatenate(([0], np.cumsum(counts[name].to_numpy(dtype=np.int64)[link_of]))) for name in ("best", "count")]
        best, count = (total[first[1:]] - total[first[:-1]] for total in sums)
        for i, found in enumerate(docs["stretches"]):
            found = np.frombuffer(found, "<i4")
            n_best[i], count_sum[i] = best[found].sum(), count[found].sum()
    return docs.assign(n_best=n_best, count_sum=count_sum)[out]


def align_tokenizers(docs: DataFrame, byte_level: str = "$TOKENIZER_DIR/byte_bpe_50k.json",
                     pieces: str = "$TOKENIZER_DIR/piece_bpe_32k.model", keep: Callable[[Column], Column] = lambda groups: groups,
                     chunk_chars: int = 64_000_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns two tokenizers over every text, with a space before it.

    Returns a row per row of ``docs``: ``doc_id``, its tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to the token that the
    second one's id is linked with most often in all texts, ties included),
    ``count_sum`` (over its links, how often their ids are linked in all texts)
    and ``groups``, the aligned ids as ``a1,a2|b1;a3|b2,b3``. ``keep`` may
    replace the groups by something smaller, such as a digest, before they are stored.

    Texts that are null or empty, or that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty ``groups``. Repeated rows
    count as often as they occur. Other columns of ``docs`` are left out, and
    an empty table gives an empty result. The files' paths hold on every
    machine and may name environment variables.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    tokenized = written(_tokenized(narrow, byte_level, pieces, chunk_chars).withColumn("groups", keep(F.col("groups"))), "aligned")
    links = tokenized.where("links IS NOT NULL").select(
        F.col("chunk").alias("of_chunk"), F.posexplode(F.arrays_zip("links", "times")).alias("at", "_link")).select(
        "of_chunk", "at", F.col("_link.links").alias("link"), F.col("_link.times").alias("times"))
    # No more rows share an id of the second tokenizer than the first has ids.
    of_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    totals = links.groupBy("link").agg(F.sum("times").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(of_b)).cast("long"))
    counts = links.join(totals, "link").select("of_chunk", "at", "best", "count")
    scored = tokenized.groupBy("chunk").cogroup(counts.groupBy("of_chunk")).applyInPandas(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return scored.withColumnRenamed("doc_id", doc_id)
