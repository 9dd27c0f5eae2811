"""URL filtering with a bit-parallel wildcard automaton.

All glob patterns of a rule list are packed, one state per bit, into a few
64-bit words. A character moves every pattern at once: shift, mask with the
states that expect the character, and keep the states whose wildcard accepts
it (Shift-And with self-loops). Whole columns of URLs are advanced together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scheme separator, host, path of a URL; the query and fragment are left out.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """The rule as a glob over ``"." + host + path``."""
        return f"*.{self.host}{self.path}**"


class WildcardAutomaton:
    """Matches byte strings against many anchored glob patterns at once.

    ``*`` stands for any run without ``/``, ``**`` for any run at all; every
    other character stands for itself. A pattern with m literal bytes takes
    m + 1 states, wherever word borders fall.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        literals: list[int] = []    # state -> byte that leads into it, -1 for a first state
        loops: list[int] = []       # state -> 0 no wildcard, 1 '*', 2 '**'
        first, last = [], []
        for pattern in patterns:
            first.append(len(literals))
            literals.append(-1)
            loops.append(0)
            for token in re.findall(rb"\*+|[^*]", pattern.encode(), re.S):
                if token[:1] == b"*":
                    loops[-1] = max(loops[-1], min(len(token), 2))
                else:
                    literals.append(token[0])
                    loops.append(0)
            last.append(len(literals) - 1)
        self.words = max(1, -(-len(literals) // 64))
        self._last = np.array(last, dtype=np.int64)
        self.start = self._mask(first)
        self.expects = np.array([self._mask([i for i, b in enumerate(literals) if b == c]) for c in range(256)])
        free = self._mask([i for i, kind in enumerate(loops) if kind == 2])
        within = self._mask([i for i, kind in enumerate(loops) if kind])
        self.stays = np.array([free if c == ord("/") else within for c in range(256)])
        # A final '**' state never changes again.
        self.settled = self._mask([i for i in last if loops[i] == 2])

    def _mask(self, states: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for state in states:
            mask[state // 64] |= np.uint64(1 << state % 64)
        return mask

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean matrix: does text i match pattern j?"""
        if not len(texts):
            return np.zeros((0, len(self._last)), dtype=bool)
        encoded = [t.encode() for t in texts]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        data = np.frombuffer(b"".join(encoded) + b"\0", dtype=np.uint8)
        state = np.tile(self.start, (len(encoded), 1))
        open_rows, step = np.flatnonzero(lengths > 0), 0
        while len(open_rows):
            byte = data[starts[open_rows] + step]
            now = state[open_rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            now = (moved & self.expects[byte]) | (now & self.stays[byte])
            state[open_rows] = now
            step += 1
            # A text is done at its end, or once only settled states live.
            live = (lengths[open_rows] > step) & (now & ~self.settled).any(axis=1)
            open_rows = open_rows[live]
        bits = state[:, self._last // 64] >> (self._last % 64).astype(np.uint64)
        return (bits & np.uint64(1)).astype(bool)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The host is lower-cased (A-Z) and, like the path, empty when the URL is null
    or has no ``://``. The longest fitting rule decides, the alphabetically
    first among equally long ones; ``rule`` is null and ``verdict`` is
    ``default`` when none fits. Existing columns of these names are replaced;
    an empty table gives an empty result.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.text))
    automaton = WildcardAutomaton([r.pattern for r in ranked])

    @F.pandas_udf("int")
    def best_rule(host: pd.Series, path: pd.Series) -> pd.Series:
        hits = automaton.match(("." + host + path).tolist())
        if not ranked:
            return pd.Series([-1] * len(host), dtype="int32")
        return pd.Series(np.where(hits.any(axis=1), hits.argmax(axis=1), -1).astype("int32"))

    def part(group: int):
        return F.coalesce(F.regexp_extract(F.col(url), _PARTS, group), F.lit(""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    texts = F.array(*[F.lit(r.text) for r in ranked]) if ranked else F.array(F.lit(""))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]) if ranked else F.array(F.lit(""))
    parts = pages.withColumns({"host": F.translate(part(1), upper, lower), "path": part(2)})
    found = parts.withColumn("_rule", best_rule("host", "path"))
    return found.withColumns({
        "rule": F.get(texts, F.col("_rule")),
        "verdict": F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(default)),
    }).drop("_rule")
