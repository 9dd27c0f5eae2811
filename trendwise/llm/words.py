"""Word codes and window hashes of texts as numpy arrays."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

_CHARS_AT_ONCE = 1 << 18
_REMEMBERED_WORDS = 500_000
_BASE = 0x9E3779B97F4A7C15


def text_parts(text: str) -> Iterator[str]:
    """A long text in parts cut at spaces or line ends, so that its words need not all be held at once."""
    at = 0
    while len(text) - at > _CHARS_AT_ONCE:
        end = at + _CHARS_AT_ONCE
        while end < len(text) and text[end] not in " \n\t":
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


class WordCodes(dict):
    """Maps words to integers by a function, remembering recent words."""

    def __init__(self, encode: Callable[[str], int] = lambda word: zlib.crc32(word.encode("utf-8", "replace"))) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        code = self[word] = self._encode(word)
        return code

    def of(self, text: str | None) -> np.ndarray:
        """The code of each white-space separated word."""
        parts = [np.fromiter(map(self.__getitem__, part.split()), dtype=np.int64) for part in text_parts(text or "")]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2^64."""
    steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def _polynomials(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Mixed polynomial hashes of ranges of ``values``, the same wherever a range stands."""
    powers, inverse = _powers(1 << max(10, (len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[:len(sums)][starts]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words are parted by ASCII white space and control characters."""
    found = []
    for part in text_parts(text):
        data = np.frombuffer(part.encode("utf-8", "replace"), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], data > 32, [False])).view(np.int8)))
        found.append(_polynomials(data, edges[::2], edges[1::2]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive codes."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.uint64)
    return _polynomials(codes.astype(np.uint64), slice(0, len(codes) - size + 1), slice(size, None))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes from each start up to its end."""
    return _polynomials(codes.astype(np.uint64), starts, ends)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash of each window of ``width``, the first of equal ones, each once."""
    return minima_and_windows(hashes, width)[0]


def minima_and_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``window_minima``, and for each the first of the neighbouring windows that it is the smallest of."""
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # The upper half of a hash decides; the lower half makes room for its position.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, span = min(width, len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    changed = np.append(True, least[1:] != least[:-1])
    return (least[changed] & np.uint64(0xFFFFFFFF)).astype(np.int64), np.flatnonzero(changed)
