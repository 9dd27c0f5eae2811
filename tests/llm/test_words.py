import random

import numpy as np

from trendwise.llm.words import WordCodes, text_parts, window_hashes, window_minima, word_hashes


def test_equal_words_and_windows_have_equal_hashes():
    rng = random.Random(3)
    words = [rng.choice(["a", "bb", "é", "ccc", "日本", "."]) for _ in range(3000)]
    hashes = word_hashes("".join(w + rng.choice([" ", "\n", " \t ", "\r\n"]) for w in words))
    assert len(hashes) == len(words) and len({(w, h) for w, h in zip(words, hashes.tolist())}) == len(set(words)) == len(set(hashes.tolist()))
    windows = window_hashes(hashes, 4).tolist()
    plain = [tuple(words[i:i + 4]) for i in range(len(words) - 3)]
    assert len(set(zip(plain, windows))) == len(set(plain)) == len(set(windows))
    assert len(word_hashes(" \n")) == len(word_hashes("")) == len(window_hashes(hashes[:3], 4)) == 0


def test_minima_equal_a_plain_search():
    rng = np.random.default_rng(4)
    for n in (0, 1, 5, 26, 27, 400):
        hashes = rng.integers(0, 1 << 63, n).astype(np.uint64) << np.uint64(1)
        width = min(26, max(n, 1))
        expected = sorted({i + int(hashes[i:i + width].argmin()) for i in range(n - width + 1)}) if n else []
        assert window_minima(hashes, 26).tolist() == expected


def test_long_texts_are_taken_in_parts():
    text = "word " * 200_000 + "x" * 700_000 + " end"
    assert "".join(text_parts(text)) == text and len(list(text_parts(text))) > 3
    assert len(word_hashes(text)) == len(WordCodes().of(text)) == 200_002
