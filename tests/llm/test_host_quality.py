import random
import re
from collections import Counter

from tests.llm.frames import docs_frame, words
from trendwise.llm.host_quality import judge_quality, text_measures


def measured(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c a b c", "x x x x", "a\xa0b c d", "\n\nline\nline\n line\nline\r", "#|<> é€😀 %"]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "\x0b", "é", "*", "ab "]) for _ in range(rng.randint(1, 200))) for _ in range(80)]
    texts.append(" ".join(words(1, 3000) + words(1, 500)))
    rows = text_measures(docs_frame(spark, dict(enumerate(texts)))).collect()
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == measured(texts[row.doc_id]), repr(texts[row.doc_id])


def test_hosts_decide_for_their_documents(spark):
    good, symbols = " ".join(words(2, 60)), " ".join(w + "###" for w in words(3, 60))
    texts, source = {}, {}
    for i in range(900):
        bad_host = i % 3 == 0
        texts[i], source[i] = (symbols if bad_host and i % 30 else good), "bad" if bad_host else "good"
    texts |= {1000: symbols, 1001: good, 1002: good, 1003: "short", 1004: None}
    source |= {1000: "good", 1001: "bad", 1002: None, 1003: "good", 1004: None}
    kept = {r.doc_id: r for r in judge_quality(docs_frame(spark, texts, source=source)).collect()}
    assert len(kept) == len(texts)
    assert kept[1].kept and kept[1002].kept
    assert kept[1000].kept          # a clean host has the benefit of the doubt
    assert not kept[1001].kept      # a host full of failures has not
    assert not kept[1003].kept and kept[1003].base_failed and kept[1004].base_failed


def test_one_small_host_is_not_condemned(spark):
    good, symbols = " ".join(words(2, 60)), " ".join(w + "###" for w in words(3, 60))
    texts = {i: symbols if i % 10 == 0 else good for i in range(400)} | {500: symbols, 501: symbols, 502: good}
    source = {i: f"host{i % 20}" for i in range(400)} | {500: "tiny", 501: "tiny", 502: "tiny"}
    kept = {r.doc_id: r.kept for r in judge_quality(docs_frame(spark, texts, source=source)).collect()}
    assert kept[502] and not kept[500]


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "site", "mine", 5)], "doc_id long, text string, source string, words string, lines int")
    row = judge_quality(docs).first()
    assert (row.words, row["lines"], row.n_words) == ("mine", 5, 2)


def test_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_any_other_column_comes_through(spark):
    docs = docs_frame(spark, {1: "one two", 2: None}).selectExpr(
        "*", "doc_id AS _words", "'x' AS _text", "0 AS _lines", "'old' AS host_rate", "'old' AS n_words", "7 AS _row")
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i: (r._words, r._text, r._lines, r._row, r.n_words, r.kept) for i, r in rows.items()} == {
        1: (1, "x", 0, 7, 2, False), 2: (2, "x", 0, 7, 0, False)}
    assert all(isinstance(r.host_rate, float) for r in rows.values())
