import random

from tests.llm.frames import docs_frame, words
from trendwise.llm.line_dedup import cut_runs, remove_repeated_passages


def cleaned(spark, texts):
    return {r.doc_id: r for r in remove_repeated_passages(docs_frame(spark, texts)).collect()}


def test_passages_anywhere_in_a_line(spark):
    rng, texts, expected = random.Random(8), {}, {}
    passages = [words(900 + i, 51 + 17 * i) for i in range(6)]
    for i in range(60):
        passage, head, tail = passages[i % 6], words(2 * i, rng.randint(0, 90)), words(2 * i + 1, rng.randint(0, 90))
        glue = " " if i % 2 else "\n"
        texts[i] = glue.join([*head, *passage, *tail])
        expected[i] = texts[i].split() if i < 6 else head + tail
    rows = cleaned(spark, texts)
    for i in texts:
        got = rows[i].text.split()
        assert got == expected[i], i
        assert rows[i].removed_words == len(texts[i].split()) - len(got)
        if i < 6:
            assert rows[i].text == texts[i]


def test_an_earlier_part_of_a_passage_saves_no_copy(spark):
    """The first of three documents has 49 words of the passage, the others have it in full."""
    texts, heads = {}, {}
    for i in range(0, 120, 3):
        passage = words(5000 + i, 55)
        for k, part in enumerate((passage[3:52], passage, passage)):
            heads[i + k] = words(9000 + i + k, 40)
            texts[i + k] = " ".join(heads[i + k] + part + words(7000 + i + k, 40))
    rows = cleaned(spark, texts)
    for i in texts:
        expected = " ".join(heads[i] + words(7000 + i, 40)) if i % 3 == 2 else texts[i]
        assert rows[i].text == expected, i


def test_copies_may_come_from_several_documents(spark):
    """Each deleted window has an earlier copy, and every window without one stays."""
    rng, texts, expected, seen = random.Random(6), {}, {}, set()
    passages = [words(300 + i, 150) for i in range(4)]
    for i in range(80):
        text = []
        for _ in range(3):
            passage, at = rng.choice(passages), rng.randint(0, 90)
            text += passage[at:at + rng.randint(20, 140)] + words(1000 + 7 * i + len(text), rng.randint(1, 30))
        copied = set()
        windows = [tuple(text[at:at + 50]) for at in range(len(text) - 49)]
        for at, window in enumerate(windows):
            if window in seen:
                copied.update(range(at, at + 50))
            seen.add(window)
        texts[i], expected[i] = " ".join(text), " ".join(w for at, w in enumerate(text) if at not in copied)
    rows = cleaned(spark, texts)
    assert {i: r.text for i, r in rows.items()} == expected


def test_a_text_of_one_word_keeps_its_first_passage(spark):
    rows = cleaned(spark, {1: "la " * 400, 2: "la " * 60})
    assert rows[1].text.split() == ["la"] * 50 and rows[2].text == ""


def test_shorter_runs_and_clean_texts_stay(spark):
    shared = words(1, 45)
    texts = {i: " ".join(words(100 + i, 60) + shared + words(200 + i, 60)) for i in range(20)}
    rows = cleaned(spark, texts)
    assert {i: r.text for i, r in rows.items()} == texts


def test_whole_copies_and_repeats_within_a_text(spark):
    long = " ".join(words(3, 5000))
    twice = " ".join(words(4, 70))
    texts = {1: long, 2: long, 3: f"{twice}\nmiddle\n{twice}", 4: None, 5: "", 6: " \n"}
    rows = cleaned(spark, texts)
    assert rows[1].text == long and rows[2].text == "" and rows[2].removed_words == 5000
    assert rows[3].text == f"{twice}\nmiddle"
    assert (rows[4].text, rows[5].text, rows[6].text) == (None, "", " \n")
    assert rows[1].source == "site"


def test_repeated_and_missing_rows(spark):
    text = " ".join(words(5, 80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.text for r in remove_repeated_passages(docs).collect()] == [text] * 3
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_cut_runs_joins_runs_of_one_place():
    run = dict(source=1, shift=5)
    text = " ".join(map(str, range(100)))
    runs = [run | dict(start=10, end=40), run | dict(start=35, end=70), dict(source=2, shift=0, start=0, end=9)]
    assert cut_runs(text, runs, 50) == (" ".join(map(str, [*range(10), *range(70, 100)])), 60)
    assert cut_runs(text, runs[:1], 50) == (text, 0)


def test_columns_of_any_name_come_through(spark):
    passage = " ".join(words(21, 60))
    docs = docs_frame(spark, {1: passage, 2: passage + " end"}).selectExpr(
        "*", "doc_id AS _runs", "'x' AS _run_doc", "1 AS _cut", "2 AS _row", "'old' AS removed_words")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert {i: (r._runs, r._run_doc, r._cut, r._row, r.removed_words) for i, r in rows.items()} == {
        1: (1, "x", 1, 2, 0), 2: (2, "x", 1, 2, 60)}
    assert rows[2].text.strip() == "end"
