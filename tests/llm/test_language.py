import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.frames import docs_frame
from trendwise.llm.language import codewords, identify_languages, ngram_profile, train_languages

# Invented languages: each has syllables of its own besides common ones.
SYLLABLES = {"aa": "ka to mi ra", "bb": "sch ung ein ber", "cc": "ção nh os ar", "dd": "ый ст на ко", "ee": "llw ydd gwy ar",
             "ff": "zsö ben ka meg", "gg": "ij oe ka ver", "hh": "ının lar bir ka"}


def text(lang: str, seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(count))


@pytest.mark.parametrize("languages", [["aa", "bb"], ["aa", "bb", "cc", "dd"], list(SYLLABLES)])
def test_held_out_accuracy(spark, languages):
    texts = {i: text(languages[i % len(languages)], i, 5 + i % 60) for i in range(600)}
    lang = {i: languages[i % len(languages)] for i in texts} | {9000: None, 9001: None, 9002: "aa", 9003: None}
    texts |= {9000: None, 9001: "12 -- !", 9002: "", 9003: text("bb", 1, 3).upper() + "!!"}
    docs = docs_frame(spark, texts, lang=lang)
    found = identify_languages(docs, train_languages(docs, learn=F.col("doc_id") % 5 != 0))
    rows = {r.doc_id: r for r in found.collect()}
    held_out = [i for i in range(0, 600, 5)]
    assert sum(rows[i].lang_pred == lang[i] for i in held_out) >= 0.97 * len(held_out)
    assert [rows[i].lang_pred for i in (9000, 9001, 9002, 9003)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_codewords_are_apart():
    for classes in (2, 3, 6, 7, 30):
        code = codewords(classes)
        apart = min((a != b).sum() for i, a in enumerate(code) for b in code[:i])
        assert apart >= code.shape[1] / 4


def test_profile_ignores_case_and_symbols():
    assert np.array_equal(ngram_profile("Ab, cd"), ngram_profile("  ab--CD 12"))
    assert ngram_profile("3 + 4") is None


def test_one_or_no_language(spark):
    docs = docs_frame(spark, {1: "ka to", 2: "mi ra"})
    assert identify_languages(docs, train_languages(docs, F.lit(True))).first().lang_pred == "en"
    assert identify_languages(docs, train_languages(docs, F.lit(False))).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), train_languages(docs, F.lit(True))).count() == 0


def test_very_common_languages_stay_in_the_model(spark):
    """A few texts are drawn from each language however many it has."""
    docs = spark.range(40_000_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "ka to mi ra").otherwise("sch ung ein ber").alias("text"),
        F.when(F.col("id") % 2 == 0, "aa").otherwise("bb").alias("lang"))
    assert train_languages(docs, F.lit(True), per_language=15).languages == ["aa", "bb"]


def test_many_languages_share_a_bounded_sample(spark):
    """Each of eight languages learns from about 25 of its 75 texts."""
    languages = list(SYLLABLES)
    lang = {i: languages[i % 8] for i in range(600)}
    docs = docs_frame(spark, {i: text(lang[i], i, 40) for i in lang}, lang=lang)
    rows = identify_languages(docs, train_languages(docs, F.lit(True), max_texts=200)).collect()
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) >= 0.97 * len(rows)
