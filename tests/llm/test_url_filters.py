import random

import pytest

from trendwise.llm.url_filters import UrlRule, WildcardAutomaton, judge_urls

RULES = (UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
         UrlRule("block", "net", "/es/"))


def glob(pattern: str, text: str) -> bool:
    """Plain recursive matching, as the expected result."""
    if pattern.startswith("**"):
        return any(glob(pattern[2:], text[i:]) for i in range(len(text) + 1))
    if pattern.startswith("*"):
        return any("/" not in text[:i] and glob(pattern[1:], text[i:]) for i in range(len(text) + 1))
    if not pattern or not text:
        return pattern == text
    return pattern[0] == text[0] and glob(pattern[1:], text[1:])


def test_automaton_equals_recursive_matching():
    rng = random.Random(1)
    patterns = ["", "*", "**", "a*b", "*a/**", "**ab*", "é*"] + [
        "".join(rng.choice(["a", "b", "/", "*", "**", "ab"]) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    patterns = [p.replace("***", "**").replace("***", "**") for p in patterns]
    texts = ["", "é/a"] + ["".join(rng.choice("ab/") for _ in range(rng.randint(1, 9))) for _ in range(200)]
    automaton = WildcardAutomaton(patterns)
    assert automaton.words > 1
    hits = automaton.match(texts)
    for i, text in enumerate(texts):
        for j, pattern in enumerate(patterns):
            assert hits[i, j] == glob(pattern, text), (pattern, text)


@pytest.mark.parametrize("url, expected", [
    ("https://Example.COM/en/1?x=/fr/#y", ("example.com", "/en/1", "example.com/en/", "block")),
    ("http://a.www.example.com/en/", ("a.www.example.com", "/en/", "www.example.com/en/", "allow")),
    ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
    ("http://a.org/x.com/", ("a.org", "/x.com/", None, "allow")),
    ("http://com", ("com", "", None, "allow")),
    ("ftp://b.net/es/?u=http://c.com/", ("b.net", "/es/", "net/es/", "block")),
    ("b.net/es/", ("", "", None, "allow")),
    ("http://b.net/" + "x" * 5000 + "/es/", ("b.net", "/" + "x" * 5000 + "/es/", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_rules(spark, url, expected):
    row = judge_urls(spark.createDataFrame([(1, url, "kept")], "page_id long, url string, other string"), RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == expected
    assert row.other == "kept"


def test_no_rows_and_no_rules(spark):
    schema = "page_id long, url string, rule string"
    assert judge_urls(spark.createDataFrame([], schema), RULES).count() == 0
    row = judge_urls(spark.createDataFrame([(1, "http://a.com/", "old")], schema), []).first()
    assert row.rule is None and row.verdict == "allow"
