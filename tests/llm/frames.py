"""Small made-up tables for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(count)]


def docs_frame(spark, texts: dict, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i, "en"), columns.get("source", {}).get(i, "site"), len(t or ""))
            for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)
