"""Language identification with error-correcting output codes.

Every language gets a codeword. One binary classifier per code bit, over hashed
letter n-grams of the whole text, predicts that bit; the language whose
codeword costs the least loss wins, each bit weighted by how well it is
learned. A few wrong bits are thus corrected by the others, and a small lead
over the second codeword marks an ambiguous text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import hash_share

_BUCKETS = 1 << 12
_CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter n-grams (1 to 3), or None if the text has no letter.

    Case is ignored and every stretch of other characters is one space. Long
    texts are counted in parts, so memory stays bounded.
    """
    counts, letters = np.zeros(_BUCKETS), 0
    for at in range(0, len(text or ""), _CHARS_AT_ONCE):
        points = np.frombuffer(text[at:at + _CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), dtype="<u4")
        is_letter = _letters()[points]
        letters += int(is_letter.sum())
        points = np.where(is_letter, points, np.uint32(32))
        after_letter = np.append(False, is_letter[:-1])
        code = np.concatenate(([32], points[is_letter | after_letter], [32] * bool(is_letter[-1]))).astype(np.uint32)
        pair = code[:-1] * np.uint32(0x01000193) ^ code[1:]
        triple = pair[:-1] * np.uint32(0x01000193) ^ code[2:]
        for grams in (code[1:-1], pair, triple):
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=_BUCKETS)
    return np.sqrt(counts / counts.sum()).astype(np.float32) if letters else None


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """A matrix of -1 and 1, one row per class and one column per binary task.

    Up to six classes get every way to split them in two; more classes get the
    best separated of several random codes.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = np.arange(1, 2 ** (classes - 1))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    random, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    codes = [np.where(random.random((classes, bits)) < 0.5, 1.0, -1.0) for _ in range(200)]
    return min(codes, key=lambda c: np.max(c @ c.T - 2 * bits * np.eye(classes)) + bits * np.any(abs(c.sum(0)) == classes))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray        # languages x bits
    weights: np.ndarray     # n-gram buckets x bits
    bias: np.ndarray
    trust: np.ndarray       # per bit
    min_lead: float = 0.2

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``ambiguous`` of each text."""
        result = []
        for text in texts:
            profile = ngram_profile(text)
            if profile is None or not self.languages:
                result.append((UNDETERMINED, 0.0, True))
                continue
            margins = profile @ self.weights + self.bias
            losses = np.logaddexp(0, -self.code * margins) @ self.trust
            shares = np.exp(losses.min() - losses)
            shares /= shares.sum()
            best = int(losses.argmin())
            lead = shares[best] - np.delete(shares, best).max(initial=0)
            result.append((self.languages[best], float(shares[best]), bool(lead < self.min_lead)))
        return pd.DataFrame(result, columns=["lang_pred", "score", "ambiguous"])


def fit_codes(profiles: np.ndarray, languages: np.ndarray, steps: int = 150, rate: float = 0.5, penalty: float = 1e-5
              ) -> LanguageModel:
    """Fits one logistic classifier per code bit; every language weighs the same."""
    names = sorted(set(languages.tolist()))
    code = codewords(len(names))
    row = np.searchsorted(names, languages)
    share = (1 / np.bincount(row, minlength=len(names)) / max(1, len(names)))[row][:, None] if len(names) else row
    weights, bias = np.zeros((_BUCKETS, code.shape[1]), dtype=np.float32), np.zeros(code.shape[1], dtype=np.float32)
    if len(names) < 2:
        return LanguageModel(names, code, weights, bias, np.ones(code.shape[1]))
    target = code[row]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margins = profiles @ weights + bias
        slope = (-target * share / (1 + np.exp(np.clip(target * margins, -30, 30)))).astype(np.float32)
        gradient = profiles.T @ slope + penalty * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        weights -= scale * first / (np.sqrt(second) + 1e-8)
        bias -= rate * slope.sum(axis=0)
    right = (share * (np.sign(profiles @ weights + bias) == target)).sum(axis=0)
    trust = np.clip(2 * right - 1, 0.01, None)
    return LanguageModel(names, code, weights, bias, trust / trust.mean())


def train_languages(docs: DataFrame, learn: Column, per_language: int = 800, max_texts: int = 20_000, doc_id: str = "doc_id",
                    text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fits the model on about ``per_language`` texts of each language among the rows where ``learn`` holds.

    With many languages each gets an equal part of ``max_texts``, which bounds the driver's memory: a text takes
    16 KB there, twice while the sample arrives.

    Rows without a language, or with a text without letters, take no part.
    """
    pool = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {row[lang]: row["count"] for row in pool.groupBy(lang).count().collect()}
    if not counts:
        return fit_codes(np.zeros((0, _BUCKETS), dtype=np.float32), np.array([], dtype=object))
    per_language = min(per_language, max_texts / len(counts))
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, float(per_language / n))])
    drawn = pool.where(hash_share(doc_id) < F.element_at(shares, F.col(lang)))

    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (p := ngram_profile(t)) is None else p.tobytes())

    sample = drawn.select(F.col(lang).alias("lang"), F.pandas_udf(profile, "binary")(text).alias("profile")).where(
        "profile IS NOT NULL").toPandas()
    profiles = np.frombuffer(b"".join(sample["profile"]), dtype=np.float32).reshape(-1, _BUCKETS)
    return fit_codes(profiles, sample["lang"].to_numpy(dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0. Existing
    columns of these names are replaced.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    found = docs.withColumn("_found", F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")(text))
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("lang_pred", "score", "ambiguous")}).drop("_found")
