"""Toxicity scores learned from confirmed toxic and unlabelled text.

Only some documents carry labels, and text without a label is not known to be
clean. The classifier is therefore trained with the non-negative
positive-unlabelled risk: the loss of unlabelled text taken as clean, less the
share that its hidden toxic part accounts for, never letting that difference
fall below zero. The model is linear over the words of a text and their
beginnings, so a family of inflected insults is learned together. Scripts that
put no spaces between words are read as short character sequences instead.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import hash_share, written

_WORD = re.compile(r"\w+")
_BUCKETS = 1 << 20
_PREFIXES = (4, 5, 6)
#: Thai, Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
                       "\U00020000-\U0003ffff]+")
_SEQUENCES = (1, 2, 3, 4)
_SEQUENCE_MARK = "~"
_REMEMBERED_WORDS = 500_000


def _words(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the marked character sequences of scripts without spaces."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    if not text.isascii():
        for run in _UNSPACED.findall(text):
            words.update(_SEQUENCE_MARK + run[at:at + n] for n in _SEQUENCES for at in range(len(run) - n + 1))
    return words


def _word_features(word: str) -> list[int]:
    """Hashed features of one of a text's ``_words``: itself and, unless it is a character sequence, its beginnings."""
    parts = [word] if word[0] == _SEQUENCE_MARK else ["=" + word, *(word[:n] for n in _PREFIXES if len(word) > n)]
    return [zlib.crc32(part.encode("utf-8", "replace")) % _BUCKETS for part in parts]


def text_features(text: str | None) -> np.ndarray:
    """Features of the distinct words of a whole text, once per word that has them."""
    return np.array(sorted(f for word in _words(text) for f in _word_features(word)), dtype=np.int32)


@dataclass
class ToxicityModel:
    """Linear weights of features; a text's score adds up its distinct words."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        """A function from texts to scores that remembers recent words."""
        known: dict[str, float] = {}
        weights, bias = self.weights, self.bias

        def score(texts: pd.Series) -> pd.Series:
            sums = []
            for text in texts:
                total = bias
                for word in _words(text):
                    worth = known.get(word)
                    if worth is None:
                        if len(known) >= _REMEMBERED_WORDS:
                            known.clear()
                        worth = known[word] = sum(weights.get(f, 0.0) for f in _word_features(word))
                    total += worth
                sums.append(total)
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30))))

        return score


def telling_features(sample: DataFrame, positive: int, unlabelled: int, min_lift: float = 3.0, min_evidence: float = 7.0
                     ) -> list[int]:
    """Features that set toxic texts apart, from a ``sample`` of (positive, features).

    They are ``min_lift`` times as frequent in toxic as in unlabelled text, and
    chance hardly explains that: the log-likelihood ratio against the
    unlabelled rate reaches ``min_evidence``.
    """
    counts = sample.select("positive", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").agg(
        F.count_if("positive").alias("found"), F.count_if(~F.col("positive")).alias("elsewhere"))
    expected = (F.col("elsewhere") + 1) * (positive / max(1, unlabelled))
    evidence = F.col("found") * F.log(F.col("found") / expected) - (F.col("found") - expected)
    return sorted(row["feature"] for row in counts.where(
        (F.col("found") >= min_lift * expected) & (evidence >= min_evidence)).select("feature").collect())


def fit_non_negative_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, chosen: list[int],
                        penalty: float = 1e-4, steps: int = 400, rate: float = 0.05) -> ToxicityModel:
    """Trains on toxic and unlabelled texts, each given as positions in the ``chosen`` features.

    ``prior`` is the toxic share of all text. Without toxic examples every text
    scores the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    log_odds = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled or not chosen:
        return ToxicityModel({}, log_odds)
    texts = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(texts)), [len(c) for c in texts])
    col = np.concatenate(texts).astype(np.int64)
    n_pos, n_all = len(positive), len(texts)

    weights, bias = np.zeros(len(chosen)), log_odds
    first, second, bias_first, bias_second = np.zeros(len(chosen)), np.zeros(len(chosen)), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = np.clip(np.bincount(row, weights[col], minlength=n_all) + bias, -30, 30)
        # The loss of taking a text as clean is its score, that of taking it as toxic the rest up
        # to one. Bounded losses keep a prior that is somewhat off from inflating all scores.
        score = 1 / (1 + np.exp(-margin))
        clean_risk = score[n_pos:].mean() - prior * score[:n_pos].mean()
        slope = score * (1 - score)
        slope[:n_pos] *= prior / n_pos
        slope[n_pos:] /= n_all - n_pos
        if clean_risk >= 0:
            slope[:n_pos] *= -2
        else:   # step back from the overfitted part
            slope[n_pos:] *= -1
        gradient = np.bincount(col, slope[row], minlength=len(chosen)) + penalty * weights
        bias_gradient = float(slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        bias_first = 0.9 * bias_first + 0.1 * bias_gradient
        bias_second = 0.999 * bias_second + 0.001 * bias_gradient ** 2
        scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        weights -= scale * first / (np.sqrt(second) + 1e-8)
        bias -= scale * bias_first / (np.sqrt(bias_second) + 1e-8)
    return ToxicityModel(dict(zip(chosen, weights.tolist())), float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, max_positive: int = 3000,
                   max_unlabelled: int = 6000, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fits the model on a bounded sample of the rows of ``docs`` for which ``learn`` holds.

    Toxic examples are rows whose label is 1; unlabelled text is any row, read
    without its label. The class prior is the toxic share of the labelled rows.
    About ``max_positive`` and ``max_unlabelled`` texts are used, chosen by a
    hash of their id. Rows without an id or a text take no part.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max("toxic").alias("toxic"))
    pool = docs.where(learn & F.col(doc_id).isNotNull())
    n = pool.select(F.count(F.lit(1))).first()[0]
    counts = pool.select(doc_id).join(known, doc_id).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.expr("int(toxic = 1)")).alias("toxic")).first()
    prior = (counts["toxic"] or 0) / max(1, counts["n"])

    def drawn(rows: DataFrame, wanted: int, available: int, salt: int) -> DataFrame:
        return rows.where(hash_share(F.lit(salt), doc_id) < wanted / max(1, available))

    features = F.pandas_udf(lambda texts: texts.map(text_features), "array<int>")
    toxic_ids = drawn(known.where("toxic = 1"), max_positive, counts["toxic"] or 0, 1).select(doc_id)
    positive = pool.where(F.col(text).isNotNull()).join(toxic_ids, doc_id, "left_semi").select(
        F.lit(True).alias("positive"), features(text).alias("features"))
    unlabelled = drawn(pool.where(F.col(text).isNotNull()), max_unlabelled, n, 2).select(
        F.lit(False).alias("positive"), features(text).alias("features"))
    # Copies of an example count once.
    sample = written(positive.dropDuplicates(["features"]).union(unlabelled), "toxicity-sample")
    size = sample.agg(F.count_if("positive").alias("positive"), F.count_if(~F.col("positive")).alias("unlabelled")).first()
    if not size["positive"]:
        return fit_non_negative_pu([], [], prior, [])
    chosen = telling_features(sample, size["positive"], size["unlabelled"])
    place = np.full(_BUCKETS, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))

    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda found: (at := place[found.astype(np.int64)])[at >= 0])

    # Only what the model can use reaches the driver.
    small = sample.select("positive", F.pandas_udf(places, "array<int>")("features").alias("places")).toPandas()
    return fit_non_negative_pu(small["places"][small["positive"]].tolist(), small["places"][~small["positive"]].tolist(),
                               prior, chosen)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text",
                   score: str = "score", predicted: str = "predicted") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each whole text.

    Null and empty texts get the score of a text without any words. Existing
    columns of these names are replaced.
    """
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from map(model.scorer(), batches)

    return docs.withColumn(score, F.pandas_udf(rate, "double")(F.col(text))).withColumn(
        predicted, (F.col(score) >= threshold).cast("int"))
