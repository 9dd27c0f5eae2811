"""Text quality rules judged together with the host a document comes from.

Every document is measured once, on its whole text. Rule failures are counted
per host, and each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves, so that a host with three
documents is not condemned by two of them. Host verdicts then return to the
documents. Everything runs as DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import written

#: ASCII white space; words are the stretches between it.
_SPACE = r"[\\x20\\x09-\\x0D]+"

# Words in three-word windows that occur twice or more. A window's key holds its
# hash above and its position below, so one sort of plain longs brings equal
# windows together in order; neighbours with equal hashes are compared word by
# word. One-element arrays bind intermediate values, so each is computed once.
_REPEATED_WORDS = """
CASE WHEN size(_words) < 4 THEN 0L ELSE
transform(array(_words), w ->
 transform(array(length(bin(size(w)))), b ->
  transform(array(sort_array(transform(sequence(0, size(w) - 3), i ->
      shiftleft(shiftright(xxhash64(get(w, i), get(w, i + 1), get(w, i + 2)), b), b) | i))), keys ->
   transform(array(sort_array(transform(filter(keys, (k, j) ->
       (shiftright(k, b) = shiftright(get(keys, j - 1), b)
        AND {same_before})
       OR (shiftright(k, b) = shiftright(get(keys, j + 1), b)
        AND {same_after})), k -> {k}))), found ->
    aggregate(transform(found, (p, j) -> least(3, coalesce(get(found, j + 1) - p, 3))), 0L, (a, x) -> a + x)
   )[0])[0])[0])[0] END"""


def _position(key: str) -> str:
    return f"int({key} & (shiftleft(1L, b) - 1))"


def _same(other: str) -> str:
    return " AND ".join(
        f"get(w, {_position('k')} + {i}) = get(w, {_position(f'get(keys, {other})')} + {i})" for i in range(3))


REPEATED_WORDS_SQL = _REPEATED_WORDS.format(same_before=_same("j - 1"), same_after=_same("j + 1"), k=_position("k"))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds word, symbol, repeated-line and repeated-window counts of ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words``, all long. A null text counts as empty. Existing
    columns of these names are replaced; all others stay.
    """
    split = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumns({
        "_words": F.expr(f"array_remove(split(_text, '{_SPACE}'), '')"),
        "_lines": F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"),
    })
    measured = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(REPEATED_WORDS_SQL).cast("long"),
    })
    added = [name for name in measured.columns if name not in split.columns]
    return measured.select(*[F.col("_row").getField(name).alias(name) for name in docs.columns if name not in added], *added)


def host_rates(measured: DataFrame, failed: str = "failed", host: str = "source") -> DataFrame:
    """One row per host: documents, failures and the shrunk failure rate.

    The beta prior has the mean of all documents and the variance between hosts
    (method of moments); hosts that vary no more than chance get a prior worth
    as many documents as there are in all. Documents without a host are left out.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col(failed).cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    spread = hosts.agg(
        F.try_divide(F.sum("host_failures"), F.sum("host_docs")).alias("mean"),
        F.sum("host_docs").alias("docs"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("host_docs") * rate * rate).alias("square"))
    mean = F.col("mean")
    # Between-host variance: what is left after the sampling variance within hosts.
    seen = F.try_divide(F.col("square"), F.col("docs")) - mean * mean
    chance = mean * (1 - mean) * F.try_divide(F.col("hosts"), F.col("docs"))
    weight = F.when(seen > chance, F.least(mean * (1 - mean) / (seen - chance), F.col("docs").cast("double"))
                    ).otherwise(F.col("docs").cast("double"))
    prior = spread.select(mean.alias("prior_mean"), weight.alias("prior_weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        host, "host_docs", "host_failures",
        ((F.col("host_failures") + F.col("prior_mean") * F.col("prior_weight"))
         / (F.col("host_docs") + F.col("prior_weight"))).alias("host_rate"))


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbols_per_word: float = 0.1,
    max_dup_line_share: float = 0.5,
    trusted_rate: float = 0.01,
    blocked_rate: float = 0.8,
) -> DataFrame:
    """Adds the text measures, ``base_failed``, ``failed``, ``host_rate`` and ``kept``.

    ``base_failed`` marks texts that are too short or repeat themselves; they
    are never kept. ``failed`` adds texts full of symbols or repeated lines.
    Hosts whose shrunk failure rate reaches ``blocked_rate`` lose all their
    documents, those below ``trusted_rate`` keep documents that fail only the
    softer rules, and all others lose the documents that fail. A document
    without a host is judged by its own text, and null and empty texts fail.
    Rows come back one for one; the text column itself is not returned, and
    existing columns with the names of added ones are replaced.
    """
    measured = text_measures(docs, text).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    measured = measured.withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
        | (F.col("n_dup_lines") > max_dup_line_share * F.col("n_lines")))
    measured = written(measured.drop(text, "host_rate"), "text-measures")
    # A table of known size: few hosts are broadcast, many are shuffled and a large host split.
    rates = written(host_rates(measured, host=host).select(host, "host_rate"), "host-rates")
    judged = measured.join(rates, host, "left")
    rate = F.coalesce(F.col("host_rate"), F.lit((trusted_rate + blocked_rate) / 2))
    return judged.withColumn("kept", ~F.col("base_failed") & (rate < blocked_rate)
                             & (~F.col("failed") | (rate < trusted_rate)))
