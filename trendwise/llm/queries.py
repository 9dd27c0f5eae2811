"""The corpus operators applied to whole tables, with production parameters.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.llm.alignment import align_tokenizers
from trendwise.llm.common import table, text_crc32
from trendwise.llm.decontamination import find_benchmark_items
from trendwise.llm.host_quality import judge_quality
from trendwise.llm.language import identify_languages, train_languages
from trendwise.llm.line_dedup import remove_repeated_passages
from trendwise.llm.main_text import learn_weights, main_texts
from trendwise.llm.packing import pack_documents
from trendwise.llm.sharding import text_size, write_shards
from trendwise.llm.simhash import near_duplicates
from trendwise.llm.toxicity import score_toxicity, train_toxicity
from trendwise.llm.url_filters import UrlRule, judge_urls
from trendwise.llm.warc import read_archives, write_archives
from trendwise.settings import new_run_dir

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SIMHASH_SHINGLE = 3
SIMHASH_RADIUS = 2


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text, without menus, adverts, notices and comments."""
    pages = table(spark, folder, "pages")
    return main_texts(pages, learn_weights(pages)).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), capacity=1024, end_id=0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out quarter."""
    docs, held_out = table(spark, folder, "documents"), text_crc32("doc_id") % 4 == 2
    model = train_toxicity(docs, table(spark, folder, "labels"), learn=~held_out)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its text and host are good enough."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that an earlier one has."""
    return remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_duplicates(table(spark, folder, "documents"), SIMHASH_SHINGLE, SIMHASH_RADIUS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned outside the held-out fifth."""
    docs, held_out = table(spark, folder, "documents"), text_crc32("doc_id") % 5 == 0
    return identify_languages(docs.select("doc_id", "text"), train_languages(docs, learn=~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives, repeated payloads as revisits, and lists the records read back."""
    path = new_run_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, and the URL rule that allows or blocks it."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", F.col("host"), "path", "rule", "verdict")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, how often their tokens are linked in all, and a digest of the groups."""
    digest = align_tokenizers(table(spark, folder, "documents"), keep=lambda groups: F.when(groups == "", groups).otherwise(
        F.sha2(groups, 256)))
    return digest.withColumnRenamed("groups", "groups_sha256")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Writes every document to one of 16 shards of near-equal bytes and lists where it lies."""
    stored = write_shards(table(spark, folder, "documents"), new_run_dir(spark, "shards"), shards)
    return stored.select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
