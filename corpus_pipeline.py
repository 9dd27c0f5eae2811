"""Prepares a table of documents for training: cleaned, deduplicated, packed.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns it was given; the last returns the packed pieces. ``run``
writes every stage's result before the next one reads it, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.llm.common import table, text_crc32, written
from trendwise.llm.decontamination import find_benchmark_items
from trendwise.llm.line_dedup import remove_repeated_passages
from trendwise.llm.packing import pack_documents
from trendwise.llm.queries import SIMHASH_RADIUS, SIMHASH_SHINGLE
from trendwise.llm.simhash import near_duplicates
from trendwise.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    model = train_toxicity(docs, table(spark, folder, "labels"), learn=text_crc32("doc_id") % 4 != 2)
    return score_toxicity(docs, model, score="_toxicity", predicted="_toxic").where("_toxic = 0").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, removed="_removed")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows that repeat a document's id are that document; rows without an id stay.
    """
    copies = near_duplicates(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
