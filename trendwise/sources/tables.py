"""Explicit schemas and readers for the tables the jobs consume.

Every reader passes the schema it expects, so a Parquet scan reads only the
columns a query uses (column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.settings import new_run_dir

# Typed events as landed by the collectors.
BEHAVIOR_LOG_SCHEMA = ("user_id bigint, item_id bigint, category_id int, "
                       "behavior string, epoch_s bigint")
# Raw text lines of hourly log files.
BEHAVIOR_LINES_SCHEMA = ("file_name string, line_no bigint, file_mtime timestamp, "
                         "value string")
# Records of a Kafka topic, in the Kafka source's shape.
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
# Per-batch partial view counts written by an upstream counting job.
VIEW_COUNTS_PARTIAL_SCHEMA = ("batch_id bigint, item_id bigint, window_end timestamp, "
                              "cnt bigint")
# A published top-N ranking, one version per window and publication time.
PUBLISHED_TOP_ITEMS_SCHEMA = ("window_end timestamp, row_num int, item_id bigint, "
                              "cnt bigint, published_at timestamp")
# Web pages of shop sites as fetched by a crawler.
SITE_PAGES_SCHEMA = "page_id bigint, url string, html string"

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG_SCHEMA,
    "behavior_lines": BEHAVIOR_LINES_SCHEMA,
    "behavior_topic": TOPIC_SCHEMA,
    "view_counts_partial": VIEW_COUNTS_PARTIAL_SCHEMA,
    "published_top_items": PUBLISHED_TOP_ITEMS_SCHEMA,
    "site_pages": SITE_PAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (Parquet) from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table. Unlike one made from a Python list, it starts no Python workers where it is read."""
    return spark.range(0).select(F.from_json(F.lit(None).cast("string"), schema).alias("_row")).select("_row.*")


def stored(df: DataFrame, job: str, reader: SparkSession | None = None) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Every reader then sees the same rows, and a lost executor costs no
    recomputation of what led to them. ``reader`` is the session that goes on with
    them, if not that of ``df``: a stream's own session plans without adaptive execution.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_log")


def behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_lines")


def behavior_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_topic")


def view_counts_partial(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "view_counts_partial")


def published_top_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_top_items")
