"""Ingest of raw log lines and topic records, and their quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.operators.profiling import line_quality, partition_progress
from trendwise.settings import new_run_dir
from trendwise.sources import kafka, lines
from trendwise.sources.tables import behavior_lines, behavior_topic, table_path


def ingest_lines(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Run the line ingest job on ``behavior_lines`` and return the events table.

    Events and rejects are written below a fresh folder of the shared
    checkpoint location; without quarantine the first rejected line fails it.
    """
    run = new_run_dir(spark, "ingest_lines")
    return lines.run_line_ingest(spark, table_path(folder, "behavior_lines"), run, quarantine=quarantine).events


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parsing rejects, with the first failing field."""
    return lines.ingest_lines(behavior_lines(spark, folder)).rejects


def line_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw log file: lines, accepted, rejected, views and event-time range."""
    return line_quality(lines.parse_lines(behavior_lines(spark, folder)))


def run_record_ingest(spark: SparkSession, records: DataFrame, output: str) -> lines.LineIngest:
    """Batch job: decode topic records; write accepted events and quarantined records in one pass."""
    parsed = lines.parse_lines(kafka.decode_records(records))
    rows = lines.ingest_rows(parsed, kafka.INGEST_KEYS, extra=[F.col("broker_time")])
    rows.write.partitionBy("table").mode("errorifexists").parquet(output)
    return lines.read_ingest(parsed.sparkSession, kafka.INGEST_KEYS, kafka.INGEST_KEYS_SCHEMA, output, kafka.BROKER_SCHEMA)


def ingest_kafka_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the record ingest job on ``behavior_topic`` and return the events table."""
    run = new_run_dir(spark, "ingest_kafka_records")
    return run_record_ingest(spark, behavior_topic(spark, folder), run).events


def kafka_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records whose value is rejected, with the first failing field."""
    return kafka.rejected_records(behavior_topic(spark, folder))


def kafka_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: offset range, records, accepted and latest times."""
    return partition_progress(lines.parse_lines(kafka.decode_records(behavior_topic(spark, folder))))
