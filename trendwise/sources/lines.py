"""Ingest of raw event lines into typed events, with a rejects table.

By default a rejected line fails the job (the first one found raises). In
quarantine mode rejected lines are set aside with the first failing field and
the job goes on. Parsing is a projection, so it runs in whole-stage codegen
and scales with the number of input partitions; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendwise.functions.parsing import event_columns, guard_accepted, parse_event_text
from trendwise.sources.tables import BEHAVIOR_LINES_SCHEMA, stored


def parse_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Add the parsed struct ``_event`` (typed fields and ``reason``) to ``lines``."""
    return lines.withColumn("_event", parse_event_text(F.col(text)))


def accepted(parsed: DataFrame, keys: list[str], extra: list[Column] | None = None,
             quarantine: bool = True, label: Column | None = None) -> DataFrame:
    """Typed events of accepted lines, carrying ``keys`` first.

    Without quarantine no row is filtered; instead the ``behavior`` column is
    guarded so that the first rejected line raises an error naming it.
    """
    keep = [F.col(k) for k in keys]
    if quarantine:
        columns = keep + event_columns("_event") + (extra or [])
        return parsed.where(F.col("_event.reason").isNull()).select(*columns)
    if label is None:
        label = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    behavior = guard_accepted(F.col("_event.reason"), F.col("_event.behavior"), label)
    return parsed.select(*keep, *event_columns("_event", behavior), *(extra or []))


def rejected(parsed: DataFrame, keys: list[str], text: Column | str = "value",
             extra: list[Column] | None = None) -> DataFrame:
    """Rejected lines with ``keys``, their text and ``reason``."""
    text = F.col(text) if isinstance(text, str) else text
    return (parsed.where(F.col("_event.reason").isNotNull())
            .select(*[F.col(k) for k in keys], text.alias("value"),
                    F.col("_event.reason").alias("reason"), *(extra or [])))


LINE_KEYS = ["file_name", "line_no"]
LINE_KEYS_SCHEMA = "file_name string, line_no bigint"


@dataclass
class LineIngest:
    """Accepted events and rejected lines of a table of raw log lines."""

    events: DataFrame
    rejects: DataFrame


def ingest_lines(lines: DataFrame, quarantine: bool = True) -> LineIngest:
    """Split raw lines (``file_name, line_no, value``) into events and rejects."""
    parsed = parse_lines(lines)
    return LineIngest(
        events=accepted(parsed, LINE_KEYS, quarantine=quarantine),
        rejects=rejected(parsed, LINE_KEYS),
    )


def read_lines(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Raw lines at ``path``: a Parquet table of lines, or plain-text log files (``text``)."""
    if input_format == "text":
        return read_text_lines(spark, path)
    return spark.read.schema(BEHAVIOR_LINES_SCHEMA).parquet(path)


EVENT_SCHEMA = ("user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint, "
                "event_time timestamp")


def ingest_rows(parsed: DataFrame, keys: list[str], quarantine: bool = True, extra: list[Column] | None = None,
                label: Column | None = None) -> DataFrame:
    """Accepted events and rejected input as one set of rows, told apart by ``table``.

    Written with ``table`` as partition, both tables come from one scan of the
    raw input, and readers of either prune the other's columns and partition.
    Without quarantine the first rejected row raises an error.
    """
    reason = F.col("_event.reason")
    behavior = F.col("_event.behavior") if quarantine else guard_accepted(
        reason, F.col("_event.behavior"), label if label is not None else
        F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
    return parsed.select(
        *[F.col(k) for k in keys], *event_columns("_event", behavior), *(extra or []),
        F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("events")).otherwise(F.lit("rejects")).alias("table"))


def read_ingest(spark: SparkSession, keys: list[str], key_schema: str, output: str, extra_schema: str = "") -> LineIngest:
    """The events and rejects tables written below ``output`` from :func:`ingest_rows`."""
    extra_part = f", {extra_schema}" if extra_schema else ""
    rows = spark.read.schema(
        f"{key_schema}, {EVENT_SCHEMA}{extra_part}, value string, reason string, table string").parquet(output)
    extra_names = [c.strip().split(" ")[0] for c in extra_schema.split(",")] if extra_schema else []
    events = rows.where(F.col("table") == "events").select(
        *keys, "user_id", "item_id", "category_id", "behavior", "epoch_s", "event_time", *extra_names)
    rejects = rows.where(F.col("table") == "rejects").select(*keys, "value", "reason", *extra_names)
    return LineIngest(events=events, rejects=rejects)


def run_line_ingest(spark: SparkSession, input_path: str, output: str, quarantine: bool = False,
                    input_format: str = "parquet") -> LineIngest:
    """Batch job: parse the lines at ``input_path`` into events and rejects below ``output``.

    Fails on the first rejected line unless ``quarantine``; in quarantine mode
    rejected lines are written to the rejects table. Returns both tables as
    written.
    """
    parsed = parse_lines(read_lines(spark, input_path, input_format))
    ingest_rows(parsed, LINE_KEYS, quarantine).write.partitionBy("table").mode("errorifexists").parquet(output)
    return read_ingest(spark, LINE_KEYS, LINE_KEYS_SCHEMA, output)


def without_carriage_return(value: Column | str) -> Column:
    """A line less the one carriage return that may stand before its line feed."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)


def text_files_as_lines(files: DataFrame) -> DataFrame:
    """Raw lines, numbered from 1, of files read with ``wholetext`` (one row per file).

    For streams, where a file's splits cannot be numbered together; a file must
    fit in one value. ``files`` has ``value`` (the whole text) and Spark's
    ``_metadata`` column. Lines end in a line feed, with or without a carriage
    return; the empty piece after a final line end is not a line.
    """
    split = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("_pos", "value"),
        F.length("value").alias("_chars"))
    return split.where(F.col("_chars") > 0).select(
        "file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "file_mtime",
        without_carriage_return("value").alias("value"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of plain-text log files (``file_name, line_no, file_mtime, value``).

    ``path`` is a file or a folder with any subfolders; ``file_name`` is the
    path below it. Large files are read in splits.
    """
    return number_lines(split_lines(spark.read, path), path)


def split_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with their file and the start of the split they were read in."""
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("file_mtime"))


def number_lines(lines: DataFrame, path: str) -> DataFrame:
    """Numbers the :func:`split_lines` of whole files from 1 in each file.

    Each split adds the lines of the splits before it. The lines are stored
    first: read twice, a file may be split in two ways.
    """
    lines = stored(lines.withColumn("_id", F.monotonically_increasing_id()), "text_lines")
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_file", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        "_file", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    below = path.split(":", 1)[-1].replace("//", "/").rstrip("/") + "/"
    return lines.join(splits, ["_file", "_split"]).select(
        F.substring_index("_file", below, -1).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "file_mtime",
        without_carriage_return("value").alias("value"))
