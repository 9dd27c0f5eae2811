"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.sources.tables import stored as written

__all__ = ["hash_share", "table", "text_crc32", "written"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_crc32(column: str | Column) -> Column:
    """CRC-32 of a value written as text, the usual key for held-out folds."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string"))


def hash_share(*keys: str | Column) -> Column:
    """A number from 0 up to 1 by a hash of the keys, in steps of 10^-15: fine enough to draw a few rows from any table."""
    return F.pmod(F.xxhash64(*keys), F.lit(10 ** 15)) / F.lit(1e15)
