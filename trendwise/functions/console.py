"""Console output of whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(rows: DataFrame, label: str) -> None:
    """Print every row under ``label``, fetching one partition at a time."""
    print(f"{label}: {', '.join(rows.columns)}")
    for row in rows.toLocalIterator(prefetchPartitions=True):
        print(f"{label}>", *row)
