"""Published queries: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Each module also
keeps, beside its code, DuckDB statements (``*.sql``) that state the expected
result of its queries; the tests compare the Spark result with them.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` stating a query's result."""
    return (_SQL_DIR / f"{name}.sql").read_text()
