"""Shared Spark session and helpers for the test suite.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendwise-tests-"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up events for the tests: T0 is 2024-01-01 00:00:00 UTC. They hold an
# exact repeat, a tie across the cut-off, an upper-case 'PV', views at +299,
# +300 and +3600 seconds, and a final non-view that closes every window.
GOLDEN_LINES = """1,101,1,pv,1704067200
2,101,1,pv,1704067210
2,101,1,pv,1704067210
3,102,1,pv,1704067260
4,102,1,pv,1704067261
5,107,3,pv,1704067300
6,106,3,pv,1704067310
7,105,2,pv,1704067320
8,104,2,pv,1704067330
9,103,2,buy,1704067340
9,103,2,PV,1704067350
1,103,2,pv,1704067499
2,107,3,pv,1704067500
3,107,3,pv,1704067501
4,107,3,pv,1704067502
5,108,4,pv,1704070800
6,108,4,cart,1704074700""".splitlines()

T0 = 1704067200


def lines_frame(spark: SparkSession, values: list[str], file_name: str = "f.csv"):
    rows = [(file_name, i + 1, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, file_mtime timestamp, value string")


def events_frame(spark: SparkSession, values: list[str]):
    from trendwise.sources.lines import ingest_lines
    return ingest_lines(lines_frame(spark, values)).events


def land_files(landing: str, files: list[list[str]], start: int = 0) -> None:
    """Write each list of lines as one landed file, modification times in list order."""
    os.makedirs(landing, exist_ok=True)
    for offset, values in enumerate(files):
        seq = start + offset
        name = f"f{seq:04d}.csv"
        table = pa.table({
            "file_name": [name] * len(values),
            "line_no": list(range(1, len(values) + 1)),
            "file_mtime": pa.array([dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)] * len(values),
                                   pa.timestamp("us", tz="UTC")),
            "value": values,
        })
        path = os.path.join(landing, f"{seq:06d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))


def parse_line_python(value: str | None):
    """Brute-force parser used as the expected result: (fields or None, reason or None)."""
    text = "" if value is None else value
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()

    def whole(s, bits):
        if s is None:
            return None
        body = s[1:] if s[:1] in "+-" else s
        if not body or not all("0" <= ch <= "9" for ch in body):
            return None
        v = int(s)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    get = lambda i: parts[i] if i < len(parts) else None
    user, item, cat, epoch = whole(get(0), 64), whole(get(1), 64), whole(get(2), 32), whole(get(4), 64)
    if user is None:
        return None, "user_id"
    if item is None:
        return None, "item_id"
    if cat is None:
        return None, "category_id"
    if len(parts) < 4:
        return None, "behavior"
    if epoch is None:
        return None, "epoch_s"
    return (user, item, cat, parts[3], epoch), None
