"""Replay-safe per-batch tables."""

from trendwise.streaming.sinks import BatchTables


def test_batch_written_once_even_when_replayed(spark, scratch):
    tables = BatchTables(spark, scratch, {"t": "x long"})
    tables.create()
    rows = spark.range(3).withColumnRenamed("id", "x")
    assert tables.write(0, {"t": rows})
    assert not tables.write(0, {"t": rows})
    # A second writer over the same folder (a restarted job) also skips it.
    again = BatchTables(spark, scratch, {"t": "x long"})
    assert not again.write(0, {"t": rows})
    assert again.write(1, {"t": rows.limit(1)})
    assert sorted(r.x for r in again.read("t").collect()) == [0, 0, 1, 2]


def test_uncommitted_attempt_is_not_read(spark, scratch):
    tables = BatchTables(spark, scratch, {"t": "x long"})
    tables.create()
    # An attempt whose commit never happened (for example, a crash after the data write).
    (spark.range(5).selectExpr("CAST(7 AS BIGINT) AS _batch_id", "'lost' AS _attempt", "id AS x")
     .write.parquet(f"{scratch}/t"))
    assert tables.read("t").count() == 0
    tables.write(7, {"t": spark.range(2).withColumnRenamed("id", "x")})
    assert sorted(r.x for r in tables.read("t").collect()) == [0, 1]
