"""Rankings over very many rows, times no calendar has, text logs, and console output."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import GOLDEN_LINES, T0, events_frame, land_files, lines_frame
from trendwise.functions.time import floor_div
from trendwise.operators.ranking import rank_within
from trendwise.plans import jobs
from trendwise.plans.hot_items import top_items_of
from trendwise.sources.lines import read_text_lines, run_line_ingest
from trendwise.sources.tables import TOPIC_SCHEMA
from trendwise.streaming.hot_items import TopicWindowRankingStream, WindowRankingStream
from trendwise.streaming.ingest import file_ingest


def test_every_position_is_given_once(spark):
    names = spark.range(200_000).select(
        F.concat(F.lit("file-"), F.xxhash64("id")).alias("name"), F.lit(0).alias("all"), F.rand(1).alias("other"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", setting)
            ranked = rank_within(names, "all", [F.col("name").asc()], partitions=16)
            found = ranked.agg(F.count("*"), F.count_distinct("row_num"), F.min("row_num"), F.max("row_num")).first()
            assert tuple(found) == (200_000, 200_000, 1, 200_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)


LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1


def test_floor_division_of_any_long(spark):
    values = [LOWEST, LOWEST + 1, HIGHEST, -301, -300, -1, 0, 1, 299, 300]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div(F.col("v"), 300).alias("q")).collect()
    assert all(r.q == r.v // 300 for r in rows)


def test_times_no_timestamp_holds_count_in_no_window(spark, scratch):
    odd = [f"1,500,1,pv,{t}" for t in (LOWEST, HIGHEST, 99999999999999999, -99999999999999999, 99999999999999)]
    expected = sorted(top_items_of(events_frame(spark, GOLDEN_LINES)).collect())
    assert sorted(top_items_of(events_frame(spark, GOLDEN_LINES + odd)).collect()) == expected
    lines_frame(spark, GOLDEN_LINES + odd).write.parquet(f"{scratch}/lines")
    assert sorted(jobs.sql_hot_items_job(spark, f"{scratch}/lines", f"{scratch}/sql").result.collect()) == expected
    reports = jobs.hot_items_report_job(spark, f"{scratch}/lines", f"{scratch}/reports", quarantine=True).result
    assert reports.count() == 24 and reports.where("window_end IS NULL").isEmpty()
    land_files(f"{scratch}/landing", [GOLDEN_LINES + odd])
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("ranking",), state_partitions=2)
    job.run_available()
    job.close_input()
    assert sorted(job.table("ranking").collect()) == expected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_logs_in_splits(spark, scratch, end):
    values = ["user,item", "", *GOLDEN_LINES, "1,2,3,p\rv,5", *[f"1,{i},1,pv,{T0 + i}" for i in range(3000)]]
    os.makedirs(f"{scratch}/logs/a")
    for name in ("a/one.csv", "two.csv"):
        with open(f"{scratch}/logs/{name}", "w", newline="") as file:
            file.write("".join(v + end for v in values))
    expected = sorted((name, i + 1, v) for name in ("a/one.csv", "two.csv") for i, v in enumerate(values))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (size, "3000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            lines = read_text_lines(spark, f"{scratch}/logs")
            assert sorted((r.file_name, r.line_no, r.value) for r in lines.collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    ingest = run_line_ingest(spark, f"{scratch}/logs", f"{scratch}/out", quarantine=True, input_format="text")
    assert ingest.rejects.count() == 4 and ingest.events.count() == 2 * (len(values) - 2)


def test_console_prints_every_row(spark, scratch, capsys):
    lines_frame(spark, GOLDEN_LINES).write.parquet(f"{scratch}/lines")
    jobs.hot_items_report_job(spark, f"{scratch}/lines", f"{scratch}/a", console=True)
    assert capsys.readouterr().out.count("========") == 24
    jobs.counts_with_sql_ranking_job(spark, f"{scratch}/lines", f"{scratch}/b", console=True)
    printed = capsys.readouterr().out.splitlines()
    assert sum(line.startswith("agg>") for line in printed) == 97
    assert sum(line.startswith("result>") for line in printed) == 73


@pytest.mark.parametrize("behavior", ["it's", "back\\", "a' OR 'a'='a", "{x} :n"])
def test_sql_takes_the_behaviour_as_text(spark, scratch, behavior):
    lines_frame(spark, [f"1,7,1,{behavior},{T0}", f"1,8,1,pv,{T0}"]).write.parquet(f"{scratch}/lines")
    spark.range(1).createOrReplaceTempView("events")
    result = jobs.sql_hot_items_job(spark, f"{scratch}/lines", f"{scratch}/out", behavior=behavior).result
    assert {r.item_id for r in result.collect()} == {7} and result.count() == 12
    assert spark.table("events").count() == 1


def test_old_files_are_ingested(spark, scratch):
    job = file_ingest(spark, f"{scratch}/landing", f"{scratch}/job")
    land_files(f"{scratch}/landing", [[f"1,1,1,pv,{T0}"]])
    job.run_available()
    land_files(f"{scratch}/landing", [[f"1,2,1,pv,{T0}"]], start=-10 * 86400)
    job.run_available()
    assert sorted(r.item_id for r in job.events().collect()) == [1, 2]


def test_topic_job_counts_or_sets_aside_every_event(spark, scratch):
    """Made-up records; two are stamped in milliseconds and so lie far ahead of their broker time."""
    values = [f"1,5,1,pv,{T0}", f"1,5,1,pv,{T0 + 1}", f"1,6,1,pv,{T0 * 1000}", f"1,6,1,pv,{T0 * 1000 + 1}", "bad", f"1,9,1,cart,{T0 + 9000}",
              f"1,9,1,cart,{T0 + 9001}"]
    for i, value in enumerate(values):
        rows = spark.createDataFrame([(None, bytearray(value, "utf-8"), "t", 0, i)], "key binary, value binary, topic string, partition int, offset long")
        rows.withColumns({"timestamp": F.timestamp_seconds(F.lit(T0 + 9000)), "timestampType": F.lit(0)}).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/topic")
    job = TopicWindowRankingStream(
        spark, "", f"{scratch}/job", ("counts", "ranking"), state_partitions=2, publish="per_batch",
        records=lambda: spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic"))
    queries = job.start("0 seconds")
    for query in queries:
        query.processAllAvailable()
    assert {(r.item_id, r.cnt) for r in job.table("ranking").collect()} == {(5, 2)}     # published while it runs
    for query in queries:
        query.stop()
    assert job.table("counts").count() == 12
    assert [(r.offset, r.reason) for r in job.rejects().collect()] == [(4, "user_id")]
    assert sorted(r.offset for r in job.set_aside().collect()) == [2, 3]
