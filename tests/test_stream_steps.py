"""Rankings that take many files per micro-batch, against those that take one."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import land_files
from tests.test_streaming import MIXED_FILES, _all_lines
from trendwise.sources.tables import no_rows
from trendwise.streaming import lateness
from trendwise.streaming.hot_items import LIST_SCHEMA
from trendwise.streaming.steps import FileStepRankingStream


@pytest.mark.parametrize("stops", [(7,), (1, 2, 5, 7)])
def test_files_taken_together_keep_their_own_lateness(spark, scratch, stops):
    job = FileStepRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts", "ranking"))
    start = 0
    for stop in stops:
        land_files(f"{scratch}/landing", MIXED_FILES[start:stop], start=start)
        job.run_available()
        start = stop
    assert job.tables._commit_log().count() <= len(stops) + 1
    job.close_input()
    expected = lateness.stream_counts(_all_lines(spark))
    assert job.table("counts").exceptAll(expected).isEmpty() and expected.exceptAll(job.table("counts")).isEmpty()
    assert job.table("ranking").exceptAll(lateness.stream_ranking(_all_lines(spark))).isEmpty()
    assert job.rejects().count() == 2 and job.table("counts").where(F.col("cnt") < 1).isEmpty()


VIEWS = sum(line.count(",") == 4 and line[0] != "x" and ",pv," in line for lines in MIXED_FILES for line in lines)


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """A job that was stopped after the third file and whose input has ended."""
    folder = str(tmp_path_factory.mktemp("stream"))
    job = FileStepRankingStream(spark, f"{folder}/landing", f"{folder}/job", ("counts", "ranking", "lists", "reports"))
    for start, stop in ((0, 3), (3, len(MIXED_FILES))):
        land_files(f"{folder}/landing", MIXED_FILES[start:stop], start=start)
        job.run_available()
    job.close_input()
    return job


def test_a_repeated_micro_batch_writes_nothing(job):
    before = {name: job.table(name).count() for name in ("counts", "ranking")}
    job._write_batch(job.spark.createDataFrame([], "step_time timestamp, step_name string, epoch_s bigint, item_id bigint"), 0)
    assert before == {name: job.table(name).count() for name in before} and before["ranking"] > 0


def test_no_window_comes_twice_after_stops(job):
    assert job.table("ranking").groupBy("window_end", "row_num").count().where("count > 1").isEmpty()
    assert job.table("ranking").exceptAll(lateness.stream_ranking(_all_lines(job.spark))).isEmpty()


def test_a_long_delay_counts_every_view(spark, scratch):
    land_files(f"{scratch}/landing", MIXED_FILES)
    job = FileStepRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts",), delay="2 days")
    job.run_available()
    assert job.table("counts").isEmpty()
    job.close_input()
    assert job.table("counts").agg(F.sum("cnt")).first()[0] == 12 * VIEWS


def test_lists_hold_the_ranked_rows_in_order(job):
    lists = {row.window_end: [(item.item_id, item.cnt) for item in row.top] for row in job.table("lists").collect()}
    ranked = job.table("ranking").orderBy("window_end", "row_num").collect()
    assert [(row.item_id, row.cnt) for row in ranked] == [item for end in sorted(lists) for item in lists[end]]


def test_ranking_lacks_no_row_of_the_model(job):
    assert lateness.stream_ranking(_all_lines(job.spark)).exceptAll(job.table("ranking")).isEmpty()


def test_counted_and_late_views_add_up(job):
    late = lateness.late_views(_all_lines(job.spark)).count()
    assert late > 0 and job.table("counts").agg(F.sum("cnt")).first()[0] + late == 12 * VIEWS


def test_closed_windows_are_ranked_once_for_all_outputs(spark, scratch, capsys):
    """Lists and reports are made from the stored ranking and do not rank the counts again."""
    job = FileStepRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts", "ranking", "lists", "reports"), n=2)
    counts = spark.sql("SELECT id AS item_id, timestamp'2024-01-01 01:00:00' AS window_end, id % 3 + 1 AS cnt FROM range(9)")
    derived = job._derived(counts)
    for name in ("ranking", "lists", "reports"):
        capsys.readouterr()
        derived[name].explain()
        assert "row_number" not in capsys.readouterr().out
    assert [(row.item_id, row.row_num) for row in derived["ranking"].orderBy("row_num").collect()] == [(2, 1), (5, 2)]
    assert [(item.item_id, item.cnt) for item in derived["lists"].first().top] == [(2, 3), (5, 3)]


def test_closing_the_input_takes_the_last_files_along(spark, scratch):
    job = FileStepRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts", "ranking"), files_per_trigger=None)
    land_files(f"{scratch}/landing", MIXED_FILES[:3])
    job.run_available()
    land_files(f"{scratch}/landing", MIXED_FILES[3:], start=3)
    job.close_input()
    assert job.tables._commit_log().count() == 2
    expected = lateness.stream_counts(_all_lines(spark))
    assert job.table("counts").exceptAll(expected).isEmpty() and expected.exceptAll(job.table("counts")).isEmpty()


def test_empty_tables_need_no_python_workers(spark, capsys):
    empty = no_rows(spark, LIST_SCHEMA)
    assert empty.isEmpty() and empty.schema.simpleString() == "struct<window_end:timestamp,top:array<struct<item_id:bigint,cnt:bigint>>>"
    empty.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
