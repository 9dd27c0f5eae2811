"""Streaming rankings from a topic, by SQL and before windows close, and text logs read in splits."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import T0, land_files
from tests.test_streaming import MIXED_FILES
from trendwise.sources.lines import run_line_ingest
from trendwise.sources.tables import TOPIC_SCHEMA
from trendwise.streaming.hot_items import TopicWindowRankingStream, WindowRankingStream
from trendwise.streaming.ingest import TextLogIngestStream
from trendwise.streaming.provisional import ProvisionalRankingStream
from trendwise.streaming.sql_ranking import SqlRankingStream, SqlStepRankingStream

# Made-up files: item 3 overtakes the others late, item 1 falls out of the top two.
OVERTAKING = [[f"{user},{item},1,pv,{T0 + 10 * seq + user}" for user, item in enumerate(items)] for seq, items in enumerate(
    [[1, 1, 2], [2, 3], [3, 3, 3], [4, 1], [2, 2, 2, 4]])] + [[f"9,9,1,cart,{T0 + 20_000}"], [f"9,9,1,cart,{T0 + 20_001}", "bad"],
                                                           [f"1,3,1,pv,{T0}", f"1,3,1,pv,{T0 + 20_000}"]]


def ranking_of(spark, landing, folder, **options):
    job = WindowRankingStream(spark, landing, folder, ("ranking",), state_partitions=2, **options)
    job.run_available()
    job.close_input()
    return sorted(job.table("ranking").collect())


@pytest.mark.parametrize("files", [MIXED_FILES, OVERTAKING])
def test_sql_statement_gives_the_streamed_ranking(spark, scratch, files):
    job = SqlRankingStream(spark, f"{scratch}/landing", f"{scratch}/sql", n=2, heats=3, state_partitions=2)
    for start in range(0, len(files), 3):       # stopped and resumed twice
        land_files(f"{scratch}/landing", files[start:start + 3], start=start)
        job.run_available()
    job.close_input()
    assert sorted(job.ranking().collect()) == ranking_of(spark, f"{scratch}/landing", f"{scratch}/job", n=2)
    assert job.rejects().count() == sum("bad" in line or line in ("x,1,1,pv,1", "1,2,3,pv") for lines in files for line in lines)


@pytest.mark.parametrize("behavior", ["it's", "back\\", "{x} :n"])
def test_sql_stream_takes_the_behaviour_as_text(spark, scratch, behavior, capsys):
    land_files(f"{scratch}/landing", [[f"1,7,1,{behavior},{T0}", f"1,8,1,pv,{T0}"]])
    job = SqlRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", behavior=behavior, state_partitions=2, console=True)
    job.run_available()
    job.close_input()
    assert [(row.item_id, row.cnt) for row in job.ranking().collect()] == [(7, 1)] * 12
    assert capsys.readouterr().out.count("result> True 7") == 12


def test_sql_stream_keeps_no_list_in_state(spark, scratch):
    """The lists that rank a window are gone by the end of the micro-batch that closes it."""
    land_files(f"{scratch}/landing", OVERTAKING)
    job = SqlRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", state_partitions=2)
    held = []
    for query in job._start(False, {"availableNow": True}):
        query.awaitTermination()
        held += [[operator["numRowsTotal"] for operator in progress["stateOperators"]] for progress in query.recentProgress]
    held = [rows for rows in held if rows]
    assert len(held) == len(OVERTAKING) and max(max(rows) for rows in held) > 0
    # The last operator in the plan comes first: finals, heats, counts.
    assert all(rows[:2] == [0, 0] for rows in held), held


@pytest.mark.parametrize("files", [MIXED_FILES, OVERTAKING])
def test_provisional_messages_add_up_to_the_streamed_ranking(spark, scratch, files):
    job = ProvisionalRankingStream(spark, f"{scratch}/landing", f"{scratch}/early", n=2, state_partitions=2)
    for start in range(0, len(files), 3):
        land_files(f"{scratch}/landing", files[start:start + 3], start=start)
        job.run_available()
    messages = job.table("changelog").collect()
    ranking, retracted = Counter(), 0
    for seq in range(1, len(files) + 1):
        rows = [row for row in messages if row.seq == seq]
        gone, new = (Counter((r.item_id, r.window_end, r.cnt, r.row_num) for r in rows if r.is_add == add) for add in (False, True))
        assert not gone - ranking and not gone & new
        ranking = ranking - gone + new
        retracted += gone.total()
    final = ranking_of(spark, f"{scratch}/landing", f"{scratch}/job", n=2)
    assert sorted(ranking.elements()) == [tuple(row) for row in final] == sorted(tuple(row) for row in job.ranking().collect())
    assert retracted > 0 and len(messages) == len({(r.seq, r.is_add, r.window_end, r.row_num) for r in messages})


def test_files_taken_together_give_each_its_own_messages(spark, scratch):
    messages = []
    for name, step in (("together", len(OVERTAKING)), ("in three parts", 3)):
        job = ProvisionalRankingStream(spark, f"{scratch}/{name}", f"{scratch}/job {name}", n=2)
        for start in range(0, len(OVERTAKING), step):
            land_files(f"{scratch}/{name}", OVERTAKING[start:start + step], start=start)
            job.run_available()
        messages.append(sorted(job.table("changelog").collect()))
        assert job.tables._commit_log().count() == -(-len(OVERTAKING) // step)
    assert messages[0] == messages[1] and {row.seq for row in messages[0]} >= {1, 2, 3, 4, 5}


@pytest.mark.parametrize("files", [MIXED_FILES, OVERTAKING])
def test_sql_statement_ranks_files_taken_together(spark, scratch, files, capsys):
    job = SqlStepRankingStream(spark, f"{scratch}/landing", f"{scratch}/sql", n=2, console=True)
    for start in (0, 3):        # stopped and resumed once
        land_files(f"{scratch}/landing", files[start:] if start else files[:3], start=start)
        job.run_available()
    assert job.tables._commit_log().count() == 2
    job.close_input()
    expected = ranking_of(spark, f"{scratch}/landing", f"{scratch}/job", n=2)
    assert sorted(job.ranking().collect()) == expected and capsys.readouterr().out.count("result> True") == len(expected)


def land_records(spark, path, chunks):
    """Made-up topic records, one landed file per chunk."""
    for chunk, values in chunks:
        rows = [(None, bytearray(value, "utf-8"), "t", 0, 100 * chunk + i) for i, value in enumerate(values)]
        frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
        frame.withColumns({"timestamp": F.timestamp_seconds(F.lit(T0 + 30_000)), "timestampType": F.lit(0)}).coalesce(1).write.mode(
            "append").parquet(path)


def test_topic_ranking_is_the_same_however_often_it_restarts(spark, scratch):
    files = [[*values, f"5,5,5,pv,{T0 * 1000}"] for values in OVERTAKING]
    rankings = []
    for name, step in (("often", 1), ("never", len(files))):
        for start in range(0, len(files), step):
            land_records(spark, f"{scratch}/{name}", list(enumerate(files))[start:start + step])
            # A new object each time, as after a restart of the program.
            job = TopicWindowRankingStream(
                spark, "", f"{scratch}/job-{name}", ("ranking", "reports"), state_partitions=2, publish="per_batch",
                records=lambda name=name: spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}"))
            job.run_available()
        assert not job.table("ranking").isEmpty()       # published while records still come in
        job.close_input()
        rankings.append(sorted(job.table("ranking").collect()))
        assert job.set_aside().count() == len(files) and job.rejects().count() == 1
        assert job.table("reports").count() == len({row.window_end for row in rankings[-1]})
    land_files(f"{scratch}/landing", OVERTAKING)
    assert rankings[0] == rankings[1] == ranking_of(spark, f"{scratch}/landing", f"{scratch}/job")


def test_streamed_text_logs_equal_the_batch_ingest(spark, scratch):
    """Made-up logs of both line ends, each larger than a split."""
    lines = ["user,item,category,behavior,time", "", *(f"{i},{i % 9},1,pv,{T0 + i}" for i in range(900)), "1,2,3,p\rv,5", "bad"]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    os.makedirs(f"{scratch}/logs/day")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        for at, (name, end) in enumerate([("a.csv", "\n"), ("day/b.csv", "\r\n"), ("c.csv", "\n")]):
            with open(f"{scratch}/logs/{name}", "w", newline="") as file:
                file.write("".join(line + end for line in lines[at:]))
            if at != 1:     # two files at once, then one after a restart
                job = TextLogIngestStream(spark, f"{scratch}/logs", f"{scratch}/job", files_per_trigger=at or None)
                job.run_available()
        batch = run_line_ingest(spark, f"{scratch}/logs", f"{scratch}/out", quarantine=True, input_format="text")
        assert sorted(job.events().collect()) == sorted(batch.events.collect()) and job.events().count() == 2703
        assert sorted(job.rejects().collect()) == sorted(batch.rejects.collect())
        assert {(row.file_name, row.line_no) for row in job.rejects().where("value = 'bad'").collect()} == {
            ("a.csv", 904), ("day/b.csv", 903), ("c.csv", 902)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
