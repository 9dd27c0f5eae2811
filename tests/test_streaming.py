"""The streaming hot-items job: event time, late views, flush and restarts."""

from pyspark.sql import functions as F

from tests.conftest import GOLDEN_LINES, T0, land_files
from trendwise.streaming import lateness
from trendwise.streaming.hot_items import WindowRankingStream
from trendwise.streaming.ingest import file_ingest


def _views(pairs):
    """Files of single made-up views 'item@seconds after T0'."""
    return [[f"1,{item},1,pv,{T0 + s}"] for item, s in pairs]


def test_golden_one_line_per_file(spark, scratch):
    land_files(f"{scratch}/landing", [[line] for line in GOLDEN_LINES])
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts", "ranking", "reports"),
                         state_partitions=2)
    job.run_available()
    # Without an end of input only the windows the last event closed are out.
    assert job.table("ranking").select("window_end").distinct().count() == 12
    job.close_input()
    ranking = job.table("ranking")
    assert ranking.select("window_end").distinct().count() == 24
    assert ranking.count() == 73
    counts = job.table("counts")
    assert counts.count() == 97 and counts.agg(F.sum("cnt")).first()[0] == 168


def test_late_view_dropped_from_some_windows(spark, scratch):
    land_files(f"{scratch}/landing", _views([(1, 0), (2, 900), (2, 901), (3, 10), (9, 20000)]))
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts",), state_partitions=2)
    job.run_available()
    job.close_input()
    ends = sorted(int(r.window_end.timestamp()) - T0 for r in job.table("counts").where("item_id = 3").collect())
    assert ends == list(range(1200, 3601, 300))


def test_late_view_still_admitted(spark, scratch):
    land_files(f"{scratch}/landing", _views([(1, 0), (2, 900), (3, 10), (9, 20000)]))
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts",), state_partitions=2,
                         state_store="rocksdb")
    job.run_available()
    job.close_input()
    assert job.table("counts").where("item_id = 3").count() == 12


# Made-up files with late and out-of-order views, non-views, rejects and repeats.
MIXED_FILES = [
    ["1,10,1,pv,1704067200", "2,11,1,pv,1704067500", "x,1,1,pv,1"],
    ["3,10,1,cart,1704070000", "4,12,1,pv,1704069000"],
    ["5,11,1,pv,1704067300", "5,11,1,pv,1704067300"],
    ["6,13,1,pv,1704071000", "7,10,1,pv,1704066000"],
    ["8,10,1,fav,1704080000"],
    ["9,12,1,pv,1704068000", "1,2,3,pv", "9,14,1,pv,1704079000"],
    ["10,10,1,pv,1704081000", "11,11,1,pv,1704070500"],
]


def _all_lines(spark):
    rows = [(f"f{seq:04d}.csv", i + 1, v) for seq, values in enumerate(MIXED_FILES) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    return frame.withColumn("file_mtime", F.lit("2024-01-01 00:00:00").cast("timestamp")).select(
        "file_name", "line_no", "file_mtime", "value")


def test_stream_equals_lateness_model_and_survives_restarts(spark, scratch):
    land_files(f"{scratch}/a", MIXED_FILES)
    straight = WindowRankingStream(spark, f"{scratch}/a", f"{scratch}/ja", ("counts", "ranking"), state_partitions=2)
    straight.run_available()
    straight.close_input()

    restarted = WindowRankingStream(spark, f"{scratch}/b", f"{scratch}/jb", ("counts", "ranking"), state_partitions=2)
    for start, stop in ((0, 2), (2, 3), (3, 5), (5, len(MIXED_FILES))):
        land_files(f"{scratch}/b", MIXED_FILES[start:stop], start=start)
        restarted.run_available()
    restarted.close_input()

    lines = _all_lines(spark)
    model = lateness.stream_counts(lines)
    assert sorted(straight.table("counts").collect()) == sorted(model.collect())
    assert sorted(restarted.table("counts").collect()) == sorted(model.collect())
    assert sorted(restarted.table("ranking").collect()) == sorted(straight.table("ranking").collect())
    late = lateness.late_views(lines)
    assert late.count() > 0
    # Counted plus dropped pairs equal all (view, window) pairs.
    assert model.agg(F.sum("cnt")).first()[0] + late.count() == 12 * 11


def test_file_ingest_exactly_once_across_restarts(spark, scratch):
    job = file_ingest(spark, f"{scratch}/landing", f"{scratch}/job")
    land_files(f"{scratch}/landing", MIXED_FILES[:3])
    job.run_available()
    job.run_available()
    land_files(f"{scratch}/landing", MIXED_FILES[3:], start=3)
    job.run_available()
    events = job.events()
    assert events.count() == events.select("file_name", "line_no").distinct().count() == 13
    assert job.rejects().count() == 2


def test_per_batch_publishing_matches_chained(spark, scratch):
    land_files(f"{scratch}/landing", MIXED_FILES)
    chained = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/c", ("counts", "ranking", "reports"),
                             state_partitions=2)
    chained.run_available()
    chained.close_input()
    per_batch = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/p", ("counts", "ranking", "reports"),
                               state_partitions=2, publish="per_batch")
    per_batch.run_available()
    per_batch.close_input()
    for name in ("counts", "ranking", "reports"):
        assert sorted(per_batch.table(name).collect()) == sorted(chained.table(name).collect())


def test_a_long_delay_loses_no_view(spark, scratch):
    """A watermark delay longer than any lateness gives the counts of a batch over all lines."""
    land_files(f"{scratch}/landing", MIXED_FILES)
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("counts",), state_partitions=2, delay="1 day")
    job.run_available()
    job.close_input()
    assert job.table("counts").agg(F.sum("cnt")).first()[0] == 12 * 11


def test_non_views_move_event_time(spark, scratch):
    # A view, then two carts an hour later: the first cart must close the view's windows.
    land_files(f"{scratch}/landing", [[f"1,5,1,pv,{T0}"], [f"1,6,1,cart,{T0 + 4000}"], [f"1,6,1,cart,{T0 + 4001}"]])
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("ranking",), state_partitions=2)
    job.run_available()
    assert job.table("counts").count() == 12


def test_plain_text_files_and_changelog_output(spark, scratch):
    import os
    landing = f"{scratch}/text"
    os.makedirs(landing)
    for seq, values in enumerate(MIXED_FILES):
        path = f"{landing}/{seq:04d}.csv"
        with open(path, "w") as handle:
            handle.write("".join(v + "\n" for v in values))
        os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))
    job = WindowRankingStream(spark, landing, f"{scratch}/job", ("counts", "ranking", "changelog"),
                         state_partitions=2, landing_format="text")
    job.run_available()
    job.close_input()
    model = lateness.stream_counts(_all_lines(spark))
    assert sorted(job.table("counts").collect()) == sorted(model.collect())
    changelog = job.table("changelog")
    assert changelog.where(~F.col("is_add")).count() == 0
    assert sorted(changelog.drop("is_add").collect()) == sorted(job.table("ranking").collect())


def test_ordered_input_stream_equals_batch_however_split(spark, scratch):
    from trendwise.plans.hot_items import top_items_of
    from tests.conftest import events_frame
    batch = sorted(top_items_of(events_frame(spark, GOLDEN_LINES)).collect())
    for split in ((5, 12), (1, 2, 16)):
        bounds = (0,) + split + (len(GOLDEN_LINES),)
        files = [GOLDEN_LINES[a:b] for a, b in zip(bounds, bounds[1:])]
        landing = f"{scratch}/landing-{len(files)}"
        land_files(landing, files)
        job = WindowRankingStream(spark, landing, f"{scratch}/job-{len(files)}", ("ranking",), state_partitions=2)
        job.run_available()
        job.close_input()
        assert sorted(job.table("ranking").collect()) == batch


def test_window_emission_names_the_file_before_the_emitting_batch(spark, scratch):
    lines = _all_lines(spark)
    emission = {int(r.window_end.timestamp()): r.closed_seq for r in lateness.window_emission(lines).collect()}
    job = WindowRankingStream(spark, f"{scratch}/landing", f"{scratch}/job", ("ranking",), state_partitions=2)
    first_seen = {}
    for seq, values in enumerate(MIXED_FILES, start=1):
        land_files(f"{scratch}/landing", [values], start=seq - 1)
        job.run_available()
        for r in job.table("counts").select("window_end").distinct().collect():
            first_seen.setdefault(int(r.window_end.timestamp()), seq)
    job.close_input()
    for r in job.table("counts").select("window_end").distinct().collect():
        first_seen.setdefault(int(r.window_end.timestamp()), None)
    assert first_seen.keys() == emission.keys()
    for end, closed in emission.items():
        # Spark evicts a window in the micro-batch after the one that moved time past it.
        expected = closed + 1 if closed is not None and closed < len(MIXED_FILES) else None
        assert first_seen[end] == expected, end
