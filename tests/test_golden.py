"""The golden fixture through the batch front ends: DataFrame, SQL and hybrid."""

from pyspark.sql import functions as F

from tests.conftest import GOLDEN_LINES, T0, events_frame, lines_frame
from trendwise.operators.windows import window_counts
from trendwise.plans.hot_items import reports_of, top_items_of, top_lists_of
from trendwise.plans.jobs import counts_with_sql_ranking_job, hot_items_report_job, sql_hot_items_job

FIRST_REPORT = (
    "========\n"
    "窗口结束时间：2024-01-01 00:05:00.0\n"
    "NO0,商品id:101,商品count：3\n"
    "NO1,商品id:102,商品count：2\n"
    "NO2,商品id:103,商品count：1\n"
    "NO3,商品id:104,商品count：1\n"
    "NO4,商品id:105,商品count：1\n"
)


def _by_window(ranked):
    out = {}
    for r in ranked.orderBy("window_end", "row_num").collect():
        out.setdefault(int(r.window_end.timestamp()) - T0, []).append(f"{r.item_id}:{r.cnt}")
    return {k: " ".join(v) for k, v in out.items()}


def test_counts(spark):
    counts = window_counts(events_frame(spark, GOLDEN_LINES))
    assert counts.count() == 97
    assert counts.agg(F.sum("cnt")).first()[0] == 168
    assert counts.select("window_end").distinct().count() == 24


def test_top_five_per_window(spark):
    ranked = top_items_of(events_frame(spark, GOLDEN_LINES))
    assert ranked.count() == 73
    windows = _by_window(ranked)
    assert windows[300] == "101:3 102:2 103:1 104:1 105:1"
    for end in range(600, 3601, 300):
        assert windows[end] == "107:4 101:3 102:2 103:1 104:1"
    assert windows[3900] == "107:3 108:1"
    for end in range(4200, 7201, 300):
        assert windows[end] == "108:1"


def test_report_text_and_list(spark):
    ranked = top_items_of(events_frame(spark, GOLDEN_LINES))
    reports = {int(r.window_end.timestamp()) - T0: r.report for r in reports_of(ranked).collect()}
    assert reports[300] == FIRST_REPORT
    first = top_lists_of(ranked).orderBy("window_end").first()
    assert [(e.item_id, e.cnt) for e in first.top] == [(101, 3), (102, 2), (103, 1), (104, 1), (105, 1)]


def test_report_ignores_session_time_zone(spark):
    ranked = top_items_of(events_frame(spark, GOLDEN_LINES))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        texts = [r.report for r in reports_of(ranked).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert FIRST_REPORT in texts


def test_front_ends_agree(spark, scratch):
    lines_frame(spark, GOLDEN_LINES).write.parquet(f"{scratch}/lines")
    frame = top_items_of(events_frame(spark, GOLDEN_LINES))
    sql = sql_hot_items_job(spark, f"{scratch}/lines", f"{scratch}/sql").result
    hybrid = counts_with_sql_ranking_job(spark, f"{scratch}/lines", f"{scratch}/hybrid").result
    assert sorted(frame.collect()) == sorted(sql.collect()) == sorted(hybrid.collect())
    changelog = spark.read.parquet(f"{scratch}/sql/changelog")
    assert changelog.where(~F.col("is_add")).count() == 0
    assert sorted(changelog.drop("is_add").select(*frame.columns).collect()) == sorted(frame.collect())
    counts = spark.read.parquet(f"{scratch}/hybrid/counts")
    assert counts.count() == 97


def test_report_job_writes_reports(spark, scratch):
    lines_frame(spark, GOLDEN_LINES + ["not,a,line"]).write.parquet(f"{scratch}/lines")
    out = hot_items_report_job(spark, f"{scratch}/lines", f"{scratch}/job", quarantine=True)
    assert out.result.count() == 24
    assert spark.read.parquet(f"{scratch}/job/ingest/table=rejects").count() == 1


def test_parameters(spark):
    from trendwise.settings import WindowSpec
    ranked = top_items_of(events_frame(spark, GOLDEN_LINES), n=1, behavior="cart", spec=WindowSpec(600, 600))
    rows = ranked.collect()
    assert [(r.item_id, r.cnt, r.row_num) for r in rows] == [(108, 1, 1)]
