"""Command-line entry points, run in the test session."""

from tests.conftest import GOLDEN_LINES, lines_frame
from trendwise.__main__ import main


def test_report_and_sql_commands(spark, scratch):
    lines_frame(spark, GOLDEN_LINES + ["header,line"]).write.parquet(f"{scratch}/lines")
    main(["report", "--input", f"{scratch}/lines", "--output", f"{scratch}/report", "--quarantine"])
    assert spark.read.parquet(f"{scratch}/report/reports").count() == 24
    assert spark.read.parquet(f"{scratch}/report/ingest/table=rejects").count() == 1
    main(["sql", "--input", f"{scratch}/lines", "--output", f"{scratch}/sql", "--quarantine",
          "--top", "1", "--size", "10 minutes", "--slide", "5 minutes"])
    ranking = spark.read.parquet(f"{scratch}/sql/ranking")
    assert ranking.where("row_num > 1").count() == 0
    assert ranking.count() == ranking.select("window_end").distinct().count()
