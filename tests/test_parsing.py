"""Event-line parsing rules, fail-fast and quarantine ingest."""

import pytest

from tests.conftest import data_folder, lines_frame, parse_line_python
from trendwise.sources.lines import ingest_lines, run_line_ingest
from trendwise.sources.tables import behavior_lines

# Made-up lines for the test, with the outcome the parsing rules give each.
CASES = [
    # line, accepted, is a view, reason
    ("1,101,1,pv,1704067200,x", True, True, None),
    ("+1,101,1,pv,1704067200", True, True, None),
    ('1,101,1,"pv",1704067200', True, False, None),
    ("1,101,1, pv,1704067200", True, False, None),
    ("1,101,1,,1704067200", True, False, None),
    ("1, 101,1,pv,1704067200", False, False, "item_id"),
    ("x,101,1,buy,1704067200", False, False, "user_id"),
    ("1,101,2147483648,pv,1704067200", False, False, "category_id"),
    ("1,101,1,pv,1704067200.5", False, False, "epoch_s"),
    ("1,101,1,pv", False, False, "epoch_s"),
    ("user_id,item_id,category_id,behavior,timestamp", False, False, "user_id"),
    ("", False, False, "user_id"),
    ("1,2,3,pv", False, False, "epoch_s"),
    ("1, 2,3,pv,5", False, False, "item_id"),
    ("1,2,2147483648,pv,5", False, False, "category_id"),
    ("1,2,3,,,", False, False, "behavior"),
    ("1,2,3,pv,5,,,", True, True, None),
    ("1,2,3,pv,5\n", False, False, "epoch_s"),
    ("9223372036854775808,2,3,pv,5", False, False, "user_id"),
    ("-9223372036854775808,2,-2147483648,pv,-5", True, True, None),
]


def test_line_cases(spark):
    result = ingest_lines(lines_frame(spark, [c[0] for c in CASES]))
    accepted = {r["line_no"]: r for r in result.events.collect()}
    rejected = {r["line_no"]: r["reason"] for r in result.rejects.collect()}
    for i, (line, ok, view, reason) in enumerate(CASES, start=1):
        assert (i in accepted) == ok, line
        if ok:
            assert (accepted[i]["behavior"] == "pv") == view, line
        else:
            assert rejected[i] == reason, line


def test_signs_and_leading_zeros(spark):
    row = ingest_lines(lines_frame(spark, ["+12,007,-3,pv,0000000060"])).events.first()
    assert (row.user_id, row.item_id, row.category_id, row.epoch_s) == (12, 7, -3, 60)
    assert row.event_time.isoformat() == "1970-01-01T00:01:00"


def test_fail_fast_mode_raises_on_rejected_line(spark, scratch):
    lines_frame(spark, ["1,2,3,pv,5", "bad line"]).write.parquet(f"{scratch}/lines")
    with pytest.raises(Exception, match="rejected event line"):
        run_line_ingest(spark, f"{scratch}/lines", f"{scratch}/out")


def test_quarantine_mode_writes_both_tables(spark, scratch):
    lines_frame(spark, ["1,2,3,pv,5", "bad line"]).write.parquet(f"{scratch}/lines")
    result = run_line_ingest(spark, f"{scratch}/lines", f"{scratch}/out", quarantine=True)
    assert result.events.count() == 1
    assert result.rejects.first()["reason"] == "user_id"
    assert spark.read.parquet(f"{scratch}/out/table=rejects").count() == 1


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_whole_table_matches_brute_force_parser(spark, scale):
    lines = behavior_lines(spark, data_folder(scale))
    result = ingest_lines(lines)
    got_ok = {(r.file_name, r.line_no): (r.user_id, r.item_id, r.category_id, r.behavior, r.epoch_s)
              for r in result.events.collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in result.rejects.collect()}
    for r in lines.collect():
        fields, reason = parse_line_python(r.value)
        key = (r.file_name, r.line_no)
        if reason is None:
            assert got_ok[key] == fields, r.value
        else:
            assert got_bad[key] == reason, r.value
    assert len(got_ok) + len(got_bad) == lines.count()


def test_plain_text_files(spark, scratch):
    from trendwise.sources.lines import read_text_lines
    with open(f"{scratch}/a.csv", "w") as handle:
        handle.write("1,2,3,pv,5\n\nheader\n1,2,3,cart,7")
    lines = read_text_lines(spark, f"{scratch}/a.csv").orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in lines] == [(1, "1,2,3,pv,5"), (2, ""), (3, "header"), (4, "1,2,3,cart,7")]
    assert lines[0].file_name.endswith("a.csv") and lines[0].file_mtime is not None
