"""Add / retract messages between rankings."""

import datetime as dt

from trendwise.operators.changelog import apply_changelog, ranking_changelog
from trendwise.plans.hot_items import rank_windows

SCHEMA = "item_id bigint, window_end timestamp, cnt bigint"
END = dt.datetime(2024, 1, 1, 1, 0)


def test_instalments(spark):
    first = spark.createDataFrame([(101, END, 3), (102, END, 2)], SCHEMA)
    second = spark.createDataFrame([(101, END, 3), (102, END, 2), (103, END, 5)], SCHEMA)
    old, new = rank_windows(first, 2), rank_windows(second, 2)
    changes = ranking_changelog(old, new)
    got = sorted((r.is_add, r.item_id, r.cnt, r.row_num) for r in changes.collect())
    assert got == sorted([(False, 101, 3, 1), (False, 102, 2, 2), (True, 103, 5, 1), (True, 101, 3, 2)])
    assert sorted(apply_changelog(old, changes).collect()) == sorted(new.select(*old.columns).collect())


def test_identical_rankings_give_no_changes(spark):
    ranked = rank_windows(spark.createDataFrame([(1, END, 3), (2, END, 3)], SCHEMA), 5)
    assert ranking_changelog(ranked, ranked).count() == 0


def test_window_only_on_one_side(spark):
    other = END + dt.timedelta(minutes=5)
    old = rank_windows(spark.createDataFrame([(1, END, 3)], SCHEMA), 5)
    new = rank_windows(spark.createDataFrame([(2, other, 1)], SCHEMA), 5)
    changes = ranking_changelog(old, new)
    assert sorted((r.is_add, r.item_id) for r in changes.collect()) == [(False, 1), (True, 2)]
    assert sorted(apply_changelog(old, changes).collect()) == sorted(new.select(*old.columns).collect())
