"""Physical plans: filters and columns reach the scan, top-N limits before the shuffle."""

from tests.conftest import data_folder
from trendwise.plans import hot_items, published


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_items_plan(spark):
    plan = _plan(hot_items.top_items(spark, data_folder("sf0.01")))
    assert plan.count("WindowGroupLimit") == 2
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "Python" not in plan
    assert "Expand" not in plan


def test_window_counts_single_window_exchange(spark):
    plan = _plan(hot_items.window_counts(spark, data_folder("sf0.01")))
    # One exchange builds panes; one moves pane rows by item; none after the expansion.
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(item_id" in plan


def test_merge_plan_prunes_columns(spark):
    plan = _plan(published.window_counts_merged(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<batch_id:bigint,item_id:bigint,window_end:timestamp,cnt:bigint>" in plan
    assert "Python" not in plan
