"""Bot views removed from the window rankings."""

from pyspark.sql import functions as F

from tests.conftest import T0, data_folder
from trendwise.plans.hot_items import bot_filtered_top_items


def test_bot_views_removed_only_where_flagged(spark, scratch):
    # Made-up log: user 9 views item 1 thirty-one times in five minutes (a bot);
    # users 1-3 view item 2 once each, in the same minutes.
    rows = [(9, 1, 1, "pv", T0 + s) for s in range(31)] + [(u, 2, 1, "pv", T0 + u) for u in (1, 2, 3)]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long") \
        .write.parquet(f"{scratch}/behavior_log.parquet")
    result = bot_filtered_top_items(spark, scratch).collect()
    assert {(r.item_id, r.cnt, r.bot_views, r.row_num) for r in result} == {(2, 3, 0, 1)}
    assert len(result) == 12
    kept = bot_filtered_top_items(spark, scratch, max_user_views=31).collect()
    assert {(r.item_id, r.cnt, r.bot_views, r.row_num) for r in kept} == {(1, 31, 0, 1), (2, 3, 0, 2)}


def test_bots_are_found_at_larger_scale(spark):
    result = bot_filtered_top_items(spark, data_folder("sf0.1"))
    assert result.agg(F.max("bot_views")).first()[0] > 0
