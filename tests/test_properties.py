"""Top-N and window counts against a brute-force count, on generated events."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendwise.operators.windows import window_counts
from trendwise.plans.hot_items import top_items_of

EVENT = st.tuples(
    st.integers(1, 5),                                  # user
    st.one_of(st.none(), st.integers(1, 6)),            # item, sometimes unknown
    st.sampled_from(["pv", "pv", "pv", "cart", "PV", "pv ", None]),
    st.integers(1704067200 - 4000, 1704067200 + 8000),  # seconds
)


def brute_force_counts(events):
    counts = Counter()
    for _, item, behavior, t in events:
        if behavior == "pv" and item is not None:
            for i in range(1, 13):
                counts[(item, (t // 300 + i) * 300)] += 1
    return counts


def brute_force_top(counts, n=5):
    by_window = {}
    for (item, end), cnt in counts.items():
        by_window.setdefault(end, []).append((-cnt, item))
    top = set()
    for end, rows in by_window.items():
        for rank, (neg, item) in enumerate(sorted(rows)[:n], start=1):
            top.add((item, end, -neg, rank))
    return top


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=0, max_size=60))
def test_counts_and_top_items_match_brute_force(spark, events):
    frame = spark.createDataFrame(
        [(u, i, 1, b, t) for u, i, b, t in events],
        "user_id long, item_id long, category_id int, behavior string, epoch_s long")
    expected = brute_force_counts(events)
    got = {(r.item_id, int(r.window_end.timestamp())): r.cnt for r in window_counts(frame).collect()}
    assert got == dict(expected)
    top = {(r.item_id, int(r.window_end.timestamp()), r.cnt, r.row_num) for r in top_items_of(frame).collect()}
    assert top == brute_force_top(expected)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(1, item % 7, 1, "pv", 1704067200 + 37 * item) for item in range(400)]
    frame = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long")
    one = sorted(top_items_of(frame.coalesce(1)).collect())
    many = sorted(top_items_of(frame.repartition(13)).collect())
    assert one == many
