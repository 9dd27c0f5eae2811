from tests.llm.frames import docs_frame, words
from trendwise.llm.decontamination import find_benchmark_items

# Made-up questions.
ITEMS = [
    (1, "Anna has 12 apples and gives 5 apples to her friend Boris. How many apples does Anna have left after she gives Boris his 5 apples?"),
    (2, "A train leaves the old station at 9 and travels for 3 hours at a speed of 80 km until it reaches the next town by the sea."),
    (3, "What is the capital of peru"), (4, "Why"), (5, None), (6, "")]


def found(spark, texts, items=ITEMS, **options):
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs_frame(spark, texts), items, **options).collect()}


def test_copies_and_other_values(spark):
    before, after = " ".join(words(1, 80)), " ".join(words(2, 8000))
    other = ITEMS[0][1].replace("Anna", "Clara").replace("12", "31").replace("5", "7").replace("Boris", "Dmitri")
    rows = found(spark, {
        1: ITEMS[0][1], 2: f"{before} {ITEMS[0][1]} {after}", 3: f"{before}. {other}", 4: ITEMS[1][1].upper().replace(" ", "\n"),
        5: f"{before} what is the capital of peru? {after}", 6: before, 7: None, 8: "", 9: "Why", 10: " ".join([ITEMS[1][1]] * 40)})
    assert rows.keys() == {(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (10, 2)}
    assert rows[1, 1].coverage == 1 and rows[1, 1].changed_values == 0
    assert rows[3, 1].changed_values > 0


def test_inconsistent_values_are_chance(spark):
    """The same sentence frame with values that do not follow the item's is another text."""
    mixed = ("Clara has 31 apples and gives 7 apples to her friend Dmitri. How many apples does Emil have left after she gives "
             "Fatima his 9 apples?")
    assert (1, 1) not in found(spark, {1: mixed}, min_coverage=0.8)


def test_copies_of_lists_and_after_headings(spark):
    items = [(1, "Add 12, 47, 35, 81 and 60"), (2, "What is the capital of France?"),
             (3, "Anna, Boris, Clara, Dmitri, Emil, Fatima, Georg, Hanna, Igor and Jana")]
    rows = found(spark, {1: f"Quiz 7\n{items[0][1]}\nNext", 2: f"Quiz 7\n{items[1][1]}", 3: f"Present were {items[2][1]} today",
                         4: "Quiz 7\nWhat is the capital of Peru?", 5: "Add 1, 2, 3, 4 and 5"}, items)
    assert {k: r.changed_values for k, r in rows.items()} == {(1, 1): 0, (2, 2): 0, (3, 3): 0, (4, 2): 1}


def test_one_odd_value_spares_the_other_windows(spark):
    long = ("Every morning Anna walks down to the harbour and counts the boats. On the way back Anna buys bread for the whole "
            "family and some milk. How many boats does Anna count in a week of seven days?")
    fruit = "A farmer sells 5 apples and 5 pears at the market, how many pieces of fruit does he sell?"
    rows = found(spark, {1: long.replace("back Anna", "back Ana"), 2: fruit.replace("5 apples", "7 apples").replace("5 pears", "9 pears")},
                 [(1, long), (2, fruit)])
    assert rows.keys() == {(1, 1), (2, 2)}
    assert rows[1, 1].coverage < 1 and rows[2, 2].coverage == 1 and rows[2, 2].changed_values == 2


def test_part_of_an_item(spark):
    half = " ".join(ITEMS[1][1].split()[:12])
    assert not found(spark, {1: half + " " + " ".join(words(3, 50))})


def test_no_rows_and_repeated_rows(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(1, ITEMS[1][1]), (1, ITEMS[1][1]), (None, ITEMS[1][1])], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items.union(items)).collect()] == [(1, 2)]
    assert find_benchmark_items(docs.limit(0), items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
