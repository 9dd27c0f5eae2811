import random

from pyspark.sql import functions as F

from tests.llm.frames import docs_frame, words
from trendwise.llm.toxicity import score_toxicity, text_features, train_toxicity

# Invented insults that share a beginning.
INSULTS = ["grumlofer", "grumlopa", "grumlonith", "zorbat", "Zorbat,"]


def corpus(count: int):
    rng, texts, toxic = random.Random(4), {}, {}
    for i in range(count):
        body = words(i, rng.randint(20, 120))
        toxic[i] = int(i % 8 == 0)
        if toxic[i]:
            body[3:3] = rng.sample(INSULTS, 3)
        texts[i] = " ".join(body)
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = corpus(1600)
    docs = docs_frame(spark, texts | {5000: None, 5001: "", 5002: "grumlokar " * 3000})
    # Only every second document has a label.
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 16 < 9], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, learn=F.col("doc_id") < 1000)
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in texts if i >= 1000]
    right = sum(rows[i].predicted == toxic[i] for i in held_out)
    assert right >= 0.98 * len(held_out)
    assert rows[5000].score == rows[5001].score < 0.3
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())


def test_insults_inside_unspaced_clauses(spark):
    """Clauses of random characters; the insults are invented and never begin one."""
    rng, texts = random.Random(9), {}
    for i in range(1200):
        clauses = ["".join(chr(rng.randint(0x4E00, 0x5200)) for _ in range(rng.randint(8, 20))) for _ in range(6)]
        if i % 8 == 0:
            clauses[2] = clauses[2][:6] + "龘靐齉" + clauses[2][6:]
        texts[i] = "，".join(clauses)
    docs = docs_frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in texts], "doc_id long, toxic int")
    rows = score_toxicity(docs, train_toxicity(docs, labels, learn=F.col("doc_id") < 800)).where("doc_id >= 800").collect()
    assert sum(r.predicted == (r.doc_id % 8 == 0) for r in rows) >= 0.98 * len(rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = docs_frame(spark, {1: "some text", 2: None})
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity(docs, none, learn=F.lit(True))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_long_words_are_read_to_their_end():
    assert set(text_features("a" * 200 + "b")) != set(text_features("a" * 200 + "c"))
