import random
import tempfile
from collections import Counter, defaultdict

import pytest

from tests.llm.frames import docs_frame, words
from trendwise.llm.sharding import Cutter, HashRange, minimax_starts, write_shards


def smallest_largest(sizes: list[int], shards: int) -> int:
    """The least possible size of the largest of ``shards`` contiguous runs, by trying every cut."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], sum(sizes[i:j])) for i in range(j + 1)) for j in range(len(sizes) + 1)]
    return int(best[-1])


@pytest.mark.parametrize("seed", range(30))
def test_capacity_equals_trying_every_cut(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 5, 90]) for _ in range(rng.randint(1, 14))]
    shards = rng.randint(1, 6)
    cutter = Cutter([HashRange(i, 63, size, 1) for i, size in enumerate(sizes)], shards)
    assert cutter.unclear() == []
    assert cutter.smallest_capacity(False) == smallest_largest(sizes, shards)


@pytest.mark.parametrize("hot", [1, 4000])
def test_close_hashes_are_told_apart(spark, hot):
    # Made-up hashes that share their first 16, 24 or 40 bits, so that ranges have to be split more than once.
    rng = random.Random(hot)
    hashes = [(rng.choice([5, 6]) << 47) + (rng.choice([0, 1]) << 39) + (rng.randint(0, 9) << 23) + rng.randint(0, 4) for _ in range(300)]
    rows = [(h, rng.randint(1, 50)) for h in hashes] + [(hashes[0], hot)]
    groups = Counter()
    for h, size in rows:
        groups[h] += size
    starts = minimax_starts(spark.createDataFrame(rows, "hash long, size long"), 5)
    shards = Counter()
    for h, size in groups.items():
        shards[sum(h >= start for start in starts)] += size
    assert max(shards.values()) == Cutter(
        [HashRange(h, 63, groups[h], 1) for h in sorted(groups)], 5).smallest_capacity(False)


def test_shards_hold_all_documents_once(spark):
    texts = {i: " ".join(words(i, 3 + i % 40)) for i in range(400)}
    texts |= {400 + i: "the same text" for i in range(150)} | {600: None, 601: "", 602: "long " * 3000}
    docs = docs_frame(spark, texts)
    docs = docs.withColumn("slot", docs["doc_id"])
    docs = docs.union(docs.where("doc_id = 3"))
    rows = write_shards(docs, tempfile.mkdtemp(prefix="shards-") + "/out", 4).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter([*texts, 3])
    slots, of_text, sizes = defaultdict(list), defaultdict(set), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        of_text[row["text"] or ""].add(row["shard"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in of_text.values())
    assert len(sizes) == 4 and max(sizes.values()) < 1.2 * 15001
    assert row.__fields__ == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]


def test_few_or_no_documents(spark):
    def written(texts):
        return write_shards(docs_frame(spark, texts), tempfile.mkdtemp(prefix="shards-") + "/out", 3)

    assert written({}).collect() == []
    assert [(row["shard"], row["slot"]) for row in written({7: "alone"}).collect()] == [(0, 0)]
