import random
from collections import defaultdict

import numpy as np
import pytest

from trendwise.llm.prefix_trie import prefix_trie, sort_sequences

TURNS = "conv_id long, position long, role string, text string, conv_ids string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Every node by walking through each conversation: its values and the conversations that end there."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = sum(saved[child] for child in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
    return {(min(found), len(path)): (min(members[path[:-1]]) if path else None, len(found), len(children[path]), leaves[path], saved[path],
                                      [conv for conv in found if len(conversations[conv]) == len(path)])
            for path, found in members.items()}


def turns_frame(spark, conversations):
    rows = [(conv, at, role or None, text or None, "x") for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows += [(conv, None, None, None, "x") for conv, turns in conversations.items() if not turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def found_trie(trie) -> dict:
    ends = defaultdict(list)
    for row in sorted(trie.ends.collect(), key=lambda row: row["run"]):
        ends[row["conv_id"], row["depth"]] += row["ends"]
    rows = trie.nodes.collect()
    assert len({(row["conv_id"], row["depth"]) for row in rows}) == len(rows)
    return {(row["conv_id"], row["depth"]): (row["parent_conv_id"], row["n_convs"], row["n_children"], row["n_leaves"], row["saved_chars"],
                                             ends[row["conv_id"], row["depth"]]) for row in rows}


# Made-up chat turns from a few words, so that many conversations begin alike.
@pytest.mark.parametrize("per_range", [1, 12, 1_000_000])
def test_equals_walking_through_each_conversation(spark, per_range):
    rng = random.Random(per_range)
    conversations = {rng.randint(-10**12, 10**12): [("user", rng.choice(["hi", "no", ""]))] * rng.randint(0, 2) + [
        (rng.choice(["user", ""]), rng.choice(["a", "bcd"])) for _ in range(rng.randint(0, 4))] for _ in range(150)}
    conversations |= {i: [("user", "the same"), ("bot", "answer")] for i in range(100)}
    long = [("user", str(i % 7)) for i in range(90)]
    conversations |= {1000: long, 1001: long, 1002: long[:70], 1003: long[:70] + [("bot", "else")], 1004: []}
    assert found_trie(prefix_trie(turns_frame(spark, conversations), per_range)) == plain_trie(conversations)


def test_tables_without_turns(spark):
    assert found_trie(prefix_trie(turns_frame(spark, {}))) == {}
    silent = {5: [], 3: []}
    assert found_trie(prefix_trie(turns_frame(spark, silent))) == plain_trie(silent) == {(3, 0): (None, 2, 0, 1, 0, [3, 5])}


def test_sequences_longer_than_a_matrix_are_sorted():
    rng = random.Random(4)
    sequences = [[rng.choice([1, 1, 1, 1, 1, 1, 1, 1, 1, 2]) for _ in range(rng.choice([0, 31, 32, 33, 64, 200]))] for _ in range(60)] * 2
    first = np.cumsum([0, *map(len, sequences)])
    order, shared = sort_sequences(np.array(sum(sequences, []), dtype=np.uint64), first, np.arange(len(sequences)))
    assert order.tolist() == sorted(range(len(sequences)), key=lambda i: (sequences[i], i))
    for (i, j), known in zip(zip(order, order[1:]), shared[1:]):
        a, b = sequences[i], sequences[j]
        assert known == next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
