import random

import numpy as np
import xxhash

from tests.llm.frames import docs_frame, words
from trendwise.llm.components import connected_components
from trendwise.llm.simhash import _stars, fingerprint_links, near_duplicates, simhash, within_radius


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_pairs(prints: dict[int, int], radius: int):
    items = sorted(prints.items())
    return [(a, b) for i, (a, x) in enumerate(items) for b, y in items[i + 1:] if (x ^ y).bit_count() <= radius]


def test_fingerprint_by_hand():
    text = "The quick\tbrown FOX jumps Été"
    tokens = "the quick brown fox jumps Été".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash(text) == expected
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_bit_planes_equal_plain_distances():
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = np.array([b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2 ** 64 - 1)
                       for b in base for _ in range(8)], dtype=np.uint64)
    for radius in (0, 1, 2, 3, 7):
        near = np.unpackbits(within_radius(prints, radius)[0].view(np.uint8), axis=1, bitorder="little")[:, :len(prints)]
        assert (near == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()
    members, firsts = _stars(prints, 2)
    plain = roots(range(len(prints)), near_pairs(dict(enumerate(prints.tolist())), 2))
    assert roots(range(len(prints)), zip(members, firsts)) == plain


def test_far_blocks_are_abandoned():
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints[200] = prints[10] ^ np.uint64(5)
    near, planes = within_radius(prints, 2)
    assert planes[[10, 200]].tolist() == [64, 64]
    assert np.delete(planes, [10, 200]).max() < 64 and planes.mean() < 32
    assert np.bitwise_count(near).sum(axis=1).tolist() == [1 + (i in (10, 200)) for i in range(300)]


def test_links_with_full_keys(spark):
    """One large group under a single key, which finer keys must split without losing a link."""
    rng = random.Random(6)
    shared = rng.getrandbits(64)
    prints = {i: (shared & ~0xFFF) | rng.getrandbits(12) for i in range(400)} | {400 + i: rng.getrandbits(64) for i in range(100)}
    prints = {node: bits for bits, node in {b: n for n, b in prints.items()}.items()}
    signed = [(b - (1 << 64) if b >> 63 else b, n) for n, b in prints.items()]
    for full_key in (20, 4096):
        links = fingerprint_links(spark.createDataFrame(signed, "bits long, node long"), 2, full_key=full_key).collect()
        assert roots(prints, [tuple(r) for r in links]) == roots(prints, near_pairs(prints, 2))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(200, 200), (180, 99)]
    nodes = {n for link in links for n in link}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == roots(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    long = words(9, 3000)
    texts = {1: " ".join(words(7, 300)), 2: " ".join(words(7, 300)).upper(), 3: " ".join(words(8, 300)), 4: None, 5: "", 6: " \t",
             7: " ".join(long), 8: " ".join(long[:-1]), 9: "word"}
    rows = near_duplicates(docs_frame(spark, texts), 3, 2).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {i: simhash(t) for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == roots(texts, near_pairs(prints, 2))
    by_id = {r.doc_id: r.component_id for r in rows}
    assert by_id[2] == 1 and by_id[6] == 4 and by_id[8] == 7
    repeated = near_duplicates(spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string"), 3, 2)
    assert sorted((r.doc_id, r.component_id) for r in repeated.collect() if r.doc_id) == [(3, 3), (3, 3)]
    assert repeated.count() == 4
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 2).count() == 0
