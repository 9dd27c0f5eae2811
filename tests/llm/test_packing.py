import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.frames import docs_frame, words
from trendwise.llm.packing import load_encoding, pack_documents, packing_patterns, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = ["", None, " ", "\n\n \t x", "it's they'll 'S", "<|endoftext|> x", "a <|endoftext|> b<|endoftext|>", "naïve 漢字 😀 é", "12 345,6", "a" * 3000, "x y z"]


def test_ids_equal_the_published_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoding = load_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(" \n'sé.#7aB") for _ in range(60)) for _ in range(200)]
    for text in texts:
        assert encoding.encode_to_numpy(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_white_space_is_encoded(space):
    text = "a <|endoftext|>" + space * 3_000_000 + "x"
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_ids(text, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("pieces, most_waste", [(1, 1.0), (40, 0.2), (30_000, 0.002)])
def test_patterns_cover_the_demand_exactly(pieces, most_waste):
    rng = random.Random(pieces)
    demand = Counter(rng.randint(1, 128) if rng.random() < 0.8 else 64 for _ in range(pieces))
    patterns, covered = packing_patterns(dict(demand), 256), Counter()
    for pattern, times in patterns:
        assert sum(n * count for n, count in pattern.items()) <= 256
        for n, count in pattern.items():
            covered[n] += count * times
    assert covered == demand
    waste = 1 - sum(n * count for n, count in demand.items()) / 256 / sum(times for _, times in patterns)
    assert waste <= most_waste
    assert packing_patterns({}, 256) == []


def test_every_token_lies_in_one_place(spark):
    texts = dict(enumerate(ODD_TEXTS)) | {100 + i: " ".join(words(i % 40, 30 + 13 * i)) for i in range(120)}
    encoding = load_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs_frame(spark, texts).repartition(5), capacity=128, step=4).collect():
        docs[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert docs.keys() == texts.keys()
    for key, pieces in docs.items():
        ids = np.array([*encoding.encode(texts[key] or "", allowed_special="all"), 0], dtype="<u4")
        at = 0
        for row in sorted(pieces, key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 128


def test_repeated_rows_and_no_rows(spark):
    rows = pack_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 1), (1, 3), (1, 3)]
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
