import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.frames import docs_frame, words
from trendwise.llm.alignment import CharacterSpans, PieceSpans, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made-up texts: split characters, byte fallback, marks of both vocabularies, all kinds of white space.
ODD_TEXTS = ["", None, " ", "   ", "\n", "x", " x ", "a  b\n\n  c\t d", "naïve 漢字 😀 é 🏳️‍🌈", "<|endoftext|> <s> a</s><unk>", "x▁y", "<0x41> b",
             "{\r\n  a;\r\n}", "it's they'll 'S", "12 345,6", "a" * 3000, "\x00 \x1c! \x85 a　b  c", "漢字仮名交じり文" * 30, "é ö ﬁ"]


def aligned_plainly(texts: dict) -> dict:
    """The same columns from whole texts, with both tokenizers' usual calls and token ends summed up from decoded bytes."""
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_bytes, b_bytes = CharacterSpans(BYTE_LEVEL).decoded, PieceSpans(PIECES).decoded
    groups, links, count = {}, {}, Counter()
    for key, text in texts.items():
        whole = f" {text}".encode()
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
        groups[key], links[key] = ([], [], []), []
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            continue
        ends = [{}, {}]
        for side, ids, size in ((0, a, a_bytes), (1, b, b_bytes)):
            at = 0
            for n, token in enumerate(ids):
                at += len(size[token])
                ends[side][at] = n
        cuts, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to_i, to_j = ends[0][end] + 1, ends[1][end] + 1
            cuts.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links[key].append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        groups[key] = (a, b, cuts)
        count.update(links[key])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    return {key: (len(a), len(b), len(cuts), len(cuts), sum(count[x] == highest[x[1]] for x in links[key]),
                  sum(count[x] for x in links[key]), ";".join(cuts)) for key, (a, b, cuts) in groups.items()}


def test_equals_the_alignment_of_whole_texts(spark):
    rng = random.Random(3)
    texts = dict(enumerate(ODD_TEXTS))
    texts |= {100 + i: " ".join(words(i % 7, 5 + i)) for i in range(60)}
    texts |= {1000 + i: "".join(rng.choice(" \n\t'.éß漢😀▁ aB7\r;{") for _ in range(rng.randint(1, 80))) for i in range(400)}
    docs = docs_frame(spark, texts).repartition(3)
    # Small chunks, so that counts come together from several.
    found = {row[0]: tuple(row)[1:] for row in align_tokenizers(docs, chunk_chars=2000).collect()}
    assert found == aligned_plainly(texts)
    assert found[4][:2] != (0, 0) and found[10] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_count_and_an_empty_table_is_empty(spark):
    docs = docs_frame(spark, {1: "one two", 2: "one"})
    rows = align_tokenizers(docs.union(docs), keep=lambda groups: groups.substr(1, 3)).orderBy("doc_id").collect()
    assert [row["doc_id"] for row in rows] == [1, 1, 2, 2]
    assert rows[3]["count_sum"] == 4 and len(rows[3]["groups"]) == 3
    assert align_tokenizers(docs.where("false")).collect() == []
