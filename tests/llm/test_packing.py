import os
from itertools import combinations

import numpy as np
import pytest

from postsift.llm import packing

SCHEMA = "doc_id bigint, text string, ids int, start string, _x string"
SPECIAL = "I'll don't A\x1cb\x85c 1.5 (ok.) <|endoftext|> éÉ İI a.. ́y 日本語。 \x0b z"


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def check(pieces, want, length):
    """Every id of every document lies in exactly one piece, and sequences have no gaps."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    joined = {}
    for doc, parts in by_doc.items():
        parts.sort(key=lambda x: x[0])
        ids = []
        for start, more, size in parts:
            assert start == len(ids) and size == len(want[doc])
            ids += more
        joined[doc] = ids
    assert joined == want
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    return [sum(size for _, size in parts) for parts in by_sequence.values()]


def test_round_trip_in_segments(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SEGMENT", 3000)
    texts = [None, "", "  ", SPECIAL, "word " * 9000, "x" * 5000, "Short one. " * 700] + ["A few words. And more"] * 300
    rows = [(i, t, 1, "s", None) for i, t in enumerate(texts)]
    encode = packing.WordIds(tokenizer).tokenizer.encode
    want = {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sizes = check(packing.pack(docs, tokenizer, length=256).collect(), want, 256)
    padding = sum(256 - s for s in sizes if s & (s - 1))
    assert padding < 0.03 * sum(sizes)


def test_cuts_cost_as_little_as_any(tokenizer):
    rng = np.random.default_rng(3)
    for _ in range(30):
        places = np.append(0, np.cumsum(rng.integers(3, 30, 9)))
        cost = np.append(0, rng.choice([0, 4, 24], 9))
        length = 64

        def total(cuts):
            sizes = np.diff(cuts)
            if (sizes > length).any() or places[-1] - cuts[-1] >= length:
                return np.inf
            return sum(length - sizes) + sum(cost[np.searchsorted(places, cuts[1:])]) + cuts[-1]

        best = min(total([0, *c]) for n in range(10) for c in combinations(places[1:].tolist(), n))
        assert total(packing.best_cuts(places, cost, length)) == best


def test_repeated_ids_and_empty_table(spark, tokenizer):
    twice = spark.createDataFrame([(None, "one two", 1, "", ""), (5, "a", 1, "", ""), (5, "a", 1, "", "")], SCHEMA)
    pieces = packing.pack(twice.coalesce(1), tokenizer).collect()
    assert sum(p.length for p in pieces) == 7
    assert {(p.doc_id, p.doc_tokens) for p in pieces} == {(None, 3), (5, 2)}
    assert sum(p.length for p in pieces if p.doc_id == 5) == 4
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []


def test_whole_table_has_little_padding(spark, tokenizer):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = packing.packed_documents(spark, root).groupBy("sequence_id").sum("length").collect()
    sizes = [r[1] for r in rows]
    assert max(sizes) == 2048
    assert sum(2048 - s for s in sizes if s & (s - 1)) < 0.01 * sum(sizes)


def test_ids_equal_the_tokenizers(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 8)
    words = packing.WordIds(tokenizer)
    texts = [SPECIAL, "Σίσυφος ΟΔΥΣΣΕΥΣ σας.", "İzmir IŞIK ŉa Ǆ ǅ Ǳ don't' ñandú café café ﬁ ß ẞ ÿŸ ªº µ ɏɐ", "Über uns, the end! x.,! ... a b c d e f g"] * 2
    for text in texts:
        got = words.of(text.encode()) & ~np.uint32(packing.ENDS_SENTENCE)
        assert got.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
