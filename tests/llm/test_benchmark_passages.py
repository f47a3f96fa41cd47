"""Benchmark passages in documents, against a look at every place."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from snapdiff.llm import decontamination
from snapdiff.llm.arrays import CHUNK_BYTES


def shingles(words):
    size = min(5, len(words))
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def places(docs, items):
    """Pairs with a similarity of 0.8 or more at some place."""
    own = {i: shingles(t.lower().split()) for i, t in items.items()}
    have = Counter(s for c in own.values() for s in c)
    found = set()
    for d, text in docs.items():
        words = text.lower().split()
        for i, text in items.items():
            n = len(text.split())
            size = min(5, n)

            def weight(s):
                return math.log(1 + len(items) / (have[s] if s in own[i] else 1))
            for start in range(1 - n, len(words)):
                part = words[max(0, start):start + n]
                passage = Counter(tuple(part[k:k + size]) for k in range(len(part) - size + 1))
                both = sum(weight(s) * c for s, c in (own[i] & passage).items())
                if both and both >= 0.8 * sum(weight(s) * c for s, c in (own[i] | passage).items()):
                    found.add((d, i))
    return found


@pytest.mark.parametrize("block", [3, 1000])
def test_edited_passages_equal_a_look_at_every_place(spark, monkeypatch, block):
    """Invented words; items share a preamble, and passages have up to four words replaced."""
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    rng = random.Random(5)
    known = [f"w{i}" for i in range(300)]
    preamble = rng.choices(known, k=12)
    items = {i: " ".join((preamble if i % 3 == 0 else []) + rng.choices(known, k=rng.choice([1, 4, 9, 30, 60])))
             for i in range(12)}
    docs = {}
    for d in range(60):
        passage = items[d % 12].upper().split() if d % 2 else items[d % 12].split()
        for _ in range(rng.randrange(5)):
            passage[rng.randrange(len(passage))] = "other"
        docs[d] = " ".join(rng.choices(known, k=40) + passage + rng.choices(known, k=rng.randrange(40)))
    got = decontamination.find_benchmark_passages(
        spark.createDataFrame([*docs.items()], "doc_id long, text string"),
        spark.createDataFrame([*items.items(), (0, items[0]), (99, None), (98, " ")], "item_id int, text string"))
    pairs = [(r["doc_id"], r["item_id"]) for r in got.collect()]
    expected = places(docs, items)
    assert len(pairs) == len({*pairs}) and {*pairs} == expected
    assert len(expected) > 20


def test_passages_across_the_parts_of_a_very_long_text(spark):
    rng = random.Random(6)
    items = {i: [f"{rng.randrange(10**4):05}" for _ in range(40)] for i in range(4)}
    border = CHUNK_BYTES // 6
    at = {0: 0, 1: border - 20, 2: 2 * border - 1, 3: 2 * border + 5000}
    text = [f"{rng.randrange(10**5):05}" for _ in range(2 * border + 5040)]
    for i, start in at.items():
        text[start:start + 40] = items[i]
    got = decontamination.find_benchmark_passages(
        spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string"))
    assert {r["item_id"]: (r["first_word"], r["similarity"]) for r in got.collect()} == {
        i: (start, 1.0) for i, start in at.items()}
