"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from snapdiff.llm import lexical_search
from snapdiff.llm.lexical_search import best_documents


def terms(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_result(docs, items, k=10):
    docs = [(i, Counter(terms(t))) for i, t in docs]
    some = sum(1 for _, c in docs if c)
    total = sum(sum(c.values()) for _, c in docs)
    have = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * have[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_ranks_equal_scoring_every_document(spark, corpus, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 4))) for _ in range(300)]
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    for i in range(1000, 3000):
        texts[i] = rng.choice([" ", "-", "\x00"]).join(
            rng.choices(words, weights=range(1, 301), k=int(rng.paretovariate(0.7)) % 300 + 1)).title()
    texts |= {i: texts[1000] for i in range(4000, 4300)}
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "unheard-of"), (43, texts[1000]), (44, texts[10])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, m int").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    expected = plain_result(texts.items(), items)
    assert len(expected) > 300
    assert sorted(map(tuple, best_documents(docs, queries).collect())) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 20)
    assert sorted(map(tuple, best_documents(docs, queries).collect())) == expected
    assert best_documents(docs.limit(0), queries).count() == best_documents(docs, queries.limit(0)).count() == 0


def test_few_documents_are_scored_exactly():
    """Bounds leave only a small part of a bucket to be scored."""
    import numpy as np
    rng = np.random.default_rng(1)
    n, n_terms, n_docs = 30, 2000, 1024
    weights = np.sort(rng.integers(500, 12000, n))[::-1].astype(np.int64)
    doc = np.repeat(np.arange(n_docs), 60)
    term = np.concatenate([rng.choice(n_terms, 60, replace=False) for _ in range(n_docs)])
    impact = rng.integers(400_000, 900_000, len(doc))
    own = term[:n]
    length = np.sqrt(np.bincount(doc, impact.astype(float) ** 2))
    order = np.argsort(-length, kind="stable")
    rank = np.argsort(order)
    at = np.argsort(rank[doc], kind="stable")
    bucket = lexical_search.Bucket(rank[doc][at], term[at], impact[at], length[order], n_terms)
    tail = np.sqrt(np.append(np.cumsum(weights[::-1].astype(float) ** 2)[::-1], 0))
    every, scores = bucket.search(own, weights, tail, 1)
    least = int(np.sort(scores)[-1])
    near, exact = bucket.search(own, weights, tail, least)
    assert least in exact and len(near) < len(every) / 4
    assert not len(bucket.search(own, weights, tail, int(tail[0] * length.max()) + 10 ** 6)[0])
