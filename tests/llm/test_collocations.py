"""Phrases against counting every one of them, and cuts of very long texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from snapdiff.llm.arrays import text_parts
from snapdiff.llm.collocations import collocations


def plain_result(rows, least, percent, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                counts[lang or "und"][()] += 1
                counts[lang or "und"].update(tuple(words[i:j]) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            ranked.append((score, a, " ".join(p), l, r))
        ranked.sort(key=lambda x: (-x[0], -x[1], x[2].encode()))
        out += [(lang, i + 1, p, a, l, r, f[()], s) for i, (s, a, p, l, r) in enumerate(ranked[:top])]
    return sorted(out)


def test_phrases_equal_counting_all(spark, corpus):
    rng = random.Random(4)
    vocabulary = ["The", "of", "new", "york", "é", "É", "a\x01", "a", "\x00", "ÿ", *map(str, range(40))]
    rows = [(r["lang"], r["text"]) for r in corpus.collect()]
    for _ in range(300):
        words = []
        while len(words) < 60:
            words += rng.choice([["New", "York", "of", "old"], ["a", "a", "a", "a"], [rng.choice(vocabulary)],
                                 [rng.choice(vocabulary)], ["the", "end,"], ["x.y", "\t\n"]])
        rows.append((rng.choice(["en", "de", None]), " ".join(words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for least, percent, top in ((20, 100, 2000), (30, 60, 25)):
        got = collocations(docs, least=least, absorbed_percent=percent, top=top).collect()
        expected = plain_result(rows, least, percent, top)
        assert sorted(map(tuple, got)) == expected
        assert len(expected) > 50
    assert collocations(docs.limit(0)).count() == 0


def test_parts_of_a_long_text_cover_it_once():
    rng = random.Random(1)
    text = "".join(rng.choices(["é", "b", "c", " ", "\n "], weights=[5, 5, 5, 2, 1], k=5000))
    for overlap in (0, 3):
        own, previous = b"", None
        for part, n in text_parts(pa.array([text]), overlap=overlap, size=100):
            part = part[0].as_py().encode()
            assert previous is None or part.startswith(previous) or not part[len(previous):].strip()
            own, previous = own + part[:n], part[n:]
            assert len(previous.split()) <= overlap
        assert own == text.encode() and previous == b""
    assert [*text_parts(pa.array(["a", None]))] == [(pa.array(["a", None]), None)]
