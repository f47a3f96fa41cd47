"""Removal of shared lines against plain loops over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

from snapdiff.llm.lines import drop_shared_lines
from snapdiff.llm.skew import join_groups

SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def plain_result(texts, min_chars=20, min_docs=3):
    """For each id the number of lines, of dropped lines, and the text left."""
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    owners = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            owners[lower(line.strip(SPACE))].add(i)
    out = {}
    for i, own in lines.items():
        kept = [x for x in own if len(k := lower(x.strip(SPACE))) < min_chars
                or len(owners[k]) < min_docs or i == max(owners[k])]
        out[i] = len(own), len(own) - len(kept), "\n".join(kept)
    return out


def test_dropped_lines_equal_a_plain_count(spark, corpus):
    rng = random.Random(11)
    stock = ["All rights reserved, " + "éü"[i % 2] * (i % 4) + str(i) for i in range(12)] + [
        "é" * 19, "É" * 20, "é" * 20, "x" * 19, "x" * 20, " " + "y" * 19, "\x00" + "z" * 19]
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    for i in range(1000, 1200):
        own = [rng.choice([" ", "", "\t"]) + rng.choice([str.upper, str])(rng.choice(stock)) + rng.choice(["", "\r", " "])
               for _ in range(rng.randint(0, 9))]
        texts[i] = "\n".join(own)
    texts[2000] = "\n".join(["all rights reserved, 3"] * 50_000)
    docs = spark.createDataFrame([(i, t, "other") for i, t in texts.items()],
                                 "doc_id long, text string, positions string")
    got = {r[0]: tuple(r)[1:] for r in drop_shared_lines(docs).collect()}
    assert got == plain_result(texts)
    assert sum(g[1] for g in got.values()) > 100


def test_repeated_rows_null_ids_and_no_rows(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line)], "doc_id long, text string")
    assert [r["n_dropped"] for r in drop_shared_lines(docs).collect()] == [0] * 4
    more = docs.union(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in drop_shared_lines(more).collect()) == [
        (0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_join_of_large_and_small_groups(spark):
    rows = spark.createDataFrame([("big" if i % 3 else f"k{i % 50}", i) for i in range(5000)], "key string, i int")
    groups = rows.groupBy("key").count().where("key != 'k3'")
    got = join_groups(rows.checkpoint(), groups.checkpoint(), "key", "count")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(groups, "key").collect()))
