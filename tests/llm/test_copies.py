"""Near duplicates, repeated passages and benchmark passages against plain loops."""

from __future__ import annotations

from conftest import words

from snapdiff.llm.decontamination import find_benchmark_passages, window_size
from snapdiff.llm.near_duplicates import near_duplicate_groups
from snapdiff.llm.passages import remove_repeated_passages


def shingles(text, k):
    w = words(text)
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()}


def test_groups_equal_comparing_all_pairs(corpus):
    got = {r["doc_id"]: r for r in near_duplicate_groups(corpus, shingle_words=2).collect()}
    text = {r["doc_id"]: r["text"] for r in corpus.collect()}
    sets = {i: shingles("".join(c.lower() if c.isascii() else c for c in t or ""), 2) for i, t in text.items()}
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_removed_words_equal_looking_at_every_window(corpus):
    first, text = {}, {r["doc_id"]: words(r["text"]) for r in corpus.collect()}
    for i in sorted(text):
        for k in range(len(text[i]) - 49):
            first.setdefault(tuple(text[i][k:k + 50]), i)
    expected = {}
    for i, w in text.items():
        cut = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut))
    got = remove_repeated_passages(corpus).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert any(e[1] for e in expected.values())


def test_benchmark_items_are_found_in_long_texts(spark, corpus):
    texts = {r["doc_id"]: words(r["text"]) for r in corpus.where("length(text) between 500 and 2000").collect()}
    host, item = max(texts), texts[max(texts)][10:50]
    docs = spark.createDataFrame(
        [(1, " ".join(texts[host])), (2, " ".join(["X", *item[1:]]).upper()), (3, " ".join(item[:20])),
         (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, " ")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, items).collect()} == {(1, 7), (2, 7)}
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_an_unbroken_window_is_left_between_edits():
    for n in range(1, 400):
        changed = max(n - 4, 1) // 9
        assert 1 <= window_size(n) <= max(n - changed, 1)


def test_empty_table(corpus):
    none = corpus.limit(0)
    assert near_duplicate_groups(none).count() == remove_repeated_passages(none).count() == 0
