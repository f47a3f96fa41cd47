"""Rows and plain counterparts shared by the corpus tests."""

from __future__ import annotations

import random
import re

import pytest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    shared, texts = prose(70), [None, "", " \n\t", "one", "One", "x" * 30_000, "a b " * 20_000]
    for _ in range(30):
        base = prose(rng.randint(3, 200))
        texts += [" ".join(base)] * rng.randint(1, 4)
        for _ in range(rng.randint(0, 6)):
            near = base.copy()
            for _ in range(rng.randint(1, 6)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append("\n".join(near))
        texts.append(" ".join(prose(20) + shared + prose(20)))
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "mine")
            for i, t in enumerate(texts)]
    # columns that clash with names used inside the operators
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string")
