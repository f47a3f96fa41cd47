"""Queries without reference SQL, checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.components import connected_components
from snapdiff.plans import common, companies, learning, pages
from snapdiff.sources import tables


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _snap_rows(spark, data_dir):
    return common.snapshots(spark, data_dir).collect()


def _norm(v):
    if v is None:
        return None
    v = " ".join(v.split())
    v = v.replace("&amp;", "&")
    return v or None


def test_connected_components_equal_union_find(spark):
    # Made-up profiles: 1-2 share a domain, 2-3 a name key, 4 alone, 5-6 a domain
    # in different case, 7 has only NULLs.
    rows = [(1, "a.com", "k1"), (2, "a.com", "k2"), (3, None, "k2"), (4, "b.com", "k4"),
            (5, "C.com", "k5"), (6, "c.com", "k6"), (7, None, None)]
    df = spark.createDataFrame(rows, "id long, dom string, nk string") \
        .withColumn("dom", F.lower("dom"))
    got = {r.id: r.component for r in connected_components(df, "id", ["dom", "nk"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_company_duplicate_groups_cover_every_profile(spark, data_dir):
    comp = tables.companies(spark, data_dir).collect()
    parent = {c.company_id: c.company_id for c in comp}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = {}
    from snapdiff.functions.text import name_key
    nk = {r.company_id: r.k for r in tables.companies(spark, data_dir)
          .select("company_id", name_key("name").alias("k")).collect()}
    for c in comp:
        for key in (("d", c.domain.lower()) if c.domain else None, ("n", nk[c.company_id])):
            if key is None:
                continue
            if key in keys:
                a, b = find(keys[key]), find(c.company_id)
                parent[max(a, b)] = min(a, b)
            else:
                keys[key] = c.company_id
    groups = {}
    for c in comp:
        groups.setdefault(find(c.company_id), []).append(c.company_id)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r.company_id: (r.group_id, r.group_size)
           for r in companies.company_duplicate_groups(spark, data_dir).collect()}
    assert got == want


def _shingles(text):
    words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
    if len(words) < 5:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_against_all_pairs(spark, sf_small):
    cat = pages.job_details_latest_frame(spark, sf_small).where(
        F.col("description").isNotNull()).select("job_ref", "description").collect()
    sh = {r.job_ref: _shingles(r.description) for r in cat}
    exact = {}
    for a, b in itertools.combinations(sorted(sh), 2):
        if sh[a] and sh[b]:
            exact[(a, b)] = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
    got = {(r.job_ref_a, r.job_ref_b): r.similarity
           for r in pages.near_duplicate_postings(spark, sf_small).collect()}
    # jobs with the same text are each paired with the least of them only
    least = {b: a for (a, b), s in got.items() if s == 1}
    assert all(a not in least for a, _ in got)
    linked = {(a, b): 1.0 if a2 == b2 else got[a2, b2] for a, b in exact
              for a2, b2 in [sorted((least.get(a, a), least.get(b, b)))] if a2 == b2 or (a2, b2) in got}
    must = {p for p, s in exact.items() if s >= 0.85}
    assert must <= set(linked) and set(got) <= set(linked)
    for p, s in linked.items():
        assert s >= 0.7 and abs(s - exact[p]) < 1e-9


def test_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(1000).coalesce(1).select(F.col("id").cast("string").alias("job_ref"))
    sizes = [len(p) for p in learning.spread_rows(rows, 100).rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 200
    assert learning.spread_rows(rows, 1000).rdd.getNumPartitions() == 1


def test_learned_fills_meet_quality_targets(spark, sf_mid):
    assert learning.category_classifier_accuracy(spark, sf_mid) >= 0.9
    assert learning.salary_estimator_error(spark, sf_mid) <= 0.25
    filled = learning.salary_estimator(spark, sf_mid)
    assert filled.where("estimated_usd <= 0").count() == 0


def test_stored_catalogue_equals_one_pass(spark, data_dir):
    whole = pages.job_details_latest_frame(spark, data_dir)
    stored = sorted(tuple(r) for r in pages.job_details_latest(spark, data_dir).collect())
    again = sorted(tuple(r) for r in pages.job_details_latest(spark, data_dir).collect())
    assert stored == again == sorted(tuple(r) for r in whole.collect())
