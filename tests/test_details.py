"""Fetch plans and skills in texts against plain loops over the small tables."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from snapdiff.plans import details, pages
from snapdiff.plans.common import snapshots


def test_fetch_plan(spark, sf_small):
    run = max(r[0] for r in snapshots(spark, sf_small).select("snapshot_date").distinct().collect())
    midnight = F.lit(dt.datetime(run.year, run.month, run.day, tzinfo=dt.timezone.utc))
    last = {}
    good = pages.extract_job_details(spark, sf_small).where(
        "http_status = 200 and job_ref is not null and title is not null and description is not null")
    for r in good.where(F.col("fetched_at") < midnight).orderBy("fetched_at", "page_id").collect():
        last[r["job_ref"]] = r
    expected = {}
    for r in snapshots(spark, sf_small, [run]).collect():
        page = last.get(r["job_ref"])
        if page is None:
            reason = "new"
        elif any(r[c] is not None and " ".join(r[c].split()) != page[c] for c in ("title", "location", "salary_text")):
            reason = "changed"
        else:
            reason = "stale" if (run - page["fetched_at"].date()).days >= 10 else None
        if reason:
            expected[r["job_ref"]] = (reason, page and page["fetched_at"])
    got = details.detail_fetch_plan(spark, sf_small).collect()
    assert {r["job_ref"]: (r["reason"], r["last_fetched_at"]) for r in got} == expected and len(got) == len(expected)
    assert all(re.fullmatch(r"https://[^?#]*/jobs/[^?#]+", r["url"]) for r in got)


def test_named_skills_are_whole_words_in_order(spark):
    aliases = spark.createDataFrame(
        [("spark", "Apache Spark"), ("apache-spark", "Apache Spark"), ("cv", "Computer Vision"), ("c++", "C++"),
         ("computer vision", "Computer Vision"), ("+++", "Plus"), ("machine learning ops", "MLOps")],
        "alias string, skill string")
    texts = {"a": "Sparkling SPARK, apache\nspark", "b": "computer, Vision; cv", "c": "vision computer learning ops",
             "d": "Machine   learning\tOps and sparkle", "e": None, "f": "", "g": "ops"}
    docs = spark.createDataFrame(list(texts.items()), "job_ref string, description string")
    got = sorted(map(tuple, details.named_skills(docs, aliases).collect()))
    assert [g for g in got if g[1] != "C++"] == [("a", "Apache Spark"), ("b", "Computer Vision"), ("d", "MLOps")]


def test_skills_of_descriptions_and_tags(spark, sf_small):
    got = details.skills_in_descriptions(spark, sf_small).collect()
    assert got and {r["in_tags"] for r in got} == {True, False}
    assert len({(r["job_ref"], r["skill"]) for r in got}) == len(got)
