"""Registered jobs without reference SQL: round trips, re-runs, bounds and
brute force over the small tables."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import (attributes, common, crawls, daily, daily_run, learning,
                            pages)
from snapdiff.sources import tables


def _key(t):
    return tuple((v is None, repr(v)) for v in t)


def rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=_key)


def test_read_snapshot_range_gives_back_the_snapshots(spark, sf_small):
    cols = ["snapshot_date", "job_ref", "title", "company", "location", "salary_text",
            "category", "seniority", "employment_type", "tags"]
    _, _, dates = common.resolve_run(spark, sf_small)
    want = common.snapshots(spark, sf_small, dates[-3:])
    for fmt in ("parquet", "csv", "json"):
        got = daily.read_snapshot_range(spark, sf_small, days=dates[-3:], fmt=fmt)
        assert rows(got, cols) == rows(want, cols), fmt


def test_daily_run_resumes_to_the_same_row(spark, sf_small):
    daily_run.run_day(spark, sf_small, restart=True, stop_after="snapshot")
    resumed = rows(daily_run.run_day(spark, sf_small))
    again = rows(daily_run.run_day(spark, sf_small, restart=True))
    counts = daily.daily_job_counts_frame(spark, sf_small)
    run = common.resolve_run(spark, sf_small)[0]
    want = rows(counts.where(F.col("snapshot_date") == run))
    assert resumed == again == want


def test_approximate_counts_are_within_bounds(spark, odd_dir):
    s = tables.sightings(spark, odd_dir).where(F.col("job_ref").isNotNull()).collect()
    exact_jobs, exact_ids = collections.defaultdict(set), collections.defaultdict(set)
    for r in s:
        d = r.seen_at.date()
        monday = d.fromordinal(d.toordinal() - d.weekday())
        exact_jobs[monday].add(r.job_ref)
        exact_ids[monday].add(r.sighting_id)
    got = {r.week_start: r for r in attributes.approx_distinct_jobs_weekly(spark, odd_dir)
           .collect()}
    assert set(got) == set(exact_jobs)
    for w, r in got.items():
        assert abs(r.n_jobs_est - len(exact_jobs[w])) <= 0.05 * len(exact_jobs[w])
        assert r.n_sightings == len(exact_ids[w])


def test_top_skills_counts(spark, odd_dir):
    skills = {r.tag: r.skill for r in attributes.skill_alias_resolution(spark, odd_dir).collect()}
    seen, counts = set(), collections.Counter()
    for r in tables.sightings(spark, odd_dir).where(F.col("job_ref").isNotNull()).collect():
        if r.sighting_id in seen:
            continue
        seen.add(r.sighting_id)
        counts.update({skills[t] for t in (r.tags or []) if t is not None and skills[t]})
    got = {r.skill: r.n_est for r in attributes.approx_top_skills(spark, odd_dir).collect()}
    n = len(seen)
    for skill, est in got.items():
        assert abs(est - counts[skill]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[:20][-1]
    assert {s for s, c in counts.items() if c > twentieth + 0.002 * n} <= set(got)


def test_approx_salary_quantiles_rank_error(spark, sf_small):
    _, _, dates = common.resolve_run(spark, sf_small)
    values = collections.defaultdict(list)
    for d in dates:
        usd = attributes.salary_usd_normalized_frame(spark, sf_small, d).where(
            (F.col("period") == "year") & F.col("rate").isNotNull())
        for r in usd.select("category", ((F.col("min_usd") + F.col("max_usd")) / 2)).collect():
            values[r[0]].append(r[1])
    got = {r.category: r for r in attributes.approx_salary_quantiles(spark, sf_small).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n_values == n
        for p, est in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_ingest_keeps_each_valid_record_once(spark, odd_dir):
    got = crawls.ingest_sightings(spark, odd_dir)
    src = tables.sightings(spark, odd_dir).collect()
    valid = {r.sighting_id for r in src
             if r.job_ref is not None and re.fullmatch(r"jb-[0-9a-f]{12}", r.job_ref)}
    ids = [r.sighting_id for r in got.select("sighting_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == valid


def test_text_jobs_over_the_catalogue(spark, sf_small):
    cat = pages.job_details_latest_frame(spark, sf_small).where(
        F.col("description").isNotNull()).collect()
    groups = collections.defaultdict(set)
    for r in cat:
        groups[" ".join(r.description.lower().split())].add(r.job_ref)
    want = sorted((min(g), tuple(sorted(g)), len(g)) for g in groups.values() if len(g) > 1)
    got = sorted((r.first_job_ref, tuple(r.job_refs), r.n_jobs)
                 for r in pages.exact_duplicate_descriptions(spark, sf_small).collect())
    assert got == want

    per_lang = collections.defaultdict(collections.Counter)
    for r in cat:
        terms = {w.lower() for w in re.findall(r"[^\W\d_]+", r.description)}
        per_lang[r.lang].update(t for t in terms if len(t) >= 3)
    got_terms = collections.defaultdict(list)
    for r in pages.description_term_counts(spark, sf_small).collect():
        got_terms[r.lang].append((r.rank, r.term, r.n_jobs))
    for lang, counter in per_lang.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        assert sorted(got_terms[lang]) == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]


def test_page_checks_against_python(spark, sf_small):
    det = pages.extract_details(tables.board_pages(spark, sf_small).where(
        "kind = 'detail' AND http_status = 200")).collect()
    mix = collections.defaultdict(lambda: [0, set()])
    for r in det:
        key = (r.fetched_at.date(), r.lang)
        mix[key][0] += 1
        if r.job_ref is not None:
            mix[key][1].add(r.job_ref)
    want = sorted(((d, lang, n, len(j)) for (d, lang), (n, j) in mix.items()), key=_key)
    assert rows(pages.page_language_mix(spark, sf_small)) == want

    links = pages.extract_listing_links(spark, sf_small).collect()
    seen = {(r.crawl_id, r.job_ref) for r in tables.sightings(spark, sf_small).collect()}
    per_page = collections.defaultdict(set)
    crawl = {}
    for r in links:
        if r.job_ref is not None:
            per_page[r.page_id].add(r.job_ref)
            crawl[r.page_id] = r.crawl_id
    want = sorted((p, crawl[p], len(refs), sum((crawl[p], j) in seen for j in refs),
                   sum((crawl[p], j) not in seen for j in refs),
                   tuple(sorted(j for j in refs if (crawl[p], j) not in seen)))
                  for p, refs in per_page.items())
    got = sorted((r.page_id, r.crawl_id, r.n_links, r.n_found, r.n_missing, tuple(r.missing_refs))
                 for r in pages.listing_coverage_check(spark, sf_small).collect())
    assert got == want


def test_role_mapping_covers_every_title_once(spark, sf_small):
    got = learning.role_taxonomy_mapping(spark, sf_small).collect()
    titles = {r.title for r in common.snapshots(spark, sf_small).collect() if r.title}
    assert sorted(r.title for r in got) == sorted(titles)
    roles = {name for name, _ in learning.ROLE_PATTERNS} | {"Other"}
    assert {r.role for r in got} <= roles


def test_extraction_fill_counts_the_fields_of_extracted_pages(spark, sf_small):
    pages_seen, filled = collections.Counter(), collections.Counter()
    html = {r["page_id"]: r["html"] for r in tables.board_pages(spark, sf_small).collect()}
    fields = [f for f in pages.DETAIL_FIELDS if f != "lang"]
    details = pages.extract_job_details(spark, sf_small).withColumn(
        "day", F.to_date("fetched_at"))  # the session runs in UTC
    for r in details.where("http_status = 200").collect():
        if html[r["page_id"]]:
            pages_seen[r["day"]] += 1
            filled.update((r["day"], f) for f in fields if r[f] is not None)
    days = sorted(pages_seen)
    want = {}
    for before, day in zip([None, *days], days):
        for f in fields:
            want[day, f] = (pages_seen[day], filled[day, f], filled[day, f] / pages_seen[day],
                            before and filled[before, f] / pages_seen[before])
    got = pages.extraction_fill_daily(spark, sf_small).collect()
    assert len(got) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
