"""Saved pages, histories of details, openings and the table of open jobs."""

from __future__ import annotations

import datetime as dt

from snapdiff.plans import attributes, companies, crawls, daily, job_table, pages
from snapdiff.plans.common import snapshots
from snapdiff.sources import tables

PAGE = """<html lang="en"><body><a href="/jobs">All</a>
<h1 class="job-title">{title}</h1>
<li class="location">{location}</li><ul class="tags"><li>a</li><li>b</li></ul>
<article>first line

second line</article><a class="apply" href="/jobs/jb-1/apply?x=1">"""


def test_saved_pages(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "12.html").write_text(PAGE.format(title="É &amp; co", location="Paris"), encoding="utf-8")
    (folder / "7.html").write_text("<html><a class='other' href='/jobs/jb-2'>error", encoding="utf-8")
    got = {r["page_id"]: r for r in pages.extract_saved_pages(spark, str(folder), str(tmp_path / "out")).collect()}
    assert {*got} == {7, 12}
    row = got[12]
    assert (row["job_ref"], row["title"], row["location"], row["tags"], row["description"], row["company"]) == (
        "jb-1", "É & co", "Paris", ["a", "b"], "first line second line", None)
    assert got[7]["job_ref"] is None and got[7]["title"] is None


def test_detail_versions(spark):
    day = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    # page, minute of the fetch, status, title, tags
    fetches = [(1, 0, 200, "A", ["x", "y"]), (2, 1, 200, "A", ["x", "y"]), (3, 2, 200, "A", ["y", "x"]),
               (4, 3, 500, "B", None), (5, 4, 200, None, None), (7, 5, 200, "B", None), (6, 5, 200, "A", ["y", "x"]),
               (8, 6, 200, "A", ["y", "x"])]
    fields = ", ".join(f"{c} string" for c in pages.COMPARED_DETAILS if c not in ("title", "tags", "posted_on", "description"))
    rows = [("j", i, day + dt.timedelta(minutes=m), status, "en", title, tags, None, "text", None, None, None, None, None)
            for i, m, status, title, tags in fetches]
    details = spark.createDataFrame(rows, "job_ref string, page_id long, fetched_at timestamp, http_status int, lang string, "
                                          f"title string, tags array<string>, posted_on date, description string, {fields}")
    got = [(r["page_id"], r["prev_page_id"], r["changed_fields"]) for r in
           pages.detail_versions(details).orderBy("fetched_at", "page_id").collect()]
    assert got == [(1, None, []), (3, 2, ["tags"]), (7, 6, ["title", "tags"]), (8, 7, ["title", "tags"])]


def test_open_jobs_say_what_the_single_queries_say(spark, sf_small):
    got = {r["job_ref"]: r for r in job_table.open_jobs_enriched(spark, sf_small).collect()}
    run = daily.snapshot_pairs(spark, sf_small).agg({"snapshot_date": "max"}).first()[0]
    jobs = {r["job_ref"]: r for r in snapshots(spark, sf_small, [run]).collect()}
    assert {*got} == {*jobs}
    new = {r["job_ref"] for r in daily.new_jobs_today(spark, sf_small).collect()}
    company = {r["company"]: r["company_id"] for r in companies.company_name_resolution(spark, sf_small).collect()}
    places = {r["location"]: r for r in attributes.location_normalize(spark, sf_small).collect()}
    details = {r["job_ref"]: r for r in pages.job_details_latest(spark, sf_small).collect()}
    skills = {}
    for r in attributes.job_skills(snapshots(spark, sf_small, [run]), spark.read.parquet(f"{sf_small}/skill_aliases.parquet")).collect():
        skills.setdefault(r["job_ref"], set()).add(r["skill"])
    for job, row in got.items():
        assert row["is_new"] == (job in new) and row["skills"] == sorted(skills.get(job, ()))
        if row["company"] in company:
            assert row["company_id"] == company[row["company"]]
        if row["location"] is not None:
            assert (row["work_mode"], row["countries"]) == (
                places[row["location"]]["work_mode"], places[row["location"]]["countries"])
        assert (row["lang"], row["description"]) == (
            (details[job]["lang"], details[job]["description"]) if job in details else (None, None))
    assert job_table.open_jobs_enriched(spark, sf_small, "2030-01-01").count() == 0


def test_jobs_are_carried_over_failed_crawls(spark, sf_mid):
    snaps = {(r["snapshot_date"], r["job_ref"]): r for r in snapshots(spark, sf_mid).collect()}
    runs = tables.crawl_runs(spark, sf_mid).collect()
    feed = {r["crawl_id"]: r["feed"] for r in runs}
    good = {(r["feed"], r["run_date"]) for r in runs if r["status"] == "succeeded"}
    dates = sorted({d for d, _ in snaps} | {r["run_date"] for r in runs})
    expected, last = {}, {}
    for day in dates:
        last = {j: r for j, r in last.items() if (feed.get(r["crawl_id"]), day) not in good}
        last |= {j: r for (d, j), r in snaps.items() if d == day}
        for job, r in last.items():
            if r["snapshot_date"] == day or r["crawl_id"] in feed:
                expected[day, job] = (r["snapshot_date"], r["snapshot_date"] != day, r["title"], r["company"],
                                      r["location"], r["salary_text"], r["category"])
    got = crawls.gap_filled_snapshots(spark, sf_mid).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert any(r["carried"] for r in got)
