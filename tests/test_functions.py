"""Column expressions on small hand-made rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapdiff.functions import html
from snapdiff.functions.location import countries, places, work_mode
from snapdiff.functions.salary import parse_salary
from snapdiff.functions.text import (clean_display_text, name_key, squash_ws, utc_date,
                                     week_start)
from snapdiff.functions.urls import canonical_url, job_ref_of_url, resolve_href, valid_job_ref


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")) \
        .first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("  Data  Engineer \t", "Data Engineer"),
    ("R&amp;D  Lead", "R&D Lead"),
    ("Line\none", "Line one"),
    ("   ", None),
    ("", None),
    (None, None),
    ("Case Kept", "Case Kept"),
    ("a b　c", "a b c"),
])
def test_clean_display_text(spark, raw, want):
    assert one(spark, raw, clean_display_text) == want


@pytest.mark.parametrize("raw,want", [
    ("Acme Inc.", "acme"), ("ACME, Inc", "acme"), ("Zenix Analytics GmbH", "zenix analytics"),
    ("Calara Health S.L.", "calara health"), ("Velelio  Ltd", "velelio"),
    ("Foo B.V.", "foo"), ("Bar AG", "bar"), ("Baz SAS", "baz"),
    ("Agile Inc Ltd", "agile inc"), ("Ümlaut AG", "ümlaut"), ("Nodot", "nodot"),
])
def test_name_key(spark, raw, want):
    assert one(spark, raw, name_key) == want


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2026, 9, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 9, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 9, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("day,monday", [
    (dt.date(2026, 9, 7), dt.date(2026, 9, 7)), (dt.date(2026, 9, 13), dt.date(2026, 9, 7)),
    (dt.date(2026, 9, 9), dt.date(2026, 9, 7)), (dt.date(2026, 9, 6), dt.date(2026, 8, 31)),
])
def test_week_start(spark, day, monday):
    assert one(spark, day, week_start, "v date") == monday


@pytest.mark.parametrize("text,want", [
    ("$120,000 - $150,000", (True, "USD", 120000.0, 150000.0, "year")),
    ("€70K - €90K", (True, "EUR", 70000.0, 90000.0, "year")),
    ("USD 130000-160000", (True, "USD", 130000.0, 160000.0, "year")),
    ("$45 - $60 per hour", (True, "USD", 45.0, 60.0, "hour")),
    ("$55K–$90K", (True, "USD", 55000.0, 90000.0, "year")),
    ("£163,000 - £198,000", (True, "GBP", 163000.0, 198000.0, "year")),
    ("CHF 261,000 - 291,000", (True, "CHF", 261000.0, 291000.0, "year")),
    ("$147K", (True, "USD", 147000.0, 147000.0, "year")),
    ("  $90k  ", (True, "USD", 90000.0, 90000.0, "year")),
    ("Competitive", (False, None, None, None, None)),
    ("n/a", (False, None, None, None, None)),
    ("$100 - ", (False, None, None, None, None)),
])
def test_parse_salary(spark, text, want):
    r = one(spark, text, parse_salary)
    assert (r.parsed, r.currency, r.min_amount, r.max_amount, r.period) == want


@pytest.mark.parametrize("loc,mode,n,cty", [
    ("Remote", "remote", 1, []),
    ("Remote (US)", "remote", 1, []),
    ("Hybrid - Boston, MA, United States", "hybrid", 1, ["United States"]),
    ("Paris, France; London, United Kingdom", "onsite", 2, ["France", "United Kingdom"]),
    ("Paris, France;; Lyon, France ;", "onsite", 2, ["France"]),
    ("Remote - Berlin, Germany; Montréal, Canada", "remote", 2, ["Canada", "Germany"]),
])
def test_location_parts(spark, loc, mode, n, cty):
    df = spark.createDataFrame([(loc,)], "v string")
    r = df.select(work_mode("v").alias("m"), F.size(places("v")).alias("n"),
                  countries("v").alias("c")).first()
    assert (r.m, r.n, r.c) == (mode, n, cty)


# Made-up pages for the test, with the defects stored pages have.
PAGE = """<html lang="de"><head><script>var s = "</p><h1 class='job-title'>x</h1>";</script>
<style>h1{}</style></head><body><!-- <h1 class="job-title">old</h1> -->
<h1 class="job-title big">
  R&amp;D <b>lead</b>
</h1><div class="company"><a href="/c">Acme &amp; Co</a></div>
<li class="location">Berlin,
 Germany</li><li class="salary">n/a</li><time datetime="2026-13-45">x</time>
<ul class="tags"><li>Python</li><li> SQL </li></ul>
<article class="description"><p>Line one</p><p>&amp;quot;two&amp;quot; &middot; &copy;</p>
</article></body></html>"""


def extract(spark, html_text):
    from snapdiff.plans.pages import extract_details
    df = spark.createDataFrame([(1, "https://h/jobs/jb-0123456789ab/x?y=1", html_text)],
                               "page_id long, url string, html string")
    return extract_details(df).first()


def test_extract_fields_from_messy_page(spark):
    r = extract(spark, PAGE)
    assert r.job_ref == "jb-0123456789ab"
    assert r.lang == "de"
    assert r.title == "R&D lead"
    assert r.company == "Acme & Co"
    assert r.location == "Berlin, Germany"
    assert r.salary_text == "n/a"
    assert r.posted_on is None
    assert r.tags == ["Python", "SQL"]
    assert r.description == 'Line one&quot;two&quot; · ©'


@pytest.mark.parametrize("body", [None, ""])
def test_missing_body_gives_null_fields(spark, body):
    r = extract(spark, body)
    assert r.job_ref == "jb-0123456789ab"
    assert all(r[c] is None for c in ("lang", "title", "company", "tags", "description"))


def test_truncated_page_and_h2_title(spark):
    r = extract(spark, '<html lang="en"><h2 class="job-title">T</h2><article>cut off')
    assert r.title is None and r.description is None and r.lang == "en"
    r = extract(spark, '<html><ul class="tags"></ul><h1 class="job-title">A</h1>')
    assert r.tags == [] and r.title == "A"


def test_listing_links_in_order_and_resolved(spark):
    from snapdiff.plans.pages import extract_links
    page = ('<a href="/jobs">nav</a><a class="job-link" href="/jobs/jb-aaaaaaaaaaaa/x?src=1">'
            '</a><!-- <a class="job-link" href="/jobs/jb-cccccccccccc/">old</a> -->'
            '<a class="card job-link" href="https://other/jobs/jb-bbbbbbbbbbbb">b</a>'
            '<a class="job-link">no href</a>')
    df = spark.createDataFrame([(1, 7, "http://Board.example:8080/feeds/a?page=2", page),
                                (2, 7, "https://b/", None)],
                               "page_id long, crawl_id long, url string, html string")
    rows = extract_links(df).orderBy("page_id", "position").collect()
    assert [(r.position, r.job_url, r.job_ref) for r in rows] == [
        (1, "http://Board.example:8080/jobs/jb-aaaaaaaaaaaa/x?src=1", "jb-aaaaaaaaaaaa"),
        (2, "https://other/jobs/jb-bbbbbbbbbbbb", "jb-bbbbbbbbbbbb")]


@pytest.mark.parametrize("raw,canon", [
    ("https://WWW.Board.example/jobs/jb-0123456789ab/Slug/?utm=1#apply",
     "https://www.board.example/jobs/jb-0123456789ab/Slug"),
    ("http://www.board.example/jobs/jb-0123456789ab/Slug",
     "https://www.board.example/jobs/jb-0123456789ab/Slug"),
    ("http://a b/c", None),
    ("not a url", None),
])
def test_canonical_url(spark, raw, canon):
    assert one(spark, raw, canonical_url) == canon


def test_job_ref_helpers(spark):
    df = spark.createDataFrame([("https://h/jobs/jb-0123456789ab/x?q#f",),
                                ("https://h/jobs/JB-0123456789AB",), ("https://h/x",)], "v string")
    rows = df.select(job_ref_of_url("v").alias("r"), valid_job_ref(job_ref_of_url("v")).alias("ok"))
    assert [tuple(r) for r in rows.collect()] == [
        ("jb-0123456789ab", True), ("JB-0123456789AB", False), (None, None)]


def test_resolve_href_keeps_absolute_and_relative_without_host(spark):
    df = spark.createDataFrame([("/jobs/x", "/local/file.html"), ("https://o/j", "https://p/")],
                               "h string, u string")
    assert [r[0] for r in df.select(resolve_href("h", "u")).collect()] == ["/jobs/x",
                                                                           "https://o/j"]


def test_squash_ws_equals_python_whitespace_rule(spark):
    samples = ["a    b", "\x1c x \x1f", "tab\tand\nnew", "​ kept"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r[0] for r in df.select(squash_ws("v")).collect()]
    assert got == [" ".join(s.split()) for s in samples]


def test_element_inner_and_text(spark):
    df = spark.createDataFrame([('<div class="company"><b>A</b>&lt;B&gt;</div>',)], "v string")
    r = df.select(html.element_inner("v", "div", "company").alias("i"),
                  html.element_text("v", "div", "company").alias("t")).first()
    assert r.i == "<b>A</b>&lt;B&gt;" and r.t == "A<B>"


def test_extract_listings_by_pattern(spark):
    from snapdiff.plans.pages import extract_listings
    # Made-up pages: one served from a host, one read from a file (no host).
    df = spark.createDataFrame(
        [("https://b.example/list", '<a href="/jobs/1">x</a> <a href="https://o/2">y</a>'),
         ("/saved/page.html", '<a href="/jobs/3">z</a>'), ("https://b/", None)],
        "url string, html string")
    rows = sorted(tuple(r) for r in extract_listings(df).collect())
    assert rows == [("/saved/page.html", 1, "/jobs/3"),
                    ("https://b.example/list", 1, "https://b.example/jobs/1"),
                    ("https://b.example/list", 2, "https://o/2")]
    based = extract_listings(df, base_url="https://base.example")
    assert "https://base.example/jobs/3" in {r.job_url for r in based.collect()}
