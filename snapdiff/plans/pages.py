"""Stored board pages: field extraction, links, fetch health and text analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions import html
from snapdiff.functions.text import squash_ws, utc_date
from snapdiff.functions.urls import canonical_url, job_ref_of_url, resolve_href
from snapdiff.operators import aggregates
from snapdiff.operators.minhash import similar_pairs, word_shingles
from snapdiff.operators.snapshots import latest_per_key
from snapdiff.plans.common import DATE, KEY, changed_dates, day_marks, in_days, snapshots
from snapdiff.plans.daily import store_path
from snapdiff.session import many_small_files
from snapdiff.sources import files, tables

DETAIL_COLUMNS = ["page_id", "crawl_id", "fetched_at", "http_status", "job_ref", "lang",
                  "title", "company", "location", "salary_text", "employment_type",
                  "seniority", "posted_on", "tags", "description"]


# Where the board's detail pages keep each field.
DETAIL_FIELDS = {
    "lang": html.Field("html", attr="lang"),
    "title": html.Field("h1", "job-title"),
    "company": html.Field("div", "company"),
    "location": html.Field("li", "location"),
    "salary_text": html.Field("li", "salary"),
    "employment_type": html.Field("li", "type"),
    "seniority": html.Field("li", "level"),
    "posted_on": html.Field("time", attr="datetime", cast="date"),
    "tags": html.Field("ul", "tags", items=True),
    "description": html.Field("article"),
}


def extract_fields(pages: DataFrame, fields: dict, keep: tuple = (),
                   link_class: str | None = None) -> DataFrame:
    """One typed record per page: ``keep`` columns, job_ref and ``fields``.

    job_ref comes from the page's URL or, with ``link_class``, from the
    page's first link of that class.

    Script, style and comment blocks are removed once per page; every
    field is then one column expression over that text, so extraction is a
    narrow, codegen'd projection with no shuffle and no Python worker.
    NULL or empty bodies give NULL fields; the row is kept.
    """
    body = F.when(F.col("html").isNotNull() & (F.col("html") != ""), F.col("html"))
    p = pages.withColumn("_clean", html.strip_blocks(body))
    c = F.col("_clean")
    return p.select(*[x for x in keep if x in pages.columns],
                    job_ref_of_url(html.first_href(c, link_class) if link_class else "url").alias("job_ref"),
                    *[html.field_value(c, f).alias(name) for name, f in fields.items()])


def extract_details(pages: DataFrame) -> DataFrame:
    """Job records of the board's detail pages (bad pages give NULL fields)."""
    return extract_fields(pages, DETAIL_FIELDS,
                          keep=("page_id", "crawl_id", "fetched_at", "http_status"))


def extract_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every detail page of the page table and store the records."""
    pages = tables.board_pages(spark, data_dir).where(F.col("kind") == "detail")
    records = extract_details(pages).select(*DETAIL_COLUMNS)
    path = store_path(spark, data_dir, "job_details")
    records.write.mode("overwrite").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def extract_saved_pages(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Extract job records from a folder of saved HTML files and store them.

    Each file is one page, named by its page_id.  Saved files have no URL,
    so the job is taken from the link to apply for it.
    """
    pages = files.read_pages(spark, folder, fmt="html").withColumn(
        "page_id", F.regexp_extract("url", r"([0-9]+)\.html?$", 1).try_cast("bigint"))
    records = extract_fields(pages, DETAIL_FIELDS, keep=("page_id",), link_class="apply")
    with many_small_files(spark):
        records.write.mode("overwrite").parquet(store)
    return spark.read.schema(records.schema).parquet(store)


def extract_links(pages: DataFrame, link_class: str = "job-link",
                  base_url: str | None = None) -> DataFrame:
    """Links of class ``link_class`` on listing pages, in document order.

    Root-relative links are resolved against ``base_url`` when given, else
    against the page's own scheme and host; pages read from files have no
    host, so their links stay as written.
    """
    body = F.when(F.col("html").isNotNull() & (F.col("html") != ""), F.col("html"))
    hrefs = html.anchor_hrefs(html.strip_blocks(body), link_class)
    keep = [c for c in ("page_id", "crawl_id") if c in pages.columns]
    links = pages.select(*keep, "url", F.posexplode(hrefs).alias("_pos", "_href"))
    base = F.lit(base_url) if base_url else F.col("url")
    job_url = resolve_href(F.col("_href"), base)
    return links.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"),
                        job_url.alias("job_url")).withColumn(KEY, job_ref_of_url("job_url"))


def extract_listings(pages: DataFrame, link_pattern: str = r'<a\b[^>]*href="([^"]*)"',
                     base_url: str | None = None) -> DataFrame:
    """One ``(url, position, job_url)`` row per link matching ``link_pattern``.

    The pattern's first group is the link.  Root-relative links are
    resolved against ``base_url``, else against the page's host; pages
    read from files have no host, so their links stay as written.
    """
    body = F.when(F.col("html").isNotNull() & (F.col("html") != ""), F.col("html"))
    links = F.regexp_extract_all(html.strip_blocks(body), F.lit(link_pattern), F.lit(1))
    rows = pages.select("url", F.posexplode(links).alias("_pos", "_href"))
    base = F.lit(base_url) if base_url else F.col("url")
    return rows.select("url", (F.col("_pos") + 1).cast("int").alias("position"),
                       resolve_href(F.col("_href"), base).alias("job_url"))


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job link of every stored listing page."""
    pages = tables.board_pages(spark, data_dir).where(F.col("kind") == "listing")
    return extract_links(pages)


def _good_details(spark, data_dir) -> DataFrame:
    pages = tables.board_pages(spark, data_dir).where(
        (F.col("kind") == "detail") & (F.col("http_status") == 200))
    return extract_details(pages)


CATALOGUE_FIELDS = ["page_id", "fetched_at", "lang", "title", "company", "location",
                    "salary_text", "posted_on", "tags", "description"]


def latest_good_records(details: DataFrame, fields: Sequence[str] = CATALOGUE_FIELDS) -> DataFrame:
    """Per job: the newest record with a title and the number of such records.

    Only the given ``fields`` are extracted from the pages, and the title.

    One grouped aggregation picks the newest good record (``max_by``
    ordered by goodness, fetch time and page id) and counts the good ones;
    it is combined map-side, so a job fetched very often (a pinned
    posting) ships one row per task rather than all of its pages.  The
    title condition orders the choice instead of filtering first: a filter
    on an extracted field would be pushed below the extraction and run the
    page's expressions twice.
    """
    good = details.where(F.col(KEY).isNotNull()).withColumn("_ok", F.col("title").isNotNull())
    best = F.max_by(F.struct(*fields),
                    F.struct(F.col("_ok"), F.col("fetched_at"), F.col("page_id")))
    per_job = good.groupBy(KEY).agg(best.alias("_r"), F.max("_ok").alias("_any"),
                                    F.count_if(F.col("_ok")).alias("n_fetches"))
    return per_job.where(F.col("_any")).select(
        KEY, *[F.col("_r." + c).alias(c) for c in fields], "n_fetches")


def job_details_latest_frame(spark: SparkSession, data_dir: str,
                             fields: Sequence[str] = CATALOGUE_FIELDS) -> DataFrame:
    """Latest good detail record per job with its number of good fetches, lazily."""
    return latest_good_records(_good_details(spark, data_dir), fields)


def job_details_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest good detail record of every job into the stored catalogue.

    The catalogue remembers the state of each fetch day that it has
    absorbed.  Jobs with pages on days that are new, or got pages since,
    are extracted from all of their pages; all others are carried over.
    """
    root = store_path(spark, data_dir, "job_catalogue")
    pages_ = tables.board_pages(spark, data_dir).where(
        (F.col("kind") == "detail") & (F.col("http_status") == 200))
    marks = day_marks(pages_, utc_date("fetched_at"), "page_id")
    stored, done, _ = files.read_version(spark, root)
    changed = changed_dates(marks, done)
    if stored is None or changed != []:
        if stored is None or not changed:
            rows = latest_good_records(extract_details(pages_))
        else:
            touched = in_days(pages_, "fetched_at", changed).select(
                job_ref_of_url("url").alias(KEY)).distinct()
            again = pages_.withColumn("_job", job_ref_of_url("url")).join(
                touched.withColumnRenamed(KEY, "_job"), "_job", "left_semi").drop("_job")
            rows = latest_good_records(extract_details(again)).unionByName(
                stored.join(touched, KEY, "left_anti"))
        stored = files.write_version(rows, root, marks)
    return stored.select(KEY, *CATALOGUE_FIELDS, "n_fetches")


COMPARED_DETAILS = ["title", "company", "location", "salary_text", "employment_type", "seniority",
                    "posted_on", "tags", "description"]


def detail_versions(details: DataFrame) -> DataFrame:
    """Each job's first good page and every good one that differs from the one before.

    Good pages have status 200, a job, a title and a description.  Pages
    are ordered by fetch time, then page_id.  Only digests of the compared
    fields are ordered per job, so that a job fetched very often does not
    bring all its descriptions into one task.
    """
    kept = ["page_id", "fetched_at", "lang", *COMPARED_DETAILS]
    good = details.where((F.col("http_status") == 200) & F.col(KEY).isNotNull()
                         & F.col("title").isNotNull() & F.col("description").isNotNull())
    digest = F.array(*[F.sha2(F.to_json(F.struct(c)), 256) for c in COMPARED_DETAILS])
    order = Window.partitionBy(KEY).orderBy("fetched_at", "page_id")
    differs = F.zip_with("digests", "_before", lambda a, b: a != b)
    names = F.array(*[F.lit(c) for c in COMPARED_DETAILS])
    versions = (good.select(KEY, "page_id", "fetched_at", digest.alias("digests"))
                .withColumn("_before", F.lag("digests").over(order))
                .withColumn("prev_page_id", F.lag("page_id").over(order))
                .where(F.col("_before").isNull() | (F.col("digests") != F.col("_before")))
                .select("page_id", "prev_page_id", F.coalesce(
                    F.filter(F.zip_with(names, differs, lambda n, d: F.when(d, n)), lambda n: n.isNotNull()),
                    F.array().cast("array<string>")).alias("changed_fields")))
    return good.select(KEY, *kept).join(versions, "page_id").select(
        KEY, "page_id", "fetched_at", "prev_page_id", "changed_fields", *kept[2:])


def job_details_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store how the full details of each job changed from fetch to fetch."""
    details = extract_job_details(spark, data_dir)
    path, history = store_path(spark, data_dir, "job_details_history"), detail_versions(details)
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def canonical_job_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical URL and job key of every raw job URL of pages and sightings."""
    pages = (tables.board_pages(spark, data_dir).where(F.col("kind") == "detail")
             .select(F.col("url").alias("raw_url")))
    cards = tables.sightings(spark, data_dir).select(F.col("job_url").alias("raw_url"))
    raw = pages.unionByName(cards).where(F.col("raw_url").isNotNull()).distinct()
    canon = canonical_url("raw_url")
    return raw.select("raw_url", canon.alias("canonical_url")).withColumn(
        KEY, F.when(F.col("canonical_url").isNotNull(),
                    F.regexp_extract("canonical_url", r"^https://[^/]*.*?/jobs/([^/]+)", 1))) \
        .withColumn(KEY, F.when(F.col(KEY) != "", F.col(KEY)))


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl attempt: fetch outcomes and URLs fetched more than once."""
    pages = tables.board_pages(spark, data_dir)
    status = F.col("http_status")
    has_body = F.col("html").isNotNull() & (F.col("html") != "")
    per_url = pages.groupBy("crawl_id", "url").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((status == 200) & has_body).alias("_ok"),
        F.count_if(status.between(400, 499)).alias("_c"),
        F.count_if(status.between(500, 599)).alias("_s"),
        F.count_if(status.isNull()).alias("_t"),
        F.count_if((status == 200) & ~has_body).alias("_e"))
    per_crawl = per_url.groupBy("crawl_id").agg(
        F.sum("_n").alias("n_pages"), F.sum("_ok").alias("n_ok"),
        F.sum("_c").alias("n_client_error"), F.sum("_s").alias("n_server_error"),
        F.sum("_t").alias("n_timeout"), F.sum("_e").alias("n_empty"),
        F.count_if(F.col("_n") > 1).alias("n_retried_urls"))
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "feed", "run_date")
    out = per_crawl.join(runs, "crawl_id", "left")
    counts = ["n_pages", "n_ok", "n_client_error", "n_server_error", "n_timeout", "n_empty",
              "n_retried_urls"]
    return out.select("crawl_id", "feed", "run_date", *[F.col(c).cast("bigint") for c in counts])


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail URLs whose latest fetch within a crawl failed."""
    pages = tables.board_pages(spark, data_dir).where(F.col("kind") == "detail")
    ok = F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull()
                    & (F.col("html") != ""), F.lit(False))
    last = F.max_by(F.struct(F.col("http_status"), F.col("fetched_at"), ok.alias("ok")),
                    F.struct("fetched_at", "page_id"))
    per = pages.groupBy("crawl_id", "url").agg(last.alias("_l"),
                                               F.count(F.lit(1)).alias("attempts"))
    return per.where(~F.col("_l.ok")).select(
        "crawl_id", "url", F.col("_l.http_status").alias("last_status"),
        F.col("_l.fetched_at").alias("last_fetched_at"), "attempts")


def detail_sighting_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail pages whose title or location disagrees with that day's snapshot."""
    details = (_good_details(spark, data_dir).where(F.col(KEY).isNotNull())
               .select("page_id", KEY, utc_date("fetched_at").alias("fetch_date"),
                       F.col("title").alias("page_title"),
                       F.col("location").alias("page_location")))
    snaps = snapshots(spark, data_dir).select(
        KEY, F.col(DATE).alias("fetch_date"), F.col("title").alias("snapshot_title"),
        F.col("location").alias("snapshot_location"))
    j = details.join(snaps, [KEY, "fetch_date"])

    def differs(a, b):
        return ~squash_ws(a).eqNullSafe(squash_ws(b))

    return j.where(differs("page_title", "snapshot_title")
                   | differs("page_location", "snapshot_location")).select(
        "page_id", KEY, "fetch_date", "page_title", "snapshot_title", "page_location",
        "snapshot_location")


def listing_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs linked on each archived listing page but not sighted by the same crawl."""
    links = (extract_listing_links(spark, data_dir).where(F.col(KEY).isNotNull())
             .select("page_id", "crawl_id", KEY).distinct())
    seen = (tables.sightings(spark, data_dir).where(F.col(KEY).isNotNull())
            .select("crawl_id", KEY).distinct().withColumn("_found", F.lit(True)))
    j = links.join(seen, ["crawl_id", KEY], "left")
    missing = F.when(F.col("_found").isNull(), F.col(KEY))
    out = j.groupBy("page_id", "crawl_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_if(F.col("_found").isNotNull()).alias("n_found"),
        F.array_sort(F.collect_list(missing)).alias("missing_refs"))
    return out.select("page_id", "crawl_id", "n_links", "n_found",
                      (F.col("n_links") - F.col("n_found")).alias("n_missing"), "missing_refs")


def page_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched job pages and distinct jobs per fetch day and page language."""
    d = _good_details(spark, data_dir)
    return d.groupBy(utc_date("fetched_at").alias("fetch_date"), "lang").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_distinct(KEY).alias("n_jobs"))


def extraction_fill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the job pages fetched each day that yield each field.

    Beside it stands the share of the previous day with pages: a sudden fall
    means that the board has changed its layout.
    """
    fields = [f for f in DETAIL_FIELDS if f != "lang"]
    fetched = tables.board_pages(spark, data_dir).where(
        (F.col("kind") == "detail") & (F.col("http_status") == 200) & (F.col("html") != ""))
    days = extract_details(fetched).groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_pages"), *[F.count(f).alias(f) for f in fields])
    per_field = days.unpivot(["fetch_date", "n_pages"], fields, "field", "n_filled")
    before = Window.partitionBy("field").orderBy("fetch_date")
    share = F.col("n_filled") / F.col("n_pages")
    return per_field.select("fetch_date", "field", "n_pages", "n_filled", share.alias("share"),
                            F.lag(share).over(before).alias("prev_share"))


def description_term_counts(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Most common description terms (letters only, 3+ characters) per language."""
    cat = job_details_latest_frame(spark, data_dir, ["lang", "description"]).where(F.col("description").isNotNull())
    words = F.transform(F.regexp_extract_all("description", F.lit(r"\p{L}+"), F.lit(0)),
                        lambda w: F.lower(w))
    terms = F.array_distinct(F.filter(words, lambda w: F.length(w) >= 3))
    per_job = cat.select("lang", KEY, F.explode(terms).alias("term"))
    counts = per_job.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n_jobs"))
    out = aggregates.ranked(counts, ["lang"], [F.col("n_jobs").desc(), F.col("term").asc()], top)
    return out.select("lang", F.col("rank").cast("int"), "term", "n_jobs")


def exact_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs sharing a description apart from case and spacing."""
    cat = job_details_latest_frame(spark, data_dir, ["description"]).where(F.col("description").isNotNull())
    key = squash_ws(F.lower("description"))
    groups = cat.groupBy(key.alias("_k")).agg(F.array_sort(F.collect_set(KEY)).alias("job_refs"))
    return groups.where(F.size("job_refs") >= 2).select(
        F.col("job_refs")[0].alias("first_job_ref"), "job_refs",
        F.size("job_refs").cast("bigint").alias("n_jobs"))


def near_duplicate_postings(spark: SparkSession, data_dir: str,
                            threshold: float = 0.8) -> DataFrame:
    """Pairs of different jobs with nearly the same description (5-word shingles).

    Jobs with the same shingles form a class, which its least job stands
    for.  Each other job of a class is paired with that one only, with
    similarity 1; classes are paired by the jobs that stand for them.
    """
    cat = job_details_latest_frame(spark, data_dir, ["description"]).where(F.col("description").isNotNull())
    words = F.transform(F.regexp_extract_all("description", F.lit(r"[\p{L}\p{N}]+"), F.lit(0)),
                        lambda w: F.lower(w))
    # a column of its own, as the shingles refer to the words many times
    docs = cat.select(KEY, words.alias("words")).select(KEY, word_shingles(F.col("words"), 5).alias("shingles"))
    pairs = similar_pairs(docs, KEY, "shingles", threshold)
    return pairs.select(F.col("id_a").alias("job_ref_a"), F.col("id_b").alias("job_ref_b"),
                        "similarity")


# ------------------------------------------------------------ reference SQL

PAGE_FETCH_OUTCOMES_SQL = """
WITH p AS (SELECT *, html IS NOT NULL AND html <> '' AS has_body FROM board_pages),
retried AS (SELECT crawl_id, count(*) AS n FROM (SELECT crawl_id, url FROM p GROUP BY 1, 2
                                                HAVING count(*) > 1) GROUP BY 1)
SELECT p.crawl_id, r.feed, r.run_date, count(*) AS n_pages,
       count(*) FILTER (WHERE http_status = 200 AND has_body) AS n_ok,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS n_client_error,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeout,
       count(*) FILTER (WHERE http_status = 200 AND NOT has_body) AS n_empty,
       coalesce(any_value(retried.n), 0) AS n_retried_urls
FROM p LEFT JOIN crawl_runs r USING (crawl_id) LEFT JOIN retried USING (crawl_id)
GROUP BY p.crawl_id, r.feed, r.run_date
"""

REFETCH_QUEUE_SQL = """
WITH d AS (SELECT * FROM board_pages WHERE kind = 'detail'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, url
                                        ORDER BY fetched_at DESC, page_id DESC) AS rn,
                  count(*) OVER (PARTITION BY crawl_id, url) AS attempts FROM d)
SELECT crawl_id, url, http_status AS last_status, fetched_at AS last_fetched_at, attempts
FROM ranked
WHERE rn = 1 AND (http_status IS NULL OR http_status <> 200 OR html IS NULL OR html = '')
"""

CANONICAL_JOB_URLS_SQL = r"""
WITH raw AS (SELECT url AS raw_url FROM board_pages WHERE kind = 'detail'
             UNION SELECT job_url FROM job_sightings),
p AS (SELECT raw_url, regexp_extract(raw_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS auth,
             regexp_extract(raw_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
      FROM raw WHERE raw_url IS NOT NULL),
c AS (SELECT raw_url, CASE WHEN auth <> '' AND NOT contains(auth, ' ')
                          THEN 'https://' || lower(regexp_replace(auth, ':\d+$', ''))
                               || regexp_replace(path, '/+$', '') END AS canonical_url FROM p)
SELECT raw_url, canonical_url,
       nullif(regexp_extract(canonical_url, '/jobs/([^/]+)', 1), '') AS job_ref
FROM c
"""
