"""Scraper health and landing: crawl outcomes, late and repeated records, ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.text import hours_between, minutes_between, utc_date
from snapdiff.functions.urls import JOB_REF_PATTERN, job_ref_of_url, valid_job_ref
from snapdiff.plans import daily
from snapdiff.plans.common import DATE, KEY, resolve_run, snapshots, valid_sightings
from snapdiff.plans.daily import store_path
from snapdiff.sources import files, tables


def _records_per_crawl(spark, data_dir) -> DataFrame:
    """Distinct sightings per crawl attempt (reduced map-side before the shuffle)."""
    s = tables.sightings(spark, data_dir).select("crawl_id", "sighting_id").distinct()
    return s.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_n_records"))


def crawl_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: feeds, attempts, outcomes, feeds without success, records."""
    runs = tables.crawl_runs(spark, data_dir)
    per_feed = runs.groupBy("run_date", "feed").agg(
        F.max(F.col("status") == "succeeded").alias("_ok"))
    feeds = per_feed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.count_if(~F.col("_ok")).alias("n_feeds_no_success"))
    attempts = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "succeeded").alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "interrupted").alias("n_interrupted"))
    records = (runs.select("crawl_id", "run_date").join(_records_per_crawl(spark, data_dir),
                                                        "crawl_id")
               .groupBy("run_date").agg(F.sum("_n_records").alias("n_records")))
    return (attempts.join(feeds, "run_date").join(records, "run_date", "left")
            .select("run_date", "n_feeds", "n_attempts", "n_succeeded", "n_failed",
                    "n_interrupted", "n_feeds_no_success",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")))


def _feed_days(runs: DataFrame) -> DataFrame:
    """Every feed with every run date.

    Run dates are a short list (one per day of the window), so each feed row
    is expanded by that list rather than joining two tables without a key.
    """
    dates = sorted(r[0] for r in runs.select("run_date").distinct().collect())
    if not dates:
        return runs.select("feed", "run_date").where(F.lit(False))
    return runs.select("feed").distinct().select(
        "feed", F.explode(F.array(*[F.lit(d) for d in dates])).alias("run_date"))


def missed_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed and run date without a successful crawl attempt."""
    runs = tables.crawl_runs(spark, data_dir)
    grid = _feed_days(runs)
    recs = _records_per_crawl(spark, data_dir)
    cells = (runs.join(recs, "crawl_id", "left").groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by("status", "attempt").alias("last_status"),
        F.max(F.col("status") == "succeeded").alias("_ok"),
        F.sum(F.coalesce("_n_records", F.lit(0))).alias("n_records")))
    out = grid.join(cells, ["feed", "run_date"], "left").where(
        F.col("_ok").isNull() | ~F.col("_ok"))
    return out.select("feed", "run_date",
                      F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
                      "last_status",
                      F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def crawl_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and worst duration of successful crawls per feed; unfinished count."""
    runs = tables.crawl_runs(spark, data_dir)
    ok = (F.col("status") == "succeeded") & F.col("finished_at").isNotNull()
    minutes = F.when(ok, minutes_between("finished_at", "started_at"))
    return runs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("finished_at").isNull()).alias("n_unfinished"),
        F.percentile(minutes, 0.5).alias("median_minutes"),
        F.max(minutes).alias("max_minutes"))


def _jobs_per_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct jobs that all attempts of a feed saw on a run date, if any."""
    runs = tables.crawl_runs(spark, data_dir).select("crawl_id", "feed", "run_date")
    jobs = (tables.sightings(spark, data_dir).where(F.col(KEY).isNotNull())
            .select("crawl_id", KEY).distinct())
    return (jobs.join(runs, "crawl_id").groupBy("feed", "run_date")
            .agg(F.count_distinct(KEY).alias("n_jobs")))


def feed_coverage_daily(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Jobs seen per feed and day against the feed's median of the days before.

    The median covers ``window_days`` calendar days without those on which
    nothing was seen, so that missed crawls do not lower it.
    """
    grid = _feed_days(tables.crawl_runs(spark, data_dir))
    days = grid.join(_jobs_per_feed_day(spark, data_dir), ["feed", "run_date"], "left").select(
        "feed", "run_date", F.coalesce("n_jobs", F.lit(0)).cast("bigint").alias("n_jobs"))
    before = (Window.partitionBy("feed").orderBy(F.unix_date("run_date"))
              .rangeBetween(-window_days, -1))
    seen = F.when(F.col("n_jobs") > 0, F.col("n_jobs"))
    return days.withColumn("median_jobs", F.percentile(seen, 0.5).over(before)).withColumn(
        "coverage", F.col("n_jobs") / F.col("median_jobs"))


def feed_volume_drops(spark: SparkSession, data_dir: str, ratio: float = 0.5) -> DataFrame:
    """Feed-days whose distinct jobs fell below ``ratio`` of the feed's previous day."""
    per_day = _jobs_per_feed_day(spark, data_dir)
    w = Window.partitionBy("feed").orderBy("run_date")
    out = (per_day.withColumn("prev_date", F.lag("run_date").over(w))
           .withColumn("prev_n_jobs", F.lag("n_jobs").over(w)))
    return (out.where(F.col("prev_date").isNotNull()
                      & (F.col("n_jobs") < F.lit(ratio) * F.col("prev_n_jobs")))
            .select("feed", "run_date", "n_jobs", "prev_date", "prev_n_jobs",
                    (F.col("n_jobs") / F.col("prev_n_jobs")).alias("ratio")))


def _distinct_sightings(spark, data_dir) -> DataFrame:
    return tables.sightings(spark, data_dir).dropDuplicates(["sighting_id"])


def late_arrivals_report(spark: SparkSession, data_dir: str, late_hours: float = 24) -> DataFrame:
    """Per seen date: records, records landed more than a day late, worst delay."""
    s = _distinct_sightings(spark, data_dir).select("seen_at", "ingested_at")
    delay = hours_between("ingested_at", "seen_at")
    return s.groupBy(utc_date("seen_at").alias("seen_date")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(delay > late_hours).alias("n_late"),
        F.max(delay).alias("max_delay_hours"))


def on_time(cutoff_hours: float) -> Column:
    """Whether a sighting landed before the end of its UTC seen date plus ``cutoff_hours``."""
    next_midnight = F.unix_date(F.date_add(utc_date("seen_at"), 1)).cast("long") \
        * F.lit(86_400_000_000)
    return F.unix_micros("ingested_at") < next_midnight + F.lit(int(cutoff_hours * 3_600_000_000))


def late_days_report(spark: SparkSession, data_dir: str, cutoff_hours: float = 24) -> DataFrame:
    """Snapshot dates whose content changes once late records are included.

    See :func:`on_time`.  One grouping finds the sighting that each job's
    snapshot has with late records and the one it would have without.
    """
    latest = F.struct("seen_at", "sighting_id")
    chosen = valid_sightings(tables.sightings(spark, data_dir)).groupBy(utc_date("seen_at").alias(DATE), KEY).agg(
        F.max(latest).alias("_full"), F.max(F.when(on_time(cutoff_hours), latest)).alias("_timely"))
    out = chosen.groupBy(DATE).agg(
        F.count_if(F.col("_timely").isNull()).alias("n_missing_jobs"),
        F.count_if(F.col("_timely.sighting_id") != F.col("_full.sighting_id")).alias("n_replaced"))
    return out.where((F.col("n_missing_jobs") > 0) | (F.col("n_replaced") > 0))


def recompute_days(spark: SparkSession, data_dir: str, days) -> list:
    """Rebuild the stored snapshots and change log of ``days`` and of each
    one's next snapshot date (whose comparison used the old snapshot)."""
    _, _, dates = resolve_run(spark, data_dir)
    targets = set(days)
    for d in days:
        later = [x for x in dates if x > d]
        if later:
            targets.add(later[0])
    targets = sorted(targets)
    if targets:
        daily.build_daily_snapshots(spark, data_dir, targets)
        daily.change_history_backfill(spark, data_dir, days=targets, resume=False)
    return targets


def late_sighting_reconcile(spark: SparkSession, data_dir: str, cutoff_hours: float = 24,
                            recompute: bool = True) -> DataFrame:
    """Report the dates changed by late records and recompute what they affect.

    The report is checkpointed; its dates (one per affected day, a short
    list) drive the recomputation of the stored snapshots and change log
    of those dates and of their next snapshot dates.
    """
    report = late_days_report(spark, data_dir, cutoff_hours).checkpoint(eager=True)
    if recompute:
        recompute_days(spark, data_dir, [r[0] for r in report.select(DATE).collect()])
    return report


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, distinct ids, ids delivered more than once, extra rows."""
    s = tables.sightings(spark, data_dir).select("sighting_id", "ingested_at")
    per_id = s.groupBy(utc_date("ingested_at").alias("ingest_date"), "sighting_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("ingest_date").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("_n") > 1).alias("n_repeated_ids"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("n_extra_rows"))


FILLED_COLUMNS = [DATE, KEY, "observed_on", "carried", "title", "company", "location", "salary_text", "category"]


def fill_gaps(snaps: DataFrame, crawls: DataFrame) -> DataFrame:
    """Snapshots with jobs carried over dates on which no crawl could have seen them.

    A job stays from the last date it was listed until it is listed again,
    or until its feed has a successful crawl that shows it gone.  So each
    snapshot row knows by itself how long it counts, and only rows followed
    by a gap are copied.  Dates are those of snapshots and crawls.
    """
    dates = sorted({r[0] for r in snaps.select(DATE).union(crawls.select("run_date")).distinct().collect()})
    good = crawls.where(F.col("status") == "succeeded").select(
        "feed", F.col("run_date").alias(DATE), F.col("run_date").alias("_success"))
    seen = snaps.join(crawls.select("crawl_id", "feed"), "crawl_id", "left")
    # the next success after each date of a feed: one row per feed and date
    after = Window.partitionBy("feed").orderBy(F.unix_date(DATE)).rangeBetween(1, Window.unboundedFollowing)
    following = (seen.where(F.col("feed").isNotNull()).select("feed", DATE).distinct()
                 .withColumn("_success", F.lit(None).cast("date")).unionByName(good)
                 .withColumn("_gone", F.min("_success").over(after)).select("feed", DATE, "_gone").distinct())
    rows = (seen.withColumn("_again", F.lead(DATE).over(Window.partitionBy(KEY).orderBy(DATE)))
            .join(following, ["feed", DATE], "left")
            .withColumn("observed_on", F.col(DATE)).withColumn("carried", F.lit(False)))
    end = F.coalesce(F.least("_again", "_gone"), F.date_add(F.lit(dates[-1] if dates else None).cast("date"), 1))
    all_dates = F.array(*map(F.lit, dates)).cast("array<date>")
    carried = (rows.withColumn("_end", end)
               .where(F.col("feed").isNotNull() & (F.datediff("_end", DATE) > 1))
               .withColumn(DATE, F.explode(F.filter(all_dates, lambda d: (d > F.col("observed_on")) & (d < F.col("_end")))))
               .withColumn("carried", F.lit(True)))
    return rows.select(*FILLED_COLUMNS).unionByName(carried.select(*FILLED_COLUMNS))


def gap_filled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots without the holes of failed crawls, by date and apart from the observed ones."""
    path = daily.store_path(spark, data_dir, "filled_snapshots")
    filled = fill_gaps(snapshots(spark, data_dir), tables.crawl_runs(spark, data_dir)).checkpoint()
    written = files.write_partitions(filled, path, DATE)
    return files.read_snapshots(spark, path, written, schema=filled.schema).select(*FILLED_COLUMNS)


INGEST_COLUMNS = ["sighting_id", "crawl_id", "seen_at", "ingested_at", "job_ref", "job_url",
                  "title", "company", "location", "salary_text", "category", "seniority",
                  "employment_type", "tags", "posted_text", "page_no", "position", "seen_date"]


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined (sighting_id, reason)) of raw sightings."""
    reason = (F.when(F.col(KEY).isNull(), F.lit("missing job_ref"))
              .when(~valid_job_ref(KEY), F.lit("malformed job_ref")))
    tagged = records.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "sighting_id", F.col("_reason").alias("reason")).dropDuplicates(["sighting_id"])
    return valid, bad


def land_sightings(records: DataFrame, path: str, quarantine_path: str) -> list:
    """Store valid records once each, partitioned by seen_date; quarantine the rest.

    Every seen_date present in the input is rewritten as a whole (dynamic
    partition overwrite), so running again on the same input, or resuming
    after a stop part-way, leaves exactly the same stored rows; late
    records land in the partition of their seen_date.
    """
    valid, bad = split_valid(records)
    rows = (valid.dropDuplicates(["sighting_id"])
            .withColumn("seen_date", utc_date("seen_at")).select(*INGEST_COLUMNS))
    written = files.write_partitions(rows, path, "seen_date")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return written


def ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land scraped records with the declared schema; return the stored rows."""
    path = store_path(spark, data_dir, "sightings")
    records = tables.sightings(spark, data_dir)
    written = land_sightings(records, path, store_path(spark, data_dir, "quarantine"))
    schema = records.withColumn("seen_date", F.lit(None).cast("date")).schema
    return files.read_partitions(spark, path, "seen_date", written, schema=schema).select(
        *INGEST_COLUMNS)


def job_ref_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job key recovered from the link of records that lost it."""
    s = (tables.sightings(spark, data_dir).where(F.col(KEY).isNull())
         .select("sighting_id", "job_url").dropDuplicates(["sighting_id"]))
    ref = job_ref_of_url("job_url")
    return s.select("sighting_id", "job_url",
                    F.when(ref.rlike(JOB_REF_PATTERN), ref).alias("recovered_ref"))


# ------------------------------------------------------------ reference SQL

LATE_ARRIVALS_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (sighting_id) * FROM job_sightings)
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS seen_date, count(*) AS n_records,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(seen_at) > 24 * 3600e6) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(seen_at)) / 3600e6) AS max_delay_hours
FROM s GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_id AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, sighting_id,
                       count(*) AS n FROM job_sightings GROUP BY 1, 2)
SELECT ingest_date, sum(n) AS n_rows, count(*) AS n_ids,
       count(*) FILTER (WHERE n > 1) AS n_repeated_ids, sum(n) - count(*) AS n_extra_rows
FROM per_id GROUP BY 1
"""

CRAWL_HEALTH_DAILY_SQL = """
WITH feeds AS (SELECT run_date, feed, bool_or(status = 'succeeded') AS ok
               FROM crawl_runs GROUP BY 1, 2),
recs AS (SELECT r.run_date, count(DISTINCT s.sighting_id) AS n_records
         FROM crawl_runs r JOIN job_sightings s USING (crawl_id) GROUP BY 1)
SELECT r.run_date, (SELECT count(*) FROM feeds f WHERE f.run_date = r.run_date) AS n_feeds,
       count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'interrupted') AS n_interrupted,
       (SELECT count(*) FROM feeds f WHERE f.run_date = r.run_date AND NOT f.ok)
         AS n_feeds_no_success,
       coalesce((SELECT n_records FROM recs WHERE recs.run_date = r.run_date), 0) AS n_records
FROM crawl_runs r GROUP BY r.run_date
"""

CRAWL_DURATION_STATS_SQL = """
SELECT feed, count(*) AS n_attempts, count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished,
       quantile_cont((epoch_us(finished_at) - epoch_us(started_at)) / 60e6, 0.5)
         FILTER (WHERE status = 'succeeded' AND finished_at IS NOT NULL) AS median_minutes,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 60e6)
         FILTER (WHERE status = 'succeeded' AND finished_at IS NOT NULL) AS max_minutes
FROM crawl_runs GROUP BY feed
"""

JOB_REF_FROM_URL_SQL = """
WITH s AS (SELECT DISTINCT sighting_id, job_url FROM job_sightings WHERE job_ref IS NULL),
r AS (SELECT sighting_id, job_url,
             regexp_extract(job_url, '^[^?#]*?/jobs/([^/?#]+)', 1) AS seg FROM s)
SELECT sighting_id, job_url,
       CASE WHEN regexp_full_match(seg, 'jb-[0-9a-f]{12}') THEN seg END AS recovered_ref
FROM r
"""

MISSED_FEED_DAYS_SQL = """
WITH grid AS (SELECT f.feed, d.run_date FROM (SELECT DISTINCT feed FROM crawl_runs) f,
                                          (SELECT DISTINCT run_date FROM crawl_runs) d),
recs AS (SELECT crawl_id, count(DISTINCT sighting_id) AS n FROM job_sightings GROUP BY 1),
cells AS (SELECT feed, run_date, count(*) AS n_attempts,
                 arg_max(status, attempt) AS last_status,
                 bool_or(status = 'succeeded') AS ok, sum(coalesce(recs.n, 0)) AS n_records
          FROM crawl_runs LEFT JOIN recs USING (crawl_id) GROUP BY 1, 2)
SELECT g.feed, g.run_date, coalesce(c.n_attempts, 0) AS n_attempts, c.last_status,
       coalesce(c.n_records, 0) AS n_records
FROM grid g LEFT JOIN cells c USING (feed, run_date)
WHERE c.ok IS NULL OR NOT c.ok
"""

FEED_VOLUME_DROPS_SQL = """
WITH d AS (SELECT r.feed, r.run_date, count(DISTINCT s.job_ref) AS n_jobs
           FROM crawl_runs r JOIN job_sightings s USING (crawl_id)
           WHERE s.job_ref IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(run_date) OVER w AS prev_date, lag(n_jobs) OVER w AS prev_n_jobs
      FROM d WINDOW w AS (PARTITION BY feed ORDER BY run_date))
SELECT feed, run_date, n_jobs, prev_date, prev_n_jobs, n_jobs / prev_n_jobs AS ratio
FROM l WHERE prev_date IS NOT NULL AND n_jobs < 0.5 * prev_n_jobs
"""

FEED_COVERAGE_DAILY_SQL = """
WITH d AS (SELECT f.feed, t.run_date, count(DISTINCT s.job_ref) AS n_jobs
           FROM (SELECT DISTINCT feed FROM crawl_runs) f
           CROSS JOIN (SELECT DISTINCT run_date FROM crawl_runs) t
           LEFT JOIN crawl_runs r ON r.feed = f.feed AND r.run_date = t.run_date
           LEFT JOIN job_sightings s USING (crawl_id) GROUP BY 1, 2),
m AS (SELECT d.feed, d.run_date, d.n_jobs, median(b.n_jobs) AS median_jobs
      FROM d LEFT JOIN d b ON b.feed = d.feed AND b.n_jobs > 0
                          AND b.run_date BETWEEN d.run_date - 7 AND d.run_date - 1
      GROUP BY ALL)
SELECT feed, run_date, n_jobs, median_jobs, n_jobs / median_jobs AS coverage FROM m
"""
