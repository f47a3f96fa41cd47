"""The daily comparison: snapshots, t/t-1 pairs, new jobs, diff, change log.

Each public function takes ``(spark, data_dir, **params)`` and returns a
DataFrame.  Jobs that store data write below the session's store folder
(see :mod:`snapdiff.session`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators import aggregates, compare
from snapdiff.operators.snapshots import snapshot_pairs as pair_dates
from snapdiff.plans.common import (CHANGE_COLUMNS, COMPARE, DATE, KEY, RUN_DATES_SQL,
                                   SNAPSHOT_COLUMNS, SNAPSHOTS_SQL, as_date, empty_like,
                                   SNAPSHOT_TABLE, n_records, refresh_snapshots, resolve_run,
                                   snapshot_date_list, snapshots)
from snapdiff.session import dataset_store
from snapdiff.sources import files

CHANGE_LOG_TABLE = "change_log"
DIFF_ATTRS = ["title", "company", "location", "salary_text", "category"]


def store_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Folder of one derived table of a data folder."""
    return f"{dataset_store(spark, data_dir)}/{table}"


# ---------------------------------------------------------------- snapshots

def build_daily_snapshots(spark: SparkSession, data_dir: str,
                          days: Iterable | None = None) -> DataFrame:
    """Store the daily snapshots, one partition per date, and return them.

    Only dates with new or late records are built and replaced.
    """
    return snapshots(spark, data_dir, days).select(*SNAPSHOT_COLUMNS)


def snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot date with the snapshot date it is compared against."""
    dates = snapshot_date_list(spark, data_dir)
    found = spark.createDataFrame([(d,) for d in dates], f"{DATE} date")
    return pair_dates(found).select(DATE, "prev_date", "gap_days")


def read_snapshot_range(spark: SparkSession, data_dir: str, days: Iterable | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Read stored snapshots of the chosen days back (all days by default).

    Only the folders of those days are read.  For a format other than
    Parquet, the days are exported first.
    """
    cols = ["snapshot_date", "job_ref", "title", "company", "location", "salary_text",
            "category", "seniority", "employment_type", "tags"]
    snaps = snapshots(spark, data_dir, days).select(*cols)
    if fmt == "parquet":
        return snaps
    path = store_path(spark, data_dir, f"{SNAPSHOT_TABLE}_{fmt}")
    written = files.write_partitions(snaps, path, DATE, fmt=fmt)
    return files.read_snapshots(spark, path, written, schema=snaps.schema, fmt=fmt)


# --------------------------------------------------------------- comparison

def _run_snapshots(spark, data_dir, run_date):
    run, prev, _ = resolve_run(spark, data_dir, run_date)
    days = [d for d in (run, prev) if d is not None]
    snaps = snapshots(spark, data_dir, days)
    cur = snaps.where(F.col(DATE) == F.lit(run)) if run else empty_like(snaps)
    old = snaps.where(F.col(DATE) == F.lit(prev)) if prev else None
    return run, cur, old


def new_jobs_today(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Jobs of the run date's snapshot whose job_ref is absent at t-1."""
    _, cur, old = _run_snapshots(spark, data_dir, run_date)
    out = compare.new_items(cur, old, [KEY])
    return out.select(DATE, KEY, "title", "company", "location", "salary_text", "category",
                      "seniority")


def new_jobs_by_category(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Number of new jobs of the run date per board category."""
    return aggregates.count_by(new_jobs_today(spark, data_dir, run_date), ["category"])


def snapshot_diff_latest(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Every job of the run date and t-1 labelled added/removed/changed/unchanged."""
    run, cur, old = _run_snapshots(spark, data_dir, run_date)
    diff = compare.snapshot_diff(cur, old, [KEY], COMPARE, DIFF_ATTRS)
    return diff.select(F.lit(run).cast("date").alias(DATE), KEY, "change_type",
                       "changed_columns", "title", "company", "location", "salary_text",
                       "category")


def record_daily_changes(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Record the run date's changes in the change log and return what it holds.

    The run date's partition is replaced (cleared when nothing changed);
    other dates are untouched, so re-running is safe.  A date without a
    snapshot, when no crawl delivered anything, records nothing.
    """
    path = store_path(spark, data_dir, CHANGE_LOG_TABLE)
    diff = snapshot_diff_latest(spark, data_dir, run_date)
    run, _, dates = resolve_run(spark, data_dir, run_date)
    if run not in dates:
        return empty_like(diff).select(*CHANGE_COLUMNS)
    files.record_changes(diff, path, run)
    files.mark_finished(spark, path, {run: comparison_marks(spark, data_dir)[run]})
    return files.read_snapshots(spark, path, [run], schema=diff.schema).select(*CHANGE_COLUMNS)


def comparison_marks(spark: SparkSession, data_dir: str) -> dict:
    """For each snapshot date a mark of it and of the date it is compared with."""
    marks = refresh_snapshots(spark, data_dir)
    dates = sorted(marks)
    return {d: f"{prev} {marks.get(prev)} {marks[d]}" for prev, d in zip([None, *dates], dates)}


def change_history_frame(spark: SparkSession, data_dir: str,
                         days: Iterable | None = None) -> DataFrame:
    """The change log of the given snapshot dates (all by default), lazily."""
    snaps = snapshots(spark, data_dir)
    day_list = [as_date(d) for d in days] if days is not None else None
    if day_list is None:
        n_rows = n_records(refresh_snapshots(spark, data_dir).values())
        return compare.key_histories(snaps, KEY, COMPARE, DIFF_ATTRS, n_rows).select(*CHANGE_COLUMNS)
    return compare.change_history(snaps, [KEY], COMPARE, DIFF_ATTRS, day_list).select(
        *CHANGE_COLUMNS)


def change_history_backfill(spark: SparkSession, data_dir: str, days: Iterable | None = None,
                            batch_days: int = 32, resume: bool = True) -> DataFrame:
    """Compute and store the change log of many dates in one resumable job.

    Dates are processed in batches; each batch reads its own dates and the
    one before from the stored snapshots, is written as date partitions,
    and then marked finished.  A resumed run skips dates that are finished,
    unless late records changed them or the date they are compared with.
    With ``resume=False`` all given dates are recomputed and replaced.
    Returns the stored change log of ``days``.
    """
    path = store_path(spark, data_dir, CHANGE_LOG_TABLE)
    marks = comparison_marks(spark, data_dir)
    all_dates = sorted(marks)
    wanted = all_dates if days is None else sorted({as_date(d) for d in days} & set(all_dates))
    done = files.finished_marks(spark, path) if resume else {}
    todo = [d for d in wanted if done.get(d) != marks[d]]
    for i in range(0, len(todo), batch_days):
        batch = todo[i:i + batch_days]
        before = [all_dates[max(all_dates.index(d) - 1, 0)] for d in batch]
        snaps = snapshots(spark, data_dir, sorted({*batch, *before})).select(DATE, KEY, *DIFF_ATTRS)
        log = compare.change_history(snaps, [KEY], COMPARE, DIFF_ATTRS, batch).select(*CHANGE_COLUMNS)
        files.write_partitions(log.checkpoint(), path, DATE, batch)
        files.mark_finished(spark, path, {d: marks[d] for d in batch})
    template = change_history_frame(spark, data_dir, [])
    return files.read_snapshots(spark, path, wanted, schema=template.schema).select(*CHANGE_COLUMNS)


def daily_job_counts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, added, removed and changed counts, lazily."""
    snaps = snapshots(spark, data_dir)
    n_rows = n_records(refresh_snapshots(spark, data_dir).values())
    changes = compare.key_histories(snaps, KEY, COMPARE, DIFF_ATTRS, n_rows)
    return aggregates.daily_counts(snaps, changes)


def daily_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend for the dashboard, written to the dashboard's table.

    n_open, n_added, n_removed and n_changed per snapshot date.
    """
    path = store_path(spark, data_dir, "daily_job_counts")
    counts = daily_job_counts_frame(spark, data_dir)
    counts.write.mode("overwrite").parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def count_jobs_by(spark: SparkSession, data_dir: str, run_date=None,
                  dims=("category", "seniority"), top: int | None = 10) -> DataFrame:
    """Open jobs of the run date's snapshot per value of ``dims``; top groups only."""
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else [])
    return aggregates.count_by(snaps, list(dims), top)


def rebuild_snapshot_from_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open jobs and compare columns as of a date, from the change log alone.

    The latest change-log row of each job up to ``as_of`` decides: a job
    is open unless that row is 'removed'.
    """
    _, _, dates = resolve_run(spark, data_dir)
    as_of = as_date(as_of) if as_of is not None else (dates[-1] if dates else None)
    log = change_history_frame(spark, data_dir)
    if as_of is None:
        return empty_like(log).select(KEY, *COMPARE)
    log = log.where(F.col(DATE) <= F.lit(as_of))
    latest = (log.groupBy(KEY).agg(F.max_by(F.struct(*COMPARE, "change_type"), F.col(DATE))
                                   .alias("_last")))
    return (latest.where(F.col("_last.change_type") != "removed")
            .select(KEY, *[F.col("_last." + c).alias(c) for c in COMPARE]))


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new value of each changed compare column, per date and job."""
    snaps = snapshots(spark, data_dir)
    return compare.attribute_changes(snaps, [KEY], COMPARE).select(
        DATE, KEY, "column_name", "old_value", "new_value")


def changed_columns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and compare column: jobs changed, changed to NULL, changed from NULL."""
    ch = attribute_change_log(spark, data_dir)
    return ch.groupBy(DATE, "column_name").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(F.col("new_value").isNull()).alias("n_to_null"),
        F.count_if(F.col("old_value").isNull()).alias("n_from_null"))


# ------------------------------------------------------------ reference SQL

BUILD_DAILY_SNAPSHOTS_SQL = SNAPSHOTS_SQL

SNAPSHOT_PAIRS_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
dates AS (SELECT DISTINCT snapshot_date FROM snaps)
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date,
       CAST(snapshot_date - lag(snapshot_date) OVER (ORDER BY snapshot_date) AS INTEGER)
         AS gap_days
FROM dates
"""

NEW_JOBS_TODAY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL})
SELECT c.snapshot_date, c.job_ref, c.title, c.company, c.location, c.salary_text, c.category,
       c.seniority
FROM snaps c, run
WHERE c.snapshot_date = run.run_date
  AND c.job_ref NOT IN (SELECT job_ref FROM snaps p WHERE p.snapshot_date = run.prev_date)
"""

NEW_JOBS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_jobs FROM ({NEW_JOBS_TODAY_SQL}) GROUP BY category
"""

_DIFF_LABELS = """
  CASE WHEN p.job_ref IS NULL THEN 'added' WHEN c.job_ref IS NULL THEN 'removed'
       WHEN c.title IS DISTINCT FROM p.title OR c.location IS DISTINCT FROM p.location
         OR c.salary_text IS DISTINCT FROM p.salary_text THEN 'changed'
       ELSE 'unchanged' END"""

_DIFF_COLUMNS = """
  CASE WHEN c.job_ref IS NOT NULL AND p.job_ref IS NOT NULL THEN list_filter([
       CASE WHEN c.title IS DISTINCT FROM p.title THEN 'title' END,
       CASE WHEN c.location IS DISTINCT FROM p.location THEN 'location' END,
       CASE WHEN c.salary_text IS DISTINCT FROM p.salary_text THEN 'salary_text' END],
       lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END"""

_DIFF_ATTRS = ", ".join(
    f"CASE WHEN c.job_ref IS NULL THEN p.{a} ELSE c.{a} END AS {a}"
    for a in ["title", "company", "location", "salary_text", "category"])

SNAPSHOT_DIFF_LATEST_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL}),
cur AS (SELECT s.* FROM snaps s, run WHERE s.snapshot_date = run.run_date),
prev AS (SELECT s.* FROM snaps s, run WHERE s.snapshot_date = run.prev_date)
SELECT (SELECT run_date FROM run) AS snapshot_date, coalesce(c.job_ref, p.job_ref) AS job_ref,
       {_DIFF_LABELS} AS change_type, {_DIFF_COLUMNS} AS changed_columns, {_DIFF_ATTRS}
FROM cur c FULL OUTER JOIN prev p ON c.job_ref = p.job_ref
"""

CHANGE_HISTORY_BACKFILL_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM snaps)),
shifted AS (SELECT pr.snapshot_date AS next_date, s.*
            FROM snaps s JOIN pairs pr ON s.snapshot_date = pr.prev_date),
labelled AS (
  SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date,
         coalesce(c.job_ref, p.job_ref) AS job_ref, {_DIFF_LABELS} AS change_type,
         {_DIFF_COLUMNS} AS changed_columns, {_DIFF_ATTRS}
  FROM snaps c FULL OUTER JOIN shifted p
    ON c.snapshot_date = p.next_date AND c.job_ref = p.job_ref)
SELECT * FROM labelled WHERE change_type <> 'unchanged'
"""

DAILY_JOB_COUNTS_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), log AS ({CHANGE_HISTORY_BACKFILL_SQL}),
o AS (SELECT snapshot_date, count(*) AS n_open FROM snaps GROUP BY 1),
c AS (SELECT snapshot_date,
             count(*) FILTER (WHERE change_type = 'added') AS n_added,
             count(*) FILTER (WHERE change_type = 'removed') AS n_removed,
             count(*) FILTER (WHERE change_type = 'changed') AS n_changed
      FROM log GROUP BY 1)
SELECT o.snapshot_date, o.n_open, coalesce(c.n_added, 0) AS n_added,
       coalesce(c.n_removed, 0) AS n_removed, coalesce(c.n_changed, 0) AS n_changed
FROM o LEFT JOIN c USING (snapshot_date)
"""

COUNT_JOBS_BY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL})
SELECT category, seniority, count(*) AS n_jobs
FROM snaps, run WHERE snapshot_date = run.run_date
GROUP BY category, seniority
ORDER BY n_jobs DESC, category ASC NULLS LAST, seniority ASC NULLS LAST
LIMIT 10
"""

ATTRIBUTE_CHANGE_LOG_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM snaps)),
both_days AS (
  SELECT c.snapshot_date, c.job_ref, c.title AS ct, p.title AS pt, c.location AS cl,
         p.location AS pl, c.salary_text AS cs, p.salary_text AS ps
  FROM snaps c JOIN pairs pr ON c.snapshot_date = pr.snapshot_date
  JOIN snaps p ON p.snapshot_date = pr.prev_date AND p.job_ref = c.job_ref)
SELECT snapshot_date, job_ref, 'title' AS column_name, pt AS old_value, ct AS new_value
FROM both_days WHERE ct IS DISTINCT FROM pt
UNION ALL
SELECT snapshot_date, job_ref, 'location', pl, cl FROM both_days WHERE cl IS DISTINCT FROM pl
UNION ALL
SELECT snapshot_date, job_ref, 'salary_text', ps, cs FROM both_days WHERE cs IS DISTINCT FROM ps
"""

RECORD_DAILY_CHANGES_SQL = f"""
SELECT * FROM ({SNAPSHOT_DIFF_LATEST_SQL}) WHERE change_type <> 'unchanged'
"""

REBUILD_SNAPSHOT_FROM_CHANGES_SQL = f"""
WITH log AS ({CHANGE_HISTORY_BACKFILL_SQL}),
last AS (SELECT job_ref, arg_max_null(change_type, snapshot_date) AS ct,
                arg_max_null(title, snapshot_date) AS title,
                arg_max_null(location, snapshot_date) AS location,
                arg_max_null(salary_text, snapshot_date) AS salary_text
         FROM log GROUP BY job_ref)
SELECT job_ref, title, location, salary_text FROM last WHERE ct <> 'removed'
"""

CHANGED_COLUMNS_SUMMARY_SQL = f"""
SELECT snapshot_date, column_name, count(*) AS n_jobs,
       count(*) FILTER (WHERE new_value IS NULL) AS n_to_null,
       count(*) FILTER (WHERE old_value IS NULL) AS n_from_null
FROM ({ATTRIBUTE_CHANGE_LOG_SQL}) GROUP BY 1, 2
"""
