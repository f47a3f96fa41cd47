"""Building blocks shared by the job-board jobs.

A *snapshot* is one row per (snapshot_date, job_ref): the latest valid
sighting of the job on that UTC day, with display text normalised.
The *compare columns* are title, location and salary_text.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.text import clean_display_text, utc_date
from snapdiff.operators.snapshots import PART, daily_snapshot, gather_days
from snapdiff.session import dataset_store
from snapdiff.sources import files, tables

KEY = "job_ref"
DATE = "snapshot_date"
COMPARE = ["title", "location", "salary_text"]
SNAPSHOT_COLUMNS = ["snapshot_date", "job_ref", "sighting_id", "crawl_id", "seen_at", "title",
                    "company", "location", "salary_text", "category", "seniority",
                    "employment_type", "tags"]
CHANGE_COLUMNS = ["snapshot_date", "job_ref", "change_type", "changed_columns", "title",
                  "company", "location", "salary_text", "category"]
TEXT_COLUMNS = ["title", "company", "location"]


def as_date(v) -> _dt.date | None:
    """A date from a date or an ISO string (None stays None)."""
    if v is None or isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def day_bounds(day: _dt.date) -> tuple[_dt.datetime, _dt.datetime]:
    """UTC start and end instants of a calendar day."""
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return start, start + _dt.timedelta(days=1)


def valid_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings that carry a job key."""
    return sightings.where(F.col(KEY).isNotNull())


def in_days(rows: DataFrame, instant: str, days: Iterable) -> DataFrame:
    """Rows whose instant falls on the given UTC days.

    Expressed as ranges on the column so Parquet can skip row groups.
    """
    cond = F.lit(False)
    for d in days:
        lo, hi = day_bounds(as_date(d))
        cond = cond | ((F.col(instant) >= F.lit(lo)) & (F.col(instant) < F.lit(hi)))
    return rows.where(cond)


def seen_on(sightings: DataFrame, days: Iterable) -> DataFrame:
    """Sightings seen on the given UTC days."""
    return in_days(sightings, "seen_at", days)


def build_snapshots(sightings: DataFrame, n_days: int | None = None, n_rows: int = 0) -> DataFrame:
    """Daily snapshots of job sightings (one row per UTC day and job_ref).

    The sighting with the greatest seen_at (then sighting_id) supplies
    every column; delivered copies of a sighting collapse into one.
    title, company and location are normalised for display.  With the
    number of days, the rows come out gathered by day, ready to be stored;
    the number of sightings keeps the tasks for that small.
    """
    rows, keys = valid_sightings(sightings).withColumn(DATE, utc_date("seen_at")), [KEY]
    if n_days is not None:
        rows, keys = gather_days(rows.select(*SNAPSHOT_COLUMNS), DATE, KEY, n_days, n_rows=n_rows), [PART, KEY]
    snaps = daily_snapshot(rows, keys, "seen_at", "sighting_id", day=F.col(DATE), date_col=DATE)
    for c in TEXT_COLUMNS:
        snaps = snaps.withColumn(c, clean_display_text(c))
    return snaps.select(*SNAPSHOT_COLUMNS)


def snapshot_rows(sightings: DataFrame) -> DataFrame:
    """Every valid sighting as it would stand in its snapshot."""
    rows = valid_sightings(sightings).withColumn(DATE, utc_date("seen_at"))
    for c in TEXT_COLUMNS:
        rows = rows.withColumn(c, clean_display_text(c))
    return rows.select(*SNAPSHOT_COLUMNS)


SNAPSHOT_TABLE = "snapshots"


def day_marks(records: DataFrame, day: Column, id_col: str) -> dict:
    """For each date a mark that changes when records of that date arrive."""
    rows = records.groupBy(day.alias("day")).agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(id_col)).alias("ids")).collect()
    return {r["day"]: f"{r['n']}:{r['ids']}" for r in rows if r["day"]}


def n_records(marks: Iterable[str]) -> int:
    """The number of records that marks of dates stand for."""
    return sum(int(mark.split(" ")[-1].split(":")[0]) for mark in marks)


def sighting_marks(spark: SparkSession, data_dir: str) -> dict:
    """The mark of each date with valid sightings; reads only files not seen before.

    A stored index has, for every input file, how many valid sightings of
    each date it holds, so that new files add to the marks and files that
    left the input no longer count.
    """
    root = f"{dataset_store(spark, data_dir)}/sighting_files"
    records = tables.sightings(spark, data_dir)
    there = files.input_files(spark, tables.table_path(data_dir, "job_sightings"))
    index = files.read_version(spark, root)[0]
    if index is not None:
        new = [r[0] for r in there.join(index, files.FILE_COLUMNS, "left_anti").collect()]
        records = records.where(F.col("_metadata.file_path").isin(new)) if new else empty_like(records)
        index = index.join(there, files.FILE_COLUMNS, "left_semi")
    valid = F.col(KEY).isNotNull()
    found = records.groupBy(*[F.col(f"_metadata.{c}") for c in files.FILE_COLUMNS],
                            utc_date("seen_at").alias("day")).agg(
        F.count_if(valid).alias("n"), F.bit_xor(F.when(valid, F.xxhash64("sighting_id"))).alias("ids"))
    index = files.write_version(found if index is None else index.unionByName(found), root, {})
    days = index.where("n > 0").groupBy("day").agg(F.sum("n").alias("n"), F.bit_xor("ids").alias("ids"))
    return {r["day"]: f"{r['n']}:{r['ids']}" for r in days.collect() if r["day"]}


def refresh_snapshots(spark: SparkSession, data_dir: str) -> dict:
    """Bring the stored snapshots up to date; returns the mark of each snapshot date.

    The stored snapshots are those of the records in the input folder.  If
    its files are the same as last time, they are only listed.  Otherwise
    new files are read to find the dates that they touch.  Only these are
    built anew, and dates that lost all records are cleared.
    """
    path = f"{dataset_store(spark, data_dir)}/{SNAPSHOT_TABLE}"
    found = files.input_files(spark, tables.table_path(data_dir, "job_sightings")).agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.FILE_COLUMNS))).first()
    state, done = f"{found[0]}:{found[1]}", files.finished_marks(spark, path)
    last = done.pop(None, None)
    if state == last:
        return done
    marks = sighting_marks(spark, data_dir)
    stale = sorted(d for d in {*marks, *done} if done.get(d) != marks.get(d))
    if stale:
        sightings = tables.sightings(spark, data_dir)
        records = sightings if {*stale} >= {*marks} else seen_on(sightings, stale)
        present = [d for d in stale if d in marks]
        snaps = build_snapshots(records, len(stale), n_records(marks[d] for d in present))
        files.write_partitions(snaps, path, DATE, stale, present=present, gathered=True)
    files.mark_finished(spark, path, {d: marks.get(d) for d in stale} | {None: state})
    return marks


def changed_dates(marks: dict, done: dict) -> list | None:
    """Dates whose mark is not the one of a stored table, in order.

    None if the table has dates that are gone: then it must be built anew.
    """
    if {*done} - {*marks}:
        return None
    return sorted(d for d, mark in marks.items() if done.get(d) != mark)


def snapshots(spark: SparkSession, data_dir: str, days: Iterable | None = None) -> DataFrame:
    """Stored daily snapshots of a data folder, all days or only ``days``."""
    refresh_snapshots(spark, data_dir)
    schema = build_snapshots(tables.sightings(spark, data_dir)).schema
    return files.read_snapshots(spark, f"{dataset_store(spark, data_dir)}/{SNAPSHOT_TABLE}",
                                days, schema=schema)


def snapshot_date_list(spark: SparkSession, data_dir: str) -> list[_dt.date]:
    """All snapshot dates, ascending, as noted with the stored snapshots."""
    return sorted(refresh_snapshots(spark, data_dir))


def resolve_run(spark: SparkSession, data_dir: str, run_date=None
                ) -> tuple[_dt.date | None, _dt.date | None, list[_dt.date]]:
    """(run_date, its t-1, all snapshot dates); run_date defaults to the latest."""
    dates = snapshot_date_list(spark, data_dir)
    run = as_date(run_date) if run_date is not None else (dates[-1] if dates else None)
    prev = max((d for d in dates if run is not None and d < run), default=None)
    return run, prev, dates


def empty_like(df: DataFrame) -> DataFrame:
    """An empty DataFrame with the schema of ``df``."""
    return df.where(F.lit(False))


# ------------------------------------------------------------ reference SQL
# DuckDB formulations of the same results, used as independent checks of
# the DataFrame plans.  Tables are views under their own names.

# White space as in WHITESPACE_CLASS, in RE2 syntax.
WHITESPACE_RUN_RE2 = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")


def clean_display_text_sql(col: str) -> str:
    """SQL text of the display-text normalisation of a column."""
    return (f"NULLIF(replace(trim(regexp_replace({col}, '{WHITESPACE_RUN_RE2}', ' ', 'g')), "
            f"'&amp;', '&'), '')")


UTC_DATE_SQL = "CAST(timezone('UTC', {}) AS DATE)"

# Daily snapshots: latest valid sighting per UTC day and job_ref.
SNAPSHOTS_SQL = f"""
SELECT snapshot_date, job_ref, sighting_id, crawl_id, seen_at, title, company, location,
       salary_text, category, seniority, employment_type, tags
FROM (
  SELECT {UTC_DATE_SQL.format('seen_at')} AS snapshot_date, job_ref, sighting_id, crawl_id,
         seen_at, {clean_display_text_sql('title')} AS title,
         {clean_display_text_sql('company')} AS company,
         {clean_display_text_sql('location')} AS location,
         salary_text, category, seniority, employment_type, tags,
         row_number() OVER (PARTITION BY {UTC_DATE_SQL.format('seen_at')}, job_ref
                            ORDER BY seen_at DESC, sighting_id DESC) AS rn
  FROM job_sightings WHERE job_ref IS NOT NULL) ranked
WHERE rn = 1
"""

# Run date (latest snapshot date) and its t-1, as a one-row relation.
RUN_DATES_SQL = """
SELECT max(snapshot_date) AS run_date,
       (SELECT max(snapshot_date) FROM snaps
        WHERE snapshot_date < (SELECT max(snapshot_date) FROM snaps)) AS prev_date
FROM snaps
"""


# Company name key (see snapdiff.functions.text.name_key) in SQL.
def name_key_sql(col: str) -> str:
    base = f"lower(trim(regexp_replace({col}, '{WHITESPACE_RUN_RE2}', ' ', 'g')))"
    cases = " ".join(
        f"WHEN suffix(b, '{s}') THEN left(b, length(b) - {len(s)})"
        for s in [" inc.", " inc", " gmbh", " ltd", " sas", " s.l.", " b.v.", " ag"])
    return f"(SELECT rtrim(CASE {cases} ELSE b END, ', ') FROM (SELECT {base} AS b))"
