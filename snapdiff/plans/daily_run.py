"""One day of the project, from stored raw records to dashboard counts.

Steps, each writing its own date partition so it can be repeated:

1. ``land``      - valid records seen on t and t-1, once each (by seen_date)
2. ``extract``   - detail pages fetched on t, as typed records
3. ``snapshot``  - the t and t-1 snapshots from the landed records
4. ``changes``   - t compared with t-1, recorded in the change log
5. ``publish``   - t's row of the daily counts

A small step log records finished steps per run date; a run that was
stopped resumes after the last finished step, and a repeated run gives
the same stored data because every step replaces exactly its partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.text import utc_date
from snapdiff.operators import compare
from snapdiff.plans.common import (CHANGE_COLUMNS, COMPARE, DATE, KEY, build_snapshots,
                                   in_days, resolve_run, seen_on)
from snapdiff.plans.crawls import INGEST_COLUMNS, split_valid
from snapdiff.plans.daily import CHANGE_LOG_TABLE, DIFF_ATTRS, comparison_marks, store_path
from snapdiff.plans.pages import DETAIL_COLUMNS, extract_details
from snapdiff.sources import files, tables

STEPS = ["land", "extract", "snapshot", "changes", "publish"]
COUNT_COLUMNS = ["snapshot_date", "n_open", "n_added", "n_removed", "n_changed"]


def _step_log(root: str) -> str:
    return f"{root}/_steps"


def finished_steps(spark: SparkSession, root: str, day: _dt.date, mark: str) -> set:
    """Steps finished for a run date and this state of its records, from the step log."""
    try:
        rows = (spark.read.parquet(_step_log(root))
                .where((F.col("run_date") == F.lit(day)) & (F.col("mark") == mark))
                .select("step").collect())
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return set()
        raise
    return {r[0] for r in rows}


def mark_step(spark: SparkSession, root: str, day: _dt.date, step: str, mark: str) -> None:
    """Record a finished step of a run date in the step log."""
    schema = T.StructType([T.StructField("run_date", T.DateType()),
                           T.StructField("step", T.StringType()),
                           T.StructField("mark", T.StringType())])
    (spark.createDataFrame([(day, step, mark)], schema).withColumn("at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(_step_log(root)))


def run_day(spark: SparkSession, data_dir: str, run_date=None, restart: bool = False,
            stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the daily job for ``run_date``; return its counts row.

    ``restart=True`` ignores the step log and redoes every step.
    ``stop_after`` ends the run after the named step (as an interrupted
    run would), leaving the remaining steps for a later resume.
    """
    run, prev, dates = resolve_run(spark, data_dir, run_date)
    counts_schema = T.StructType([T.StructField(DATE, T.DateType())]
                                 + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS[1:]])
    root = store_path(spark, data_dir, "daily_run")
    landed_path, snap_path = f"{root}/sightings", f"{root}/snapshots"
    log_path, counts_path = store_path(spark, data_dir, CHANGE_LOG_TABLE), f"{root}/daily_counts"
    days = [d for d in (prev, run) if d is not None]
    if run not in dates:  # no crawl delivered anything: nothing to compare or record
        return spark.createDataFrame([], counts_schema).select(*COUNT_COLUMNS)
    mark = comparison_marks(spark, data_dir)[run]
    done = set() if restart else finished_steps(spark, root, run, mark)
    sightings_schema = T.StructType(tables.SIGHTINGS_SCHEMA.fields
                                    + [T.StructField("seen_date", T.DateType())])

    for step in STEPS:
        if step in done:
            continue
        if step == "land":
            raw = seen_on(tables.sightings(spark, data_dir), days)
            valid, bad = split_valid(raw)
            rows = (valid.dropDuplicates(["sighting_id"])
                    .withColumn("seen_date", utc_date("seen_at")).select(*INGEST_COLUMNS))
            files.write_partitions(rows, landed_path, "seen_date", days, present=days)
            files.write_partition(bad.withColumn("run_date", F.lit(run)), f"{root}/quarantine",
                                  "run_date", run)
        elif step == "extract":
            pages = in_days(tables.board_pages(spark, data_dir).where(F.col("kind") == "detail"),
                            "fetched_at", [run])
            files.write_partition(extract_details(pages).select(*DETAIL_COLUMNS),
                                  f"{root}/job_details", "fetch_date", run)
        elif step == "snapshot":
            landed = files.read_partitions(spark, landed_path, "seen_date", days,
                                           schema=sightings_schema)
            snaps = build_snapshots(landed.drop("seen_date"))
            files.write_partitions(snaps, snap_path, DATE, days, present=days)
        elif step == "changes":
            snaps = files.read_partitions(spark, snap_path, DATE, days)
            cur = snaps.where(F.col(DATE) == F.lit(run))
            old = snaps.where(F.col(DATE) == F.lit(prev)) if prev else None
            diff = compare.snapshot_diff(cur, old, [KEY], COMPARE, DIFF_ATTRS).select(
                F.lit(run).alias(DATE), *CHANGE_COLUMNS[1:])
            files.record_changes(diff, log_path, run)
            files.mark_finished(spark, log_path, {run: mark})
        elif step == "publish":
            snaps = files.read_partitions(spark, snap_path, DATE, [run])
            changes = files.read_partitions(spark, log_path, DATE, [run])
            n_open = snaps.agg(F.count(F.lit(1)).alias("n_open"))
            counts = changes.agg(
                F.count_if(F.col("change_type") == "added").alias("n_added"),
                F.count_if(F.col("change_type") == "removed").alias("n_removed"),
                F.count_if(F.col("change_type") == "changed").alias("n_changed"))
            row = n_open.select(F.lit(run).alias(DATE), "n_open",
                                *[counts.select(c).scalar().alias(c)
                                  for c in ("n_added", "n_removed", "n_changed")])
            files.write_partition(row, counts_path, DATE, run)
        mark_step(spark, root, run, step, mark)
        if step == stop_after:
            break

    return files.read_partitions(spark, counts_path, DATE, [run], schema=counts_schema).select(
        *COUNT_COLUMNS)


def daily_run_end_to_end(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Run one day end to end (resuming if a previous run stopped part-way)."""
    return run_day(spark, data_dir, run_date)

