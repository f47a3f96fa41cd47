"""Stored partitions: exact round trips in every format and safe re-runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import daily
from snapdiff.sources import files

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
SCHEMA = ("snapshot_date date, job_ref string, title string, tags array<string>, "
          "seen_at timestamp")
TS = dt.datetime(2024, 1, 1, 5, 6, 7, 123456)

# Made-up rows with the awkward values a snapshot can hold.
ROWS = [
    (D1, "a", None, None, TS),
    (D1, "b", "", [], TS),
    (D1, "c", "  padded  ", ["x", None, ""], TS),
    (D2, "d", 'multi\nline "quoted", text', ["y"], None),
    (D2, "e", "Ünïcödé · ©", ["a,b"], TS),
]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_is_exact(spark, fmt):
    path = tempfile.mkdtemp(prefix="rt-") + "/t"
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_partitions(df, path, "snapshot_date", fmt=fmt)
    back = files.read_snapshots(spark, path, schema=df.schema, fmt=fmt)
    assert sorted(back.collect(), key=lambda r: r.job_ref) == \
        sorted(df.collect(), key=lambda r: r.job_ref)
    only = files.read_snapshots(spark, path, [D2], schema=df.schema, fmt=fmt)
    assert {r.job_ref for r in only.collect()} == {"d", "e"}


def test_reading_one_day_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="pr-") + "/t"
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_partitions(df, path, "snapshot_date")
    plan = files.read_snapshots(spark, path, [D2], schema=df.schema)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "2024-01-02" in plan or "19724" in plan


def test_rewriting_a_day_replaces_only_that_day(spark):
    path = tempfile.mkdtemp(prefix="rw-") + "/t"
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_partitions(df, path, "snapshot_date")
    files.write_partitions(df.where(F.col("snapshot_date") == D1), path, "snapshot_date", [D1])
    files.write_partitions(df.where(F.col("snapshot_date") == D1), path, "snapshot_date", [D1])
    back = spark.read.parquet(path)
    assert back.count() == len(ROWS)
    files.write_partitions(df.where(F.lit(False)), path, "snapshot_date", [D1])
    back = spark.read.parquet(path)
    assert {r.job_ref for r in back.collect()} == {"d", "e"}


def test_record_changes_twice_leaves_no_duplicates(spark, sf_small):
    first = daily.record_daily_changes(spark, sf_small).collect()
    second = daily.record_daily_changes(spark, sf_small).collect()
    assert sorted(first) == sorted(second)
    assert len({r.job_ref for r in second}) == len(second)
    assert all(r.change_type != "unchanged" for r in second)


def test_backfill_resumes_and_reruns_without_duplicates(spark, sf_small):
    from snapdiff.plans import common
    _, _, dates = common.resolve_run(spark, sf_small)
    part = daily.change_history_backfill(spark, sf_small, days=dates[:5]).collect()
    full = daily.change_history_backfill(spark, sf_small).collect()
    again = daily.change_history_backfill(spark, sf_small, days=dates[:5], resume=False).collect()
    want = daily.change_history_frame(spark, sf_small).collect()
    assert sorted(full) == sorted(want)
    assert sorted(again) == sorted(r for r in want if r.snapshot_date in set(dates[:5]))
    assert sorted(part) == sorted(again)


def test_unsupported_format_is_rejected(spark):
    with pytest.raises(ValueError):
        files.write_partitions(spark.createDataFrame(ROWS, SCHEMA), "/tmp/x", "snapshot_date",
                               fmt="orc")
