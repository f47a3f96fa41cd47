"""Snapshots and corrections are stored with a single shuffle of their rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapdiff.operators import compare, snapshots
from snapdiff.operators.snapshots import PART, gather_days
from snapdiff.plans import common
from snapdiff.sources import tables

UTC = dt.timezone.utc


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_gathered_snapshots_are_the_same_and_need_one_shuffle(spark, tmp_path):
    fields = [f.name for f in tables.SIGHTINGS_SCHEMA]
    rows = []
    for i in range(60):
        seen = dt.datetime(2026, 9, 1 + i % 3, 8, i % 7, tzinfo=UTC)
        known = {"sighting_id": i, "crawl_id": 1, "seen_at": seen, "ingested_at": seen, "title": f" Engineer  {i}",
                 "job_ref": None if i % 11 == 0 else f"jb-{i % 5:012x}"}
        rows.append(tuple(known.get(f) for f in fields))
    s = spark.createDataFrame(rows + rows[:9], tables.SIGHTINGS_SCHEMA)
    gathered = common.build_snapshots(s, n_days=3)
    assert _shuffles(gathered) == 1
    assert sorted(map(str, gathered.collect())) == sorted(map(str, common.build_snapshots(s).collect()))

    common.files.write_partitions(gathered, str(tmp_path / "t"), common.DATE, gathered=True)
    assert spark.read.parquet(str(tmp_path / "t")).count() == common.build_snapshots(s).count()


def test_grouping_gathered_rows_needs_no_other_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("day"), (F.col("id") % 50).cast("string").alias("key"))
    counts = gather_days(rows, "day", "key", 3).groupBy("day", PART, "key").count()
    assert _shuffles(counts) == 1
    assert sorted(tuple(r) for r in counts.drop(PART).collect()) == sorted(
        tuple(r) for r in rows.groupBy("day", "key").count().collect())


def test_large_tables_are_cut_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "TASK_ROWS", 50)
    rows = spark.range(1000).where("id % 7 > 1").select(
        F.date_add(F.lit("2026-09-01"), (F.col("id") / 100).cast("int")).alias("snapshot_date"),
        (F.col("id") % 100).cast("string").alias("key"), (F.col("id") % 13 % 2).alias("value"))
    assert gather_days(rows, "snapshot_date", "key", 10, n_rows=1000).rdd.getNumPartitions() == 20
    history = compare.key_histories(rows, "key", ["value"], [], n_rows=1000)
    last = history.groupBy("key").agg(F.max("snapshot_date"))
    assert last._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(key") == 1
    assert sorted(map(str, history.collect())) == sorted(
        map(str, compare.change_history(rows, ["key"], ["value"]).collect()))
