"""Stored tables absorb later deliveries and survive interrupted runs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import common, daily, pages
from snapdiff.session import dataset_store
from snapdiff.sources import files


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def deliver(spark, source, folder, keep_sightings, keep_pages):
    """Copy the tables, with only some of the records."""
    for name in ("crawl_runs", "companies", "posting_registry", "fx_rates", "skill_aliases"):
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    for name, keep in (("job_sightings", keep_sightings), ("board_pages", keep_pages)):
        (spark.read.parquet(f"{source}/{name}.parquet").where(keep)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))


def test_only_new_files_are_read_for_their_dates(spark, sf_small, tmp_path):
    folder = str(tmp_path / "board")
    path, table = f"{folder}/job_sightings.parquet", spark.read.parquet(f"{sf_small}/job_sightings.parquet")
    day = F.to_date("seen_at")
    table.where(day < "2026-09-10").write.parquet(path)
    before = common.refresh_snapshots(spark, folder)
    table.where(day == "2026-09-12").coalesce(1).write.mode("append").parquet(path)
    index = files.read_version(spark, f"{dataset_store(spark, folder)}/sighting_files")[0].count()
    after = common.refresh_snapshots(spark, folder)
    assert {**after, **before} == after and len(after) == len(before) + 1
    assert files.read_version(spark, f"{dataset_store(spark, folder)}/sighting_files")[0].count() == index + 1
    assert rows(common.snapshots(spark, folder)) == rows(common.build_snapshots(spark.read.parquet(path)))


def test_stopped_write_leaves_the_last_version(spark, tmp_path):
    root, day = str(tmp_path), dt.date(2026, 9, 1)
    files.write_version(spark.range(3), root, {day: "one"})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        files.write_version(broken, root, {day: "two"})
    table, marks, _ = files.read_version(spark, root)
    assert (table.count(), marks) == (3, {day: "one"})


def test_run_date_reads_two_dates(spark, sf_small):
    plan = daily.snapshot_diff_latest(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*snapshot_date", plan)
    assert "job_sightings" not in plan


def test_long_blocks_and_unclosed_items(spark):
    long = 30_000
    page = ("<script>" + "<a" * long + "</script><!--" + "-a" * long + "-->"
            '<ul><li class="location">Berlin<li class="salary">$5</li></ul>'
            "<article>" + "<b>x</b>" * long + "</article>")
    table = spark.createDataFrame([(1, 1, None, 200, "https://b.example/jobs/jb-0/x", "detail", page)],
                                  "page_id long, crawl_id long, fetched_at timestamp, http_status int, "
                                  "url string, kind string, html string")
    row = pages.extract_details(table).first()
    assert row["location"] is None and row["salary_text"] == "$5" and len(row["description"]) == long
