"""The report of dates that late records alter."""

from __future__ import annotations

import datetime as dt

from snapdiff.plans import crawls
from snapdiff.sources import tables


def test_late_days_are_found_with_one_shuffle_of_the_sightings(spark, tmp_path):
    def row(i, job, hour, delay_days, day=1):
        seen = dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)
        known = {"sighting_id": i, "crawl_id": 1, "job_ref": job, "seen_at": seen,
                 "ingested_at": seen + dt.timedelta(days=delay_days)}
        return tuple(known.get(f.name) for f in tables.SIGHTINGS_SCHEMA)

    rows = [row(1, "a", 8, 0), row(2, "a", 9, 3), row(3, "b", 8, 3), row(4, "c", 9, 0), row(5, "c", 8, 3),
            row(6, None, 8, 3), row(7, "a", 8, 0, day=2)]
    spark.createDataFrame(rows + rows[:3], tables.SIGHTINGS_SCHEMA).write.parquet(f"{tmp_path}/job_sightings.parquet")
    report = crawls.late_days_report(spark, str(tmp_path))
    # one shuffle by date and job, one by date
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in report.collect()] == [(dt.date(2026, 9, 1), 1, 1)]
