"""Merged daily sketches, and published tables that switch as a whole."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import attributes
from snapdiff.plans.common import snapshots
from snapdiff.sources import tables


def test_trailing_figures_are_close_to_exact_ones(spark, sf_mid):
    jobs, companies, pay = {}, {}, {}
    for r in snapshots(spark, sf_mid).select("snapshot_date", "job_ref", F.lower("company")).collect():
        jobs.setdefault(r[0], set()).add(r[1])
        companies.setdefault(r[0], set()).add(r[2])
    for day in jobs:
        pay[day] = []
    first = tables.fx_rates(spark, sf_mid).agg(F.min("rate_date")).first()[0]
    usd = attributes._with_usd(snapshots(spark, sf_mid), tables.fx_rates(spark, sf_mid), F.col("snapshot_date"),
                               min(first, *jobs), max(jobs)).where("period = 'year' and rate is not null")
    for r in usd.select("snapshot_date", (F.col("min_usd") + F.col("max_usd")) / 2).collect():
        pay[r[0]].append(r[1])
    for _ in range(2):
        got = {r["snapshot_date"]: r for r in attributes.trailing_28d_figures(spark, sf_mid).collect()}
        assert {*got} == {*jobs}
        for day, row in got.items():
            window = [d for d in jobs if day - dt.timedelta(days=27) <= d <= day]
            assert row["n_days"] == len(window)
            for exact, estimate in ((set().union(*(jobs[d] for d in window)), row["n_jobs_est"]),
                                    (set().union(*(companies[d] for d in window)) - {None}, row["n_companies_est"])):
                assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))
            values = sorted(v for d in window for v in pay[d])
            if not values:
                assert row["median_usd"] is None
                continue
            low, high = bisect_left(values, row["median_usd"] - 1e-6) + 1, bisect_right(values, row["median_usd"] + 1e-6)
            slack = max(1, 0.02 * len(values))
            assert low <= high and low - slack <= len(values) / 2 <= high + slack
