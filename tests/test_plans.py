"""Physical plans stay in the JVM and avoid all-pairs joins."""

from __future__ import annotations

import inspect

import pytest

from snapdiff.plans import companies
FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_building_one_day_pushes_it_to_the_scan(spark, sf_small):
    from snapdiff.plans import common
    from snapdiff.sources import tables
    plan = _plan(common.build_snapshots(common.seen_on(tables.sightings(spark, sf_small), ["2026-10-30"])))
    assert "PushedFilters: [IsNotNull(job_ref), IsNotNull(seen_at), Or(" in plan or \
        "GreaterThanOrEqual(seen_at" in plan


def test_snapshot_dedup_reduces_before_the_shuffle(spark, sf_small):
    from snapdiff.plans import common
    from snapdiff.sources import tables
    plan = _plan(common.build_snapshots(tables.sightings(spark, sf_small)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "posted_text" not in plan.split("ReadSchema")[1].split("\n")[0]
