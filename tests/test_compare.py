"""Snapshot comparison: edge cases on a hand-made timeline and laws on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapdiff.operators import compare
from snapdiff.operators.snapshots import daily_snapshot, snapshot_pairs
from snapdiff.plans import common, daily

D1, D2, D4 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)

# A made-up job timeline: b changes title within a day (seq 2 wins), c has a
# NULL title, d leaves and returns, e comes and goes, one row has no key,
# and 2024-01-03 has no rows at all.
OBSERVATIONS = [
    (D1, "a", 1, "DE"), (D2, "a", 1, "DE"), (D4, "a", 1, "DE"),
    (D1, "b", 1, "ML"), (D2, "b", 1, "ML"), (D2, "b", 2, "Senior ML"),
    (D1, "c", 1, None), (D2, "c", 1, None), (D4, "c", 1, "Ops"),
    (D1, "d", 1, "NLP"), (D4, "d", 1, "NLP"),
    (D2, "e", 1, "CV"),
    (D2, None, 1, "X"),
]


@pytest.fixture(scope="module")
def snaps(spark):
    obs = spark.createDataFrame(OBSERVATIONS, "seen_on date, job_id string, seq int, title string")
    return daily_snapshot(obs, ["job_id"], "seen_on", "seq", day=F.col("seen_on"))


def test_snapshot_keeps_latest_and_drops_null_keys(snaps):
    rows = {(r.snapshot_date, r.job_id): r.title for r in snaps.collect()}
    assert rows[(D2, "b")] == "Senior ML"
    assert all(k[1] is not None for k in rows)
    assert len(rows) == 11


def test_pairs_skip_days_without_rows(snaps):
    pairs = {r.snapshot_date: (r.prev_date, r.gap_days) for r in snapshot_pairs(snaps).collect()}
    assert pairs == {D1: (None, None), D2: (D1, 1), D4: (D2, 2)}


def test_history_labels_every_case(snaps):
    log = compare.change_history(snaps, ["job_id"], ["title"], keep_unchanged=True)
    got = {(r.snapshot_date, r.job_id): (r.change_type, r.changed_columns, r.title)
           for r in log.collect()}
    assert got == {
        (D1, "a"): ("added", [], "DE"), (D1, "b"): ("added", [], "ML"),
        (D1, "c"): ("added", [], None), (D1, "d"): ("added", [], "NLP"),
        (D2, "a"): ("unchanged", [], "DE"), (D2, "b"): ("changed", ["title"], "Senior ML"),
        (D2, "c"): ("unchanged", [], None), (D2, "d"): ("removed", [], "NLP"),
        (D2, "e"): ("added", [], "CV"),
        (D4, "a"): ("unchanged", [], "DE"), (D4, "b"): ("removed", [], "Senior ML"),
        (D4, "c"): ("changed", ["title"], "Ops"), (D4, "d"): ("added", [], "NLP"),
        (D4, "e"): ("removed", [], "CV"),
    }


def test_history_equals_pairwise_diff(snaps):
    log = compare.change_history(snaps, ["job_id"], ["title"])
    for cur, prev in [(D2, D1), (D4, D2)]:
        diff = compare.snapshot_diff(snaps.where(F.col("snapshot_date") == cur),
                                     snaps.where(F.col("snapshot_date") == prev),
                                     ["job_id"], ["title"]).where("change_type <> 'unchanged'")
        want = sorted((r.job_id, r.change_type, tuple(r.changed_columns)) for r in diff.collect())
        got = sorted((r.job_id, r.change_type, tuple(r.changed_columns))
                     for r in log.where(F.col("snapshot_date") == cur).collect())
        assert got == want


def test_days_restrict_output_but_not_pairing(snaps):
    log = compare.change_history(snaps, ["job_id"], ["title"], days=[D4])
    assert {r.snapshot_date for r in log.collect()} == {D4}
    assert {r.job_id for r in log.where("change_type = 'removed'").collect()} == {"b", "e"}


def test_map_columns_are_rejected(spark):
    df = spark.createDataFrame([("a", {"k": "v"})], "id string, m map<string,string>")
    with pytest.raises(TypeError):
        compare.snapshot_diff(df, df, ["id"], ["m"])


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def real_snaps(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, common.snapshots(spark, data_dir).cache()


def test_snapshot_against_itself_is_unchanged(real_snaps):
    _, s = real_snaps
    day = s.agg(F.max("snapshot_date")).first()[0]
    one = s.where(F.col("snapshot_date") == day)
    diff = compare.snapshot_diff(one, one, ["job_ref"], common.COMPARE)
    assert {r[0] for r in diff.select("change_type").distinct().collect()} == {"unchanged"}


def test_new_items_are_the_added_rows(real_snaps):
    _, s = real_snaps
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    cur = s.where(F.col("snapshot_date") == dates[-1])
    prev = s.where(F.col("snapshot_date") == dates[-2])
    new = {r[0] for r in compare.new_items(cur, prev, ["job_ref"]).select("job_ref").collect()}
    diff = compare.snapshot_diff(cur, prev, ["job_ref"], common.COMPARE)
    added = {r[0] for r in diff.where("change_type = 'added'").select("job_ref").collect()}
    assert new == added


def test_replaying_the_log_rebuilds_every_snapshot(spark, real_snaps):
    _, s = real_snaps
    log = compare.change_history(s, ["job_ref"], common.COMPARE).collect()
    by_day = {}
    for r in log:
        by_day.setdefault(r.snapshot_date, []).append(r)
    state = {}
    snap_rows = s.select("snapshot_date", "job_ref", *common.COMPARE).collect()
    want = {}
    for r in snap_rows:
        want.setdefault(r.snapshot_date, {})[r.job_ref] = tuple(r[c] for c in common.COMPARE)
    for day in sorted(want):
        for r in by_day.get(day, []):
            if r.change_type == "removed":
                state.pop(r.job_ref)
            else:
                state[r.job_ref] = tuple(r[c] for c in common.COMPARE)
        assert state == want[day], day


def test_rebuild_from_change_log_equals_snapshot(spark, sf_small):
    rebuilt = daily.rebuild_snapshot_from_changes(spark, sf_small)
    _, _, dates = common.resolve_run(spark, sf_small)
    snap = common.snapshots(spark, sf_small, [dates[-1]])
    cols = ["job_ref", *common.COMPARE]
    assert sorted(tuple(r) for r in rebuilt.select(*cols).collect()) == \
        sorted(tuple(r) for r in snap.select(*cols).collect())
