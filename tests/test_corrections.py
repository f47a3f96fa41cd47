"""Deliveries, late records and retracted crawls against plain loops over made-up sightings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from snapdiff.plans import corrections, daily
from snapdiff.session import dataset_store
from snapdiff.sources import files, tables

FIRST = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
COMPARE = ("title", "location", "salary_text")


def made_up_sightings():
    """Records of six days, some of them late, delivered twice or without a key."""
    rng, rows = random.Random(12), []
    for i in range(260):
        seen = FIRST + dt.timedelta(days=rng.choice([0, 1, 1, 3, 4, 4, 6]), minutes=rng.randrange(0, 1440, 60))
        wait = rng.choice([0, 0, 0, 0, 0, 1, 2, 4])
        rows.append({
            "sighting_id": i, "crawl_id": int(f"{seen:%d}") * 2 + rng.randrange(2), "seen_at": seen,
            "ingested_at": max(seen, FIRST + dt.timedelta(days=(seen - FIRST).days + wait)),
            "job_ref": rng.choice([None, *[f"jb-{k}" for k in range(12)]]), "job_url": "",
            "title": rng.choice(["Engineer", "Engineer ", "R&amp;amp;D", None]), "company": rng.choice(["A", "B"]),
            "location": rng.choice(["Paris", "Paris", None]), "salary_text": rng.choice(["$5", None]),
            "category": None, "tags": rng.choice([None, ["x"]]), "page_no": 1, "position": 1})
        if rng.random() < 0.1:
            rows.append(dict(rows[-1]))
    return rows


@pytest.fixture(scope="module")
def board(spark, tmp_path_factory):
    """A data folder and the rows of its sightings."""
    folder, rows = str(tmp_path_factory.mktemp("board")), made_up_sightings()
    names = tables.SIGHTINGS_SCHEMA.names
    (spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], tables.SIGHTINGS_SCHEMA)
     .write.parquet(f"{folder}/job_sightings.parquet"))
    crawls = sorted({r["crawl_id"] for r in rows})
    spark.createDataFrame(
        [(c, "f", FIRST.date(), 1, FIRST, FIRST, "failed" if c in crawls[::4] + [crawls[2], crawls[3]] else "succeeded", 1)
         for c in crawls] + [(999, "f", FIRST.date(), 1, FIRST, None, "interrupted", None)],
        tables.CRAWL_RUNS_SCHEMA).write.parquet(f"{folder}/crawl_runs.parquet")
    return folder, rows


def plain_state(rows):
    """Snapshots and change log, both as ``{(date, job): row}``."""
    def clean(text):
        return " ".join(text.split()).replace("&amp;", "&") or None if text else None

    snaps = {}
    for r in sorted((r for r in rows if r["job_ref"]), key=lambda r: (r["seen_at"], r["sighting_id"])):
        snaps[r["seen_at"].date(), r["job_ref"]] = r | {c: clean(r[c]) for c in ("title", "company", "location")}
    log, before = {}, {}
    for day in sorted({d for d, _ in snaps}):
        now = {j: r for (d, j), r in snaps.items() if d == day}
        for job in {*now, *before}:
            new, old = now.get(job), before.get(job)
            changed = [c for c in COMPARE if new and old and new[c] != old[c]]
            kind = "added" if not old else "removed" if not new else "changed" if changed else None
            if kind:
                r = new or old
                log[day, job] = (kind, changed, r["title"], r["company"], r["location"], r["salary_text"], r["category"])
        before = now
    return snaps, log


def plain_changes(old, new):
    (old_snaps, old_log), (snaps, log) = old, new
    out = set()
    for key in {*old_snaps, *snaps, *old_log, *log}:
        a, b = (s.get(key, {}).get("sighting_id") for s in (old_snaps, snaps))
        before, after = old_log.get(key), log.get(key)
        if a != b or before != after:
            kind = "same" if a == b else "inserted" if a is None else "removed" if b is None else "replaced"
            out.add((*key, kind, before and before[0], after and after[0]))
    return out


def plain_report(rows):
    out, before, arrived = set(), ({}, {}), []
    for delivery in sorted({r["ingested_at"].date() for r in rows if r["job_ref"]}):
        arrived += [r for r in rows if r["ingested_at"].date() == delivery]
        now = plain_state(arrived)
        (old_snaps, old_log), (snaps, log) = before, now
        for day in {d for d, _ in [*snaps, *old_log]}:
            ids = [{k: r["sighting_id"] for k, r in s.items() if k[0] == day} for s in (old_snaps, snaps)]
            logs = [{k: r for k, r in s.items() if k[0] == day} for s in (old_log, log)]
            counts = (sum(ids[0].get(k) != i for k, i in ids[1].items()), len({*logs[1]} - {*logs[0]}),
                      len({*logs[0]} - {*logs[1]}), sum(logs[0].get(k, r) != r for k, r in logs[1].items()))
            if any(counts):
                out.add((delivery, day, len(ids[1]), *counts))
        before = now
    return out


def content(log):
    return {(r["snapshot_date"], r["job_ref"]): tuple(r)[2:] for r in log.collect()}


def test_deliveries_equal_a_full_rebuild_after_each(spark, board, monkeypatch):
    folder, rows = board
    note, calls = files.mark_finished, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 5:
            raise RuntimeError("stopped")
        note(*args)

    monkeypatch.setattr(files, "mark_finished", stop)
    with pytest.raises(RuntimeError):
        corrections.absorb_deliveries(spark, folder)
    monkeypatch.undo()
    expected, log = plain_report(rows), plain_state(rows)[1]
    got = corrections.absorb_deliveries(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert content(daily.change_history_backfill(spark, folder)) == log
    state = corrections.DatedState(spark, f"{dataset_store(spark, folder)}/deliveries")
    assert content(state.change_log()) == log
    steps = dict(state.steps)
    assert {tuple(r) for r in corrections.absorb_deliveries(spark, folder).collect()} == expected
    assert corrections.DatedState(spark, state.root).steps == steps


def test_late_records_replace_only_what_they_alter(spark, board):
    folder, rows = board
    on_time = [r for r in rows if r["ingested_at"].date() <= r["seen_at"].date() + dt.timedelta(days=1)]
    expected = plain_changes(plain_state(on_time), plain_state(rows))
    for _ in range(2):
        got = corrections.recompute_late_days(spark, folder).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r[2] for r in expected} == {"inserted", "replaced", "same"}


def test_retracted_crawls(spark, board):
    folder, rows = board
    failed = {r["crawl_id"] for r in tables.crawl_runs(spark, folder).where("status != 'succeeded'").collect()}
    rest = [r for r in rows if r["crawl_id"] not in failed]
    assert {r["seen_at"].date() for r in rest} < {r["seen_at"].date() for r in rows}  # a date is lost
    expected = plain_changes(plain_state(rows), plain_state(rest))
    for _ in range(2):
        assert {tuple(r) for r in corrections.retract_crawls(spark, folder).collect()} == expected
    state = corrections.DatedState(spark, f"{dataset_store(spark, folder)}/retracted_crawls")
    assert content(state.change_log()) == plain_state(rest)[1]
    assert corrections.retract_crawls(spark, folder, [12345]).count() == 0


@pytest.mark.parametrize("few", [corrections.FEW_RECORDS, 0])
def test_a_late_record_rewrites_its_own_job_only(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(corrections, "FEW_RECORDS", few)
    rows = [{"sighting_id": 100 * day + k, "crawl_id": 1, "seen_at": FIRST + dt.timedelta(days=day),
             "ingested_at": FIRST + dt.timedelta(days=day), "job_ref": f"jb-{k}", "title": "Engineer"}
            for day in range(3) for k in range(20)]
    rows.append(rows[3] | {"sighting_id": 999, "seen_at": FIRST + dt.timedelta(hours=1), "title": "Manager",
                           "ingested_at": FIRST + dt.timedelta(days=2)})
    rows = [dict.fromkeys(tables.SIGHTINGS_SCHEMA.names) | r for r in rows]
    (spark.createDataFrame([tuple(r.values()) for r in rows], tables.SIGHTINGS_SCHEMA)
     .write.parquet(f"{tmp_path}/job_sightings.parquet"))
    assert {tuple(r) for r in corrections.absorb_deliveries(spark, str(tmp_path)).collect()} == plain_report(rows)
    state = corrections.DatedState(spark, f"{dataset_store(spark, str(tmp_path))}/deliveries")
    assert content(state.change_log()) == plain_state(rows)[1]
    assert state.snapshots().count() == 60
    written = spark.read.parquet(f"{state.root}/steps/step={FIRST.date() + dt.timedelta(days=2)}")
    assert written.where(written.snapshot_date == FIRST.date()).count() == (1 if few else 20)
