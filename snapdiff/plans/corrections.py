"""Corrections of snapshots and change log, applied one step at a time.

A *dated state* holds the snapshots and the change log of a data folder as
of the last correction.  Each step writes only the dates that it alters,
into a folder of its own, and a small table names the step whose rows count
for each date.  Writing that table is what makes a step take effect.  A run
that stops before leaves the state as it was, and repeats the step.  Where a
few records come late to a date, a step holds only the jobs that they alter,
and counts on top of the steps before it.

Every row of a step keeps what the row before it said, so that the stored
steps also report what each correction altered.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.text import utc_date
from snapdiff.operators import compare
from snapdiff.operators.snapshots import PART, gather_days, latest_per_key
from snapdiff.plans.common import (CHANGE_COLUMNS, COMPARE, DATE, KEY, SNAPSHOT_COLUMNS, refresh_snapshots,
                                   seen_on, snapshot_rows, snapshots, valid_sightings)
from snapdiff.plans.crawls import on_time
from snapdiff.plans.daily import CHANGE_LOG_TABLE, DIFF_ATTRS, comparison_marks, store_path
from snapdiff.sources import files, tables

SNAPSHOT_FIELDS = ("sighting_id bigint, crawl_id bigint, seen_at timestamp, title string, company string, "
                   "location string, salary_text string, category string, seniority string, "
                   "employment_type string, tags array<string>")
LOG_FIELDS = ("change_type string, changed_columns array<string>, title string, company string, "
              "location string, salary_text string, category string")


def _struct(fields: str) -> str:
    return f"struct<{fields.replace(' ', ':').replace(',:', ',')}>"


STEP_SCHEMA = (f"{KEY} string, snap {_struct(SNAPSHOT_FIELDS)}, log {_struct(LOG_FIELDS)}, "
               f"old_sighting_id bigint, old_log {_struct(LOG_FIELDS)}, step string, {DATE} date")

FEW_RECORDS = 200_000  # late records of one step whose jobs every task can hold


class DatedState:
    """Snapshots and change log below ``root``, with the steps that led to them.

    ``source`` names the state of the input.  If it is not the one that the
    stored steps were made from, they no longer count and the state is empty.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark, self.root = spark, root
        self.steps = files.finished_marks(spark, root)
        self.progress = self.steps.pop(None, None)
        if source is not None and not (self.progress or "").startswith(source):
            files.mark_finished(spark, root, {d: None for d in [*self.steps, None]})
            self.steps, self.progress = {}, None

    def _read(self, places: list) -> DataFrame:
        """Stored rows of some (step, date) pairs."""
        if not places:
            return self.spark.createDataFrame([], STEP_SCHEMA)
        paths = [f"{self.root}/steps/step={step}/{DATE}={d}" for step, d in places]
        return self.spark.read.schema(STEP_SCHEMA).option("basePath", f"{self.root}/steps").parquet(*paths)

    def rows(self, days: Iterable) -> DataFrame:
        """The rows of all steps that count for some dates; a job's last step has its state."""
        return self._read([(step, d) for d in sorted({*days} & {*self.steps}) for step in self.steps[d].split("+")])

    def _current(self, part: str, days: Iterable | None) -> DataFrame:
        """The snapshot or log part of some dates, or of all, one row per date and job."""
        steps = {d: self.steps[d].split("+") for d in sorted({*self.steps} if days is None else {*days} & {*self.steps})}
        rows = self._read([(s[0], d) for d, s in steps.items()]).where(f"{part} is not null")
        later = [(step, d) for d, s in steps.items() for step in s[1:]]
        if later:
            last = latest_per_key(self._read(later), [DATE, KEY], [F.col("step").desc()])
            rows = rows.join(last.select(DATE, KEY), [DATE, KEY], "left_anti").unionByName(
                last.where(f"{part} is not null"))
        return rows.select(DATE, KEY, f"{part}.*")

    def snapshots(self, days: Iterable | None = None) -> DataFrame:
        """Snapshots of some dates, or of all."""
        return self._current("snap", days).select(*SNAPSHOT_COLUMNS)

    def change_log(self, days: Iterable | None = None) -> DataFrame:
        """Change log of some dates, or of all."""
        return self._current("log", days).select(*CHANGE_COLUMNS)

    def correct(self, step: str, new: DataFrame, days: Iterable, present: Iterable, progress: str,
                kept: Iterable = (), n_late: int = 0) -> None:
        """Replace the snapshots of ``days`` and bring the change log in line.

        ``new`` has the sightings of these days as snapshot rows; the latest
        one of each job counts.  ``present`` are those of the days that have
        any.  The others have no snapshot from here on, so that the date
        after them is compared with the one before.  ``progress`` is stored
        together with the step.

        ``kept`` are those of the days whose stored snapshots stay, so that
        ``new`` has only the ``n_late`` further records of them.  If these are
        few, only their jobs are compared and written again.  Steps that add
        to a date must be named in ascending order.

        Every row goes to its own date and to the next one, where it is the
        row to compare with, so that one grouping does all the work.
        """
        days, present, replaced = {*days}, {*present}, {*days} - {*kept}
        after = sorted({*self.steps} - days | present)

        def with_next(some: set) -> set:
            return some | {after[i] for d in some if (i := bisect_right(after, d)) < len(after)}

        altered = with_next(days)
        whole = with_next(replaced) if n_late <= FEW_RECORDS else altered
        before = {d: following for d, following in zip(after, after[1:]) if following in altered}
        places = [(d, d, False) for d in after if d in days] + [(d, following, True) for d, following in before.items()]
        places = self.spark.createDataFrame(places, f"{DATE} date, place date, earlier boolean")
        fields = [c for c in SNAPSHOT_COLUMNS if c not in (DATE, KEY)]
        types = {"snap": _struct(SNAPSHOT_FIELDS), "earlier": "boolean", "old_step": "string",
                 "old": f"struct<sighting_id:bigint,log:{_struct(LOG_FIELDS)}>"}

        def part(rows: DataFrame, day: str, **given) -> DataFrame:
            return rows.select(F.col(day).alias(DATE), KEY, *[
                given.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()])

        def placed(rows: DataFrame, places: DataFrame) -> DataFrame:
            # a row to compare with needs no more than what is compared and logged
            snap = F.struct(*[F.col(c) if c in ("sighting_id", "seen_at", *DIFF_ATTRS)
                              else F.when(~F.col("earlier"), F.col(c)).alias(c) for c in fields])
            # one row per date: small, however many jobs there are
            return part(rows.join(F.broadcast(places), DATE), "place", snap=snap, earlier=F.col("earlier"))

        arrived = placed(new.select(*SNAPSHOT_COLUMNS), places)
        stored = part(self.rows(altered).where("snap is not null or log is not null"), DATE,
                      snap=F.when(~F.col(DATE).isin([*replaced]), F.col("snap")), earlier=F.lit(False),
                      old_step=F.col("step"), old=F.struct("snap.sighting_id", "log")).unionByName(
            placed(self.rows({*before} - replaced).where("snap is not null").select(DATE, KEY, "snap.*"),
                   places.where("earlier")))
        if altered - whole:
            late = arrived.where(~F.col(DATE).isin([*whole])).select(DATE, KEY, F.lit(True).alias("late")).distinct()
            stored = stored.join(F.broadcast(late), [DATE, KEY], "left").where(
                F.col(DATE).isin([*whole]) | F.col("late")).drop("late")

        def latest(where: Column) -> Column:
            return F.max_by("snap", F.when(where & F.col("snap").isNotNull(), F.struct("snap.seen_at", "snap.sighting_id")))

        rows = gather_days(arrived.unionByName(stored), DATE, KEY, len(whole), F.col(DATE).isin([*whole]))
        grouped = rows.groupBy(DATE, PART, KEY).agg(
            latest(~F.col("earlier")).alias("snap"), latest(F.col("earlier")).alias("before"),
            F.max_by("old", "old_step").alias("old"))
        log = compare.change_between(F.col("snap"), F.col("before"), COMPARE, DIFF_ATTRS)
        log = F.when(F.col("snap").isNotNull() | F.col("before").isNotNull(), log)
        (grouped.select(DATE, KEY, "snap", log.cast(_struct(LOG_FIELDS)).alias("log"),
                        F.col("old.sighting_id").alias("old_sighting_id"), F.col("old.log").alias("old_log"))
         .write.mode("overwrite").partitionBy(DATE)
         .parquet(f"{self.root}/steps/step={step}"))
        marks = {d: None if d not in after else step if d in whole else f"{self.steps[d]}+{step}" for d in altered}
        files.mark_finished(self.spark, self.root, marks | {None: progress})
        self.steps = {d: s for d, s in (self.steps | marks).items() if s is not None}
        self.progress = progress

    def altered(self, steps: Iterable) -> DataFrame:
        """The rows of some steps that differ from what was stored before them."""
        steps = [*steps]
        if not steps:
            return self.spark.createDataFrame([], STEP_SCHEMA)
        rows = self.spark.read.schema(STEP_SCHEMA).parquet(f"{self.root}/steps").where(F.col("step").isin(steps))
        return rows.where(~F.col("snap.sighting_id").eqNullSafe(F.col("old_sighting_id"))
                          | ~F.col("log").eqNullSafe(F.col("old_log")))


def _digest(marks: dict) -> str:
    return hashlib.sha1(repr(sorted((str(k), v) for k, v in marks.items())).encode()).hexdigest()


def publish(spark: SparkSession, data_dir: str, state: DatedState, days: Iterable | None = None) -> None:
    """Put dates of a state that has absorbed all records into the common change log.

    These are the given days, or else those that the log lacks or has from
    other records.  No other date is written.
    """
    path, marks = store_path(spark, data_dir, CHANGE_LOG_TABLE), comparison_marks(spark, data_dir)
    done = files.finished_marks(spark, path)
    days = [d for d in marks if (done.get(d) != marks[d] if days is None else d in days)]
    if days:
        log = state.change_log(days)
        files.write_partitions(log, path, DATE, days)
        files.mark_finished(spark, path, {d: marks[d] for d in days})


# --------------------------------------------------------------- deliveries

def absorb_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the scraped records into a lasting store, one delivery after the other.

    A delivery is all valid sightings that landed on the same UTC day.  They
    are stored by that day first, so that each is read alone.  A delivery is
    merged with the stored snapshots of the dates it touches.  New dates are
    compared as a whole, and of dates stored before only the jobs that the
    delivery has.  Later calls go on with new deliveries; if an earlier one
    has changed, the store starts anew.

    Returns per delivery and altered snapshot date the jobs in the snapshot,
    how many of them are new or replaced, and how many rows of the change
    log were added, withdrawn or revised.
    """
    root = store_path(spark, data_dir, "deliveries")
    records = valid_sightings(tables.sightings(spark, data_dir)).withColumn("delivered", utc_date("ingested_at"))
    found = records.groupBy("delivered").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("sighting_id")).alias("ids")).collect()
    marks = {r["delivered"]: f"{r['n']}:{r['ids']}" for r in found}
    days = {d: {} for d in marks}  # how many records each delivery has of each date
    for r in records.groupBy("delivered", utc_date("seen_at").alias("seen")).count().collect():
        days[r["delivered"]][r["seen"]] = r["count"]

    landed = f"{root}/landed"
    done = files.finished_marks(spark, landed)
    fresh = sorted(d for d in marks if done.get(d) != marks[d])
    if fresh:
        files.write_partitions(records.where(F.col("delivered").isin(fresh)), landed, "delivered", fresh, present=fresh)
        files.mark_finished(spark, landed, {d: marks[d] for d in fresh})

    state = DatedState(spark, root)
    last = (state.progress or "").partition(" ")[0]
    absorbed = {d: m for d, m in marks.items() if str(d) <= last}
    if state.progress and state.progress != f"{last} {_digest(absorbed)}":
        state, absorbed = DatedState(spark, root, source="anew"), {}
    for delivery in sorted({*marks} - {*absorbed}):
        absorbed[delivery] = marks[delivery]
        arrived = files.read_partitions(spark, landed, "delivered", [delivery], schema=records.schema)
        seen = days[delivery]
        kept = {*seen} & {*state.steps}
        state.correct(str(delivery), snapshot_rows(arrived), seen, seen, f"{delivery} {_digest(absorbed)}",
                      kept=kept, n_late=sum(seen[d] for d in kept))
    publish(spark, data_dir, state)

    rows = spark.read.schema(STEP_SCHEMA).parquet(f"{root}/steps") if marks else spark.createDataFrame([], STEP_SCHEMA)
    now, old = F.col("log").isNotNull(), F.col("old_log").isNotNull()
    report = rows.where(F.col("step").isin([str(d) for d in marks])).groupBy(
        F.to_date("step").alias("delivery_date"), DATE).agg(
        F.count_if(F.col("snap").isNotNull() & F.col("old_sighting_id").isNull()).alias("n_new"),
        F.count_if(F.col("snap").isNotNull() & ~F.col("snap.sighting_id").eqNullSafe(F.col("old_sighting_id")))
        .alias("n_upserted"),
        F.count_if(now & ~old).alias("n_log_added"), F.count_if(old & ~now).alias("n_log_withdrawn"),
        F.count_if(now & old & (F.col("log") != F.col("old_log"))).alias("n_log_revised"))
    # jobs never leave a snapshot when records arrive; there is one row per delivery and date here
    so_far = Window.partitionBy(DATE).orderBy("delivery_date")
    return (report.withColumn("n_open", F.sum("n_new").over(so_far))
            .where("n_upserted + n_log_added + n_log_withdrawn + n_log_revised > 0")
            .select("delivery_date", DATE, "n_open", "n_upserted", "n_log_added", "n_log_withdrawn", "n_log_revised"))


# ------------------------------------------------- late records and retractions

def _altered_jobs(state: DatedState, step: str) -> DataFrame:
    """What a step altered, per date and job."""
    old, new = F.col("old_sighting_id"), F.col("snap.sighting_id")
    change = (F.when(old.eqNullSafe(new), "same").when(old.isNull(), "inserted").when(new.isNull(), "removed")
              .otherwise("replaced"))
    return state.altered([step]).select(DATE, KEY, change.alias("snapshot_change"),
                                        F.col("old_log.change_type").alias("old_change_type"),
                                        F.col("log.change_type").alias("new_change_type"))


def _days_of(records: DataFrame) -> list:
    """The UTC dates on which records were seen."""
    return sorted(r[0] for r in records.select(utc_date("seen_at")).distinct().collect())


def recompute_late_days(spark: SparkSession, data_dir: str, cutoff_hours: float = 24) -> DataFrame:
    """Correct the days that late records altered, and report the jobs that came out differently.

    The state before holds what records on time gave: those that landed
    within ``cutoff_hours`` of the end of their day.  Then the dates with
    late records are replaced, each one's next date is compared again, and
    both go into the common change log.  Other dates stay as they are.
    """
    source = _digest(refresh_snapshots(spark, data_dir))
    state = DatedState(spark, store_path(spark, data_dir, f"late_records_{cutoff_hours:g}h"), source)
    records = valid_sightings(tables.sightings(spark, data_dir))
    timely = on_time(cutoff_hours)
    if state.progress is None:
        days = _days_of(records.where(timely))
        state.correct("on_time", snapshot_rows(records.where(timely)), days, days, f"{source} on_time")
    late = _days_of(records.where(~timely))
    if not state.progress.endswith(" late"):
        state.correct("late", snapshots(spark, data_dir, late), late, late, f"{source} late")
    changed = _altered_jobs(state, "late")
    publish(spark, data_dir, state, {r[0] for r in changed.select(DATE).distinct().collect()})
    return changed


def retract_crawls(spark: SparkSession, data_dir: str, crawl_ids: Iterable[int] | None = None) -> DataFrame:
    """Take the records of faulty crawl attempts out of stored snapshots and change log.

    ``crawl_ids`` defaults to all attempts that did not succeed.  The
    corrected state is kept apart from the snapshots of all records.  Dates
    on which the attempts saw jobs are built again without them; a date
    that loses all its records loses its snapshot, and the next one is
    compared with the date before.  Returns the jobs that this altered.
    """
    if crawl_ids is None:
        faulty = tables.crawl_runs(spark, data_dir).where(F.col("status") != "succeeded").select("crawl_id").distinct()
    else:
        faulty = spark.createDataFrame([(int(i),) for i in {*crawl_ids}], "crawl_id bigint")
    marks = refresh_snapshots(spark, data_dir)
    chosen = tuple(faulty.agg(F.count("*"), F.bit_xor(F.xxhash64("crawl_id"))).first())
    source = _digest(marks | {"crawls": chosen})
    state = DatedState(spark, store_path(spark, data_dir, "retracted_crawls"), source)
    if state.progress is None:
        state.correct("all", snapshots(spark, data_dir), marks, marks, f"{source} all")
    if not state.progress.endswith(" retracted"):
        records = valid_sightings(tables.sightings(spark, data_dir))
        days = _days_of(records.join(faulty, "crawl_id", "left_semi"))
        rest = seen_on(records, days).join(faulty, "crawl_id", "left_anti")
        state.correct("retracted", snapshot_rows(rest), days, _days_of(rest), f"{source} retracted")
    return _altered_jobs(state, "retracted")
