"""Daily snapshots: one current row per day and key, and t/t-1 pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    ``row_number() == 1`` over a window is planned by Spark as a
    WindowGroupLimit that also runs before the shuffle, so a hot key (a
    pinned posting seen thousands of times a day) ships one row per map
    task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


PART = "_part"
TASK_ROWS = 200_000


def spread(rows: DataFrame, n_rows: int, *cols: str) -> DataFrame:
    """Shuffle by columns, into more tasks than usual if there are very many rows.

    Each task then has about ``TASK_ROWS`` rows at most, which it can sort in
    memory, however large the table is.
    """
    tasks = -(-n_rows // TASK_ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *cols) if tasks > usual else rows.repartition(*cols)


def gather_days(rows: DataFrame, day: str, key: str, n_days: int, large: Column | None = None,
                n_rows: int = 0) -> DataFrame:
    """Bring the rows of each day and part of the keys together, with one shuffle.

    Adds the column ``PART``.  Grouping by day, ``PART`` and key and then
    writing few files per day need no further shuffle.  Fewer days are cut
    into more parts, so that all tasks have work.  If some days have only a
    few rows, ``large`` tells the others, and these alone are cut.  With the
    number of rows, tasks stay small (see :func:`spread`).
    """
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // TASK_ROWS))
    parts = max(1, 4 * partitions // max(n_days, 1))
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return spread(rows.withColumn(PART, part if large is None else F.when(large, part)), n_rows, day, PART)


def daily_snapshot(observations: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                   day: Column | None = None, date_col: str = "snapshot_date") -> DataFrame:
    """Reduce observations to one row per day and key: the latest one wins.

    ``day`` defaults to the date of ``ts`` in the session time zone.  Rows
    with a NULL key or timestamp are dropped: a NULL key never matches
    and would be reported as new every day.  Ties on ``ts`` are broken by
    the greatest ``tiebreak`` so results are deterministic; exact copies
    of a row collapse into one.
    """
    keys = list(keys)
    day = F.to_date(F.col(ts)) if day is None else day
    valid = observations
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    valid = valid.where(F.col(ts).isNotNull()).withColumn(date_col, day)
    return latest_per_key(valid, [date_col, *keys],
                          [F.col(ts).desc(), F.col(tiebreak).desc_nulls_last()])


def snapshot_dates(snapshots: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Distinct snapshot dates (one row per date)."""
    return snapshots.select(date_col).distinct()


def snapshot_pairs(snapshots: DataFrame, date_col: str = "snapshot_date",
                   prev_col: str = "prev_date") -> DataFrame:
    """Pair each snapshot date with the latest earlier snapshot date.

    A calendar day without rows counts as a missed fetch and is skipped,
    so a failed crawl does not mark every job removed and then new again.
    The result has one row per snapshot date (a few hundred rows a year):
    the window below runs over that tiny table, not over the snapshots.
    """
    dates = snapshot_dates(snapshots, date_col)
    w = Window.orderBy(date_col)
    return (dates.withColumn(prev_col, F.lag(date_col).over(w))
            .withColumn("gap_days", F.datediff(F.col(date_col), F.col(prev_col)).cast(T.IntegerType())))
