"""Snapshot comparison: new items, labelled differences and change history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.operators.snapshots import snapshot_pairs, spread

ADDED, REMOVED, CHANGED, UNCHANGED = "added", "removed", "changed", "unchanged"


def _check_comparable(df: DataFrame, cols: Iterable[str]) -> None:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in cols:
        if isinstance(types.get(c), T.MapType):
            raise TypeError(f"column {c!r} is a map and cannot be a key or be compared")


def new_items(current: DataFrame, previous: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``previous``.

    A left anti join that reads only the key columns of ``previous``.
    Without a previous snapshot every row is new.
    """
    if previous is None:
        return current
    _check_comparable(current, keys)
    return current.join(previous.select(*keys), list(keys), "left_anti")


def _changed_names(compare: Sequence[str], c: str = "_c_", p: str = "_p_") -> Column:
    flags = [F.when(~F.col(c + x).eqNullSafe(F.col(p + x)), F.lit(x)) for x in compare]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def _label(joined: DataFrame, compare: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    in_c, in_p = F.col("_in_c").isNotNull(), F.col("_in_p").isNotNull()
    names = _changed_names(compare)
    change = (F.when(~in_p, F.lit(ADDED)).when(~in_c, F.lit(REMOVED))
              .when(F.size(names) > 0, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED)))
    out = (joined.withColumn("change_type", change)
           .withColumn("changed_columns",
                       F.when(F.col("change_type") == CHANGED, names)
                       .otherwise(F.array().cast("array<string>"))))
    for a in attrs:
        out = out.withColumn(a, F.when(~in_c, F.col("_p_" + a)).otherwise(F.col("_c_" + a)))
    return out


def _side(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], prefix: str,
          flag: str) -> DataFrame:
    return df.select(*keys, *[F.col(a).alias(prefix + a) for a in attrs],
                     F.lit(True).alias(flag))


def snapshot_diff(current: DataFrame, previous: DataFrame | None, keys: Sequence[str],
                  compare: Sequence[str], attrs: Sequence[str] | None = None) -> DataFrame:
    """Label each key of t and t-1 as added, removed, changed or unchanged.

    Only ``compare`` columns count, compared null-safely.  Removed rows
    carry the attributes of t-1, all others those of t.
    ``changed_columns`` follows the order of ``compare`` and is empty
    unless the row is changed.  Output: keys, change_type,
    changed_columns, attrs.  One full outer join on the keys.
    """
    attrs = list(dict.fromkeys([*compare, *(attrs or [])]))
    _check_comparable(current, [*keys, *attrs])
    if previous is None:
        previous = current.where(F.lit(False))
    c = _side(current, keys, attrs, "_c_", "_in_c")
    p = _side(previous, keys, attrs, "_p_", "_in_p")
    out = _label(c.join(p, list(keys), "full"), compare, attrs)
    return out.select(*keys, "change_type", "changed_columns", *attrs)


def change_between(current: Column, previous: Column, compare: Sequence[str],
                   attrs: Sequence[str]) -> Column:
    """The change from one struct of attributes to another, NULL if there is none.

    A struct ``change_type, changed_columns, attrs`` with the labels and
    values of :func:`snapshot_diff`.  A struct that is NULL stands for a
    key that is absent.
    """
    names = F.array_compact(F.array(*[
        F.when(~current[c].eqNullSafe(previous[c]), F.lit(c)) for c in compare]))
    both = current.isNotNull() & previous.isNotNull()
    kind = (F.when(previous.isNull(), F.lit(ADDED)).when(current.isNull(), F.lit(REMOVED))
            .when(F.size(names) > 0, F.lit(CHANGED)))
    columns = F.when(both, names).otherwise(F.array().cast("array<string>"))
    return F.when(kind.isNotNull(), F.struct(
        kind.alias("change_type"), columns.alias("changed_columns"),
        *[F.when(current.isNull(), previous[a]).otherwise(current[a]).alias(a) for a in attrs]))


def change_history(snapshots: DataFrame, keys: Sequence[str], compare: Sequence[str],
                   attrs: Sequence[str] | None = None, days: Iterable | None = None,
                   date_col: str = "snapshot_date", keep_unchanged: bool = False) -> DataFrame:
    """Changes of every snapshot date against its t-1, in one job.

    Pairs are computed over all snapshot dates before ``days`` is
    applied.  Each snapshot is moved to its successor's date with a join
    against the pairs (one row per date, which AQE broadcasts from its
    measured size), then a single full outer join on (date, keys) labels
    every key of every date.  The shuffle is keyed on (date, key), so no
    single date or key becomes one task.  The first date yields only
    additions; the last date has no successor and produces no removals
    after itself.
    """
    attrs = list(dict.fromkeys([*compare, *(attrs or [])]))
    keys = list(keys)
    _check_comparable(snapshots, [*keys, *attrs])
    pairs = snapshot_pairs(snapshots, date_col).select(
        F.col("prev_date").alias(date_col), F.col(date_col).alias("_next"))
    cur = snapshots
    if days is not None:
        days = list(days)
        cur = cur.where(F.col(date_col).isin(days))
        pairs = pairs.where(F.col("_next").isin(days))
    prev = (snapshots.join(pairs, date_col)
            .select(F.col("_next").alias(date_col), *keys, *attrs))
    c = _side(cur, [date_col, *keys], attrs, "_c_", "_in_c")
    p = _side(prev, [date_col, *keys], attrs, "_p_", "_in_p")
    out = _label(c.join(p, [date_col, *keys], "full"), compare, attrs)
    if not keep_unchanged:
        out = out.where(F.col("change_type") != UNCHANGED)
    return out.select(date_col, *keys, "change_type", "changed_columns", *attrs)


def key_histories(snapshots: DataFrame, key: str, compare: Sequence[str], attrs: Sequence[str],
                  n_rows: int = 0, date_col: str = "snapshot_date") -> DataFrame:
    """The rows of :func:`change_history` for one key column, with a single shuffle.

    Each key must be set and occur once a date at most, as in daily
    snapshots.  All dates of a key come together, so that each row sees the
    one before and the one after it.  The result stays grouped by key.  With
    the number of rows, tasks stay small enough to sort in memory.
    """
    attrs = list(dict.fromkeys([*compare, *attrs]))
    _check_comparable(snapshots, [key, *attrs])
    dates = snapshot_pairs(snapshots, date_col).select(
        date_col, "prev_date", F.lead(date_col).over(Window.orderBy(date_col)).alias("_next"))
    # one row per date: small, however many keys there are
    rows = spread(snapshots.select(date_col, key, F.struct(*attrs).alias("_now")), n_rows, key).join(
        F.broadcast(dates), date_col)
    by_date = Window.partitionBy(key).orderBy(date_col)
    rows = rows.select("*", F.lag(date_col).over(by_date).alias("_seen"), F.lag("_now").over(by_date).alias("_last"),
                       F.lead(date_col).over(by_date).alias("_again"))
    now, before = F.col("_now"), F.when(F.col("_seen") == F.col("prev_date"), F.col("_last"))
    gone = F.when(~F.col("_again").eqNullSafe(F.col("_next")), F.struct(
        F.lit(REMOVED).alias("change_type"), F.array().cast("array<string>").alias("changed_columns"),
        *[now[a].alias(a) for a in attrs]))
    events = F.array(F.struct(F.col(date_col), change_between(now, before, compare, attrs).alias("_change")),
                     F.struct(F.col("_next").alias(date_col), gone.alias("_change")))
    return (rows.select(key, F.inline(events)).where(F.col("_change").isNotNull())
            .select(date_col, key, "_change.*"))


def attribute_changes(snapshots: DataFrame, keys: Sequence[str], compare: Sequence[str],
                      date_col: str = "snapshot_date") -> DataFrame:
    """One row per key, date and compare column whose value differs from t-1.

    Keys absent at t-1 give no rows.  Output: date, keys, column_name,
    old_value, new_value (as strings).
    """
    keys = list(keys)
    pairs = snapshot_pairs(snapshots, date_col).where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias(date_col), F.col(date_col).alias("_next"))
    prev = (snapshots.join(pairs, date_col)
            .select(F.col("_next").alias(date_col), *keys,
                    *[F.col(c).cast("string").alias("_p_" + c) for c in compare]))
    cur = snapshots.select(date_col, *keys, *[F.col(c).cast("string").alias("_c_" + c)
                                              for c in compare])
    both = cur.join(prev, [date_col, *keys], "inner")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col("_p_" + c).alias("old_value"),
                               F.col("_c_" + c).alias("new_value"),
                               (~F.col("_c_" + c).eqNullSafe(F.col("_p_" + c))).alias("_diff"))
                      for c in compare])
    return (both.select(date_col, *keys, F.inline(cells))
            .where(F.col("_diff")).drop("_diff"))
