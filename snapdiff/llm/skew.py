"""Joins with groups of which a few may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` of ``groups``.

    ``size`` names the column of ``groups`` with the number of rows that a
    key has at least.  A key with more than a thousandth of all rows would
    fill one task of a shuffled join.  There are fewer than a thousand such
    keys, whatever the size of the data, so they are sent to all tasks and
    their rows stay where they are.  ``n_rows`` is the number of rows if the
    caller knows it.  Both sides are read more than once: store them first,
    or keep them cheap.
    """
    least = (rows.count() if n_rows is None else n_rows) // LARGE_GROUPS
    large = groups.where(F.col(size) > least)
    tried = rows.join(F.broadcast(large.withColumn("_large", F.lit(True))), key, "left")
    found = [c for c in groups.columns if c != key]
    rest = tried.where(F.col("_large").isNull()).select(*rows.columns)
    return tried.where("_large").select(key, *[c for c in rows.columns if c != key], *found).unionByName(
        rest.join(groups.where(F.col(size) <= least), key))
