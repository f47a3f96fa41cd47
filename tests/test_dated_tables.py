"""Tables by date: new dates leave the files of rows that can't change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from snapdiff.sources import files
DAYS = [dt.date(2026, 9, d) for d in range(1, 5)]


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def used_files(df):
    return {*df.inputFiles()}


@pytest.fixture(scope="module")
def sightings(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/job_sightings.parquet")


def deliver(spark, source, folder, sightings):
    spark.read.parquet(f"{source}/posting_registry.parquet").write.mode("ignore").parquet(
        f"{folder}/posting_registry.parquet")
    sightings.write.mode("overwrite").parquet(f"{folder}/job_sightings.parquet")


def dated(spark, *values):
    return spark.createDataFrame([(k, v, DAYS[d]) for k, v, d in values], "id int, value string, day date")


def test_replaced_rows_move_between_dates(spark, tmp_path):
    def table():
        return files.DatedTable(spark, str(tmp_path), "day", dated(spark).schema)
    assert table().rows is None
    table().write(dated(spark, (1, "a", 0), (2, "a", 0), (3, None, 1), (4, "a", 2)), {DAYS[0]: "one"})
    kept = used_files(table().rows.where(F.col("day") == DAYS[2]))
    t = table()
    t.replace(t.rows.where("id IN (1, 3)"), dated(spark, (1, "b", 3), (3, None, 1)), ["id"], {DAYS[0]: "two"})
    for seen in (t, table()):
        assert rows(seen.rows) == rows(dated(spark, (2, "a", 0), (3, None, 1), (4, "a", 2), (1, "b", 3)))
        assert seen.marks == {DAYS[0]: "two"} and kept <= used_files(seen.rows)
    t.replace(t.rows.where("id = 4"), dated(spark), ["id"], {})
    assert {r["id"] for r in table().rows.collect()} == {1, 2, 3}
    t.write(dated(spark), {})
    assert table().rows.count() == 0


def test_stopped_change_leaves_the_table(spark, tmp_path):
    table = files.DatedTable(spark, str(tmp_path), "day", dated(spark).schema)
    table.write(dated(spark, (1, "a", 0), (2, "a", 1)), {DAYS[0]: "one"})
    before = rows(table.rows)
    broken = dated(spark, (1, "b", 0)).withColumn("value", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        table.write(broken, {DAYS[0]: "two"}, [DAYS[0]])
    again = files.DatedTable(spark, str(tmp_path), "day", dated(spark).schema)
    assert rows(again.rows) == before and again.marks == {DAYS[0]: "one"}
