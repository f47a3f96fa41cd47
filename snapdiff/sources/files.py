"""File and object-store sources and sinks.

Tables are stored as folders partitioned by a date column
(``<path>/<col>=<yyyy-mm-dd>/``).  Writers replace exactly the partitions
they are asked to write - also when the new content is empty - and leave
every other partition untouched, so a day can be re-run at any time.

Parquet keeps every type as is.  CSV cannot hold arrays, so list columns
are stored as JSON text and parsed back under the declared schema; CSV is
written with options that keep NULL apart from '', keep leading and
trailing spaces and allow multi-line values.
"""

from __future__ import annotations

import datetime as _dt
import time as _time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.session import checkpoint_dir

FORMATS = ("parquet", "csv", "json")

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
PROGRESS_DIR = "_progress"


def _check_fmt(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")


def _options(fmt: str) -> dict:
    return CSV_OPTIONS if fmt == "csv" else JSON_OPTIONS if fmt == "json" else {}


def _complex(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.MapType, T.StructType))


def _encode(df: DataFrame, fmt: str) -> DataFrame:
    if fmt != "csv":
        return df
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if _complex(f.dataType)
                       else F.col(f.name) for f in df.schema.fields])


def _decode(df: DataFrame, schema: T.StructType | None, fmt: str) -> DataFrame:
    if fmt != "csv" or schema is None:
        return df
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        cols.append(F.from_json(c, f.dataType).alias(f.name) if _complex(f.dataType)
                    else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _read_schema(schema: T.StructType | None, fmt: str) -> T.StructType | None:
    if schema is None or fmt != "csv":
        return schema
    return T.StructType([T.StructField(f.name, T.StringType() if _complex(f.dataType)
                                       else f.dataType, True) for f in schema.fields])


def _as_date(v) -> _dt.date:
    return v if isinstance(v, _dt.date) else _dt.date.fromisoformat(str(v))


def _partition_value(value) -> str:
    """Folder text of a partition value: ISO dates, other values as text."""
    if isinstance(value, (_dt.date, str)):
        try:
            return _as_date(value).isoformat()
        except ValueError:
            return str(value)
    return str(value)


def _partition_dir(path: str, part_col: str, value) -> str:
    return f"{path.rstrip('/')}/{part_col}={_partition_value(value)}"


def write_partition(df: DataFrame, path: str, part_col: str, value, fmt: str = "parquet") -> None:
    """Replace one partition with ``df`` (its rows without ``part_col``).

    Overwriting the partition folder by its path clears it even when
    ``df`` is empty; other partitions are untouched.
    """
    _check_fmt(fmt)
    data = _encode(df.drop(part_col), fmt)
    (data.write.mode("overwrite").format(fmt).options(**_options(fmt))
     .save(_partition_dir(path, part_col, value)))


def write_partitions(df: DataFrame, path: str, part_col: str,
                     values: Iterable | None = None, fmt: str = "parquet",
                     present: Iterable | None = None, gathered: bool = False) -> list:
    """Replace the partitions ``values`` of the table at ``path`` with ``df``.

    Rows are written in one job with dynamic partition overwrite, so only
    partitions that receive rows are replaced.  Partitions listed in
    ``values`` that receive none are then cleared one by one.  ``df``
    should be cheap to evaluate twice (checkpointed or read from storage):
    the set of partitions present is taken from a small aggregate of it,
    unless the caller passes ``present`` (the partition values that have
    rows), which saves that pass.  ``gathered`` rows already lie together
    by partition and are written as they are.  Returns the partition values
    written.
    """
    _check_fmt(fmt)
    if present is None:
        present = {r[0] for r in df.select(part_col).distinct().collect()}
    else:
        present = {_as_date(v) for v in present}
    wanted = set(present) if values is None else {_as_date(v) for v in values}
    extra = present - wanted
    if extra:
        raise ValueError(f"rows for partitions not requested: {sorted(extra)[:5]}")
    if present:
        # REBALANCE lets AQE gather each partition's rows into few files
        # while splitting a partition that is too large for one task.
        (_encode(df if gathered else df.hint("rebalance", part_col), fmt).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(part_col).format(fmt).options(**_options(fmt)).save(path))
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.drop(part_col).schema)
    for v in sorted(wanted - present):
        write_partition(empty, path, part_col, v, fmt)
    return sorted(wanted)


def read_partitions(spark: SparkSession, path: str, part_col: str, values: Iterable | None = None,
                    schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a date-partitioned table, optionally only the given partitions.

    With ``schema`` (which may include ``part_col``) the files are read
    with that declared schema.  The partition filter is applied to the
    partition column, so only the requested folders are listed and read.
    """
    _check_fmt(fmt)
    file_schema = None
    if schema is not None:
        file_schema = T.StructType([f for f in schema.fields if f.name != part_col]
                                   + [T.StructField(part_col, T.DateType(), True)])
    reader = spark.read.format(fmt).options(**_options(fmt))
    reader = reader.option("basePath", path)
    if file_schema is not None:
        reader = reader.schema(_read_schema(file_schema, fmt))
    try:
        df = reader.load(path)
    except Exception as e:  # a table that was never written reads as empty
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if values is not None:
        df = df.where(F.col(part_col).isin([_as_date(v) for v in values]))
    df = _decode(df, file_schema, fmt)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


MARKS = T.StructType([T.StructField("run", T.LongType()), T.StructField("day", T.DateType()),
                      T.StructField("mark", T.StringType())])


def _rows_or_none(reader: DataFrameReader, path: str) -> list | None:
    """All rows of a small table, or None if it was never written."""
    try:
        return reader.schema(MARKS).parquet(path).collect()
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Name, size and time of the files below a path, without reading them."""
    return spark.read.format("binaryFile").load(path).select(*[f"_metadata.{c}" for c in FILE_COLUMNS])


def _progress(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of the last record of progress, and its marks."""
    rows = _rows_or_none(spark.read.option("recursiveFileLookup", "true"), f"{path.rstrip('/')}/{PROGRESS_DIR}")
    run = max((r["run"] for r in rows or []), default=0)
    return run, {r["day"]: r["mark"] for r in rows or [] if r["run"] == run}


def finished_marks(spark: SparkSession, path: str) -> dict:
    """The mark of each date recorded by :func:`mark_finished`."""
    return _progress(spark, path)[1]


def mark_finished(spark: SparkSession, path: str, marks: dict) -> None:
    """Record that dates are finished for the state of their input named by a mark.

    A date whose input has changed since then has another mark, so it is
    not taken for finished.  A mark of None removes the date.  Call this
    after the dates were written.  All marks are written together, next to
    the record before, which counts until the new one is whole.
    """
    run, known = _progress(spark, path)
    rows = [(run + 1, day, mark) for day, mark in (known | marks).items() if mark is not None]
    (spark.createDataFrame(rows or [(run + 1, None, None)], MARKS).coalesce(1).write.mode("overwrite")
     .parquet(f"{path.rstrip('/')}/{PROGRESS_DIR}/{'ab'[(run + 1) % 2]}"))


def read_version(spark: SparkSession, root: str) -> tuple[DataFrame | None, dict, str]:
    """The newest complete version of a table, its marks, and its slot.

    A table has two slots, ``a`` and ``b``.  See :func:`write_version`.
    """
    states = {s: _rows_or_none(spark.read, f"{root}/{s}/state") or [] for s in "ab"}
    slot = max("ab", key=lambda s: max((r["run"] for r in states[s]), default=0))
    if not states[slot]:
        return None, {}, "b"
    marks = {r["day"]: r["mark"] for r in states[slot] if r["day"]}
    return spark.read.parquet(f"{root}/{slot}/table"), marks, slot


def write_version(df: DataFrame, root: str, marks: dict) -> DataFrame:
    """Replace a table together with the marks of what it has absorbed.

    The new version goes to the slot that the current one is not in, and
    counts only once its marks are written.  If a run stops before that,
    the table and its marks stay as they were.  ``df`` may read the
    current version.
    """
    spark = df.sparkSession
    slot = "a" if read_version(spark, root)[2] == "b" else "b"
    spark.createDataFrame([], MARKS).write.mode("overwrite").parquet(f"{root}/{slot}/state")
    df.write.mode("overwrite").parquet(f"{root}/{slot}/table")
    run = _time.time_ns()
    rows = [(run, None, None), *((run, day, mark) for day, mark in marks.items())]
    spark.createDataFrame(rows, MARKS).coalesce(1).write.mode("overwrite").parquet(f"{root}/{slot}/state")
    return spark.read.parquet(f"{root}/{slot}/table")


# ------------------------------------------------------------- dated tables

RUN, SLOT = "_run", "_slot"


class DatedTable:
    """A table stored by a date column, of which only altered dates are rewritten.

    Each date has two slots.  A change is written to the slots that aren't
    in use; an index names the slot of every date and is replaced last, as
    a whole (see :func:`write_version`).  A run that stops before that
    leaves the table as it was.  Rows need a date; one job at a time may
    write.  ``rows`` is None before the first write, and ``marks`` tell
    what the table has absorbed.
    """

    def __init__(self, spark: SparkSession, root: str, date_col: str, schema: T.StructType):
        self.spark, self.root, self.date_col = spark, f"{root}/by_{date_col}", date_col
        self.schema = T.StructType([f for f in schema if f.name != date_col]
                                   + [T.StructField(date_col, T.DateType())])
        index, self.marks, _ = read_version(spark, self.root)
        self.slots = None if index is None else {r[0]: r[1] for r in index.collect()}

    def _files(self) -> DataFrame:
        """The rows of all slots, with the slot and the run that wrote them."""
        schema = T.StructType([*self.schema, T.StructField(RUN, T.LongType()), T.StructField(SLOT, T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows")

    @property
    def rows(self) -> DataFrame | None:
        """The stored rows."""
        if self.slots is None:
            return None
        if not self.slots:
            return self.spark.createDataFrame([], self.schema)
        there = F.lit(False)
        for slot in "ab":
            dates = [d for d, s in self.slots.items() if s == slot]
            there = there | ((F.col(SLOT) == slot) & F.col(self.date_col).isin(dates))
        return self._files().where(there).select(self.schema.names)

    def write(self, df: DataFrame, marks: dict, dates: list | None = None) -> None:
        """Replace the given dates, or the whole table, with ``df``."""
        slots, run = self.slots or {}, _time.time_ns()
        in_a = [d for d, s in slots.items() if s == "a"]
        (df.select(self.schema.names).withColumn(RUN, F.lit(run))
         .withColumn(SLOT, F.when(F.col(self.date_col).isin(in_a), "b").otherwise("a"))
         .hint("rebalance", self.date_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.date_col, SLOT)
         .parquet(f"{self.root}/rows"))
        written = self._files().where(F.col(RUN) == run)
        if dates is not None:
            written = written.where(F.col(self.date_col).isin(dates))
        new = {r[0]: r[1] for r in written.select(self.date_col, SLOT).distinct().collect()}
        kept = {} if dates is None else {d: s for d, s in slots.items() if d not in {*dates}}
        index = self.spark.createDataFrame([*(kept | new).items()], "date date, slot string")
        write_version(index.coalesce(1), self.root, marks)
        self.slots, self.marks = kept | new, marks

    def replace(self, old: DataFrame, new: DataFrame, keys: list[str], marks: dict) -> None:
        """Put the rows ``new`` in the place of the stored rows ``old``.

        Only dates with a row that differs are rewritten.  ``keys`` tell
        rows apart.
        """
        columns = self.schema.names
        checkpoint_dir(self.spark)  # sets the folder if the session has none yet
        old, new = old.select(columns).checkpoint(), new.select(columns).checkpoint()
        gone, added = old.exceptAll(new), new.exceptAll(old)
        dates = [r[0] for r in gone.select(self.date_col).union(added.select(self.date_col)).distinct().collect()]
        kept = self.rows.where(F.col(self.date_col).isin(dates)).join(gone.select(keys), keys, "left_anti")
        self.write(kept.unionByName(added), marks, dates)


# ---------------------------------------------------------------- snapshots

def write_snapshot(df: DataFrame, path: str, day, fmt: str = "parquet",
                   date_col: str = "snapshot_date") -> None:
    """Store one day's snapshot for the next comparison, replacing that day."""
    if date_col in df.columns:
        df = df.where(F.col(date_col) == F.lit(_as_date(day)))
    write_partition(df, path, date_col, day, fmt)


def read_snapshots(spark: SparkSession, path: str, days: Iterable | None = None,
                   schema: T.StructType | None = None, fmt: str = "parquet",
                   date_col: str = "snapshot_date") -> DataFrame:
    """Read stored snapshots, all days or only ``days`` (partition-pruned)."""
    return read_partitions(spark, path, date_col, days, schema, fmt)


def record_changes(changes: DataFrame, path: str, day, date_col: str = "snapshot_date",
                   change_col: str = "change_type", fmt: str = "parquet") -> None:
    """Record one day's differences in the change log; safe to re-run.

    'unchanged' rows are dropped; the day's partition is replaced, and
    cleared when nothing changed.
    """
    rows = changes.where(F.col(change_col) != F.lit("unchanged"))
    write_snapshot(rows, path, day, fmt, date_col)


# -------------------------------------------------------------------- pages

def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored pages as ``(url, html, ...)`` rows.

    ``fmt='parquet'`` reads a page table as it is.  ``fmt='html'`` reads a
    folder of HTML files, one page per file, with the file's path as
    ``url``; such pages have no host, so root-relative links stay as
    written.
    """
    if fmt == "html":
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                .select(F.col("_metadata.file_path").alias("url"), F.col("content").cast("string").alias("html")))
    return spark.read.format(fmt).load(path)
