"""Session helpers: a tuned SparkSession and the shared storage folder.

Jobs that persist data (snapshots, change log, catalogues, stream state)
write below one storage root.  On a cluster that root must be a shared
file system or object store, so it is taken from the session:

1. ``spark.snapdiff.store`` when set, else
2. ``<spark.checkpoint.dir>/snapdiff``.

Only a local-mode session without either setting gets a fresh folder of
its own (as in tests); a cluster session without them is an error.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STORE_CONF = "spark.snapdiff.store"
CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def make_session(master: str | None = None, app_name: str = "snapdiff",
                 shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Build (or get) a session with the settings the jobs are tuned for.

    AQE is on so that small sides (snapshot-date pairs, rate calendars,
    alias tables) are turned into broadcast joins from their measured
    runtime size, skewed shuffle partitions are split and partitions are
    coalesced.  Timestamps are handled as instants and every calendar
    date is computed in UTC explicitly, so the session time zone does not
    change results; UTC is still set for readable output.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one in local mode."""
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {STORE_CONF}) to a shared folder; "
            "a cluster job cannot keep state in a machine-local folder")
    d = tempfile.mkdtemp(prefix="snapdiff-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def free_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each statement as soon as it ends.

    For loops that checkpoint every step: nothing reads those files again,
    and Spark would otherwise keep them until the driver collects garbage.
    """
    return _setting(spark, FREE_SHUFFLES_CONF, "true")


def many_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task read thousands of small files instead of a few dozen."""
    return _setting(spark, OPEN_COST_CONF, "64k")


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables (see the module notes)."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/snapdiff"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Storage folder for the tables derived from one input folder.

    It depends on the path only, so that tables last when data arrive.
    Jobs note with each table which state of the input it was made from.
    """
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{os.path.basename(norm) or 'data'}-{tag}"
