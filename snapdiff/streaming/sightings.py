"""Structured Streaming jobs over scraped records as they land.

Records arrive as files in a landing folder, in arrival (ingested_at)
order.  Every job keeps its progress in a checkpoint folder, so a stopped
stream resumes where it left off, and every sink write is idempotent for
a micro-batch that Spark replays after a failure:

* each batch's output goes to its own ``batch_id=N`` partition, replaced
  (never appended) when the batch runs again, or
* rows already stored are skipped with an anti join before appending.

Nothing here collects data to the driver; the small per-batch lists
(touched dates, buckets) are bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapdiff.functions.text import hour_start, minutes_between, utc_date
from snapdiff.operators.snapshots import latest_per_key
from snapdiff.plans.crawls import INGEST_COLUMNS, split_valid
from snapdiff.sources import files
from snapdiff.sources.tables import SIGHTINGS_SCHEMA

KEY = "job_ref"
WATERMARK_HOURS = 48


def sighting_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Read a landing folder of sighting files as a stream, with the declared schema.

    Select the columns a job needs before its batches start: a batch
    reads all columns of the stream each time it is used.
    """
    return (spark.readStream.schema(SIGHTINGS_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source))


def _missing(e: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except Exception as e:
        if _missing(e):
            return None
        raise


def _run(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ------------------------------------------------------------------- ingest

def ingest_batch(batch: DataFrame, target: str, quarantine: str) -> None:
    """Store the batch's valid records not stored yet; quarantine the invalid.

    The anti join reads only the sighting ids of the seen_date partitions
    the batch touches, so a repeat is dropped however late it arrives and
    a replayed batch writes nothing twice.
    """
    spark = batch.sparkSession
    valid, bad = split_valid(batch)
    rows = (valid.dropDuplicates(["sighting_id"]).withColumn("seen_date", utc_date("seen_at"))
            .select(*INGEST_COLUMNS)).checkpoint(eager=True)
    days = [r[0] for r in rows.select("seen_date").distinct().collect()]
    stored = _read_or_none(spark, target)
    if stored is not None and days:
        ids = stored.where(F.col("seen_date").isin(days)).select("sighting_id")
        rows = rows.join(ids, "sighting_id", "left_anti")
    # few files a day, so that later batches find its ids quickly
    rows.hint("rebalance", "seen_date").write.mode("append").partitionBy("seen_date").parquet(target)
    old_bad = _read_or_none(spark, quarantine)
    if old_bad is not None:
        bad = bad.join(old_bad.select("sighting_id"), "sighting_id", "left_anti")
    bad.write.mode("append").parquet(quarantine)


def start_sighting_ingest(spark: SparkSession, source: str, target: str, quarantine: str,
                          checkpoint: str, available_now: bool = True,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Land arriving records once each, partitioned by seen_date."""
    w = sighting_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda df, _id: ingest_batch(df, target, quarantine))
    return _run(w, checkpoint, available_now)


# ------------------------------------------------------------ first-seen alerts

def alert_order() -> list:
    """Earliest sighting first: by seen time, then by the smaller id."""
    return [F.col("first_seen_at").asc(), F.col("sighting_id").asc()]


def alerts_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the batch's sightings that are the earliest of their job so far.

    They go to the batch's own partition.  A job seen before is written
    again only if an earlier sighting of it arrives, so a batch writes its
    new jobs, however many the table holds.  Of the stored alerts only the
    columns that decide are compared.
    """
    spark = batch.sparkSession
    cand = (batch.where(F.col(KEY).isNotNull())
            .select(KEY, F.col("seen_at").alias("first_seen_at"), "sighting_id", "title",
                    "company", F.lit(True).alias("_new")))
    stored = _read_or_none(spark, target)
    if stored is not None:
        known = stored.where(F.col("batch_id") < batch_id).select(
            KEY, "first_seen_at", "sighting_id", F.lit(False).alias("_new"))
        cand = cand.unionByName(known, allowMissingColumns=True)
    # an equal sighting that is stored comes first: false sorts before true
    first = latest_per_key(cand, [KEY], [*alert_order(), F.col("_new").asc()])
    files.write_partition(first.where("_new").drop("_new"), target, "batch_id", batch_id)


def start_first_seen_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Keep one alert per job: its earliest sighting, replaced if an earlier one arrives."""
    records = sighting_stream(spark, source, files_per_batch).select(KEY, "seen_at", "sighting_id", "title", "company")
    w = records.writeStream.foreachBatch(lambda df, bid: alerts_batch(df, bid, target))
    return _run(w, checkpoint, available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alert table: one earliest sighting per job."""
    return latest_per_key(spark.read.parquet(target), [KEY], alert_order()).select(
        KEY, "first_seen_at", "sighting_id", "title", "company")


# ----------------------------------------------------------- ingest lag by hour

def lag_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Per-hour partial sums of the batch, stored in the batch's own partition."""
    part = batch.groupBy(hour_start("ingested_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(minutes_between("ingested_at", "seen_at")).alias("sum_lag"),
        F.max(minutes_between("ingested_at", "seen_at")).alias("max_lag_minutes"))
    files.write_partition(part, target, "batch_id", batch_id)


def start_ingest_lag_hourly(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Hourly arrival counts and lags; each sighting counted at its first arrival.

    Copies of a record are identical, so they share ingested_at; the
    event-time deduplication on sighting_id therefore only needs state
    for a short watermark behind the newest arrival.
    """
    records = sighting_stream(spark, source, files_per_batch).select("sighting_id", "seen_at", "ingested_at")
    deduped = (records.withWatermark("ingested_at", "2 hours")
               .dropDuplicatesWithinWatermark(["sighting_id"]))
    w = deduped.writeStream.foreachBatch(lambda df, bid: lag_batch(df, bid, target))
    return _run(w, checkpoint, available_now)


def read_lag_hourly(spark: SparkSession, target: str) -> DataFrame:
    """Hourly arrival counts and lags, combined from the per-batch parts."""
    parts = spark.read.parquet(target)
    return parts.groupBy("window_start").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        (F.sum("sum_lag") / F.sum("n_records")).alias("mean_lag_minutes"),
        F.max("max_lag_minutes").alias("max_lag_minutes"))


# -------------------------------------------------- daily counts with late data

def open_counts_batch(batch: DataFrame, batch_id: int, target: str,
                      allowance_hours: int = WATERMARK_HOURS) -> None:
    """Split a batch into kept and too-late records under a record-level watermark.

    A record's watermark is the greatest seen_at among records that
    arrived strictly before it, minus the allowance.  Each batch stores
    the greatest seen_at per minute of arrival.  The running maximum is
    that of earlier batches and minutes, from this small table, and that
    of a window inside the record's own minute.  The records themselves
    are dealt out once and written as they come: the seen date, whether
    the record is late, and what is counted of it - the job of a kept
    one, the sighting of a late one.  A batch that is replayed replaces
    its own partitions.
    """
    spark = batch.sparkSession
    t = F.unix_micros("ingested_at")
    rows = batch.where(F.col(KEY).isNotNull()).select(
        "sighting_id", KEY, "seen_at", t.alias("_t"), F.floor(t / F.lit(60_000_000)).alias("minute"))
    files.write_partition(rows.groupBy("minute").agg(F.max("seen_at").alias("max_seen")),
                          f"{target}/max_seen", "batch_id", batch_id)
    stored = spark.read.parquet(f"{target}/max_seen")
    earlier = stored.where(F.col("batch_id") < batch_id).agg(F.max("max_seen")).first()[0]
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = stored.where(F.col("batch_id") == batch_id).select(
        "minute", F.max("max_seen").over(before).alias("_prefix"))
    within = Window.partitionBy("minute").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    highest = F.greatest("_prefix", F.max("seen_at").over(within), F.lit(earlier).cast("timestamp"))
    late = F.unix_micros("seen_at") < F.unix_micros(highest) - F.lit(allowance_hours * 3_600_000_000)
    split = rows.join(minutes, "minute").select(
        utc_date("seen_at").alias("seen_date"), F.coalesce(late, F.lit(False)).alias("late"), KEY, "sighting_id")
    counted = F.when(F.col("late"), F.col("sighting_id").cast("string")).otherwise(F.col(KEY))
    files.write_partition(split.select("seen_date", "late", counted.alias("counted")),
                          f"{target}/records", "batch_id", batch_id)


def start_daily_open_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Distinct jobs per seen date, dropping records later than the 48-hour allowance."""
    records = sighting_stream(spark, source, files_per_batch).select("sighting_id", KEY, "seen_at", "ingested_at")
    w = records.writeStream.foreachBatch(lambda df, bid: open_counts_batch(df, bid, target))
    return _run(w, checkpoint, available_now)


def read_daily_open_counts(spark: SparkSession, target: str) -> DataFrame:
    """Distinct kept jobs and dropped records per seen date."""
    counted = spark.read.parquet(f"{target}/records").select("seen_date", "late", "counted").distinct()
    return counted.groupBy("seen_date").agg(F.count_if(~F.col("late")).alias("n_jobs"),
                                            F.count_if("late").alias("n_dropped"))
