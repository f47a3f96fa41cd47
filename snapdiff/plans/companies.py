"""Company-level jobs: name resolution, duplicate profiles, hiring activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.text import name_key, week_start
from snapdiff.operators import aggregates
from snapdiff.operators.components import connected_components
from snapdiff.plans.common import (DATE, KEY, RUN_DATES_SQL, SNAPSHOTS_SQL, name_key_sql,
                                   resolve_run, snapshots)
from snapdiff.plans.daily import CHANGE_HISTORY_BACKFILL_SQL, change_history_frame
from snapdiff.sources import tables


def profiles_by_key(spark, data_dir) -> DataFrame:
    """(name_key, company_id = least id, n_candidates) of the company profiles."""
    comp = tables.companies(spark, data_dir)
    return (comp.groupBy(name_key("name").alias("name_key"))
            .agg(F.min("company_id").alias("company_id"),
                 F.count(F.lit(1)).alias("n_candidates")))


def company_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each displayed company name to a profile via its name key."""
    names = (tables.sightings(spark, data_dir).where(F.col("company").isNotNull())
             .select("company").distinct()
             .withColumn("name_key", name_key("company")))
    out = names.join(profiles_by_key(spark, data_dir), "name_key", "left")
    return out.select("company", "name_key", "company_id",
                      F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"))


def company_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles of the same firm: shared domain (any case) or equal name key."""
    comp = tables.companies(spark, data_dir).select(
        "company_id", F.lower("domain").alias("domain_key"), name_key("name").alias("name_key"))
    labels = connected_components(comp, "company_id", ["domain_key", "name_key"])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select("company_id", F.col("component").alias("group_id"), "group_size"))


def _added_rows(spark, data_dir) -> DataFrame:
    """'added' change-log rows with a company, excluding the first snapshot date."""
    _, _, dates = resolve_run(spark, data_dir)
    log = change_history_frame(spark, data_dir)
    added = log.where((F.col("change_type") == "added") & F.col("company").isNotNull())
    if dates:
        added = added.where(F.col(DATE) != F.lit(dates[0]))
    return added.withColumn("company_key", F.lower("company"))


def top_hiring_companies_weekly(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per week, the companies that added the most jobs (top 5)."""
    added = _added_rows(spark, data_dir).withColumn("week_start", week_start(DATE))
    counts = added.groupBy("week_start", "company_key").agg(F.count(F.lit(1)).alias("n_added"))
    out = aggregates.ranked(counts, ["week_start"],
                            [F.col("n_added").desc(), F.col("company_key").asc()], top)
    return out.select("week_start", F.col("rank").cast("int"), "company_key", "n_added")


def company_hiring_velocity_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date and company, jobs added over the trailing seven days.

    Each (company, day) count is spread to the seven days it is counted
    in and joined to the snapshot dates (one small table), so no window
    has to span a company's whole history.
    """
    added = _added_rows(spark, data_dir)
    per_day = added.groupBy("company_key", F.col(DATE).alias("added_on")).agg(
        F.count(F.lit(1)).alias("n"))
    spread = per_day.select("company_key", "n", F.explode(
        F.sequence(F.col("added_on"), F.date_add("added_on", 6))).alias(DATE))
    dates = snapshots(spark, data_dir).select(DATE).distinct()
    return (spread.join(dates, DATE).groupBy(DATE, "company_key")
            .agg(F.sum("n").cast("bigint").alias("added_7d"))
            .where(F.col("added_7d") > 0))


def company_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day seen, distinct jobs and days listed, per company."""
    _, _, dates = resolve_run(spark, data_dir)
    snaps = snapshots(spark, data_dir).where(F.col("company").isNotNull())
    out = snaps.groupBy(F.lower("company").alias("company_key")).agg(
        F.min(DATE).alias("first_seen"), F.max(DATE).alias("last_seen"),
        F.count_distinct(KEY).alias("n_jobs"), F.count_distinct(DATE).alias("n_days"))
    first = F.lit(dates[0]) if dates else F.lit(None).cast("date")
    return out.withColumn("new_in_window", F.col("first_seen") > first)


def company_churn(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Companies with open jobs at t-1 and none on the run date."""
    run, prev, _ = resolve_run(spark, data_dir, run_date)
    if prev is None:
        return spark.createDataFrame([], "company_key string, n_jobs_prev bigint")
    snaps = snapshots(spark, data_dir, [run, prev]).where(F.col("company").isNotNull()) \
        .withColumn("company_key", F.lower("company"))
    before = (snaps.where(F.col(DATE) == F.lit(prev)).groupBy("company_key")
              .agg(F.count(F.lit(1)).alias("n_jobs_prev")))
    now = snaps.where(F.col(DATE) == F.lit(run)).select("company_key")
    return before.join(now, "company_key", "left_anti")


def open_jobs_by_industry(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Open jobs by industry and home country of the resolved hiring company."""
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else []) \
        .withColumn("name_key", name_key("company"))
    profiles = tables.companies(spark, data_dir).select("company_id", "industry", "hq_country")
    resolved = (snaps.join(profiles_by_key(spark, data_dir).select("name_key", "company_id"),
                           "name_key", "left")
                .join(profiles, "company_id", "left"))
    ok = F.col("company").isNotNull() & F.col("company_id").isNotNull()
    out = resolved.select(ok.alias("resolved"),
                          F.when(ok, F.col("industry")).alias("industry"),
                          F.when(ok, F.col("hq_country")).alias("hq_country"))
    return out.groupBy("resolved", "industry", "hq_country").agg(
        F.count(F.lit(1)).alias("n_jobs"))



# ------------------------------------------------------------ reference SQL

_PROFILES_SQL = f"""
SELECT nk AS name_key, min(company_id) AS company_id, count(*) AS n_candidates
FROM (SELECT company_id, {name_key_sql('name')} AS nk FROM companies) GROUP BY nk
"""

COMPANY_NAME_RESOLUTION_SQL = f"""
WITH names AS (SELECT DISTINCT company FROM job_sightings WHERE company IS NOT NULL),
keyed AS (SELECT company, {name_key_sql('company')} AS name_key FROM names)
SELECT k.company, k.name_key, p.company_id, coalesce(p.n_candidates, 0) AS n_candidates
FROM keyed k LEFT JOIN ({_PROFILES_SQL}) p USING (name_key)
"""

_ADDED_SQL = f"""
WITH log AS ({CHANGE_HISTORY_BACKFILL_SQL}),
first_day AS (SELECT min(snapshot_date) AS d FROM log),
added AS (SELECT snapshot_date, lower(company) AS company_key FROM log, first_day
          WHERE change_type = 'added' AND company IS NOT NULL AND snapshot_date <> first_day.d)
"""

TOP_HIRING_COMPANIES_WEEKLY_SQL = _ADDED_SQL + """
SELECT week_start, CAST(rank AS INTEGER) AS rank, company_key, n_added FROM (
  SELECT week_start, company_key, n_added,
         row_number() OVER (PARTITION BY week_start ORDER BY n_added DESC, company_key) AS rank
  FROM (SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, company_key,
               count(*) AS n_added FROM added GROUP BY 1, 2))
WHERE rank <= 5
"""

COMPANY_HIRING_VELOCITY_7D_SQL = _ADDED_SQL + f""",
dates AS (SELECT DISTINCT snapshot_date FROM ({SNAPSHOTS_SQL}))
SELECT d.snapshot_date, a.company_key, count(*) AS added_7d
FROM dates d JOIN added a
  ON a.snapshot_date BETWEEN d.snapshot_date - INTERVAL 6 DAYS AND d.snapshot_date
GROUP BY 1, 2
"""

COMPANY_ACTIVITY_SPAN_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL})
SELECT lower(company) AS company_key, min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen, count(DISTINCT job_ref) AS n_jobs,
       count(DISTINCT snapshot_date) AS n_days,
       min(snapshot_date) > (SELECT min(snapshot_date) FROM snaps) AS new_in_window
FROM snaps WHERE company IS NOT NULL GROUP BY 1
"""

COMPANY_CHURN_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL}),
prev AS (SELECT lower(company) AS company_key, count(*) AS n_jobs_prev FROM snaps, run
         WHERE snapshot_date = run.prev_date AND company IS NOT NULL GROUP BY 1),
cur AS (SELECT DISTINCT lower(company) AS company_key FROM snaps, run
        WHERE snapshot_date = run.run_date AND company IS NOT NULL)
SELECT * FROM prev WHERE company_key NOT IN (SELECT company_key FROM cur)
"""

OPEN_JOBS_BY_INDUSTRY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL}),
cur AS (SELECT company, {name_key_sql('company')} AS name_key FROM snaps, run
        WHERE snapshot_date = run.run_date),
res AS (SELECT c.company, p.company_id FROM cur c LEFT JOIN ({_PROFILES_SQL}) p USING (name_key))
SELECT company IS NOT NULL AND r.company_id IS NOT NULL AS resolved,
       CASE WHEN company IS NOT NULL AND r.company_id IS NOT NULL THEN co.industry END AS industry,
       CASE WHEN company IS NOT NULL AND r.company_id IS NOT NULL THEN co.hq_country END
         AS hq_country,
       count(*) AS n_jobs
FROM res r LEFT JOIN companies co USING (company_id) GROUP BY ALL
"""
