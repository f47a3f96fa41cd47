"""The dashboard's job table: everything known about each open job in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.location import countries, work_mode
from snapdiff.functions.text import name_key
from snapdiff.functions.urls import job_ref_of_url
from snapdiff.plans.attributes import job_skills, salary_usd_normalized
from snapdiff.plans.common import DATE, KEY, day_bounds, resolve_run, snapshots
from snapdiff.plans.companies import profiles_by_key
from snapdiff.plans.daily import new_jobs_today, store_path
from snapdiff.plans.pages import DETAIL_FIELDS, extract_fields
from snapdiff.sources import tables

SCHEMA = (f"{KEY} string, title string, company string, location string, salary_text string, category string, "
          "seniority string, employment_type string, company_id bigint, industry string, work_mode string, "
          "countries array<string>, skills array<string>, yearly_usd double, first_seen date, is_new boolean, "
          "lang string, description string")


def open_jobs_enriched(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Store and return one wide row per open job of the run date.

    A listing is joined with the company profile of its name key, the
    canonical skills of its tags, its yearly pay in US dollars, the first
    date it was listed, whether it is new, and the language and description
    of its latest good page by the end of the run date.  Every other table
    is reduced to one row per job or company first, so no job is lost or
    repeated.  Only pages of open jobs are looked into.
    """
    run, _, dates = resolve_run(spark, data_dir, run_date)
    if run not in dates:
        return spark.createDataFrame([], SCHEMA)
    jobs = snapshots(spark, data_dir, [run])
    open_jobs = jobs.select(KEY)

    profiles = profiles_by_key(spark, data_dir).join(
        tables.companies(spark, data_dir).select("company_id", "industry"), "company_id").select(
        "name_key", "company_id", "industry")
    skills = job_skills(jobs, tables.skill_aliases(spark, data_dir)).groupBy(KEY).agg(
        F.sort_array(F.collect_set("skill")).alias("skills"))
    pay = salary_usd_normalized(spark, data_dir, run).where(F.col("period") == "year").select(
        KEY, ((F.col("min_usd") + F.col("max_usd")) / 2).alias("yearly_usd"))
    first = snapshots(spark, data_dir).join(open_jobs, KEY, "left_semi").groupBy(KEY).agg(
        F.min(DATE).alias("first_seen"))
    new = new_jobs_today(spark, data_dir, run).select(KEY, F.lit(True).alias("is_new"))

    pages = tables.board_pages(spark, data_dir).where(
        (F.col("kind") == "detail") & (F.col("http_status") == 200)
        & (F.col("fetched_at") < F.lit(day_bounds(run)[1])))
    pages = pages.withColumn("_job", job_ref_of_url("url")).join(
        open_jobs.withColumnRenamed(KEY, "_job"), "_job", "left_semi")
    found = extract_fields(pages, {c: DETAIL_FIELDS[c] for c in ("title", "lang", "description")},
                           keep=("page_id", "fetched_at"))
    good = F.when(F.col("title").isNotNull(), F.struct("fetched_at", "page_id"))
    details = found.groupBy(KEY).agg(F.max_by(F.struct("lang", "description"), good).alias("page")).select(
        KEY, "page.*")

    table = jobs.withColumn("name_key", name_key("company")).join(profiles, "name_key", "left")
    for part in (skills, pay, first, new, details):
        table = table.join(part, KEY, "left")
    located = F.col("location").isNotNull()
    table = table.select(
        KEY, "title", "company", "location", "salary_text", "category", "seniority", "employment_type",
        "company_id", "industry", F.when(located, work_mode("location")).alias("work_mode"),
        F.when(located, countries("location")).alias("countries"),
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"), "yearly_usd", "first_seen",
        F.coalesce("is_new", F.lit(False)).alias("is_new"), "lang", "description")
    path = store_path(spark, data_dir, "open_jobs")
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)
