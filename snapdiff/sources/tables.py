"""Declared schemas of the scraped tables and their readers.

Tables are read with their declared schema rather than an inferred one,
so a producer that changes a type fails loudly at read time instead of
silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.TimestampType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SIGHTINGS_SCHEMA = _schema(
    ("sighting_id", L), ("crawl_id", L), ("seen_at", TS), ("ingested_at", TS),
    ("job_ref", S), ("job_url", S), ("title", S), ("company", S), ("location", S),
    ("salary_text", S), ("category", S), ("seniority", S), ("employment_type", S),
    ("tags", T.ArrayType(S, True)), ("posted_text", S), ("page_no", I), ("position", I),
)

PAGES_SCHEMA = _schema(
    ("page_id", L), ("crawl_id", L), ("fetched_at", TS), ("url", S), ("kind", S),
    ("http_status", I), ("html", S),
)

CRAWL_RUNS_SCHEMA = _schema(
    ("crawl_id", L), ("feed", S), ("run_date", DT), ("attempt", I), ("started_at", TS),
    ("finished_at", TS), ("status", S), ("pages_fetched", I),
)

COMPANIES_SCHEMA = _schema(
    ("company_id", L), ("name", S), ("domain", S), ("hq_country", S), ("industry", S),
    ("size_band", S), ("founded_year", I), ("updated_at", TS),
)

REGISTRY_SCHEMA = _schema(
    ("job_ref", S), ("company_id", L), ("title", S), ("company", S), ("category", S),
    ("location", S), ("salary_text", S), ("first_seen", DT), ("last_seen", DT),
    ("status", S), ("row_version", I), ("updated_at", TS),
)

FX_SCHEMA = _schema(("currency", S), ("rate_date", DT), ("usd_per_unit", D))

SKILL_ALIASES_SCHEMA = _schema(("alias", S), ("skill", S))

SCHEMAS = {
    "job_sightings": SIGHTINGS_SCHEMA,
    "board_pages": PAGES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "posting_registry": REGISTRY_SCHEMA,
    "fx_rates": FX_SCHEMA,
    "skill_aliases": SKILL_ALIASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table file in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the scraped tables (``<data_dir>/<name>.parquet``)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def sightings(spark, data_dir):
    """Job cards seen on listing pages."""
    return read_table(spark, data_dir, "job_sightings")


def board_pages(spark, data_dir):
    """Fetched board pages with their HTML."""
    return read_table(spark, data_dir, "board_pages")


def crawl_runs(spark, data_dir):
    """Crawl attempts per feed and day."""
    return read_table(spark, data_dir, "crawl_runs")


def companies(spark, data_dir):
    """Company profiles kept by the board."""
    return read_table(spark, data_dir, "companies")


def posting_registry(spark, data_dir):
    """Published postings table the daily merges start from."""
    return read_table(spark, data_dir, "posting_registry")


def fx_rates(spark, data_dir):
    """Daily US-dollar rates of the other currencies."""
    return read_table(spark, data_dir, "fx_rates")


def skill_aliases(spark, data_dir):
    """Skill tag synonyms and their canonical names."""
    return read_table(spark, data_dir, "skill_aliases")
