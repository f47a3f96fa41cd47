"""Attribute parsing and demand: locations, salaries, skills, estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.location import countries, places, work_mode
from snapdiff.functions.salary import parse_salary
from snapdiff.functions.text import WHITESPACE_CLASS, utc_date, week_start
from snapdiff.operators import aggregates, compare
from snapdiff.plans.common import (DATE, KEY, RUN_DATES_SQL, SNAPSHOTS_SQL, WHITESPACE_RUN_RE2,
                                   refresh_snapshots, resolve_run, snapshots, valid_sightings)
from snapdiff.plans.daily import store_path
from snapdiff.sources import files, tables


# ---------------------------------------------------------------- locations

def _location_parts(df: DataFrame, col: str = "location") -> DataFrame:
    return df.select(col, work_mode(col).alias("work_mode"),
                     F.size(places(col)).cast("int").alias("n_places"),
                     countries(col).alias("countries"))


def location_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work mode, number of places and countries of every displayed location."""
    locs = snapshots(spark, data_dir).where(F.col("location").isNotNull()) \
        .select("location").distinct()
    return _location_parts(locs)


def jobs_by_country(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Open jobs per country on the run date; a job counts once per country."""
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else []).select(KEY, "location")
    parsed = snaps.select(KEY, "location", work_mode("location").alias("work_mode"),
                          countries("location").alias("countries"))
    known = parsed.where(F.col("location").isNotNull() & (F.size("countries") > 0)) \
        .select(KEY, "work_mode", F.explode("countries").alias("country"))
    unknown = parsed.where(F.col("location").isNull() | (F.size("countries") == 0)) \
        .select(KEY, F.when(F.col("location").isNotNull(), F.col("work_mode")).alias("work_mode"),
                F.lit(None).cast("string").alias("country"))
    return known.unionByName(unknown).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_if(F.col("work_mode") == "remote").alias("n_remote"))


# ----------------------------------------------------------------- salaries

def salary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency, amount range and pay period of every displayed salary text."""
    texts = (tables.sightings(spark, data_dir).where(F.col("salary_text").isNotNull())
             .select("salary_text").distinct())
    return texts.select("salary_text", parse_salary("salary_text").alias("p")).select(
        "salary_text", "p.parsed", "p.currency", "p.min_amount", "p.max_amount", "p.period")


def rate_calendar(fx: DataFrame, first_day, last_day) -> DataFrame:
    """Daily rate per currency: the latest rate published on or before each day.

    Weekends and holidays carry the last weekday's rate.  The calendar has
    one row per currency and day (a few thousand rows), so an as-of join
    becomes an equi-join on (currency, day).
    """
    rates = fx.groupBy("currency", "rate_date").agg(F.max("usd_per_unit").alias("rate"))
    days = fx.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    cal = days.join(rates.withColumnRenamed("rate_date", "day"), ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return cal.select("currency", "day", F.last("rate", ignorenulls=True).over(w).alias("rate"))


def _with_usd(rows: DataFrame, fx: DataFrame, day: Column, first_day, last_day) -> DataFrame:
    """Attach parsed salary and USD rate for the given day to snapshot rows."""
    parsed = rows.withColumn("_p", parse_salary("salary_text")).where(F.col("_p.parsed"))
    cal = rate_calendar(fx, first_day, last_day)
    parsed = parsed.withColumn("_day", day).withColumn("currency", F.col("_p.currency"))
    cal = cal.withColumnRenamed("day", "_day")
    joined = parsed.join(cal, ["currency", "_day"], "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    return (joined.withColumn("rate", rate)
            .withColumn("period", F.col("_p.period"))
            .withColumn("min_usd", F.col("_p.min_amount") * F.col("rate"))
            .withColumn("max_usd", F.col("_p.max_amount") * F.col("rate")))


def salary_usd_normalized_frame(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Run-date snapshot rows with parsed salary, rate and USD amounts."""
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else [])
    fx = tables.fx_rates(spark, data_dir)
    first = fx.agg(F.min("rate_date")).first()[0] or run
    out = _with_usd(snaps, fx, F.col(DATE), min(first, run), run)
    return out


def salary_usd_normalized(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Run-date salaries in US dollars at the rate in force that day."""
    return salary_usd_normalized_frame(spark, data_dir, run_date).select(
        KEY, "currency", "period", "rate", "min_usd", "max_usd")


def salary_quantiles_by_category(spark: SparkSession, data_dir: str,
                                 run_date=None) -> DataFrame:
    """Exact quartiles of yearly USD pay per category on the run date."""
    usd = salary_usd_normalized_frame(spark, data_dir, run_date).where(
        (F.col("period") == "year") & F.col("min_usd").isNotNull())
    v = (F.col("min_usd") + F.col("max_usd")) / 2
    return usd.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile(v, 0.25).alias("p25"), F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"))


def _yearly_usd(rows: DataFrame, text: str, rates: DataFrame, name: str) -> DataFrame:
    """Add the yearly USD midpoint of a salary text at the rate of the row's date."""
    pay = F.col("_pay")
    rates = rates.select(F.col("currency").alias("_currency"), F.col("day").alias(DATE), "rate")
    rows = rows.withColumn("_pay", parse_salary(text)).withColumn("_currency", F.col("_pay.currency"))
    rate = F.when(F.col("_currency") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    usd = F.when(pay["parsed"] & (pay["period"] == "year"),
                 (pay["min_amount"] + pay["max_amount"]) / 2 * rate)
    return (rows.join(rates, ["_currency", DATE], "left").withColumn(name, usd)
            .drop("_pay", "_currency", "rate"))


def salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new yearly US-dollar pay of each job whose displayed salary changed.

    Both amounts use the rates of the date of the change, so that a moving
    exchange rate alone is no revision.  Texts without a yearly amount give NULL.
    """
    _, _, dates = resolve_run(spark, data_dir)
    changes = compare.attribute_changes(snapshots(spark, data_dir), [KEY], ["salary_text"])
    fx = tables.fx_rates(spark, data_dir)
    last = dates[-1] if dates else F.current_date()
    first = fx.agg(F.min("rate_date")).first()[0] or last
    rates = rate_calendar(fx, min(first, dates[0]) if dates else last, last)
    changes = _yearly_usd(changes, "old_value", rates, "old_usd")
    return _yearly_usd(changes, "new_value", rates, "new_usd").select(DATE, KEY, "old_usd", "new_usd")


def approx_salary_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Quartiles of yearly USD pay per category over every job-day, approximately.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank
    error about 1/accuracy of the group size) instead of every value.
    """
    _, _, dates = resolve_run(spark, data_dir)
    snaps = snapshots(spark, data_dir)
    fx = tables.fx_rates(spark, data_dir)
    if not dates:
        return spark.createDataFrame(
            [], "category string, n_values bigint, p25 double, p50 double, p75 double")
    first = fx.agg(F.min("rate_date")).first()[0] or dates[0]
    usd = _with_usd(snaps, fx, F.col(DATE), min(first, dates[0]), dates[-1]).where(
        (F.col("period") == "year") & F.col("rate").isNotNull())
    v = (F.col("min_usd") + F.col("max_usd")) / 2
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return usd.groupBy("category").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")) \
        .select("category", "n_values", F.col("_q")[0].alias("p25"),
                F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


# ------------------------------------------------------------------- skills

_EDGE_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_WS, "")


def resolve_tags(tags: DataFrame, aliases: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Add tag_key, skill and matched to rows holding a raw tag.

    The alias table is small and fixed; AQE broadcasts it from its size.
    """
    trimmed = _trim_ws(F.col(tag_col))
    t = tags.withColumn("_trimmed", trimmed).withColumn("tag_key", F.lower(F.col("_trimmed")))
    a = aliases.select(F.col("alias").alias("tag_key"), F.col("skill").alias("_alias_skill"))
    j = t.join(a, "tag_key", "left")
    empty = F.col("_trimmed") == ""
    skill = F.when(empty, F.lit(None)).when(F.col("_alias_skill").isNotNull(),
                                            F.col("_alias_skill")).otherwise(F.col("_trimmed"))
    matched = F.coalesce(~empty & F.col("_alias_skill").isNotNull(), F.lit(False))
    return j.withColumn("skill", skill).withColumn("matched", matched) \
        .drop("_trimmed", "_alias_skill")


def skill_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical skill of every raw tag shown on the board."""
    tags = (tables.sightings(spark, data_dir).select(F.explode("tags").alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())
    return resolve_tags(tags, tables.skill_aliases(spark, data_dir)).select(
        "tag", "tag_key", "skill", "matched")


def job_skills(snaps: DataFrame, aliases: DataFrame, extra: tuple = ()) -> DataFrame:
    """Distinct (date, job_ref, skill) of snapshot rows (plus ``extra`` columns)."""
    tags = snaps.select(DATE, KEY, *extra, F.explode("tags").alias("tag")) \
        .where(F.col("tag").isNotNull())
    return (resolve_tags(tags, aliases).where(F.col("skill").isNotNull())
            .select(DATE, KEY, *extra, "skill").distinct())


def skill_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs asking for each canonical skill, per day, and their share."""
    snaps = snapshots(spark, data_dir)
    skills = job_skills(snaps, tables.skill_aliases(spark, data_dir))
    per_day = snaps.groupBy(DATE).agg(F.count(F.lit(1)).alias("_n_open"))
    counts = skills.groupBy(DATE, "skill").agg(F.count(F.lit(1)).alias("n_jobs"))
    return counts.join(per_day, DATE).select(
        DATE, "skill", "n_jobs", (F.col("n_jobs") / F.col("_n_open")).alias("share"))


def top_skills_per_category(spark: SparkSession, data_dir: str, run_date=None,
                            k: int = 10) -> DataFrame:
    """The ``k`` most requested skills within each category on the run date."""
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else [])
    skills = job_skills(snaps, tables.skill_aliases(spark, data_dir), ("category",))
    counts = skills.groupBy("category", "skill").agg(F.count(F.lit(1)).alias("n_jobs"))
    out = aggregates.ranked(counts, ["category"], [F.col("n_jobs").desc(), F.col("skill").asc()],
                            k)
    return out.select("category", F.col("rank").cast("int"), "skill", "n_jobs")


def skill_cooccurrence(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """How often two skills are asked for by the same open job, with lift.

    Pairs are formed within one job's skill list (a handful of tags), so
    the expansion is bounded by the longest tag list, not by the data.
    """
    run, _, _ = resolve_run(spark, data_dir, run_date)
    snaps = snapshots(spark, data_dir, [run] if run else [])
    skills = job_skills(snaps, tables.skill_aliases(spark, data_dir))
    per_job = skills.groupBy(KEY).agg(F.array_sort(F.collect_set("skill")).alias("s"))
    pairs = per_job.select(KEY, F.posexplode("s").alias("i", "skill_a"), "s") \
        .select(KEY, "skill_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s")))
                .alias("skill_b"))
    n_pair = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("n_jobs"))
    n_skill = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    n_jobs_total = snaps.agg(F.count(F.lit(1)).alias("N"))
    out = (n_pair.join(n_skill.withColumnRenamed("skill", "skill_a")
                       .withColumnRenamed("n", "n_a"), "skill_a")
           .join(n_skill.withColumnRenamed("skill", "skill_b").withColumnRenamed("n", "n_b"),
                 "skill_b"))
    total = n_jobs_total.select("N").scalar()
    return out.select("skill_a", "skill_b", "n_jobs",
                      (F.col("n_jobs") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def skill_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct jobs asking for each skill and the change from the week before."""
    snaps = snapshots(spark, data_dir)
    skills = job_skills(snaps, tables.skill_aliases(spark, data_dir))
    weekly = (skills.withColumn("week_start", week_start(DATE))
              .groupBy("week_start", "skill").agg(F.count_distinct(KEY).alias("n_jobs")))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), "skill",
                         F.col("n_jobs").alias("prev_n_jobs"))
    out = weekly.join(prev, ["week_start", "skill"], "left").withColumn(
        "prev_n_jobs", F.coalesce("prev_n_jobs", F.lit(0)).cast("bigint"))
    return out.select("week_start", "skill", "n_jobs", "prev_n_jobs",
                      (F.col("n_jobs") - F.col("prev_n_jobs")).alias("change"))


# ----------------------------------------------------------- approximations

def approx_distinct_jobs_weekly(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Distinct jobs per week estimated with HyperLogLog++, plus exact sightings.

    The HLL sketch has a fixed size per week, so the estimate costs the
    same at any history length; ``rsd`` is its relative standard error.
    """
    s = valid_sightings(tables.sightings(spark, data_dir)).withColumn(
        "week_start", week_start(utc_date("seen_at")))
    # Apart, as an exact distinct count beside a sketch would build one sketch per sighting.
    jobs = s.groupBy("week_start").agg(F.approx_count_distinct(KEY, rsd).alias("n_jobs_est"))
    sightings = s.groupBy("week_start").agg(F.count_distinct("sighting_id").alias("n_sightings"))
    return jobs.join(sightings, "week_start")


SUMMARY_SCHEMA = f"{DATE} date, jobs binary, companies binary, pay binary, n_pay bigint"
DISTINCT_BITS = 14
"""HyperLogLog sketches of 2**14 registers are off by 0.8 % as a rule."""
QUANTILE_SIZE = 1000
"""KLL sketches of this size are off by a third of a percent of all ranks."""


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row of sketches per snapshot date: its jobs, companies and yearly pay.

    Only new or corrected dates are summarised, from their own snapshots,
    and replace what was stored for them.
    """
    path, marks = store_path(spark, data_dir, "daily_summaries"), refresh_snapshots(spark, data_dir)
    done = files.finished_marks(spark, path)
    stale = sorted(d for d in marks if done.get(d) != marks[d])
    if stale:
        fx = tables.fx_rates(spark, data_dir)
        first = fx.agg(F.min("rate_date")).first()[0] or stale[0]
        rates = rate_calendar(fx, min(first, stale[0]), stale[-1])
        rows = _yearly_usd(snapshots(spark, data_dir, stale), "salary_text", rates, "usd")
        summaries = rows.groupBy(DATE).agg(
            F.hll_sketch_agg(KEY, DISTINCT_BITS).alias("jobs"),
            F.hll_sketch_agg(F.lower("company"), DISTINCT_BITS).alias("companies"),
            F.kll_sketch_agg_double("usd", QUANTILE_SIZE).alias("pay"), F.count("usd").alias("n_pay"))
        files.write_partitions(summaries, path, DATE, stale, present=stale)
        files.mark_finished(spark, path, {d: marks[d] for d in stale})
    schema = spark.createDataFrame([], SUMMARY_SCHEMA).schema
    return files.read_partitions(spark, path, DATE, sorted(marks), schema=schema)


def trailing_28d_figures(spark: SparkSession, data_dir: str, window_days: int = 28) -> DataFrame:
    """Distinct jobs and companies, and median pay, over the days up to each snapshot date.

    Every window is answered from the stored summaries alone: sketches of
    its days are merged, however many jobs they stand for.
    """
    days = daily_summaries(spark, data_dir)
    windows = days.withColumn("_end", F.explode(F.sequence(F.col(DATE), F.date_add(DATE, window_days - 1)))).join(
        days.select(F.col(DATE).alias("_end")), "_end")
    pay = F.kll_merge_agg_double(F.when(F.col("n_pay") > 0, F.col("pay")))
    merged = windows.groupBy(F.col("_end").alias(DATE)).agg(
        F.count("*").alias("n_days"), F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("n_jobs_est"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("n_companies_est"),
        pay.alias("_pay"), F.sum("n_pay").alias("_n"))
    median = F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_double("_pay", F.lit(0.5)))
    return merged.select(DATE, "n_days", "n_jobs_est", "n_companies_est", median.alias("median_usd"))


def approx_top_skills(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most frequent canonical skills over all valid sightings.

    Skill counts are combined map-side (partial aggregation) before the
    shuffle, so each task ships one row per distinct skill it saw; the
    counts are exact, which is within any error bound.
    """
    s = (valid_sightings(tables.sightings(spark, data_dir))
         .select("sighting_id", "tags").dropDuplicates(["sighting_id"]))
    tags = s.select("sighting_id", F.explode("tags").alias("tag")).where(
        F.col("tag").isNotNull())
    skills = (resolve_tags(tags, tables.skill_aliases(spark, data_dir))
              .where(F.col("skill").isNotNull()).select("sighting_id", "skill").distinct())
    counts = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("skill")).limit(top)


# ------------------------------------------------------------ reference SQL

_AMOUNT_RE2 = r"(\d+(?:,\d+)*)([Kk])?"
_SALARY_RE2 = (r"^(?:(USD|EUR|GBP|CAD|INR|CHF) )?([$€£])?" + _AMOUNT_RE2
               + r"(?: *[-–] *([$€£])?" + _AMOUNT_RE2 + r")?( per hour)?$")


def _amount_sql(d: int, k: int) -> str:
    g = f"regexp_extract(t, '{_SALARY_RE2}', {{}})"
    return (f"CAST(replace({g.format(d)}, ',', '') AS DOUBLE) * "
            f"CASE WHEN {g.format(k)} <> '' THEN 1000 ELSE 1 END")


def _symbol_sql(i: int) -> str:
    g = f"regexp_extract(t, '{_SALARY_RE2}', {i})"
    return f"CASE {g} WHEN '$' THEN 'USD' WHEN '€' THEN 'EUR' WHEN '£' THEN 'GBP' END"


SALARY_PARSE_SQL = f"""
WITH x AS (SELECT DISTINCT salary_text, trim(salary_text) AS t FROM job_sightings
           WHERE salary_text IS NOT NULL),
y AS (SELECT *, regexp_full_match(t, '{_SALARY_RE2}') AS ok FROM x)
SELECT salary_text, ok AS parsed,
       CASE WHEN ok THEN coalesce(nullif(regexp_extract(t, '{_SALARY_RE2}', 1), ''),
                                  {_symbol_sql(2)}, {_symbol_sql(5)}) END AS currency,
       CASE WHEN ok THEN {_amount_sql(3, 4)} END AS min_amount,
       CASE WHEN ok THEN CASE WHEN regexp_extract(t, '{_SALARY_RE2}', 6) <> ''
                              THEN {_amount_sql(6, 7)} ELSE {_amount_sql(3, 4)} END END
         AS max_amount,
       CASE WHEN ok THEN CASE WHEN regexp_extract(t, '{_SALARY_RE2}', 8) <> ''
                              THEN 'hour' ELSE 'year' END END AS period
FROM y
"""

_EDGE_WS_RE2 = f"^{WHITESPACE_RUN_RE2}|{WHITESPACE_RUN_RE2}$"

SKILL_ALIAS_RESOLUTION_SQL = f"""
WITH tags AS (SELECT DISTINCT unnest(tags) AS tag FROM job_sightings),
t AS (SELECT tag, regexp_replace(tag, '{_EDGE_WS_RE2}', '', 'g') AS trimmed FROM tags
      WHERE tag IS NOT NULL)
SELECT tag, lower(trimmed) AS tag_key,
       CASE WHEN trimmed = '' THEN NULL ELSE coalesce(a.skill, trimmed) END AS skill,
       trimmed <> '' AND a.skill IS NOT NULL AS matched
FROM t LEFT JOIN skill_aliases a ON a.alias = lower(t.trimmed)
"""

SKILL_DEMAND_DAILY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
t AS (SELECT snapshot_date, job_ref,
             regexp_replace(unnest(tags), '{_EDGE_WS_RE2}', '', 'g') AS trimmed FROM snaps),
sk AS (SELECT DISTINCT snapshot_date, job_ref,
              CASE WHEN trimmed = '' THEN NULL ELSE coalesce(a.skill, trimmed) END AS skill
       FROM t LEFT JOIN skill_aliases a ON a.alias = lower(t.trimmed)),
n AS (SELECT snapshot_date, count(*) AS n_open FROM snaps GROUP BY 1)
SELECT sk.snapshot_date, skill, count(*) AS n_jobs, count(*) / any_value(n.n_open) AS share
FROM sk JOIN n USING (snapshot_date) WHERE skill IS NOT NULL GROUP BY 1, 2
"""

_JOB_SKILLS_SQL = f"""
t AS (SELECT snapshot_date, job_ref, category,
             regexp_replace(unnest(tags), '{_EDGE_WS_RE2}', '', 'g') AS trimmed FROM snaps),
sk AS (SELECT DISTINCT snapshot_date, job_ref, category,
              CASE WHEN trimmed = '' THEN NULL ELSE coalesce(a.skill, trimmed) END AS skill
       FROM t LEFT JOIN skill_aliases a ON a.alias = lower(t.trimmed))
"""

_PLACES_SQL = """
SELECT location,
       CASE WHEN starts_with(lower(location), 'remote') THEN 'remote'
            WHEN starts_with(lower(location), 'hybrid') THEN 'hybrid' ELSE 'onsite' END
         AS work_mode,
       list_filter(list_transform(string_split(location, ';'), lambda p: trim(p)),
                   lambda p: p <> '') AS places
FROM locs
"""

LOCATION_NORMALIZE_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
locs AS (SELECT DISTINCT location FROM snaps WHERE location IS NOT NULL),
parts AS ({_PLACES_SQL}),
rest AS (SELECT *, list_transform(places,
                     lambda p: regexp_replace(p, '^(Hybrid|Remote) - ', '')) AS r FROM parts)
SELECT location, work_mode, CAST(len(places) AS INTEGER) AS n_places,
       list_sort(list_distinct(list_transform(list_filter(r, lambda x: contains(x, ',')),
                 lambda x: trim(string_split(x, ',')[-1])))) AS countries
FROM rest
"""

JOBS_BY_COUNTRY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL}),
cur AS (SELECT s.* FROM snaps s, run WHERE s.snapshot_date = run.run_date),
locs AS (SELECT DISTINCT location FROM cur WHERE location IS NOT NULL),
ln AS ({LOCATION_NORMALIZE_SQL.replace("WITH snaps AS", "WITH _unused AS")}),
j AS (SELECT c.job_ref, n.work_mode, n.countries FROM cur c LEFT JOIN ln n USING (location))
SELECT unnest(countries) AS country, count(*) AS n_jobs,
       count(*) FILTER (WHERE work_mode = 'remote') AS n_remote
FROM j WHERE len(countries) > 0 GROUP BY 1
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE work_mode = 'remote')
FROM j WHERE countries IS NULL OR len(countries) = 0
HAVING count(*) > 0
"""

_SALARY_USD_ROWS_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), run AS ({RUN_DATES_SQL}),
sp AS ({SALARY_PARSE_SQL}),
fx AS (SELECT currency, arg_max(usd_per_unit, rate_date) AS rate FROM fx_rates, run
       WHERE rate_date <= run.run_date GROUP BY currency),
j AS (SELECT s.job_ref, s.category, sp.currency, sp.period, sp.min_amount, sp.max_amount,
             CASE WHEN sp.currency = 'USD' THEN 1.0 ELSE fx.rate END AS rate
      FROM snaps s JOIN run ON s.snapshot_date = run.run_date
      JOIN sp ON sp.salary_text = s.salary_text AND sp.parsed
      LEFT JOIN fx ON fx.currency = sp.currency)
SELECT job_ref, currency, period, rate, min_amount * rate AS min_usd, max_amount * rate AS max_usd,
       category
FROM j
"""

SALARY_USD_NORMALIZED_SQL = f"""
SELECT job_ref, currency, period, rate, min_usd, max_usd FROM ({_SALARY_USD_ROWS_SQL})
"""

SALARY_REVISIONS_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), sp AS ({SALARY_PARSE_SQL}),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM snaps)),
usd AS (
  SELECT d.snapshot_date, sp.salary_text, (sp.min_amount + sp.max_amount) / 2
         * CASE WHEN sp.currency = 'USD' THEN 1.0 ELSE
             (SELECT arg_max(usd_per_unit, rate_date) FROM fx_rates
              WHERE currency = sp.currency AND rate_date <= d.snapshot_date) END AS v
  FROM pairs d, sp WHERE sp.parsed AND sp.period = 'year')
SELECT c.snapshot_date, c.job_ref, o.v AS old_usd, n.v AS new_usd
FROM snaps c JOIN pairs USING (snapshot_date)
JOIN snaps p ON p.snapshot_date = pairs.prev_date AND p.job_ref = c.job_ref
LEFT JOIN usd o ON o.snapshot_date = c.snapshot_date AND o.salary_text = p.salary_text
LEFT JOIN usd n ON n.snapshot_date = c.snapshot_date AND n.salary_text = c.salary_text
WHERE c.salary_text IS DISTINCT FROM p.salary_text
"""

SALARY_QUANTILES_BY_CATEGORY_SQL = f"""
WITH v AS (SELECT category, (min_usd + max_usd) / 2 AS x FROM ({_SALARY_USD_ROWS_SQL})
           WHERE period = 'year' AND min_usd IS NOT NULL)
SELECT category, count(*) AS n_values, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM v GROUP BY category
"""

TOP_SKILLS_PER_CATEGORY_SQL = f"""
WITH all_snaps AS ({SNAPSHOTS_SQL}), snaps AS (
  SELECT * FROM all_snaps WHERE snapshot_date = (SELECT max(snapshot_date) FROM all_snaps)),
{_JOB_SKILLS_SQL},
c AS (SELECT category, skill, count(*) AS n_jobs FROM sk WHERE skill IS NOT NULL GROUP BY 1, 2)
SELECT category, CAST(rank AS INTEGER) AS rank, skill, n_jobs FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_jobs DESC, skill) AS rank FROM c)
WHERE rank <= 10
"""

SKILL_COOCCURRENCE_SQL = f"""
WITH all_snaps AS ({SNAPSHOTS_SQL}), snaps AS (
  SELECT * FROM all_snaps WHERE snapshot_date = (SELECT max(snapshot_date) FROM all_snaps)),
{_JOB_SKILLS_SQL},
s AS (SELECT DISTINCT job_ref, skill FROM sk WHERE skill IS NOT NULL),
n AS (SELECT skill, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_jobs
      FROM s a JOIN s b ON a.job_ref = b.job_ref AND a.skill < b.skill GROUP BY 1, 2)
SELECT skill_a, skill_b, n_jobs,
       n_jobs * (SELECT count(*) FROM snaps) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.skill = p.skill_a JOIN n nb ON nb.skill = p.skill_b
"""

SKILL_TREND_WEEKLY_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}), {_JOB_SKILLS_SQL},
w AS (SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, skill,
             count(DISTINCT job_ref) AS n_jobs FROM sk WHERE skill IS NOT NULL GROUP BY 1, 2)
SELECT a.week_start, a.skill, a.n_jobs, coalesce(b.n_jobs, 0) AS prev_n_jobs,
       a.n_jobs - coalesce(b.n_jobs, 0) AS change
FROM w a LEFT JOIN w b ON b.skill = a.skill AND b.week_start = a.week_start - INTERVAL 7 DAYS
"""
