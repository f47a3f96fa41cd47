"""What the extracted job pages are used for: planning fetches, and skills named in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.text import squash_ws, utc_date
from snapdiff.functions.urls import canonical_url, job_ref_of_url
from snapdiff.plans.attributes import resolve_tags
from snapdiff.plans.common import KEY, day_bounds, resolve_run, seen_on, snapshots
from snapdiff.plans.pages import DETAIL_FIELDS, extract_fields, job_details_history
from snapdiff.sources import tables

SHORTEST_ALIAS = 3
"""Shorter aliases mean other things in running text."""


def detail_fetch_plan(spark: SparkSession, data_dir: str, run_date=None, max_age_days: int = 10) -> DataFrame:
    """The job pages that the run date's crawl must fetch, with the reason.

    ``new``: the job has no good page yet.  ``changed``: its card shows
    another title, location or salary than its last good page.  ``stale``:
    that page is at least ``max_age_days`` old.  A value missing on the
    card is no change.  Only pages of open jobs are looked into.
    """
    run, _, dates = resolve_run(spark, data_dir, run_date)
    if run not in dates:
        return spark.createDataFrame([], f"{KEY} string, url string, reason string, last_fetched_at timestamp")
    jobs = snapshots(spark, data_dir, [run]).select(KEY, "sighting_id", "title", "location", "salary_text")
    links = seen_on(tables.sightings(spark, data_dir), [run]).groupBy("sighting_id").agg(
        canonical_url(F.min("job_url")).alias("url"))

    pages = tables.board_pages(spark, data_dir).where(
        (F.col("kind") == "detail") & (F.col("http_status") == 200)
        & (F.col("fetched_at") < F.lit(day_bounds(run)[0])))
    pages = pages.withColumn("_job", job_ref_of_url("url")).join(
        jobs.select(F.col(KEY).alias("_job")), "_job", "left_semi")
    shown = ["title", "location", "salary_text"]
    found = extract_fields(pages, {c: DETAIL_FIELDS[c] for c in (*shown, "description")},
                           keep=("page_id", "fetched_at"))
    good = F.when(F.col("title").isNotNull() & F.col("description").isNotNull(), F.struct("fetched_at", "page_id"))
    last = found.groupBy(KEY).agg(F.max(good).alias("_at"), F.max_by(F.struct(*shown), good).alias("page"))

    changed = F.lit(False)
    for c in shown:
        changed = changed | (F.col(c).isNotNull() & ~squash_ws(c).eqNullSafe(squash_ws(F.col(f"page.{c}"))))
    fetched = F.col("_at.fetched_at")
    reason = (F.when(fetched.isNull(), "new").when(changed, "changed")
              .when(F.datediff(F.lit(run), utc_date(fetched)) >= max_age_days, "stale"))
    return (jobs.join(links, "sighting_id", "left").join(last, KEY, "left")
            .select(KEY, "url", reason.alias("reason"), fetched.alias("last_fetched_at"))
            .where(F.col("reason").isNotNull()))


def _words(text: str) -> Column:
    """The lower-cased runs of letters and digits of a text column."""
    return F.transform(F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def named_skills(texts: DataFrame, aliases: DataFrame, text_col: str = "description") -> DataFrame:
    """``job_ref, skill``: the skills of which an alias stands in a job's text, word by word.

    A text is turned into its distinct phrases of as many words as aliases
    have, which are joined with the aliases.
    """
    known = (aliases.where(F.length("alias") >= SHORTEST_ALIAS).withColumn("_words", _words("alias"))
             .where(F.size("_words") > 0)
             .select(F.array_join("_words", " ").alias("phrase"), F.size("_words").alias("n"), "skill").distinct())
    longest = known.agg(F.max("n")).first()[0] or 0
    words = texts.select(KEY, _words(text_col).alias("_words"))
    phrase, every = F.col("_words"), [F.col("_words")]
    for n in range(2, longest + 1):
        # where no word follows, the phrase is null
        phrase = F.zip_with(phrase, F.slice("_words", F.lit(n), F.size("_words")), lambda a, b: F.concat(a, F.lit(" "), b))
        every.append(phrase)
    phrases = words.select(KEY, F.explode(F.array_distinct(F.concat(*every))).alias("phrase"))
    return phrases.join(known, "phrase").select(KEY, "skill").distinct()


def skills_in_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills that the latest description of each job names, and whether its tags have them."""
    aliases = tables.skill_aliases(spark, data_dir)
    history = job_details_history(spark, data_dir)
    last = history.groupBy(KEY).agg(F.max_by(
        F.struct("description", "tags"), F.struct("fetched_at", "page_id")).alias("_last")).select(KEY, "_last.*")
    tagged = resolve_tags(last.select(KEY, F.explode("tags").alias("tag")), aliases).where(
        F.col("skill").isNotNull()).select(KEY, "skill").distinct().withColumn("in_tags", F.lit(True))
    return named_skills(last, aliases).join(tagged, [KEY, "skill"], "left").select(
        KEY, "skill", F.coalesce("in_tags", F.lit(False)).alias("in_tags"))
