"""Learned fills for missing attributes, and a title-to-role taxonomy.

Models are Spark ML pipelines: text is tokenised and hashed into sparse
vectors by JVM transformers and the estimators train distributed, so
neither training nor scoring collects data to the driver.  Jobs whose
key ends in '0' or '1' are held out of training to measure quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.location import countries, work_mode
from snapdiff.plans.attributes import job_skills, salary_usd_normalized_frame
from snapdiff.plans.common import DATE, KEY, resolve_run, snapshots
from snapdiff.sources import tables


def held_out(col: str = KEY):
    """Rows whose key ends in '0' or '1' (kept out of training)."""
    return F.col(col).rlike("[01]$")


def _words(c) -> F.Column:
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"),
                                F.lit(0))


def _title_tokens(title) -> F.Column:
    """Title words plus adjacent word pairs (e.g. 'data analyst')."""
    w = _words(title)
    m = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.transform(F.arrays_zip(F.slice(w, 1, m).alias("a"), F.slice(w, 2, m).alias("b")),
                        lambda z: F.concat(F.lit("b:"), z["a"], F.lit("_"), z["b"]))
    words = F.transform(w, lambda x: F.concat(F.lit("t:"), x))
    return F.concat(words, F.when(F.size(w) >= 2, pairs).otherwise(F.array().cast("array<string>")))


# ----------------------------------------------------------- classification

def category_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(labelled examples, jobs to fill) with a ``tokens`` feature column.

    Examples: each job's latest snapshot row with a category.  Jobs to
    fill: rows of the latest snapshot date without a category.
    """
    _, _, dates = resolve_run(spark, data_dir)
    snaps = snapshots(spark, data_dir)
    skills = job_skills(snaps, tables.skill_aliases(spark, data_dir)).groupBy(DATE, KEY).agg(
        F.collect_set(F.concat(F.lit("s:"), F.lower("skill"))).alias("_skills"))
    rows = snaps.join(skills, [DATE, KEY], "left").withColumn(
        "tokens", F.concat(_title_tokens(F.col("title")),
                           F.coalesce("_skills", F.array().cast("array<string>"))))
    labelled = rows.where(F.col("category").isNotNull())
    w = Window.partitionBy(KEY).orderBy(F.col(DATE).desc())
    examples = (labelled.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select(KEY, "tokens", "category"))
    last = dates[-1] if dates else None
    todo = rows.where((F.col(DATE) == F.lit(last)) & F.col("category").isNull()) \
        .select(KEY, "tokens")
    return examples, todo


def train_category_model(examples: DataFrame):
    """Multinomial logistic regression on hashed title and skill tokens."""
    indexer = StringIndexer(inputCol="category", outputCol="label",
                            handleInvalid="skip").fit(examples)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14, binary=True)
    lr = LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0,
                            family="multinomial")
    model = Pipeline(stages=[tf, lr]).fit(indexer.transform(examples))
    return model, indexer.labels


def predict_category(model, labels, rows: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with a ``tokens`` column."""
    scored = model.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category",
                             labels=labels)
    return to_label.transform(scored)


def category_classifier_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Accuracy of the category model on the held-out examples."""
    examples, _ = category_examples(spark, data_dir)
    model, labels = train_category_model(examples.where(~held_out()))
    pred = predict_category(model, labels, examples.where(held_out()))
    r = pred.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()
    return float(r[0]) if r[0] is not None else float("nan")


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of the latest snapshot's jobs that lack one."""
    examples, todo = category_examples(spark, data_dir)
    model, labels = train_category_model(examples.where(~held_out()))
    return predict_category(model, labels, todo).select(KEY, "predicted_category")


# --------------------------------------------------------------- regression

def _salary_features(df: DataFrame) -> DataFrame:
    toks = F.concat(
        _title_tokens(F.col("title")),
        F.array(F.concat(F.lit("sen:"), F.coalesce(F.lower("seniority"), F.lit("?"))),
                F.concat(F.lit("cat:"), F.coalesce(F.lower("category"), F.lit("?"))),
                F.concat(F.lit("emp:"), F.coalesce(F.lower("employment_type"), F.lit("?"))),
                F.concat(F.lit("mode:"), work_mode("location"))),
        F.transform(F.coalesce(countries("location"), F.array().cast("array<string>")),
                    lambda c: F.concat(F.lit("cty:"), F.lower(c))))
    return df.withColumn("tokens", toks)


def salary_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(examples with yearly USD label, latest-snapshot jobs without a parsed salary)."""
    run, _, _ = resolve_run(spark, data_dir)
    usd = salary_usd_normalized_frame(spark, data_dir, run)
    examples = usd.where((F.col("period") == "year") & F.col("min_usd").isNotNull()).select(
        KEY, "title", "seniority", "category", "location", "employment_type",
        ((F.col("min_usd") + F.col("max_usd")) / 2).alias("label_usd"))
    snaps = snapshots(spark, data_dir, [run] if run else [])
    parsed = usd.select(KEY)
    todo = snaps.join(parsed, KEY, "left_anti").select(
        KEY, "title", "seniority", "category", "location", "employment_type")
    return _salary_features(examples), _salary_features(todo)


TRAINING_ROWS = 20_000


def spread_rows(examples: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Deal examples out so that a task trains on about ``most`` of them.

    Training keeps a few KB for each example, far more than its stored row,
    so the size of the files does not tell how many a task can take.
    """
    parts = -(-examples.count() // most)
    return examples.repartition(parts, KEY) if parts > 1 else examples


def train_salary_model(examples: DataFrame, seed: int = 17):
    """Random forest of log pay on hashed attribute tokens.

    Pay interacts strongly (seniority x role x country), which trees pick
    up without hand-made crosses; the log target makes the error relative.
    """
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 10, binary=True)
    rf = RandomForestRegressor(featuresCol="features", labelCol="log_label", numTrees=100,
                               maxDepth=8, seed=seed)
    data = spread_rows(examples).withColumn("log_label", F.log(F.col("label_usd")))
    return Pipeline(stages=[tf, rf]).fit(data)


def predict_salary(model, rows: DataFrame) -> DataFrame:
    """Add ``estimated_usd`` to rows with a ``tokens`` column."""
    return model.transform(rows).withColumn("estimated_usd", F.exp(F.col("prediction")))


def salary_estimator_error(spark: SparkSession, data_dir: str) -> float:
    """Median relative error of the pay model on the held-out examples."""
    examples, _ = salary_examples(spark, data_dir)
    model = train_salary_model(examples.where(~held_out()))
    pred = predict_salary(model, examples.where(held_out()))
    err = F.abs(F.col("estimated_usd") - F.col("label_usd")) / F.col("label_usd")
    r = pred.agg(F.percentile(err, 0.5)).first()
    return float(r[0]) if r[0] is not None else float("nan")


def salary_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly USD pay of the latest snapshot's jobs showing no salary."""
    examples, todo = salary_examples(spark, data_dir)
    model = train_salary_model(examples.where(~held_out()))
    return predict_salary(model, todo).select(KEY, "estimated_usd")


# ------------------------------------------------------------ role taxonomy

# Standard roles and the title patterns (lower case, several languages)
# that map to them, tried in this order; the first match wins.
ROLE_PATTERNS = [
    ("Engineering Manager", r"\b(engineering manager|head of|director|vp)\b"),
    ("Product Manager", r"\b(product manager|produktmanager|chef de produit|gerente de producto)"),
    ("Research Scientist", r"\b(research|researcher|forscher|chercheur|investigador)"),
    ("Data Scientist", r"(data scientist|científico de datos|datenwissenschaftler|"
                       r"scientifique des données|applied scientist)"),
    ("Data Engineer", r"(data engineer|analytics engineer|datenengineer|ingénieur de données|"
                      r"ingeniero de datos|data platform)"),
    ("Data Analyst", r"(analyst|analytiker|analyste|analista)"),
    ("MLOps Engineer", r"(mlops|ml platform|ml infrastructure)"),
    ("Machine Learning Engineer", r"(machine learning|\bml\b|\bai engineer|nlp|computer vision|"
                                  r"deep learning|ingénieur·e|aprendizaje automático)"),
    ("Software Engineer", r"(software|backend|developer|entwickler|desarrollador)"),
]

_LEVELS = r"\b(junior|senior|sénior|staff|principal|lead|head|intern|ii|iii)\b"


def map_roles(titles: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``role`` (first matching pattern, else 'Other') and ``level`` to titles."""
    low = F.lower(F.col(title_col))
    role = F.lit("Other")
    for name, pattern in reversed(ROLE_PATTERNS):
        role = F.when(low.rlike(pattern), F.lit(name)).otherwise(role)
    level = F.regexp_extract(low, _LEVELS, 1)
    level = (F.when(level.isin("senior", "sénior"), "senior")
             .when(level.isin("staff", "principal", "lead", "head", "iii"), "lead")
             .when(level.isin("junior", "intern"), "junior")
             .otherwise("mid"))
    return titles.withColumn("role", role).withColumn("level", level)


def role_taxonomy_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard role and level of every distinct job title on the board.

    One row per distinct normalised title with the number of jobs using
    it, so the mapping can be reviewed by impact.
    """
    snaps = snapshots(spark, data_dir).where(F.col("title").isNotNull())
    titles = snaps.groupBy("title").agg(F.count_distinct(KEY).alias("n_jobs"))
    return map_roles(titles).select("title", "role", "level", "n_jobs")
