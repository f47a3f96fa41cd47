"""Secrets in texts, told from examples by who else has them.

Three kinds of secret are always reported: assigned passwords and tokens,
access keys, and long hexadecimal strings.  Further candidates (random
looking strings and keys with a vendor's prefix) are judged by how they are
spread over the corpus.  A value that several owners have is an example
from a manual or a copied file; one that a single owner has looks live and
is reported, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.spans import find, replace, written
from snapdiff.session import checkpoint_dir

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "prefixed": r"(?:gh[pousr]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza|eyJ)[A-Za-z0-9_.-]{16,}",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}",
}
"""Patterns of whole matches; of ``assign``, the second group is the value."""
NEEDS = {"assign": ":=", "access": "K", "hex": "", "prefixed": "_-AJ", "random": "0123456789"}
"""Characters of which any match has one."""
ALWAYS = ["assign", "access", "hex"]
KINDS = list(PATTERNS)


def _value(match: Column, kind: str) -> Column:
    return F.regexp_extract(match, ASSIGN, 2) if kind == "assign" else match


def candidates(text: Column) -> Column:
    """All candidate spans of a text."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = find(text, kind, pattern, NEEDS[kind])
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(_value(s["match"], "assign")) >= 12)
        found.append(spans)
    return F.concat(*found)


def ownership(values: DataFrame, max_owners: int = 1) -> DataFrame:
    """How many repositories and owners have each value.

    ``values`` has the columns ``value, repository, owner``.  Rows are
    made distinct first, so a value that one owner repeats is no larger
    for it.  ``live`` is true for values of at most ``max_owners`` owners.
    """
    once = values.distinct()
    owners = once.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("n_owners"))
    repositories = once.select("value", "repository").distinct().groupBy("value").agg(
        F.count("repository").alias("n_repositories"))
    return owners.join(repositories, "value").withColumn("live", F.col("n_owners") <= max_owners)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 1) -> DataFrame:
    """``id_col, secrets``: the secrets of each text that has any.

    ``secrets`` is an array of ``kind, start, end, value, n_repositories,
    n_owners, live``.  Only a hash of each value is counted.  A null or
    empty text has no secrets.  A null owner counts as no owner.  Rows that
    share an id should have the same text and give one result row.
    """
    checkpoint_dir(docs.sparkSession)
    spans = docs.select(F.col(id_col).alias("_id"), F.col(repository).alias("repository"),
                        F.col(owner).alias("owner"), F.explode(candidates(F.col(text_col))).alias("s")).select(
        "_id", "repository", "owner", "s.kind", "s.start", "s.end",
        F.when(F.col("s.kind") == "assign", F.regexp_extract("s.match", ASSIGN, 2)).otherwise(
            F.col("s.match")).alias("text")).withColumn("value", F.sha2("text", 256)).checkpoint()
    owned = ownership(spans.select("value", "repository", "owner"), max_owners)
    kept = spans.join(owned, "value").where(F.col("kind").isin(ALWAYS) | F.col("live"))
    return kept.groupBy(F.col("_id").alias(id_col)).agg(F.collect_set(F.struct(
        "kind", "start", "end", F.col("text").alias("value"), "n_repositories", "n_owners", "live")).alias("secrets"))


def mask_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 mask: str = "<secret>") -> DataFrame:
    """The documents with the values that ``find_secrets`` reports replaced.

    All columns and rows stay, and so do texts without secrets.
    """
    values = found.select(F.col(id_col).alias("_id"), F.col("secrets.value").alias("_values"))
    text = F.col(text_col)
    for kind, pattern in PATTERNS.items():
        text = replace(text, pattern, lambda m, kind=kind: F.when(
            F.array_contains("_values", _value(m, kind)),
            F.replace(m, _value(m, kind), F.lit(mask))).otherwise(m), NEEDS[kind])
    joined = docs.join(values, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("_values").isNotNull(), text).otherwise(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, where documents are repositories and sources own them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs)
    secrets = F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))
    always = F.filter(secrets, lambda s: s["kind"].isin(ALWAYS))

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *map(count, ALWAYS), F.sha2(written(always, KINDS), 256).alias("base_sha256"), written(secrets, KINDS).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).alias("n_live"))
