"""Personal data in texts, by labelers that vote.

E-mail addresses, IP addresses, card and phone numbers that follow strict
patterns are always reported.  Looser candidates (numbers with separators,
addresses with "at" spelled out) are judged by weak supervision:

1. Labelers vote for or against a candidate or abstain: patterns and check
   sums, lists of words that announce personal data or quantities, and the
   characters around it.
2. Expectation-maximisation estimates how reliable each labeler is from
   how they agree, and with that the probability that a candidate is
   personal data.  It works on counts of vote patterns, of which there are
   at most 3 to the number of labelers, whatever the corpus size.
3. A classifier (naive Bayes) learns these probabilities from the votes and
   the shape of the candidates, so that it also judges those that got no votes.

Strict spans take no part in this: they are known, and look different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.spans import find, written
from snapdiff.session import checkpoint_dir

LOCAL, DOMAIN = "A-Za-z0-9._%+-", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z.+-])\(?[0-9](?:[\x20()/.-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "spelled": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?[\[(]?(?:at|AT)[\])]?\x20?[A-Za-z0-9-]{1,64}+"
               r"\x20?[\[(](?:dot|DOT)[\])]\x20?[A-Za-z]{2,10}",
}
NEEDS = {"email": "@", "ip": "0123456789", "card": "0123456789", "phone": "+",
         "number": "0123456789", "spelled": "[("}
ALWAYS = ["email", "ip", "card", "phone"]
KINDS = list(PATTERNS)

ANNOUNCING = ["tel", "phone", "call", "mobile", "fax", "contact", "telefon", "anruf", "handy", "téléphone",
              "appelez", "teléfono", "llame", "card", "karte", "carte", "tarjeta", "iban", "konto", "account",
              "ssn", "passport", "mail"]
"""Words before personal data, in four languages."""
MEASURING = ["€", "$", "£", "%", "km", "kg", "eur", "usd", "isbn", "page", "seite", "id", "no", "nr", "version"]
"""Words around quantities and identifiers of things."""


def _luhn(match: Column) -> Column:
    """Whether the digits of a match pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(match, "[^0-9]", "")), "")
    values = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.element_at(
            F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda s, v: s + v) % 10 == 0


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


CHECKS = {
    "ip": lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.|$)){4}$"),
    "card": lambda m: F.when(_digits(m).between(14, 19), _luhn(m)).otherwise(F.lit(False)),
    "phone": lambda m: _digits(m).between(10, 15),
    # more digits than any telephone number has: a card, or nothing
    "number": lambda m: (_digits(m) <= 15) | _luhn(m),
}


def candidates(text: Column) -> Column:
    """Strict spans that pass their checks, and all loose ones."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = find(text, kind, pattern, NEEDS[kind])
        if kind in CHECKS:
            check = CHECKS[kind]
            spans = F.filter(spans, lambda s: check(s["match"]))
        found.append(spans)
    return F.concat(*found)


LABELERS = 5


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def votes(spans: DataFrame) -> DataFrame:
    """Add ``votes``, an array with 1, -1 or 0 of each labeler."""
    before, after = F.lower(F.trim("before")), F.lower(F.trim("after"))
    word = F.regexp_extract(before, r"([^\s:.#]+)[\s:.#]*$", 1)
    n = _digits(F.col("match"))
    return spans.withColumn("votes", F.array(
        _vote(word.isin(ANNOUNCING), word.isin(MEASURING)),
        _vote((n >= 14) & (n <= 19) & _luhn(F.col("match")), (n > 15) & ~_luhn(F.col("match"))),
        _vote(F.col("match").rlike(r"[()]|^0[1-9]|[0-9][\x20-][0-9]{3}"), F.col("match").rlike(r"^[12][0-9]{3}[./-]")),
        _vote(F.lit(False), F.regexp_extract(after, r"^\S+", 0).isin(MEASURING)),
        _vote(F.col("kind") == "spelled", F.col("match").rlike(r"^[0-9]+\.[0-9]+$")),
    ))


def vote_probabilities(voted: DataFrame, turns: int = 12) -> DataFrame:
    """``votes, p``: the probability of each vote pattern to be personal data.

    Expectation-maximisation for one yes-or-no truth and labelers that err
    independently.  It starts from the majority of the votes.
    """
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).checkpoint()
    total = F.aggregate("votes", F.lit(0), lambda s, v: s + v)
    p: Column = 1 / (1 + F.exp(-2.0 * total))
    labelers = range(LABELERS)
    for _ in range(turns):
        weighted = patterns.withColumn("p", p)
        sums = [F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum("n").alias("all")]
        for i in labelers:
            for v in (-1, 0, 1):
                cast = F.when(F.col("votes")[i] == v, F.col("n")).otherwise(0)
                sums += [F.sum(cast * F.col("p")).alias(f"yes{i}_{v}"), F.sum(cast).alias(f"all{i}_{v}")]
        s = weighted.agg(*sums).first()
        yes, no = s["yes"] or 0.0, (s["all"] or 0) - (s["yes"] or 0.0)
        odds = F.log(F.lit((yes + 1) / (no + 1)))
        for i in labelers:
            ratio = [F.lit(((s[f"yes{i}_{v}"] or 0.0) + 1) / (yes + 3)
                           / (((s[f"all{i}_{v}"] or 0) - (s[f"yes{i}_{v}"] or 0.0) + 1) / (no + 3)))
                     for v in (-1, 0, 1)]
            odds = odds + F.log(F.array(*ratio)[F.col("votes")[i] + 1])
        p = 1 / (1 + F.exp(-odds))
    return patterns.select("votes", p.alias("p"))


def _features() -> Column:
    """Votes, and properties with few values each, whatever the corpus."""
    shape = F.regexp_replace(F.regexp_replace("match", "[0-9]+", "9"), "[A-Za-z]+", "a")
    return F.array(
        *[F.concat(F.lit(f"vote {i} "), F.col("votes")[i].cast("string")) for i in range(LABELERS)],
        F.concat(F.lit("shape "), F.left(shape, F.lit(12))),
        F.concat(F.lit("digits "), F.least(_digits(F.col("match")), F.lit(20)).cast("string")),
        F.concat(F.lit("before "), F.regexp_replace(F.right("before", F.lit(2)), r"\p{L}", "a")),
        F.concat(F.lit("after "), F.regexp_replace(F.left("after", F.lit(2)), r"\p{L}", "a")))


def classified(spans: DataFrame) -> DataFrame:
    """``id, kind, start, end, p``: the probability that a loose candidate is personal data."""
    voted = votes(spans).withColumn("features", _features()).checkpoint()
    taught = voted.join(vote_probabilities(voted), "votes")
    whole = taught.agg(F.sum("p").alias("yes"), F.count("*").alias("n")).first()
    yes, no = whole["yes"] or 0.0, whole["n"] - (whole["yes"] or 0.0)
    learnt = (taught.select(F.explode("features").alias("feature"), "p").groupBy("feature")
              .agg(F.log((F.sum("p") + 1) / (yes + 2) / ((F.sum(1 - F.col("p")) + 1) / (no + 2))).alias("odds")))
    key = ["id", "kind", "start", "end"]
    odds = (voted.select(*key, F.explode("features").alias("feature")).join(learnt, "feature")
            .groupBy(key).agg((F.sum("odds") + F.log(F.lit((yes + 1) / (no + 1)))).alias("odds")))
    return odds.withColumn("p", 1 / (1 + F.exp(-F.col("odds"))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: float = 0.5) -> DataFrame:
    """``id_col, personal``: the spans of each text that has any.

    ``personal`` is an array of ``kind, start, end, p``.  Strict kinds are
    always in it, loose ones from the probability ``least`` on unless a
    strict span covers them.  A null or empty text has no spans.  Rows that
    share an id should have the same text and give one result row.
    """
    checkpoint_dir(docs.sparkSession)
    spans = docs.select(F.col(id_col).alias("id"), F.explode(candidates(F.col(text_col))).alias("s")).select(
        "id", "s.*").dropDuplicates(["id", "kind", "start", "end"]).checkpoint()
    strict = spans.where(F.col("kind").isin(ALWAYS)).select("id", "kind", "start", "end", F.lit(1.0).alias("p"))
    judged = classified(spans.where(~F.col("kind").isin(ALWAYS))).select(strict.columns)
    by_text = strict.unionByName(judged).groupBy("id").agg(F.collect_list(F.struct("kind", "start", "end", "p")).alias("all"))
    strict = F.filter("all", lambda s: s["kind"].isin(ALWAYS))
    return by_text.withColumn("strict", strict).select(F.col("id").alias(id_col), F.concat(
        "strict", F.filter("all", lambda s: ~s["kind"].isin(ALWAYS) & (s["p"] >= least) & ~F.exists(
            "strict", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))).alias("personal"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs)
    spans = F.coalesce("personal", F.array().cast(found.schema["personal"].dataType))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *map(count, ALWAYS),
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(ALWAYS)), KINDS), 256).alias("base_sha256"),
        written(spans, KINDS).alias("spans"))
