"""Quality rules whose cutoffs come with a bound on false rejection.

A rule rejects a document when one of its measures reaches a cutoff.  For
each rule there is a fixed ladder of cutoffs from lenient to strict.  A
combination says how far down its ladder each rule goes.  The labelled
documents decide which combinations are safe: one is *proven* in a stratum
(here, a language) if the exact binomial probability of seeing so few good
documents rejected by any of its rules, were the true share
``max_false_rejection`` or more, is small enough.

The error probability is divided by the number of strata, and then:

* Nine tenths go to one fixed row of combinations, each one step stricter
  than the one before.  It is left at the first that fails, so its steps
  need no correction among themselves.
* One tenth is divided by the number of all combinations (Bonferroni).  So
  with more labels, a rule that suits a stratum badly does not hold up the
  others.
* What is more lenient than a proven combination is proven, too.

With probability ``1 - error`` the rules together then reject at most
``max_false_rejection`` of the good documents of every stratum.  Of the
proven combinations, the one that rejects the most bad documents is used,
and of several the most lenient with the most rules.  A stratum with too
few labels to prove anything rejects nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.session import checkpoint_dir

RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / word_chars", [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05]),
    "exclamations": ("n_exclamations / word_chars", [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "repeated_words": ("n_repeat_words / n_words", [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2]),
    "word_length": ("word_chars / n_words", [100, 50, 30, 25, 20, 16, 14]),
}
"""For each rule its measure and its cutoffs from lenient to strict."""

WORD = r"[^\\x20\\x09-\\x0D]+"


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules are made of; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_exclamations``, ``n_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier one) and ``n_repeat_words`` (words in a
    window of three that occurs twice or more in the text).
    """
    names = docs.columns
    d = docs.withColumn("_t", F.coalesce(F.col(text_col), F.lit("")))
    d = d.withColumn("_words", F.expr(f"regexp_extract_all(_t, '{WORD}', 0)")).withColumn(
        "_lines", F.expr(r"filter(split(_t, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"))
    n = "greatest(size(_words) - 2, 0)"
    d = d.withColumn("_h", F.expr(
        f"zip_with(zip_with(slice(_words, 1, {n}), slice(_words, 2, {n}), (a, b) -> xxhash64(a, b)), "
        f"slice(_words, 3, {n}), (ab, c) -> xxhash64(ab, c))"))
    d = d.select(
        *names, F.size("_words").cast("long").alias("n_words"),
        F.expr("aggregate(_words, 0L, (s, w) -> s + length(w))").alias("word_chars"),
        F.expr("length(_t) - length(regexp_replace(_t, '[#*$%&|<>]+', ''))").cast("long").alias("n_symbols"),
        F.expr("length(_t) - length(replace(_t, '!', ''))").cast("long").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.expr("size(_lines) - size(array_distinct(_lines))").cast("long").alias("n_dup_lines"),
        F.expr("if(size(array_distinct(_h)) = size(_h), null, "
               "array_sort(transform(_h, (h, i) -> struct(h, i))))").alias("_sorted"))
    d = d.withColumn("_twin", F.expr(
        "filter(zip_with(_sorted, slice(_sorted, 2, size(_sorted)), "
        "(x, y) -> if(x.h = y.h, struct(x.i as i, y.i as j), null)), z -> z is not null)"))
    d = d.withColumn("_at", F.expr("array_sort(array_union(_twin.i, _twin.j))"))
    covered = ("aggregate(zip_with(_at, slice(_at, 2, size(_at)), "
               "(i, j) -> least(3, coalesce(j - i, 3))), 0L, (s, x) -> s + x)")
    return d.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long"))).drop(
        "_sorted", "_twin", "_at")


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series beyond 7."""
    z = x + 7
    low = F.lit(0.0)
    for i in range(7):
        low = low + F.log(x + i)
    return ((z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z)
            + 1 / (1260 * z * z * z * z * z) - low)


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Exact probability of at most ``k`` of ``n`` at the given share; 1 from its mean on.

    The terms fall from ``k`` down; those after the last one added are
    below the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = (_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
           + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    steps = F.sequence(F.lit(0), F.least(k, 50 + 20 * F.sqrt(k + 1)).cast("int"))
    odds = (1 - share) / share
    total = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * (k - i) / (n - k + i + 1) * odds).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")), lambda s: s["sum"])
    return F.when(k < n * share, F.exp(top) * total).otherwise(F.lit(1.0))


def _rejected(counts: list[Row], label: str) -> tuple[int, np.ndarray]:
    """The number of documents, and how many of them each combination rejects."""
    passed = np.zeros([len(cutoffs) + 1 for _, cutoffs in RULES.values()], np.int64)
    for row in counts:
        passed[tuple(row[rule] for rule in RULES)] += row[label]
    total = int(passed.sum())
    for axis in range(passed.ndim):
        passed = np.flip(np.cumsum(np.flip(passed, axis), axis), axis)
    return total, total - passed


def _best(chance: np.ndarray, bad: np.ndarray, error: float) -> np.ndarray:
    """How many cutoffs of each rule to go down, by the chance of each combination's result."""
    proven = chance <= error / 10 / chance.size
    proven.flat[0] = True  # rejects nothing
    used = [0] * chance.ndim
    for step, axis in sorted((step, axis) for axis, n in enumerate(chance.shape) for step in range(1, n)):
        used[axis] = step
        if chance[tuple(used)] > error * 9 / 10:
            break
        proven[tuple(slice(n + 1) for n in used)] = True
    found = np.argwhere(proven)
    return found[np.lexsort((-found.sum(axis=1), (found > 0).sum(axis=1), bad[proven]))[-1]]


def proven_cutoffs(labelled: DataFrame, stratum: str, label: str = "quality",
                   max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum, cutoffs``: a map from rule to cutoff for each stratum.

    ``labelled`` has the columns of ``measures`` and a label, 1 for good
    and 0 for bad; other rows are left out.  Only counts per stratum and
    combination leave Spark.
    """
    levels = [F.expr(
        f"size(filter(array({', '.join(f'{c}D' for c in cutoffs)}), c -> c > coalesce({measure}, 0)))"
    ).alias(rule) for rule, (measure, cutoffs) in RULES.items()]
    strata: dict[object, list[Row]] = {}
    for row in (labelled.where(F.col(label).isin(0, 1) & (F.col("n_words") > 0))
                .select(F.col(stratum).alias("stratum"), F.col(label).alias("label"), *levels)
                .groupBy("stratum", *RULES)
                .agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"))
                .collect()):
        strata.setdefault(row["stratum"], []).append(row)

    spark = labelled.sparkSession
    results = set()
    for counts in strata.values():
        n, good = _rejected(counts, "good")
        results.update((n, k) for k in np.unique(good).tolist())
    tails = spark.createDataFrame(
        pa.table({"n": pa.array([n for n, _ in results], pa.int64()), "k": pa.array([k for _, k in results], pa.int64())}))
    chances = {(r["n"], r["k"]): r["chance"] for r in tails.select(
        "n", "k", binomial_tail(F.col("k"), F.col("n"), max_false_rejection).alias("chance")).collect()}

    cutoffs = []
    for counts in strata.values():
        n, good = _rejected(counts, "good")
        each, which = np.unique(good, return_inverse=True)
        chance = np.array([chances[n, k] for k in each.tolist()])[which].reshape(good.shape)
        best = _best(chance, _rejected(counts, "bad")[1], error / len(strata))
        cutoffs.append([(rule, float(ladder[n - 1])) for (rule, (_, ladder)), n in zip(RULES.items(), best) if n])
    schema = T.StructType([T.StructField("stratum", labelled.schema[stratum].dataType),
                           T.StructField("cutoffs", T.MapType(T.StringType(), T.DoubleType()))])
    return spark.createDataFrame(pa.table({
        "stratum": pa.array(list(strata)),
        "cutoffs": pa.array(cutoffs, pa.map_(pa.string(), pa.float64()))}), schema).where(F.size("cutoffs") > 0)


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``failed_rules``: the names of the rules that reject a document."""
    c = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    failed = F.array_compact(F.array(*[
        F.when(F.expr(f"n_words > 0 and {measure} >= _cutoffs['{rule}']"), F.lit(rule))
        for rule, (measure, _) in RULES.items()]))
    joined = measured.join(c, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("failed_rules", failed).drop("_stratum", "_cutoffs")


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     stratum: str = "lang") -> DataFrame:
    """Measures and verdict of each row of ``docs``.

    A document fails the base rules if it has fewer than 50 words or more
    than half of them are in repeated windows; ``kept`` is false for those
    and for documents that a proven cutoff rejects.  Null, empty and short
    texts fail the base rules; a null stratum is a stratum of its own.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measures(docs.select(id_col, F.col(stratum).alias("_lang"), "text")).drop("text")
    measured = measured.withColumn("base_failed", F.expr(
        "n_words < 50 or 100 * n_repeat_words > 50 * n_words")).checkpoint()
    known = measured.where("not base_failed").join(labels.select(id_col, "quality"), id_col)
    verdict = judge(measured, proven_cutoffs(known, "_lang"), "_lang")
    return verdict.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_lang")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    found = judged_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/labels.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])
