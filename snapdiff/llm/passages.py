"""Removal of passages that an earlier document has already.

A passage of ``window`` words is removed where a document with a smaller
id also has it.  Windows are found level by level, each twice as long as
the one before, and only windows that are repeated at one length are
extended to the next:

* At the first level, half of ``window``, it is enough to look at a sample:
  of all short windows inside a full one, the one with the least hash.
  Equal full windows have it in common, so none is missed.
* At the full length, only windows around a repeated short one are left.

Documents with the same words are one text throughout; the copies lose all
words that a full window covers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import Words, chunks
from snapdiff.llm.skew import join_groups
from snapdiff.session import checkpoint_dir, free_shuffles

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row, by doubling."""
    have = 1
    while have * 2 <= size:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (size - have)], values[size - have:])


def _samples(words: Words, window: int, repeated: np.ndarray | None = None):
    """The sampled short windows, or the full windows around repeated ones.

    Without ``repeated``: the first word and hash of each sampled short
    window.  With it (a mark for each word at which a repeated sample
    starts): the first word of each full window whose sample is repeated.
    """
    half = (window + 1) // 2
    span = window - half + 1
    at, h = words.windows(half)
    short = np.full(len(words.hashes), _TOP)
    short[at] = h
    full = words.windows_at(window)
    if not len(full):
        return (full, full.astype(np.uint64)) if repeated is None else full
    least = sliding_least(short, span)
    if repeated is not None:
        return full[sliding_least(np.where(repeated, short, _TOP), span)[full] == least[full]]
    chosen = np.zeros(len(short) + span, np.uint64)
    chosen[full + span - 1] = least[full]
    greatest = ~sliding_least(~chosen, span)[:len(short)]
    sampled = np.flatnonzero(greatest == short)
    return sampled, short[sampled]


def _long(values) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 50) -> DataFrame:
    """Cut passages of ``window`` or more words that a smaller id has, too.

    Returns ``id_col, n_words, n_removed, kept_text``, one row per id, where
    ``kept_text`` has the remaining words with one space between them.
    Whether a window is repeated is judged on the input, not on what other
    removals leave.  Null, empty and shorter texts lose nothing.  Rows with
    the same id should have the same text and count as one document; rows
    whose id is null are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def sample(batches):
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            at, h = _samples(words, window)
            text = words.text_of_word()[at]
            keys = np.array([hashlib.blake2b(memoryview(words.hashes[a:b]), digest_size=8).digest()
                             for a, b in zip(words.first[:-1], words.first[1:])], "S8")
            keys = np.frombuffer(keys.tobytes(), np.int64)
            cut = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _long(keys), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(cut), _long(h)),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array((at - words.first[text]).astype(np.int32)))],
                ["id", "words_key", "n_words", "hashes", "starts"])

    def repeated(windows: DataFrame, n_windows: int) -> DataFrame:
        """The windows that several documents have, with the least of their ids."""
        groups = (windows.groupBy("h").agg(F.min("id").alias("least"), F.max("id").alias("greatest"),
                                           F.count("*").alias("n"))
                  .where("least < greatest").select("h", "least", "n").checkpoint())
        return join_groups(windows, groups, "h", "n", n_windows)

    def extend(batches):
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            starts = batch.column("starts")
            lengths = np.diff(starts.offsets.to_numpy())
            mark = np.zeros(len(words.hashes), bool)
            mark[starts.flatten().to_numpy() + np.repeat(words.first[:-1], lengths)] = True
            at = _samples(words, window, mark)
            text = words.text_of_word()[at]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), _long(words.window_hashes(at, window)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["id", "h", "start"])

    def remove(batches):
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            removed, kept = [], []
            for i, cuts in enumerate(batch.column("cuts").to_pylist()):
                a, n = words.first[i], words.counts[i]
                covered = np.zeros(n + 1, np.int32)
                if cuts == [-1]:
                    covered[0] = 1
                elif cuts:
                    np.add.at(covered, cuts, 1)
                    np.add.at(covered, np.array(cuts) + window, -1)
                stay = a + np.flatnonzero(np.cumsum(covered)[:n] == 0)
                data = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes()
                first = words.offsets[i]
                removed.append(n - len(stay))
                kept.append(b" ".join([data[s:e] for s, e in zip(
                    (words.starts[stay] - first).tolist(), (words.ends[stay] - first).tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept_text"])

    with free_shuffles(spark):
        sampled = texts.mapInArrow(sample, f"id {id_type}, words_key long, n_words long, "
                                           "hashes array<long>, starts array<int>").checkpoint()
        same = ["words_key", "n_words"]
        firsts = (sampled.where(F.col("n_words") >= window).groupBy(same)
                  .agg(F.min("id").alias("first")).checkpoint())
        originals = sampled.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

        short = originals.select("id", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
            "id", F.col("w.hashes").alias("h"), F.col("w.starts").alias("start"))
        n_short = sampled.agg(F.sum(F.size("hashes"))).first()[0] or 0
        marks = repeated(short, n_short).groupBy("id").agg(F.collect_list("start").alias("starts")).checkpoint()
        full = texts.join(marks, "id").mapInArrow(extend, f"id {id_type}, h long, start int").checkpoint()
        cuts = (repeated(full, full.count()).where("least < id").groupBy("id")
                .agg(F.collect_set("start").alias("cuts")))
        copies = (sampled.select("id", *same).join(firsts, same).where("first < id")
                  .select("id", F.array(F.lit(-1)).alias("cuts")))
        gone = cuts.unionByName(copies).checkpoint()
    return (texts.join(gone, "id", "left").dropDuplicates(["id"])
            .mapInArrow(remove, f"`{id_col}` {id_type}, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed per document, with a digest of the kept text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
