"""Removal of lines that many documents share, such as menus and licence notes.

Lines are compared by a key: the line without white space at its ends, in
lower case.  Every document lists the digests of its keys with the
positions where they stand.  Counting the documents of each digest gives
the shared lines; one document keeps them, all others drop them by position.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import chunks
from snapdiff.llm.skew import join_groups
from snapdiff.session import checkpoint_dir, free_shuffles

_WHITE_SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Digests of the keys of at least ``min_chars`` characters, with their positions."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.split(b"\n")):
        key = line.strip(_WHITE_SPACE).lower()  # of bytes, so only A to Z change
        # a character takes one to four bytes
        if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
            found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(i)
    return found


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents have, except from the greatest id.

    Returns ``id_col, n_lines, n_dropped, kept_text``, one row per input
    row.  Lines end at a line feed.  Only lines with a key of at least
    ``min_chars`` characters are dropped; the document that keeps a line
    keeps all its repeats.  A null or empty text is one empty line.  Rows
    with the same id should have the same text and count as one document.
    Rows whose id is null neither count nor lose lines.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def find(batches):
        for batch in chunks(batches, "text"):
            keys = [line_keys(t, min_chars) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)),
                 pa.array([key for k in keys for key in k], pa.binary()),
                 pa.array([at for k in keys for at in k.values()], pa.list_(pa.int32()))],
                ["id", "key", "positions"])

    def drop(batches):
        for batch in chunks(batches, "text"):
            kept, dropped = [], []
            for text, positions in zip(batch.column("text").cast(pa.binary()), batch.column("positions")):
                gone = set(positions.as_py() or ())
                text = text.as_py()
                kept.append(b"\n".join([line for i, line in enumerate(text.split(b"\n")) if i not in gone])
                            if gone else text)
                dropped.append(len(gone))
            lines = pc.add(pc.count_substring(batch.column("text"), "\n").cast(pa.int64()), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lines, pa.array(dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_lines", "n_dropped", "kept_text"])

    with free_shuffles(spark):
        found = texts.where("id is not null").mapInArrow(
            find, f"id {id_type}, key binary, positions array<int>").checkpoint()
        shared = (found.select("key", "id").distinct().groupBy("key")
                  .agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
                  .where(F.col("n_docs") >= min_docs).checkpoint())
        gone = (join_groups(found, shared, "key", "n_docs").where("id != keeper").groupBy("id")
                .agg(F.flatten(F.collect_list("positions")).alias("positions")).checkpoint())
    return texts.join(gone, "id", "left").mapInArrow(
        drop, f"`{id_col}` {id_type}, n_lines long, n_dropped long, kept_text string")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, with a digest of the lines that stay."""
    return drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
