"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that
the stage before it kept, and returns a DataFrame.  ``run`` writes every
stage's result as Parquet below the session's checkpoint folder and reads
it back for the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.bpe import encode_texts
from snapdiff.llm.decontamination import find_benchmark_passages
from snapdiff.llm.near_duplicates import near_duplicate_groups
from snapdiff.llm.quality import judged_documents
from snapdiff.llm.secrets import find_secrets, mask_secrets
from snapdiff.session import checkpoint_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``rejected``; a null id stays."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _without(docs, judged_documents(docs, labels).where(~F.col("kept")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where(~F.col("kept")))


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_passages(docs, benchmark))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    masked = mask_secrets(docs, find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, tokenizer).select(
        "doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_distinct),
          ("benchmark decontamination", keep_clean_of_benchmark), ("secrets", hide_secrets),
          ("token ids", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
