"""Token counts that are computed once per text and tokenizer version.

A stored table maps the digest of a text and the digest of a tokenizer
file to a count.  A run joins its texts' digests to that table, encodes
one copy of each text that is missing, and appends the new counts.  A
changed tokenizer file has another digest, so old counts are never mixed
with new ones.

Texts are normalised before they are digested in the one way that cannot
change a count: a null text is the empty text.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import chunks
from snapdiff.session import dataset_store

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing was stored yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model_path: str, cache_path: str,
                 text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text as a SentencePiece model counts them.

    Begin, end and other added tokens don't count.  ``model_path`` is read
    by the calling process; ``cache_path`` is a folder that all executors
    share.  Counts are appended to it before this function returns, so a
    stopped run repeats at most the texts of that run.  Two runs at once
    may both store a count, which does no harm.  Every row is returned,
    repeated ones included; a null or empty text has no tokens.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    shared_model = spark.sparkContext.broadcast(model)

    def encode(batches):
        import sentencepiece
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared_model.value)
        for batch in chunks(batches, "text"):
            counts = [len(ids) for ids in processor.encode(batch.column("text").to_pylist(),
                                                           num_threads=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"),
                 pa.array(counts, pa.int64())], ["tokenizer", "digest", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    digested = docs.withColumn("_digest", F.unhex(F.sha2(text, 256)))
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    missing = (docs.select(F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
               .join(known.select("digest"), "digest", "left_anti").dropDuplicates(["digest"]))
    missing.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias(count_col)))
    return digested.drop(count_col).join(counts, "_digest", "left").drop("_digest")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder named
    by the environment variable TOKENIZER_DIR.  The counts are kept in the
    store of the input folder.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, model_path, f"{dataset_store(spark, data_dir)}/token_counts")
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
