"""The best documents for each query by their words, found in buckets of vector length.

A document is a vector of impacts, one per term: the more often it has the
term for its length, the greater.  A query is a vector of term weights, and
the score is their inner product.

1. Documents are ordered by the length of their vectors and cut into
   buckets.  The product of both lengths bounds a score (Cauchy-Schwarz), so
   a query passes over buckets that cannot reach its k best so far.
2. Inside a bucket, only documents with one of the query's heaviest terms
   can reach them: as many terms as it takes until the others are too
   light.  The impacts of these terms and the length of the rest of a
   vector bound its score more closely.
3. What is left is scored exactly, in integers.

Each task first searches its buckets of longest vectors.  The k-th best
scores found there hold for all tasks when they search the others.

Queries are taken in blocks of bounded size.  Only terms that a block has
are kept of each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.arrays import Words, byte_set, chunks, text_parts
from snapdiff.session import checkpoint_dir

BLOCK_ITEMS, BLOCK_BYTES = 20_000, 8 << 20
"""Most queries, and bytes of their texts, searched at once."""
BUCKET = 1024
"""Documents in a bucket."""

_OUTSIDE = byte_set(b for b in range(0x80) if not chr(b).isalnum())


@dataclass
class Queries:
    """A block of queries.

    ``terms`` holds the hashes of all their terms in ascending order.  Terms
    are named by their place in it.  ``own[q]`` has the terms of query q, and
    once ``weigh`` was called, the heaviest ones come first, ``weight[q]``
    has their weights and ``tail[q][i]`` the length of the vector of all
    weights from the i-th on.
    """

    ids: pa.Array
    terms: np.ndarray
    own: list[np.ndarray]
    weight: list[np.ndarray] = field(default_factory=list)
    tail: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        words = Words(texts, lower=True, outside=_OUTSIDE)
        terms, place = np.unique(words.hashes, return_inverse=True)
        return cls(ids, terms, [np.unique(place[a:b]) for a, b in zip(words.first[:-1], words.first[1:])])

    def weigh(self, weights: np.ndarray) -> None:
        for i, own in enumerate(self.own):
            self.own[i] = own = own[np.argsort(-weights[own], kind="stable")]
            self.weight.append(weights[own])
            squares = np.append(weights[own].astype(float) ** 2, 0)
            self.tail.append(np.sqrt(np.cumsum(squares[::-1])[::-1]))


def query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size."""
    id_type = items.select(id_col).limit(0).toArrow().schema.field(0).type
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if len(ids) == BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield Queries.of(pa.array(ids, id_type), pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield Queries.of(pa.array(ids, id_type), pa.array(texts, pa.string()))


def term_vectors(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id, n_terms, terms, counts`` of each text: the number of all its terms,
    and how often it has each of the given ones."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms = shared.value
        for batch in chunks(batches, "text"):
            n_terms, found, times = np.zeros(batch.num_rows, np.int64), [], []
            for part, _ in text_parts(batch.column("text"), _OUTSIDE):
                words = Words(part, lower=True, outside=_OUTSIDE)
                n_terms += words.counts
                place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[place] == words.hashes
                pairs, n = np.unique(words.text_of_word()[known] * len(terms) + place[known], return_counts=True)
                found.append(pairs)
                times.append(n)
            pairs, back = np.unique(np.concatenate(found), return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, back, np.concatenate(times))
            cut = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_terms),
                 pa.ListArray.from_arrays(cut, pa.array(pairs % len(terms), pa.int32())),
                 pa.ListArray.from_arrays(cut, pa.array(n))], ["id", "n_terms", "terms", "counts"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {id_type}, n_terms long, terms array<int>, counts array<long>")


class Bucket:
    """Some documents, as the impacts of their terms in order of documents."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, length: np.ndarray, n_terms: int):
        self.length = length
        self.first = np.searchsorted(doc, np.arange(len(length) + 1))
        self.term, self.impact = term, impact
        by_term = np.argsort(term, kind="stable")
        self.doc_by_term, self.impact_by_term = doc[by_term], impact[by_term]
        self.start = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.weight = np.zeros(n_terms, np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, tail: np.ndarray, least: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of at least ``least``, and maybe others, with their scores."""
        reach = least * (1 - 1e-9)  # bounds are rounded
        heavy = int(np.count_nonzero(tail[:-1] * self.length[0] >= reach))
        if not heavy:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.concatenate([np.arange(self.start[t], self.start[t + 1]) for t in terms[:heavy]])
        weight = np.repeat(weights[:heavy], self.start[terms[:heavy] + 1] - self.start[terms[:heavy]])
        doc, impact, n = self.doc_by_term[at], self.impact_by_term[at].astype(float), len(self.length)
        score, squares = np.bincount(doc, weight * impact, n), np.bincount(doc, impact ** 2, n)
        bound = score + tail[heavy] * np.sqrt(np.maximum(self.length ** 2 * (1 + 1e-9) - squares, 0))
        near = np.flatnonzero((squares > 0) & (bound >= reach))
        size = self.first[near + 1] - self.first[near]
        begin = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.first[near] - begin, size)
        self.weight[terms] = weights
        exact = np.add.reduceat(self.weight[self.term[at]] * self.impact[at], begin) if len(near) else begin
        self.weight[terms] = 0
        return near, exact


def _best(found: pa.Table, k: int) -> pa.Table:
    """The k rows with the greatest scores, equal ones by ascending id."""
    return found.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, k)


def search(vectors: DataFrame, queries: Broadcast, k: int, least: np.ndarray, longest: bool) -> DataFrame:
    """``item, id, score`` of the best documents for each query, found task by task.

    ``least`` has a score for each query, 1 at least, that its k best
    documents reach.
    ``longest`` tells whether to search the first bucket or all others of
    the rows that come together.
    """
    def run(batches):
        block, reached = queries.value, least.copy()
        best: dict[int, pa.Table] = {}
        for batch in batches:
            n = batch.num_rows
            terms, counts = batch.column("terms"), batch.column("counts")
            doc = np.repeat(np.arange(n), terms.value_lengths().to_numpy())
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            impact = 1_000_000_000 * count // (1000 * count + 8 * batch.column("m").to_numpy()[doc])
            length = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, n))
            order = np.argsort(-length, kind="stable")
            order = order[:np.count_nonzero(length)]
            rank = np.full(n, n)
            rank[order] = np.arange(len(order))
            at = np.argsort(rank[doc], kind="stable")
            doc, term, impact = rank[doc][at], term[at], impact[at]
            starts = range(0, len(order), BUCKET)
            for start in starts[:1] if longest else starts[1:]:
                a, b = np.searchsorted(doc, [start, start + BUCKET])
                docs = order[start:start + BUCKET]
                bucket = Bucket(doc[a:b] - start, term[a:b], impact[a:b], length[docs], len(block.terms))
                for item, own in enumerate(block.own):
                    if not len(own):
                        continue
                    near, score = bucket.search(own, block.weight[item], block.tail[item], reached[item])
                    good = score >= reached[item]
                    if not good.any():
                        continue
                    found = pa.table({"id": batch.column("id").take(pa.array(docs[near[good]])),
                                      "score": score[good]})
                    best[item] = _best(pa.concat_tables([best[item], found]) if item in best else found, k)
                    if len(best[item]) == k:
                        reached[item] = max(reached[item], best[item]["score"][-1].as_py())
        for item, found in best.items():
            found = found.append_column("item", pa.array(np.full(len(found), item, np.int32)))
            yield from found.select(["item", "id", "score"]).to_batches()

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "m", "terms", "counts").mapInArrow(run, f"item int, id {id_type}, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item.

    Returns ``item_col, rank, id_col, score``; equal scores are ranked by
    ascending id.  Terms are runs of letters and digits, where every
    character beyond ASCII counts as a letter and case from A to Z doesn't
    matter.  An item's terms count once each, by their weight: the rarer in
    the documents, the greater.  Documents without any of them are not
    ranked, so an item may have fewer than ``k`` rows or none.  Null and
    empty texts have no terms.  Repeated rows are ranked one by one.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    item_type = items.schema[item_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{item_col}` {item_type}, rank int, `{id_col}` {id_type}, score long")
    for block in query_blocks(items, item_col, item_text_col):
        if not len(block.terms):
            continue
        vectors = term_vectors(texts, block.terms).checkpoint()
        some, all_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not some:
            continue
        have = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(block.terms), np.int64)
        weights[have["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in have["count"].to_pylist()]
        block.weigh(weights)
        queries = spark.sparkContext.broadcast(block)
        vectors = vectors.withColumn("m", F.expr(
            f"10 + (90 * cast(n_terms as decimal(38,0)) * {some}) div {all_terms}"))

        least = np.ones(len(block.own), np.int64)
        first = _ranked(search(vectors, queries, k, least, longest=True), k)
        reached = first.where(F.col("rank") == k).toArrow()
        least[reached["item"].to_numpy()] = reached["score"].to_numpy()
        found = _ranked(first.drop("rank").unionByName(search(vectors, queries, k, least, longest=False)), k)
        queries.unpersist()
        result = result.unionByName(_named(found, block.ids, item_col, item_type).select(
            item_col, "rank", F.col("id").alias(id_col), "score"))
    return result


def _named(found: DataFrame, ids: pa.Array, item_col: str, item_type: str) -> DataFrame:
    """Replace the places of items in their block by their ids."""
    def name(batches):
        for batch in batches:
            columns = {c: batch.column(c) for c in batch.schema.names if c != "item"}
            yield pa.RecordBatch.from_pydict({item_col: ids.take(batch.column("item")), **columns})

    rest = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "item")
    return found.mapInArrow(name, f"`{item_col}` {item_type}, {rest}")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
