"""Near-duplicate documents: banded MinHash with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their sets of
k-word shingles reaches a threshold; a group of duplicates is a connected
component of these links.

1. Every document gets MinHash values.  Documents with equal shingle sets
   are one class from here on, however many copies there are.
2. Classes that agree on all values of a band share a bucket.
3. The first turns compare the members of each bucket with one pivot
   only, which joins most of a large group at a cost linear in its size.
   Each part found so far joins one part of lower rank, so that the joins
   of a turn form trees, whose roots name the parts of the next turn.
4. The last turn compares what is left: each member outside the largest
   part of its bucket with all members of other parts.

A comparison looks at one batch of signature values after another.  After
each batch the posterior probability that the similarity reaches the
threshold, given the matches so far and a uniform prior, must be above
``miss``, or the pair is dropped.  A small parity map of each set then
gives a lower bound of the number of shingles that only one of the two has,
which drops most pairs just below the threshold and never a similar one.
Survivors are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import Words, chunks, mix
from snapdiff.operators.components import link_components
from snapdiff.session import checkpoint_dir, free_shuffles

BANDS, ROWS = 32, 5
"""A pair with similarity 0.8 shares no band with probability 3e-6."""
HASHES = 1024
"""One bit of each MinHash value is kept for comparisons."""
PARITY_BITS = 1024
PIVOT_TURNS = 2
BATCHES = 4

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(
    0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _min_hashes(values: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of 64-bit values."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(values), 256):
        block = values[i:i + 256, None] * _MULTIPLIERS
        np.minimum(least, block.min(axis=0), out=least)
    return least


def _parities(values: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` cells whether an odd number of values falls into it.

    Values that two sets share cancel out, so the maps of the sets differ in
    no more bits than there are values in only one of them.
    """
    cells = mix(values) % np.uint64(PARITY_BITS)
    return np.bincount(cells.astype(np.int64), minlength=PARITY_BITS) & 1


def _sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    text, h = Words(batch.column("text"), lower=True).shingles(shingle_words)
    cut = np.searchsorted(text, np.arange(batch.num_rows + 1))
    for a, b in zip(cut[:-1], cut[1:]):
        yield np.unique(h[a:b])


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array of 64-bit values as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
        pa.array(rows.view(np.int64).ravel()))


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b, bands, bits, parities`` of each row ``id, text``.

    ``set_a`` and ``set_b`` identify the shingle set.
    """
    def sign(batches):
        for batch in chunks(batches, "text"):
            sizes, keys, least, parities = [], [], [], []
            for s in _sets(batch, shingle_words):
                sizes.append(len(s))
                keys.append((np.bitwise_xor.reduce(s), s.sum(dtype=np.uint64)))
                least.append(_min_hashes(s))
                parities.append(_parities(s))
            least = np.array(least)
            used = least[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
            weights = _MULTIPLIERS[:ROWS]
            bands = (used * weights).sum(axis=2, dtype=np.uint64)
            bits = np.packbits((least >> np.uint64(40)).astype(np.uint8) & 1, axis=1).view(np.uint64)
            parities = np.packbits(np.array(parities, np.uint8), axis=1).view(np.uint64)
            keys = np.array(keys, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 pa.array(keys[:, 0].view(np.int64) if len(keys) else [], pa.int64()),
                 pa.array(np.ascontiguousarray(keys[:, 1]).view(np.int64), pa.int64()),
                 _lists(bands), _lists(bits), _lists(parities)],
                ["id", "n_shingles", "set_a", "set_b", "bands", "bits", "parities"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, n_shingles long, set_a long, set_b long, "
                                 "bands array<long>, bits array<long>, parities array<long>")


def least_matches(n: int, threshold: float, miss: float) -> int:
    """The fewest matches of ``n`` bits for which the similarity may still
    reach the threshold with a posterior probability above ``miss``.

    A bit matches if its values do, and else in half of all cases.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    match = (1 + grid) / 2
    for m in range(n + 1):
        log = m * np.log(match) + (n - m) * np.log1p(-match)
        weight = np.exp(log - log.max())
        if weight[grid >= threshold].sum() > miss * weight.sum():
            return m
    return n


def _unequal_bits(a: Column, b: Column, bits: int) -> Column:
    """The number of the first ``bits`` bits in which two arrays of 64-bit values differ."""
    return reduce(Column.__add__, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64)))


def _may_be_similar(a: str, b: str, threshold: float, miss: float) -> Column:
    """Whether a pair of structs ``n_shingles, bits, parities`` passes every
    batch of signature bits, and the bound that the parity maps give."""
    passed = F.lit(True)
    for batch in range(1, BATCHES + 1):
        n = HASHES // BATCHES * batch
        unequal = _unequal_bits(F.col(f"{a}.bits"), F.col(f"{b}.bits"), n)
        passed = passed & (unequal <= n - least_matches(n, threshold, miss))
    percent = math.ceil(threshold * 100)
    in_one = _unequal_bits(F.col(f"{a}.parities"), F.col(f"{b}.parities"), PARITY_BITS)
    both_sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return passed & (in_one * (100 + percent) <= both_sizes * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` in which the full sets of ``a`` and ``b`` are similar enough."""
    percent = math.ceil(threshold * 100)
    pairs_schema = pairs.schema

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(pairs_schema.names).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("id").alias("a"), F.col("set").alias("set_of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("set").alias("set_of_b"))
    return pairs.join(a, "a").join(b, "b").select(
        *pairs.columns, "set_of_a", "set_of_b").mapInArrow(verify, pairs_schema)


def _roots(parents: DataFrame) -> DataFrame:
    """``part, root`` for trees given as ``part, parent``.

    Each step doubles the distance that every part has gone up its tree.
    """
    parents = parents.checkpoint()
    while True:
        above = parents.select(F.col("part").alias("parent"), F.col("parent").alias("above"))
        parents = parents.select("part", "parent").join(above, "parent", "left").select(
            "part", F.coalesce("above", "parent").alias("parent"),
            F.col("above").isNotNull().alias("moved")).checkpoint()
        if parents.where("moved").isEmpty():
            return parents.select("part", F.col("parent").alias("root"))


def _renamed(parts: DataFrame, names: DataFrame) -> DataFrame:
    """``id, part`` with each part replaced by its name in ``part, name``, if it has one."""
    part, name = names.columns
    return parts.join(names.withColumnRenamed(part, "part"), "part", "left").select(
        "id", F.coalesce(name, "part").alias("part")).checkpoint()


def _components(texts: DataFrame, first: DataFrame, shingle_words: int, threshold: float,
                miss: float) -> DataFrame:
    """``id, component`` of the signed texts ``first`` that share a bucket with others."""
    member = first.select("id", F.posexplode("bands").alias("band", "key"))
    shared = member.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    member = member.join(shared, ["band", "key"]).checkpoint()
    candidates = member.select("id").distinct().checkpoint()
    sketches = first.join(candidates, "id", "left_semi").select(
        "id", "bands", F.struct("n_shingles", "bits", "parities").alias("sketch")).checkpoint()

    def shingle_sets(batches):
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.tobytes() for s in _sets(batch, shingle_words)],
                                              pa.binary())], ["id", "set"])

    id_type = texts.schema["id"].dataType.simpleString()
    sets = (texts.join(candidates, "id", "left_semi")
            .mapInArrow(shingle_sets, f"id {id_type}, set binary")
            .dropDuplicates(["id"]).checkpoint())

    parts = candidates.withColumn("part", F.col("id"))
    for turn in range(PIVOT_TURNS):
        placed = member.join(parts, "id")
        rank = F.struct(F.xxhash64("part", F.lit(turn)), "part", F.xxhash64("id", F.lit(turn)))
        pivots = placed.groupBy("band", "key").agg(
            F.min("part").alias("low"), F.max("part").alias("high"),
            F.min_by(F.struct("id", "part"), rank).alias("pivot")).where("low < high")
        pairs = (placed.join(pivots, ["band", "key"]).where("part != pivot.part")
                 .select(F.col("id").alias("a"), F.col("pivot.id").alias("b"), "part",
                         F.col("pivot.part").alias("parent")).distinct()
                 .join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
                 .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
                 .where(_may_be_similar("x", "y", threshold, miss)))
        likeliest = F.min_by(F.struct("b", "part", "parent"),
                             _unequal_bits(F.col("x.bits"), F.col("y.bits"), HASHES))
        pairs = pairs.groupBy("a").agg(likeliest.alias("to")).select("a", "to.*")
        parents = _verified(pairs, sets, threshold).groupBy("part").agg(
            F.min_by("parent", F.xxhash64("parent", F.lit(turn))).alias("parent"))
        parts = _renamed(parts, _roots(parents))

    placed = member.join(parts, "id")
    mixed = placed.groupBy("band", "key", "part").agg(F.count("*").alias("n")).groupBy("band", "key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"),
        F.max_by("part", F.struct("n", "part")).alias("largest")).where("low < high")
    placed = placed.join(mixed.select("band", "key", "largest"), ["band", "key"]).join(sketches, "id")
    x, y = placed.where("part != largest").alias("x"), placed.alias("y")
    once = F.expr("y.part = y.largest or x.part < y.part")
    earlier = F.expr("exists(slice(zip_with(x.bands, y.bands, (p, q) -> p = q), "
                     "1, x.band), same -> same)")
    pairs = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key"))
                    & (F.col("x.part") != F.col("y.part")) & once
                    & _may_be_similar("x.sketch", "y.sketch", threshold, miss) & ~earlier)
             .select(F.col("x.part").alias("part_of_a"), F.col("y.part").alias("part_of_b"),
                     F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    parts = _renamed(parts, link_components(_verified(pairs, sets, threshold)))
    least = parts.groupBy("part").agg(F.min("id").alias("component"))
    return parts.join(least, "part").select("id", "component")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, threshold: float = 0.8,
                          miss: float = 1e-3) -> DataFrame:
    """Group documents by similar word shingles.

    Returns ``id_col, n_shingles, component_id, kept``: one row per input
    row, where ``component_id`` is the least id of the group and ``kept``
    marks that document.  Words are lower-cased from A to Z.  A text with
    fewer than ``shingle_words`` words is one shingle; a null or empty one
    has no shingles and is in a group of its own.  Rows with the same id
    should have the same text and are one document.  A row whose id is null
    belongs to no group: its component is null and it is kept.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    same = ["n_shingles", "set_a", "set_b"]
    with free_shuffles(spark):
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        signed = signatures(texts, shingle_words).checkpoint()
        some = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        classes = some.groupBy(same).agg(F.min("id").alias("class")).checkpoint()
        first = (some.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
                 .dropDuplicates(["id"]))
        components = _components(texts, first, shingle_words, threshold, miss).checkpoint()
    groups = classes.join(components.withColumnRenamed("id", "class"), "class", "left").select(
        *same, F.coalesce("component", "class").alias("least"))
    return (signed.select("id", *same).join(groups, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def duplicate_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 shingle_words=2)
