"""Passages of a benchmark in documents, found by SimHash windows.

Every window of a document is reduced to a 64-bit SimHash of its shingles.
Window sizes follow the lengths of the benchmark's items: for each item,
the largest size that still fits between two edits if the item and the
passage have a similarity of 0.8.  So an item that a document has, exactly
or nearly so, shares a whole window with it.

Fingerprints up to ``RADIUS`` bits apart are found through an index over
four blocks of 16 bits: such a pair has at least one block in common.
Each find aligns the item with the document, and the weighted similarity
of the shingles of both texts decides.  Shingles that many items of the
benchmark have weigh less; those that only the document has weigh in full.

The benchmark is the query set.  It is taken in blocks of bounded size;
one after another is sent to all tasks and compared with all documents.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import Words, chunks, text_parts
from snapdiff.session import checkpoint_dir

SHINGLE_WORDS = 5
SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 20, 24)
"""Window sizes in words; only those that the items need are used."""
RADIUS = 3
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 8 << 20
"""Most items, and bytes of their texts, compared at once."""


def window_size(words: int) -> int:
    """The window size for an item of so many words.

    At a similarity of 0.8 at most a ninth of its shingles are changed.
    Each changed word within the text costs five of them, one at the end
    only one.
    """
    changed = max(words - SHINGLE_WORDS + 1, 1) // 9
    inner = changed // SHINGLE_WORDS
    unbroken = (words - inner) // (inner + 1) if inner else words - changed
    return max(s for s in SIZES if s <= unbroken)


def fingerprints(words: Words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size the first word and the SimHash of every window.

    Bits are counted over 1, 2, 4, ... shingles in a row, from which the
    counts of any window are added up.
    """
    for shingle in sorted({min(s, SHINGLE_WORDS) for s in sizes}):
        at, h = words.windows(shingle)
        every = np.zeros(len(words.hashes), np.uint64)
        every[at] = h
        sums = [np.unpackbits(every.view(np.uint8).reshape(-1, 8), axis=1)]
        for size in (s for s in sizes if min(s, SHINGLE_WORDS) == shingle):
            n = size - shingle + 1
            while 2 << (len(sums) - 1) <= n:
                half = 1 << (len(sums) - 1)
                sums.append(sums[-1][:-half] + sums[-1][half:])
            ones, start = None, 0
            for i in reversed(range(len(sums))):
                if n >> i & 1:
                    part = sums[i][start:len(words.hashes) - n + 1 + start]
                    ones = part if ones is None else ones + part
                    start += 1 << i
            found = np.packbits(ones > n // 2, axis=1).view(np.uint64).ravel()
            first = words.windows_at(size)
            yield size, first, found[first]


class Items:
    """A block of benchmark items and the index of their windows.

    ``common`` tells how many of all ``total`` items have a shingle, if
    more than one.
    """

    def __init__(self, ids: list, texts: list[str], common: dict[int, int], total: int):
        self.ids = ids
        words = Words(pc.utf8_lower(pa.array(texts, pa.string())))
        text, shingles = words.shingles(SHINGLE_WORDS)
        cut = np.searchsorted(text, np.arange(len(ids) + 1))
        self.counts = [Counter(shingles[a:b].tolist()) for a, b in zip(cut[:-1], cut[1:])]
        self.length = words.counts
        self.longest = int(self.length.max())
        self.common = {s: math.log(1 + total / n) for s, n in common.items()}
        self.rare = math.log(1 + total)
        wanted = np.array([window_size(n) if n else 0 for n in self.length])
        self.sizes = sorted({int(s) for s in wanted if s})
        self.windows = {}
        for size, first, found in fingerprints(words, self.sizes):
            item = words.text_of_word()[first]
            own = wanted[item] == size
            item, first, found = item[own], first[own], found[own]
            index = []
            for block in found.view(np.uint16).reshape(-1, 4).T:
                order = np.argsort(block, kind="stable")
                index.append((order, np.searchsorted(block[order], np.arange((1 << 16) + 1))))
            self.windows[size] = item, first - words.first[item], found, index

    def aligned(self, words: Words) -> set[tuple[int, int, int]]:
        """Text, item and the word at which the item would begin."""
        found: set[tuple[int, int, int]] = set()
        text_of_word = words.text_of_word()
        for size, first, prints in fingerprints(words, self.sizes):
            item, offset, own, index = self.windows[size]
            for block, (order, start) in zip(prints.view(np.uint16).reshape(-1, 4).T, index):
                count = np.diff(start)[block]
                at = np.flatnonzero(count)
                n = count[at]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                window = np.repeat(at, n)
                other = order[np.repeat(start[block[at]], n) + nth]
                near = np.bitwise_count(prints[window] ^ own[other]) <= RADIUS
                window, other = first[window[near]], other[near]
                found.update(zip(text_of_word[window].tolist(), item[other].tolist(),
                                 (window - offset[other]).tolist()))
        return found

    def similarity(self, words: Words, text: int, item: int, start: int) -> float:
        """Weighted Jaccard similarity of an item and the passage from ``start`` on."""
        a = max(start, words.first[text])
        b = min(start + self.length[item], words.first[text + 1])
        size = min(SHINGLE_WORDS, self.length[item])
        at = np.arange(a, b - size + 1)
        passage, own = Counter(words.window_hashes(at, size).tolist()), self.counts[item]
        both = sum(self.common.get(s, self.rare) * n for s, n in (own & passage).items())
        return both / sum((self.common.get(s, self.rare) if s in own else self.rare) * n
                          for s, n in (own | passage).items())


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different shingles of each item, as signed integers."""
    for batch in chunks(batches, "text"):
        text, shingles = Words(pc.utf8_lower(batch.column("text"))).shingles(SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), pa.array(shingles.view(np.int64))],
                                         ["row", "shingle"])


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The different items with words, in blocks of bounded size."""
    items = (benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    shingles = items.select("row", "text").mapInArrow(_item_shingles, "row long, shingle long").distinct()
    common = shingles.groupBy("shingle").count().where("count > 1")
    shared = shingles.join(common, "shingle").groupBy("row").agg(
        F.collect_list(F.struct("shingle", "count")).alias("common"))
    total = items.count()
    ids, texts, size, counts = [], [], 0, {}
    for row in items.join(shared, "row", "left").select("id", "text", "common").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        counts.update((s % (1 << 64), n) for s, n in row[2] or [])
        if len(ids) == BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield Items(ids, texts, counts, total)
            ids, texts, size, counts = [], [], 0, {}
    if ids:
        yield Items(ids, texts, counts, total)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Which documents have which items, with the greatest similarity.

    Returns ``id_col, item_col, similarity, first_word``, one row per
    document and item that are similar enough; ``first_word`` counts from 0.
    Case doesn't matter.  Items with fewer than five words
    are one shingle.  Null and empty texts on either side match nothing.
    Repeated items count once; repeated documents have a row each.  The
    finds are kept below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, similarity double, first_word long"
    stored_type = benchmark.select(item_col).limit(0).toArrow().schema[0].type
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    folder = f"{checkpoint_dir(spark)}/benchmark-passages-{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(folder)

    def compare(shared):
        def run(batches):
            items = shared.value
            for batch in chunks(batches, "text"):
                best, before = {}, 0
                for part, size in text_parts(pc.utf8_lower(batch.column("text")), overlap=items.longest):
                    words = Words(part)
                    own = None if size is None else int(np.searchsorted(words.starts, size))
                    for text, item, start in items.aligned(words):
                        place = start - int(words.first[text])
                        if own is not None and (place >= own or before and place < 0):
                            continue  # another part has the whole passage
                        s = items.similarity(words, text, item, start)
                        if s >= threshold:
                            best[text, item] = max(best.get((text, item), (0, 0)), (s, -before - max(0, place)))
                    before += own or 0
                texts, found = [t for t, _ in best], [i for _, i in best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(texts, pa.int64())),
                     pa.array(items.ids, stored_type).take(pa.array(found, pa.int64())),
                     pa.array([s for s, _ in best.values()], pa.float64()),
                     pa.array([-p for _, p in best.values()], pa.int64())],
                    [id_col, item_col, "similarity", "first_word"])
        return run

    for items in item_blocks(benchmark, item_col, item_text_col):
        shared = spark.sparkContext.broadcast(items)
        texts.mapInArrow(compare(shared), schema).write.mode("append").parquet(folder)
        shared.destroy()
    return spark.read.schema(schema).parquet(folder)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of the benchmark."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"))
