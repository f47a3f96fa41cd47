"""Phrases whose words go together more often than by chance.

Counting every phrase of up to five words would take a row for each.
Instead, every word of the corpus yields one row: the longest phrase that
begins with it and may be frequent.  In *prefix order*, the rows that begin
with the same words stand together, so that one walk over the sorted
stream gives the counts of phrases of all lengths.  The frequent phrases
are then merged with themselves, once in prefix order and once in suffix
order, for the counts of their parts and of their extensions.

What may be frequent is known from a first pass, which counts hashes of
words and of pairs of words.  Those that are frequent set a bit in a map of
fixed size.  Hashes that fall together keep some rare phrases in the
stream, but never drop a frequent one, and all counts that are returned are
taken from the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.arrays import Words, byte_set, chunks, mix, text_parts
from snapdiff.llm.skew import join_groups
from snapdiff.session import checkpoint_dir, free_shuffles

MAP_BITS = 26
"""The map of frequent hashes has 2**26 bits, or 8 MB."""
HELD_HASHES = 1 << 22
"""Hashes that a task holds before it counts them."""
ROWS = 1 << 16

_BREAKS = byte_set(b".,;:!?\n\v\f\r")
_OUTSIDE = _BREAKS | byte_set(b" \t")


def _cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the map: the number of the 64-bit value, and the bit in it."""
    cell = keys >> np.uint64(64 - MAP_BITS)
    return (cell >> np.uint64(6)).astype(np.int64), cell & np.uint64(63)


class Pieces:
    """The words of some texts, with keys of every word and pair of words.

    ``joined`` marks the words that are followed by another one in the same
    piece of text.  Keys depend on the language, too.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words = words = Words(texts, lower=True, outside=_OUTSIDE)
        self.text = words.text_of_word()
        piece = np.cumsum(_BREAKS[words.data])[words.starts] if len(words.starts) else words.starts
        self.joined = np.zeros(len(piece), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.lang = Words(langs, outside=byte_set(b"")).hashes[self.text]
        self.single = mix(words.hashes ^ self.lang)
        self.pair = mix(self.single + np.append(words.hashes[1:], words.hashes[:1]))

    def longest(self, frequent: np.ndarray, most_words: int) -> np.ndarray:
        """Number of words in the longest phrase from each word on that may be frequent."""
        def marked(keys):
            place, bit = _cells(keys)
            return (frequent[place] >> bit & np.uint64(1)).astype(bool)

        known, on = marked(self.single), self.joined & marked(self.pair)
        length = known.astype(np.int64)
        for _ in range(most_words - 1):
            length = known * (1 + on * np.append(length[1:], 0))
        return length

    def phrases(self, at: np.ndarray, length: np.ndarray) -> pa.Array:
        """The phrases that begin at some words, with one space between words."""
        words = self.words
        size = words.ends - words.starts
        begin = np.append(0, np.cumsum(size + 1))
        flat, inside = np.full(begin[-1], 0x20, np.uint8), np.ones(begin[-1], bool)
        inside[begin[1:] - 1] = False
        flat[inside] = words.data[~_OUTSIDE[words.data]]
        bytes_of = np.where(length > 0, begin[at + length] - begin[at] - 1, 0)
        offsets = np.append(0, np.cumsum(bytes_of))
        taken = np.arange(offsets[-1]) + np.repeat(begin[at] - offsets[:-1], bytes_of)
        return pa.Array.from_buffers(pa.large_string(), len(at), [
            None, pa.py_buffer(offsets), pa.py_buffer(flat[taken])]).cast(pa.string())


def _pieces(batches, most_words: int) -> Iterator[tuple[Pieces, np.ndarray, pa.Array]]:
    """Pieces of the texts, marks of the words to count, and the languages."""
    for batch in chunks(batches, "text"):
        for texts, own in text_parts(batch.column("text"), _OUTSIDE, most_words - 1):
            pieces = Pieces(texts, batch.column("lang"))
            counted = np.ones(len(pieces.text), bool) if own is None else pieces.words.starts < own
            yield pieces, counted, batch.column("lang")


def frequent_map(texts: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for every word and pair found at least ``least`` times in a language."""
    def count(held):
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        table = pa.table({"key": keys.view(np.int64), "n": n.astype(np.int64)})
        return table.to_batches(max_chunksize=ROWS)

    def keys(batches):
        held, size = [], 0
        for pieces, counted, _ in _pieces(batches, 2):
            held += [pieces.single[counted], pieces.pair[counted & pieces.joined]]
            size += len(held[-2]) + len(held[-1])
            if size > HELD_HASHES:
                yield from count(held)
                held, size = [], 0
        if held:
            yield from count(held)

    cell = F.shiftrightunsigned("key", 64 - MAP_BITS)
    found = (texts.mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least)
             .groupBy(F.shiftright(cell, 6).alias("place"))
             .agg(F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(key, {64 - MAP_BITS}) & 63)))").alias("bits"))
             .toArrow())
    marks = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def frequent_phrases(texts: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang, words, n`` of every phrase found at least ``least`` times.

    The phrase without words stands before every word, so its count is the
    number of all words of the language.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_map(texts, least))

    def begin(batches):
        for pieces, counted, lang in _pieces(batches, most_words):
            length = pieces.longest(frequent.value, most_words)
            at = np.flatnonzero(counted)
            key = mix(pieces.words.window_hashes(at, length[at]) ^ pieces.lang[at])
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(pieces.text[at])), pieces.phrases(at, length[at]),
                 pa.array(n.astype(np.int64))], ["lang", "phrase", "n"])

    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    stream = (texts.mapInArrow(begin, "lang string, phrase string, n long").groupBy("lang", "phrase")
              .agg(F.sum("n").alias("n")).select("lang", words.alias("words"), "n").checkpoint())
    frequent.unpersist()

    def walk(batches):
        """Sums over the rows that begin with the same words.

        Only a sum at either end of a batch may go on elsewhere; any other
        must be great enough by itself.
        """
        for batch in batches:
            n, lists = batch.column("n").to_numpy(), batch.column("words")
            size, offsets = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()
            codes = lists.values.dictionary_encode().indices.to_numpy()
            lang = batch.column("lang").dictionary_encode().indices.to_numpy()
            new = np.append(True, lang[1:] != lang[:-1])
            for k in range(most_words + 1):
                if k:
                    word = np.full(len(n), -1)
                    word[size >= k] = codes[offsets[:-1][size >= k] + k - 1]
                    new = new | np.append(True, word[1:] != word[:-1])
                start = np.flatnonzero(new)
                total = np.add.reduceat(n, start)
                keep = total >= least
                keep[[0, -1]] = True
                start, total = start[keep & (size[start] >= k)], total[keep & (size[start] >= k)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(start)), lists.take(pa.array(start)),
                     pa.array(np.full(len(start), k, np.int32)), pa.array(total)], ["lang", "words", "k", "n"])

    in_order = stream.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    return (in_order.mapInArrow(walk, "lang string, words array<string>, k int, n long")
            .groupBy("lang", F.expr("slice(words, 1, k)").alias("words")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 5,
                 least: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language that stand out most.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the
    phrase, ``n`` all words of the language, ``l`` and ``r`` the parts left
    and right of the weakest cut, and ``score`` is 1000 * a * n / (l * r),
    rounded down.  Words are separated by spaces and tabs; phrases don't
    reach over line ends or the marks ``. , ; : ! ?``.  Case from A to Z
    doesn't matter.  A phrase is left out if at least ``absorbed_percent``
    of its finds are part of the same longer one.  Null texts have no words
    and a null language is ``und``.  Repeated rows count again.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size, exact = F.size("words"), "decimal(38,0)"
    with free_shuffles(spark):
        counted = frequent_phrases(texts, most_words, least).checkpoint()

        def counts(name: str, n: str) -> DataFrame:
            return counted.select("lang", F.array_join("words", " ").alias(name), F.col("n").alias(n)).hint("merge")

        longer = (counted.where(size > 2)
                  .select("lang", "n", F.explode(F.expr("array(slice(words, 1, size(words) - 1), "
                                                        "slice(words, 2, size(words) - 1))")).alias("words"))
                  .groupBy("lang", "words").agg(F.max("n").alias("most")))
        phrases = (counted.where(size > 1).withColumnRenamed("n", "a").join(longer, ["lang", "words"], "left")
                   .where(F.coalesce(100 * F.col("most") < absorbed_percent * F.col("a"), F.lit(True)))
                   .drop("most").checkpoint())
        totals = phrases.groupBy("lang").agg(F.count("*").alias("n_phrases")).join(
            counted.where(size == 0).select("lang", "n"), "lang").checkpoint()
        cuts = (join_groups(phrases, totals, "lang", "n_phrases")
                .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
                .withColumn("left", F.expr("array_join(slice(words, 1, cut), ' ')"))
                .withColumn("right", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')"))
                .join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
                .withColumn("score", F.expr(f"(1000 * cast(a as {exact}) * cast(n as {exact})) div "
                                            f"(cast(l as {exact}) * cast(r as {exact}))")))
        scored = (cuts.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "n")
                  .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("*", "weakest.*"))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
                .checkpoint())


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
