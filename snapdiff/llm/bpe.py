"""Byte-pair encoding as a stream, for the vocabulary files of the tokenizers library.

The encoder reads text from left to right and never needs more than a
bounded part of it.  Merges are applied in the order of the merge list, so
text that follows later can only change tokens near the end of what was
read.  How far such a change can reach is a property of the merge list,
its *lookahead*: a merge across a border takes the token left of it away
from a later merge, which in turn frees that merge's left part, and so on.
``lookahead`` follows the longest such chain.  Tokens that end further
from the end of the read text are final and leave the buffer.

The decoder turns token ids into bytes and feeds them to a state machine
that gives out text as soon as characters are complete.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.arrays import chunks

BLOCK_CHARS = 1 << 16
"""Text normalised at once."""
BLOCK_IDS = 1 << 16
"""Tokens decoded at once."""
SHORT_WORD = 100
"""Longer words are encoded as a stream and not remembered."""
REMEMBERED_WORDS = 500_000
"""Words whose tokens are kept at a time, per Python process."""


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes get
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


def lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols before the end of the read text later text can change.

    A chain goes from a merge to a later one whose right part begins with
    the left part of the first; each link moves the border by that part.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in reversed(merges):
        moved = len(left) + reach.get(left, 0)
        longest = max(longest, moved)
        for end in range(1, len(right) + 1):
            if reach.get(right[:end], 0) < moved:
                reach[right[:end]] = moved
    return longest


@lru_cache
def character_classes(end: int) -> dict[str, str]:
    """Ranges for a regular expression's brackets: letters, numbers, white space.

    Only characters before ``end`` are in them; the fewer they are, the
    faster is the expression.
    """
    wanted = {"L": r"\p{L}", "N": r"\p{N}"}
    space = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    ranges: dict[str, list[str]] = {r"\s": [space], r"\p{L}": [], r"\p{N}": []}
    for kind, run in groupby(range(end),
                             lambda c: wanted.get(unicodedata.category(chr(c))[0])):
        if kind:
            points = list(run)
            ranges[kind].append(f"{chr(points[0])}-{chr(points[-1])}")
    return {k: "".join(v) for k, v in ranges.items()}


class Encoder:
    """Encodes and decodes with the merge list of one vocabulary file.

    Handles byte-level BPE files with NFC and lower-case normalisers, a
    split pattern whose matches are kept, and an end-of-word suffix.
    """

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        model = spec["model"]
        parts = [p.get("type") for p in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or parts != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("this vocabulary file needs steps that are not supported")
        suffix, ids = model["end_of_word_suffix"] or "", model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.lookahead = lookahead([(a, b.removesuffix(suffix)) for a, b in merges])
        self.rank = {ids[a] << 32 | ids[b]: i for i, (a, b) in enumerate(merges)}
        self.product = [ids[a + b] for a, b in merges]
        self.pairs, self.ranks = map(np.array, zip(*sorted(self.rank.items())))
        self.products = np.array(self.product)
        self.length = {i: len(t.removesuffix(suffix)) for t, i in ids.items()}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.final = [ids[c + suffix] for c in letters]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_pattern = {}
        for end in (0x10000, sys.maxunicode + 1):
            pattern = split
            for name, ranges in character_classes(end).items():
                pattern = pattern.replace(name, ranges)
            self.split_pattern[end] = re.compile(pattern).findall
        self.rare = re.compile("[^\0-\uffff]").search
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        strings = {i: t for t, i in [*ids.items(), *self.added.items()]}
        self.bytes_of = [strings.get(i, "").encode() for i in range(max(strings) + 1)]
        self.memo: dict[str, bytes] = {}

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges to some symbols, the earliest merge first."""
        get, never = self.rank.get, len(self.rank)
        ranks = [get(a << 32 | b, never) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            symbols[i] = token = self.product[best]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(symbols[i - 1] << 32 | token, never)
            if i < len(ranks):
                ranks[i] = get(token << 32 | symbols[i + 1], never)
        return symbols

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The position in the merge list of each pair, or its length."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], len(self.pairs))

    def merged_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of many short words; each turn does one merge in every word."""
        if not words:
            return []
        data = [w.encode() for w in words]
        last = np.cumsum([len(d) for d in data]) - 1
        letters = np.frombuffer(b"".join(data), np.uint8)
        symbols = np.array(self.inner)[letters]
        symbols[last] = np.array(self.final)[letters[last]]
        word = np.repeat(np.arange(len(words)), np.diff(last, prepend=-1))
        never, out = len(self.pairs), [b""] * len(words)
        rank = np.full(len(symbols), never)
        rank[:-1] = self.rank_of(symbols[:-1], symbols[1:])
        rank[last] = never
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            at, best = best & 0xFFFFFFFF, best >> 32
            ends = np.append(first[1:], len(symbols))
            for i in np.flatnonzero(best == never):
                out[word[first[i]]] = symbols[first[i]:ends[i]].astype("<u4").tobytes()
            going = best < never
            keep = np.repeat(going, ends - first)
            at, best = at[going], best[going]
            symbols[at] = self.products[best]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at = place[at]
            rank[at] = never
            inner = at[at + 1 < len(word)]
            inner = inner[word[inner + 1] == word[inner]]
            rank[inner] = self.rank_of(symbols[inner], symbols[inner + 1])
            before = at[(at > 0) & (word[at - 1] == word[at])] - 1
            rank[before] = self.rank_of(symbols[before], symbols[before + 1])
        return out

    def tokens(self, word: str) -> Iterator[int]:
        """The token ids of one word, each as soon as it is final."""
        data = word.encode()
        start, step = 0, self.lookahead + 64
        pending: list[int] = []
        while len(data) - start > 2 * step:
            pending += [self.inner[b] for b in data[start:start + step]]
            start += step
            stable = len(pending) - self.lookahead
            done = 0
            for token in self.merged(pending.copy()):
                if done + self.length[token] > stable:
                    break
                done += self.length[token]
                yield token
            pending = pending[done:]
        rest = [self.inner[b] for b in data[start:]]
        rest[-1] = self.final[data[-1]]
        yield from self.merged(pending + rest)

    def pieces(self, text: str) -> Iterator[int | list[str]]:
        """Special tokens, and the words of each block of text between them."""
        for i, part in enumerate(self.added_pattern.split(text)):
            if i % 2:
                yield self.added[part]
                continue
            start = 0
            while start < len(part):
                end = start + BLOCK_CHARS
                while end < len(part) and not part[end].isspace():
                    end += 1
                block = unicodedata.normalize("NFC", part[start:end]).replace("Σ", "σ").lower()
                yield self.split_pattern[sys.maxunicode + 1 if self.rare(block) else 0x10000](block)
                start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as packed little-endian 32-bit integers."""
        pieces = [[*self.pieces(t)] for t in texts]
        new = {w for p in pieces for words in p if isinstance(words, list) for w in words}
        if len(self.memo) + len(new) > REMEMBERED_WORDS:
            self.memo.clear()
        new = [w for w in new if w not in self.memo]
        short = [w for w in new if len(w) <= SHORT_WORD]
        self.memo.update(zip(short, self.merged_words(short)))
        long = [w for w in new if len(w) > SHORT_WORD]
        self.memo.update((w, np.fromiter(self.tokens(w), "<u4").tobytes()) for w in long)
        ids_of = self.memo.__getitem__
        for p in pieces:
            yield b"".join(b"".join(map(ids_of, x)) if isinstance(x, list)
                           else x.to_bytes(4, "little") for x in p)
        for w in long:
            del self.memo[w]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of some ids: the vocabulary's strings, joined by spaces."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids, first = np.asarray(ids), True
        for start in range(0, len(ids), BLOCK_IDS):
            data = b" ".join(map(self.bytes_of.__getitem__, ids[start:start + BLOCK_IDS].tolist()))
            yield machine.decode(data if first else b" " + data)
            first = False
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text, as packed little-endian 32-bit integers.

    ``tokenizer`` is the path of a vocabulary file that the calling process
    can read.  Strings of special tokens in a text become those tokens.
    A null text counts as empty and has no ids.
    """
    with open(tokenizer, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder = _encoder(definition.value)
        for batch in chunks(batches, text_col):
            texts = pc.fill_null(batch.column(text_col), "").to_pylist()
            ids = [*encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             [*batch.schema.names, ids_col])

    kept = docs.drop(ids_col)
    return kept.mapInArrow(encode, kept.withColumn(ids_col, F.lit(b"")).schema)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids",
               decoded_col: str = "decoded") -> DataFrame:
    """Add the text that packed token ids stand for; null ids count as none."""
    with open(tokenizer, "rb") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches):
        encoder = _encoder(definition.value)
        for batch in chunks(batches, ids_col):
            texts = ["".join(encoder.decode(np.frombuffer(i or b"", "<u4")))
                     for i in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, decoded_col])

    kept = encoded.drop(decoded_col)
    return kept.mapInArrow(decode, kept.withColumn(decoded_col, F.lit("")).schema)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder named by
    the environment variable TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_texts(docs, tokenizer).drop("text")
    return decode_ids(ids, tokenizer).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
