"""Byte-level BPE by a table of token ranks, merged as padded matrices.

A rank file lists tokens as bytes; a token's rank is its id, and the lowest rank merges first.

1. Texts are cut into words by character classes. The distinct words of a batch that are
   neither tokens themselves nor known from earlier batches go into matrices, one row a word.
   Words of similar length share a matrix, so little of it is padding.
2. Each round, every row merges its leftmost pair of lowest rank and so loses one element. Rows
   without such a pair leave the matrix. Pairs are looked up in a hash table held in arrays.

The ids are those of the ``tiktoken`` library for the same ranks and split pattern, without
special tokens. A text longer than ``SECTION`` bytes is encoded in sections cut before blanks, so memory
does not grow with its length (but for the ids).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from loyalflow.llm import textarrays as ta
from loyalflow.llm.bpe import split_words

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SECTION = 1 << 20  # bytes encoded at a time
KNOWN_WORDS = 300_000  # that a worker remembers
WIDTHS = (8, 16, 32, 64, 128)  # of the matrices; longer words are merged one at a time
MATRIX_ROWS = 1 << 14
_NO_PAIR = np.int64(1 << 40)


class PairTable:
    """Ranks of token pairs in a hash table with linear probing."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1), np.full(1 << bits, _NO_PAIR)
        at, left = self.home(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[left[free]]  # of several keys for one place the last stays
            placed = self.keys[at] == keys[left]
            self.ranks[at[placed]] = ranks[left[placed]]
            at, left = at[~placed] + 1 & self.mask, left[~placed]

    def home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``_NO_PAIR`` if it makes no token."""
        keys = left << 32 | right
        at = self.home(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.ranks[at], _NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            at[open_] = at[open_] + 1 & self.mask
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class RankVocabulary:
    """Tokens of one rank file and the words encoded so far."""

    def __init__(self, content: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
        self.pad = max(self.ids.values()) + 1
        self.tokens = [b""] * self.pad
        for token, i in self.ids.items():
            self.tokens[i] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        pairs = [(a << 32 | b, i) for token, i in self.ids.items() for cut in range(1, len(token))
                 if (a := self.ids.get(token[:cut])) is not None and (b := self.ids.get(token[cut:])) is not None]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def merge_rows(self, words: list[bytes], width: int) -> list[np.ndarray]:
        """Ids of words of at most ``width`` bytes."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        tokens = np.full((len(words), width), self.pad)
        tokens[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(tokens.shape, _NO_PAIR)  # of each element with the next one
        ranks[:, :-1] = self.pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(words), -1)
        word = np.arange(len(words))
        while len(word):
            at = ranks.argmin(1)  # the first of equal ranks
            row = np.arange(len(word))
            lowest = ranks[row, at]
            done = lowest == _NO_PAIR
            if done.any():
                for i, ids, n in zip(word[done].tolist(), tokens[done], sizes[done].tolist()):
                    out[i] = ids[:n]
                live = ~done
                word, tokens, ranks, sizes, at, lowest = word[live], tokens[live], ranks[live], sizes[live], at[live], lowest[live]
                row = np.arange(len(word))
                if not len(word):
                    break
            tokens[row, at] = lowest
            stay = np.ones(tokens.shape, bool)
            stay[row, at + 1] = False
            tokens, ranks = tokens[stay].reshape(len(word), -1), ranks[stay].reshape(len(word), -1)
            sizes = sizes - 1
            ranks[:, -1] = _NO_PAIR
            for first in (at - 1, at):
                there = np.flatnonzero((first >= 0) & (first < tokens.shape[1] - 1))
                r, c = row[there], first[there]
                ranks[r, c] = self.pairs(tokens[r, c], tokens[r, c + 1])
        return out

    def merge_long(self, word: bytes) -> np.ndarray:
        """Ids of one word of any length, with its open pairs in a heap."""
        parts: list[int] = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        size = [1] * len(parts)  # bytes of each part; 0: merged into one before it
        before = list(range(-1, len(parts) - 1))
        open_: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = i + size[i]
            if i >= 0 and j < len(parts) and (rank := self.ids.get(word[i:j + size[j]])) is not None:
                open_.append((rank, i, j + size[j])) if first else heappush(open_, (rank, i, j + size[j]))

        first = True
        for i in range(len(parts)):
            offer(i)
        heapify(open_)
        first = False
        while open_:
            rank, i, end = heappop(open_)
            j = i + size[i]
            if not size[i] or j >= len(parts) or j + size[j] != end:
                continue  # one of the two has been merged since
            parts[i], size[i], size[j] = rank, end - i, 0
            if end < len(parts):
                before[end] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([p for p, n in zip(parts, size) if n])

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each distinct word."""
        out = [np.array([i]) if (i := self.ids.get(w)) is not None else None for w in words]
        bucket = np.searchsorted(WIDTHS, [len(w) if ids is None else 0 for w, ids in zip(words, out)])
        for b, width in enumerate(WIDTHS):
            todo = [i for i in np.flatnonzero(bucket == b).tolist() if out[i] is None]
            for k in range(0, len(todo), MATRIX_ROWS):
                some = todo[k:k + MATRIX_ROWS]
                for i, ids in zip(some, self.merge_rows([words[i] for i in some], width)):
                    out[i] = ids
        return [self.merge_long(w) if ids is None else ids for w, ids in zip(words, out)]

    def encode_section(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, _, _ = split_words(data, offsets, {})
        bounds = pa.py_buffer(np.append(starts, len(data)))
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            ids = self.encode_words(new)
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])))
            self.flat = np.concatenate((self.flat, np.concatenate(ids).astype(np.uint32)))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        return self.flat[ta.gather(sizes, self.ends[at])], np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the n+1 offsets of the texts in them."""
        parts, at = [np.zeros(0, np.uint32)], np.zeros(len(offsets), np.int64)
        for a, b in sections(data):
            ids, ends = self.encode_section(data[a:b], np.clip(offsets, a, b) - a)
            parts.append(ids)
            at += ends
        return np.concatenate(parts), at

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def sections(data: np.ndarray, size: int = SECTION) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes. Each but the first starts at a blank after a visible ASCII sign, where no word goes on."""
    first = at = 0
    while at < len(data):
        at = max(at, first + size)
        window = data[at - 1:at + size]
        cuts = np.flatnonzero((window[1:] == 0x20) & (window[:-1] > 0x20) & (window[:-1] < 0x7F))
        if len(cuts) and at < len(data):
            yield first, at + int(cuts[0])
            first = at = at + int(cuts[0])
        else:
            at += size
    if first < len(data):
        yield first, len(data)


@lru_cache(maxsize=2)
def encoder(content: bytes) -> RankVocabulary:
    return RankVocabulary(content)


def encode_decode(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Token ids of each text, and the bytes that these ids stand for.

    Returns the key, ``n_tokens``, ``ids`` (binary: little-endian unsigned 32-bit integers, as training
    files hold them) and ``decoded`` (binary), one row for each input row, in no fixed order. Null
    and empty texts have no ids and decode to nothing. Keys may be of any type, null or repeated.
    Other columns are left out. ``path`` names the rank file; by default the one in ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # about 1 MB
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = encoder(shared.value)
        for batch in ta.batches(rows):
            ids, at = ranks.encode(*ta.text_bytes(batch.column(1)))
            parts = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(at)), pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                pa.array(map(ranks.decode, parts), pa.binary()),
            ], ["key", "n_tokens", "ids", "decoded"])

    schema = StructType([chosen.schema["key"], StructField("n_tokens", LongType()), StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_rank_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digests of the ids of the whole ``documents`` table, and digest of what they decode to."""
    coded = encode_decode(spark.read.parquet(f"{tables}/documents.parquet"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
