"""Byte-level BPE encoding and decoding by speculation and verification.

1. Texts are cut into words by character classes, for a whole batch at once.
2. Each word not seen before gets a proposal: the longest vocabulary entry, again and again.
3. A token sequence is what BPE gives exactly when no merge applies across any of its
   joints. All new neighbouring pairs are tested together, as arrays.
4. Only words with a failing pair are merged step by step.

The results are those of the ``tokenizers`` library for the same file without added
special tokens. Strings of special tokens that stand in a text get their own ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from loyalflow.llm import textarrays as ta

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_CACHE = 400_000  # distinct words that a worker remembers
LONG_WORD = 200  # bytes; longer words are merged one at a time
_FAR = 1 << 30
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges of one vocabulary file and the words encoded so far."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = _byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t.encode() not in self.special}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.longest = max(map(len, self.ids))
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made_at = np.full(size, -1)  # rank of the merge that makes a token; -1: a single byte
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            i, j, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[i, j] = rank, made
            if self.made_at[made] < 0:
                self.left[made], self.right[made], self.made_at[made] = i, j, rank
        keys = np.array([i << 20 | j for i, j in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks, self.made = np.array(list(self.merges.values()))[order].T
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        # A vocabulary entry that its own merges never reach can't be proposed.
        self.greedy = {t: i for (t, i), ids in zip(self.ids.items(), self.merge_all(list(self.ids))) if ids == [i]}
        self.forget()

    def forget(self) -> None:
        self.pairs = np.zeros(0, np.int64), np.zeros(0, bool)
        self.known = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE of one long word: the earliest merge first, the leftmost among equals."""
        parts = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(*self.merges[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        queue = [(rank, i, made, a, b) for rank, made, i, a, b in queue]
        heapify(queue)
        while queue:
            _, i, made, a, b = heappop(queue)
            j = after[i]
            if parts[i] != a or j == len(parts) or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = made, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (pair := (parts[k], parts[after[k]])) in self.merges:
                    heappush(queue, (self.merges[pair][0], k, self.merges[pair][1], *pair))
        return [p for p in parts if p >= 0]

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair and the token it makes; a rank of ``_FAR`` if there is none."""
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _FAR), self.made[at]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Exact BPE of many words at once: each round does the next merge of every word."""
        out: list[list[int]] = [[]] * len(words)
        short = [i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD]
        for i, w in enumerate(words):
            if len(w) > LONG_WORD:
                out[i] = self.merge(w)
        if not short:
            return out
        sizes = np.array([len(words[i]) for i in short])
        word = np.repeat(np.array(short), sizes)
        tokens = self.byte_ids[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        ranks, made = np.full(len(tokens), _FAR), np.zeros(len(tokens), np.int64)
        redo = np.flatnonzero(word[1:] == word[:-1])
        while True:
            ranks[redo], made[redo] = self.rank_pairs(tokens[redo], tokens[redo + 1])
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(ranks, first)
            done = best == _FAR
            if done.any():
                ids = tokens[np.repeat(done, sizes)].tolist()
                ends = np.cumsum(sizes[done])
                for i, a, b in zip(word[first[done]].tolist(), (ends - sizes[done]).tolist(), ends.tolist()):
                    out[i] = ids[a:b]
                if done.all():
                    return out
                live = np.repeat(~done, sizes)
                word, tokens, ranks, made = word[live], tokens[live], ranks[live], made[live]
                best, sizes = best[~done], sizes[~done]
            hit = ranks == np.repeat(best, sizes)
            both = hit[1:] & hit[:-1]
            if both.any():  # as in "aaa": every other one of neighbouring equal merges
                for a, b in zip(*ta.runs(hit)):
                    hit[a + 1:b:2] = False
            at = np.flatnonzero(hit)
            tokens[at] = made[at]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            where = np.cumsum(stay) - 1
            word, tokens, ranks, made = word[stay], tokens[stay], ranks[stay], made[stay]
            near = np.zeros(len(word) + 1, bool)
            near[where[at]] = near[where[at] - 1] = True
            redo = np.flatnonzero(near[:-1])
            ranks[redo] = _FAR
            redo = redo[redo < len(word) - 1]
            redo = redo[word[redo] == word[redo + 1]]

    def propose(self, word: bytes) -> list[int]:
        ids, i, n, greedy = [], 0, len(word), self.greedy
        while i < n:
            j = min(n, i + self.longest)
            while (token := greedy.get(word[i:j])) is None:
                j -= 1
            ids.append(token)
            i = j
        return ids

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays apart when their bytes stand side by side.

        Going back in time, the part that touches the joint shrinks: on the left to its
        right half, on the right to its left half. Each part lives until the merge that
        swallows it. The pair falls if some merge joins two parts that live at once.
        """
        keys = left.astype(np.int64) << 20 | right
        new = np.setdiff1d(keys, self.pairs[0])
        if len(new):
            apart = np.ones(len(new), bool)
            a, b = new >> 20, new & 0xFFFFF
            until_a, until_b = np.full(len(new), _FAR), np.full(len(new), _FAR)
            live = np.arange(len(new))
            while len(live):
                key = a << 20 | b
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                rank = np.where(self.keys[at] == key, self.ranks[at], _FAR)
                # Among equal merges the leftmost wins: the left part's own one comes first.
                joined = (rank < _FAR) & (rank < until_a) & (rank <= until_b)
                apart[live[joined]] = False
                made_a, made_b = self.made_at[a], self.made_at[b]
                go = ~joined & ((made_a >= 0) | (made_b >= 0))
                older = made_a > made_b
                # Equal merges on both sides: the left one is done first, so undo the right one first.
                until_a = np.where(older, made_a, until_a)[go]
                until_b = np.where(older, until_b, made_b)[go]
                a, b = np.where(older, self.right[a], a)[go], np.where(older, b, self.left[b])[go]
                live = live[go]
            keys_all = np.concatenate((self.pairs[0], new))
            order = np.argsort(keys_all)
            self.pairs = keys_all[order], np.concatenate((self.pairs[1], apart))[order]
        return self.pairs[1][np.searchsorted(self.pairs[0], keys)]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of ids of each word."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.unique(word[inner[~self.compatible(flat[inner], flat[inner + 1])]])
        if len(wrong):
            for i, ids in zip(wrong.tolist(), self.merge_all([words[i] for i in wrong.tolist()])):
                proposed[i] = ids
            sizes = np.fromiter(map(len, proposed), np.int64, len(words))
            flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(sizes.sum()))
        return flat.astype(np.uint32), sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the n+1 offsets of the texts in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends, special = split_words(data, offsets, self.special)
        keys = ta.SegmentHash(data)(starts, ends)
        keys[special >= 0] = special[special >= 0].astype(np.uint64)
        distinct, first, where = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        at[at == len(self.known)] = 0
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(self.known) + len(new) > max(WORD_CACHE, len(distinct)):
            self.forget()
            new = np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            plain = special[first[new]] < 0
            flat, sizes = self.encode_words([raw[s:e] for s, e in zip(starts[first[new[plain]]].tolist(), ends[first[new[plain]]].tolist())])
            flat = np.concatenate((flat, special[first[new[~plain]]].astype(np.uint32)))
            order = np.concatenate((new[plain], new[~plain]))
            sizes = np.concatenate((sizes, np.ones((~plain).sum(), np.int64)))
            known = np.concatenate((self.known, distinct[order]))
            rank = np.argsort(known)
            self.at = np.concatenate((self.at, len(self.flat) + np.cumsum(sizes) - sizes))[rank]
            self.size = np.concatenate((self.size, sizes))[rank]
            self.known, self.flat = known[rank], np.concatenate((self.flat, flat))
        at = np.searchsorted(self.known, distinct)[where]
        sizes = self.size[at]
        ids = self.flat[ta.gather(sizes, self.at[at])]
        before = np.concatenate(([0], np.cumsum(sizes)))
        return ids, before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def split_words(data: np.ndarray, offsets: np.ndarray, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words as byte-level vocabularies expect them.

    A word is a run of letters, digits or other signs with at most one blank before it, an
    English contraction, or white space. White space before a word leaves it its last
    character, which joins the word if it is a blank. Returns starts, ends, and for special
    tokens their id (else -1).
    """
    kinds = ta.byte_classes(data)
    cut = np.ones(len(data), bool)
    cut[1:] = kinds[1:] != kinds[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    tokens = []
    raw = data.tobytes()
    for content, i in special.items():
        at = raw.find(content)
        while at >= 0:
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(content) - 1, side="right"):
                tokens.append((at, at + len(content), i))
            at = raw.find(content, at + len(content))
    tokens.sort()
    walls = np.zeros(len(data) + 1, bool)  # words never reach across text ends or special tokens
    walls[offsets] = True
    for a, b, _ in tokens:
        walls[[a, b]] = True
        cut[a] = True
        cut[a + 1:b] = False
        if b < len(data):
            cut[b] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    space = kinds[starts] == ta.SPACE
    # The last character of white space before a word.
    before = np.flatnonzero(space & ~walls[ends])
    last = ends[before] - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last[inside] -= 1
    blank = data[last] == 0x20
    cut[last] = True
    cut[ends[before[blank]]] = False
    # Contractions: a lone apostrophe that starts a word, then the letters.
    lone = np.flatnonzero((data == 0x27) & cut)
    for s in lone[~walls[lone + 1]].tolist():
        if kinds[s + 1] == ta.LETTER:
            for c in _CONTRACTIONS:
                if raw.startswith(c, s) and not walls[s + 1:s + len(c)].any():
                    cut[s + 1:s + len(c)] = False
                    if s + len(c) < len(data):
                        cut[s + len(c)] = True
                    break
    starts = np.flatnonzero(cut)
    ids = np.full(len(starts), -1)
    if tokens:
        ids[np.searchsorted(starts, [a for a, _, _ in tokens])] = [i for _, _, i in tokens]
    return starts, np.append(starts[1:], len(data)), ids


@lru_cache(maxsize=2)
def encoder(content: str) -> Vocabulary:
    return Vocabulary(content)


def vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast of a vocabulary file (a few MB), so that tasks need no file of their own."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_decode(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None, decode: bool = True, keep: bool = False) -> DataFrame:
    """Token ids of each text and the text they decode to.

    Returns the key, ``ids`` (array of int) and, with ``decode``, ``decoded``; one row for each
    input row, in no fixed order. Null and empty texts have no ids and decode to "". Other
    columns are left out, unless ``keep`` is set: then all columns stay, the text too. Repeated
    rows and keys are encoded each on their own.
    """
    shared = vocabulary(docs.sparkSession, path)
    chosen = docs if keep else docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    at_text = chosen.columns.index(text) if keep else 1
    fields = chosen.schema.fields if keep else chosen.schema.fields[:1]
    schema = StructType([*fields, StructField("ids", ArrayType(IntegerType())), *[StructField("decoded", StringType())] * decode])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        for batch in ta.batches(rows, at_text):
            ids, at = bpe.encode(*ta.text_bytes(batch.column(at_text)))
            columns = [*batch.columns[:len(fields)], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view(np.int32)))]
            if decode:
                columns.append(pa.array([bpe.decode(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return chosen.mapInArrow(run, schema)


def token_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Number and SHA-256 of each text's ids (little-endian 32-bit), and SHA-256 of the decoded text."""
    shared = vocabulary(docs.sparkSession, path)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(shared.value)
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in ta.batches(rows):
            ids, at = bpe.encode(*ta.text_bytes(batch.column(1)))
            parts = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(at)),
                pa.array([sha(p.astype("<u4").tobytes()) for p in parts], pa.string()),
                pa.array([sha(bpe.decode(p).encode()) for p in parts], pa.string()),
            ], ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Round trip of the whole ``documents`` table through the vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"))
