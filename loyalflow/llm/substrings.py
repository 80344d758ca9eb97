"""Removal of long repeated substrings, exact over the whole corpus.

A suffix array would sort the suffixes of all texts and remove those that share their first
``LENGTH`` bytes with a neighbour. The same neighbours are found here in two steps:

1. Of each window of suffixes one anchor is picked by its content, so equal substrings have
   equal anchors. Only suffixes near an anchor whose text occurs twice can repeat.
2. Those suffixes are named by a hash of their first ``LENGTH`` bytes and sorted within blocks
   of texts. The sorted runs are front-coded (leading bytes shared with the name before are
   left out), exchanged by name range, and merged. Equal neighbours are repeats; each block
   gets back a bit for each of its names.

No group is brought together: however often a substring occurs, a block sends its name once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta
from loyalflow.session import cut_lineage, shared_dir

LENGTH = 400  # bytes of a repeated substring
WINDOW = LENGTH // 2  # suffixes that share an anchor, at most
CORE = LENGTH - WINDOW + 1  # bytes after an anchor that every substring with this anchor has
MERGE_NAMES = 4 << 20  # names that one merge task gets, about
_GRAM = 16


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last suffix (from the text's start), and hash of each anchor."""
    size = np.diff(offsets)
    docs = np.flatnonzero(size >= LENGTH)
    if not len(docs):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashed = ta.SegmentHash(data)
    at = np.arange(len(data) - _GRAM + 1)
    low = hashed(at, at + _GRAM) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    span = 1
    while span * 2 <= WINDOW:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (WINDOW - span)], low[WINDOW - span:])
    start = ta.gather(size[docs] - LENGTH + 1, offsets[docs])
    owner = np.repeat(docs, size[docs] - LENGTH + 1)
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    last = np.append(first[1:], len(start)) - 1
    doc = owner[first]
    return doc, start[first] - offsets[doc], start[last] - offsets[doc], hashed(anchor[first], anchor[first] + CORE)


def front_coded(names: np.ndarray) -> bytes:
    """Sorted 64-bit names without the leading bytes that each shares with the one before."""
    raw = names.astype(">u8").view(np.uint8).reshape(-1, 8)
    same = np.zeros(len(names), np.uint8)
    same[1:] = np.logical_and.accumulate(raw[1:] == raw[:-1], axis=1).sum(1)
    return np.uint32(len(names)).tobytes() + same.tobytes() + raw[np.arange(8) >= same[:, None]].tobytes()


def decoded(run: bytes) -> np.ndarray:
    n = int(np.frombuffer(run, np.uint32, 1)[0])
    same = np.frombuffer(run, np.uint8, n, 4)
    own = np.arange(8) >= same[:, None]
    raw = np.zeros((n, 8), np.uint8)
    raw[own] = np.frombuffer(run, np.uint8, offset=4 + n)
    source = np.maximum.accumulate(np.where(own, np.arange(n)[:, None], 0), axis=0)
    return np.take_along_axis(raw, source, 0).copy().view(">u8").ravel().astype(np.uint64)


def merge(runs: pd.DataFrame) -> pd.DataFrame:
    """For each run of one name range, a bit for each name: whether another run has it too."""
    names = [decoded(r) for r in runs["run"]]
    every = np.concatenate(names)
    order = np.argsort(every, kind="stable")  # merges the sorted runs
    every = every[order]
    same = every[1:] == every[:-1]
    hit = np.zeros(len(every), bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    parts = np.split(hit, np.cumsum([len(n) for n in names])[:-1])
    return pd.DataFrame({"block": runs["block"], "range": runs["range"], "bits": [np.packbits(p).tobytes() for p in parts]})


def _names(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of a block's texts, its suffixes, and their distinct names with place and number."""
    data, offsets = ta.text_bytes(pa.array(block["texts"], pa.large_string()))
    first, last = np.array(block["first"], np.int64), np.array(block["last"], np.int64)
    at = ta.gather(last - first + 1, first)
    return data, offsets, at, *np.unique(ta.SegmentHash(data)(at, at + LENGTH), return_inverse=True, return_counts=True)


def _blocks(texts: DataFrame, path: str) -> DataFrame:
    """Texts with candidate suffixes (id, text, spans), several to a row, written so that later steps see the same rows."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in ta.batches(rows):
            _, offsets = ta.text_bytes(batch.column(1))
            spans = [(s["first"] + o, s["last"] + o) for found, o in zip(batch.column(2).to_pylist(), offsets.tolist()) for s in found]
            listed = [batch.column(0).to_pylist(), batch.column(1).to_pylist(), [a for a, _ in spans], [b for _, b in spans]]
            kinds = [pa.binary(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x], pa.list_(k)) for x, k in zip(listed, kinds))], ["block", "ids", "texts", "first", "last"])
            number += 1

    texts.mapInArrow(run, "block long, ids array<binary>, texts array<string>, first array<long>, last array<long>").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _single(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rows:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def repeated_spans(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each text id: removed bytes, removed runs, and SHA-256 of what stays."""
    step = (1 << 64) // ranges + 1
    limits = np.array([i * step for i in range(1, ranges)], np.uint64)

    def runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _single(rows):
            names = _names(block)[3]
            parts = [(i, front_coded(p)) for i, p in enumerate(np.split(names, np.searchsorted(names, limits))) if len(p)]
            yield pa.RecordBatch.from_arrays([pa.array([block["block"]] * len(parts), pa.int64()), pa.array([i for i, _ in parts], pa.int64()), pa.array([r for _, r in parts], pa.binary())], ["block", "range", "run"])

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _single(rows):
            data, offsets, at, names, where, times = _names(block)
            hit = times > 1
            edges = np.concatenate(([0], np.searchsorted(names, limits), [len(names)]))
            for part in block["found"] or []:
                a, b = edges[part["range"]], edges[part["range"] + 1]
                hit[a:b] |= np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=b - a).astype(bool)
            starts = at[hit[where]]
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            out = []
            for i, a, b in zip(block["ids"], offsets[:-1], offsets[1:]):
                own = gone[a:b]
                out.append((i, int(own.sum()), len(ta.runs(own)[0]), hashlib.sha256(data[a:b][~own].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["id", "n_removed", "n_spans", "kept_sha256"])

    found = (blocks.mapInArrow(runs, "block long, range long, run binary").groupBy("range")
             .applyInPandas(merge, "block long, range long, bits binary")
             .groupBy("block").agg(F.collect_list(F.struct("range", "bits")).alias("found")))
    return blocks.join(found, "block", "left").mapInArrow(cut, "id binary, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What stays of each text without substrings of ``LENGTH`` bytes that also start elsewhere.

    Returns the key, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``, one row for
    each input row. Null counts as empty. Repeated rows are copies of each other, so they lose
    all their text if it is long enough.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("id", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))  # 128 bits: no two texts of any corpus share them by chance
    summary = cut_lineage(rows.select("key", "id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(batches):
            doc, first, last, name = anchors(*ta.text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), pa.array(first), pa.array(last), pa.array(name.view(np.int64))], ["id", "first", "last", "name"])

    found = rows.select("id", "text").mapInArrow(run, "id binary, first long, last long, name long")
    place = F.struct("id", "first")
    # Written first, so that the join has two plain exchanges, which Spark can split where a name is frequent.
    twice = cut_lineage(found.groupBy("name").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("name"))
    spans = found.join(twice, "name").groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    classes = summary.groupBy("id").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    chosen = spans.join(classes, "id").select(F.col("key").alias("one"), F.col("id").alias("same"), "spans")
    texts = rows.join(chosen, F.col("key").eqNullSafe(F.col("one")) & (F.col("id") == F.col("same"))).select("id", "text", "spans")
    blocks = _blocks(texts, f"{shared_dir(spark)}/repeats-{uuid4().hex}")
    count = F.aggregate(F.zip_with("last", "first", lambda b, a: b - a + 1), F.lit(0).cast("long"), lambda s, x: s + x)
    total = blocks.agg(F.sum(count).alias("n")).first()["n"] or 0
    cut = repeated_spans(blocks, int(total) // MERGE_NAMES + 1)

    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    known = classes.select("id", "copies").join(cut.dropDuplicates(["id"]), "id", "left")
    return summary.join(known, "id").select(
        F.col("key").alias(key), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole")).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated substrings of the whole ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
