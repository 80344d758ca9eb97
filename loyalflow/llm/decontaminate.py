"""Benchmark passages in documents, found by the q-gram lemma.

Benchmark texts are cut into overlapping passages. A document region within e edits of a
passage of m bytes shares at least m + 1 - q - q * e strings of q bytes with it, all near one
diagonal (document position minus passage position). So shared strings are counted in
overlapping bands of diagonals, first for each whole text, and where that reaches the bound,
for each of its passages. Only passages that reach it too are aligned.

Any excerpt of ``PASSAGE`` bytes starts at most half a ``STEP`` from a passage. What it then lacks
of that passage is within the tolerated edits, so no excerpt is missed for where it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta

Q = 10  # bytes of the counted strings
PASSAGE = 100
EDIT_SHARE = 20  # one edit in so many bytes is tolerated
STEP = 2 * (PASSAGE // EDIT_SHARE)  # bytes between the starts of passages
BLOCK_BYTES = 2 << 20  # of benchmark texts searched for in one pass over the documents
_BITS = 22
_ALIGNED = 1 << 14  # passages aligned side by side
_BLANK = ta.lower_ascii(np.arange(256, dtype=np.uint8))
_BLANK[0x09:0x0E] = 0x20


@dataclass(frozen=True)
class Passages:
    """Some benchmark texts, their passages, and an index of their strings."""

    data: np.ndarray  # bytes of all texts
    item: np.ndarray  # of each text
    size: np.ndarray  # bytes of each passage of a text
    edits: np.ndarray  # tolerated in each
    least: np.ndarray  # shared strings that a match of one has at least
    first: np.ndarray  # n+1 offsets of the texts' passages
    begin: np.ndarray  # of each passage: where it starts in the data
    keys: np.ndarray  # sorted hashes of the strings
    text: np.ndarray  # of each string: its text and where it starts in the data
    place: np.ndarray
    seen: np.ndarray  # whether any string's hash begins with these bits


def index(items: list[tuple[int, str]]) -> Passages:
    """Index of benchmark texts. Texts of fewer than ``Q`` bytes are too short to tell and left out."""
    raw = [(item, _BLANK[np.frombuffer((text or "").encode(), np.uint8)].tobytes().strip()) for item, text in items]
    raw = [(item, text) for item, text in raw if len(text) >= Q]
    length = np.array([len(t) for _, t in raw], np.int64)
    start = np.cumsum(length) - length
    begins = [sorted({*range(0, max(n - PASSAGE, 0), STEP), max(n - PASSAGE, 0)}) for n in length.tolist()]
    counts = np.array([len(b) for b in begins], np.int64)
    size = np.minimum(length, PASSAGE)
    edits = np.minimum(size // EDIT_SHARE, (size - Q) // Q)
    data = np.frombuffer(b"".join(t for _, t in raw), np.uint8)
    at = ta.gather(length - Q + 1, start)
    keys = ta.SegmentHash(data)(at, at + Q)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << _BITS, bool)
    seen[keys >> np.uint64(64 - _BITS)] = True
    return Passages(
        data, np.array([i for i, _ in raw], np.int64), size, edits, size + 1 - Q - Q * edits, np.concatenate(([0], np.cumsum(counts))),
        np.array([x for b in begins for x in b], np.int64) + np.repeat(start, counts), keys[order], np.repeat(np.arange(len(raw)), length - Q + 1)[order], at[order], seen)


def align(passages: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each passage and any part of its region, and where that part ends.

    Both have a column for each pair. A region starts near the passage's diagonal, so only the
    cells within its surplus length of that diagonal are computed.
    """
    width = len(regions) - len(passages) + 1
    steps = np.arange(width, dtype=np.int16)[:, None]
    cost = np.zeros((width, passages.shape[1]), np.int16)  # cell k of row i: passage[:i] against a part ending at i + k
    for i, byte in enumerate(passages):
        best = cost + (regions[i:i + width] != byte)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
    k = cost.argmin(0)
    return cost[k, np.arange(len(k))], len(passages) + k


def _candidates(known: Passages, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, benchmark text, passage, and first possible start of matches with enough shared strings."""
    at = np.arange(len(data) - Q + 1)
    keys = ta.SegmentHash(data)(at, at + Q)
    at = np.flatnonzero(known.seen[keys >> np.uint64(64 - _BITS)])
    low = np.searchsorted(known.keys, keys[at], side="left")
    count = np.searchsorted(known.keys, keys[at], side="right") - low
    hit = ta.gather(count, low)
    at = np.repeat(at, count)
    doc = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[doc + 1]
    at, hit, doc = at[inside], hit[inside], doc[inside]
    text, place, total = known.text[hit], known.place[hit], len(known.data)
    band = (at - place + total) // (known.edits[text] + 1)  # of diagonals, never negative
    group = np.concatenate([np.stack((doc, text, b), 1) for b in (band, band - 1)])
    if not len(group):
        return (np.zeros(0, np.int64),) * 4
    order = np.lexsort(group.T[::-1])
    group = group[order]
    first = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]).any(1))))
    count = np.diff(np.append(first, len(group)))
    enough = count >= known.least[group[first, 1]]
    doc, text, band = group[first[enough]].T
    # Shared strings of each passage, by place within the group.
    number = np.repeat(np.arange(len(doc)), count[enough])
    places = np.sort(number * total + np.tile(place, 2)[order[np.repeat(enough, count)]])
    passages = known.first[text + 1] - known.first[text]
    passage, number = ta.gather(passages, known.first[text]), np.repeat(np.arange(len(doc)), passages)
    doc, text, band = doc[number], text[number], band[number]
    begin = number * total + known.begin[passage]
    shared = np.searchsorted(places, begin + known.size[text] - Q, side="right") - np.searchsorted(places, begin, side="left")
    start = band * (known.edits[text] + 1) - total + known.begin[passage]
    return tuple(x[shared >= known.least[text]] for x in (doc, text, passage, start))


def matches(known: Passages, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (text, item, start byte, end byte, edits) of passages found in the texts, each place once for each passage."""
    found = [np.zeros((0, 6), np.int64)]
    if len(data) >= Q and len(known.keys):
        data = _BLANK[data]
        doc, text, passage, start = _candidates(known, data, offsets)
        for size in np.unique(known.size[text]).tolist():
            alike = np.flatnonzero(known.size[text] == size)
            for some in np.split(alike, range(_ALIGNED, len(alike), _ALIGNED)):
                d, edits = doc[some], known.edits[text[some]]
                e = int(edits[0])  # the same for all passages of one size
                place = start[some] - e + np.arange(size + 4 * e + 1)[:, None]
                inside = (place >= offsets[d]) & (place < offsets[d + 1])
                region = np.where(inside, data[np.clip(place, 0, len(data) - 1)], np.int16(-1))
                cost, end = align(known.data[known.begin[passage[some]] + np.arange(size)[:, None]].astype(np.int16), region)
                end = np.minimum(end + start[some] - e, offsets[d + 1])
                rows = np.stack((d, known.item[text[some]], np.maximum(end - size, offsets[d]), end, cost, passage[some]), 1)
                found.append(rows[cost <= e])
    return np.unique(np.concatenate(found), axis=0)[:, :5]


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold passages of benchmark texts.

    Returns the key, item, number of passages, first and last byte of the matches and the fewest
    edits, one row for each pair of key and item. Case and the kind of white space don't count.
    Null and empty texts match nothing; rows that repeat a key are taken together. Benchmark
    texts are sent to tasks in blocks of bounded size, with one pass over the documents each.
    """
    chosen = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = total // BLOCK_BYTES + 1

    def search(block: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(index([tuple(r) for r in mine.distinct().collect()]))

        def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ta.batches(rows):
                data, offsets = ta.text_bytes(batch.column(1))
                doc, number, start, end, edits = matches(shared.value, data, offsets).T.copy()
                columns = (number, start - offsets[doc], end - offsets[doc], edits)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, columns)], ["key", "item", "start", "end", "edits"])

        return chosen.mapInArrow(run, "key long, item long, start long, end long, edits long")

    hits = reduce(DataFrame.unionAll, [search(b) for b in range(blocks)])
    return hits.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(
        F.count("*").alias("n_passages"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
