"""Homomorphic fingerprints: sums of wide vectors hashed from paragraphs.

A document's fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of
two. So it doesn't depend on the order of paragraphs, and adding or removing a paragraph
adds or subtracts its vector without reading the rest. A vector has two parts:

* ``EQUAL_LANES`` 64-bit lanes hashed from the whole paragraph: equal sums mean the same
  paragraphs, each as often (but for chances of about 2**-256).
* ``SKETCH_LANES`` 16-bit lanes where each pair of neighbouring words adds or subtracts 1 in
  one lane. The squared distance of two sums estimates how many pairs differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta

EQUAL_LANES, SKETCH_LANES = 4, 256
_LAST = (1 << 63) - 1  # rows without a key come last
_SALTS = np.random.default_rng(7).integers(1, 1 << 63, EQUAL_LANES, dtype=np.uint64)


def vectors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of the fingerprints of all texts. A paragraph is a line with its line end left out."""
    n = len(offsets) - 1
    equal, sketch = np.zeros((n, EQUAL_LANES), np.uint64), np.zeros((n, SKETCH_LANES), np.uint16)
    if not len(data):
        return equal, sketch
    hashed = ta.SegmentHash(data)
    breaks = np.flatnonzero(data == 0x0A)
    filled = np.flatnonzero(offsets[1:] > offsets[:-1])
    owner = np.concatenate((np.searchsorted(offsets, breaks, side="right") - 1, filled))
    ends = np.concatenate((breaks, offsets[filled + 1]))
    order = np.lexsort((ends, owner))
    owner, ends = owner[order], ends[order]
    starts = offsets[owner]
    later = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    starts[later] = ends[later - 1] + 1
    value = hashed(starts, ends)
    for lane, salt in enumerate(_SALTS):
        np.add.at(equal[:, lane], owner, ta.mix(value ^ salt))
    starts, ends, owner = ta.words(data, offsets)
    if len(starts):
        value = hashed(starts, ends)
        line = np.searchsorted(breaks, starts)
        follows = np.zeros(len(starts), bool)
        follows[1:] = (owner[1:] == owner[:-1]) & (line[1:] == line[:-1])
        previous = np.where(follows, np.roll(value, 1), np.uint64(0))
        pair = ta.mix(value + np.uint64(3) * previous)
        lane = (pair >> np.uint64(40)).astype(np.int64) % SKETCH_LANES
        sign = ((pair & np.uint64(1)).astype(np.int64) << 1) - 1
        sums = np.bincount(owner * SKETCH_LANES + lane, sign, n * SKETCH_LANES)
        sketch = sums.astype(np.int64).astype(np.uint16).reshape(n, SKETCH_LANES)
    return equal, sketch


def packed(equal: np.ndarray, sketch: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text: the equality lanes, then the sketch lanes, little-endian."""
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(equal.astype("<u8"), sketch.astype("<u2"))]


def combine(a: str, b: str, sign: int = 1) -> str:
    """Fingerprint after adding (or with ``sign`` -1, removing) the paragraphs of ``b``."""
    cut = EQUAL_LANES * 16
    parts = [np.frombuffer(bytes.fromhex(x), kind) for kind, s in (("<u8", slice(0, cut)), ("<u2", slice(cut, None))) for x in (a[s], b[s])]
    both = [x + y if sign > 0 else x - y for x, y in (parts[:2], parts[2:])]
    return "".join(x.tobytes().hex() for x in both)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of word pairs that two texts have in common, 0 to 1, row by row; 1 if equal."""
    norm = lambda x: (x.view(np.int16).astype(np.float64) ** 2).sum(1)
    apart, total = norm(a[1] - b[1]), norm(a[1]) + norm(b[1])
    near = np.clip(1 - apart / np.maximum(total, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1), 1.0, near)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and fingerprint of each text, one row for each input row. Null counts as empty."""
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed(*vectors(*ta.text_bytes(batch.column(1)))), pa.string())], ["key", "fingerprint"])

    return chosen.mapInArrow(run, f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (part, key, text, guest) in key order within parts; each part ends with a guest, the next part's first row.

    The guest after the last part is the first row of all. So every row finds its successor in
    its own part, and no task sees more than its share.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("place"),
    )
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(rows.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts))) or [0.0]
    infinity = float("inf")
    rows = Bucketizer(splits=[-infinity, *cuts, infinity], inputCol="place", outputCol="part").transform(rows)
    rows = rows.withColumn("part", F.col("part").cast("int"))
    first = {r["part"]: r["first"] for r in rows.groupBy("part").agg(F.min("place").alias("first")).collect()}
    if not first:
        return rows.select("part", "key", "text", F.lit(False).alias("guest"))
    filled = sorted(first)
    host = {p: filled[i - 1] for i, p in enumerate(filled)}
    of_part = lambda values: F.element_at(F.lit([values.get(p, -1) for p in range(len(cuts) + 1)]), F.col("part") + 1)
    own = F.struct("part", F.lit(False).alias("guest"))
    guest = F.struct(of_part(host).cast("int").alias("part"), F.lit(True).alias("guest"))
    places = F.when(of_part(first) == F.col("place"), F.array(own, guest)).otherwise(F.array(own))
    return (rows.select("key", "text", "place", F.explode(places).alias("at"))
            .select("at.part", "key", "text", "at.guest", "place")
            .repartitionByRange(len(filled), "part").sortWithinPartitions("part", "guest", "place", "text")
            .select("part", "key", "text", "guest"))


def edit_comparison(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints follow an edit that replaces the last quarter of a text by the start of the next one.

    Returns the key, length, SHA-256 of the edited text, both fingerprints, and the likeness of
    the text's fingerprint to the edited one's and to the next text's. The last row's next is
    the first row. Rows with equal keys are ordered by text. Null counts as empty.
    """
    placed = with_next(docs, key, text)

    def emit(keys: list, texts: list[str]) -> pa.RecordBatch:
        """Results of all rows but the last, which is only looked at."""
        cut = [len(t) // 4 for t in texts[:-1]]
        edited = [t[:len(t) - c] + following[:c] for t, following, c in zip(texts, texts[1:], cut)]
        own = vectors(*ta.text_bytes(pa.array(texts, pa.large_string())))
        new = vectors(*ta.text_bytes(pa.array(edited, pa.large_string())))
        now, after = tuple(x[:-1] for x in own), tuple(x[1:] for x in own)
        return pa.RecordBatch.from_arrays([
            pa.array(keys[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(packed(*now), pa.string()), pa.array(packed(*new), pa.string()),
            pa.array(likeness(now, new)), pa.array(likeness(now, after)),
        ], ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in ta.batches(rows, 2):
            for k, t, guest in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                keys.append(k)
                texts.append(t)
                size += len(t)
                if guest or size > ta.CHUNK_BYTES:
                    if len(keys) > 1:
                        yield emit(keys, texts)
                    keys, texts, size = ([], [], 0) if guest else (keys[-1:], texts[-1:], len(t))

    schema = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return placed.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of an edited version of each text."""
    return edit_comparison(spark.read.parquet(f"{tables}/documents.parquet"))
