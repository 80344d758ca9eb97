"""Hard negatives for contrastive training: vectors close to an anchor, but of another label.

1. Anchors are packed into blocks of fixed size. A few blocks at a time go to all tasks, which score
   every vector against them in one scan of the table. A task keeps the first rows of each anchor only.
2. The first scan finds an anchor's positives: its closest vectors of the same label. Each
   positive opens a window of scores, and the second scan finds the first rows of other labels in it.
3. What the tasks kept is shuffled once with a secondary sort: by anchor, then by
   descending score, then by id. The rows of an anchor stream by; its positives open their windows as they
   come, and each window emits negatives until it has enough. Memory holds the open windows, never an anchor's rows.

Scores are exact integer inner products of the vectors in steps of 1/256.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.session import cut_lineage

STEPS = 256  # in which a component counts
BLOCK = 1024  # anchors in a block
SHARED_BYTES = 32 << 20  # of anchors sent to all tasks at a time, whatever the size of the table
ROWS = 1024  # vectors scored against a block at a time
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in whole steps, padded with zeros to the longest, and whether each takes part.

    Null vectors and those with a null or non-finite component don't.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    good = np.isfinite(out).all(1) & column.is_valid().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        return np.clip(np.floor(out * STEPS), -2.0**62, 2.0**62), good


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, in the fastest number type that holds them.

    No partial sum exceeds the product of the two lengths. Products beyond 64 bits count as the largest or smallest number.
    """
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) * 1.001
    if bound < 2**24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    if bound < 2**53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LOW, _HIGH)


class First:
    """The first ``count`` rows of each slot so far: highest score, then smallest id."""

    def __init__(self, slots: int, count: int, low: np.ndarray):
        self.count, self.bar = count, low.astype(np.int64)  # a row under its slot's bar can't be among the first
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        slot, score, id_ = np.concatenate((self.slot, slot)), np.concatenate((self.score, score)), np.concatenate((self.id, id_))
        order = np.lexsort((id_, ~score, slot))
        slot, score, id_ = slot[order], score[order], id_[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (id_[1:] != id_[:-1])
        slot, score, id_ = slot[new], score[new], id_[new]
        start = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
        place = np.arange(len(slot)) - np.repeat(start, np.diff(np.append(start, len(slot))))
        keep = place < self.count
        last = place == self.count - 1
        self.bar[slot[last]] = score[last]
        self.slot, self.score, self.id = slot[keep], score[keep], id_[keep]


def _scan(vectors: DataFrame, shared, same: bool, count: int) -> DataFrame:
    """The first ``count`` rows of each window of the shared anchors that each task has seen, of the same label or of others.

    ``shared`` holds blocks of (ids, labels, vectors, low, high): windows are given as one column each of ``low`` and ``high``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = shared.value
        kept = [[First(len(ids), count, low[:, w]) for w in range(low.shape[1])] for ids, _, _, low, _ in blocks]
        for batch in batches:
            matrix, good = whole_vectors(batch.column(2))
            key, label = (batch.column(c).to_numpy(zero_copy_only=False)[good] for c in (0, 1))
            matrix = matrix[good]
            for at in range(0, len(key), ROWS):
                rows = slice(at, at + ROWS)
                for (ids, labels, anchors, _, high), windows in zip(blocks, kept):
                    score = products(anchors, matrix[rows])
                    fits = (labels[:, None] == label[rows]) == same
                    fits &= ids[:, None] != key[rows]
                    for w, first in enumerate(windows):
                        slot, row = np.nonzero(fits & (score >= first.bar.astype(score.dtype)[:, None]) & (score <= high[:, w].astype(score.dtype)[:, None]))
                        if len(slot):
                            first.add(slot, score[slot, row].astype(np.int64), key[rows][row])
        for (ids, *_), windows in zip(blocks, kept):
            for first in windows:
                yield pa.RecordBatch.from_arrays([pa.array(ids[first.slot]), pa.array(first.score), pa.array(first.id)], ["anchor", "score", "id"])

    return vectors.mapInArrow(run, "anchor long, score long, id long").withColumn("positive", F.lit(same)).distinct()


def _mine(positives: int, negatives: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stream rows sorted by anchor and falling score; emit the negatives of each positive's window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen, open_ = None, 0, []  # open windows: positive, its score, negatives so far
        for batch in batches:
            out: list[tuple[int, int, int, int, int, int]] = []
            for now, score, positive, id_ in zip(*(c.to_pylist() for c in batch.columns)):
                if now != anchor:
                    anchor, seen, open_ = now, 0, []
                if positive:
                    if seen < positives:
                        open_.append([id_, score, 0])
                    seen += 1
                    continue
                for window in open_:
                    if low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], id_, window[1], score))
                open_ = [w for w in open_ if w[2] < negatives and 100 * score >= low * w[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, _TYPES)], _NAMES)

    return run


_NAMES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows into blocks of at most ``BLOCK``: one row each, with lists of ids, labels and vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), c) for c in part.columns], part.schema.names)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The closest vectors of other labels that are clearly farther from an anchor than a positive is.

    ``anchors`` is a condition on the rows. The positives of an anchor are its first other rows of
    the same label, by score, then id. For each, the first ``negatives`` rows of other labels are returned whose score
    is from ``low`` to ``high`` percent of the positive's, with ``rank`` from 1.

    Rows without an id, a label or a whole vector take no part. Shorter vectors count as followed by zeros.
    Rows that repeat an id with the same label and score count once; an anchor with several rows is
    scored by one of them. Anchors without positives, or positives without negatives, return nothing.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), anchors.alias("anchor"))
    rows = rows.where("key is not null and label is not null and vector is not null")
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    chosen = rows.where(F.col("anchor") & whole).groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.label", "row.vector")
    blocks = cut_lineage(chosen.mapInArrow(_blocks, "keys array<long>, labels array<long>, vectors array<array<double>>").withColumn("block", F.monotonically_increasing_id()))
    rows = rows.drop("anchor")
    sizes = blocks.select("block", F.array_max(F.transform("vectors", F.size)).alias("width")).collect()
    names = sorted(r["block"] for r in sizes)
    together = max(1, SHARED_BYTES // (BLOCK * 8 * max((r["width"] for r in sizes), default=1) + 1))
    context, found = vectors.sparkSession.sparkContext, None
    for at in range(0, len(names), together):
        held = []
        for b in blocks.where(F.col("block").isin(names[at:at + together])).toArrow().to_batches():
            for i in range(b.num_rows):
                ids, labels = (b.column(c)[i].values.to_numpy() for c in (0, 1))
                held.append((ids, labels, whole_vectors(b.column(2)[i].values)[0]))
        edge = lambda value, ids, n=1: np.full((len(ids), n), value)
        near = cut_lineage(_scan(rows, context.broadcast([(*b, edge(_LOW, b[0]), edge(_HIGH, b[0])) for b in held]), True, positives))
        best = near.groupBy("anchor").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", (-F.col("id")).alias("id"))), asc=False), 1, positives)["score"].alias("scores"))
        scores = {r["anchor"]: r["scores"] for r in best.collect()}
        windows = []
        for ids, labels, matrix in held:
            floor, top = edge(_HIGH, ids, positives), edge(_LOW, ids, positives)  # closed, unless there is a positive
            for i, anchor in enumerate(ids.tolist()):
                for w, p in enumerate(scores.get(anchor, ())):
                    floor[i, w], top[i, w] = -(-low * p // 100), high * p // 100
            windows.append((ids, labels, matrix, floor, top))
        far = cut_lineage(_scan(rows, context.broadcast(windows), False, negatives))
        found = near.union(far) if found is None else found.union(near).union(far)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    # Among equal scores positives come first: a window may take in its positive's own score.
    falling = found.select("anchor", "score", "positive", "id").repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "id")
    return falling.mapInArrow(_mine(positives, negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
