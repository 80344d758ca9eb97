"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. How likely depends on features of the line and of its neighbours,
and on how often good and bad lines follow each other. Forward and backward sums give every
line's chance of being bad; their mean, weighted by line length, gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta
from loyalflow.llm.samples import held_out, labelled_texts
from loyalflow.llm.toxicity import logistic

FIT_ROWS = 4_000  # labelled documents to learn from, at most
STEPS = 150  # of gradient ascent, in each of two passes
OWN = 11  # features of one line, without its neighbours


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of a line's and its neighbours' features, towards bad
    switch: np.ndarray  # 2 x 2 scores of good (0) and bad (1) lines in a row
    slope: float
    offset: float


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that isn't blank, the line's text, and its length in bytes."""
    n = len(offsets) - 1
    if not len(data):
        return np.zeros((0, 3 * OWN), np.float32), np.zeros(0, np.int64), np.zeros(0)
    starts, ends, owner = ta.words(data, offsets)
    if not len(starts):
        return np.zeros((0, 3 * OWN), np.float32), np.zeros(0, np.int64), np.zeros(0)
    breaks = np.flatnonzero(data == 0x0A)
    of_break = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (of_break[1:] != of_break[:-1]))))
    count = np.diff(np.append(first, len(starts)))
    a, b = starts[first], ends[first + count - 1]
    doc = owner[first]
    kinds = ta.byte_classes(data)
    share = lambda flags: (lambda c: (c[b] - c[a]) / (b - a))(np.concatenate(([0], np.cumsum(flags, dtype=np.int64))))
    hashed = ta.SegmentHash(data)
    word = hashed(starts, ends)
    line = np.repeat(np.arange(len(first)), count)
    again = np.zeros(len(word))
    again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    signs = kinds[ends - 1] == ta.OTHER
    letters = ta.LETTER == kinds[starts]
    text = ta.mix(hashed(a, b) + doc.astype(np.uint64))
    _, where, times = np.unique(text, return_inverse=True, return_counts=True)
    own = np.stack([
        np.log1p(b - a), np.log1p(count), (b - a) / count / 8,
        share(kinds == ta.LETTER), share(kinds == ta.DIGIT), share(kinds == ta.OTHER), share((data >= 65) & (data <= 90)),
        np.bincount(line, again) / count, np.bincount(line, signs) / count, 1 - np.bincount(line, letters) / count,
        np.log(times[where]),
    ], 1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (doc[1:] == doc[:-1])[:, None]
    before[1:] = own[:-1] * joined
    after[:-1] = own[1:] * joined
    return np.concatenate((own, before, after), 1), doc, (b - a).astype(float)


class Chains:
    """Lines of many documents by position, so that one array operation steps through all documents."""

    def __init__(self, doc: np.ndarray):
        edge = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, int)
        size = np.diff(np.append(edge, len(doc)))
        order = np.argsort(-size, kind="stable")
        self.first, self.size = edge[order], size[order]
        self.live = np.searchsorted(-self.size, -np.arange(1, int(size.max(initial=0)) + 1), side="right")

    def marginals(self, emit: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each line to be bad, and the expected number of each pair of neighbours."""
        forward = np.zeros((len(emit), 2))
        backward = np.zeros((len(emit), 2))
        local = np.stack((np.zeros_like(emit), emit), 1)
        for t, n in enumerate(self.live):
            at = self.first[:n] + t
            if t:
                last = forward[at - 1]
                forward[at] = local[at] + np.logaddexp(last[:, :1] + switch[0], last[:, 1:] + switch[1])
            else:
                forward[at] = local[at]
            forward[at] -= forward[at].max(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(self.live) - 1, 0, -1):
            at = self.first[:self.live[t]] + t
            follow = backward[at] + local[at]
            joint = forward[at - 1][:, :, None] + switch + follow[:, None, :]
            joint = np.exp(joint - joint.max((1, 2), keepdims=True))
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            back = np.logaddexp(switch[:, 0] + follow[:, :1], switch[:, 1] + follow[:, 1:])
            backward[at - 1] = back - back.max(1, keepdims=True)
        odds = (forward + backward) @ np.array([-1.0, 1.0])
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40))), pairs


def _train(x: np.ndarray, bad: np.ndarray, doc: np.ndarray, w: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent (Adam) on the likelihood of the labels ``bad``."""
    chains, n = Chains(doc), len(x)
    joined = doc[1:] == doc[:-1]
    seen = np.array([[(joined & (bad[:-1] == i) & (bad[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)
    theta = np.concatenate((w, switch.ravel()))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        w, switch = theta[:-4], theta[-4:].reshape(2, 2)
        p, pairs = chains.marginals(x @ w, switch)
        slope = np.concatenate((x.T @ (bad - p), (seen - pairs).ravel())) / n - 1e-3 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return theta[:-4], theta[-4:].reshape(2, 2)


def badness(model: QualityModel, x: np.ndarray, doc: np.ndarray, size: np.ndarray, n: int) -> np.ndarray:
    """Mean chance of a document's lines to be bad, weighted by length; 1 for documents without lines."""
    if not len(x):
        return np.ones(n)
    x = np.concatenate(((x - model.mean) / model.scale, np.ones((len(x), 1))), 1)
    p, _ = Chains(doc).marginals(x @ model.weights, model.switch)
    total = np.bincount(doc, size, n)
    return np.where(total > 0, np.bincount(doc, size * p, n) / np.maximum(total, 1), 1.0)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, label: str = "quality", key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from at most ``rows`` labelled documents outside the held-out third (label 1: good).

    Labels are for documents, but a bad document may have good lines. So lines first take their
    document's label; after a first fit, lines of bad documents that look good are relabelled,
    and the second fit starts from the first. Without labels every score is 0.5.
    """
    sample = labelled_texts(docs, labels, label, rows, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(batches, 0):
            x, doc, size = line_features(*ta.text_bytes(batch.column(0)))
            edge = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(1).cast(pa.int64()), pa.array([x[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary()),
                pa.array([size[a:b].tobytes() for a, b in zip(edge, edge[1:])], pa.binary()),
            ], ["y", "x", "size"])

    seen = sample.mapInArrow(run, "y long, x binary, size binary").toArrow()
    good = np.array(seen["y"].to_pylist(), float) > 0
    x = np.frombuffer(b"".join(seen["x"].to_pylist()), np.float32).reshape(-1, 3 * OWN)
    size = np.frombuffer(b"".join(seen["size"].to_pylist()))
    doc = np.repeat(np.arange(len(good)), [len(s) // 8 for s in seen["size"].to_pylist()])
    blank = QualityModel(np.zeros(3 * OWN), np.ones(3 * OWN), np.zeros(3 * OWN + 1), np.zeros((2, 2)), 0.0, 0.0)
    if not len(x) or good.all() or not good.any():
        return blank
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = np.concatenate(((x - mean) / scale, np.ones((len(x), 1))), 1)
    bad = (~good[doc]).astype(float)
    w, switch = _train(z, bad, doc, np.zeros(z.shape[1]), np.zeros((2, 2)))
    alone = 1 / (1 + np.exp(-np.clip(z @ w, -40, 40)))
    w, switch = _train(z, bad * (alone > 0.2), doc, w, switch)
    model = QualityModel(mean, scale, w, switch, 1.0, 0.0)
    slope, offset = logistic(_stretched(badness(model, x, doc, size, len(good))), good.astype(float))
    return QualityModel(mean, scale, w, switch, slope, offset)


def _stretched(share: np.ndarray) -> np.ndarray:
    """Log-odds of a share, so that small shares of bad text stay apart."""
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``quality`` (0 to 1, higher is better), one row for each input row.

    Null, empty and blank texts have no line and score like a text of bad lines only.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = chosen.schema["key"].dataType.simpleString()

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in ta.batches(rows):
            share = badness(m, *line_features(*ta.text_bytes(batch.column(1))), batch.num_rows)
            p = 1 / (1 + np.exp(-np.clip(m.slope * _stretched(share) + m.offset, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["key", "quality"])

    return chosen.mapInArrow(run, f"key {kind}, quality double").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )
