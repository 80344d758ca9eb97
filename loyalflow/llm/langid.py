"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and scaled to length 1.
Each language has a few centroids, because its texts come in several styles. The language of
the centroid with the highest cosine wins. A text that is further from it than nearly all
texts it was made of is marked as rejected, with a lower score.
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

FIT_ROWS = 3_000  # labelled documents that the centroids are made of, at most
CENTROIDS = 3  # for each language
SIZE = 4096  # hashed n-grams
SHARPNESS = 25.0  # of the scores: how fast they fall with the distance to the next language
UNKNOWN = "und"
_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # IDF of each n-gram
    centroids: np.ndarray  # one row each
    language: np.ndarray  # index of each centroid's language
    nearest: np.ndarray  # cosine below which a text is rejected, by centroid


def counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed 2- and 3-byte strings of each text, one row a text. Digits and ASCII signs are left out."""
    n = len(offsets) - 1
    low = _FOLD[data]
    pair = low[:-1].astype(np.int32) * 251 + low[1:]
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets)) * SIZE
    two = owner[:len(pair)] + (pair * 40503 >> 4) % SIZE
    triple = (pair[:-1] * 31 + low[2:]).astype(np.int64)
    three = owner[:len(triple)] + (triple * 2654435761 >> 15) % SIZE
    same = owner[1:] == owner[:-1]
    keep = same & (pair != _BLANKS)
    inner = same[:-1] & same[1:] & (pair[:-1] != _BLANKS) & (pair[1:] != _BLANKS)
    total = np.bincount(two[keep], minlength=n * SIZE) + np.bincount(three[inner], minlength=n * SIZE)
    return total.reshape(n, SIZE)


_FOLD = ta.lower_ascii(np.arange(256, dtype=np.uint8))
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32
_BLANKS = 32 * 251 + 32


def vectors(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (0 for texts without n-grams)."""
    x = np.log1p(found).astype(np.float32) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in ta.batches(batches, text):
        for i in range(0, batch.num_rows, _ROWS):
            yield batch.slice(i, _ROWS)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each n-gram occurs. Tasks send one sum each."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(SIZE, np.int64)
        for batch in _slices(rows, 0):
            n += batch.num_rows
            total += (counts(*ta.text_bytes(batch.column(0))) > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, SIZE, dtype=np.int32)), pa.array(np.append(n, total))], ["gram", "n"])

    sums = docs.select(text).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SIZE + 1, np.int64)
    out[sums["gram"] + 1] = sums["n"]
    return int(out[0]), out[1:]


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of a spherical k-means, started from texts far from each other."""
    centres = [x.mean(0)]
    for _ in range(min(k, len(x)) - 1):
        centres.append(x[(x @ np.array(centres).T).max(1).argmin()])
    c = np.array(centres)
    for _ in range(rounds):
        own = (x @ c.T).argmax(1)
        c = np.array([x[own == i].mean(0) if (own == i).any() else c[i] for i in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    return c


def fit(docs: DataFrame, lang: str = "lang", rows: int = FIT_ROWS, key: str = "doc_id", text: str = "text") -> LanguageModel:
    """IDF over all documents that may be learned from; centroids from at most ``rows`` of them."""
    usable = docs.where(F.col(lang).isNotNull() & ~held_out(key))
    n, df = document_frequencies(usable, text)
    weights = np.log((1 + n) / (1 + df)).astype(np.float32) + 0.1
    sample = labelled_texts(docs, docs, lang, rows, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 0):
            x = vectors(counts(*ta.text_bytes(batch.column(0))), weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.string()), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "x"])

    seen = sample.mapInArrow(run, "lang string, x binary").toArrow()
    labels = np.array(seen["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(seen["x"].to_pylist()), np.float16).reshape(-1, SIZE).astype(np.float32)
    languages = sorted(set(labels))
    centroids, owner = [], []
    for i, name in enumerate(languages):
        own = cluster(x[(labels == name) & x.any(1)], CENTROIDS) if ((labels == name) & x.any(1)).any() else np.zeros((1, SIZE), np.float32)
        centroids.append(own)
        owner += [i] * len(own)
    c = np.concatenate(centroids) if centroids else np.zeros((0, SIZE), np.float32)
    near = x @ c.T if len(c) else np.zeros((len(x), 0))
    best = near.argmax(1) if len(c) else np.zeros(0, int)
    nearest = np.array([np.quantile(near[best == i, i], 0.01) if (best == i).any() else 0.0 for i in range(len(c))])
    return LanguageModel(languages, weights, c.astype(np.float32), np.array(owner, int), nearest)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of each text, one row for each input row.

    A null text, one without letters, or a model without languages gives ``und`` and score 0.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = chosen.schema["key"].dataType.simpleString()

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in _slices(rows, 1):
            data, offsets = ta.text_bytes(batch.column(1))
            letters = np.concatenate(([0], np.cumsum(ta.byte_classes(data) == ta.LETTER)))
            some = letters[offsets[1:]] > letters[offsets[:-1]]
            if not m.languages:
                names, p, far = [UNKNOWN] * len(some), np.zeros(len(some)), np.ones(len(some), bool)
            else:
                near = vectors(counts(data, offsets), m.weights) @ m.centroids.T
                best = near.argmax(1)
                top = np.stack([near[:, m.language == i].max(1) for i in range(len(m.languages))], 1)
                p = np.exp(SHARPNESS * (top - top.max(1, keepdims=True)))
                cosine = near[np.arange(len(near)), best]
                far = (cosine < m.nearest[best]) | ~some
                p = np.where(some, 1 / p.sum(1) * np.where(far, np.clip(cosine / np.maximum(m.nearest[best], 1e-9), 0, 1), 1), 0)
                names = [m.languages[i] if s else UNKNOWN for i, s in zip(m.language[best], some)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(p.astype(np.float64)), pa.array(far)], ["key", "lang_pred", "score", "rejected"])

    return chosen.mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of the whole ``documents`` table, learned from its own ``lang`` outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs, fit(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")
