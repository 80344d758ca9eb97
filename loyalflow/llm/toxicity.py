"""Toxic passages: maximum-scoring segments over token log-odds.

A token's score is the log-odds of its word or word beginning in toxic against other
documents, smoothed by a Dirichlet prior in proportion to overall use. Tokens without
significant odds share one small negative score. In one pass over a text, every maximal
segment of positive sum is found. Such sums follow an extreme-value law in ordinary text,
so a segment counts by how far it exceeds the best one to expect in a text of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta
from loyalflow.llm.samples import held_out, labelled_texts

FIT_ROWS = 20_000  # labelled documents to learn from, at most
PRIOR = 500.0  # weight of the Dirichlet prior, in tokens, beside one for each form
SIGNIFICANT = 4.0  # standard errors from even odds
PREFIXES = (4, 5, 6)  # bytes of a word's beginning, beside the whole word
REJECT_AT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    keys: np.ndarray  # sorted hashes of words and word beginnings with significant odds
    odds: np.ndarray
    other: float  # score of any other token
    expected: float  # constant K of the extreme-value law
    slope: float = 1.0
    offset: float = 0.0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's forms (one row a word: beginnings, then the whole) and each word's text."""
    inside = ta.byte_classes(data) == ta.LETTER if len(data) else np.zeros(0, bool)
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[heads], finish[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    hashed = ta.SegmentHash(ta.lower_ascii(data))
    forms = [hashed(starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in PREFIXES] + [hashed(starts, ends)]
    return np.stack(forms, 1), np.searchsorted(offsets, starts, side="right") - 1


def count_forms(sample: DataFrame) -> DataFrame:
    """Word forms of the sample with the number of toxic and of other documents that have them."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows, 0):
            forms, owner = tokens(*ta.text_bytes(batch.column(0)))
            toxic = np.asarray(batch.column(1).cast(pa.int64())) > 0
            # A form counts once a document, so that a repeated phrase doesn't look like common use.
            each = np.repeat(owner, forms.shape[1])
            _, once = np.unique(ta.mix(forms.ravel() + each.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            keys, where = np.unique(forms.ravel()[once], return_inverse=True)
            bad = np.bincount(where, toxic[each[once]], len(keys)).astype(np.int64)
            total = np.bincount(where, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(total - bad)], ["form", "toxic", "other"])

    return sample.mapInArrow(run, "form long, toxic long, other long").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def segments(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal segments of positive sum: first token, last token, sum.

    Only tokens with a positive score are listed; each token between them adds ``gap``, a
    negative number. Runs in time linear in the listed tokens.
    """
    stack: list[list] = []  # first, last, sum before it, sum up to its end, nearest earlier one with a smaller sum before it
    total, at = 0.0, -1
    for place, score in zip(places, scores):
        total += gap * (place - at - 1)
        at = place
        new = [place, place, total, total + score, len(stack) - 1]
        total += score
        while True:
            j = new[4]
            while j >= 0 and stack[j][2] >= new[2]:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= new[3]:
                new[4] = j
                stack.append(new)
                break
            new = [stack[j][0], new[1], stack[j][2], new[3], stack[j][4]]
            del stack[j:]
    return [(a, b, high - low) for a, b, low, high, _ in stack]


def evidence(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """How far each text's segments exceed chance, and the significant ones by word position."""
    n = len(offsets) - 1
    out, found = np.full(n, -math.log(model.expected + 1)), [[] for _ in range(n)]
    forms, owner = tokens(data, offsets)
    if not len(forms) or not len(model.keys):
        return out, found
    at = np.minimum(np.searchsorted(model.keys, forms), len(model.keys) - 1)
    known = model.keys[at] == forms
    # Of a word's forms the one with the clearest odds speaks for it.
    odds = np.where(known, model.odds[at], 0)
    score = np.take_along_axis(odds, np.abs(odds).argmax(1)[:, None], 1)[:, 0]
    first = np.searchsorted(owner, np.arange(n + 1))
    hits = np.flatnonzero(score > 0)
    edges = np.searchsorted(hits, first)
    length = np.diff(first)
    for doc in np.flatnonzero(length):
        chance = math.log(model.expected * length[doc] + 1)
        mine = hits[edges[doc]:edges[doc + 1]]
        if not len(mine):
            out[doc] = -chance
            continue
        parts = segments((mine - first[doc]).tolist(), score[mine].tolist(), model.other)
        found[doc] = [s for s in parts if s[2] > chance]
        out[doc] = sum(s[2] - chance for s in found[doc]) if found[doc] else max(s[2] for s in parts) - chance
    return out, found


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn odds and calibration from at most ``rows`` labelled documents outside the held-out third.

    The driver gets the forms with significant odds, and one number for each sampled document.
    Without labels of both kinds every text later scores 0.
    """
    sample = labelled_texts(docs, labels, label, rows, key, text)
    counts = count_forms(sample)
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    forms = len(PREFIXES) + 1
    bad, good = (totals["toxic"] or 0) / forms, (totals["other"] or 0) / forms
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, 0.0, -20.0)
    prior = 1 + PRIOR * (F.col("toxic") + F.col("other")) / (bad + good)
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = F.log(a / (bad + PRIOR - a)) - F.log(b / (good + PRIOR - b))
    clear = (counts.withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / a + 1 / b))
             .where(F.abs("z") >= SIGNIFICANT).select("form", "odds", "toxic", "other").toPandas())
    keys = clear["form"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    up = clear["odds"] > 0
    share = lambda column, total: min(0.5, clear.loc[up, column].sum() / forms / total)
    other = min(-0.01, math.log((1 - share("toxic", bad)) / (1 - share("other", good))))
    model = ToxicityModel(keys[order], clear["odds"].to_numpy(float)[order], other, 0.01)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(evidence(model, *ta.text_bytes(batch.column(0)))[0]), batch.column(1).cast(pa.int64())], ["x", "y"])

    seen = sample.mapInArrow(run, "x double, y long").toPandas()
    slope, offset = logistic(seen["x"].to_numpy(), (seen["y"] > 0).to_numpy(float))
    return ToxicityModel(model.keys, model.odds, model.other, model.expected, slope, offset)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit by Newton steps, lightly held to 0."""
    design, w = np.stack((x, np.ones_like(x)), 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 1e-2 * w
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope).clip(-2, 2)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``passages``, the significant segments as (first word, last word, score).

    All rows and columns stay; earlier columns of these names are replaced. Null and empty
    texts have no passage and the lowest score.
    """
    docs = docs.drop("toxicity", "passages")
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in ta.batches(rows, at):
            x, found = evidence(m, *ta.text_bytes(batch.column(at)))
            p = 1 / (1 + np.exp(-np.clip(m.slope * x + m.offset, -30, 30)))
            listed = [[{"first": a, "last": b, "score": s} for a, b, s in f] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array(listed, pa.list_(span))], [*batch.schema.names, "toxicity", "passages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, schema + ", toxicity double, passages array<struct<first:bigint,last:bigint,score:double>>")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = score(docs, model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_AT).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )
