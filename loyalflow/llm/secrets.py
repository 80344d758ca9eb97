"""Secret scan with multipart credential linking.

Assignments, access ids and long hexadecimal strings are secrets on their own. A bare
random-looking string is not: it counts only if an identifier and an endpoint stand within
the same scope, because together they open something. Then all of its parts are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta

SCOPE = 300  # characters between the parts of one credential, at most

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.I | re.A)
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,12}://[^\s\"'<>]{4,}|\b(?:host|server|endpoint)\x20*[:=]\x20*[\w.-]{4,}|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", re.I | re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}")

BASE = ("assign", "access", "hex")
LINKED = ("login", "key", "endpoint")
Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Secrets that stand on their own, by start and then kind. Spans cover the whole match."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(a, b, BASE[k]) for a, k, b in sorted(found)]


class _Intervals:
    """Intervals sorted by start, of which those near a place are found by two searches."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.spans = spans
        self.starts = [a for a, _ in spans]
        self.reach = list(accumulate((b for _, b in spans), max))  # furthest end so far
        self.marks = [0] * (len(spans) + 1)

    def near(self, a: int, b: int, scope: int) -> tuple[int, int]:
        """Index range of the intervals at most ``scope`` from [a, b)."""
        return bisect_left(self.reach, a - scope), bisect_right(self.starts, b + scope)

    def mark(self, first: int, last: int) -> None:
        self.marks[first] += 1
        self.marks[last] -= 1

    def marked(self) -> list[tuple[int, int]]:
        return [x for x, depth in zip(self.spans, accumulate(self.marks)) if depth]


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak secrets with the identifier and endpoint that complete them."""
    if "://" not in text and "=" not in text and ":" not in text and "." not in text:
        return []
    ends = _Intervals([m.span() for m in _ENDPOINT.finditer(text)])
    if not ends.spans:
        return []
    own = {(a, b) for a, b, k in base if k == "access"}
    logins = _Intervals(sorted([*own, *(m.span() for m in _LOGIN.finditer(text))]))
    if not logins.spans:
        return []
    taken = _Intervals(sorted([(a, b) for a, b, _ in base] + logins.spans + ends.spans))
    found: list[Span] = []
    for m in _RANDOM.finditer(text):
        a, b = m.span()
        first, last = taken.near(a + 1, b - 1, 0)
        if first < last:
            continue
        ids, points = logins.near(a, b, SCOPE), ends.near(a, b, SCOPE)
        if ids[0] < ids[1] and points[0] < points[1]:
            found.append((a, b, "key"))
            logins.mark(*ids)
            ends.mark(*points)
    found += [(*x, "login") for x in logins.marked() if x not in own]
    found += [(*x, "endpoint") for x in ends.marked()]
    return sorted(found)


def spans(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans with the linked ones, each by start and then kind."""
    base = base_spans(text)
    more = linked_spans(text, base)
    order = {k: i for i, k in enumerate(BASE + LINKED)}
    return base, sorted(base + more, key=lambda s: (s[0], order[s[2]], s[1])) if more else base


def redacted(text: str, found: list[Span]) -> str:
    """The text with each secret replaced by its kind in angle brackets; overlapping ones by the first kind."""
    out, done = [], 0
    for a, b, kind in sorted(found):
        if a >= done:
            out += [text[done:a], f"<{kind}>"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets in each text: key and ``spans``, an array of (start, end, kind).

    Positions count characters, ends are exclusive. One row for each input row, repeated rows
    too; null and empty texts have no spans. Other columns are left out.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows):
            found = [spans(t or "")[1] for t in batch.column(1).to_pylist()]
            listed = [[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, pa.list_(span))], ["key", "spans"])

    return chosen.mapInArrow(run, f"key {kind}, spans array<struct<start:bigint,end:bigint,kind:string>>").withColumnRenamed("key", key)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by its kind. Null stays null."""
    at = docs.columns.index(text)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows, at):
            texts = [t and redacted(t, spans(t)[1]) for t in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of the whole ``documents`` table, with counts and a digest of the base spans."""
    found = scan(spark.read.parquet(f"{tables}/documents.parquet"))
    kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(kind(k)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(joined(kind(*BASE)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
