"""Near-duplicate documents by one-permutation MinHash.

1. Each text becomes the set of its word shingles. Equal sets are one class from here on,
   so thousands of copies cost as much as one.
2. One hash of each shingle puts it into one of some 200 to 300 bins; a bin keeps its smallest hash.
   Empty bins borrow from bins picked by a fixed random order for each bin (optimal
   densification), so short texts have full signatures whose agreement still equals similarity.
3. Groups of bins (bands) form bucket keys. In each bucket the most central class is the hub of
   a star: members are compared with the hub, not with each other.
4. Links are confirmed on the full sets. Classes that a star leaves in different components of
   one bucket are then compared directly, unless bounds show that they can't be similar: one has too
   many shingles of its own, or their parity bits differ in too many places. So no link is lost.

The number of bands and of bins in each follows from the similarity limit, so that two classes
at the limit miss each other in all buckets with a chance of ``MISS`` at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import textarrays as ta
from loyalflow.llm.components import components, merged
from loyalflow.session import cut_lineage

WORDS = 5  # in a shingle
PERCENT = 85  # least similarity if none is given: 100 * shared shingles >= PERCENT * all shingles of both
BANDS = 44  # at most, unless single bins need more
MISS = 4.2e-8
PARITY_WORDS = 8  # of 64 bits each
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def layout(percent: int) -> tuple[int, int]:
    """Number of bands and of bins in each: the most bins that ``BANDS`` bands can have within ``MISS``."""
    needed = lambda rows: math.ceil(math.log(MISS) / math.log1p(-(min(percent, 99) / 100) ** rows))
    rows = max((r for r in range(2, 17) if needed(r) <= BANDS), default=1)
    return needed(rows), rows


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the n+1 offsets of the texts.

    A text of fewer words has its whole word sequence as its only shingle; without words it has none.
    """
    n = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = ta.lower_ascii(data)
    starts, ends, owner = ta.words(data, offsets)
    word = ta.SegmentHash(data)(starts, ends)
    first = np.searchsorted(owner, np.arange(n + 1))
    size = np.diff(first)
    at = np.arange(len(word))
    left = first[owner + 1] - at  # words from here to the end of the text
    value = np.zeros(len(word), np.uint64)
    for k in range(words):
        there = left > k
        value[there] = ta.mix(value[there] * np.uint64(0x9E3779B97F4A7C15) + word[at[there] + k])
    keep = (left >= words) | (at == first[owner]) & (size[owner] < words)
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(n + 1))


def signatures(sets: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Densified one-permutation signatures, one row a text; rows of empty sets are undefined."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    value = ta.mix(sets ^ np.uint64(0x5851F42D4C957F2D))
    place = owner * bins + (value % np.uint64(bins)).astype(np.int64)
    out = np.full(n * bins, _NONE)
    order = np.lexsort((value, place))
    place, value = place[order], value[order]
    first = np.ones(len(place), bool)
    first[1:] = place[1:] != place[:-1]
    out[place[first]] = value[first]
    own = out.reshape(n, bins)
    out = own.copy()
    doc, bin_ = np.nonzero((own == _NONE) & (np.diff(offsets) > 0)[:, None])
    turn = 0
    while len(doc):
        turn += 1
        source = (ta.mix(bin_.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(turn << 32)) % np.uint64(bins)).astype(np.int64)
        found = own[doc, source]
        full = found != _NONE
        out[doc[full], bin_[full]] = found[full]
        doc, bin_ = doc[~full], bin_[~full]
    return out


def describe(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Key, size and digest (two 64-bit sums) of each text's shingle set, with its bucket keys."""
    bands, width = layout(percent)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows):
            sets, at = shingles(*ta.text_bytes(batch.column(1)))
            size = np.diff(at)
            total = lambda x: (lambda c: c[at[1:]] - c[at[:-1]])(np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64))))
            sign = signatures(sets, at, bands * width).reshape(-1, bands, width)
            band = np.broadcast_to(np.arange(bands, dtype=np.uint64), sign.shape[:2]).copy()
            for r in range(width):
                band = ta.mix(band * np.uint64(0x9E3779B97F4A7C15) + sign[:, :, r])
            # Sets this small are linked with equal ones only, which need no bucket.
            useful = (size + 1) * percent <= size * 100
            useful |= size * percent <= (size - 1) * 100
            kept = np.where(useful, bands, 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size), pa.array(ta.mix(total(sets)).view(np.int64)), pa.array(total(ta.mix(sets)).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(kept))), pa.int32()), pa.array(band[useful].ravel().view(np.int64))),
            ], ["doc", "n", "d1", "d2", "buckets"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc long, n long, d1 long, d2 long, buckets array<long>")


def parities(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each text: each shingle flips one. Two texts that differ in d shingles so differ in d bits at most."""
    n, size = len(offsets) - 1, PARITY_WORDS * 64
    owner = np.repeat(np.arange(n), np.diff(offsets))
    odd = np.bincount(owner * size + (ta.mix(sets) % np.uint64(size)).astype(np.int64), minlength=n * size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, PARITY_WORDS)


def bits_apart(a: str, b: str) -> Column:
    """Number of places where two texts' parity bits differ."""
    return sum((F.bit_count(F.col(f"{a}.w{i}").bitwiseXOR(F.col(f"{b}.w{i}"))) for i in range(PARITY_WORDS)), F.lit(0))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Shingle sets and parity bits of (doc, text) rows."""
    names = [f"w{i}" for i in range(PARITY_WORDS)]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.batches(rows):
            sets, at = shingles(*ta.text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.view(np.int64))),
                pa.StructArray.from_arrays([pa.array(w) for w in parities(sets, at).T], names)], ["doc", "shingles", "bits"])

    return docs.mapInArrow(run, f"doc long, shingles array<long>, bits struct<{', '.join(f'{n}:bigint' for n in names)}>")


def alike(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return shared * 100 >= (a + b - shared) * percent


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose documents a and b have similar enough full sets."""
    left, right = (sets.select(F.col("doc").alias(key), F.col("shingles").alias(of)) for key, of in (("a", "x"), ("b", "y")))
    both = merged(merged(pairs, left, "a"), right, "b")
    return both.where(alike(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent)).select(pairs.columns)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate documents: those that share ``percent`` of all shingles of both, at least.

    Returns the key, ``n_shingles``, ``component_id`` (the smallest key that the document is linked
    with directly or through others) and ``kept`` (whether that is its own), one row for each
    input row. Documents without words are linked with nothing. Rows without a key can't be named, so they
    are linked with nothing either: they are kept, without a component. Rows that repeat a key are one
    document if their texts are alike, and each keep their row.
    """
    rows = cut_lineage(describe(docs, key, text, percent))
    classes = cut_lineage(rows.where("n > 0 and doc is not null").groupBy("d1", "d2").agg(F.min("doc").alias("class"), F.min("n").alias("n"), F.min_by("buckets", "doc").alias("buckets")))
    member = classes.select(F.explode("buckets").alias("bucket"), "class", "n")
    crowded = member.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    member = cut_lineage(merged(member, crowded, "bucket"))
    central = member.groupBy("class").agg(F.sum("crowd").alias("weight"))
    member = cut_lineage(merged(member, central, "class"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = cut_lineage(shingle_sets(merged(texts, central.select(F.col("class").alias("doc")), "doc")).dropDuplicates(["doc"]))

    near = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    hubs = member.groupBy("bucket").agg(F.max(F.struct("weight", "class", "n")).alias("hub"))
    stars = (merged(member, hubs, "bucket").where((F.col("class") != F.col("hub.class")) & near(F.col("n"), F.col("hub.n")))
             .select(F.col("hub.class").alias("a"), F.col("class").alias("b")).distinct())
    links = cut_lineage(confirmed(stars, sets, percent))

    grouped = components(links)
    member = merged(member, grouped, member["class"] == grouped["node"], "left").select("bucket", "class", "n", F.coalesce("component", "class").alias("part"))
    mixed = member.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("bucket")
    open_ = cut_lineage(merged(member, mixed, "bucket"))
    # A shingle that no other open class has can't be shared, which rules out most pairs beforehand.
    own = (merged(sets, open_.select(F.col("class").alias("doc")).distinct(), "doc").select("doc", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("doc").alias("class"), F.count("*").alias("times")).where("times = 1").groupBy("class").agg(F.count("*").alias("own")))
    bits = sets.select(F.col("doc").alias("class"), "bits")
    open_ = cut_lineage(merged(merged(open_, own, "class", "left"), bits, "class")
                        .select("bucket", "class", "n", "part", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"), "bits"))
    every = open_.groupBy("class").agg(F.collect_set("bucket").alias("buckets"))
    open_ = merged(open_, every, "class").select("bucket", "class", "n", "part", "common", "bits", "buckets")
    other = open_.toDF("bucket", "b", "m", "rest", "shared", "marks", "others")
    overlap = F.least("common", "shared", (F.col("n") + F.col("m") - bits_apart("bits", "marks")) / 2)  # at most
    first = F.array_min(F.array_intersect("buckets", "others"))  # a pair comes up in one of its buckets only
    pairs = (merged(open_.withColumnRenamed("class", "a"), other, "bucket")
             .where((F.col("a") < F.col("b")) & (F.col("part") != F.col("rest")) & near(F.col("n"), F.col("m"))
                    & alike(overlap, F.col("n"), F.col("m"), percent) & (F.col("bucket") == first)).select("a", "b", "part", "rest"))
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = cut_lineage(confirmed(merged(pairs, tested, ["a", "b"], "left_anti"), sets, percent).select(F.col("part").alias("a"), F.col("rest").alias("b")))

    # Only the components that these links join are left to be contracted.
    joined = components(more).toDF("part", "whole")
    named = merged(classes, grouped, classes["class"] == grouped["node"], "left").select("d1", "d2", F.coalesce("component", "class").alias("part"))
    named = merged(named, joined, "part", "left").select("d1", "d2", F.coalesce("whole", "part").alias("component"))
    linked = F.when(F.col("doc").isNotNull() & (F.col("n") > 0), F.col("component"))
    return (merged(rows, named, ["d1", "d2"], "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce(linked, "doc").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
