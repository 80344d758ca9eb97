"""Bounded samples of labelled documents for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalflow.session import cut_lineage


def held_out(key: str | Column) -> Column:
    """A third of all documents, by a checksum of their key, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``rows`` documents (text, label) that may be learned from, picked by a hash of their key.

    Rows without a label are left out; if a key or a text has several labels, the highest counts.
    Equal texts count once. The
    sample lies in the shared checkpoint folder, so each pass of a fit reads it, not the corpus.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
              .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return cut_lineage(texts.join(F.broadcast(chosen), "key").groupBy("text").agg(F.max("label").alias("label")))
