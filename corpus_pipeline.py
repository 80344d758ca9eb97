"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the documents kept so far and the folder of tables. All but
the last return the columns of ``documents`` and ``ROW``, a number that each row has for itself:
documents may lack an id or share one. The last adds the token ids and what they decode to.
Documents may have any other columns: they go through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import bpe, decontaminate, neardup, secrets, toxicity
from loyalflow.session import cut_lineage, shared_dir

SIMILARITY = 80  # percent of shared shingles from which two documents are near duplicates

ROW = "_corpus_pipeline_row"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``, written if it is new, so that every later read sees the same numbers."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one, where their names can't meet those that an operator adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(columns: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity stays under the limit, numbered; the labels name documents of the corpus."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    clean = toxicity.score(packed(docs), model).where(F.col("toxicity") < toxicity.REJECT_AT)
    return clean.select(*unpacked(docs.columns)).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    docs = numbered(docs)
    groups = neardup.near_duplicates(docs, ROW, percent=SIMILARITY).select(ROW, "component_id")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    stay = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(first)[ROW].alias(ROW))
    return docs.join(stay, ROW, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    docs = numbered(docs)
    leaks = decontaminate.contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), ROW).select(ROW).distinct()
    return docs.join(leaks, ROW, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced by their kind and ``n_chars`` counted anew."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their token ``ids``, the text these ``decoded`` to, and ``exact``: whether it is the document's.

    A name that the documents use themselves gets underscores at its end.
    """
    docs = docs.drop(ROW)
    free = lambda name: free(f"{name}_") if name in docs.columns else name
    coded = bpe.encode_decode(packed(docs), keep=True).withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")))
    return coded.select(*unpacked(docs.columns), *[F.col(c).alias(free(c)) for c in ("ids", "decoded", "exact")])


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under the shared folder and read again."""
    out = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
