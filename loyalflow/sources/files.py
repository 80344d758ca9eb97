"""Sinks and read-backs: CSV exports, typed Parquet tables, date-partitioned tables and
bucketed tables updated by key.

Overwrites go through Spark's own writers: a plain overwrite replaces the
target folder's files, and ``partitionOverwriteMode=dynamic`` replaces only
the partitions present in the written rows, leaving other dates or buckets
untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as nothing and empty texts as "". Another null text on reading keeps the two apart.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n", "nullValue": "\0"}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; replaces whatever an earlier export left in ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with a declared schema (quoted multi-line fields allowed)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a typed table (replacing the folder) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).options(**(CSV_OPTIONS if fmt == "csv" else {})).format(fmt).save(path))


def bucket_of(key: str | Column, buckets: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern in whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_matching(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether an upserted table has any bucket. Errors of the file system are raised."""
    return bool(_matching(spark, f"{path}/_bucket=*"))


def _apply(spark: SparkSession, journal: str, path: str) -> None:
    """Put the buckets of a complete journal into the table, then mark it as applied. Doing so twice is harmless."""
    write_partitions(spark.read.parquet(journal), path, ["_bucket"])
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{journal}/_APPLIED")
    mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(mark).close()


def recover(spark: SparkSession, path: str) -> None:
    """Finish upserts that were stopped between writing their journal and replacing all buckets."""
    for done in _matching(spark, f"{path}-journal/*/_SUCCESS"):
        journal = done.rsplit("/", 1)[0]
        if not _matching(spark, f"{journal}/_APPLIED"):
            _apply(spark, journal, path)


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, key: str, reduce_fn,
                 buckets: int = 64) -> None:
    """Upsert ``updates`` into a key-bucketed Parquet table.

    ``reduce_fn(rows) -> rows`` collapses any number of rows per key (stored
    and incoming) into the one row to keep; it must be order-independent and
    idempotent, so replaying a batch changes nothing.  The new buckets are first
    written in full to a journal beside the table.  If the job stops while it
    replaces the old ones, the next upsert begins by applying that journal again,
    so no stored row is lost.
    """
    recover(spark, path)
    inc = updates.withColumn("_bucket", bucket_of(key, buckets))
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        touched = inc.select("_bucket").distinct()
        old = stored.join(F.broadcast(touched), "_bucket", "left_semi")
        both = old.unionByName(inc, allowMissingColumns=True)
    else:
        both = inc
    merged = reduce_fn(both.drop("_bucket")).withColumn("_bucket", bucket_of(key, buckets))
    journal = f"{path}-journal/{uuid.uuid4().hex}"
    merged.write.parquet(journal)
    _apply(spark, journal, path)
    made = spark._jvm.org.apache.hadoop.fs.Path(journal)
    made.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(made, True)


def latest_per_key(rows: DataFrame, key: str, order: str, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Keep per ``key`` the row with the greatest ``order`` plus extra aggregates."""
    cols = [c for c in rows.columns if c != key and c not in (extra_aggs or {})]
    aggs = [F.max_by(F.struct(*cols), F.col(order)).alias("_p")]
    for name, agg in (extra_aggs or {}).items():
        aggs.append(agg.alias(name))
    g = rows.groupBy(key).agg(*aggs)
    return g.select(key, *[F.col(f"_p.{c}").alias(c) for c in cols], *(extra_aggs or {}).keys())
