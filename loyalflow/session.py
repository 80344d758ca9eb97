"""Session-level helpers: shared storage, sized broadcasts, programme calendar."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The programme's data window: both ends inclusive.
PROGRAMME_START = dt.date(2023, 1, 1)
PROGRAMME_END = dt.date(2024, 12, 31)

# Largest dimension we are willing to ship to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    A cluster names it; only a local session without one gets a fresh scratch
    folder (and the setting is filled in so later calls agree).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="loyalflow-")
        spark.conf.set("spark.checkpoint.dir", d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """Path of a new folder under the shared folder for one run of ``job``; the first write creates it."""
    base = shared_dir(spark)
    return f"{base}/loyalflow/{job}/{uuid.uuid4().hex}"


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when ``df`` is proven small; otherwise leave the join to a shuffle."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it from there.

    For wide rows that are read several times: they take a fraction of a checkpoint's disk, and each
    reader takes only the columns it needs.
    """
    path = run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def day_spine(spark: SparkSession, start=PROGRAMME_START, end=PROGRAMME_END, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    s, e = as_date(start), as_date(end)
    n = (e - s).days + 1
    return spark.range(max(n, 0)).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))
