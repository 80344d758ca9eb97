"""Upserts that are stopped half-way, and daily revenue of purchases that are resent with another date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loyalflow.operators.promos import redemption_reconciliation
from loyalflow.sources import files


def newest(rows):
    return files.latest_per_key(rows, "k", "v")


def test_stopped_upsert_loses_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    files.merge_latest(spark, path, rows(("a", 1), ("b", 1)), "k", newest, buckets=1)
    with monkeypatch.context() as m:
        m.setattr(files, "write_partitions", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            files.merge_latest(spark, path, rows(("b", 2), ("c", 1)), "k", newest, buckets=1)
    files.merge_latest(spark, path, rows(("d", 1)), "k", newest, buckets=1)
    got = {(r["k"], r["v"]) for r in spark.read.parquet(path).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 1), ("d", 1)}


def test_reconciliation_limits_are_exact(spark):
    values = {"R1": "9.69", "R2": "9.68", "R3": "12.24", "R4": "12.25"}
    day = dt.date(2024, 1, 1)
    canon = spark.createDataFrame([(k, "C1", "P001", day, v, True) for k, v in values.items()],
                                  "redemption_id string, customer_id string, promo_id_clean string, redemption_date date, v string, known boolean")
    canon = canon.withColumn("order_value_after", F.col("v").cast("decimal(12,2)"))
    pairs = spark.createDataFrame([("C1", day, "P001", "10.20")], "customer_id string, transaction_date date, promo_id string, v string")
    pairs = pairs.withColumn("discounted_value", F.col("v").cast("decimal(12,2)"))
    catalog = spark.createDataFrame([("P001", day, day)], "promo_id string, start_date date, end_date date")
    got = {r["redemption_id"]: r["matched"] for r in redemption_reconciliation(canon, pairs, catalog).collect()}
    assert got == {"R1": True, "R2": False, "R3": True, "R4": False}
