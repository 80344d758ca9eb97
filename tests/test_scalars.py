import datetime as dt

import pytest
from pyspark.sql import functions as F

from loyalflow.functions.scalars import (
    canonical, category_lookup, clamp_decimal, clamp_int, day_name, discounted_value, format_id, is_weekend,
    keyed_uniform, PROVINCES,
)
from loyalflow.operators.cleaning import canonical_promo_id


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_keyed_uniform_known_value(spark):
    assert one(spark, keyed_uniform("demo", F.lit("C00001")))[0] == pytest.approx(0.43854577583260834, abs=1e-15)


def test_keyed_uniform_joins_key_parts_with_bar(spark):
    a, b = one(spark, keyed_uniform("arm", F.lit("C1"), F.lit("P9")), keyed_uniform("arm", F.lit("C1|P9")))
    assert a == b


def test_format_id_never_truncates(spark):
    assert tuple(one(spark, format_id("C", F.lit(1), 5), format_id("C", F.lit(123456), 5))) == ("C00001", "C123456")


def test_calendar_attributes(spark):
    r = one(spark, day_name(F.lit(dt.date(2024, 6, 30))), is_weekend(F.lit(dt.date(2024, 6, 30))),
            is_weekend(F.lit(dt.date(2024, 7, 1))))
    assert tuple(r) == ("Sunday", True, False)


def test_clamps_keep_nulls(spark):
    df = spark.createDataFrame([("24.99", 0), ("600.01", 3), (None, None), ("-5.00", -2)], "v string, i int")
    rows = df.select(clamp_decimal(F.col("v").cast("decimal(12,2)"), "25", "600").cast("string").alias("c"),
                     clamp_int("i", 1).alias("ci")).collect()
    assert [(r.c, r.ci) for r in rows] == [("25.00", 1), ("600.00", 3), (None, None), ("25.00", 1)]


def test_discounted_value(spark):
    r = one(spark, discounted_value(F.lit("10.10").cast("decimal(12,2)"), F.lit("Discount"), F.lit(15)).cast("string"),
            discounted_value(F.lit("10.10").cast("decimal(12,2)"), F.lit("BOGOF"), F.lit(15)).cast("string"),
            discounted_value(F.lit("10.10").cast("decimal(12,2)"), F.lit("Discount"), F.lit(None).cast("int")))
    assert tuple(r) == ("8.59", "10.10", None)


def test_canonical_matching(spark):
    # made-up spellings as they appear in a raw CRM export
    vals = ["  gauteng ", "KWAZULU‐NATAL", "KwaZulu-Natal  ", "12 Long Street, Cape Town", None]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(canonical("p", PROVINCES, hyphen_fold=True)).collect()]
    assert got == ["Gauteng", "KwaZulu-Natal", "KwaZulu-Natal", None, None]


def test_canonical_promo_id(spark):
    df = spark.createDataFrame([(v,) for v in ["p7", " P011 ", "P0007", "P1234", "X12", None, "P"]], "p string")
    got = [r[0] for r in df.select(canonical_promo_id("p")).collect()]
    assert got == ["P007", "P011", "P007", "P1234", None, None, None]


def test_category_lookup_unknown_fails_without_default(spark):
    df = spark.createDataFrame([("Gold",), ("Platinum",)], "t string")
    assert [r[0] for r in df.select(category_lookup("t", {"Gold": 1.5}, 1.0)).collect()] == [1.5, 1.0]
    with pytest.raises(Exception):
        df.select(category_lookup("t", {"Gold": 1.5})).collect()
