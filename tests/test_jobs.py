"""Jobs against expected values worked out by hand, and against each other. All rows here are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalflow.operators import cleaning, features, labels, models, profiling, quality
from loyalflow.plans import batch
from loyalflow.plans.context import MEMBER_COLUMNS, RunContext
from loyalflow.functions.scalars import discounted_value
from loyalflow.sources import csv_tables, files
from loyalflow.sources.schemas import SCHEMAS
from loyalflow.sources.tables import SchemaMismatch

D = dt.date


def rows_of(spark, table, rows):
    """Rows of a raw table from dicts; columns left out are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_churn_history_equals_labels_of_each_day(spark, sf001):
    ctx = RunContext(spark, sf001)
    dates = [D(2023, 9, 4), D(2024, 7, 15), D(2024, 12, 30)]
    history = labels.churn_history(features.population_spine(ctx.intervals, dates), ctx.member_rows, dates[-1]).collect()
    for day in dates:
        expected = batch.churn_label(spark, sf001, as_of=day).collect()
        assert sorted((tuple(r)[1:] for r in history if r.as_of == day), key=str) == sorted(map(tuple, expected), key=str)


def test_basket_factor_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("10.10"), "Discount", 15), (Decimal("10.10"), "BOGOF", 15), (Decimal("10.10"), "Discount", None)], "v decimal(12,2), t string, p int")
    got = df.select(*[discounted_value("v", "t", "p", f) for f in ("0.95", "1.20")]).collect()
    assert [tuple(map(str, r)) for r in got] == [("8.16", "10.30"), ("9.60", "12.12"), ("None", "None")]


def test_base_bridge_of_joins_moves_and_exits(spark):
    end, start = D(2024, 1, 31), D(2023, 12, 31)
    spine = spark.createDataFrame([
        (start, "stays", "Gold", None), (end, "stays", "Gold", None), (start, "moves", "Silver", None), (end, "moves", "Gold", None),
        (start, "leaves", None, D(2024, 1, 9)), (end, "leaves", None, D(2024, 1, 9)), (end, "joins", "Gold", None),
    ], "as_of date, customer_id string, loyalty_tier string, exit_date date")
    got = {r.loyalty_tier: tuple(r)[3:] for r in profiling.member_base_bridge(spine, D(2024, 1, 1), D(2024, 2, 1)).collect()}
    # opening, joined, exited, moved in, moved out, closing
    assert got == {"Gold": (1, 1, 0, 1, 0, 3), "Silver": (1, 0, 0, 0, 1, 0), None: (1, 0, 1, 0, 0, 0)}


def test_cleaning_keeps_the_latest_payload_and_flags_rows(spark):
    members = rows_of(spark, "loyalty_members", [
        {"customer_id": "C1", "join_date": D(2024, 1, 10), "updated_at": dt.datetime(2024, 1, 10)},
        {"customer_id": "C00000", "join_date": D(2023, 1, 1), "updated_at": dt.datetime(2023, 1, 1)}])
    good = {"customer_id": "C1", "transaction_date": D(2024, 1, 10), "order_value": Decimal("25.00"), "items_ordered": 1, "channel": " APP"}
    loaded = [dt.datetime(2024, 1, 11), dt.datetime(2024, 2, 1)]
    feed = rows_of(spark, "purchases", [
        {**good, "transaction_id": "T1", "loaded_at": loaded[0]}, {**good, "transaction_id": "T1", "order_value": Decimal("30.00"), "loaded_at": loaded[1]},
        {**good, "transaction_id": "T2", "transaction_date": D(2024, 1, 9)}, {**good, "transaction_id": "T3", "customer_id": "C00000"},
        {**good, "transaction_id": "T4", "order_value": Decimal("600.01")}, {**good, "transaction_id": "T5", "customer_id": None}])
    got = {r.transaction_id: r for r in cleaning.purchase_cleaning(feed, members).collect()}
    assert {k: (r.is_valid, r.is_member) for k, r in got.items()} == {
        "T1": (True, True), "T2": (True, False), "T3": (True, False), "T4": (False, False), "T5": (False, False)}
    assert (str(got["T1"].order_value), got["T1"].loads, got["T1"].channel, got["T1"].first_loaded_at) == ("30.00", 2, "App", loaded[0])


def test_quality_counts_nulls_and_limits(spark):
    members = rows_of(spark, "loyalty_members", [{"customer_id": "C1", "join_date": D(2024, 1, 10)}, {"customer_id": "C2"}, {"customer_id": "C00000", "join_date": D(2024, 1, 11)}])
    promos = rows_of(spark, "promotions", [{"promo_id": "P001", "promo_type": " discount", "discount_pct": 100, "start_date": D(2024, 1, 1), "end_date": D(2024, 1, 2)}])
    base = {"transaction_date": D(2024, 1, 10), "order_value": Decimal("600.00"), "items_ordered": 1, "day_of_week": "Wednesday", "is_weekend": False, "loadshedding_stage": 0}
    feed = rows_of(spark, "purchases", [
        {**base, "transaction_id": "T1", "customer_id": "C1"}, {**base, "transaction_id": "T1", "customer_id": "C2"},
        {**base, "transaction_id": "T2", "customer_id": "C3", "order_value": None}, {**base, "transaction_id": "T3", "customer_id": None, "items_ordered": 0},
        {**base, "transaction_id": "T4", "customer_id": "C00000", "day_of_week": "wednesday"}])
    red = rows_of(spark, "promo_redemptions", [
        {"redemption_id": "R1", "customer_id": "C1", "promo_id": "P001", "redemption_date": D(2024, 1, 2)},
        {"redemption_id": "R2", "customer_id": "C1", "promo_id": "P001"}, {"redemption_id": "R3", "customer_id": "C9", "promo_id": "P099", "redemption_date": D(2024, 1, 2)}])
    stage = spark.createDataFrame([(D(2024, 1, 10), 0)], "day date, stage int")
    got = {r.invariant: r.violations for r in quality.data_quality_report(feed, members, promos, red, stage).collect()}
    assert {k: v for k, v in got.items() if v} == {
        "dup_transaction": 1, "orphan_purchase": 1, "before_join": 2, "order_value_range": 1, "items_range": 1, "calendar_mismatch": 1,
        "orphan_redemption_customer": 1, "orphan_redemption_promo": 1, "redemption_window": 1}


def write_csv_files(spark, folder):
    """Four small files; transactions have their columns in another order, and one text has every awkward character."""
    days = [D(2024, m, d) for m in (1, 2) for d in (3, 20)]
    tables = {
        "customers": spark.createDataFrame([("C1", D(2024, 1, 1), "Gauteng", "26-35", "Male", "Gold", "App")], csv_tables.CSV_SCHEMAS["customers"]),
        "transactions": rows_of(spark, "purchases", [
            {"transaction_id": f"T{i}", "customer_id": "C1", "transaction_date": d, "order_value": Decimal("50.00"), "items_ordered": 1, "channel": "App", "loadshedding_stage": 2}
            for i, d in enumerate(days)]).drop("loaded_at"),
        "promotions": rows_of(spark, "promotions", [{"promo_id": "P001", "promo_name": ' a "b",\nc\\ \r\n', "start_date": D(2024, 1, 1), "end_date": D(2024, 1, 2)}, {"promo_id": "P002", "promo_name": ""}]),
        "promo_redemptions": rows_of(spark, "promo_redemptions", []),
    }
    for name, df in tables.items():
        files.write_csv(df.select(*reversed(df.columns)) if name == "transactions" else df, f"{folder}/{name}.csv")
    return tables


def test_column_report_counts_each_column_without_copying_rows(spark):
    rows = spark.createDataFrame([("a", 2, None), ("b", 2, None), (None, 1, None)], "k string, n int, x date")
    report = csv_tables.describe(rows, "t")
    assert [tuple(r) for r in sorted(report.collect(), key=lambda r: r.column_name)] == [
        ("t", "k", 3, 1, 2, "a", "b"), ("t", "n", 3, 0, 2, "1", "2"), ("t", "x", 3, 3, 0, None, None)]
    assert csv_tables.describe(rows.where("n > 9"), "t").select("rows", "nulls", "distinct_values").distinct().collect() == [(0, 0, 0)]
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_from_csv_files(spark, scratch):
    tables = write_csv_files(spark, scratch)
    report = {(r.table_name, r.column_name): r for r in csv_tables.load_csv_tables(spark, scratch, f"{scratch}/typed").collect()}
    for name, df in tables.items():
        assert sorted(spark.read.parquet(f"{scratch}/typed/{name}.parquet").collect(), key=str) == sorted(df.collect(), key=str)
    r = report["transactions", "order_value"]
    assert (r.rows, r.nulls, r.distinct_values, r.min_value) == (4, 0, 1, "50.00")
    csv_tables.programme_tables(spark, f"{scratch}/typed", f"{scratch}/tables")
    label = batch.churn_label(spark, f"{scratch}/tables").first()
    assert (label.qualified_date, label.churn_date) == (D(2024, 2, 20), D(2024, 4, 5))


@pytest.mark.parametrize("header", ["promo_id,promo_name", "redemption_id,customer_id,promo_id,redemption_date,value", "redemption_id,customer_id,promo_id,redemption_date,promo_id"])
def test_wrong_csv_headers_fail(spark, scratch, header):
    spark.createDataFrame([(header,)], "value string").coalesce(1).write.text(f"{scratch}/x.csv")
    with pytest.raises(SchemaMismatch):
        csv_tables.read_by_header(spark, f"{scratch}/x.csv", SCHEMAS["promo_redemptions"])


@pytest.mark.parametrize("line", ["R1,C1,P001,2024-02-30,1.00", "R1,C1,P001,2024-02-03,1.001", "R1,C1,P001,2024-02-03,x"])
def test_csv_values_of_another_type_fail(spark, scratch, line):
    header = ",".join(SCHEMAS["promo_redemptions"].fieldNames())
    spark.createDataFrame([(f"{header}\n{line}",)], "value string").coalesce(1).write.text(f"{scratch}/x.csv")
    with pytest.raises(Exception):
        csv_tables.read_by_header(spark, f"{scratch}/x.csv", SCHEMAS["promo_redemptions"]).collect()


def test_saved_model_scores_alike_and_refuses_other_features(spark, scratch):
    rows = spark.range(200).select((F.col("id") % 7).cast("double").alias("a"), ((F.col("id") % 7) > 3).cast("double").alias("label"))
    from pyspark.ml.feature import VectorAssembler
    rows = VectorAssembler(inputCols=["a"], outputCol="features").transform(rows)
    model = models.fit_churn_model(rows, max_iter=3)
    models.save_churn_model(spark, model, ["a"], scratch)
    loaded = models.load_churn_model(spark, scratch, ["a"])
    assert loaded.transform(rows).select("probability").collect() == model.transform(rows).select("probability").collect()
    with pytest.raises(ValueError):
        models.load_churn_model(spark, scratch, ["b"])


def test_kept_member_purchases_are_not_cleaned_again(spark, scratch):
    write_csv_files(spark, scratch)
    csv_tables.load_csv_tables(spark, scratch, f"{scratch}/typed")
    csv_tables.programme_tables(spark, f"{scratch}/typed", f"{scratch}/tables")
    ctx = RunContext(spark, f"{scratch}/tables")
    usual = ctx.member_rows.select(MEMBER_COLUMNS).collect()
    ctx.keep_member_rows()
    assert usual and sorted(ctx.member_rows.collect()) == sorted(usual)
    assert not any("purchases.parquet" in f for f in ctx.member_rows.inputFiles())
