"""Net spending effects, tier reviews and outage losses against values worked out by hand. All rows are made up for the tests."""

import datetime as dt
import math

import pytest

from loyalflow.operators import outlets, profiling

D, T = dt.date, dt.datetime


def money(spark, rows):
    return spark.createDataFrame(rows, "c string, d date, v double").selectExpr("c customer_id", "d transaction_date", "cast(v as decimal(12,2)) order_value")


def test_net_spend_counts_members_who_buy_nothing(spark):
    promos = spark.createDataFrame([("P1", D(2024, 1, 1), D(2024, 1, 10)), ("P2", D(2024, 12, 1), D(2024, 12, 10)), ("P3", D(2024, 1, 1), D(2024, 1, 2))],
                                   "promo_id string, start_date date, end_date date")
    seen = [("A", "P1", True), ("B", "P1", True), ("C", "P1", False), ("D", "P1", False), ("E", "P1", None), ("A", "P2", True)]
    exposures = spark.createDataFrame([(*r, T(2023, 12, 1)) for r in seen], "customer_id string, promo_id string, treated boolean, assigned_at timestamp_ntz")
    spent = money(spark, [("A", D(2024, 1, 1), 60.0), ("A", D(2024, 1, 10), 40.0), ("B", D(2024, 2, 7), 50.0), ("B", D(2024, 2, 8), 500.0),
                          ("C", D(2024, 1, 5), 40.0), ("E", D(2024, 1, 5), 99.0), ("C", D(2023, 12, 31), 70.0)])
    got = {r.promo_id: tuple(r)[1:] for r in profiling.net_spend(exposures, promos, spent).collect()}
    assert got.keys() == {"P1", "P2"}
    assert got["P1"] == (2, 2, 50.0, 20.0, 25.0, 0.0, 55.0, pytest.approx(math.sqrt(1250 / 2 + 800 / 2)))
    assert got["P2"] == (1, 0, 0.0, None, None, None, None, None)


def test_tier_review_uses_whole_months_since_joining(spark):
    people = [("few", D(2023, 1, 1), "Silver", None), ("new", D(2024, 1, 1), "Bronze", None), ("many", D(2023, 1, 1), "Bronze", None), ("later", D(2024, 2, 2), "Gold", None),
              ("none", D(2023, 1, 1), None, D(2024, 3, 31)), ("gone", D(2023, 1, 1), "Gold", D(2024, 3, 30))]
    profile = spark.createDataFrame(people, "customer_id string, join_date date, loyalty_tier string, exit_date date")
    rows = [("few", D(2023, 12, 1), 1.0), ("few", D(2024, 2, 29), 1.0), ("few", D(2024, 3, 1), 1.0), ("few", D(2023, 11, 30), 1.0)]
    rows += [("new", D(2024, 1, 1), 1.0)] * 4 + [("many", D(2024, 1, 9), 1.0)] * 19 + [("later", D(2024, 2, 3), 1.0)]
    got = {r.customer_id: tuple(r)[2:] for r in profiling.tier_visit_review(profile, money(spark, rows), D(2024, 3, 30)).collect()}
    assert got == {"few": (3, 2, 2 / 3, 4, 10, "below"), "new": (2, 4, 2.0, 2, 6, "within"), "many": (3, 19, 19 / 3, 2, 6, "above"),
                   "later": (0, 0, None, 8, 16, None), "none": (3, 0, 0.0, None, None, None)}
    # the last day of a month completes it
    assert profiling.tier_visit_review(profile, money(spark, rows), D(2024, 2, 29)).where("customer_id = 'few'").first().visits == 2


def test_outage_losses_merge_reports_and_skip_days_without_a_baseline(spark):
    shops = spark.createDataFrame([(1, "X", D(2020, 1, 1), None), (2, "X", D(2024, 1, 2), D(2024, 1, 3)), (3, "X", D(2025, 1, 1), None)],
                                  "outlet_id long, province string, opened_on date, closed_on date")
    reports = [(1, T(2024, 1, 3, 10), T(2024, 1, 3, 12)), (1, T(2024, 1, 3, 11), T(2024, 1, 3, 13)), (1, T(2024, 1, 3, 22), T(2024, 1, 4)),
               (1, T(2024, 1, 2), None), (1, T(2024, 1, 2, 9), T(2024, 1, 2, 8)), (2, T(2024, 1, 1, 12), T(2024, 1, 2, 6)), (2, T(2024, 1, 3, 23), T(2024, 1, 9))]
    outages = spark.createDataFrame([(i, *r) for i, r in enumerate(reports)], "outage_id long, outlet_id long, start_at timestamp_ntz, end_at timestamp_ntz")
    sold = [(1, 1, "In-store"), (1, 1, "In-store"), *[(2, 1, "In-store")] * 4, (3, 1, "In-store"), (3, 1, "App"), (4, 1, "App"), (4, 2, "App"), (3, None, "App")]
    rows = spark.createDataFrame([(f"T{i}", D(2024, 1, d), c) for i, (d, _, c) in enumerate(sold)], "transaction_id string, transaction_date date, channel string")
    served = spark.createDataFrame([(f"T{i}", o) for i, (_, o, _) in enumerate(sold)] + [("T0", 1)], "transaction_id string, outlet_id long")
    got = {(r.outlet_id, r.channel): tuple(r)[2:] for r in outlets.outage_losses(shops, outages, rows, served, start=D(2024, 1, 1), end=D(2024, 1, 5)).collect()}
    assert len(got) == 9
    assert got[1, "In-store"] == (5.0, 1, 1, 1, 3.0, pytest.approx(1 / 3 - 1))
    assert got[1, "App"] == (5.0, 1, 1, 1, 0.0, None)
    assert got[2, "App"] == (7.0, 2, 0, 0, 0.0, None) and got[3, "App"] == (0.0, 0, 0, 0, 0.0, None)
