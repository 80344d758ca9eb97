import datetime as dt
from itertools import combinations
from math import factorial

import numpy as np
from pyspark.sql import functions as F
from loyalflow.operators import features, models
from loyalflow.operators.cleaning import profile_intervals


def _expected_value(t, x, subset, node=0):
    """Brute-force E[f(x) | x_S] by recursion over the tree (independent of the batch code)."""
    if t.left[node] < 0:
        return t.value[node]
    f = int(t.feature[node])
    if f in subset:
        nxt = t.left[node] if x[f] <= t.threshold[node] else t.right[node]
        return _expected_value(t, x, subset, nxt)
    l, r = t.left[node], t.right[node]
    return (t.cover[l] * _expected_value(t, x, subset, l) + t.cover[r] * _expected_value(t, x, subset, r)) / t.cover[node]


def _brute_shapley(trees, x, m):
    phi = np.zeros(m)
    for t in trees:
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for s in range(m):
                for combo in combinations(others, s):
                    w = factorial(s) * factorial(m - s - 1) / factorial(m)
                    phi[i] += t.weight * w * (_expected_value(t, x, set(combo) | {i}) - _expected_value(t, x, set(combo)))
    return phi


def _members(spark):
    return spark.createDataFrame(
        [("C1", dt.date(2024, 1, 1), "Gauteng", "26-35", "Male", "Bronze", "App", None, dt.datetime(2024, 1, 1, 9)),
         ("C1", dt.date(2024, 1, 1), "Gauteng", "26-35", "Male", "Gold", "App", None, dt.datetime(2024, 3, 1, 9)),
         ("C2", dt.date(2024, 2, 1), None, None, None, "silver ", "IN-STORE", None, dt.datetime(2024, 2, 1, 9))],
        "customer_id string, join_date date, province string, age_group string, gender string, loyalty_tier string, "
        "preferred_channel string, exit_date date, updated_at timestamp_ntz")


def _purchases(spark, extra=()):
    rows = [("C1", dt.date(2024, 1, d), "10.00", 1, "App") for d in (5, 6, 20)] + \
           [("C1", dt.date(2024, 2, 25), "20.00", 2, "In-store"), ("C2", dt.date(2024, 2, 3), "30.00", 3, "App")] + list(extra)
    df = spark.createDataFrame(rows, "customer_id string, transaction_date date, v string, items_ordered int, channel string")
    return df.withColumn("order_value", F.col("v").cast("decimal(12,2)")).drop("v")


def test_features_never_see_the_future(spark):
    iv = profile_intervals(_members(spark))
    a = dt.date(2024, 2, 29)
    base = features.feature_frame(_purchases(spark), iv, [a], scores=True)
    later = features.feature_frame(_purchases(spark, [("C1", dt.date(2024, 3, 1), "99.00", 9, "App")]), iv, [a], scores=True)
    assert sorted(base.drop("as_of").collect()) == sorted(later.drop("as_of").collect())


def test_feature_values_and_tier_in_force(spark):
    iv = profile_intervals(_members(spark))
    f = {(r.as_of, r.customer_id): r for r in features.feature_frame(
        _purchases(spark), iv, [dt.date(2024, 2, 29), dt.date(2024, 3, 2)], scores=False).collect()}
    r = f[(dt.date(2024, 2, 29), "C1")]
    assert (r.recency_days, r.frequency, str(r.monetary)) == (4, 4, "50.00")
    assert (r.purchases_30d, r.purchases_prev_30d, r.purchases_90d) == (1, 3, 4)
    assert r.mean_gap_days == (dt.date(2024, 2, 25) - dt.date(2024, 1, 5)).days / 3
    assert r.max_gap_days == 36
    assert r.loyalty_tier == "Bronze"
    assert f[(dt.date(2024, 3, 2), "C1")].loyalty_tier == "Gold"
    c2 = f[(dt.date(2024, 2, 29), "C2")]
    assert (c2.loyalty_tier, c2.preferred_channel, c2.mean_gap_days, c2.max_gap_days) == ("Silver", "In-store", None, None)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_members_of_many_dates_are_found_without_a_join(spark):
    iv = profile_intervals(_members(spark))
    spine = features.population_spine(iv, [dt.date(2024, 1, 15), dt.date(2024, 2, 29), dt.date(2024, 3, 2)])
    assert "Join" not in _plan(spine)
    assert sorted((r.as_of.isoformat(), r.customer_id, r.loyalty_tier) for r in spine.collect()) == [
        ("2024-01-15", "C1", "Bronze"), ("2024-02-29", "C1", "Bronze"), ("2024-02-29", "C2", "Silver"), ("2024-03-02", "C1", "Gold"), ("2024-03-02", "C2", "Silver")]


def test_features_of_many_dates_carry_profiles_along(spark):
    frame = features.feature_frame(_purchases(spark), profile_intervals(_members(spark)), [dt.date(2024, 2, 29), dt.date(2024, 3, 2)], scores=False)
    assert "Join" not in _plan(frame)
