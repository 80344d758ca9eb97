"""Uplift learners on made-up campaigns whose true effect is known."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loyalflow.operators import models
from loyalflow.plans import modeling
from loyalflow.sources.schemas import SCHEMAS


def campaigns(spark, n=30000):
    """The offer adds 5 to 35 points, more for a high second feature. One campaign ran in a busier season and treated more members."""
    rng = np.random.default_rng(7)
    x = rng.uniform(-1, 1, (n, 2))
    effect = 0.2 + 0.15 * x[:, 1]
    promo = rng.integers(0, 2, n)
    usual = np.where(np.abs(x[:, 0]) > 0.5, 0.05, 0.35) + 0.25 * promo
    treated = rng.random(n) < np.where(promo, 0.8, 0.4)
    bought = rng.random(n) < usual + effect * treated
    rows = [(f"C{i}", f"P{p}", bool(t), float(b), [float(a), float(c)], float(e)) for i, (p, t, b, (a, c), e) in enumerate(zip(promo, treated, bought, x, effect))]
    df = spark.createDataFrame(rows, "customer_id string, promo_id string, treated boolean, label double, x array<double>, truth double")
    return df.withColumn("features", array_to_vector("x"))


def test_doubly_robust_learner_is_closer_to_the_true_effect(spark):
    rows = campaigns(spark).cache()
    effects = models.doubly_robust_effects(rows)
    assert effects.count() == rows.count()
    robust = models.fit_effect_model(effects).transform(rows)
    chance = vector_to_array("probability")[1]
    two = models.fit_logistic(rows.where("treated")).transform(rows).withColumn("p", chance).drop("rawPrediction", "probability", "prediction")
    two = models.fit_logistic(rows.where("not treated")).transform(two).withColumn("uplift", F.col("p") - chance)
    error = lambda df: df.agg(F.avg(F.abs(F.col("uplift") - F.col("truth")))).first()[0]
    assert error(robust) < 0.02 and error(robust) < error(two), (error(robust), error(two))


def test_campaigns_with_one_arm_teach_nothing(spark):
    rows = campaigns(spark, 2000)
    alone = rows.limit(50).withColumn("promo_id", F.lit("P9")).withColumn("treated", F.lit(True))
    assert models.doubly_robust_effects(rows.unionByName(alone)).where("promo_id = 'P9'").count() == 0


def test_one_feature_pass_serves_uplift_and_response_models(spark, scratch, monkeypatch):
    # made up: 24 members buy once a month, two thirds of them while a campaign runs
    day, at, members = dt.date, dt.datetime(2024, 1, 1), range(1, 25)
    promos = {"P001": 3, "P002": 5, "P003": 7}
    tables = {
        "loyalty_members": [(f"C{i:05}", day(2024, 1, 1), "Gauteng", "36-50", "Male", "Gold", "App", None, at) for i in members],
        "purchases": [(f"T{i}-{m}", f"C{i:05}", day(2024, m, 10 + i % 3), Decimal(50 + i), 1, "App", "Monday", False, 0, dt.datetime(2024, m, 20)) for i in members for m in range(1, 10)],
        "promotions": [(p, p, "Discount", 10, day(2024, m, 10), day(2024, m, 11), "All") for p, m in promos.items()],
        "promo_redemptions": [(f"R{i}{p}", f"C{i:05}", p, day(2024, m, 10), Decimal(40)) for i in members if i % 6 == 0 for p, m in promos.items()],
        "promo_exposures": [(f"C{i:05}", p, i % 2 == 1, at) for i in members for p in promos],
        "power_cut_periods": [(1, day(2024, 1, 1), day(2024, 2, 1), 4)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    passes, find = [], modeling._feature_rows
    monkeypatch.setattr(modeling, "_feature_rows", lambda ctx, dates: passes.append(dates) or find(ctx, dates))
    got = modeling.promo_sensitivity_training(spark, scratch, test_count=1).collect()
    assert [(r.promo_id, r.treated, r.control, r.treated_rate, r.control_rate) for r in got] == [("P003", 12, 12, 8 / 12, 8 / 12)]
    assert passes == [[day(2024, m, 9) for m in promos.values()] + [day(2024, 11, 28)]]
