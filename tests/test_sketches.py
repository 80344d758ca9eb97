"""Quantiles from merged daily sketches against exact ones, on made-up purchases."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from loyalflow.operators import profiling


def test_sketches_of_any_days_answer_within_the_stated_error(spark):
    rng = random.Random(2)
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=rng.randrange(90)), rng.choice(["Gold", None]), str(round(rng.uniform(25, 600), 2))) for _ in range(40000)]
    rows.append((first, "Gold", None))
    bought = spark.createDataFrame(rows, "transaction_date date, loyalty_tier string, v string").withColumn("order_value", F.col("v").cast("decimal(12,2)"))
    daily = profiling.order_value_sketches(bought)
    assert daily.count() == 180
    span = F.when(F.col("day") < "2024-02-10", "early").otherwise("late").alias("span")
    got = profiling.quantiles_of_days(daily, span).collect()
    assert len(got) == 4
    for r in got:
        exact = sorted(float(v) for d, t, v in rows if v and t == r.loyalty_tier and (d < dt.date(2024, 2, 10)) == (r.span == "early"))
        assert r.purchases == len(exact)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            low, high = bisect_left(exact, value) / len(exact), bisect_right(exact, value) / len(exact)
            assert low - 0.015 <= q <= high + 0.015
