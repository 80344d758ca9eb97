import datetime as dt

from pyspark.sql import functions as F

from loyalflow.operators import enrich, labels, promos
from loyalflow.operators.cleaning import promo_catalog_clean
from loyalflow.operators.features import add_rfm_scores


def D(md, year=2024):
    m, d = md.split("-")
    return dt.date(year, int(m), int(d))


CHURN_CASES = {
    "C00001": ["01-05", "01-20", "02-03", "02-18"],
    "C00002": ["04-02", "04-20", "05-04", "05-25", "06-28"],
    "C00003": ["01-10", "02-10", "03-10"],
    "C00004": ["04-01", "04-15", "05-01", "05-16"],
    "C00005": ["04-01", "04-15", "05-01", "05-17"],
    "C00006": ["01-03", "01-10", "01-17", "02-07"],
    "C00007": ["01-05", "01-20", "02-03", "02-18", "06-20"],
    "C00008": [],
    "C00009": ["01-05", "01-20", "03-05", "03-20"],
    "C00010": ["03-10", "03-10", "04-10", "04-10", "05-25", "07-15"],
}
EXPECTED = {
    "C00001": ("02-18", True, "04-03", True),
    "C00002": ("05-25", False, None, False),
    "C00003": (None, False, None, False),
    "C00004": ("05-16", True, "06-30", True),
    "C00005": ("05-17", False, None, False),
    "C00006": (None, False, None, False),
    "C00007": ("02-18", True, "04-03", False),
    "C00008": (None, False, None, False),
    "C00009": (None, False, None, False),
    "C00010": ("04-10", False, None, False),
}


def test_churn_label_boundaries(spark):
    rows = [(c, D(d)) for c, ds in CHURN_CASES.items() for d in ds]
    purchases = spark.createDataFrame(rows, "customer_id string, transaction_date date")
    pop = spark.createDataFrame([(c,) for c in CHURN_CASES], "customer_id string")
    got = {r.customer_id: r for r in labels.churn_label(pop, purchases, D("06-30")).collect()}
    assert set(got) == set(CHURN_CASES)
    for c, (q, churned, cdate, lapsed) in EXPECTED.items():
        r = got[c]
        assert r.qualified_date == (D(q) if q else None), c
        assert r.churned is churned, c
        assert r.churn_date == (D(cdate) if cdate else None), c
        assert r.currently_lapsed is lapsed, c


def test_day_stage_first_listed_period_wins(spark):
    periods = spark.createDataFrame(
        [(1, D("03-01"), D("03-10"), 4), (2, D("03-10"), D("03-20"), 6), (3, D("05-02"), D("05-01"), 2)],
        "priority int, start_date date, end_date date, stage int")
    got = {r.day: (r.stage, r.priority) for r in enrich.day_stage_lookup(periods, D("02-28"), D("05-03")).collect()}
    assert got[D("02-29")] == (0, None)
    assert got[D("03-01")] == (4, 1)
    assert got[D("03-10")] == (4, 1)
    assert got[D("03-20")] == (6, 2)
    assert got[D("03-21")] == (0, None)
    assert got[D("05-01")] == (0, None)
    assert len(got) == (D("05-03") - D("02-28")).days + 1


def test_promo_day_semi_join_and_eligibility(spark):
    promotions = spark.createDataFrame(
        [("P001", "Autumn", "Discount", 20, D("03-01"), D("03-03"), "All"),
         ("P002", "Pair", "BOGOF", 0, D("03-03"), D("03-04"), "App")],
        "promo_id string, promo_name string, promo_type string, discount_pct int, start_date date, end_date date, channel string")
    tx = spark.createDataFrame(
        [("T0000001", "C1", D("03-01"), "In-store", "100.00"), ("T0000002", "C1", D("03-03"), "App", "50.00"),
         ("T0000003", "C2", D("03-04"), "Drive-thru", "75.00"), ("T0000004", "C2", D("03-05"), "App", "60.00")],
        "transaction_id string, customer_id string, transaction_date date, channel string, v string",
    ).withColumn("order_value", F.col("v").cast("decimal(12,2)")).drop("v")
    kept = {r.transaction_id for r in promos.promo_day_purchases(tx, promotions).collect()}
    assert kept == {"T0000001", "T0000002", "T0000003"}
    pairs = promos.promo_eligibility_pairs(tx, promo_catalog_clean(promotions)).collect()
    got = sorted((r.transaction_id, r.promo_id, str(r.discounted_value)) for r in pairs)
    assert got == [("T0000001", "P001", "80.00"), ("T0000002", "P001", "40.00"), ("T0000002", "P002", "50.00")]


def test_rfm_score_ties_share_a_score(spark):
    freqs = [0, 1, 1, 1, 2, 3, 5, 8, 8, 20]
    days = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    rows = [(f"C{i}", days[0], v, 100 - v, v + (i % 2) / 2) for i, v in enumerate(freqs)]  # 8.00 and 8.50 are both 8 whole Rand
    rows += [("alone", days[1], 7, 0, 0.0)]
    df = spark.createDataFrame(rows, "customer_id string, as_of date, frequency long, recency_days int, monetary double")
    df = df.withColumn("monetary", F.col("monetary").cast("decimal(14,2)"))
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in add_rfm_scores(df).collect()}
    assert [got[f"C{i}"] for i in range(10)] == [(s, s, s) for s in (1, 1, 1, 1, 3, 3, 4, 4, 4, 5)]
    assert got["alone"] == (1, 1, 1)


def test_survival_curve_by_hand(spark):
    lab = spark.createDataFrame(
        [("a", D("01-01"), True, D("01-11")), ("b", D("01-01"), True, D("01-11")), ("c", D("01-01"), False, None),
         ("d", D("01-01"), True, D("01-21")), ("e", None, False, None)],
        "customer_id string, qualified_date date, churned boolean, churn_date date")
    got = [(r.duration_days, r.at_risk, r.events, round(r.survival, 12))
           for r in labels.churn_survival_curve(lab, D("01-16")).orderBy("duration_days").collect()]
    # durations: a,b -> 10 (events), c -> 15 (censored), d -> 20 (event)
    assert got == [(10, 4, 2, 0.5), (20, 1, 1, 0.0)]


def test_silences_need_no_join_but_with_the_population(spark):
    purchases = spark.createDataFrame([("C1", D("04-01"))], "customer_id string, transaction_date date")
    quiet = labels.purchase_silences(purchases.select("customer_id").distinct(), purchases, D("06-30"))
    assert quiet._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_silences_are_found_in_as_many_parts_as_the_session_asks_for(spark):
    purchases = spark.createDataFrame([(c, D(d)) for c, ds in CHURN_CASES.items() for d in ds], "customer_id string, transaction_date date")
    pop = spark.createDataFrame([(c,) for c in CHURN_CASES], "customer_id string")
    # merged parts would be few here, and very large where members are many
    assert labels.churn_label(pop.hint("shuffle_hash"), purchases, D("06-30")).where("qualified_date is not null").rdd.getNumPartitions() == 8
