"""Promotion operators: live promos per day, eligibility, take-up sampling, redemption records.

Range joins between purchases and campaign date ranges are turned into
equi-joins on the day by expanding each campaign to its days; the expanded
catalogue is broadcast only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import discounted_value, format_id, keyed_uniform
from ..session import sized_broadcast
from .cleaning import canonical_promo_id, promo_days
from .sampling import sequential_ids

# Take-up rate per promo type used when rebuilding redemptions; other types take the default.
TAKE_UP_RATES = {"Discount": 0.55, "BOGOF": 0.45, "Freebie": 0.65}
TAKE_UP_DEFAULT = 0.50


def promos_by_day(promotions: DataFrame) -> DataFrame:
    """Each day with a live promo, listing the promo ids in ascending order."""
    return (
        promo_days(promotions)
        .groupBy("day")
        .agg(F.sort_array(F.collect_set("promo_id")).alias("promo_ids"))
        .select("day", "promo_ids", F.size("promo_ids").cast("int").alias("promo_count"))
    )


def promo_day_purchases(valid_rows: DataFrame, promotions: DataFrame) -> DataFrame:
    """Purchases dated on any day some promo runs, whatever the channel (left semi join)."""
    days = sized_broadcast(promo_days(promotions).select(F.col("day").alias("_d")).distinct())
    return valid_rows.join(days, F.col("transaction_date") == F.col("_d"), "left_semi").select(
        "transaction_id", "customer_id", "transaction_date", "channel"
    )


def live_promo_days(catalog: DataFrame) -> DataFrame:
    """Days of cleaned promos that can match purchases: known channel, non-reversed dates."""
    usable = catalog.where(F.col("channel").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    return usable.select(
        "promo_id", "promo_type", "discount_pct", F.col("channel").alias("promo_channel"),
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
    )


def promo_eligibility_pairs(member_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (purchase, live promo) pair by day and channel, with the basket value after the promo."""
    pd_ = sized_broadcast(live_promo_days(catalog))
    j = member_rows.join(
        pd_,
        (F.col("transaction_date") == F.col("day"))
        & ((F.col("promo_channel") == "All") | (F.col("promo_channel") == F.col("channel"))),
    )
    return j.select(
        "transaction_id", "promo_id", "customer_id", "transaction_date", "channel", "order_value",
        discounted_value("order_value", "promo_type", "discount_pct").alias("discounted_value"),
        "promo_type",
    )


def stratified_take_up(pairs: DataFrame, rates=TAKE_UP_RATES, default=TAKE_UP_DEFAULT, tag: str = "redeem") -> DataFrame:
    """Keep each pair with the probability set by its promo type, keyed by (transaction, promo)."""
    m = []
    for k, v in rates.items():
        m += [F.lit(k), F.lit(float(v))]
    rate = F.coalesce(F.try_element_at(F.create_map(*m), F.col("promo_type")), F.lit(float(default)))
    return pairs.withColumn("rate", rate).where(keyed_uniform(tag, "transaction_id", "promo_id") < F.col("rate"))


def redemption_records(accepted: DataFrame, order_cols=("transaction_date", "transaction_id", "promo_id")) -> DataFrame:
    """Price each accepted pair's basket and number the records ``R0000001`` upward without gaps."""
    noise = F.lit(0.95) + F.lit(0.25) * keyed_uniform("basket", "transaction_id", "promo_id")
    priced = accepted.select(
        "customer_id", "promo_id", F.col("transaction_date").alias("redemption_date"),
        "transaction_id",
        F.round(F.col("discounted_value").cast("double") * noise, 2).cast("decimal(12,2)").alias("order_value_after"),
    )
    numbered = sequential_ids(priced, ["redemption_date", "transaction_id", "promo_id"], out="_n")
    return numbered.select(
        format_id("R", "_n", 7).alias("redemption_id"), "customer_id", "promo_id", "redemption_date",
        "order_value_after",
    )


def redemption_reconciliation(canon: DataFrame, pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each redemption to same-day eligible purchases of that customer and promo; classify misses.

    Pairs are reduced to (customer, day, promo) before the join, so a busy
    customer-day never multiplies redemption rows.
    """
    fit_lo, fit_hi = (F.lit(x).cast("decimal(3,2)") for x in ("0.95", "1.20"))
    cands = pairs.groupBy("customer_id", "transaction_date", "promo_id").agg(
        F.count("*").alias("_n"),
        F.collect_list("discounted_value").alias("_vals"),
    )
    r = canon.select(
        "redemption_id", "customer_id", F.col("promo_id_clean").alias("promo_id"), "redemption_date",
        "order_value_after", "known",
    )
    j = r.join(
        cands.select(F.col("customer_id").alias("_c"), F.col("transaction_date").alias("_d"),
                     F.col("promo_id").alias("_p"), "_n", "_vals"),
        (F.col("customer_id") == F.col("_c")) & (F.col("redemption_date") == F.col("_d")) & (F.col("promo_id") == F.col("_p")),
        "left",
    )
    cat = sized_broadcast(catalog.select(F.col("promo_id").alias("_pid"), "start_date", "end_date"))
    j = j.join(cat, F.col("promo_id") == F.col("_pid"), "left")
    v = F.col("order_value_after")
    fits = F.exists(
        "_vals",
        lambda x: x.isNotNull() & (v >= x * fit_lo) & (v <= x * fit_hi),
    )
    n = F.coalesce("_n", F.lit(0)).cast("long")
    in_window = F.col("redemption_date").between(F.col("start_date"), F.col("end_date"))
    reason = (
        F.when(~F.col("known"), F.lit("unknown_promo"))
        .when(~F.coalesce(in_window, F.lit(False)), F.lit("outside_window"))
        .when(n == 0, F.lit("no_purchase"))
        .when(v.isNull() | ~F.coalesce(fits, F.lit(False)), F.lit("value_mismatch"))
    )
    return j.select(
        "redemption_id", "customer_id", "promo_id", "redemption_date", n.alias("candidates"),
        reason.isNull().alias("matched"), reason.alias("reason"),
    )


def canonical_redemptions(redemptions: DataFrame) -> DataFrame:
    """Distinct redemptions with their canonical promo id."""
    return redemptions.dropDuplicates(["redemption_id"]).withColumn("promo_id_clean", canonical_promo_id("promo_id"))
