"""Exploratory analytics over the cleaned tables: distributions, churn patterns, promo and
power-cut effects, cohorts, channel mix, campaign checks and quick approximate profiles.

Large inputs are always pre-aggregated (to customer-day, day-channel or
customer-promo grain) before any join with a calendar spine or a campaign
table, so the joins run on small, bounded tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import CHANNELS, WALK_IN_CARD, category_lookup, safe_ratio
from ..session import PROGRAMME_END, PROGRAMME_START, as_date, day_spine, sized_broadcast
from .cleaning import in_interval

MEMBER_ATTRIBUTES = ["province", "age_group", "gender", "loyalty_tier", "preferred_channel"]


def category_distribution(current: DataFrame, cols=MEMBER_ATTRIBUTES) -> DataFrame:
    """Count and share of every value (null included) of each attribute."""
    long = current.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("members"))
    total = Window.partitionBy("column_name")
    return counts.select("column_name", "value", "members",
                         (F.col("members") / F.sum("members").over(total)).alias("share"))


def spend_distribution(enriched: DataFrame, by: str = "loyalty_tier") -> DataFrame:
    """Count, mean, sample deviation, range and exact quartiles of order value per group.

    ``percentile`` keeps a count per distinct value, and cent values in
    25..600 are bounded, so the exact quartiles stay small at any volume.
    """
    q = F.percentile(F.col("order_value"), [0.25, 0.5, 0.75])
    return enriched.groupBy(by).agg(
        F.count("*").alias("purchases"),
        F.avg(F.col("order_value").cast("double")).alias("mean_value"),
        F.stddev_samp(F.col("order_value").cast("double")).alias("stddev_value"),
        F.min("order_value").alias("min_value"),
        F.max("order_value").alias("max_value"),
        q.alias("_q"),
    ).select(by, "purchases", "mean_value", "stddev_value", "min_value", "max_value",
             F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def churn_rate_by_segment(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Churn rate per value of each profile dimension plus an overall row, in one aggregation."""
    j = labels.join(profile, "customer_id", "left")
    jm = F.date_format(F.trunc("join_date", "month"), "yyyy-MM-dd")
    dims = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in ["loyalty_tier", "province", "age_group", "preferred_channel"]]
    dims.append(F.struct(F.lit("join_month").alias("dimension"), jm.alias("value")))
    dims.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    long = j.select(F.explode(F.array(*dims)).alias("d"), "qualified_date", "churned")
    agg = long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count("*").alias("members"),
        F.count("qualified_date").alias("qualified"),
        F.count_if(F.col("churned")).alias("churned"),
    )
    return agg.withColumn("churn_rate", safe_ratio("churned", "qualified"))


def daily_channel_totals(valid_rows: DataFrame, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """Purchases, revenue and walk-in purchases for every (day, channel), zero-filled.

    The spine is days x channels, generated by ``explode`` on the day spine;
    it is bounded by the calendar, and the purchase side is aggregated to the
    same grain before the join.
    """
    s, e = as_date(start), as_date(end)
    agg = (
        valid_rows.where(F.col("transaction_date").between(F.lit(s), F.lit(e)))
        .groupBy(F.col("transaction_date").alias("day"), "channel")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("order_value").alias("revenue"),
            F.count_if(F.col("customer_id") == WALK_IN_CARD).alias("walk_in_purchases"),
        )
    )
    spine = day_spine(valid_rows.sparkSession, s, e).select(
        "day", F.explode(F.array(*[F.lit(c) for c in CHANNELS])).alias("channel")
    )
    return spine.join(agg, ["day", "channel"], "left").select(
        "day", "channel",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce("walk_in_purchases", F.lit(0)).cast("long").alias("walk_in_purchases"),
    )


def loadshedding_impact(daily: DataFrame, day_stage: DataFrame, heavy_stage: int = 4) -> DataFrame:
    """Purchases per day by channel on heavy power-cut days against lighter days."""
    j = daily.join(F.broadcast(day_stage.select("day", "stage")), "day", "left")
    heavy = F.coalesce(F.col("stage"), F.lit(0)) >= heavy_stage
    agg = j.groupBy("channel", heavy.alias("heavy")).agg(
        F.count("*").cast("int").alias("days"), F.sum("purchases").cast("long").alias("purchases")
    )
    combos = daily.sparkSession.createDataFrame(
        [(c, h) for c in CHANNELS for h in (True, False)], "channel string, heavy boolean"
    )
    out = combos.join(agg, ["channel", "heavy"], "left")
    days = F.coalesce("days", F.lit(0)).cast("int")
    return out.select("channel", "heavy", days.alias("days"),
                      F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
                      safe_ratio("purchases", F.when(days > 0, days)).alias("purchases_per_day"))


def promo_lift(daily: DataFrame, catalog: DataFrame, baseline_days: int = 28,
               start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """Mean daily purchases and revenue during each valid promo against its baseline window.

    Baseline: the ``baseline_days`` before the start, minus days when any
    valid promo runs and days outside the data.  Works on the day-channel
    totals, so every join here is between calendar-sized tables.
    """
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    valid = catalog.where("is_valid").select(
        "promo_id", "start_date", "end_date",
        F.when(F.col("channel") == "All", F.array(*[F.lit(c) for c in CHANNELS])).otherwise(F.array("channel")).alias("chans"),
    )
    promo_day = valid.select("promo_id", "chans", F.explode(F.sequence("start_date", "end_date")).alias("day"),
                             F.lit("promo").alias("kind"))
    any_promo = promo_day.select(F.col("day").alias("_pd")).distinct()
    base = valid.select(
        "promo_id", "chans",
        F.explode(F.sequence(F.date_sub("start_date", baseline_days), F.date_sub("start_date", 1))).alias("day"),
        F.lit("base").alias("kind"),
    ).where(F.col("day").between(s, e))
    base = base.join(any_promo, F.col("day") == F.col("_pd"), "left_anti")
    days = promo_day.unionByName(base)
    per_day = days.select("promo_id", "kind", "day", F.explode("chans").alias("channel")).join(
        daily.select("day", "channel", "purchases", "revenue"), ["day", "channel"], "left"
    ).groupBy("promo_id", "kind", "day").agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("p"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("r")
    )
    agg = per_day.groupBy("promo_id").agg(
        F.count_if(F.col("kind") == "promo").cast("int").alias("promo_days"),
        F.count_if(F.col("kind") == "base").cast("int").alias("baseline_days"),
        F.sum(F.when(F.col("kind") == "promo", F.col("p"))).alias("pp"),
        F.sum(F.when(F.col("kind") == "base", F.col("p"))).alias("bp"),
        F.sum(F.when(F.col("kind") == "promo", F.col("r"))).alias("pr"),
        F.sum(F.when(F.col("kind") == "base", F.col("r"))).alias("br"),
    )
    out = valid.select("promo_id").join(agg, "promo_id", "left")
    pdays = F.coalesce("promo_days", F.lit(0))
    bdays = F.coalesce("baseline_days", F.lit(0))
    out = out.select(
        "promo_id", pdays.alias("promo_days"), bdays.alias("baseline_days"),
        safe_ratio(F.coalesce("pp", F.lit(0)), F.when(pdays > 0, pdays)).alias("promo_daily_purchases"),
        safe_ratio(F.coalesce("bp", F.lit(0)), F.when(bdays > 0, bdays)).alias("baseline_daily_purchases"),
        safe_ratio(F.coalesce("pr", F.lit(0)), F.when(pdays > 0, pdays)).alias("promo_daily_revenue"),
        safe_ratio(F.coalesce("br", F.lit(0)), F.when(bdays > 0, bdays)).alias("baseline_daily_revenue"),
    )
    def lift(a: str, b: str):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b) - 1)

    return out.select("*", lift("promo_daily_purchases", "baseline_daily_purchases").alias("purchase_lift"),
                      lift("promo_daily_revenue", "baseline_daily_revenue").alias("revenue_lift"))


def cohort_retention_matrix(current: DataFrame, member_rows: DataFrame, last_month=PROGRAMME_END) -> DataFrame:
    """Share of each join-month cohort buying in each later calendar month."""
    lm = F.trunc(F.lit(as_date(last_month)), "month")
    coh = current.where(F.col("join_date").isNotNull()).select(
        "customer_id", F.trunc("join_date", "month").alias("cohort_month")
    )
    sizes = coh.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    spine = sizes.where(F.col("cohort_month") <= lm).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(lm, "cohort_month").cast("int"))).alias("months_since_join"),
    )
    active_months = member_rows.select("customer_id", F.trunc("transaction_date", "month").alias("m")).distinct()
    act = (
        active_months.join(coh, "customer_id")
        .select("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_since_join"))
        .groupBy("cohort_month", "months_since_join").agg(F.count("*").alias("active"))
    )
    out = spine.join(act, ["cohort_month", "months_since_join"], "left")
    active = F.coalesce("active", F.lit(0)).cast("long")
    return out.select("cohort_month", F.col("months_since_join").cast("int"), F.col("cohort_size").cast("long"),
                      active.alias("active"), (active / F.col("cohort_size")).alias("retention"))


def monthly_active_members(enriched: DataFrame) -> DataFrame:
    """Active members, purchases and revenue per month and tier in force on the purchase day."""
    return enriched.groupBy(F.trunc("transaction_date", "month").alias("month"), "loyalty_tier").agg(
        F.count_distinct("customer_id").alias("active_members"),
        F.count("*").alias("purchases"),
        F.sum("order_value").cast("decimal(18,2)").alias("revenue"),
    )


def top_k_per_group(df: DataFrame, group: str, order, k: int, salt_buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per group, ranked 1..k, without funnelling a whole group into one task.

    Stage one keeps the top ``k`` inside each (group, hash bucket of the row
    key); the global top ``k`` of a group is a subset of those, so stage two
    ranks at most ``k * salt_buckets`` candidates per group.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(salt_buckets))
    w1 = Window.partitionBy(group, "_b").orderBy(*order)
    cand = df.withColumn("_b", bucket).withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return cand.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k).drop("_b", "_r1")


def preferred_channel_drift(member_rows: DataFrame, current: DataFrame, min_purchases: int = 5) -> DataFrame:
    """Members whose most-used channel differs from the preferred channel on their profile."""
    per = member_rows.groupBy("customer_id", "channel").agg(F.count("*").alias("c"))
    cust = per.groupBy("customer_id").agg(
        F.sum("c").alias("purchases"),
        F.min_by("channel", F.struct((-F.col("c")).alias("nc"), F.col("channel").alias("ch"))).alias("dominant_channel"),
        F.collect_list(F.struct("channel", "c")).alias("_mix"),
    ).where(F.col("purchases") >= min_purchases)
    j = cust.join(current.select("customer_id", "preferred_channel"), "customer_id", "left")
    pref_n = F.aggregate(
        "_mix", F.lit(0).cast("long"),
        lambda acc, x: acc + F.when(x["channel"] == F.col("preferred_channel"), x["c"]).otherwise(F.lit(0)).cast("long"),
    )
    return j.select(
        "customer_id", F.col("purchases").cast("long"), "dominant_channel", "preferred_channel",
        (pref_n.cast("double") / F.col("purchases").cast("double")).alias("preferred_share"),
        (F.col("preferred_channel").isNull() | (F.col("dominant_channel") != F.col("preferred_channel"))).alias("drifted"),
    )


def exposure_arms(exposures: DataFrame) -> DataFrame:
    """Per (customer, promo): the arm of the latest assignment, and whether repeats disagree.

    Pairs whose latest arm is null are dropped.
    """
    agg = exposures.groupBy("customer_id", "promo_id").agg(
        F.max_by("treated", "assigned_at").alias("treated"),
        (F.bool_or(F.col("treated")) & F.bool_or(~F.col("treated"))).alias("conflicting"),
    )
    return agg.where(F.col("treated").isNotNull()).withColumn("conflicting", F.coalesce("conflicting", F.lit(False)))


def exposure_balance_check(exposures: DataFrame, arms: DataFrame, member_rows: DataFrame,
                           promotions: DataFrame, pre_days: int = 90) -> DataFrame:
    """Arm sizes, conflicting repeats and pre-period purchase rates per hold-out campaign."""
    starts = sized_broadcast(promotions.select(F.col("promo_id").alias("_p"), "start_date"))
    a = arms.join(starts, F.col("promo_id") == F.col("_p"), "left").drop("_p")
    days = member_rows.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"))
    pre = (
        a.select("customer_id", "promo_id", "start_date").join(
            days.withColumnRenamed("customer_id", "_c"),
            (F.col("customer_id") == F.col("_c"))
            & (F.col("day") >= F.date_sub("start_date", pre_days)) & (F.col("day") < F.col("start_date")),
        )
        .groupBy("customer_id", "promo_id").agg(F.sum("n").alias("pre_n"))
    )
    a = a.join(pre, ["customer_id", "promo_id"], "left").withColumn("pre_n", F.coalesce("pre_n", F.lit(0)))
    agg = a.groupBy("promo_id").agg(
        F.count_if(F.col("treated")).alias("treated"),
        F.count_if(~F.col("treated")).alias("control"),
        F.count_if(F.col("conflicting")).alias("conflicting"),
        F.avg(F.when(F.col("treated"), F.col("pre_n"))).alias("treated_pre_rate"),
        F.avg(F.when(~F.col("treated"), F.col("pre_n"))).alias("control_pre_rate"),
    )
    ids = exposures.select("promo_id").distinct()
    out = ids.join(agg, "promo_id", "left")
    return out.select(
        "promo_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["treated", "control", "conflicting"]],
        F.col("treated_pre_rate").cast("double"), F.col("control_pre_rate").cast("double"),
    )


def arm_responses(arms: DataFrame, member_rows: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per (customer, promo) arm row: whether the member bought within the promo's dates."""
    span = sized_broadcast(promotions.select(F.col("promo_id").alias("_p"), "start_date", "end_date"))
    a = arms.join(span, F.col("promo_id") == F.col("_p"), "left").drop("_p")
    days = member_rows.select(F.col("customer_id").alias("_c"), F.col("transaction_date").alias("day")).distinct()
    bought = (
        a.select("customer_id", "promo_id", "start_date", "end_date")
        .join(days, (F.col("customer_id") == F.col("_c")) & F.col("day").between(F.col("start_date"), F.col("end_date")), "left_semi")
        .select("customer_id", "promo_id", F.lit(1).alias("_resp"))
    )
    return a.join(bought, ["customer_id", "promo_id"], "left").withColumn(
        "responded", F.coalesce("_resp", F.lit(0))
    ).drop("_resp")


def observed_uplift_by_tier(responses: DataFrame, intervals: DataFrame) -> DataFrame:
    """Treated minus control purchase rate per campaign and tier in force at the campaign start."""
    iv = intervals.select(F.col("customer_id").alias("_c"), "valid_from", "valid_to", "loyalty_tier")
    j = responses.join(
        iv, (F.col("customer_id") == F.col("_c")) & in_interval(F.col("start_date"), F.col("valid_from"), F.col("valid_to")), "left"
    )
    agg = j.groupBy("promo_id", "loyalty_tier").agg(
        F.count_if(F.col("treated")).alias("treated"),
        F.count_if(~F.col("treated")).alias("control"),
        F.avg(F.when(F.col("treated"), F.col("responded").cast("double"))).alias("treated_rate"),
        F.avg(F.when(~F.col("treated"), F.col("responded").cast("double"))).alias("control_rate"),
    )
    return agg.withColumn("uplift", F.col("treated_rate") - F.col("control_rate"))


def late_arrival_profile(cleaned: DataFrame, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """How many days after the purchase rows first reach the warehouse, per month and channel."""
    r = cleaned.where(F.col("transaction_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    lag = F.datediff(F.to_date("first_loaded_at"), "transaction_date")
    return (
        r.select(F.trunc("transaction_date", "month").alias("month"), "channel", lag.alias("lag"))
        .groupBy("month", "channel")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("lag") > 1).alias("late_purchases"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .select("month", "channel", "purchases", "late_purchases",
                (F.col("late_purchases") / F.col("purchases")).alias("late_share"), "max_lag_days")
    )


def approx_distinct_buyers_daily(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per day (1% relative standard deviation)."""
    return valid_rows.groupBy("transaction_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_buyers"),
        F.count("*").alias("purchases"),
    )


def approx_order_value_quantiles(valid_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of order value per channel (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valid_rows.groupBy("channel").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


SKETCH_SIZE = 400  # values kept a level; the rank of a quantile is within 1 % with 99 % confidence


def order_value_sketches(enriched: DataFrame) -> DataFrame:
    """One quantile sketch of basket values per day and tier, in cents. Sketches of any days can be merged later."""
    cents = (F.col("order_value") * 100).cast("long")
    return enriched.where("order_value is not null").groupBy(F.col("transaction_date").alias("day"), "loyalty_tier").agg(
        F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))


def quantiles_of_days(sketches: DataFrame, group: Column, shares: Sequence[float] = (0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Basket-value quantiles per ``group`` of days and tier, from stored sketches alone."""
    merged = sketches.groupBy(group, "loyalty_tier").agg(F.kll_merge_agg_bigint("sketch").alias("_s"))
    at = lambda q: (F.kll_sketch_get_quantile_bigint("_s", F.lit(float(q))) / 100).alias(f"p{round(q * 100)}")
    return merged.select(merged.columns[0], "loyalty_tier", F.kll_sketch_get_n_bigint("_s").alias("purchases"), *[at(q) for q in shares])


def heavy_cards(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cards holding at least ``min_share`` of all stored purchase rows.

    Per-card counts are a combinable aggregate (map-side partial counts), so
    even a card holding a third of all rows costs one counter per task; the
    total comes from a one-row aggregate joined by broadcast.
    """
    r = purchases.where(F.col("customer_id").isNotNull())
    per = r.groupBy("customer_id").agg(F.count("*").alias("approx_rows"))
    total = r.agg(F.count("*").alias("_n"))
    one = F.lit(1).alias("_k")
    j = per.select("*", one).join(F.broadcast(total.select("*", one)), "_k")
    return j.where(F.col("approx_rows") >= F.col("_n") * F.lit(min_share)).select(
        "customer_id", "approx_rows", (F.col("approx_rows") / F.col("_n")).alias("share")
    )


def member_base_bridge(spine: DataFrame, first, last) -> DataFrame:
    """Opening and closing members per month and tier, and what changed between them.

    ``spine`` holds members and their profiles on the last day of each month. Each of those days
    closes one month and opens the next, from ``first`` up to, but not including, ``last``.
    """
    here = spine.where(F.col("exit_date").isNull() | (F.col("exit_date") > F.col("as_of")))
    opens = F.date_add("as_of", 1)
    sides = here.select("customer_id", "loyalty_tier", F.explode(F.array(
        F.struct(opens.alias("month"), F.lit(True).alias("open")),
        F.struct(F.add_months(opens, -1).alias("month"), F.lit(False).alias("open")))).alias("s")).select("customer_id", "loyalty_tier", "s.*")
    both = sides.where((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(last))).groupBy("customer_id", "month").agg(
        F.bool_or("open").alias("was"), F.bool_or(~F.col("open")).alias("stays"),
        F.max(F.when(F.col("open"), F.col("loyalty_tier"))).alias("old"), F.max(F.when(~F.col("open"), F.col("loyalty_tier"))).alias("new"))
    moved = F.col("was") & F.col("stays") & ~F.col("old").eqNullSafe(F.col("new"))

    def side(tier: str, **counts):
        names = ["opening", "joined", "exited", "moved_in", "moved_out", "closing"]
        return F.struct(F.col(tier).alias("loyalty_tier"), *[counts.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    was, stays = F.col("was"), F.col("stays")
    rows = both.select("month", F.explode(F.array(
        side("old", opening=was, exited=was & ~stays, moved_out=moved),
        side("new", closing=stays, joined=stays & ~was, moved_in=moved))).alias("r")).select("month", "r.*").where("opening + closing > 0")
    sums = rows.groupBy("month", "loyalty_tier").agg(*[F.sum(c).alias(c) for c in rows.columns[2:]])
    return sums.select("month", F.add_months("month", 1).alias("next_month"), "loyalty_tier", "opening", "joined", "exited", "moved_in", "moved_out", "closing")


def net_spend(exposures: DataFrame, promotions: DataFrame, member_rows: DataFrame, after_days: int = 28, data_end=PROGRAMME_END) -> DataFrame:
    """Members' mean spend during each hold-out campaign and in the ``after_days`` following it, per arm, and the net effect.

    A campaign that only brings purchases forward raises the first and lowers the second.
    """
    camp = promotions.join(exposures.select("promo_id").distinct(), "promo_id", "left_semi").select("promo_id", "start_date", "end_date")
    people = exposure_arms(exposures).join(sized_broadcast(camp), "promo_id")
    spend = member_rows.groupBy(F.col("customer_id").alias("_c"), F.col("transaction_date").alias("day")).agg(F.sum("order_value").alias("value"))
    bought = people.join(spend, (F.col("customer_id") == F.col("_c")) & F.col("day").between(F.col("start_date"), F.date_add("end_date", after_days)), "left")
    part = lambda which: F.coalesce(F.sum(F.when(which, F.col("value"))), F.lit(0)).cast("double")
    each = bought.groupBy("promo_id", "customer_id", "treated").agg(
        part(F.col("day") <= F.col("end_date")).alias("during"), part(F.col("day") > F.col("end_date")).alias("after"))
    aggs = []
    for arm, chosen in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
        both = F.when(chosen, F.col("during") + F.col("after"))
        aggs += [F.count_if(chosen).alias(f"n_{arm}"), F.var_samp(both).alias(f"var_{arm}"),
                 *[F.avg(F.when(chosen, F.col(c))).alias(f"{arm}_{c}") for c in ("during", "after")]]
    out = camp.join(each.groupBy("promo_id").agg(*aggs), "promo_id", "left")
    known = F.date_add("end_date", after_days) <= F.lit(data_end)
    effect = F.col("treated_during") + F.col("treated_after") - F.col("control_during") - F.col("control_after")
    error = F.sqrt(F.try_divide("var_treated", "n_treated") + F.try_divide("var_control", "n_control"))
    return out.select(
        "promo_id", *[F.coalesce(f"n_{c}", F.lit(0)).cast("long").alias(c) for c in ("treated", "control")], "treated_during", "control_during",
        *[F.when(known, c).alias(name) for name, c in (("treated_after", F.col("treated_after")), ("control_after", F.col("control_after")),
                                                       ("net_effect", effect), ("standard_error", error))])


EXPECTED_VISITS = {"Bronze": (2, 6), "Silver": (4, 10), "Gold": (8, 16)}  # visits a month that the programme expects of each tier


def tier_visit_review(profile: DataFrame, member_rows: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Monthly visits of enrolled members over the last whole ``months``, against what their tier is expected to make.

    ``profile`` holds members as they stood at ``as_of``. Months that began before a member joined don't count.
    """
    a = as_date(as_of)
    after = F.trunc(F.date_add(F.lit(a), 1), "month")  # the first day after the last whole month
    began = [F.add_months(after, -k) for k in range(1, months + 1)]
    rows = member_rows.where((F.col("transaction_date") >= began[-1]) & (F.col("transaction_date") < after))
    visits = rows.groupBy("customer_id", F.trunc("transaction_date", "month").alias("month")).agg(F.count("*").alias("n"))
    enrolled = profile.where((F.col("join_date") <= F.lit(a)) & (F.col("exit_date").isNull() | (F.col("exit_date") > F.lit(a))))
    counted = enrolled.select("customer_id", "join_date", "loyalty_tier").join(visits, "customer_id", "left").groupBy(
        "customer_id", "join_date", "loyalty_tier").agg(F.coalesce(F.sum(F.when(F.col("month") >= F.col("join_date"), F.col("n"))), F.lit(0)).alias("visits"))
    whole = sum(((b >= F.col("join_date")).cast("int") for b in began), F.lit(0))
    bound = lambda i: F.when(F.col("loyalty_tier").isNotNull(), category_lookup("loyalty_tier", {t: v[i] for t, v in EXPECTED_VISITS.items()}))
    rated = counted.select("customer_id", "loyalty_tier", whole.alias("months"), "visits", safe_ratio("visits", whole).alias("visits_per_month"),
                           bound(0).alias("expected_low"), bound(1).alias("expected_high"))
    rate = F.col("visits_per_month")
    return rated.withColumn("standing", F.when(rate < F.col("expected_low"), "below").when(rate > F.col("expected_high"), "above").when(
        rate.isNotNull() & F.col("loyalty_tier").isNotNull(), "within"))
