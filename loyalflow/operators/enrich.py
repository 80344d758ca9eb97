"""Lookups and enrichment joins: power-cut stage per day, member profile per purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import clamp_decimal, clamp_int, day_name, is_weekend
from ..session import PROGRAMME_END, PROGRAMME_START, as_date, day_spine
from .cleaning import in_interval


def day_stage_lookup(periods: DataFrame, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """Stage in force on each day of ``start..end``: the covering period with the smallest priority.

    Periods are expanded to their days clipped to the calendar (an equi-join
    key instead of a range join), reduced per day, and right-joined to the
    day spine so days in no period get stage 0 and a null priority.  The
    result has exactly one row per calendar day, so it is safe to broadcast.
    """
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    lo, hi = F.greatest("start_date", s), F.least("end_date", e)
    covered = (
        periods.where((F.col("end_date") >= F.col("start_date")) & (lo <= hi))
        .select("priority", "stage", F.explode(F.sequence(lo, hi)).alias("day"))
        .groupBy("day")
        .agg(F.min(F.struct("priority", "stage")).alias("w"))
    )
    spine = day_spine(periods.sparkSession, start, end)
    return spine.join(covered, "day", "left").select(
        "day",
        F.coalesce(F.col("w.stage"), F.lit(0)).alias("stage"),
        F.col("w.priority").alias("priority"),
    )


def with_day_stage(df: DataFrame, date_col: str, day_stage: DataFrame, out: str = "stage") -> DataFrame:
    """Attach the scheduled stage of ``date_col`` (0 outside the calendar, null for a null date).

    ``day_stage`` has one row per calendar day, a bound fixed by the calendar,
    so it is broadcast.
    """
    ds = F.broadcast(day_stage.select(F.col("day").alias("_sday"), F.col("stage").alias("_sstage")))
    j = df.join(ds, F.col(date_col) == F.col("_sday"), "left")
    return j.withColumn(
        out, F.when(F.col(date_col).isNull(), F.lit(None).cast("int")).otherwise(F.coalesce("_sstage", F.lit(0)))
    ).drop("_sday", "_sstage")


def purchase_stage_enrich(cleaned: DataFrame, day_stage: DataFrame) -> DataFrame:
    """Scheduled stage next to the stage the till recorded."""
    j = with_day_stage(cleaned.select("transaction_id", "transaction_date", "loadshedding_stage"),
                       "transaction_date", day_stage)
    return j.select(
        "transaction_id", "transaction_date",
        F.col("loadshedding_stage").alias("recorded_stage"),
        "stage",
        (F.col("loadshedding_stage") == F.col("stage")).alias("stage_matches"),
    )


def purchase_member_enrich(member_rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Member purchases with tier, join date and preferred channel in force on the purchase day.

    Equi-join on customer_id with a residual range test against the profile
    validity intervals: exactly one interval matches each purchase, and AQE
    splits a hot member's partition if one card dominates. From a member store
    both sides are bucketed alike and join without a shuffle.
    """
    iv = intervals.select(
        F.col("customer_id").alias("_c"), "valid_from", "valid_to",
        F.col("loyalty_tier").alias("_tier"), F.col("join_date").alias("_join"),
        F.col("preferred_channel").alias("_pref"),
    )
    j = member_rows.join(
        iv,
        (F.col("customer_id") == F.col("_c"))
        & in_interval(F.col("transaction_date"), F.col("valid_from"), F.col("valid_to")),
        "left",
    )
    return j.select(
        "transaction_id", "customer_id", "transaction_date", "order_value",
        F.col("_tier").alias("loyalty_tier"), F.col("_join").alias("join_date"),
        F.col("_pref").alias("preferred_channel"),
    )


def cohort_flag(current: DataFrame, cohort_keys: DataFrame) -> DataFrame:
    """Every member with ``in_cohort`` true when their id appears in ``cohort_keys`` (never null)."""
    keys = cohort_keys.select(F.col("customer_id").alias("_k")).distinct().withColumn("_in", F.lit(True))
    j = current.select("customer_id").join(keys, F.col("customer_id") == F.col("_k"), "left")
    return j.select("customer_id", F.coalesce("_in", F.lit(False)).alias("in_cohort"))


def active_window_purchases(member_rows: DataFrame, current: DataFrame, end=PROGRAMME_END) -> DataFrame:
    """Member purchases from joining to the earlier of exit and ``end``, both inclusive."""
    e = F.lit(as_date(end))
    prof = current.where(F.col("join_date").isNotNull()).select(
        F.col("customer_id").alias("_c"), F.col("join_date").alias("_j"), F.col("exit_date").alias("_x")
    )
    stop = F.least(F.coalesce(F.col("_x"), e), e)
    j = member_rows.join(prof, F.col("customer_id") == F.col("_c"))
    return j.where(F.col("transaction_date").between(F.col("_j"), stop)).select(
        "transaction_id", "customer_id", "transaction_date"
    )


def calendar_attributes(cleaned: DataFrame) -> DataFrame:
    """Day name and weekend flag from the date, checked against what the till recorded."""
    d = cleaned.where(F.col("transaction_date").isNotNull())
    name, wk = day_name("transaction_date"), is_weekend("transaction_date")
    matches = F.coalesce((F.col("day_of_week") == name) & (F.col("is_weekend") == wk), F.lit(False))
    return d.select("transaction_id", "transaction_date", name.alias("day_name"), wk.alias("weekend"),
                    matches.alias("recorded_matches"))


def order_value_clamp(cleaned: DataFrame) -> DataFrame:
    """Money held to 25.00..600.00 and items to at least 1; nulls stay null."""
    cv = clamp_decimal("order_value", "25", "600")
    ci = clamp_int("items_ordered", 1)
    changed = F.coalesce(F.col("order_value") != cv, F.lit(False)) | F.coalesce(F.col("items_ordered") != ci, F.lit(False))
    return cleaned.select(
        "transaction_id", "order_value", cv.alias("clamped_value"), "items_ordered",
        ci.alias("items_clamped"), changed.alias("changed"),
    )


def member_month_spine(current: DataFrame, member_rows: DataFrame, end=PROGRAMME_END) -> DataFrame:
    """One row per member and month in the programme, with that month's purchase count.

    The spine is generated per member with ``sequence`` (no cross join); the
    counts come from a (customer, month) pre-aggregate joined back.
    """
    e = F.lit(as_date(end))
    p = current.where(F.col("join_date").isNotNull() & (F.col("join_date") <= e))
    stop = F.least(F.coalesce("exit_date", e), e)
    p = p.where(stop >= F.col("join_date"))
    spine = p.select(
        "customer_id", "join_date",
        F.explode(F.sequence(F.trunc("join_date", "month"), F.trunc(stop, "month"), F.expr("interval 1 month"))).alias("m"),
    ).select("customer_id", F.greatest("m", "join_date").alias("month_start"), F.col("m").alias("_m"))
    counts = (
        member_rows.groupBy("customer_id", F.trunc("transaction_date", "month").alias("_m"))
        .agg(F.count("*").alias("purchases"))
    )
    return spine.join(counts, ["customer_id", "_m"], "left").select(
        "customer_id", "month_start", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases")
    )
