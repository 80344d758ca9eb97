"""Cleaning of the raw feeds into the shapes every analysis reads.

* purchases: the feed resends rows and loads some late, so it is collapsed to
  one row per ``transaction_id`` keeping the latest-loaded payload.
* loyalty_members: the CRM exports one row per profile version; values are
  normalised and either the current version or the version in force on a day
  is selected.
* promotions and redemption promo ids: spelling variants are put into
  canonical form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import (
    AGE_GROUPS, CHANNELS, GENDERS, PROMO_CHANNELS, PROMO_TYPES, PROVINCES, TIERS,
    WALK_IN_CARD, canonical,
)
from ..session import PROGRAMME_END, PROGRAMME_START, as_date, sized_broadcast

PROFILE_VALUES = ["join_date", "province", "age_group", "gender", "loyalty_tier",
                  "preferred_channel", "exit_date", "updated_at"]
PAYLOAD = ["customer_id", "transaction_date", "order_value", "items_ordered", "channel",
           "day_of_week", "is_weekend", "loadshedding_stage"]


# --------------------------------------------------------------------------- members

def member_versions(members: DataFrame) -> DataFrame:
    """Normalised profile version rows, walk-in card excluded.

    Rows equal in (customer_id, updated_at) are copies of one version; the
    aggregations below treat them as one.
    """
    norm = members.where(F.col("customer_id") != WALK_IN_CARD).select(
        "customer_id",
        "join_date",
        canonical("province", PROVINCES, hyphen_fold=True).alias("province"),
        canonical("age_group", AGE_GROUPS).alias("age_group"),
        canonical("gender", GENDERS).alias("gender"),
        canonical("loyalty_tier", TIERS).alias("loyalty_tier"),
        canonical("preferred_channel", CHANNELS).alias("preferred_channel"),
        "exit_date",
        "updated_at",
    )
    return norm


def member_current_profile(members: DataFrame) -> DataFrame:
    """One current, normalised row per member: the version with the greatest ``updated_at``.

    A single aggregation with map-side combine; ``versions`` counts distinct
    ``updated_at`` values.
    """
    v = member_versions(members)
    latest = F.max_by(F.struct(*PROFILE_VALUES), F.col("updated_at"))
    return (
        v.groupBy("customer_id")
        .agg(latest.alias("p"), F.count_distinct("updated_at").cast("int").alias("versions"))
        .select("customer_id", *[F.col(f"p.{c}").alias(c) for c in PROFILE_VALUES], "versions")
    )


def profile_intervals(members: DataFrame) -> DataFrame:
    """Validity intervals of profile versions, by calendar day.

    On day D the profile in force is the latest version updated before the
    end of D; before the first version's day it is the earliest version.
    Output: customer_id, valid_from (null = open), valid_to (null = open) and
    the profile values.  Each customer's intervals tile the whole timeline, so
    an equi-join on customer_id plus a range test finds exactly one row.
    """
    v = member_versions(members).withColumn("vday", F.to_date("updated_at"))
    vals = [c for c in PROFILE_VALUES]
    per_day = (
        v.groupBy("customer_id", "vday")
        .agg(F.max_by(F.struct(*vals), F.col("updated_at")).alias("p"))
    )
    first = (
        v.groupBy("customer_id")
        .agg(F.min_by(F.struct(*vals), F.col("updated_at")).alias("p"), F.min("vday").alias("vday"))
        .select(
            "customer_id",
            F.lit(None).cast("date").alias("valid_from"),
            F.date_sub("vday", 1).alias("valid_to"),
            "p",
        )
    )
    w = Window.partitionBy("customer_id").orderBy("vday")
    days = per_day.select(
        "customer_id",
        F.col("vday").alias("valid_from"),
        F.date_sub(F.lead("vday").over(w), 1).alias("valid_to"),
        "p",
    )
    return first.unionByName(days).select(
        "customer_id", "valid_from", "valid_to", *[F.col(f"p.{c}").alias(c) for c in vals]
    )


def in_interval(day: Column, from_col: Column, to_col: Column) -> Column:
    return (from_col.isNull() | (day >= from_col)) & (to_col.isNull() | (day <= to_col))


def profile_at(members: DataFrame, as_of) -> DataFrame:
    """One normalised profile per member as it stood at the end of ``as_of``."""
    d = F.lit(as_date(as_of))
    iv = profile_intervals(members)
    return iv.where(in_interval(d, F.col("valid_from"), F.col("valid_to"))).drop("valid_from", "valid_to")


# --------------------------------------------------------------------------- purchases

def latest_purchase_rows(purchases: DataFrame) -> DataFrame:
    """One row per transaction_id: latest-loaded payload, first load time and load count. An unknown load time is the earliest."""
    return (
        purchases.groupBy("transaction_id")
        .agg(
            F.max_by(F.struct(*PAYLOAD, "loaded_at"), F.coalesce("loaded_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("p"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count("*").alias("loads"),
        )
        .select("transaction_id", *[F.col(f"p.{c}").alias(c) for c in PAYLOAD],
                F.col("p.loaded_at").alias("loaded_at"), "first_loaded_at", "loads")
    )


def validity(df: DataFrame) -> Column:
    """Purchase fit for analytics: known card, in-window date, value and items in range, known channel."""
    ok = (
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").between(F.lit(PROGRAMME_START), F.lit(PROGRAMME_END))
        & F.col("order_value").between(F.lit(25).cast("decimal(12,2)"), F.lit(600).cast("decimal(12,2)"))
        & (F.col("items_ordered") >= 1)
        & F.col("channel").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def skew_safe_key(key: str, spread: str) -> Column:
    """Join key that spreads rows which can never match (null or walk-in card).

    Those rows would otherwise all hash to one shuffle partition; giving each a
    unique key that no member has keeps the join exact and balanced.
    """
    k = F.col(key)
    return F.when(k.isNull() | (k == WALK_IN_CARD), F.concat(F.lit("~"), F.col(spread))).otherwise(k)


def purchase_cleaning(purchases: DataFrame, members: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per transaction with canonical channel and ``is_valid`` / ``is_member`` flags.

    ``is_member``: valid, not the walk-in card, a known member, and not dated
    before that member's current join_date (a null join_date does not exclude).
    """
    cur = current if current is not None else member_current_profile(members)
    latest = latest_purchase_rows(purchases).withColumn("channel", canonical("channel", CHANNELS))
    latest = latest.withColumn("is_valid", validity(latest))
    mem = cur.select(F.col("customer_id").alias("_mk"), F.col("join_date").alias("_mjoin"), F.lit(True).alias("_known"))
    joined = latest.join(mem, skew_safe_key("customer_id", "transaction_id") == F.col("_mk"), "left")
    is_member = (
        F.col("is_valid")
        & F.coalesce(F.col("_known"), F.lit(False))
        & (F.col("customer_id") != WALK_IN_CARD)
        & (F.col("_mjoin").isNull() | (F.col("transaction_date") >= F.col("_mjoin")))
    )
    return joined.select(
        "transaction_id", *PAYLOAD, "first_loaded_at", "loads", "is_valid",
        F.coalesce(is_member, F.lit(False)).alias("is_member"),
        "loaded_at",
    )


CLEAN_COLUMNS = ["transaction_id", *PAYLOAD, "first_loaded_at", "loads", "is_valid", "is_member"]


def member_purchases(cleaned: DataFrame) -> DataFrame:
    return cleaned.where("is_member")


def valid_purchases(cleaned: DataFrame) -> DataFrame:
    return cleaned.where("is_valid")


# --------------------------------------------------------------------------- promotions

def promo_catalog_clean(promotions: DataFrame) -> DataFrame:
    """Typed promotions dimension with canonical type/channel, validity and overlapping promos.

    Overlaps come from an equi-join on the promo days (no pairwise range join).
    """
    ptype = canonical("promo_type", PROMO_TYPES)
    base = promotions.select(
        "promo_id", "promo_name",
        ptype.alias("promo_type"),
        F.when(ptype == "Discount", F.col("discount_pct")).otherwise(F.lit(0)).alias("discount_pct"),
        "start_date", "end_date",
        canonical("channel", PROMO_CHANNELS).alias("channel"),
        (F.datediff("end_date", "start_date") + 1).alias("days"),
    )
    base = base.withColumn(
        "is_valid",
        F.coalesce(
            F.col("promo_type").isNotNull()
            & F.col("channel").isNotNull()
            & (F.col("end_date") >= F.col("start_date"))
            & ((F.col("promo_type") != "Discount") | F.col("discount_pct").between(1, 100)),
            F.lit(False),
        ),
    )
    days = promo_days(promotions)
    a, b = days.alias("a"), days.alias("b")
    pairs = (
        a.join(b, (F.col("a.day") == F.col("b.day")) & (F.col("a.promo_id") != F.col("b.promo_id")))
        .groupBy(F.col("a.promo_id").alias("promo_id"))
        .agg(F.sort_array(F.collect_set(F.col("b.promo_id"))).alias("overlaps"))
    )
    return base.join(pairs, "promo_id", "left").select(
        "promo_id", "promo_name", "promo_type", "discount_pct", "start_date", "end_date", "channel",
        "days", "is_valid",
        F.coalesce(F.col("overlaps"), F.array().cast("array<string>")).alias("overlaps"),
    )


def promo_days(promotions: DataFrame) -> DataFrame:
    """One row per (promo_id, day) from start to end inclusive; reversed ranges give none."""
    p = promotions.where(F.col("end_date") >= F.col("start_date"))
    return p.select("promo_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def canonical_promo_id(c: str | Column) -> Column:
    """Trim and upper-case; ``P`` plus digits becomes ``P`` plus the number padded to 3 digits."""
    x = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    digits = F.regexp_extract(x, "^P0*([0-9]+)$", 1)
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    return F.when(x.rlike("^P[0-9]+$"), F.concat(F.lit("P"), padded))


def promo_id_canonical(redemptions: DataFrame, promotions: DataFrame) -> DataFrame:
    """One row per distinct redemption_id with the canonical promo id and whether it is known."""
    r = redemptions.dropDuplicates(["redemption_id"])
    known = sized_broadcast(promotions.select(F.col("promo_id").alias("_pid"), F.lit(True).alias("_known")).distinct())
    out = r.withColumn("promo_id_clean", canonical_promo_id("promo_id"))
    out = out.join(known, F.col("promo_id_clean") == F.col("_pid"), "left")
    return out.select(
        "redemption_id", "customer_id", "promo_id", "promo_id_clean", "redemption_date", "order_value_after",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )
