"""Data-quality counts, load summaries and ingest rules for the raw loyalty tables.

Each check is a conditional count inside one aggregation per table; lookups
against dimensions are left joins to distinct keys, so every check is a
single distributed pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import CHANNELS, WALK_IN_CARD, day_name, is_weekend
from ..session import PROGRAMME_END, PROGRAMME_START, sized_broadcast
from .cleaning import skew_safe_key
from .enrich import with_day_stage


def _flag(c: Column) -> Column:
    """A rule result where unknown (null) counts as broken."""
    return F.coalesce(c, F.lit(True))


def data_quality_report(purchases: DataFrame, members: DataFrame, promotions: DataFrame,
                        redemptions: DataFrame, day_stage: DataFrame) -> DataFrame:
    """Violations of each invariant, counted over rows as stored (repeats included)."""
    spark = purchases.sparkSession
    first_join = members.groupBy(F.col("customer_id").alias("_m")).agg(F.min("join_date").alias("_mj"))
    # walk-in, null and repeated rows must not meet in one partition: spread those that match no member
    spread = F.xxhash64("transaction_id", "loaded_at").cast("string")
    p = purchases.withColumn("_spread", spread).join(first_join, skew_safe_key("customer_id", "_spread") == F.col("_m"), "left")
    # the walk-in card may have a profile too: its date is looked up once, not joined to a tenth of all purchases
    walk_in = members.where(F.col("customer_id") == WALK_IN_CARD).agg(F.count("*").alias("profiles"), F.min("join_date").alias("joined")).first()
    known = F.col("_m").isNotNull() | ((F.col("customer_id") == WALK_IN_CARD) & F.lit(walk_in["profiles"] > 0))
    joined = F.when(F.col("customer_id") == WALK_IN_CARD, F.lit(walk_in["joined"]).cast("date")).otherwise(F.col("_mj"))
    p = with_day_stage(p, "transaction_date", day_stage, out="_stage")
    tx = p.agg(
        (F.count("*") - F.count_distinct("transaction_id")).alias("dup_transaction"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("customer_id") != WALK_IN_CARD) & F.col("_m").isNull()).alias("orphan_purchase"),
        F.count_if(known & _flag(F.col("transaction_date") < joined)).alias("before_join"),
        F.count_if(_flag(~F.col("order_value").between(F.lit(25).cast("decimal(12,2)"), F.lit(600).cast("decimal(12,2)")))).alias("order_value_range"),
        F.count_if(_flag(F.col("items_ordered") < 1)).alias("items_range"),
        F.count_if(_flag((F.col("day_of_week") != day_name("transaction_date")) | (F.col("is_weekend") != is_weekend("transaction_date")))).alias("calendar_mismatch"),
        F.count_if(_flag(F.col("loadshedding_stage") != F.col("_stage"))).alias("stage_mismatch"),
    )
    mem_ids = members.select(F.col("customer_id").alias("_rc")).distinct()
    promo_span = sized_broadcast(promotions.select(F.col("promo_id").alias("_rp"), "start_date", "end_date"))
    r = redemptions.join(mem_ids, F.col("customer_id") == F.col("_rc"), "left").join(
        promo_span, F.col("promo_id") == F.col("_rp"), "left")
    red = r.agg(
        (F.count("*") - F.count_distinct("redemption_id")).alias("dup_redemption"),
        F.count_if(F.col("_rc").isNull()).alias("orphan_redemption_customer"),
        F.count_if(F.col("_rp").isNull()).alias("orphan_redemption_promo"),
        F.count_if(F.col("_rp").isNotNull() & _flag(~F.col("redemption_date").between(F.col("start_date"), F.col("end_date")))).alias("redemption_window"),
    )
    ptype = F.lower(F.trim("promo_type"))
    pr = promotions.agg(
        F.count_if(_flag(F.col("end_date") < F.col("start_date"))).alias("promo_dates"),
        F.count_if(_flag(F.when(ptype == "discount", ~F.col("discount_pct").between(1, 100))
                         .otherwise(F.col("discount_pct") != 0))).alias("discount_rule"),
    )

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("invariant"), F.col(n).cast("long").alias("violations")) for n in names
        ])).alias("r")).select("r.*")

    parts = [
        unpivot(tx, ["dup_transaction", "orphan_purchase", "before_join", "order_value_range", "items_range",
                     "calendar_mismatch", "stage_mismatch"]),
        unpivot(red, ["dup_redemption", "orphan_redemption_customer", "orphan_redemption_promo", "redemption_window"]),
        unpivot(pr, ["promo_dates", "discount_rule"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, distinct customers and observed date range of each loaded table."""
    specs = {
        "loyalty_members": ("customer_id", F.col("join_date"), F.col("join_date")),
        "purchases": ("customer_id", F.col("transaction_date"), F.col("transaction_date")),
        "promotions": (None, F.col("start_date"), F.col("end_date")),
        "promo_redemptions": ("customer_id", F.col("redemption_date"), F.col("redemption_date")),
        "promo_exposures": ("customer_id", F.to_date("assigned_at"), F.to_date("assigned_at")),
        "power_cut_periods": (None, F.col("start_date"), F.col("end_date")),
    }
    parts = []
    for name, (cust, lo, hi) in specs.items():
        df = tables[name]
        dc = F.count_distinct(cust) if cust else F.lit(None)
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"), dc.cast("long").alias("distinct_customers"),
            F.min(lo).alias("min_date"), F.max(hi).alias("max_date"),
        ))
    return reduce(DataFrame.unionByName, parts)


def ingest_rules(promotions: DataFrame) -> dict[str, list[tuple[str, Column]]]:
    """Row rules per raw table; a null value breaks the rule it is tested by."""
    return {
        "purchases": [
            ("null_customer", F.col("customer_id").isNull()),
            ("bad_date", _flag(~F.col("transaction_date").between(F.lit(PROGRAMME_START), F.lit(PROGRAMME_END)))),
            ("bad_order_value", _flag(~F.col("order_value").between(F.lit(25).cast("decimal(12,2)"), F.lit(600).cast("decimal(12,2)")))),
            ("bad_items", _flag(F.col("items_ordered") < 1)),
            ("bad_channel", _flag(~F.lower(F.trim("channel")).isin([c.lower() for c in CHANNELS]))),
        ],
        "promo_redemptions": [("unknown_promo", F.col("_known").isNull())],
        "promotions": [("ends_before_start", _flag(F.col("end_date") < F.col("start_date")))],
        "loyalty_members": [("null_join_date", F.col("join_date").isNull())],
        "promo_exposures": [("null_arm", F.col("treated").isNull())],
        "power_cut_periods": [],
    }


def with_known_promo(redemptions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add ``_known`` (true or null): the trimmed, upper-cased promo id names a promotion."""
    ids = sized_broadcast(promotions.select(F.col("promo_id").alias("_kp")).distinct())
    r = redemptions.join(ids, F.upper(F.trim("promo_id")) == F.col("_kp"), "left")
    return r.withColumn("_known", F.when(F.col("_kp").isNotNull(), F.lit(True))).drop("_kp")


def known_redemptions(redemptions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Redemptions whose trimmed, upper-cased promo id (``promo_id_clean``) names a promotion."""
    ids = sized_broadcast(promotions.select(F.col("promo_id").alias("_kp")).distinct())
    r = redemptions.withColumn("promo_id_clean", F.upper(F.trim("promo_id")))
    return r.join(ids, F.col("promo_id_clean") == F.col("_kp"), "left_semi")
