"""Declared schemas of the six raw loyalty tables, and of the outlets' own tables.

Timestamps carry no zone in the feed, so they are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _s(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "loyalty_members": _s(
        ("customer_id", StringType()), ("join_date", DateType()), ("province", StringType()),
        ("age_group", StringType()), ("gender", StringType()), ("loyalty_tier", StringType()),
        ("preferred_channel", StringType()), ("exit_date", DateType()), ("updated_at", TimestampNTZType()),
    ),
    "purchases": _s(
        ("transaction_id", StringType()), ("customer_id", StringType()), ("transaction_date", DateType()),
        ("order_value", MONEY), ("items_ordered", IntegerType()), ("channel", StringType()),
        ("day_of_week", StringType()), ("is_weekend", BooleanType()), ("loadshedding_stage", IntegerType()),
        ("loaded_at", TimestampNTZType()),
    ),
    "promotions": _s(
        ("promo_id", StringType()), ("promo_name", StringType()), ("promo_type", StringType()),
        ("discount_pct", IntegerType()), ("start_date", DateType()), ("end_date", DateType()),
        ("channel", StringType()),
    ),
    "promo_redemptions": _s(
        ("redemption_id", StringType()), ("customer_id", StringType()), ("promo_id", StringType()),
        ("redemption_date", DateType()), ("order_value_after", MONEY),
    ),
    "promo_exposures": _s(
        ("customer_id", StringType()), ("promo_id", StringType()), ("treated", BooleanType()),
        ("assigned_at", TimestampNTZType()),
    ),
    "power_cut_periods": _s(
        ("priority", IntegerType()), ("start_date", DateType()), ("end_date", DateType()),
        ("stage", IntegerType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

OUTLET_SCHEMAS: dict[str, StructType] = {
    "outlets": _s(("outlet_id", LongType()), ("province", StringType()), ("opened_on", DateType()), ("closed_on", DateType())),
    "outlet_outages": _s(
        ("outage_id", LongType()), ("outlet_id", LongType()), ("start_at", TimestampNTZType()), ("end_at", TimestampNTZType()),
    ),
    "purchase_outlets": _s(("transaction_id", StringType()), ("outlet_id", LongType())),
}
