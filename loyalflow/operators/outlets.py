"""Outlets and their own power failures, as their meters report them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import CHANNELS, safe_ratio
from ..session import PROGRAMME_END, PROGRAMME_START, as_date


def open_days(outlets: DataFrame, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """One row per outlet and day it was open within ``start`` and ``end``, all limits included."""
    first = F.greatest("opened_on", F.lit(as_date(start)))
    last = F.least(F.coalesce("closed_on", F.lit(as_date(end))), F.lit(as_date(end)))
    return outlets.where(first <= last).select("outlet_id", F.explode(F.sequence(first, last)).alias("day"))


def dark_time(outages: DataFrame, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """Hours without power per outlet and day. Time in several reports counts once; reports without a later end are ignored."""
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    known = outages.where(F.col("end_at") > F.col("start_at"))
    to = F.least(F.to_date(F.col("end_at") - F.expr("interval 1 microsecond")), last)
    since = F.greatest(F.to_date("start_at"), first)
    daily = known.where(since <= to).select("outlet_id", "start_at", "end_at", F.explode(F.sequence(since, to)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    daily = daily.select("outlet_id", "day", F.greatest("start_at", midnight).alias("a"),
                         F.least("end_at", F.date_add("day", 1).cast("timestamp_ntz")).alias("b"))
    before = Window.partitionBy("outlet_id", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    fresh = daily.withColumn("a", F.greatest("a", F.max("b").over(before)))  # greatest() skips the first row's null
    seconds = F.when(F.col("b") > F.col("a"), (F.col("b") - F.col("a")).cast("interval second").cast("decimal(20,6)"))
    return fresh.groupBy("outlet_id", "day").agg((F.sum(seconds).cast("double") / 3600).alias("hours"))


def outage_losses(outlets: DataFrame, outages: DataFrame, valid_rows: DataFrame, purchase_outlets: DataFrame,
                  baseline_days: int = 28, start=PROGRAMME_START, end=PROGRAMME_END) -> DataFrame:
    """Purchases per outlet and channel on its outage days, against its mean on days with power in the ``baseline_days`` before.

    Channels are columns until the end, so each outlet's days are sorted once.
    """
    served = purchase_outlets.where("outlet_id is not null").distinct()
    sold = valid_rows.select("transaction_id", F.col("transaction_date").alias("day"), "channel").join(served, "transaction_id")
    counts = sold.groupBy("outlet_id", "day").agg(*[F.count_if(F.col("channel") == c).alias(f"n{i}") for i, c in enumerate(CHANNELS)])
    key = ["outlet_id", "day"]
    days = open_days(outlets, start, end).join(dark_time(outages, start, end), key, "left").join(counts, key, "left")
    dark = F.col("hours").isNotNull()
    earlier = Window.partitionBy("outlet_id").orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    numbers = range(len(CHANNELS))
    days = days.fillna(0, [f"n{i}" for i in numbers]).select("*", *[F.avg(F.when(~dark, F.col(f"n{i}"))).over(earlier).alias(f"usual{i}") for i in numbers])
    compared = dark & F.col("usual0").isNotNull()
    sums = days.groupBy("outlet_id").agg(
        F.sum("hours").alias("hours_out"), F.count_if(dark).alias("outage_days"), F.count_if(compared).alias("compared_days"),
        *[F.sum(F.when(compared, F.col(f"{c}{i}"))).alias(f"{c}{i}") for c in ("n", "usual") for i in numbers])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(f"n{i}").alias("n"), F.col(f"usual{i}").alias("usual")) for i, c in enumerate(CHANNELS)]))
    total = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return outlets.select("outlet_id").join(sums, "outlet_id", "left").withColumn("_c", each).select(
        "outlet_id", "_c.channel", total("hours_out", "double").alias("hours_out"), total("outage_days", "int").alias("outage_days"),
        total("compared_days", "int").alias("compared_days"), total("_c.n", "long").alias("purchases"),
        total("_c.usual", "double").alias("expected_purchases"), (safe_ratio("_c.n", "_c.usual") - 1).alias("change"))
