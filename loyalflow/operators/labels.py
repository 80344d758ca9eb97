"""Churn labels and the training target.

Every per-member time series is first reduced to one row per (customer, day)
so a window partition holds at most one row per calendar day, however many
purchases a member makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import PROGRAMME_END, as_date

SILENCE_DAYS = 45


def customer_days(member_rows: DataFrame, as_of=None) -> DataFrame:
    """(customer_id, day, n) purchase counts, optionally only up to ``as_of``."""
    r = member_rows
    if as_of is not None:
        r = r.where(F.col("transaction_date") <= F.lit(as_date(as_of)))
    return r.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"))


def purchase_silences(population: DataFrame | None, member_rows: DataFrame, as_of=PROGRAMME_END, min_per_month: int = 2, since: str | None = None) -> DataFrame:
    """Days without a purchase after each purchase day of qualified members of ``population`` (null: all who bought).

    ``since`` may name a column of ``population``: purchases before that day don't count (null: all do).

    A member qualifies with the ``min_per_month``-th purchase of the later of two adjacent
    calendar months that have so many purchases each.  Output: customer_id, day,
    qualified_date, silence (up to ``as_of`` after the last purchase).
    """
    a = F.lit(as_date(as_of))
    # Split by member once, for the days and all windows. The number of parts is given, as days compress so well that
    # Spark would otherwise merge parts until a task needs gigabytes.
    parts = int(member_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cd = customer_days(member_rows.select("customer_id", "transaction_date").repartition(parts, "customer_id"), as_of)
    if population is not None and since is None:
        cd = cd.join(population.select("customer_id"), "customer_id", "left_semi")
    elif population is not None:
        first = population.select("customer_id", F.col(since).alias("_since"))
        cd = cd.join(first, "customer_id").where("_since is null or day >= _since").drop("_since")
    cd = cd.withColumn("month", F.trunc("day", "month"))

    # All windows share one order of a member's days, so they are shuffled and sorted once.
    days = Window.partitionBy("customer_id").orderBy("month", "day")
    in_month = Window.partitionBy("customer_id", "month").orderBy("day")
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    cd = (
        cd.withColumn("month_cum", F.sum("n").over(in_month.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("month_n", F.sum("n").over(in_month.rowsBetween(*whole)))
        .withColumns({"prev_month": F.lag("month").over(days), "prev_n": F.lag("month_n").over(days), "next_day": F.lead("day").over(days)})
    )
    # earliest pair of adjacent busy months, found on the later one's first day; that month qualifies
    busy = (F.col("month_n") >= min_per_month) & (F.col("prev_n") >= min_per_month) & (F.col("prev_month") == F.add_months("month", -1))
    cd = cd.withColumn("qmonth", F.min(F.when(busy, F.col("month"))).over(days.rowsBetween(*whole)))
    reached = (F.col("month") == F.col("qmonth")) & (F.col("month_cum") >= min_per_month)
    silence = F.when(F.col("next_day").isNull(), F.datediff(a, "day")).otherwise(F.datediff("next_day", "day") - 1)
    return cd.select(
        "customer_id", "day", F.min(F.when(reached, F.col("day"))).over(days.rowsBetween(*whole)).alias("qualified_date"), silence.alias("silence"),
    ).where(F.col("qualified_date").isNotNull())


def churn_label(population: DataFrame, member_rows: DataFrame, as_of=PROGRAMME_END,
                min_per_month: int = 2, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """Churned: two adjacent calendar months with ``min_per_month`` purchases each, later followed by
    ``silence_days`` or more days without a purchase.

    ``population`` holds the customer ids to label.  Output: customer_id,
    qualified_date, churned, churn_date, currently_lapsed.
    """
    status = (
        purchase_silences(None, member_rows, as_of, min_per_month)
        .groupBy("customer_id", "qualified_date")
        .agg(
            F.min(F.when((F.col("day") >= F.col("qualified_date")) & (F.col("silence") >= silence_days), F.col("day")))
            .alias("churn_start"),
            F.max_by(F.col("silence"), F.col("day")).alias("last_silence"),
        )
    )
    out = population.select("customer_id").join(status, "customer_id", "left")
    churned = F.col("churn_start").isNotNull()
    return out.select(
        "customer_id",
        "qualified_date",
        churned.alias("churned"),
        F.date_add("churn_start", silence_days).alias("churn_date"),
        (churned & F.coalesce(F.col("last_silence") >= silence_days, F.lit(False))).alias("currently_lapsed"),
    )


def churn_history(spine: DataFrame, member_rows: DataFrame, last_day, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """``churn_label`` for many days at once: one row per (as_of, customer_id) of ``spine``.

    A member's long silences up to ``last_day`` are found once. A silence counts from its
    ``silence_days``-th day on and lasts until the day before the next purchase, so each day's
    label follows from these few spans.
    """
    day = F.col("day")
    spans = (
        purchase_silences(None, member_rows, last_day)
        .groupBy("customer_id", "qualified_date")
        .agg(F.collect_list(F.when((day >= F.col("qualified_date")) & (F.col("silence") >= silence_days), F.struct(
            F.date_add("day", silence_days).alias("since"), F.expr("date_add(day, silence)").alias("until")))).alias("spans"))
        .select("customer_id", F.col("qualified_date").alias("_q"), "spans", F.array_min("spans")["since"].alias("_churn"))
    )
    at = F.col("as_of")
    churned = F.coalesce(F.col("_churn") <= at, F.lit(False))
    return spine.select("as_of", "customer_id").join(spans, "customer_id", "left").select(
        "as_of", "customer_id", F.when(F.col("_q") <= at, F.col("_q")).alias("qualified_date"), churned.alias("churned"),
        F.when(churned, F.col("_churn")).alias("churn_date"),
        F.coalesce(F.exists("spans", lambda s: at.between(s["since"], s["until"])), F.lit(False)).alias("currently_lapsed"),
    )


def silence_target(population: DataFrame, member_rows: DataFrame, as_of, horizon: int = 30,
                   data_end=PROGRAMME_END) -> DataFrame:
    """1 when a member makes no purchase in (as_of, as_of + horizon]; null when the horizon passes ``data_end``."""
    a = as_date(as_of)
    end = F.date_add(F.lit(a), horizon)
    buyers = (
        member_rows.where((F.col("transaction_date") > F.lit(a)) & (F.col("transaction_date") <= end))
        .select(F.col("customer_id").alias("_b")).distinct().withColumn("_bought", F.lit(True))
    )
    j = population.select("customer_id").join(buyers, F.col("customer_id") == F.col("_b"), "left")
    complete = a + dt.timedelta(days=horizon) <= as_date(data_end)
    target = F.when(F.lit(complete), F.when(F.col("_bought").isNull(), F.lit(1)).otherwise(F.lit(0)))
    return j.select("customer_id", F.lit(a).alias("as_of"), target.cast("int").alias("target"))


def reactivation_events(labels: DataFrame, member_rows: DataFrame, as_of=PROGRAMME_END,
                        silence_days: int = SILENCE_DAYS) -> DataFrame:
    """Churned members who bought again after the day that began their churning silence."""
    a = F.lit(as_date(as_of))
    churned = labels.where("churned").select(
        "customer_id", "churn_date", F.date_sub("churn_date", silence_days).alias("last_purchase_date")
    )
    days = customer_days(member_rows, as_of)
    back = (
        days.join(churned, "customer_id")
        .where(F.col("day") > F.col("last_purchase_date"))
        .groupBy("customer_id", "churn_date", "last_purchase_date")
        .agg(F.min("day").alias("return_date"))
    )
    return back.where(F.col("return_date") <= a).select(
        "customer_id", "churn_date", "last_purchase_date", "return_date",
        (F.datediff("return_date", "last_purchase_date") - 1).alias("days_away"),
    )


def churn_survival_curve(labels: DataFrame, as_of=PROGRAMME_END) -> DataFrame:
    """Kaplan-Meier estimate of days from qualification to churn.

    Members are reduced to one row per distinct duration first (bounded by
    the number of days), so the running products run over a small table.
    """
    a = F.lit(as_date(as_of))
    q = labels.where(F.col("qualified_date").isNotNull())
    dur = F.when(F.col("churned"), F.datediff("churn_date", "qualified_date")).otherwise(F.datediff(a, "qualified_date"))
    per = q.groupBy(dur.alias("duration_days")).agg(
        F.count("*").alias("total"), F.count_if(F.col("churned")).alias("events")
    )
    # one row per distinct duration: a small table, ordered once
    later = Window.orderBy(F.col("duration_days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("at_risk", F.sum("total").over(later))
    ev = per.where(F.col("events") > 0)
    upto = Window.orderBy("duration_days").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    return ev.select(
        F.col("duration_days").cast("int").alias("duration_days"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.product(factor).over(upto).alias("survival"),
    )
