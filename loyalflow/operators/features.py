"""Point-in-time member features for one or many run dates.

Design
------
Purchases, first promo eligibility and redemptions are reduced to one event
row per (customer, day).  For every run date ``as_of`` a *spine* row
(customer, as_of) is added to the same stream, and a single window pass per
customer, ordered by day, reads everything a spine row needs from frames that
end at its own day: cumulative sums, the (as_of-30, as_of] style range frames,
first/last purchase day and the running largest gap.  Nothing dated after
``as_of`` can enter a frame that ends at ``as_of``, so features never see the
future, and purchases are never multiplied by the number of run dates:
the work is (customer-days + spine rows), sorted once per customer.

A window partition holds one member's distinct days plus one row per run
date, bounded by the calendar and the run-date list whatever the member's
purchase volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.scalars import is_weekend, safe_ratio
from ..session import as_date
from .cleaning import in_interval
from .enrich import with_day_stage

FEATURE_COLUMNS = [
    "customer_id", "loyalty_tier", "preferred_channel", "province", "tenure_days",
    "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
    "purchases_30d", "purchases_prev_30d", "purchases_90d", "trend_30d", "mean_gap_days",
    "max_gap_days", "recency_gap_ratio", "avg_order_value", "avg_items", "weekend_share",
    "instore_share", "app_share", "drivethru_share", "outage_share", "promos_eligible",
    "promos_redeemed", "redeem_ratio", "days_since_redemption",
]
RFM_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary"]
TREND_COLUMNS = ["customer_id", "purchases_30d", "purchases_prev_30d", "purchases_90d", "trend_30d",
                 "mean_gap_days", "max_gap_days", "recency_gap_ratio"]
BEHAVIOUR_COLUMNS = ["customer_id", "avg_order_value", "avg_items", "weekend_share", "instore_share",
                     "app_share", "drivethru_share", "outage_share"]
PROMO_COLUMNS = ["customer_id", "promos_eligible", "promos_redeemed", "redeem_ratio", "days_since_redemption"]

PROFILE_COLUMNS = ["join_date", "exit_date", "loyalty_tier", "preferred_channel", "province"]  # carried by spine rows

_MEASURES = ["n", "val", "items", "wkd", "ins", "app", "drv", "outg", "pday", "new_elig", "new_red", "red_day", "since", "gap"]


def _events(rows: DataFrame, **cols: Column) -> DataFrame:
    sel = [F.col("customer_id"), F.col("day"), F.lit(False).alias("spine")]
    for m in _MEASURES:
        sel.append(cols[m].alias(m) if m in cols else F.lit(None).alias(m))
    return rows.select(*sel)


def _typed(df: DataFrame, *more: str) -> DataFrame:
    types = {"n": "long", "val": "decimal(22,2)", "items": "long", "wkd": "long", "ins": "long",
             "app": "long", "drv": "long", "outg": "long", "pday": "int", "new_elig": "long",
             "new_red": "long", "red_day": "date", "since": "date", "gap": "int"}
    return df.select("customer_id", "day", "spine", *[F.col(m).cast(t).alias(m) for m, t in types.items()], *more)


def typed_events(rows: DataFrame) -> DataFrame:
    """Events from rows with a member, a day and any of the measures."""
    return _typed(_events(rows, **{m: F.col(m) for m in _MEASURES if m in rows.columns}))


def purchase_events(member_rows: DataFrame, day_stage: DataFrame | None, max_day) -> DataFrame:
    """One event per (customer, purchase day) with counts and sums of that day's purchases."""
    r = member_rows.where(F.col("transaction_date") <= F.lit(max_day))
    if day_stage is not None:
        r = with_day_stage(r, "transaction_date", day_stage, out="_stage")
    else:
        r = r.withColumn("_stage", F.lit(None).cast("int"))
    agg = r.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(
        F.count("*").alias("n"),
        F.sum("order_value").alias("val"),
        F.sum("items_ordered").alias("items"),
        F.count_if(is_weekend("transaction_date")).alias("wkd"),
        F.count_if(F.col("channel") == "In-store").alias("ins"),
        F.count_if(F.col("channel") == "App").alias("app"),
        F.count_if(F.col("channel") == "Drive-thru").alias("drv"),
        F.count_if(F.col("_stage") >= 4).alias("outg"),
    )
    return _typed(_events(agg, n=F.col("n"), val=F.col("val"), items=F.col("items"), wkd=F.col("wkd"),
                          ins=F.col("ins"), app=F.col("app"), drv=F.col("drv"), outg=F.col("outg"),
                          pday=F.lit(1)))


def purchase_gap(before: WindowSpec) -> Column:
    """Days since the member's purchase day before this one, or the largest gap inside an event that sums up many days."""
    last = F.max(F.when(F.col("pday") >= 1, F.col("day"))).over(before)
    return F.when(F.col("pday") >= 1, F.greatest("gap", F.datediff(F.coalesce("since", "day"), last)))


def sum_up(events: DataFrame, before_day) -> DataFrame:
    """The events with all of a member's days before ``before_day`` summed up in one.

    Features at later run dates stay the same if their frames of days begin on ``before_day`` or later.
    Summing up again, with a later day, gives what summing up all events at once would.
    """
    old, limit = F.col("day") < F.lit(as_date(before_day)), F.lit(as_date(before_day))
    order = Window.partitionBy("customer_id").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date"))).rangeBetween(Window.unboundedPreceding, -1)
    past = events.where(old).withColumn("gap", purchase_gap(order)).withColumn("since", F.coalesce("since", F.when(F.col("pday") >= 1, F.col("day"))))
    # Purchase days and other events apart: the day of the sum must be that of the last purchase.
    sums = ["n", "val", "items", "wkd", "ins", "app", "drv", "outg", "pday", "new_elig", "new_red"]
    one = past.groupBy("customer_id", (F.coalesce("pday", F.lit(0)) >= 1).alias("_bought")).agg(
        F.max("day").alias("day"), *[F.sum(m).alias(m) for m in sums], F.max("red_day").alias("red_day"), F.min("since").alias("since"), F.max("gap").alias("gap"))
    return events.where(F.col("day") >= limit).unionByName(_typed(one.withColumn("spine", F.lit(False))))


def eligibility_events(pairs: DataFrame, max_day) -> DataFrame:
    """One event per (customer, day) counting promos that first became usable for the member that day."""
    first = (
        pairs.where(F.col("transaction_date") <= F.lit(max_day))
        .groupBy("customer_id", "promo_id").agg(F.min("transaction_date").alias("day"))
        .groupBy("customer_id", "day").agg(F.count("*").alias("new_elig"))
    )
    return _typed(_events(first, new_elig=F.col("new_elig")))


def redemption_events(known_redemptions: DataFrame, max_day) -> DataFrame:
    """Events for redemptions of known promos: promos first redeemed that day, and the day itself."""
    r = known_redemptions.where(F.col("redemption_date") <= F.lit(max_day))
    first = (
        r.groupBy("customer_id", "promo_id_clean").agg(F.min("redemption_date").alias("day"))
        .groupBy("customer_id", "day").agg(F.count("*").alias("new_red"))
    )
    days = r.select("customer_id", F.col("redemption_date").alias("day")).distinct()
    ev = first.join(days, ["customer_id", "day"], "full")
    return _typed(_events(ev, new_red=F.coalesce("new_red", F.lit(0)), red_day=F.col("day")))


def population_spine(intervals: DataFrame, dates: Sequence) -> DataFrame:
    """(as_of, customer) rows for members whose profile at as_of has join_date on or before as_of.

    Each profile gives a row for every date on which it is in force. A member's intervals don't
    overlap, so nothing is joined and the (members x dates) rows are never held in one place.
    """
    ds = F.array(*[F.lit(d) for d in sorted({as_date(d) for d in dates})])
    known = lambda d: in_interval(d, F.col("valid_from"), F.col("valid_to")) & (F.col("join_date") <= d)
    return intervals.where(F.col("customer_id").isNotNull()).select(
        F.explode(F.filter(ds, known)).alias("as_of"), "customer_id", *PROFILE_COLUMNS)


def score_bounds(df: DataFrame, measures: dict[str, Column], part: str = "as_of") -> DataFrame:
    """Per ``part``, the lowest value of each measure that reaches the scores 2 to 5, as an array per measure.

    A score is 1 + (5 * members with a lower value) div n, so it only rises with the value and four
    bounds hold all of it. One histogram of all measures gives them: it has a row for each distinct value,
    however many members there are.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("long").alias("value")) for m, v in measures.items()])
    hist = df.select(part, F.explode(values).alias("v")).groupBy(part, "v.measure", "v.value").agg(F.count("*").alias("members"))
    whole = Window.partitionBy(part, "measure")
    lower = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    scored = hist.select(part, "measure", "value", F.coalesce(F.sum("members").over(lower), F.lit(0)).alias("lower"), F.sum("members").over(whole).alias("n"))
    scored = scored.withColumn("score", F.expr("1 + (5 * lower) div n"))
    reach = lambda m, k: F.min(F.when((F.col("measure") == m) & (F.col("score") >= k), F.col("value")))
    return scored.groupBy(part).agg(*[F.array(*[reach(m, k) for k in range(2, 6)]).alias(m) for m in measures])


def feature_frame(
    member_rows: DataFrame | None,
    intervals: DataFrame,
    dates: Sequence,
    day_stage: DataFrame | None = None,
    pairs: DataFrame | None = None,
    known_redemptions: DataFrame | None = None,
    scores: bool = True,
    history: DataFrame | None = None,
) -> DataFrame:
    """Feature rows (as_of, customer_id, ...) for every run date in ``dates``.

    ``member_rows``: member purchases (customer_id, transaction_date,
    order_value, items_ordered, channel).  ``intervals``: profile validity
    intervals.  ``day_stage``, ``pairs`` (promo eligibility) and
    ``known_redemptions`` (canonical, known promos) are optional; their
    features are null when left out.  ``history`` holds stored purchase and
    eligibility events in place of ``member_rows``, ``day_stage`` and ``pairs``.
    """
    ds = sorted({as_date(d) for d in dates})
    max_day = ds[-1]
    pop = population_spine(intervals, ds).withColumns({"day": F.col("as_of"), "spine": F.lit(True)} | {m: F.lit(None) for m in _MEASURES})
    spine = _typed(pop, *PROFILE_COLUMNS)
    ev = purchase_events(member_rows, day_stage, max_day) if history is None else history.where(F.col("day") <= F.lit(max_day))
    if pairs is not None:
        ev = ev.unionByName(eligibility_events(pairs, max_day))
    if known_redemptions is not None:
        ev = ev.unionByName(redemption_events(known_redemptions, max_day))
    stream = spine.unionByName(ev, allowMissingColumns=True).withColumn("_d", F.datediff("day", F.lit("1970-01-01").cast("date")))

    base = Window.partitionBy("customer_id").orderBy("_d")
    upto = base.rangeBetween(Window.unboundedPreceding, 0)
    before = base.rangeBetween(Window.unboundedPreceding, -1)
    last30 = base.rangeBetween(-29, 0)
    prev30 = base.rangeBetween(-59, -30)
    last90 = base.rangeBetween(-89, 0)
    pday = F.when(F.col("pday") >= 1, F.col("day"))

    s = stream.withColumn("_gap", purchase_gap(before))
    feats = s.select(
        "customer_id", F.col("day").alias("as_of"), "spine", *PROFILE_COLUMNS,
        F.sum("n").over(upto).alias("c_n"),
        F.sum("val").over(upto).alias("c_val"),
        F.sum("items").over(upto).alias("c_items"),
        F.sum("wkd").over(upto).alias("c_wkd"),
        F.sum("ins").over(upto).alias("c_ins"),
        F.sum("app").over(upto).alias("c_app"),
        F.sum("drv").over(upto).alias("c_drv"),
        F.sum("outg").over(upto).alias("c_out"),
        F.sum("pday").over(upto).alias("c_days"),
        F.min(F.coalesce("since", pday)).over(upto).alias("first_day"),
        F.max(pday).over(upto).alias("last_day"),
        F.max("_gap").over(upto).alias("max_gap"),
        F.sum("n").over(last30).alias("n30"),
        F.sum("n").over(prev30).alias("nprev"),
        F.sum("n").over(last90).alias("n90"),
        F.sum("new_elig").over(upto).alias("c_elig"),
        F.sum("new_red").over(upto).alias("c_red"),
        F.max("red_day").over(upto).alias("last_red"),
    ).where("spine")

    n = F.coalesce(F.col("c_n"), F.lit(0)).cast("long")
    recency = F.coalesce(F.datediff("as_of", "last_day"), F.datediff("as_of", "join_date")).cast("int")
    mean_gap = F.when(F.col("c_days") >= 2,
                      F.datediff("last_day", "first_day").cast("double") / (F.col("c_days") - 1).cast("double"))
    p30 = F.coalesce("n30", F.lit(0)).cast("long")
    pprev = F.coalesce("nprev", F.lit(0)).cast("long")
    has_promo = pairs is not None or history is not None
    has_red = known_redemptions is not None
    elig = F.coalesce("c_elig", F.lit(0)).cast("long") if has_promo else F.lit(None).cast("long")
    red = F.coalesce("c_red", F.lit(0)).cast("long") if has_red else F.lit(None).cast("long")
    out = feats.select(
        "as_of", "customer_id", "loyalty_tier", "preferred_channel", "province",
        F.datediff("as_of", "join_date").cast("int").alias("tenure_days"),
        recency.alias("recency_days"),
        n.alias("frequency"),
        F.coalesce(F.col("c_val"), F.lit(0)).cast("decimal(14,2)").alias("monetary"),
        p30.alias("purchases_30d"),
        pprev.alias("purchases_prev_30d"),
        F.coalesce("n90", F.lit(0)).cast("long").alias("purchases_90d"),
        (p30 - pprev).alias("trend_30d"),
        mean_gap.alias("mean_gap_days"),
        F.when(F.col("c_days") >= 2, F.col("max_gap")).cast("int").alias("max_gap_days"),
        F.when(mean_gap != 0, recency.cast("double") / mean_gap).alias("recency_gap_ratio"),
        safe_ratio("c_val", "c_n").alias("avg_order_value"),
        safe_ratio("c_items", "c_n").alias("avg_items"),
        safe_ratio("c_wkd", "c_n").alias("weekend_share"),
        safe_ratio("c_ins", "c_n").alias("instore_share"),
        safe_ratio("c_app", "c_n").alias("app_share"),
        safe_ratio("c_drv", "c_n").alias("drivethru_share"),
        (safe_ratio("c_out", "c_n") if day_stage is not None or history is not None else F.lit(None).cast("double")).alias("outage_share"),
        elig.alias("promos_eligible"),
        red.alias("promos_redeemed"),
        F.try_divide(red.cast("double"), F.when(elig != 0, elig).cast("double")).alias("redeem_ratio"),
        F.datediff("as_of", "last_red").cast("int").alias("days_since_redemption"),
        "exit_date",
    )
    if scores:
        out = add_rfm_scores(out)
    return out


def add_rfm_scores(feats: DataFrame, part: str = "as_of", keep: Callable[[DataFrame], DataFrame] = lambda bounds: bounds) -> DataFrame:
    """Attach r/f/m scores from 1 to 5, computed against each run date's whole population; ties share a score.

    ``keep`` may store the bounds of the scores, which every reading of the result finds anew otherwise.
    """
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.floor("monetary")}
    bounds = keep(score_bounds(feats, measures, part)).select(F.col(part).alias("_part"), *[F.col(m).alias(f"_{m}") for m in measures])
    reached = lambda m, value: sum((F.coalesce((value >= F.col(f"_{m}")[i]).cast("int"), F.lit(0)) for i in range(4)), F.lit(1))
    # One row a run date: the list of run dates bounds what is broadcast.
    return (feats.join(F.broadcast(bounds), F.col(part) == F.col("_part"), "left")
            .withColumns({m: reached(m, v).cast("int") for m, v in measures.items()}).drop("_part", *[f"_{m}" for m in measures]))


def forward_silence(member_rows: DataFrame, spine: DataFrame, last_as_of, horizon: int = 30, data_end=None) -> DataFrame:
    """Training target for (customer_id, as_of) rows: 1 when no member purchase falls in (as_of, as_of + horizon].

    Same union-and-window pattern as the features, with a frame that looks
    forward from each spine row; null where the horizon runs past ``data_end``.
    """
    last = as_date(last_as_of) + dt.timedelta(days=horizon)
    ev = (member_rows.where(F.col("transaction_date") <= F.lit(last))
          .groupBy("customer_id", F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"))
          .select("customer_id", "day", F.col("n").cast("long").alias("n"), F.lit(False).alias("spine")))
    sp = spine.select("customer_id", F.col("as_of").alias("day"), F.lit(None).cast("long").alias("n"), F.lit(True).alias("spine"))
    s = ev.unionByName(sp).withColumn("_d", F.datediff("day", F.lit(dt.date(1970, 1, 1))))
    w = Window.partitionBy("customer_id").orderBy("_d").rangeBetween(1, horizon)
    s = s.withColumn("_ahead", F.sum("n").over(w)).where("spine")
    complete = F.lit(True) if data_end is None else (F.date_add("day", horizon) <= F.lit(as_date(data_end)))
    target = F.when(complete, F.when(F.coalesce("_ahead", F.lit(0)) > 0, F.lit(0)).otherwise(F.lit(1)))
    return s.select("customer_id", F.col("day").alias("as_of"), target.cast("int").alias("target"))
