"""Batch jobs of the weekly retention run, each reading a folder of raw tables.

Every job takes ``(spark, tables_dir, ...)`` with its parameters as keyword
arguments (defaults are the programme's usual settings) and returns a lazy
DataFrame, except where the job's purpose is to write: those write first and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import keyed_uniform
from ..operators import cleaning, decisions, enrich, features, labels, outlets, profiling, promos, quality, sampling
from ..session import PROGRAMME_END, PROGRAMME_START, as_date, run_dir
from ..sources import files, member_store
from ..sources.schemas import SCHEMAS, TABLE_NAMES
from ..sources.tables import read_table
from .context import RunContext

DEFAULT_AS_OF = PROGRAMME_END
SCORING_AS_OF = dt.date(2024, 12, 30)


# --------------------------------------------------------------------------- cleaning and ingest

def purchase_cleaning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse the purchase feed to one row per transaction and write the cleaned table."""
    ctx = RunContext(spark, tables_dir)
    path = f"{out_dir or run_dir(spark, 'purchase_cleaning')}/purchases_clean"
    return files.write_parquet(ctx.cleaned.select(*cleaning.CLEAN_COLUMNS), path)


def member_current_profile(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge profile versions into the current-profile table (idempotent upsert by customer_id)."""
    ctx = RunContext(spark, tables_dir)
    path = table_path or f"{run_dir(spark, 'member_profile')}/current_profile"
    merge_profile_versions(spark, path, ctx.tables.loyalty_members)
    return spark.read.parquet(path).drop("_bucket", "_seen")


def merge_profile_versions(spark: SparkSession, path: str, raw_versions: DataFrame) -> None:
    """Upsert raw CRM profile rows into the current-profile table.

    The table keeps, per member, the newest version plus the set of distinct
    ``updated_at`` values seen, so a late, repeated or replayed version can
    never overwrite a newer one and version counts stay exact.
    """
    v = cleaning.member_versions(raw_versions).withColumn("_seen", F.array("updated_at"))

    def reduce(rows: DataFrame) -> DataFrame:
        cols = [c for c in cleaning.PROFILE_VALUES]
        g = rows.groupBy("customer_id").agg(
            F.max_by(F.struct(*cols), F.col("updated_at")).alias("p"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_seen")))).alias("_seen"),
        )
        return g.select("customer_id", *[F.col(f"p.{c}").alias(c) for c in cols],
                        F.size("_seen").cast("int").alias("versions"), "_seen")

    files.merge_latest(spark, path, v.select("customer_id", *cleaning.PROFILE_VALUES, "_seen"), "customer_id", reduce)


def raw_table_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the six raw tables with declared schemas, write typed tables and quarantine rule breakers.

    A stored table lacking a declared column or holding another type fails
    the whole job before anything is written.
    """
    raw = {n: read_table(spark, tables_dir, n, verify=True) for n in TABLE_NAMES}
    base = out_dir or run_dir(spark, "raw_table_ingest")
    rules = quality.ingest_rules(raw["promotions"])
    counts = []
    for name in TABLE_NAMES:
        df = raw[name]
        if name == "promo_redemptions":
            df = quality.with_known_promo(df, raw["promotions"])
        checks = rules[name]
        broken = F.filter(
            F.array(*[F.when(c, F.lit(r)) for r, c in checks]) if checks else F.array().cast("array<string>"),
            lambda x: x.isNotNull(),
        )
        tagged = df.withColumn("_rules", broken)
        tagged = tagged.checkpoint(eager=True) if checks else tagged
        cols = list(SCHEMAS[name].fieldNames())
        tagged.where(F.size("_rules") == 0).select(*cols).write.mode("overwrite").parquet(f"{base}/typed/{name}")
        tagged.where(F.size("_rules") > 0).select(*cols, F.col("_rules").alias("rules")).write.mode("overwrite").parquet(
            f"{base}/quarantine/{name}")
        if checks:
            counts.append(tagged.agg(*[F.count_if(F.array_contains("_rules", r)).alias(r) for r, _ in checks]).select(
                F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(r).alias("rule"),
                                             F.col(r).cast("long").alias("bad_rows")) for r, _ in checks])).alias("x")
            ).select("x.*"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every stored purchase row as CSV with a header and return the export read back."""
    path = f"{out_dir or run_dir(spark, 'csv_export')}/purchases_csv"
    files.write_csv(read_table(spark, tables_dir, "purchases"), path)
    return files.read_csv(spark, path, SCHEMAS["purchases"])


def promo_catalog_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned promotions dimension."""
    ctx = RunContext(spark, tables_dir)
    path = f"{out_dir or run_dir(spark, 'promo_catalog')}/promotions_clean"
    return files.write_parquet(ctx.catalog, path)


def promo_id_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RunContext(spark, tables_dir).tables
    return cleaning.promo_id_canonical(t.promo_redemptions, t.promotions).select(
        "redemption_id", "promo_id", "promo_id_clean", "known")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    t = ctx.tables
    return quality.data_quality_report(t.purchases, t.loyalty_members, t.promotions, t.promo_redemptions, ctx.day_stage)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RunContext(spark, tables_dir).tables
    return quality.dataset_summary({n: t.get(n) for n in TABLE_NAMES})


# --------------------------------------------------------------------------- lookups and enrichment

def day_stage_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RunContext(spark, tables_dir).day_stage


def purchase_stage_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return enrich.purchase_stage_enrich(ctx.cleaned, ctx.day_stage)


def purchase_member_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return enrich.purchase_member_enrich(ctx.member_rows, ctx.intervals)


def member_store_build(spark: SparkSession, tables_dir: str, store: str | None = None, buckets: int = member_store.BUCKETS) -> DataFrame:
    """Clean purchases and profiles of members once and store them in matching buckets.

    ``member_store.use`` then makes the session's jobs read members from there. Returns per table the number of rows and
    members, of buckets with rows, and the rows of the largest one.
    """
    ctx = RunContext(spark, tables_dir)
    store = store or run_dir(spark, "member_store")
    member_store.write(store, {"purchases": cleaning.member_purchases(cleaning.purchase_cleaning(ctx.tables.purchases, ctx.tables.loyalty_members, ctx.current)),
                               "profiles": cleaning.profile_intervals(ctx.tables.loyalty_members)}, buckets)
    counts = None
    for name, rows in member_store.read(spark, store).items():
        per = rows.groupBy("customer_id").agg(F.count("*").alias("n")).groupBy(F.pmod(F.hash("customer_id"), F.lit(buckets))).agg(F.sum("n").alias("n"), F.count("*").alias("members"))
        one = per.agg(F.lit(name).alias("table_name"), F.sum("n").alias("rows"), F.sum("members").alias("members"), F.count("*").alias("buckets"), F.max("n").alias("largest_bucket"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def cohort_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return enrich.cohort_flag(ctx.current, ctx.tables.promo_redemptions)


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.calendar_attributes(RunContext(spark, tables_dir).cleaned)


def order_value_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.order_value_clamp(RunContext(spark, tables_dir).cleaned)


def active_window_purchases(spark: SparkSession, tables_dir: str, end=PROGRAMME_END) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return enrich.active_window_purchases(ctx.member_rows, ctx.current, end)


def member_month_spine(spark: SparkSession, tables_dir: str, end=PROGRAMME_END) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return enrich.member_month_spine(ctx.current, ctx.member_rows, end)


# --------------------------------------------------------------------------- promotions

def promo_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.promo_days(RunContext(spark, tables_dir).tables.promotions)


def promos_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promos.promos_by_day(RunContext(spark, tables_dir).tables.promotions)


def promo_day_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return promos.promo_day_purchases(ctx.valid_rows, ctx.tables.promotions)


def promo_eligibility_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RunContext(spark, tables_dir).pairs.drop("promo_type")


def stratified_redemption_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return promos.stratified_take_up(ctx.pairs).select("transaction_id", "promo_id", "promo_type", "rate")


def redemption_table_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild redemption records from purchases and write them as CSV, replacing the old file set."""
    ctx = RunContext(spark, tables_dir)
    recs = promos.redemption_records(promos.stratified_take_up(ctx.pairs))
    path = f"{out_dir or run_dir(spark, 'redemption_table')}/promo_redemptions_csv"
    files.write_csv(recs, path)
    return files.read_csv(spark, path, SCHEMAS["promo_redemptions"])


def redemption_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    canon = cleaning.promo_id_canonical(ctx.tables.promo_redemptions, ctx.tables.promotions)
    return promos.redemption_reconciliation(canon, ctx.pairs, ctx.tables.promotions)


def promo_redemption_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promo: eligible pairs and members against distinct redemptions, redeemers and value."""
    ctx = RunContext(spark, tables_dir)
    t = ctx.tables
    elig = ctx.pairs.groupBy("promo_id").agg(
        F.count("*").alias("eligible_pairs"), F.count_distinct("customer_id").alias("eligible_members"))
    red = promos.canonical_redemptions(t.promo_redemptions).groupBy(F.col("promo_id_clean").alias("promo_id")).agg(
        F.count("*").alias("redemptions"), F.count_distinct("customer_id").alias("redeemers"),
        F.sum("order_value_after").alias("redeemed_value"))
    out = t.promotions.select("promo_id").join(elig, "promo_id", "left").join(red, "promo_id", "left")
    ep = F.coalesce("eligible_pairs", F.lit(0)).cast("long")
    rd = F.coalesce("redemptions", F.lit(0)).cast("long")
    return out.select(
        "promo_id", ep.alias("eligible_pairs"), F.coalesce("eligible_members", F.lit(0)).cast("long").alias("eligible_members"),
        rd.alias("redemptions"), F.coalesce("redeemers", F.lit(0)).cast("long").alias("redeemers"),
        F.coalesce("redeemed_value", F.lit(0)).cast("decimal(18,2)").alias("redeemed_value"),
        F.try_divide(rd.cast("double"), F.when(ep > 0, ep).cast("double")).alias("redemption_rate"),
    )


# --------------------------------------------------------------------------- sampling and arms

def holdout_arm_assignment(spark: SparkSession, tables_dir: str, promo_id: str = "P029",
                           start=dt.date(2025, 1, 13), treated: float = 0.8) -> DataFrame:
    """Treated / control arms for a new campaign, keyed by (member, campaign)."""
    ctx = RunContext(spark, tables_dir)
    s = F.lit(as_date(start))
    pop = ctx.current.where((F.col("join_date") < s) & (F.col("exit_date").isNull() | (F.col("exit_date") >= s)))
    pop = pop.select("customer_id", F.lit(promo_id).alias("promo_id"))
    return sampling.weighted_assign(pop, ["customer_id", "promo_id"], [("treated", treated), ("control", 1 - treated)], "arm")


def conditional_downsample(spark: SparkSession, tables_dir: str, drop_rate: float = 0.40) -> DataFrame:
    """Drop a share of in-store purchases on heavy power-cut days, keyed by transaction."""
    ctx = RunContext(spark, tables_dir)
    r = enrich.with_day_stage(ctx.member_rows, "transaction_date", ctx.day_stage, out="_stage")
    pred = (F.col("channel") == "In-store") & (F.col("_stage") >= 4)
    return sampling.conditional_downsample(r, pred, drop_rate, "drop", "transaction_id").select(
        "transaction_id", "channel", "transaction_date")


def exact_fraction_member_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return sampling.exact_fraction_sample(ctx.current.select("customer_id"), "customer_id", fraction)


def purchase_sequential_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    rows = ctx.cleaned.select("transaction_id", "transaction_date", "first_loaded_at")
    return sampling.sequential_ids(rows, ["transaction_date", "first_loaded_at", "transaction_id"]).select(
        "transaction_id", "seq")


# --------------------------------------------------------------------------- exploratory analytics

def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_distribution(RunContext(spark, tables_dir).current)


def spend_distribution_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.spend_distribution(enrich.purchase_member_enrich(ctx.member_rows, ctx.intervals))


def _labels(ctx: RunContext, as_of) -> tuple[DataFrame, DataFrame]:
    prof = ctx.profile_at(as_of)
    pop = prof.where(F.col("join_date") <= F.lit(as_date(as_of)))
    return labels.churn_label(pop, ctx.member_rows, as_of), pop


def churn_label(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _labels(RunContext(spark, tables_dir), as_of)[0]


def churn_label_history(spark: SparkSession, tables_dir: str, dates=None, out_dir: str | None = None) -> DataFrame:
    """Churn labels at each date (every Monday by default) as of that date, with the churned share per date beside them."""
    ctx = RunContext(spark, tables_dir)
    ds = [as_date(d) for d in (dates or weekly_mondays(first=dt.date(2023, 1, 2)))]
    base = out_dir or run_dir(spark, "churn_history")
    history = files.write_parquet(labels.churn_history(features.population_spine(ctx.intervals, ds), ctx.member_rows, max(ds)), f"{base}/labels")
    share = F.try_divide(F.count_if("churned"), F.count("qualified_date")).alias("churned_share")
    files.write_parquet(history.groupBy("as_of").agg(share), f"{base}/churned_share")
    return history


def member_base_bridge(spark: SparkSession, tables_dir: str, first=PROGRAMME_START, last=PROGRAMME_END) -> DataFrame:
    """Monthly bridge per tier from opening to closing members: joins, exits and moves between tiers."""
    ctx = RunContext(spark, tables_dir)
    months = [dt.date(y, m, 1) for y in range(first.year, last.year + 2) for m in range(1, 13)]
    months = [m for m in months if first.replace(day=1) <= m <= last + dt.timedelta(days=1)]
    return profiling.member_base_bridge(features.population_spine(ctx.intervals, [m - dt.timedelta(days=1) for m in months]), months[0], months[-1])


def churn_rate_by_segment(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lab, pop = _labels(RunContext(spark, tables_dir), as_of)
    return profiling.churn_rate_by_segment(lab, pop)


def churn_survival_curve(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lab, _ = _labels(RunContext(spark, tables_dir), as_of)
    return labels.churn_survival_curve(lab, as_of)


def reactivation_events(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    lab, _ = _labels(ctx, as_of)
    return labels.reactivation_events(lab, ctx.member_rows, as_of)


def silence_target(spark: SparkSession, tables_dir: str, as_of=dt.date(2024, 12, 1), horizon: int = 30,
                   data_end=PROGRAMME_END) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    a = F.lit(as_date(as_of))
    pop = ctx.profile_at(as_of).where((F.col("join_date") <= a) & (F.col("exit_date").isNull() | (F.col("exit_date") > a)))
    return labels.silence_target(pop, ctx.member_rows, as_of, horizon, data_end)


def promo_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.promo_lift(profiling.daily_channel_totals(ctx.valid_rows), ctx.catalog)


def loadshedding_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.loadshedding_impact(profiling.daily_channel_totals(ctx.valid_rows), ctx.day_stage)


def daily_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.daily_channel_totals(RunContext(spark, tables_dir).valid_rows)


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.cohort_retention_matrix(ctx.current, ctx.member_rows)


def monthly_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.monthly_active_members(enrich.purchase_member_enrich(ctx.member_rows, ctx.intervals))


def top_spenders_by_province(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    f = features.feature_frame(ctx.member_rows, ctx.intervals, [as_of], scores=False)
    top = profiling.top_k_per_group(f, "province", [F.col("monetary").desc(), F.col("customer_id").asc()], k)
    return top.select("province", "rank", "customer_id", "monetary", "frequency")


def preferred_channel_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return profiling.preferred_channel_drift(ctx.member_rows, ctx.current)


def exposure_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    ex = ctx.tables.promo_exposures
    return profiling.exposure_balance_check(ex, profiling.exposure_arms(ex), ctx.member_rows, ctx.tables.promotions)


def observed_uplift_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    resp = profiling.arm_responses(profiling.exposure_arms(ctx.tables.promo_exposures), ctx.member_rows,
                                   ctx.tables.promotions)
    return profiling.observed_uplift_by_tier(resp, ctx.intervals)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_arrival_profile(RunContext(spark, tables_dir).cleaned)


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_buyers_daily(RunContext(spark, tables_dir).valid_rows)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_order_value_quantiles(RunContext(spark, tables_dir).valid_rows)


def spend_quantiles_by_month(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Basket-value quantiles per month and tier from a stored table of daily sketches.

    The sketches are written once; ``profiling.quantiles_of_days`` answers any other range of days from them without the purchases.
    """
    ctx = RunContext(spark, tables_dir)
    path = table_path or f"{run_dir(spark, 'order_value_sketches')}/daily"
    sketches = files.write_parquet(profiling.order_value_sketches(enrich.purchase_member_enrich(ctx.member_rows, ctx.intervals)), path)
    return profiling.quantiles_of_days(sketches, F.trunc("day", "month").alias("month"))


def approx_heavy_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.heavy_cards(read_table(spark, tables_dir, "purchases"))


# --------------------------------------------------------------------------- member features

def _features(ctx: RunContext, dates, scores: bool = True, promo: bool = True, stage: bool = True) -> DataFrame:
    return features.feature_frame(
        ctx.member_rows, ctx.intervals, dates,
        day_stage=ctx.day_stage if stage else None,
        pairs=ctx.pairs if promo else None,
        known_redemptions=ctx.known_redemptions if promo else None,
        scores=scores,
    )


def rfm_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return _features(ctx, [as_of], scores=False, promo=False, stage=False).select(*features.RFM_COLUMNS)


def rfm_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    f = _features(ctx, [as_of], scores=True, promo=False, stage=False)
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return f.select("customer_id", "r_score", "f_score", "m_score", code.alias("rfm_code"))


def recency_trends(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return _features(ctx, [as_of], scores=False, promo=False, stage=False).select(*features.TREND_COLUMNS)


def behavioural_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return _features(ctx, [as_of], scores=False, promo=False).select(*features.BEHAVIOUR_COLUMNS)


def promo_history_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    return _features(ctx, [as_of], scores=False, stage=False).select(*features.PROMO_COLUMNS)


def customer_feature_table(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF,
                           table_path: str | None = None) -> DataFrame:
    """The weekly feature table at ``as_of``, written partitioned by as_of (a rerun replaces only that date)."""
    ctx = RunContext(spark, tables_dir)
    path = table_path or f"{run_dir(spark, 'feature_table')}/customer_features"
    f = _features(ctx, [as_of]).select("as_of", *features.FEATURE_COLUMNS)
    files.write_partitions(f, path, ["as_of"])
    d = as_date(as_of)
    return spark.read.parquet(path).where(F.col("as_of") == F.lit(d)).select(*features.FEATURE_COLUMNS)


def weekly_mondays(first=dt.date(2023, 3, 6), last=SCORING_AS_OF) -> list[dt.date]:
    f, l_ = as_date(first), as_date(last)
    return [f + dt.timedelta(days=7 * i) for i in range((l_ - f).days // 7 + 1)]


def feature_snapshot_backfill(spark: SparkSession, tables_dir: str, dates=None,
                              table_path: str | None = None) -> DataFrame:
    """Point-in-time feature snapshots for many run dates, written partitioned by as_of."""
    ctx = RunContext(spark, tables_dir)
    ds = [as_date(d) for d in (dates or weekly_mondays())]
    path = table_path or f"{run_dir(spark, 'feature_snapshots')}/snapshots"
    f = _features(ctx, ds).select("as_of", *features.FEATURE_COLUMNS)
    files.write_partitions(f, path, ["as_of"])
    return spark.read.parquet(path).where(F.col("as_of").isin([F.lit(d) for d in ds])).select(
        "as_of", *features.FEATURE_COLUMNS)


def feature_restatement(spark: SparkSession, tables_dir: str, as_of=dt.date(2024, 6, 30), cutoff=None) -> DataFrame:
    """Members whose as-of RFM changes once purchases loaded after the weekly cutoff are counted."""
    ctx = RunContext(spark, tables_dir)
    a = as_date(as_of)
    cut = cutoff or dt.datetime.combine(a + dt.timedelta(days=1), dt.time(6, 0))
    cut = str(cut)
    rows = ctx.member_rows
    on_time = rows.where(F.col("first_loaded_at") < F.lit(cut).cast("timestamp_ntz"))
    before = features.feature_frame(on_time, ctx.intervals, [a], scores=False).select(*features.RFM_COLUMNS)
    after = features.feature_frame(rows, ctx.intervals, [a], scores=False).select(*features.RFM_COLUMNS)
    late = rows.where((F.col("transaction_date") <= F.lit(a)) & (F.col("first_loaded_at") >= F.lit(cut).cast("timestamp_ntz"))).groupBy(
        "customer_id").agg(F.count("*").alias("late_rows"))
    b = before.select("customer_id", *[F.col(c).alias(f"{c}_b") for c in ["recency_days", "frequency", "monetary"]])
    j = after.join(b, "customer_id").join(late, "customer_id", "left")
    changed = (~F.col("recency_days").eqNullSafe(F.col("recency_days_b"))) | (F.col("frequency") != F.col("frequency_b")) | (
        F.col("monetary") != F.col("monetary_b"))
    return j.where(changed).select(
        "customer_id",
        F.col("recency_days_b").alias("recency_before"), F.col("recency_days").alias("recency_after"),
        F.col("frequency_b").alias("frequency_before"), F.col("frequency").alias("frequency_after"),
        F.col("monetary_b").alias("monetary_before"), F.col("monetary").alias("monetary_after"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )


def rolling_spend_28d(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Trailing-window purchase count and spend on each day a member bought.

    Purchases are reduced to (customer, day) first, so the range frame walks
    at most one row per calendar day per member.
    """
    from pyspark.sql import Window

    ctx = RunContext(spark, tables_dir)
    cd = ctx.member_rows.groupBy("customer_id", F.col("transaction_date").alias("purchase_date")).agg(
        F.count("*").alias("n"), F.sum("order_value").alias("v"))
    dnum = F.datediff("purchase_date", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("customer_id").orderBy(dnum).rangeBetween(-(days - 1), 0)
    return cd.select("customer_id", "purchase_date", F.sum("n").over(w).cast("long").alias("purchases_28d"),
                     F.sum("v").over(w).cast("decimal(14,2)").alias("spend_28d"))


def tier_visit_review(spark: SparkSession, tables_dir: str, as_of=PROGRAMME_END) -> DataFrame:
    """Members' monthly visits against what their tier is expected to make, to find those due for another tier."""
    ctx = RunContext(spark, tables_dir)
    return profiling.tier_visit_review(ctx.profile_at(as_of), ctx.member_rows, as_of)


def outlet_outage_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases each outlet loses per channel on days when its own power fails."""
    ctx = RunContext(spark, tables_dir)
    t = ctx.tables
    return outlets.outage_losses(t.outlets, t.outlet_outages, ctx.valid_rows, t.purchase_outlets)


# --------------------------------------------------------------------------- actions with stand-in scores

def standin_scores(current: DataFrame, as_of=None, run_key: str | None = None) -> DataFrame:
    """Keyed-uniform scores standing in for model output, for checking the decision steps alone."""
    if run_key is None:
        risk, sens = keyed_uniform("risk", "customer_id"), keyed_uniform("sens", "customer_id")
    else:
        risk, sens = keyed_uniform("risk", "customer_id", F.lit(run_key)), keyed_uniform("sens", "customer_id", F.lit(run_key))
    return current.select("customer_id", risk.alias("churn_probability"), sens.alias("promo_sensitivity_score"))


def recommended_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    pop = ctx.current.where(F.col("join_date").isNotNull() & F.col("exit_date").isNull())
    s = standin_scores(pop)
    return s.withColumn("recommended_action", decisions.recommended_action())


def priority_list(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    return decisions.priority_list(recommended_action(spark, tables_dir), k)


def segment_briefs(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF) -> DataFrame:
    ctx = RunContext(spark, tables_dir)
    scored = recommended_action(spark, tables_dir)
    rfm = _features(ctx, [as_of], scores=False, promo=False, stage=False).select("customer_id", "recency_days", "monetary")
    return decisions.segment_profiles(scored, ctx.current.select("customer_id", "loyalty_tier"), rfm)


def weekly_scores_publish(spark: SparkSession, tables_dir: str, run_dates=(dt.date(2024, 12, 2), dt.date(2024, 12, 9), dt.date(2024, 12, 2)),
                          out_dir: str | None = None) -> DataFrame:
    """Publish stand-in scores for several run dates (a rerun replaces only its date) and read all back."""
    ctx = RunContext(spark, tables_dir)
    base = out_dir or run_dir(spark, "weekly_scores")
    for d in run_dates:
        d = as_date(d)
        a = F.lit(d)
        pop = ctx.profile_at(d).where((F.col("join_date") <= a) & (F.col("exit_date").isNull() | (F.col("exit_date") > a)))
        s = standin_scores(pop, run_key=d.isoformat()).withColumn("recommended_action", decisions.recommended_action())
        publish_scores(s.withColumn("segment_brief", F.concat(F.lit("stand-in scores, action "), F.col("recommended_action"))),
                       base, d)
    return read_published(spark, base)


def publish_scores(scores: DataFrame, base_dir: str, run_date) -> str:
    """Write the five output columns to ``weekly_scores_YYYY-MM-DD`` (replacing only that date)."""
    path = f"{base_dir}/weekly_scores_{as_date(run_date).isoformat()}"
    files.write_csv(scores.select(*decisions.SCORE_COLUMNS), path)
    return path


def read_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """All published run dates read back, with ``run_date`` taken from the folder name."""
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType([StructField("customer_id", StringType()), StructField("churn_probability", DoubleType()),
                         StructField("promo_sensitivity_score", DoubleType()),
                         StructField("recommended_action", StringType()), StructField("segment_brief", StringType())])
    df = files.read_csv(spark, f"{base_dir}/weekly_scores_*", schema)
    run = F.to_date(F.regexp_extract(F.input_file_name(), r"weekly_scores_(\d{4}-\d{2}-\d{2})", 1))
    return df.select(run.alias("run_date"), *decisions.SCORE_COLUMNS)
