"""Model jobs: churn risk with explanations, promo response, promo uplift, and the weekly scoring run.

Each job computes the point-in-time features it needs for all of its dates
in one feature pass, stores them in the shared folder (training
reads them several times), fits Spark MLlib models and scores members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import decisions, features, models, profiling, sampling
from ..session import PROGRAMME_END, as_date, cut_lineage, run_dir, sized_broadcast, stored
from ..sources import files
from .batch import SCORING_AS_OF, publish_scores, read_published, weekly_mondays
from .context import RunContext

TRAIN_WEEKS = 8
HORIZON = 30


def training_mondays(cutoff, weeks: int = TRAIN_WEEKS, horizon: int = HORIZON) -> list[dt.date]:
    """The latest ``weeks`` Mondays whose horizon ends on or before ``cutoff``."""
    c = as_date(cutoff)
    return [d for d in weekly_mondays(last=c) if d + dt.timedelta(days=horizon) <= c][-weeks:]


def _feature_rows(ctx: RunContext, dates) -> DataFrame:
    ctx.keep_member_rows()
    f = features.feature_frame(ctx.member_rows, ctx.intervals, dates, day_stage=ctx.day_stage,
                               pairs=ctx.pairs, known_redemptions=ctx.known_redemptions, scores=False)
    return features.add_rfm_scores(stored(f), keep=stored)  # scores need all members first, so they are added on reading


def _labelled(ctx: RunContext, feats: DataFrame, dates, data_end=PROGRAMME_END) -> DataFrame:
    """Snapshot rows of still-enrolled members with a known 30-day silence target."""
    live = feats.where(F.col("exit_date").isNull() | (F.col("exit_date") > F.col("as_of")))
    spine = live.select("customer_id", "as_of")
    tgt = features.forward_silence(ctx.member_rows, spine, max(as_date(d) for d in dates), HORIZON, data_end)
    return live.join(tgt, ["customer_id", "as_of"]).where(F.col("target").isNotNull()).withColumn(
        "label", F.col("target").cast("double"))


def _active(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("exit_date").isNull() | (F.col("exit_date") > F.col("as_of")))


class ChurnRun:
    """Fit the churn model up to a cutoff, or take the one saved in ``model_dir``, and score members at run dates."""

    def __init__(self, spark: SparkSession, tables_dir: str, cutoff, score_at=None, extra_dates=(), model_dir: str | None = None,
                 ctx: RunContext | None = None, feats: DataFrame | None = None):
        self.spark = spark
        self.ctx = ctx or RunContext(spark, tables_dir)
        self.cutoff = as_date(cutoff)
        self.train_dates = [] if model_dir else training_mondays(self.cutoff)
        self.score_at = as_date(score_at) if score_at else None
        dates = set(self.train_dates) | {as_date(d) for d in extra_dates}
        if self.score_at:
            dates.add(self.score_at)
        self.feats = feats if feats is not None else _feature_rows(self.ctx, sorted(dates))
        self.names = models.feature_columns()
        self.model_dir = model_dir or self._fit()
        self.model_path = f"{self.model_dir}/model"
        self.model = models.load_churn_model(spark, self.model_dir, self.names)

    def _fit(self) -> str:
        rows = self.feats.where(F.col("as_of").isin(self.train_dates))
        train = stored(_labelled(self.ctx, rows, self.train_dates, data_end=self.cutoff))
        path = run_dir(self.spark, "churn_model")
        models.save_churn_model(self.spark, models.fit_churn_model(models.prepare(train)), self.names, path)
        return path

    def scored(self, dates=None) -> DataFrame:
        """Members enrolled at each of ``dates`` (the run date by default), with the model's columns."""
        rows = _active(self.feats.where(F.col("as_of").isin(list(dates or [self.score_at]))))
        return self.model.transform(models.prepare(rows))

    def scores(self) -> DataFrame:
        return self.scored().select("customer_id", models.probability_of_one(None).alias("churn_probability"))

    def explanations(self) -> DataFrame:
        trees = models.load_trees(self.spark, self.model_path, self.model)
        return models.explain(self.scored(), trees, self.names)

    def importance(self) -> DataFrame:
        trees = models.load_trees(self.spark, self.model_path, self.model)
        return models.mean_contributions(self.scored(), trees, self.names)


def churn_model_training(spark: SparkSession, tables_dir: str, train_end=dt.date(2024, 10, 28),
                         data_end=PROGRAMME_END, out_dir: str | None = None) -> DataFrame:
    """Fit on the 8 latest complete weeks before ``train_end``; validate on each later complete Monday."""
    te, de = as_date(train_end), as_date(data_end)
    val_dates = [d for d in weekly_mondays(first=te, last=de) if d + dt.timedelta(days=HORIZON) <= de]
    run = ChurnRun(spark, tables_dir, te, extra_dates=val_dates)
    val = _labelled(run.ctx, run.feats.where(F.col("as_of").isin(val_dates)), val_dates, data_end=de)
    scored = run.model.transform(models.prepare(stored(val)))
    rows = []
    for d in val_dates:
        part = scored.where(F.col("as_of") == F.lit(d))
        stats = part.agg(F.count("*").alias("n"), F.sum("label").alias("pos")).first()
        n, pos = int(stats["n"]), int(stats["pos"] or 0)
        a = models.auc(part) if 0 < pos < n else None
        rows.append((d, n, pos, a))
    metrics = spark.createDataFrame(rows, "as_of date, rows long, positives long, auc double")
    base = out_dir or run.model_dir
    metrics.write.mode("overwrite").parquet(f"{base}/validation_metrics")
    if val_dates:
        checked = scored.where(F.col("as_of").isin(list(val_dates)))
        trees = models.load_trees(spark, run.model_path, run.model)
        models.explain(checked, trees, run.names).write.mode("overwrite").parquet(f"{base}/validation_shap")
    return spark.read.parquet(f"{base}/validation_metrics")


def churn_model_scores(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, model_dir: str | None = None) -> DataFrame:
    """Probability of 30 silent days for every member enrolled at ``as_of``."""
    return ChurnRun(spark, tables_dir, as_of, score_at=as_of, model_dir=model_dir).scores()


def saved_model_scoring(spark: SparkSession, tables_dir: str, train_end=dt.date(2024, 10, 28), run_dates=None,
                        model_dir: str | None = None) -> DataFrame:
    """Score many Mondays with one saved model (fitted up to ``train_end`` unless given), next to what happened."""
    dates = [as_date(d) for d in (run_dates or weekly_mondays(first=dt.date(2024, 11, 4)))]
    run = ChurnRun(spark, tables_dir, train_end, extra_dates=dates, model_dir=model_dir)
    scored = run.scored(dates).select("as_of", "customer_id", models.probability_of_one(None).alias("churn_probability"))
    target = features.forward_silence(run.ctx.member_rows, scored.select("customer_id", "as_of"), max(dates), HORIZON, PROGRAMME_END)
    return scored.join(target, ["as_of", "customer_id"])


def churn_score_calibration(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per run date and tenth of the churn probability: members, and how many of them did fall silent."""
    known = saved_model_scoring(spark, tables_dir, model_dir=model_dir).where("target is not null")
    band = F.least(F.floor(F.col("churn_probability") * 10), F.lit(9)).cast("int")
    return known.groupBy("as_of", band.alias("band")).agg(
        F.count("*").alias("members"), F.sum("target").cast("long").alias("silent"),
        F.avg("churn_probability").alias("mean_probability"), F.avg(F.col("target").cast("double")).alias("silent_share"))


def member_feature_drift(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, days: int = 7, high_risk: float = 0.6,
                         model_dir: str | None = None) -> DataFrame:
    """Change of each member's features and churn risk over the last ``days``, both dates scored by one model."""
    now = as_date(as_of)
    then = now - dt.timedelta(days=days)
    run = ChurnRun(spark, tables_dir, then, extra_dates=[then, now], model_dir=model_dir)
    names = [c for c in models.NUMERIC_FEATURES if c != "tenure_days"]
    rows = run.scored([then, now]).select("as_of", "customer_id", *names, models.probability_of_one(None).alias("probability"))
    old = rows.where(F.col("as_of") == F.lit(then)).alias("old")
    new = rows.where(F.col("as_of") == F.lit(now)).alias("new")
    before, after = F.col("old.probability"), F.col("new.probability")
    return new.join(old, "customer_id").select(
        "customer_id", *[(F.col(f"new.{c}") - F.col(f"old.{c}")).cast(rows.schema[c].dataType).alias(f"{c}_change") for c in names],
        before.alias("probability_before"), after.alias("probability_after"), ((before < high_risk) & (after >= high_risk)).alias("risk_jumped"))


def churn_explanations(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, model_dir: str | None = None) -> DataFrame:
    """Per-member, per-feature SHAP values of the churn model's margin at ``as_of``."""
    return ChurnRun(spark, tables_dir, as_of, score_at=as_of, model_dir=model_dir).explanations()


def churn_feature_importance(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, model_dir: str | None = None) -> DataFrame:
    """Mean absolute SHAP value per feature of the churn model at ``as_of``, ranked."""
    means = ChurnRun(spark, tables_dir, as_of, score_at=as_of, model_dir=model_dir).importance()
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())  # one row a feature
    return means.select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


# --------------------------------------------------------------------------- promotions

def _valid_promos(ctx: RunContext) -> list:
    """Valid campaigns from the cleaned catalogue (a small dimension, read to the driver)."""
    return ctx.catalog.where("is_valid").select("promo_id", "start_date", "end_date").collect()


def response_dates(promos: list, as_of) -> list[dt.date]:
    """Feature dates of the response model: the day before each promo that ended by ``as_of`` starts, and ``as_of``."""
    a = as_date(as_of)
    return sorted({p["start_date"] - dt.timedelta(days=1) for p in promos if p["end_date"] <= a} | {a})


class ResponseModel:
    """Propensity to redeem an eligible promo, from promos that ended by ``as_of``."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of, ctx: RunContext | None = None, feats: DataFrame | None = None):
        self.ctx = ctx = ctx or RunContext(spark, tables_dir)
        ctx.keep_member_rows()
        self.as_of = a = as_date(as_of)
        promos = _valid_promos(ctx)
        self.train_promos = [p for p in promos if p["end_date"] <= a]
        self.upcoming = [p for p in promos if p["start_date"] > a]
        self.feats = feats if feats is not None else _feature_rows(ctx, response_dates(promos, a))
        cat = ctx.catalog.select("promo_id", "promo_type", F.col("channel").alias("promo_channel"), "discount_pct",
                                 "days", "start_date")
        elig = ctx.pairs.select("customer_id", "promo_id").distinct().join(
            F.broadcast(cat.where(F.col("promo_id").isin([p["promo_id"] for p in self.train_promos]))), "promo_id")
        red = ctx.known_redemptions.select("customer_id", F.col("promo_id_clean").alias("promo_id")).distinct().withColumn(
            "_r", F.lit(1.0))
        pairs = elig.join(red, ["customer_id", "promo_id"], "left").withColumn("label", F.coalesce("_r", F.lit(0.0)))
        pairs = pairs.withColumn("as_of", F.date_sub("start_date", 1))
        train = stored(pairs.join(self.feats.drop("exit_date"), ["customer_id", "as_of"]))  # fitting reads it several times
        self.names = models.feature_columns(extra=models.PROMO_FEATURES)
        self.train = models.prepare(models.promo_columns(train), extra=models.PROMO_FEATURES)
        self.model = models.fit_logistic(self.train)
        self.cat = cat

    def scores(self) -> DataFrame:
        ids = [p["promo_id"] for p in self.upcoming]
        active = _active(self.feats.where(F.col("as_of") == F.lit(self.as_of)))
        rows = active.select("*", F.explode(F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>")).alias("promo_id"))
        rows = rows.join(F.broadcast(self.cat.drop("start_date")), "promo_id")
        scored = self.model.transform(models.prepare(models.promo_columns(rows), extra=models.PROMO_FEATURES))
        return scored.select("customer_id", "promo_id", models.probability_of_one(None).alias("response_probability"))


def promo_response_scores(spark: SparkSession, tables_dir: str, as_of=dt.date(2024, 11, 28)) -> DataFrame:
    return ResponseModel(spark, tables_dir, as_of).scores()


class UpliftModel:
    """T-learner: one logistic model per arm of the randomised hold-out campaigns, on member and campaign features."""

    def __init__(self, spark: SparkSession, tables_dir: str, train_ids: list[str], extra_dates=(), ctx=None,
                 feats: DataFrame | None = None):
        self.ctx = ctx = ctx or RunContext(spark, tables_dir)
        ctx.keep_member_rows()
        t = ctx.tables
        self.arms = profiling.exposure_arms(t.promo_exposures)
        # Learning, testing and observed rates each read the responses.
        self.resp = stored(profiling.arm_responses(self.arms, ctx.member_rows, t.promotions).withColumn(
            "as_of", F.date_sub("start_date", 1)))
        dates = set(uplift_dates(ctx, train_ids)) | {as_date(d) for d in extra_dates}
        self.feats = feats if feats is not None else _feature_rows(ctx, sorted(dates))
        cat = ctx.catalog.select("promo_id", "promo_type", F.col("channel").alias("promo_channel"), "discount_pct", "days")
        self.campaigns = sized_broadcast(models.promo_columns(cat).select("promo_id", *[f"`{c}`" for c in models.PROMO_FEATURES]))
        learned = self.campaigns.where(F.col("promo_id").isin(train_ids)).orderBy("promo_id").collect()
        rows = stored(self.tested(train_ids).withColumn("label", F.col("responded").cast("double")))
        self.rows = rows = models.prepare(rows, extra=models.PROMO_FEATURES)
        self.models = models.UpliftModels.fit(rows, [[r[c] or 0.0 for c in models.PROMO_FEATURES] for r in learned])

    def tested(self, promo_ids: list[str]) -> DataFrame:
        """Members in an arm of the campaigns, with their response and features the day before each began."""
        rows = self.resp.where(F.col("promo_id").isin(promo_ids)).join(self.feats.drop("exit_date"), ["customer_id", "as_of"])
        return rows.join(self.campaigns, "promo_id")


def uplift_dates(ctx: RunContext, promo_ids: list[str]) -> list[dt.date]:
    """Feature dates of a set of campaigns: the day before each starts."""
    starts = ctx.tables.promotions.where(F.col("promo_id").isin(promo_ids)).select("start_date").collect()
    return sorted({r["start_date"] - dt.timedelta(days=1) for r in starts})


def _holdout_promos(ctx: RunContext) -> list:
    ids = [r["promo_id"] for r in ctx.tables.promo_exposures.select("promo_id").distinct().collect()]
    return ctx.tables.promotions.where(F.col("promo_id").isin(ids)).select("promo_id", "start_date", "end_date").orderBy(
        "start_date", "promo_id").collect()


def promo_uplift_scores(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF) -> DataFrame:
    """Estimated effect of receiving a campaign on each enrolled member's chance to buy during it."""
    ctx = RunContext(spark, tables_dir)
    a = as_date(as_of)
    train_ids = [p["promo_id"] for p in _holdout_promos(ctx) if p["end_date"] <= a]
    um = UpliftModel(spark, tables_dir, train_ids, extra_dates=[a], ctx=ctx)
    rows = _active(um.feats.where(F.col("as_of") == F.lit(a)))
    return um.models.member_uplift(rows).select("customer_id", "uplift")


def _tested_uplift(spark: SparkSession, tables_dir: str, test_count: int, ctx: RunContext | None = None, extra_dates=()) -> tuple[UpliftModel, list[str]]:
    """Uplift learned from hold-out campaigns that ended before the latest ``test_count`` began, and those campaigns."""
    ctx = ctx or RunContext(spark, tables_dir)
    hp = _holdout_promos(ctx)
    test = hp[-test_count:]
    first_test = min(p["start_date"] for p in test)
    train_ids = [p["promo_id"] for p in hp[:-test_count] if p["end_date"] < first_test]
    return UpliftModel(spark, tables_dir, train_ids, extra_dates=[*(p["start_date"] - dt.timedelta(days=1) for p in test), *extra_dates],
                       ctx=ctx), [p["promo_id"] for p in test]


def _arm_rates() -> list:
    return [F.count_if(F.col("treated")).alias("treated"), F.count_if(~F.col("treated")).alias("control"),
            F.avg(F.when(F.col("treated"), F.col("responded").cast("double"))).alias("treated_rate"),
            F.avg(F.when(~F.col("treated"), F.col("responded").cast("double"))).alias("control_rate")]


def uplift_targeting_curve(spark: SparkSession, tables_dir: str, test_count: int = 3, groups: int = 10) -> DataFrame:
    """Response per tenth of predicted uplift in hold-out campaigns the model never saw."""
    um, test_ids = _tested_uplift(spark, tables_dir, test_count)
    scored = um.models.campaign_uplift(um.tested(test_ids)).select("promo_id", "customer_id", "treated", "responded", "uplift")
    # number all rows by campaign and falling uplift; a campaign's first number gives the place within it
    ranked = sampling.sequential_ids(scored, ["promo_id", -F.col("uplift"), "customer_id"], out="_at")
    span = F.broadcast(ranked.groupBy("promo_id").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")))
    place, small, extra = F.col("_at") - F.col("_first"), F.floor(F.col("_n") / groups), F.col("_n") % groups
    long = extra * (small + 1)  # rows in the groups that have one more
    tenth = F.when(place < long, F.floor(place / (small + 1))).otherwise(extra + F.floor((place - long) / small)) + 1
    sums = ranked.join(span, "promo_id").groupBy("promo_id", tenth.cast("int").alias("tenth")).agg(
        *_arm_rates(), F.avg("uplift").alias("predicted_uplift"), F.count_if(F.col("treated") & (F.col("responded") == 1)).alias("_bt"),
        F.count_if(~F.col("treated") & (F.col("responded") == 1)).alias("_bc"))
    upto = Window.partitionBy("promo_id").orderBy("tenth")
    so_far = {c: F.sum(c).over(upto) for c in ("treated", "control", "_bt", "_bc")}
    gain = so_far["_bt"] - F.try_divide(so_far["_bc"] * so_far["treated"].cast("double"), so_far["control"])
    return sums.select("promo_id", "tenth", "treated", "control", "treated_rate", "control_rate", "predicted_uplift", gain.alias("extra_buyers"))


def promo_sensitivity_training(spark: SparkSession, tables_dir: str, test_count: int = 3,
                               out_dir: str | None = None) -> DataFrame:
    """Fit uplift on earlier hold-out campaigns and check it on the latest ``test_count`` of them.

    The response model is fitted too; one feature pass serves both.
    """
    ctx, response_at = RunContext(spark, tables_dir), dt.date(2024, 11, 28)
    um, test_ids = _tested_uplift(spark, tables_dir, test_count, ctx, response_dates(_valid_promos(ctx), response_at))
    resp = um.resp.where(F.col("promo_id").isin(test_ids))
    observed = resp.groupBy("promo_id").agg(*_arm_rates()).withColumn("observed_uplift", F.col("treated_rate") - F.col("control_rate"))
    predicted = um.models.campaign_uplift(um.tested(test_ids)).groupBy("promo_id").agg(F.avg("uplift").alias("predicted_uplift"))
    out = observed.join(predicted, "promo_id", "left").select(
        "promo_id", F.col("treated").cast("long"), F.col("control").cast("long"), "treated_rate", "control_rate",
        "observed_uplift", "predicted_uplift")
    base = out_dir or run_dir(spark, "promo_models")
    models.save_uplift_models(spark, um.models, f"{base}/uplift")
    resp_model = ResponseModel(spark, tables_dir, response_at, ctx, um.feats)
    resp_model.model.write().overwrite().save(f"{base}/response")
    out.write.mode("overwrite").parquet(f"{base}/test_metrics")
    return spark.read.parquet(f"{base}/test_metrics")


def uplift_learner_comparison(spark: SparkSession, tables_dir: str, test_count: int = 3, target_share: float = 0.3,
                              out_dir: str | None = None) -> DataFrame:
    """Two ways to learn uplift, held against hold-out campaigns that neither has seen.

    ``two_models`` subtracts the predictions of one model per arm; ``doubly_robust`` models the corrected effect of each
    exposure. One row per campaign and learner: observed and predicted mean uplift, and the uplift observed among the
    ``target_share`` of members whom the learner would pick. The doubly robust model is saved.
    """
    um, test_ids = _tested_uplift(spark, tables_dir, test_count)
    robust = models.fit_effect_model(cut_lineage(models.doubly_robust_effects(um.rows)))
    robust.write().overwrite().save(f"{out_dir or run_dir(spark, 'promo_models')}/uplift_doubly_robust")
    scored = um.models.campaign_uplift(um.tested(test_ids)).withColumnRenamed("uplift", "two_models")
    scored = robust.transform(scored).withColumnRenamed("uplift", "doubly_robust")
    long = cut_lineage(scored.select("promo_id", "treated", "responded", F.explode(F.array(*[
        F.struct(F.lit(name).alias("learner"), F.col(name).alias("uplift")) for name in ("two_models", "doubly_robust")])).alias("s")).select("*", "s.*").drop("s"))
    # The limit is exact, so both learners pick the same number of members but for ties.
    limits = long.groupBy("promo_id", "learner").agg(F.percentile("uplift", 1 - target_share).alias("_limit"))
    picked = F.col("uplift") >= F.col("_limit")
    rate = lambda arm, among=F.lit(True): F.avg(F.when(arm & among, F.col("responded").cast("double")))
    arm = F.col("treated")
    return long.join(F.broadcast(limits), ["promo_id", "learner"]).groupBy("promo_id", "learner").agg(
        F.count("*").alias("members"), (rate(arm) - rate(~arm)).alias("observed_uplift"), F.avg("uplift").alias("predicted_uplift"),
        (rate(arm, picked) - rate(~arm, picked)).alias("targeted_uplift"))


# --------------------------------------------------------------------------- weekly run

def decide(rows: DataFrame, churn: GBTClassificationModel, uplift: models.UpliftModels) -> DataFrame:
    """Both scores, the action and the segment's brief of each (``as_of``, member) feature row; dates don't affect each other."""
    risk = churn.transform(models.prepare(rows)).select(*rows.columns, models.probability_of_one(None).alias("churn_probability"))
    scored = uplift.member_uplift(risk).select(
        "as_of", "customer_id", "loyalty_tier", "recency_days", "monetary", "churn_probability",
        decisions.sensitivity_from_uplift("uplift").alias("promo_sensitivity_score"))
    return decisions.with_briefs(cut_lineage(scored.withColumn("recommended_action", decisions.recommended_action())), by=("as_of",))


def weekly_scoring_run(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, out_dir: str | None = None,
                       model_dir: str | None = None, uplift_dir: str | None = None, ctx: RunContext | None = None,
                       feats: DataFrame | None = None) -> DataFrame:
    """Score every enrolled member, choose actions and briefs, and publish ``weekly_scores_<as_of>``.

    The models are fitted up to ``as_of`` unless ``model_dir`` and ``uplift_dir`` name saved ones, such as
    ``<out_dir>/models/churn_<date>`` and ``<out_dir>/models/uplift_<date>`` of an earlier run. ``feats`` may hold the
    features of all dates that the run needs.
    """
    a = as_date(as_of)
    ctx = ctx or RunContext(spark, tables_dir)
    train_ids = [] if uplift_dir else [p["promo_id"] for p in _holdout_promos(ctx) if p["end_date"] <= a]
    # one feature pass serves both models: churn snapshots, uplift campaign dates and the run date
    churn = ChurnRun(spark, tables_dir, a, score_at=a, extra_dates=uplift_dates(ctx, train_ids), model_dir=model_dir, ctx=ctx, feats=feats)
    uplift = (models.load_uplift_models(spark, uplift_dir) if uplift_dir
              else UpliftModel(spark, tables_dir, train_ids, ctx=ctx, feats=churn.feats).models)
    out = out_dir or run_dir(spark, "weekly_run")
    publish_scores(decide(_active(churn.feats.where(F.col("as_of") == F.lit(a))), churn.model, uplift), out, a)
    if not model_dir:
        models.save_churn_model(spark, churn.model, churn.names, f"{out}/models/churn_{a.isoformat()}")
    if not uplift_dir:
        models.save_uplift_models(spark, uplift, f"{out}/models/uplift_{a.isoformat()}")
    return read_published(spark, out).where(F.col("run_date") == F.lit(a)).drop("run_date")


def weekly_catch_up_run(spark: SparkSession, tables_dir: str, train_end=dt.date(2024, 10, 28), run_dates=None,
                        out_dir: str | None = None, model_dir: str | None = None, uplift_dir: str | None = None) -> DataFrame:
    """Publish the weekly scores of every missed Monday with one churn model and one pair of uplift models.

    Models that aren't given are fitted up to ``train_end``, saved under ``<out_dir>/models`` and loaded from there. The
    features of all dates come from one pass. Only the folders of ``run_dates`` are written, so other weeks stay as they are.
    """
    dates = sorted({as_date(d) for d in (run_dates or weekly_mondays(first=dt.date(2024, 11, 4)))})
    te, out = as_date(train_end), out_dir or run_dir(spark, "weekly_run")
    ctx = RunContext(spark, tables_dir)
    train_ids = [] if uplift_dir else [p["promo_id"] for p in _holdout_promos(ctx) if p["end_date"] <= te]
    churn = ChurnRun(spark, tables_dir, te, extra_dates=[*dates, *uplift_dates(ctx, train_ids)], model_dir=model_dir, ctx=ctx)
    if not model_dir:
        models.save_churn_model(spark, churn.model, churn.names, f"{out}/models/churn_{te.isoformat()}")
    if not uplift_dir:
        uplift_dir = f"{out}/models/uplift_{te.isoformat()}"
        models.save_uplift_models(spark, UpliftModel(spark, tables_dir, train_ids, ctx=ctx, feats=churn.feats).models, uplift_dir)
    rows = _active(churn.feats.where(F.col("as_of").isin(dates)))
    decided = cut_lineage(decide(rows, churn.model, models.load_uplift_models(spark, uplift_dir)))
    for d in dates:
        publish_scores(decided.where(F.col("as_of") == F.lit(d)), out, d)
    return read_published(spark, out).where(F.col("run_date").isin(dates)).withColumnRenamed("run_date", "as_of")


def rank_published(spark: SparkSession, out_dir: str, as_of) -> DataFrame:
    """Rank the scores published for ``as_of`` and write them to ``priority_list_<as_of>``; fail when there are none."""
    day = as_date(as_of).isoformat()
    if not files.path_exists(spark, f"{out_dir}/weekly_scores_{day}/_SUCCESS"):
        raise ValueError(f"no scores are published for {day} in {out_dir}")
    scores = read_published(spark, out_dir).where(F.col("run_date") == F.lit(as_date(as_of)))
    path = f"{out_dir}/priority_list_{day}"
    ranked = decisions.rank_members(scores.drop("run_date"))
    files.write_csv(ranked, path)
    return files.read_csv(spark, path, ranked.schema)


def weekly_priority_list(spark: SparkSession, tables_dir: str, as_of=SCORING_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The week's members in the order marketing should call on them; scores them first unless ``out_dir`` has their scores."""
    out = out_dir or run_dir(spark, "weekly_run")
    if out_dir is None:
        weekly_scoring_run(spark, tables_dir, as_of, out)
    return rank_published(spark, out, as_of)


def weekly_action_backtest(spark: SparkSession, tables_dir: str, test_count: int = 3) -> DataFrame:
    """Replay the weekly run before each of the latest hold-out campaigns and compare its actions with the response."""
    ctx = RunContext(spark, tables_dir)
    ctx.keep_member_rows()
    resp = profiling.arm_responses(profiling.exposure_arms(ctx.tables.promo_exposures), ctx.member_rows, ctx.tables.promotions)
    campaigns, out = _holdout_promos(ctx), None
    eves = [p["start_date"] - dt.timedelta(days=1) for p in campaigns[-test_count:]]
    mondays = [eve - dt.timedelta(days=eve.weekday()) for eve in eves]
    days = {d for m in mondays for d in (m, *training_mondays(m))}
    days.update(uplift_dates(ctx, [p["promo_id"] for p in campaigns if p["end_date"] <= max(mondays)]))
    feats = _feature_rows(ctx, sorted(days))  # one pass for all replays
    for p, monday in zip(campaigns[-test_count:], mondays):
        scored = weekly_scoring_run(spark, tables_dir, monday, ctx=ctx, feats=feats).select("customer_id", "recommended_action")
        sums = resp.where(F.col("promo_id") == p["promo_id"]).join(scored, "customer_id").groupBy("recommended_action").agg(*_arm_rates())
        actions = spark.createDataFrame([(p["promo_id"], monday, a) for a in decisions.ACTIONS], "promo_id string, as_of date, recommended_action string")
        rows = actions.join(sums, "recommended_action", "left")
        out = rows if out is None else out.unionByName(rows)
    return out.select("promo_id", "as_of", "recommended_action", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("treated", "control")],
                      "treated_rate", "control_rate", (F.col("treated_rate") - F.col("control_rate")).alias("uplift"))
