"""Spark MLlib models of the weekly run: churn risk, promo response and promo uplift.

Feature preparation is plain column expressions (null -> 0 plus a missing
flag; categories as fixed 0/1 indicator columns), so training and scoring
share one deterministic layout and every feature has a readable name for
explanations.  Training data stays distributed; only fitted models and small
metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.scalars import CHANNELS, PROMO_TYPES, PROVINCES, TIERS
from . import treeshap

NUMERIC_FEATURES = [
    "tenure_days", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
    "purchases_30d", "purchases_prev_30d", "purchases_90d", "trend_30d", "mean_gap_days", "max_gap_days",
    "recency_gap_ratio", "avg_order_value", "avg_items", "weekend_share", "instore_share", "app_share",
    "drivethru_share", "outage_share", "promos_eligible", "promos_redeemed", "redeem_ratio",
    "days_since_redemption",
]
NULLABLE_FEATURES = [
    "mean_gap_days", "max_gap_days", "recency_gap_ratio", "avg_order_value", "avg_items", "weekend_share",
    "instore_share", "app_share", "drivethru_share", "outage_share", "redeem_ratio", "days_since_redemption",
]
CATEGORIES = {"loyalty_tier": TIERS, "preferred_channel": CHANNELS, "province": PROVINCES}


def _slug(s: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in s.lower()).strip("_")


def feature_columns(categories: dict[str, Sequence[str]] = CATEGORIES, extra: Sequence[str] = ()) -> list[str]:
    """Model feature names in vector order."""
    names = list(NUMERIC_FEATURES) + [f"{c}_missing" for c in NULLABLE_FEATURES]
    for col, values in categories.items():
        names += [f"{col}={_slug(v)}" for v in values] + [f"{col}=unknown"]
    return names + list(extra)


def prepare(df: DataFrame, categories: dict[str, Sequence[str]] = CATEGORIES, extra: Sequence[str] = (),
            numeric: Sequence[str] = NUMERIC_FEATURES, nullable: Sequence[str] = NULLABLE_FEATURES) -> DataFrame:
    """Add the ``features`` vector (all doubles, never null) in the order of ``feature_columns``."""
    cols = []
    for c in numeric:
        cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c + "__f"))
    for c in nullable:
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing__f"))
    for col, values in categories.items():
        for v in values:
            cols.append(F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("double").alias(f"{col}={_slug(v)}__f"))
        cols.append(F.coalesce((~F.col(col).isin(list(values))), F.lit(True)).cast("double").alias(f"{col}=unknown__f"))
    for c in extra:
        cols.append(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c + "__f"))
    out = df.select("*", *[c.cast("double") for c in cols])
    names = feature_columns(categories, extra)
    assembled = VectorAssembler(inputCols=[n + "__f" for n in names], outputCol="features").transform(out)
    return assembled.drop(*[n + "__f" for n in names])


def require_two_classes(df: DataFrame, label: str = "label") -> None:
    classes = df.agg(F.count_distinct(label).alias("k")).first()["k"]
    if classes < 2:
        raise ValueError("training set has a single class; the model cannot be fitted")


def fit_churn_model(train: DataFrame, max_iter: int = 30, max_depth: int = 3, seed: int = 42) -> GBTClassificationModel:
    """Gradient-boosted trees on prepared rows with a 0/1 ``label``."""
    require_two_classes(train)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed,
                        stepSize=0.1, subsamplingRate=1.0)
    return gbt.fit(train)


def probability_of_one(scored: DataFrame | None, col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


def auc(scored: DataFrame, label: str = "label") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def fit_logistic(train: DataFrame, reg: float = 0.01, max_iter: int = 100) -> LogisticRegressionModel:
    require_two_classes(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=max_iter, standardization=True)
    return lr.fit(train)


def doubly_robust_effects(rows: DataFrame, unit: str = "customer_id", group: str = "promo_id", folds: int = 2) -> DataFrame:
    """Add ``effect``, an estimate of what the treatment did to each prepared row.

    ``rows`` have ``features``, a 0/1 ``label`` and ``treated``. Both outcomes of a row are predicted by models that never saw
    its unit; the error of the one that was observed, weighted by the chance of its arm, corrects them. The mean effect
    of any part of the rows is so right even where the models are not, as long as ``group`` was randomised.
    """
    chances = rows.groupBy(group).agg(F.avg(F.col("treated").cast("double")).alias("_chance")).where("_chance > 0 and _chance < 1")
    rows = rows.join(F.broadcast(chances), group).withColumn("_fold", F.pmod(F.xxhash64(unit), F.lit(folds)))  # one row a campaign
    arm, out = F.col("treated"), None
    for k in range(folds):
        learn, scored = rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k)
        for name, part in (("_with", arm), ("_without", ~arm)):
            scored = fit_logistic(learn.where(part)).transform(scored).withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")
        out = scored if out is None else out.unionByName(scored)
    miss = F.when(arm, (F.col("label") - F.col("_with")) / F.col("_chance")).otherwise((F.col("_without") - F.col("label")) / (1 - F.col("_chance")))
    return out.withColumn("effect", F.col("_with") - F.col("_without") + miss).drop("_with", "_without", "_chance", "_fold")


def fit_effect_model(rows: DataFrame, reg: float = 0.01) -> LinearRegressionModel:
    """Model of ``effect`` by features; its ``transform`` adds the predicted ``uplift``."""
    return LinearRegression(featuresCol="features", labelCol="effect", predictionCol="uplift", regParam=reg, elasticNetParam=0.0).fit(rows)


def promo_columns(df: DataFrame) -> DataFrame:
    """Promo attributes as model features: type and channel indicators, percent and length."""
    out = df
    for t in PROMO_TYPES:
        out = out.withColumn(f"promo_type={_slug(t)}", (F.col("promo_type") == t).cast("double"))
    out = out.withColumn("promo_all_channels", (F.col("promo_channel") == "All").cast("double"))
    out = out.withColumn("promo_discount_pct", F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)))
    out = out.withColumn("promo_days", F.col("days").cast("double"))
    return out.withColumn("promo_log_days", F.log(F.greatest("promo_days", F.lit(1.0))))


PROMO_FEATURES = [f"promo_type={_slug(t)}" for t in PROMO_TYPES] + ["promo_all_channels", "promo_discount_pct", "promo_days", "promo_log_days"]


def mean_probability(model: LogisticRegressionModel, campaigns: Sequence[Sequence[float]]) -> F.Column:
    """A member's mean probability over campaigns, given the ``rawPrediction`` with all promo features at 0.

    ``campaigns`` holds the values of ``PROMO_FEATURES``, which come last in the feature vector.
    """
    weights = model.coefficients.toArray()[-len(PROMO_FEATURES):]
    shifts = F.array(*[F.lit(float(np.dot(weights, c))) for c in campaigns])
    margin = vector_to_array("rawPrediction")[1]
    total = F.aggregate(shifts, F.lit(0.0), lambda acc, s: acc + 1 / (1 + F.exp(-(margin + s))))
    return total / len(campaigns)


class UpliftModels:
    """Chance to buy during a campaign with and without its offer, one model each, and the campaigns they learned from."""

    def __init__(self, treated: LogisticRegressionModel, control: LogisticRegressionModel, campaigns: Sequence[Sequence[float]]):
        self.treated, self.control = treated, control
        self.campaigns = campaigns

    @classmethod
    def fit(cls, rows: DataFrame, campaigns: Sequence[Sequence[float]]) -> UpliftModels:
        """Learn from prepared rows with a 0/1 ``label`` and ``treated``; ``campaigns`` holds their ``PROMO_FEATURES``."""
        return cls(fit_logistic(rows.where("treated")), fit_logistic(rows.where("not treated")), campaigns)

    def _uplift(self, rows: DataFrame, chance) -> DataFrame:
        prepared = prepare(rows, extra=PROMO_FEATURES)
        pt = self.treated.transform(prepared).select("*", chance(self.treated).alias("_pt")).drop("rawPrediction", "probability", "prediction")
        return self.control.transform(pt).withColumn("uplift", F.col("_pt") - chance(self.control))

    def campaign_uplift(self, rows: DataFrame) -> DataFrame:
        """Uplift of members for the campaign whose features are in their row."""
        return self._uplift(rows, lambda model: probability_of_one(None))

    def member_uplift(self, rows: DataFrame) -> DataFrame:
        """Mean uplift of members over the campaigns that the models learned from."""
        plain = rows.select("*", *[F.lit(0.0).alias(c) for c in PROMO_FEATURES])
        return self._uplift(plain, lambda model: mean_probability(model, self.campaigns))


# --------------------------------------------------------------------------- saved models

def _save_feature_list(spark, names: Sequence[str], path: str) -> None:
    spark.createDataFrame([(list(names),)], "features array<string>").coalesce(1).write.mode("overwrite").json(f"{path}/feature_list")


def _check_feature_list(spark, names: Sequence[str], path: str) -> None:
    saved = spark.read.schema("features array<string>").json(f"{path}/feature_list").first()["features"]
    if saved != list(names):
        raise ValueError(f"the model in {path} expects other features: {sorted(set(saved) ^ set(names)) or 'another order'}")


def save_churn_model(spark, model: GBTClassificationModel, names: Sequence[str], path: str) -> None:
    """Save a fitted model with the names of its features, in vector order."""
    model.write().overwrite().save(f"{path}/model")
    _save_feature_list(spark, names, path)


def load_churn_model(spark, path: str, names: Sequence[str]) -> GBTClassificationModel:
    """Load a saved model; fail when it was fitted on other features than ``names``."""
    _check_feature_list(spark, names, path)
    return GBTClassificationModel.load(f"{path}/model")


def save_uplift_models(spark, pair: UpliftModels, path: str) -> None:
    """Save both models with their features' names and the campaigns they learned from."""
    pair.treated.write().overwrite().save(f"{path}/treated")
    pair.control.write().overwrite().save(f"{path}/control")
    learned = spark.createDataFrame([([list(c) for c in pair.campaigns],)], "campaigns array<array<double>>")
    learned.coalesce(1).write.mode("overwrite").json(f"{path}/campaigns")
    _save_feature_list(spark, feature_columns(extra=PROMO_FEATURES), path)


def load_uplift_models(spark, path: str) -> UpliftModels:
    """Load both saved models; fail when one is missing or they were fitted on other features."""
    _check_feature_list(spark, feature_columns(extra=PROMO_FEATURES), path)
    campaigns = spark.read.schema("campaigns array<array<double>>").json(f"{path}/campaigns").first()["campaigns"]
    return UpliftModels(LogisticRegressionModel.load(f"{path}/treated"), LogisticRegressionModel.load(f"{path}/control"), campaigns)


# --------------------------------------------------------------------------- explanations

def load_trees(spark, model_path: str, model: GBTClassificationModel) -> list[treeshap.Tree]:
    """Read the saved ensemble's node table (one small row per node) into NumPy trees."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("leftChild"), F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.split.numCategories").alias("numCategories"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
    ).collect()
    if any(r["leftChild"] >= 0 and r["numCategories"] not in (-1, None) for r in nodes):
        raise ValueError("categorical splits are not supported; features must be numeric columns")
    return treeshap.trees_from_node_rows([r.asDict() for r in nodes], list(model.treeWeights))


def explain(rows: DataFrame, trees: list[treeshap.Tree], feature_names: list[str], key: str = "customer_id") -> DataFrame:
    """Long table (key, feature, shap_value, base_value) for prepared rows, computed in parallel batches."""
    x = rows.select(key, vector_to_array("features").alias("x"))
    schema = StructType([StructField(key, StringType()), StructField("feature", StringType()),
                         StructField("shap_value", DoubleType()), StructField("base_value", DoubleType())])
    names = list(feature_names)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            mat = np.vstack(pdf["x"].to_numpy()).astype(float)
            phi, base, _ = treeshap.ensemble_shap(trees, mat)
            k = len(names)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), k),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "shap_value": phi.reshape(-1),
                "base_value": np.full(len(pdf) * k, base),
            })

    return x.mapInPandas(run, schema)


def mean_contributions(rows: DataFrame, trees: list[treeshap.Tree], feature_names: list[str]) -> DataFrame:
    """Mean absolute SHAP value of each feature over prepared rows.

    Each batch of rows adds up its values where they are computed, so what leaves a task
    are a few numbers a batch, not one for each row and feature.
    """
    names = list(feature_names)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                phi, _, _ = treeshap.ensemble_shap(trees, np.vstack(pdf["x"].to_numpy()).astype(float))
                yield pd.DataFrame({"feature": names, "total": np.abs(phi).sum(axis=0), "rows": len(pdf)})

    sums = rows.select(vector_to_array("features").alias("x")).mapInPandas(run, "feature string, total double, rows long")
    return sums.groupBy("feature").agg((F.sum("total") / F.sum("rows")).alias("mean_abs_shap"))
