"""Model bundles, the boosted-tree row model and the window scorer.

A bundle is everything needed to score reproducibly: the fitted Spark ML
model, the ordered feature list, the decision threshold, the first category
code (0 or 1), the scaler statistics for window models, training parameters
and saved metrics. It is written as a folder holding the Spark ML model and
a one-row JSON metadata table, so it lives on the same shared storage as the
data and reloads on any executor set.

Scoring refuses a bundle whose feature list differs from the features
offered, so a model is never fed columns in the wrong order.

The sequence scorer is an LSTM over the robust-scaled 15-row window
(:mod:`riskloom.operators.recurrent`), trained data-parallel; a class-weighted
logistic regression over the flattened window is kept as a lighter option.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.boosting import fit_boosted_trees
from riskloom.operators.recurrent import LSTMModel, lstm_score_column
from riskloom.session import ship_package

ROW_DEFAULTS = {"trees": 300, "depth": 4, "learning_rate": 0.05, "subsample": 0.8,
                "colsample": 0.8, "seed": 42}


@dataclass
class BundleMeta:
    kind: str
    feature_names: list[str]
    threshold: float
    code_base: int = 1
    scaler: dict | None = None
    params: dict = field(default_factory=dict)
    metrics: dict | None = None
    version: str = "local"


@dataclass
class ModelBundle:
    meta: BundleMeta
    model: object

    def check_features(self, names: list[str]) -> None:
        if list(names) != list(self.meta.feature_names):
            raise ValueError("feature list differs from the bundle's: refusing to score "
                             f"({len(names)} offered, {len(self.meta.feature_names)} expected)")


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    if isinstance(bundle.model, LSTMModel):
        spark.createDataFrame([(bundle.model.to_json(),)], "model string").coalesce(1) \
            .write.mode("overwrite").json(os.path.join(path, "model"))
    else:
        bundle.model.write().overwrite().save(os.path.join(path, "model"))
    meta = json.dumps(asdict(bundle.meta))
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite") \
        .json(os.path.join(path, "meta"))


def save_threshold(spark: SparkSession, path: str, threshold: float) -> None:
    """Give the bundle saved at ``path`` a new decision threshold."""
    bundle = load_bundle(spark, path)
    meta = json.dumps(asdict(replace(bundle.meta, threshold=float(threshold))))
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite") \
        .json(os.path.join(path, "meta"))


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    meta = BundleMeta(**json.loads(spark.read.json(os.path.join(path, "meta")).first()["meta"]))
    if meta.params.get("kind") == "lstm":
        text = spark.read.json(os.path.join(path, "model")).first()["model"]
        return ModelBundle(meta, LSTMModel.from_json(text))
    loader = GBTClassificationModel if meta.kind == "row" else LogisticRegressionModel
    return ModelBundle(meta, loader.load(os.path.join(path, "model")))


def bundle_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "meta"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ------------------------------------------------------------------ row model

def fit_row_model(train: DataFrame, params: dict | None = None,
                  features: str = "features", label: str = "is_fraud",
                  weight: str = "weight") -> GBTClassificationModel:
    """Class-weighted gradient-boosted trees on a feature-array column."""
    p = dict(ROW_DEFAULTS, **(params or {}))
    data = train.select(F.col(features).cast("array<double>").alias("features"),
                        F.col(label).cast("double").alias("label"),
                        F.col(weight).cast("double").alias("weight"))
    gbt = GBTClassifier(featuresCol="vec", labelCol="label", weightCol="weight",
                        maxIter=int(p["trees"]), maxDepth=int(p["depth"]),
                        stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
                        featureSubsetStrategy=str(p["colsample"]), seed=int(p["seed"]))
    return fit_boosted_trees(data, gbt)


def score_vectors(model, df: DataFrame, features: str = "features",
                  out: str = "score") -> DataFrame:
    """Add the positive-class probability of ``model`` on a feature array."""
    with_vec = df.withColumn("_vec", array_to_vector(features))
    model = model.copy()
    model.setFeaturesCol("_vec").setProbabilityCol("_prob").setRawPredictionCol("_raw") \
        .setPredictionCol("_pred")
    scored = model.transform(with_vec)
    return scored.withColumn(out, vector_to_array("_prob")[1]).drop(
        "_vec", "_prob", "_raw", "_pred")


def score_with_bundle(bundle: ModelBundle, df: DataFrame, feature_names: list[str],
                      features: str = "features") -> DataFrame:
    """Score with a bundle after checking the feature order; add ``flagged``."""
    bundle.check_features(feature_names)
    scored = score_vectors(bundle.model, df, features)
    return scored.withColumn("flagged", F.col("score") >= F.lit(bundle.meta.threshold))


def top_features(model: GBTClassificationModel, names: list[str], k: int = 10) -> list[tuple]:
    """(rank, feature, share of total importance) for the k most important."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    order = sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))[:k]
    return [(r + 1, names[i], float(imp[i]) / total) for r, i in enumerate(order)]


# ------------------------------------------------------------- window scorer

def fit_window_model(train: DataFrame, reg: float = 0.0, seq: str = "seq",
                     label: str = "is_fraud", weight: str = "weight",
                     max_iter: int = 100) -> LogisticRegressionModel:
    data = train.select(array_to_vector(F.flatten(seq)).alias("vec"),
                        F.col(label).cast("double").alias("label"),
                        F.col(weight).cast("double").alias("weight"))
    lr = LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                            regParam=reg, maxIter=max_iter, standardization=True)
    return lr.fit(data)


def score_windows(model, df: DataFrame, seq: str = "seq", out: str = "score") -> DataFrame:
    if isinstance(model, LSTMModel):
        ship_package(df.sparkSession)
        return df.withColumn(out, lstm_score_column(model.params, model.cfg, F.flatten(seq)))
    flat = df.withColumn("_flat", F.flatten(seq))
    return score_vectors(model, flat, "_flat", out).drop("_flat")


# ------------------------------------------------------------------ stacking

def fit_stacker(df: DataFrame, inputs: list[str], label: str = "is_fraud",
                weight: str = "weight", c: float = 1.0):
    """L2 logistic regression with per-row weights, matching the usual
    ``C``-parameterised objective: regParam = 1 / (C x sum of weights)."""
    total_w = df.agg(F.sum(weight)).first()[0] or 1.0
    data = df.select(array_to_vector(F.array(*[F.col(x).cast("double") for x in inputs]))
                     .alias("vec"), F.col(label).cast("double").alias("label"),
                     F.col(weight).cast("double").alias("weight"))
    lr = LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * total_w), elasticNetParam=0.0,
                            standardization=False, maxIter=200, tol=1e-10)
    return lr.fit(data)
