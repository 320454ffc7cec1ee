"""Model jobs: train, save, reload and score the row and window models,
stack their scores, audit label leakage and re-tune thresholds.

Trained bundles are kept in an artifact folder under the shared checkpoint
directory, keyed by the input folder, so a run that trains a model once can
score, explain and round-trip it in later jobs without retraining.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import decisions as D
from riskloom.operators import metrics as M
from riskloom.operators.models import (
    BundleMeta, ModelBundle, bundle_exists, fit_row_model, fit_stacker, fit_window_model,
    load_bundle, save_bundle, save_threshold, score_vectors, score_windows, score_with_bundle,
)
from riskloom.operators.models import top_features as importance_table
from riskloom.operators.ranking import hash_rank
from riskloom.operators.recurrent import LSTMConfig, LSTMModel, fit_lstm
from riskloom.operators.scaling import fit_robust, scale_windows
from riskloom.operators.sequences import sliding_windows
from riskloom.operators.tuning import with_class_weights
from riskloom.plans.behaviour import behaviour_features
from riskloom.plans.ledger import amount_statistics, ledger_row_features
from riskloom.plans.sampling import class_weights_of, split_by_hash, stratified_split_of, user_split_of
from riskloom.plans.sequences import downsample, thin_windows
from riskloom.session import checkpoint_dir, materialize, scratch_path, ship_package, written
from riskloom.sources.ledger import ingest_ledger_rows
from riskloom.sources.payments import clean_payments
from riskloom.sources.scores import latest_scores_wide, registry
from riskloom.sources.tables import table_path
from riskloom.vocab import BEHAV26, HEURISTIC5, LEAKY14, LEDGER24, SEQUENCE_LENGTH

WIDTH = len(BEHAV26)


def artifact_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the models of ``data_dir`` are kept; new payments there get a new folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "payments"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = (str(path), fs.getFileStatus(path).getModificationTime(),
             fs.getContentSummary(path).getLength())
    key = hashlib.sha1(repr(state).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "artifacts", key, name)


def registry_row(spark: SparkSession, data_dir: str, version: str):
    return registry(spark, data_dir).where(F.col("version") == version).first()


def _params_from_registry(row) -> dict:
    if row is None:
        return {}
    raw = json.loads(row["params"] or "{}")
    out = {}
    for src, dst in (("trees", "trees"), ("depth", "depth"), ("rate", "learning_rate")):
        if src in raw:
            out[dst] = raw[src]
    return out


# ------------------------------------------------------------------ row model

def row_training_frame(spark: SparkSession, data_dir: str, base: int = 1,
                       feats: DataFrame | None = None) -> DataFrame:
    """BEHAV26 features with the 80/20 stratified split and class weights.

    ``feats`` are the features of all clean payments, if they are at hand.
    """
    if feats is None:
        feats = behaviour_features(clean_payments(spark, data_dir), base)
    df = materialize(stratified_split_of(feats.select("transaction_id", "user_id", "is_fraud", "features")))
    weights = class_weights_of(df.where(F.col("split") == "train")).select("is_fraud", "weight")
    return df.join(F.broadcast(weights), "is_fraud", "left").fillna(1.0, ["weight"])


def train_row_bundle(spark: SparkSession, data_dir: str, version: str = "row-v3",
                     out_dir: str | None = None,
                     feats: DataFrame | None = None) -> tuple[ModelBundle, DataFrame, dict]:
    """Fit the row model on train rows, choose its threshold on test scores
    (best F1 with a 0.60 floor), and save bundle, test scores and metrics."""
    df = row_training_frame(spark, data_dir, feats=feats)
    params = _params_from_registry(registry_row(spark, data_dir, version))
    model = fit_row_model(df.where(F.col("split") == "train"), params)
    test = score_vectors(model, df.where(F.col("split") == "test"))
    scored = materialize(test.select("transaction_id", F.lit("row").alias("model"), "score",
                                     "is_fraud"))
    best = M.best_f1_threshold(scored, floor=0.60).first()
    ap = M.average_precision(scored).first()["average_precision"]
    auc = M.roc_auc(scored).first()["roc_auc"]
    counts = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("is_fraud") == 1).alias("p")).first()
    metrics = {"threshold": best["threshold"], "test_rows": counts["n"],
               "test_positives": counts["p"], "precision": best["precision"],
               "recall": best["recall"], "f1": best["f1"], "average_precision": ap,
               "roc_auc": auc}
    meta = BundleMeta("row", list(BEHAV26), float(best["threshold"]), 1, None,
                      dict(params), metrics, version)
    bundle = ModelBundle(meta, model)
    path = out_dir or artifact_path(spark, data_dir, "row-bundle")
    save_bundle(spark, bundle, path)
    scored.write.mode("overwrite").parquet(os.path.join(path, "test_scores"))
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1) \
        .write.mode("overwrite").json(os.path.join(path, "metrics"))
    return bundle, scored, metrics


def row_bundle(spark: SparkSession, data_dir: str, bundle_dir: str | None = None,
               feats: DataFrame | None = None) -> ModelBundle:
    """Load the saved row bundle, training and saving it first if absent."""
    path = bundle_dir or artifact_path(spark, data_dir, "row-bundle")
    if bundle_exists(spark, path):
        return load_bundle(spark, path)
    return train_row_bundle(spark, data_dir, out_dir=path, feats=feats)[0]


def row_bundle_and_features(spark: SparkSession, data_dir: str,
                            bundle_dir: str | None = None) -> tuple[ModelBundle, DataFrame]:
    """The row bundle and the stored features of all clean payments, which a bundle that
    has to be trained first is trained on."""
    clean = clean_payments(spark, data_dir)
    feats = materialize(behaviour_features(clean))
    bundle = row_bundle(spark, data_dir, bundle_dir, feats)
    if bundle.meta.code_base != 1:
        feats = materialize(behaviour_features(clean, bundle.meta.code_base))
    return bundle, feats


METRIC_COLUMNS = ["threshold", "test_rows", "test_positives", "precision", "recall", "f1",
                  "average_precision", "roc_auc"]


def row_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the class-weighted boosted-tree row model and report test metrics."""
    metrics = train_row_bundle(spark, data_dir, out_dir=out_dir)[2]
    return spark.createDataFrame(
        [tuple(metrics[c] for c in METRIC_COLUMNS)],
        "threshold double, test_rows bigint, test_positives bigint, precision double, "
        "recall double, f1 double, average_precision double, roc_auc double")


def row_model_scoring(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Score every clean payment with the saved row bundle."""
    bundle, feats = row_bundle_and_features(spark, data_dir, bundle_dir)
    return score_with_bundle(bundle, feats, list(BEHAV26)).select(
        "transaction_id", "score", "flagged")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most important row-model features and their share of importance."""
    bundle = row_bundle(spark, data_dir)
    rows = importance_table(bundle.model, bundle.meta.feature_names, k)
    return spark.createDataFrame(rows, "rank int, feature string, share double")


def model_bundle_roundtrip(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Save a bundle, reload it, check its metadata and score identically."""
    bundle, feats = row_bundle_and_features(spark, data_dir)
    path = out_dir or artifact_path(spark, data_dir, "roundtrip-bundle")
    save_bundle(spark, bundle, path)
    back = load_bundle(spark, path)
    for attr in ("feature_names", "threshold", "code_base"):
        if getattr(back.meta, attr) != getattr(bundle.meta, attr):
            raise AssertionError(f"reloaded bundle differs in {attr}")
    try:
        back.check_features(list(reversed(BEHAV26)))
    except ValueError:
        pass
    else:
        raise AssertionError("a mismatched feature list was not refused")
    feats = feats.select("transaction_id", "features")
    before = score_vectors(bundle.model, feats, out="score_before")
    after = score_vectors(back.model, feats, out="score_after").select("transaction_id",
                                                                        "score_after")
    return before.join(after, "transaction_id").select("transaction_id", "score_before",
                                                       "score_after")


# ------------------------------------------------------------- window model

def reached_metrics(scored: DataFrame, threshold: float) -> dict:
    """What one model's scores and a threshold reach on labelled rows."""
    best = M.confusion(scored, threshold).first()
    counts = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("is_fraud") == 1).alias("p")).first()
    return {"threshold": threshold, "test_rows": counts["n"],
            "test_positives": counts["p"], "precision": best["precision"],
            "recall": best["recall"], "f1": best["f1"],
            "average_precision": M.average_precision(scored).first()["average_precision"],
            "roc_auc": M.roc_auc(scored).first()["roc_auc"]}


def train_window_bundle(spark: SparkSession, data_dir: str, version: str = "seq-v2",
                        out_dir: str | None = None, kind: str = "lstm") -> ModelBundle:
    """Fit the sequence scorer: thinned windows of training users, legitimate
    windows capped at three per fraud window, robust scaling fitted on the
    training users' windows, balanced class weights. A fifth of the training
    users is held out: the threshold has the best F1 on all their windows. The
    metrics cover all windows of the test users. ``kind`` is "lstm" (the light
    recurrent preset: LSTM 32, dense 16, up to 25 epochs) or "logistic"."""
    reg = registry_row(spark, data_dir, version)
    base = int(reg["code_base"]) if reg is not None and reg["code_base"] is not None else 1
    clean = clean_payments(spark, data_dir)
    users = user_split_of(clean)
    inner = split_by_hash(users.where("split = 'train'").drop("split"), "user_id", "is_fraud_user", seed=43)
    users = (users.where("split = 'test'").select("user_id", "split")
             .unionByName(inner.select("user_id", F.when(F.col("split") == "test", "held out")
                                       .otherwise("train").alias("split"))))
    feats = materialize(behaviour_features(clean, base).join(users, "user_id"))

    def windows_of(split: str) -> DataFrame:
        return sliding_windows(feats.where(F.col("split") == split), SEQUENCE_LENGTH, WIDTH)

    train = materialize(thin_windows(windows_of("train")))
    stats = fit_robust(train, WIDTH, col="seq", nested=True)
    train = downsample(train)
    n = train.groupBy("is_fraud").count().collect()
    sizes = {r["is_fraud"]: r["count"] for r in n}
    total = sum(sizes.values())
    wts = {k: total / (2.0 * v) for k, v in sizes.items()}
    weight = F.when(F.col("is_fraud") == 1, F.lit(wts.get(1, 1.0))).otherwise(F.lit(wts.get(0, 1.0)))
    train = train.withColumn("seq", scale_windows(F.col("seq"), stats)).withColumn("weight", weight)
    if kind == "lstm":
        ship_package(spark)
        cfg = LSTMConfig(features=WIDTH, steps=SEQUENCE_LENGTH, hidden=32, dense=16)
        params, losses = fit_lstm(train, cfg, group="user_id")
        model = LSTMModel(params, cfg)
    else:
        model = fit_window_model(train, reg=0.01)

    def scores_of(split: str) -> DataFrame:
        windows = windows_of(split).withColumn("seq", scale_windows(F.col("seq"), stats))
        return materialize(score_windows(model, windows).select(F.lit("sequence").alias("model"), "score", "is_fraud"))

    chosen = M.best_f1_threshold(scores_of("held out")).first()
    threshold = float(chosen["threshold"]) if chosen else 0.5
    scored = scores_of("test")
    metrics = reached_metrics(scored, threshold)
    meta = BundleMeta("sequence", list(BEHAV26), threshold, base, stats,
                      {"length": SEQUENCE_LENGTH, "kind": kind}, metrics, version)
    bundle = ModelBundle(meta, model)
    save_bundle(spark, bundle, out_dir or artifact_path(spark, data_dir, "window-bundle"))
    return bundle


def window_bundle(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> ModelBundle:
    path = bundle_dir or artifact_path(spark, data_dir, "window-bundle")
    if bundle_exists(spark, path):
        return load_bundle(spark, path)
    return train_window_bundle(spark, data_dir, out_dir=path)


def sequence_model_training(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Train the sequence scorer and report its metrics on the test users' windows."""
    bundle = train_window_bundle(spark, data_dir, out_dir=out_dir)
    m = bundle.meta.metrics or {}
    return spark.createDataFrame(
        [tuple(m.get(c) for c in METRIC_COLUMNS)],
        "threshold double, test_rows bigint, test_positives bigint, precision double, "
        "recall double, f1 double, average_precision double, roc_auc double")


def window_scores(bundle: ModelBundle, feats: DataFrame) -> DataFrame:
    """Score the 15-row window ending at every row of a BEHAV26 frame."""
    bundle.check_features(list(BEHAV26))
    w = sliding_windows(feats, SEQUENCE_LENGTH, WIDTH)
    w = w.withColumn("seq", scale_windows(F.col("seq"), bundle.meta.scaler))
    return score_windows(bundle.model, w)


def sequence_model_scoring(spark: SparkSession, data_dir: str,
                           bundle_dir: str | None = None) -> DataFrame:
    """Score every payment's 15-row window with the saved window bundle."""
    bundle = window_bundle(spark, data_dir, bundle_dir)
    feats = behaviour_features(clean_payments(spark, data_dir), bundle.meta.code_base)
    scored = window_scores(bundle, feats)
    return scored.select("transaction_id", "score",
                         (F.col("score") >= F.lit(bundle.meta.threshold)).alias("flagged"))


# ----------------------------------------------------------- hybrid scoring

def check_registry_features(spark: SparkSession, data_dir: str, version: str,
                            bundle: ModelBundle) -> None:
    """Refuse a bundle whose feature list differs from the registered one."""
    reg = registry_row(spark, data_dir, version)
    if reg is not None and list(reg["feature_names"]) != list(bundle.meta.feature_names):
        raise ValueError(f"bundle features differ from registry version {version}")


def hybrid_batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         row_version: str = "row-v3", seq_version: str = "seq-v2") -> DataFrame:
    """Score every clean payment with both models, blend and decide.

    The decisions, the run summary and the model agreement counts are written
    under ``out_dir``.
    """
    rb, row_feats = row_bundle_and_features(spark, data_dir)
    wb = window_bundle(spark, data_dir)
    check_registry_features(spark, data_dir, row_version, rb)
    check_registry_features(spark, data_dir, seq_version, wb)
    feats = row_feats if rb.meta.code_base == wb.meta.code_base else \
        behaviour_features(clean_payments(spark, data_dir), wb.meta.code_base)
    rs = score_vectors(rb.model, row_feats).select("transaction_id",
                                                   F.col("score").alias("row_score"))
    ss = window_scores(wb, feats).select("transaction_id", F.col("score").alias("seq_score"))
    both = rs.join(ss, "transaction_id", "full")
    dec = D.with_blend(both, "batch").withColumns(
        {"band": D.band(F.col("blend")), "action": D.action(F.col("blend"))})
    out = dec.select("transaction_id", "row_score", "seq_score", "blend", "flagged", "band",
                     "action")
    out_dir = out_dir or scratch_path(spark, "hybrid-scoring")
    out = written(out, os.path.join(out_dir, "decisions"))
    D.detection_summary(out).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    D.model_agreement(out).write.mode("overwrite").json(os.path.join(out_dir, "agreement"))
    return out


# ------------------------------------------------------------------ stacking

def stacking_meta_model(spark: SparkSession, data_dir: str, folds: int = 5,
                        seed: int = 42) -> DataFrame:
    """Balanced logistic blend of row and sequence scores, with the mean and
    spread of out-of-fold ROC-AUC over stratified folds."""
    wide = latest_scores_wide(spark, data_dir).where(
        F.col("row_score").isNotNull() & F.col("seq_score").isNotNull())
    labels = clean_payments(spark, data_dir).select("transaction_id", "is_fraud")
    df = wide.join(labels, "transaction_id")
    ranked = hash_rank(df, "transaction_id", seed, by="is_fraud")
    df = materialize(ranked.select("transaction_id", "row_score", "seq_score", "is_fraud",
                                   F.pmod(F.col("_rank") - 1, F.lit(folds)).alias("fold")))

    def balanced(frame: DataFrame) -> DataFrame:
        counts = {r["is_fraud"]: r["count"] for r in frame.groupBy("is_fraud").count().collect()}
        n = sum(counts.values())
        w = {k: n / (2.0 * v) for k, v in counts.items()}
        return frame.withColumn("weight", F.when(F.col("is_fraud") == 1, F.lit(w.get(1, 1.0)))
                                .otherwise(F.lit(w.get(0, 1.0))))

    inputs = ["row_score", "seq_score"]
    aucs = []
    for k in range(folds):
        train = df.where(F.col("fold") != k)
        test = df.where(F.col("fold") == k)
        if test.limit(1).count() == 0:
            continue
        model = fit_stacker(balanced(train), inputs)
        scored = score_vectors(model, test.withColumn("features", F.array(*inputs)))
        auc = M.roc_auc(scored.select(F.lit("stack").alias("model"), "score",
                                      "is_fraud")).first()
        if auc is not None and auc["roc_auc"] is not None:
            aucs.append(auc["roc_auc"])
    full = fit_stacker(balanced(df), inputs)
    coef = full.coefficients.toArray()
    mean = sum(aucs) / len(aucs) if aucs else None
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    return spark.createDataFrame(
        [(float(coef[0]), float(coef[1]), float(full.intercept), mean, std)],
        "weight_row double, weight_seq double, intercept double, auc_mean double, "
        "auc_std double")


# ------------------------------------------------------------ leakage audit

def leaky_columns(ledger: DataFrame) -> dict:
    """Balance-derived columns that reveal the ledger label."""
    ob, nb = F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    od, nd = F.col("oldbalanceDest"), F.col("newbalanceDest")
    a = F.coalesce(F.col("amount"), F.lit(0.0))
    # Balances have two places: anything finer is rounding noise of the doubles.
    err_o = F.round(nb + a - ob, 2)
    err_d = F.round(od + a - nd, 2)
    return {
        "errorBalanceOrig": err_o,
        "errorBalanceDest": err_d,
        "hasBalanceError": ((err_o != 0) | (err_d != 0)).cast("int"),
        "amountToBalanceRatioOrig": a / (ob + 1),
        "amountToBalanceRatioDest": a / (od + 1),
        "balanceChangePercOrig": (nb - ob) / (ob + 1),
        "origBalanceZero": (ob == 0).cast("int"),
        "destBalanceZero": (od == 0).cast("int"),
        "origNewBalanceZero": (nb == 0).cast("int"),
    }


def leakage_audit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """ROC-AUC of one quick model on three feature sets over the same split."""
    ledger = ingest_ledger_rows(spark, data_dir)
    feats = ledger_row_features(ledger, amount_statistics(ledger))
    feats = feats.withColumn("amount", F.col("amount0")).withColumns(leaky_columns(feats))
    sets = {
        "leaky14": LEAKY14,
        "heuristic_ledger": HEURISTIC5 + LEDGER24,
        "ledger24": LEDGER24,
    }
    all_cols = sorted({c for cols in sets.values() for c in cols})
    base = feats.select("row_id", F.col("isFraud").cast("int").alias("is_fraud"),
                        *[F.col(c).cast("double").alias(c) for c in all_cols])
    split = split_by_hash(base, "row_id", "is_fraud", test=0.30, seed=seed)
    split = materialize(split)
    rows = []
    quick = {"trees": 100, "depth": 4, "learning_rate": 0.1, "subsample": 1.0, "colsample": "all"}
    for name, cols in sets.items():
        data = split.withColumn("features", F.array(*[F.coalesce(F.col(c), F.lit(0.0))
                                                      for c in cols]))
        model = fit_row_model(with_class_weights(data.where(F.col("split") == "train")), quick)
        scored = score_vectors(model, data.where(F.col("split") == "test"))
        auc = M.roc_auc(scored.select(F.lit(name).alias("model"), "score", "is_fraud")).first()
        rows.append((name, len(cols), auc["roc_auc"] if auc else None))
    return spark.createDataFrame(rows, "feature_set string, features int, roc_auc double")


# -------------------------------------------------------- threshold tuning

def threshold_tuning_job(spark: SparkSession, data_dir: str, version: str = "row-v3",
                         out_dir: str | None = None,
                         bundle_dir: str | None = None) -> DataFrame:
    """Re-tune one model version's threshold from its stored scores.

    The balanced recommendation is recorded, and becomes the threshold of the saved
    bundle of that version, if there is one: later scoring flags by it.
    """
    from riskloom.sources.scores import latest_long
    from riskloom.sources.tables import read_table
    raw = read_table(spark, data_dir, "model_scores").where(F.col("model_version") == version)
    scores = latest_long(raw).where(F.col("score").isNotNull())
    labels = clean_payments(spark, data_dir).select("transaction_id", "is_fraud")
    scored = materialize(scores.join(labels, "transaction_id").select(
        "transaction_id", "model", "score", "is_fraud"))
    rec = M.recommend_thresholds(scored)
    summ = M.score_summary(scored).drop("rows")
    out = rec.join(summ, "model", "left").select(
        "model", "balanced", "best_f1", "high_precision", "min_score", "max_score", "mean_score")
    first = out.first()
    reg = registry_row(spark, data_dir, version)
    entry = {"version": version, "threshold": first["balanced"] if first else None,
             "previous_threshold": reg["threshold"] if reg is not None else None,
             "feature_names": list(reg["feature_names"]) if reg is not None else []}
    path = out_dir or artifact_path(spark, data_dir, f"threshold-{version}")
    spark.createDataFrame([(json.dumps(entry),)], "bundle string").coalesce(1) \
        .write.mode("overwrite").json(path)
    kind = "window" if version.startswith("seq") else "row"
    bundle_dir = bundle_dir or artifact_path(spark, data_dir, f"{kind}-bundle")
    if entry["threshold"] is not None and bundle_exists(spark, bundle_dir) \
            and load_bundle(spark, bundle_dir).meta.version == version:
        save_threshold(spark, bundle_dir, entry["threshold"])
    return out
