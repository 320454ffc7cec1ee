"""Search over the sequence model's parameters, cross-validated over users."""

from __future__ import annotations

import math
import os
import random
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.operators.models import BundleMeta, ModelBundle, save_bundle, score_windows
from riskloom.operators.recurrent import LSTMConfig, LSTMModel, fit_lstm
from riskloom.operators.scaling import fit_robust, scale_windows
from riskloom.operators.sequences import sliding_windows
from riskloom.operators.tuning import with_folds, with_weight
from riskloom.plans.behaviour import behaviour_features
from riskloom.plans.models import reached_metrics
from riskloom.plans.sampling import user_split_of
from riskloom.plans.sequences import downsample, thin_windows
from riskloom.session import materialize, scratch_path, ship_package, written
from riskloom.sources.payments import clean_payments
from riskloom.vocab import BEHAV26, SEQUENCE_LENGTH

WIDTH = len(BEHAV26)
UNITS_1 = (64, 96, 128, 192)
UNITS_2 = (32, 48, 64, 96)
TRIAL_COLUMNS = ("trial int, units_1 int, units_2 int, dropout double, learning_rate double, weight_mult double, "
                 "focal_gamma double, focal_alpha double, ap_mean double, ap_std double, best boolean")


def draw_sequence_params(rng: random.Random, units_1: tuple[int, ...] = UNITS_1,
                         units_2: tuple[int, ...] = UNITS_2) -> dict:
    """One random parameter set; the learning rate is even on a log scale."""
    return {
        "units_1": rng.choice(units_1),
        "units_2": rng.choice(units_2),
        "dropout": rng.uniform(0.15, 0.50),
        "learning_rate": math.exp(rng.uniform(math.log(0.0001), math.log(0.003))),
        "weight_mult": rng.uniform(0.3, 2.0),
        "focal_gamma": rng.uniform(0.0, 3.0),
        "focal_alpha": rng.uniform(0.10, 0.50),
    }


def assert_users_in_one_fold(windows: DataFrame) -> None:
    """Raise if any user has windows in more than one fold."""
    split = windows.groupBy("user_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count()
    if split:
        raise AssertionError(f"{split} users appear in several folds")


def _prepared(train: DataFrame) -> tuple[dict, DataFrame, float]:
    """Scaling statistics, scaled and downsampled windows, and their class ratio."""
    stats = fit_robust(train, WIDTH, col="seq", nested=True)
    kept = materialize(downsample(train).withColumn("seq", scale_windows(F.col("seq"), stats)))
    sizes = {r["is_fraud"]: r["count"] for r in kept.groupBy("is_fraud").count().collect()}
    return stats, kept, sizes.get(0, 0) / max(sizes.get(1, 0), 1)


def _fit(train: DataFrame, ratio: float, params: dict, epochs: int, seed: int) -> LSTMModel:
    cfg = LSTMConfig(features=WIDTH, steps=SEQUENCE_LENGTH, hidden=params["units_1"], upper=params["units_2"],
                     dropout=params["dropout"], focal_gamma=params["focal_gamma"], focal_alpha=params["focal_alpha"])
    weighted = with_weight(train, params["weight_mult"] * ratio)
    return LSTMModel(fit_lstm(weighted, cfg, epochs, params["learning_rate"], seed=seed, group="user_id")[0], cfg)


def _scored(model: LSTMModel, windows: DataFrame, *columns: str) -> DataFrame:
    return score_windows(model, windows).select(*columns, F.lit("sequence").alias("model"), "score", "is_fraud")


def tune_sequence_model(spark: SparkSession, data_dir: str, trials: int = 30, k: int = 3, seed: int = 42,
                        epochs: int = 25, parallel: int = 4, units_1: tuple[int, ...] = UNITS_1,
                        units_2: tuple[int, ...] = UNITS_2, out_dir: str | None = None) -> DataFrame:
    """Search the sequence model's parameters on the train users; one row per trial.

    Folds hold whole users. Each is scaled, downsampled and weighted by its own training
    windows, once for all trials, and ``parallel`` trials run side by side. A held-out fold
    without fraud does not count towards a trial's average precision. Under ``out_dir`` lie
    the score of every held-out window by trial and fold, the trial table, and the best
    model refitted on all train users, with the threshold that had the best F1 on its
    held-out scores and its metrics on all windows of the test users.
    """
    out_dir = out_dir or scratch_path(spark, "tuned-sequence-model")
    ship_package(spark)
    clean = clean_payments(spark, data_dir)
    users = materialize(user_split_of(clean))
    folds = with_folds(users.where("split = 'train'").drop("split"), k, "user_id", "is_fraud_user", seed)
    rows = materialize(behaviour_features(clean).join(users.select("user_id", "split"), "user_id"))
    windows = thin_windows(sliding_windows(rows.where("split = 'train'"), SEQUENCE_LENGTH, WIDTH))
    windows = materialize(windows.join(folds.select("user_id", "fold"), "user_id"))
    assert_users_in_one_fold(windows)

    parts = []
    for fold in range(k):
        stats, train, ratio = _prepared(windows.where(F.col("fold") != fold).drop("fold"))
        held = windows.where(F.col("fold") == fold).withColumn("seq", scale_windows(F.col("seq"), stats))
        parts.append((train, ratio, materialize(held)))
    rng = random.Random(seed)
    drawn = [draw_sequence_params(rng, units_1, units_2) for _ in range(trials)]

    def scores_path(trial: int) -> str:
        return os.path.join(out_dir, "held-out-scores", f"trial={trial + 1}")

    def judge(trial: int) -> list[float]:
        found = []
        for fold, (train, ratio, held) in enumerate(parts):
            model = _fit(train, ratio, drawn[trial], epochs, seed)
            scored = written(_scored(model, held, "end_transaction_id"), os.path.join(scores_path(trial), f"fold={fold}"))
            if scored.where("is_fraud = 1").limit(1).count():
                found.append(M.average_precision(scored).first()["average_precision"])
        return found

    with ThreadPoolExecutor(parallel) as pool:
        values = list(pool.map(judge, range(trials)))
    means = [fmean(v) if v else None for v in values]
    best = max(range(trials), key=lambda t: (-1.0 if means[t] is None else means[t], -t))
    table = spark.createDataFrame(
        [(t + 1, *p.values(), means[t], pstdev(values[t]) if values[t] else None, t == best)
         for t, p in enumerate(drawn)], TRIAL_COLUMNS)

    chosen = M.best_f1_threshold(spark.read.parquet(scores_path(best))).first()
    threshold = float(chosen["threshold"]) if chosen else 0.5
    stats, train, ratio = _prepared(windows.drop("fold"))
    model = _fit(train, ratio, drawn[best], epochs, seed)
    test = sliding_windows(rows.where("split = 'test'"), SEQUENCE_LENGTH, WIDTH)
    scored = materialize(_scored(model, test.withColumn("seq", scale_windows(F.col("seq"), stats))))
    params = {"length": SEQUENCE_LENGTH, "kind": "lstm", **drawn[best]}
    meta = BundleMeta("sequence", list(BEHAV26), threshold, 1, stats, params,
                      reached_metrics(scored, threshold), "sequence-tuned")
    save_bundle(spark, ModelBundle(meta, model), os.path.join(out_dir, "bundle"))
    return written(table, os.path.join(out_dir, "trials"))
