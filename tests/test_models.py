"""Model bundles: scores in [0, 1], exact reload, refusal of wrong features."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.models import (
    BundleMeta, ModelBundle, fit_row_model, fit_stacker, load_bundle, save_bundle,
    score_vectors, score_with_bundle,
)


def toy(spark, n=400):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.2 else 0
        rows.append((f"t{i}", [rng.gauss(2.0 * y, 1.0), rng.random()], y, 1.0))
    return spark.createDataFrame(rows, "transaction_id string, features array<double>, "
                                       "is_fraud int, weight double")


def test_row_bundle_round_trip_and_refusal(spark, scratch):
    df = toy(spark)
    model = fit_row_model(df, {"trees": 5, "depth": 2})
    bundle = ModelBundle(BundleMeta("row", ["a", "b"], 0.5), model)
    path = os.path.join(scratch, "bundle")
    save_bundle(spark, bundle, path)
    back = load_bundle(spark, path)
    assert back.meta == bundle.meta
    s1 = score_vectors(bundle.model, df).select("transaction_id", "score").collect()
    s2 = score_vectors(back.model, df).select("transaction_id", "score").collect()
    assert s1 == s2 and all(0.0 <= r.score <= 1.0 for r in s1)
    with pytest.raises(ValueError):
        score_with_bundle(back, df, ["b", "a"])
    flagged = score_with_bundle(back, df, ["a", "b"]).where(F.col("flagged")).count()
    assert 0 < flagged < df.count()


def test_stacker_learns_the_informative_score(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        y = 1 if rng.random() < 0.3 else 0
        rows.append((0.2 + 0.6 * y + rng.uniform(-0.1, 0.1), rng.random(), y, 1.0))
    df = spark.createDataFrame(rows, "row_score double, seq_score double, is_fraud int, "
                                     "weight double")
    m = fit_stacker(df, ["row_score", "seq_score"])
    w = m.coefficients.toArray()
    assert w[0] > 1.0 and abs(w[1]) < w[0]


def test_sequence_training_report(spark, data_root, scratch):
    from riskloom.plans.models import sequence_model_training
    from riskloom.plans.sampling import user_split_of
    from riskloom.sources.payments import clean_payments
    folder = os.path.join(data_root, "sf0.001")
    row = sequence_model_training(spark, folder, out_dir=os.path.join(scratch, "seq")).first()
    clean = clean_payments(spark, folder)
    tested = clean.join(user_split_of(clean).where("split = 'test'"), "user_id")
    assert row.test_rows == tested.count() > 0  # every payment ends a window
    assert row.test_positives == tested.where("is_fraud = 1").count()
    for name in ("threshold", "precision", "recall", "f1", "average_precision"):
        value = getattr(row, name)
        assert value is None or 0.0 <= value <= 1.0


def test_trees_do_not_store_a_node_per_row_and_level(spark):
    assert not fit_row_model(toy(spark, 100), {"trees": 1, "depth": 2}).getCacheNodeIds()


def test_a_model_is_trained_on_the_features_that_it_then_scores(spark, data_root, scratch, monkeypatch):
    from riskloom.plans import models
    derived, derive = [], models.behaviour_features
    monkeypatch.setattr(models, "behaviour_features", lambda *args: derived.append(args) or derive(*args))
    monkeypatch.setattr(models, "_params_from_registry", lambda row: {"trees": 2})
    folder = f"{data_root}/sf0.001"
    scored = models.row_model_scoring(spark, folder, bundle_dir=f"{scratch}/bundle")
    assert len(derived) == 1
    assert scored.count() == models.clean_payments(spark, folder).count()
