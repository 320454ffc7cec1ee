"""Boosted trees grown from sums over blocks equal those that MLlib grows row by row."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from riskloom.operators.models import fit_row_model, score_vectors

SCHEMA = "transaction_id int, features array<double>, is_fraud int, weight double"


def test_scores_equal_those_of_mllib(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        x = [float(rng.randrange(12)), float(rng.randrange(9)), float(rng.random() < 0.01)]
        y = int(x[0] + 2 * x[1] * x[2] + rng.gauss(0, 2) > 9)
        rows.append((i, x, y, 3.5 if y else 1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    ours = fit_row_model(df, {"trees": 7, "depth": 3, "learning_rate": 0.2, "subsample": 1.0, "colsample": "all"})
    theirs = GBTClassifier(featuresCol="vec", labelCol="label", weightCol="weight", maxIter=7, maxDepth=3, stepSize=0.2).fit(
        df.select(array_to_vector("features").alias("vec"), F.col("is_fraud").cast("double").alias("label"), "weight"))
    got, want = ([r.score for r in score_vectors(m, df).orderBy("transaction_id").collect()] for m in (ours, theirs))
    assert got == pytest.approx(want, abs=1e-9)
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-9)


def test_one_class_and_labels_that_are_none(spark):
    df = spark.createDataFrame([(i, [float(i)], 0, 1.0) for i in range(20)], SCHEMA)
    scores = {r.score for r in score_vectors(fit_row_model(df, {"trees": 2, "depth": 2}), df).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_row_model(df.withColumn("is_fraud", F.lit(2)), {"trees": 1, "depth": 1})
    with pytest.raises(ValueError, match="no rows"):
        fit_row_model(df.limit(0), {"trees": 1, "depth": 1})
