"""Jobs that promise a table, a file or saved statistics leave it behind."""

from __future__ import annotations

import os
import time

import pytest

from riskloom.operators.models import BundleMeta, ModelBundle, fit_row_model, load_bundle, save_bundle
from riskloom.plans import behaviour, decisions, ledger, metrics, network
from riskloom.plans.models import threshold_tuning_job
from riskloom.session import written
from tests.helpers import mismatches


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job, argument, key", [
    (ledger.ingest_ledger, "out_dir", "row_id"),
    (network.ingest_network, "out_dir", "transaction_id"),
    (behaviour.behaviour_feature_table, "out_dir", "transaction_id"),
    (ledger.ledger_feature_table, "out_dir", "row_id"),
    (decisions.decision_report, "table_dir", "transaction_id"),
])
def test_the_returned_table_is_the_written_one(spark, folder, scratch, job, argument, key):
    path = os.path.join(scratch, "table")
    got = job(spark, folder, **{argument: path})
    stored = spark.read.parquet(path)
    assert stored.count() > 0
    assert mismatches(got.toPandas(), stored.toPandas(), [key]) == []


def test_balanced_thresholds_are_saved(spark, folder, scratch):
    got = metrics.recommend_thresholds(spark, folder, os.path.join(scratch, "thresholds"))
    saved = spark.read.parquet(os.path.join(scratch, "thresholds")).collect()
    assert {r["model"]: r["threshold"] for r in saved} == {
        r["model"]: r["balanced"] for r in got.collect()}


def test_a_tuned_threshold_becomes_the_threshold_of_the_saved_model(spark, folder, scratch):
    rows = spark.createDataFrame([([float(i), 1.0], i % 2, 1.0) for i in range(20)],
                                 "features array<double>, is_fraud int, weight double")
    model = fit_row_model(rows, {"trees": 1, "depth": 1})
    path = os.path.join(scratch, "bundle")
    save_bundle(spark, ModelBundle(BundleMeta("row", ["a", "b"], 0.99, version="row-v3"), model), path)
    tuned = threshold_tuning_job(spark, folder, "row-v3", os.path.join(scratch, "record"), path).first()
    assert load_bundle(spark, path).meta.threshold == tuned["balanced"]


def test_a_written_table_leaves_no_shuffle_files(spark, scratch):
    def shuffled():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = {found.apply(i).getName() for i in range(found.size())}
        return {name for name in names if name.startswith("shuffle_")}
    before = shuffled()
    written(spark.range(100).repartition(3), os.path.join(scratch, "table"))
    end = time.monotonic() + 10  # files are removed in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before
