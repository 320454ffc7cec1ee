"""Layout adaptation, ordered feature selection, step and chronological order."""

from __future__ import annotations

import datetime as dt

from riskloom.functions.layout import (
    canonicalize, drop_leakage, filter_class, merchant_to_type, select_features,
    timestamp_to_step,
)
from riskloom.operators.ordering import chronological


def test_canonicalize_ledger_layout(spark):
    df = spark.createDataFrame([("C1", 1, 5.0)], "nameOrig string, isFraud int, amount double")
    out = canonicalize(df).first().asDict()
    assert out["user_id"] == "C1" and out["is_fraud"] == 1
    assert (out["merchant_category"], out["device_id"], out["location"]) == (
        "Online Shopping", "Mobile_iOS", "Mumbai")
    unknown = canonicalize(spark.createDataFrame([(1.0,)], "amount double")).first()
    assert unknown.user_id == "UNKNOWN"


def test_drop_leakage_and_select_features(spark):
    df = spark.createDataFrame([(1.0, float("nan"), float("inf"), 2.0)],
                               "a double, b double, c double, oldbalanceOrg double")
    assert drop_leakage(df).columns == ["a", "b", "c"]
    row = select_features(df, ["c", "missing", "b", "a"]).first()
    assert list(row) == [0.0, 0.0, 0.0, 1.0]


def test_filter_class_and_merchant_to_type(spark):
    df = spark.createDataFrame([("ATM Withdrawal", 1), ("Travel", 0), ("Grocery", 0), (None, 1)],
                               "merchant_category string, is_fraud int")
    assert filter_class(df, 1).count() == 2
    got = [r.type for r in merchant_to_type(df).collect()]
    assert got == ["CASH_OUT", "TRANSFER", "PAYMENT", "PAYMENT"]


def test_timestamp_to_step_is_not_monotone(spark):
    rows = [(dt.datetime(2025, 1, 1, 23),), (dt.datetime(2025, 1, 2, 1),), (None,)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz")
    assert [r.step for r in timestamp_to_step(df).collect()] == [23, 1, 12]
