"""The clean payment table."""

from __future__ import annotations

import datetime as dt

from riskloom.sources.payments import clean_payments_from

SCHEMA = ("transaction_id string, user_id string, timestamp timestamp_ntz, amount double, merchant_category string, "
          "device_id string, location string, is_fraud int, ingested_at timestamp_ntz")
T0 = dt.datetime(2025, 1, 1)


def test_the_latest_version_is_picked_with_one_sort(spark):
    rows = [(f"t{i % 3}", "u", T0, float(i), "Travel", "D", "X", 0, T0 + dt.timedelta(hours=i)) for i in range(7)]
    clean = clean_payments_from(spark.createDataFrame(rows, SCHEMA))
    assert clean._jdf.queryExecution().executedPlan().toString().count(" Sort [") == 1
    assert {r["transaction_id"]: r["amount"] for r in clean.collect()} == {"t0": 6.0, "t1": 4.0, "t2": 5.0}
