"""Planted fraud episodes: last rows of picked users, reproducible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.episodes import EpisodeProfile, inject_fraud

SCHEMA = ("transaction_id string, user_id string, timestamp timestamp_ntz, amount double, "
          "merchant_category string, device_id string, location string, is_fraud int")


def table(spark):
    rows = []
    for u in range(40):
        for i in range(8):
            rows.append((f"u{u:02d}-{i}", f"u{u:02d}", dt.datetime(2025, 1, 1, i), 100.0 + i,
                         "Grocery", "Mobile_iOS", "Mumbai", 0))
    rows.append(("odd-0", "odd", dt.datetime(2025, 1, 1), None, None, None, "Nowhere", 0))
    return spark.createDataFrame(rows, SCHEMA)


def test_episodes_are_the_last_rows_and_reproducible(spark):
    everyone = EpisodeProfile(1.0, 2, 3, 1.0, (2.0, 2.0), (2.0, 2.0), 1.0, 1.0, 0.0, 0.0)
    df = table(spark)
    out = inject_fraud(df, everyone).cache()
    again = inject_fraud(df.repartition(5), everyone)
    assert sorted(out.collect()) == sorted(again.collect())
    fraud = out.where("is_fraud = 1 AND user_id <> 'odd'").select(
        "user_id", F.split("transaction_id", "-")[1].cast("int").alias("i"), "amount",
        "location", "device_id").collect()
    per_user = {}
    for r in fraud:
        per_user.setdefault(r.user_id, []).append(r)
    assert len(per_user) == 40
    for rows in per_user.values():
        idx = sorted(r.i for r in rows)
        assert 2 <= len(idx) <= 3 and idx[-1] == 7 and idx == list(range(8 - len(idx), 8))
        base = sum(100.0 + i for i in range(8 - len(idx))) / (8 - len(idx))
        assert all(r.amount == round(base * 2.0, 2) for r in rows)
        assert all(r.location != "Mumbai" and r.device_id != "Mobile_iOS" for r in rows)


def test_default_profile_picks_a_share_of_users(spark):
    out = inject_fraud(table(spark), "v3")
    users = out.where("is_fraud = 1").select("user_id").distinct().count()
    assert 0 < users < 20
    assert out.count() == 321
