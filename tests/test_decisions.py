"""Blending, bands, actions, confidence and reasons on fixed scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.operators import decisions as D


def test_blend_presets(spark):
    df = spark.createDataFrame([(0.9, 0.31), (None, 0.7), (None, None)],
                               "row_score double, seq_score double")
    live = D.with_blend(df, "live").collect()
    batch = D.with_blend(df, "batch").collect()
    assert live[0].blend == pytest.approx(0.546) and live[0].flagged is False
    assert batch[0].blend == pytest.approx(0.605) and batch[0].flagged is True
    assert live[1].blend == 0.7
    assert live[2].blend is None and live[2].flagged is None


def test_bands_actions_and_tiers(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.3, 0.59, 0.6, 0.8, 0.81, 0.85, None]],
                               "b double")
    b = F.col("b")
    got = df.select(D.band(b).alias("band"), D.action(b).alias("action"),
                    D.tier(b).alias("tier")).collect()
    assert [r.band for r in got] == ["Low", "Low", "Medium", "Medium", "High", "Critical",
                                     "Critical", None]
    assert [r.action for r in got][2:4] == ["Processed Normally", "Trigger 2FA / Review"]
    assert got[6].action == "Auto-Blocked" and got[6].tier == "High"


def test_confidence(spark):
    df = spark.createDataFrame([(0.7, 0.6, 0.65), (0.7, 0.1, 0.7), (0.7, 0.1, 0.5),
                                (None, 0.2, 0.2)], "r double, s double, b double")
    got = df.select(D.confidence(F.col("r"), F.col("s"), F.col("b")).alias("c")).collect()
    assert [r.c for r in got] == ["High", "Medium", "Low", "Medium"]


def test_live_reasons(spark):
    df = spark.createDataFrame([(0.9, 0.9, 0.9, True, 25000.0), (0.5, 0.3, 0.6, True, 10.0),
                                (0.1, 0.1, 0.1, False, 10.0), (None, None, None, None, 1.0)],
                               "r double, s double, b double, f boolean, a double")
    got = df.select(D.live_reason(F.col("r"), F.col("s"), F.col("b"), F.col("f"), F.col("a"))
                    .alias("x")).collect()
    assert [r.x for r in got] == ["Flagged by XGBoost+LSTM+High amount", "Model score 60.0%",
                                  "Legitimate transaction", None]


def test_a_high_amount_alone_is_a_reason(spark):
    df = spark.createDataFrame([(0.9, 0.9, 25000.0), (0.6, None, 25000.0), (0.6, None, 500.0), (0.6, None, None)],
                               "r double, s double, a double")
    got = df.select(D.live_reason(F.col("r"), F.col("s"), F.lit(0.6), F.lit(True), F.col("a")).alias("reason")).collect()
    assert [r.reason for r in got] == ["Flagged by XGBoost+LSTM+High amount", "Flagged by High amount",
                                       "Model score 60.0%", "Model score 60.0%"]
