"""Sequence windows, hash ranks, quotas, quantiles and scalers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_hash
from riskloom.operators.quantiles import array_quantiles, exact_quantiles
from riskloom.operators.ranking import hash_rank
from riskloom.plans.sampling import split_by_hash

ROWS = "user_id string, transaction_id string, transaction_frequency long, user_rows long, " \
       "features array<double>, is_fraud int"


def user_rows(spark, n, fraud_at=(), user="u"):
    rows = [(user, f"{user}-{i:03d}", i, n, [float(i), float(-i)], 1 if i in fraud_at else 0)
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, ROWS)


def test_hash_rank_matches_a_sort_and_ignores_partitioning(spark):
    keys = [f"k{i}" for i in range(500)]
    labels = [random.Random(i).choice([0, 0, 1]) for i in range(500)]
    df = spark.createDataFrame(list(zip(keys, labels)), "k string, y int")
    hashes = {r.k: r.h for r in df.select("k", seeded_hash(42, "k").alias("h")).collect()}
    for parts, buckets in ((1, 1), (7, 64), (3, 65536)):
        ranked = hash_rank(df.repartition(parts), "k", 42, by="y", buckets=buckets)
        got = {r.k: r._rank for r in ranked.collect()}
        for y in (0, 1):
            members = sorted((k for k, lab in zip(keys, labels) if lab == y),
                             key=lambda k: (hashes[k], k))
            assert [got[k] for k in members] == list(range(1, len(members) + 1))


def test_exact_quantiles_match_numpy_with_narrowing(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.exponential(100, 3000), np.full(500, 7.0), rng.normal(0, 1, 800)])
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0), ("b", 3.0)],
                               "g string, v double")
    q = exact_quantiles(df, [0.25, 0.5, 0.75], buckets=8, fetch_limit=50)
    for p in (0.25, 0.5, 0.75):
        assert q[("a", p)] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)
    assert q[("b", 0.5)] == 2.0


def test_quota_rounding_is_half_up(spark):
    from riskloom.operators.ranking import quota_half_up
    df = spark.createDataFrame([(10,), (3,), (7,)], "n long")
    got = [r.q for r in df.select(quota_half_up(F.col("n"), 0.15).alias("q")).collect()]
    assert got == [2, 0, 1]


def test_array_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    data = np.stack([rng.normal(size=600) * 10.0 ** rng.integers(-30, 30, 600), rng.integers(-2, 3, 600) * 1.0,
                     np.full(600, np.nan), np.where(rng.random(600) < 0.9, -0.0, rng.random(600)), rng.random(600)], axis=1)
    data[::7, 4] = np.nan
    rows = [([None if i % 2 and x != x else float(x) for x in data[i:i + 3].ravel()],) for i in range(0, 600, 3)]
    table = spark.createDataFrame([*rows, (None,), ([],)], "v array<double>").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.77, 1.0]
    found = array_quantiles(table, 5, probs)
    for feature in (0, 1, 3, 4):
        expected = np.nanquantile(data[:, feature], probs)
        assert np.allclose([found[feature][p] for p in probs], expected, rtol=1e-12, atol=0)
    assert found[2] == {}
    assert array_quantiles(table.where("false"), 5, probs) == [{}] * 5


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_split_ranks_keys_only(spark):
    split = split_by_hash(user_rows(spark, 40, fraud_at=(3, 9, 11)), "transaction_id", "is_fraud")
    sizes = {(r.is_fraud, r.split): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    assert sizes == {(0, "test"): 7, (0, "train"): 30, (1, "test"): 1, (1, "train"): 2}
    ranked = next(line for line in optimized_plan(split).splitlines() if "Window [row_number" in line)
    assert "features" not in ranked
    moved = [line for line in split._jdf.queryExecution().executedPlan().toString().splitlines()
             if "Exchange hashpartitioning" in line]
    assert len([line for line in moved if "transaction_id" in line]) == 0
