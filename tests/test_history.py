"""Per-user history features on small hand-worked inputs.

Every case runs twice: with whole-user windows and with every user split
into chunks of few rows, which must agree exactly.
"""

from __future__ import annotations

import datetime as dt

import pytest

from riskloom.operators import history
from riskloom.operators.history import HistorySpec, with_history

SCHEMA = ("transaction_id string, user_id string, timestamp timestamp_ntz, amount double, "
          "device_id string, location string, is_fraud int")
T0 = dt.datetime(2025, 1, 1)

SPECS = [
    HistorySpec(),
    HistorySpec(hot_rows=0, chunk_rows=1),
    HistorySpec(hot_rows=0, chunk_rows=2),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("transaction_id").collect()]


@pytest.mark.parametrize("spec", SPECS)
def test_past_mean_and_deviation(spark, spec):
    rows = [("a1", "u", at(1), 100.0, "D", "X", 0), ("a2", "u", at(30), 300.0, "D", "X", 0),
            ("a3", "u", at(60), 50.0, "D", "X", 0)]
    out = with_history(frame(spark, rows), spec)
    got = collect(out, ["past_mean", "deviation_pct"])
    assert got == [(100.0, 0.0), (100.0, 200.0), (200.0, -75.0)]


@pytest.mark.parametrize("spec", SPECS)
def test_zero_mean_gives_zero_deviation_and_null_amount_counts_as_zero(spark, spec):
    rows = [("b1", "u", at(1), 0.0, None, None, 0), ("b2", "u", at(2), 10.0, None, None, 0),
            ("b3", "u", at(3), None, None, None, 0)]
    out = with_history(frame(spark, rows), spec)
    assert collect(out, ["deviation_pct"]) == [(0.0,), (0.0,), (-100.0,)]


@pytest.mark.parametrize("spec", SPECS)
def test_gap_and_velocity(spark, spec):
    hours = [1, 1, 2, 25, 26]
    rows = [(f"c{i}", "u", at(h), 1.0, "D", "X", 0) for i, h in enumerate(hours)]
    out = with_history(frame(spark, rows), spec)
    assert [r[0] for r in collect(out, ["gap_hours"])] == [0.0, 0.0, 1.0, 23.0, 1.0]
    assert collect(out, ["count_1h", "count_24h"]) == [(0, 0), (1, 1), (2, 2), (0, 3), (1, 2)]
    assert [r[0] for r in collect(out, ["transaction_frequency"])] == [1, 2, 3, 4, 5]
    ages = [r[0] for r in collect(out, ["account_age_days"])]
    assert ages == pytest.approx([0, 0, 1 / 24, 1.0, 25 / 24])


@pytest.mark.parametrize("spec", SPECS)
def test_past_mode_first_to_reach(spark, spec):
    values = ["A", "B", "B", "A", "C"]
    rows = [(f"d{i}", "u", at(i * 10), 1.0, v, v, 0) for i, v in enumerate(values)]
    out = with_history(frame(spark, rows), spec)
    got = collect(out, ["most_used_device", "device_changed", "most_used_location"])
    assert got == [("A", 0, "A"), ("A", 1, "A"), ("A", 1, "A"), ("B", 1, "B"), ("B", 1, "B")]


@pytest.mark.parametrize("spec", SPECS)
def test_same_second_ties_break_by_id_and_nulls_are_skipped(spark, spec):
    rows = [("e2", "u", at(5), 1.0, "B", None, 0), ("e1", "u", at(5), 1.0, "A", None, 0),
            ("e3", "u", at(6), 1.0, None, None, 0), ("e4", "u", at(7), 1.0, "B", None, 0)]
    out = with_history(frame(spark, rows), spec)
    got = collect(out, ["transaction_frequency", "most_used_device", "device_changed",
                        "location_changed"])
    # e1 sorts before e2 at the same second; e3 has no device, so the mode
    # is the earlier A (count 1, reached first) and a null differs from it.
    assert got == [(1, "A", 0, 0), (2, "A", 1, 0), (3, "A", 1, 0), (4, "A", 1, 0)]


def test_chunked_and_whole_histories_agree_on_many_users(spark):
    import random
    rng = random.Random(7)
    rows = []
    for u in range(6):
        t = 0.0
        for i in range(rng.randint(1, 60)):
            t += rng.choice([0, 0.01, 0.5, 3, 20, 30])
            rows.append((f"u{u}-{i:03d}", f"u{u}", at(t), rng.choice([None, 5.0, 12.5, 100.0]),
                         rng.choice([None, "A", "B", "C"]), rng.choice(["X", "Y"]),
                         rng.choice([0, 0, 1])))
    df = frame(spark, rows)
    cols = ["transaction_id", "transaction_frequency", "past_mean", "gap_hours", "count_1h",
            "count_24h", "account_age_days", "most_used_device", "most_used_location",
            "legit_before"]
    base = collect(with_history(df, HistorySpec(label="is_fraud")), cols)
    for spec in (HistorySpec(label="is_fraud", hot_rows=10, chunk_rows=5),
                 HistorySpec(label="is_fraud", hot_rows=0, chunk_rows=3)):
        assert collect(with_history(df.repartition(3), spec), cols) == base


def test_payments_before_1970_keep_their_place_in_the_history(spark):
    rows = [("a", "U", dt.datetime(1965, 1, 1), 10.0), ("b", "U", dt.datetime(1965, 1, 2), 30.0)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, "
                                     "timestamp timestamp_ntz, amount double")
    for hot_rows in (1, 10):
        out = {r["transaction_id"]: r for r in
               with_history(df, HistorySpec(modes=(), hot_rows=hot_rows)).collect()}
        assert (out["b"]["transaction_frequency"], out["b"]["past_mean"]) == (2, 10.0)
        assert out["b"]["gap_hours"] == 24.0


def test_a_busy_day_is_cut_by_rows(spark):
    from riskloom.operators.history import _second_totals, epoch_seconds
    rows = frame(spark, [(f"t{i:05d}", "u", at(i / 3600), 1.0, "D", "X", 0) for i in range(2000)])
    spec = HistorySpec(hot_rows=100, chunk_rows=150)
    sizes = rows.withColumn("_t", epoch_seconds("timestamp")).transform(lambda r: _second_totals(r, spec)).groupBy("_c").count()
    assert max(r["count"] for r in sizes.collect()) == 150
    assert collect(with_history(rows, spec), ["count_1h", "past_mean"]) == [(i, 1.0) for i in range(2000)]


def test_tasks_follow_the_number_of_rows(spark):
    rows = frame(spark, [(f"t{i:03d}", f"u{i % 50}", at(i), 1.0, "D", "X", 0) for i in range(400)])
    for hot_rows in (5, 100):
        assert with_history(rows, HistorySpec(task_rows=4, hot_rows=hot_rows)).rdd.getNumPartitions() == 100


def test_tasks_for_busy_users_follow_the_number_of_rows(spark, monkeypatch):
    rows = frame(spark, [(f"t{i:03d}", f"u{i % 4}", at(i), 1.0, "D", "X", 0) for i in range(400)])
    partitions, store = [], history.materialize

    def watched(df):
        partitions.append(df.rdd.getNumPartitions())
        return store(df)
    monkeypatch.setattr(history, "materialize", watched)
    with_history(rows, HistorySpec(task_rows=40, hot_rows=5))
    assert partitions[-1] == 40  # four entries a row on the time line
