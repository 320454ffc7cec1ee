"""Ledger amount statistics, step calendar, type flags and step velocity."""

from __future__ import annotations

from riskloom.functions.calendar import step_columns
from riskloom.functions.encoding import encode_vocab, normalize_type
from riskloom.plans.ledger import amount_flag_columns, amount_statistics, step_velocity

LEDGER = ("row_id bigint, step bigint, type string, amount double, nameOrig string, "
          "nameDest string, isFraud int")


def test_high_amount_uses_the_interpolated_75th_percentile(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]], "amount double")
    stats = amount_statistics(df)
    assert stats["q75"] == 4.0
    flags = df.select(amount_flag_columns(stats)["isHighAmount"].alias("h")).collect()
    assert [r.h for r in flags] == [0, 0, 0, 0, 1]


def test_right_closed_bins_and_constant_column(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 1.5, 10.0, None]], "amount double")
    stats = amount_statistics(df)
    bins = [r.b for r in df.select(amount_flag_columns(stats)["amountBin"].alias("b")).collect()]
    assert bins == [0, 0, 1, 9, 0]
    const = spark.createDataFrame([(3.0,), (3.0,)], "amount double")
    cstats = amount_statistics(const)
    assert [r.b for r in const.select(amount_flag_columns(cstats)["amountBin"].alias("b"))
            .collect()] == [4, 4]


def test_step_calendar(spark):
    df = spark.createDataFrame([(s,) for s in [4, 5, 23, 120]], "step bigint")
    cols = step_columns("step")
    got = df.select(cols["isNightTime"].alias("n"), cols["isWeekend"].alias("w")).collect()
    assert [(r.n, r.w) for r in got] == [(1, 0), (0, 0), (1, 0), (1, 1)]


def test_vocab_codes_and_legacy_types(spark):
    df = spark.createDataFrame([("Grocery",), ("Restaurant",), ("grocery",), (None,)], "m string")
    vocab = ["Grocery", "Restaurant"]
    got = df.select(encode_vocab("m", vocab, 0).alias("b0"), encode_vocab("m", vocab, 1)
                    .alias("b1")).collect()
    assert [(r.b0, r.b1) for r in got] == [(0, 1), (1, 2), (0, 0), (0, 0)]
    types = spark.createDataFrame([("Transfer",), ("Withdrawal",), ("odd",), (None,)], "t string")
    assert [r.t for r in types.select(normalize_type("t").alias("t")).collect()] == [
        "TRANSFER", "CASH_OUT", "odd", None]


def test_step_velocity_excludes_the_same_step(spark):
    steps = [1, 1, 2, 25, 26]
    rows = [(i, s, "PAYMENT", 1.0, "C1", "M1", 0) for i, s in enumerate(steps)]
    df = spark.createDataFrame(rows, LEDGER)
    got = step_velocity(df).orderBy("row_id").collect()
    assert [(r.count_1h, r.count_24h) for r in got] == [(0, 0), (0, 0), (2, 2), (0, 3), (1, 2)]
