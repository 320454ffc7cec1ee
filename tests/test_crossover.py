"""Behavioural features of ledger rows on a hand-worked payer."""

from __future__ import annotations

from riskloom.plans.crossover import ledger_behaviour
from riskloom.vocab import BEHAV26


def test_rows_of_one_step_lie_no_time_apart_and_do_not_count(spark):
    rows = [(1, 5, "CASH_OUT", 30.0), (2, 5, "TRANSFER", 10.0), (3, 29, "PAYMENT", None)]
    ledger = spark.createDataFrame(
        [(i, step, kind, amount, "C1", "M1", 0) for i, step, kind, amount in rows],
        "row_id long, step long, type string, amount double, nameOrig string, nameDest string, isFraud int")
    got = {r["row_id"]: dict(zip(BEHAV26, r["features"])) for r in ledger_behaviour(ledger).collect()}

    def of(name: str) -> list[float]:
        return [got[i][name] for i in (2, 1, 3)]  # smaller amounts stand first within a step
    assert of("time_gap_from_previous_hrs") == [0, 0, 24]
    assert of("account_age_days") == [0, 0, 1]
    assert of("transactions_last_24hr") == [0, 0, 2]
    assert of("transaction_frequency") == [1, 2, 3]
    assert of("avg_transaction_amount") == [10, 10, 20]
    assert of("amount_deviation_from_avg_pct") == [0, 200, -100]
    assert of("hour") == [5, 5, 5] and of("day_of_month") == [1, 1, 2]
    assert of("device_id_encoded") == of("most_used_location_encoded") == [1, 1, 1]
    assert of("device_changed") == [0, 0, 0]
