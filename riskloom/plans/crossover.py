"""Features of one dataset in the layout of the other, so that either kind of model can score both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.calendar import step_columns
from riskloom.functions.layout import merchant_to_type, timestamp_to_step
from riskloom.operators.history import HistorySpec, with_history
from riskloom.plans.behaviour import behaviour_columns, feature_array
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE
from riskloom.plans.ledger import LEDGER_FEATURES_CTE, amount_statistics, ledger_row_features, step_velocity
from riskloom.sources.ledger import ingest_ledger_rows, ledger_as_payments
from riskloom.sources.payments import clean_payments
from riskloom.vocab import DEVICES, LEDGER24, LOCATIONS


def ledger_behaviour(ledger: DataFrame) -> DataFrame:
    """The 26 behavioural features of ledger rows, from the payer's earlier rows.

    A payer's rows stand in order of step, amount, type and label. Devices and cities are
    not known: all rows have the first of each. Rows of the same step lie no time apart and
    do not count towards the rows of the last hours.
    """
    rows = ledger_as_payments(ledger).withColumn("row_id", F.substring("transaction_id", 2, 20).cast("long"))
    order = ledger.select("row_id", "step", F.concat_ws(
        "|", F.lpad((F.coalesce("amount", F.lit(0.0)).cast("decimal(30,10)") + F.lit(10**18)).cast("string"), 32, "0"),
        "type", "isFraud", F.lpad(F.col("row_id").cast("string"), 20, "0")).alias("order"))
    rows = rows.drop("device_id", "location").join(order, "row_id")
    history = with_history(rows, HistorySpec(key="order", modes=(), windows=()))
    fixed = {"device_id": DEVICES[0], "location": LOCATIONS[0], "most_used_device": DEVICES[0],
             "most_used_location": LOCATIONS[0], "device_changed": 0, "location_changed": 0}
    history = (history.join(step_velocity(ledger).select("row_id", "count_1h", "count_24h"), "row_id")
               .withColumns({name: F.lit(value) for name, value in fixed.items()}))
    step = step_columns("step")
    calendar = {"hour": step["hourOfDay"], "day_of_week": step["dayOfWeek"],
                "day_of_month": step["day_of_month"], "month": step["month"]}
    return behaviour_columns(history, calendar=calendar).select(
        "row_id", "user_id", "is_fraud", feature_array().alias("features"))


def ledger_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 behavioural features of every ledger row."""
    return ledger_behaviour(ingest_ledger_rows(spark, data_dir))


def payments_as_ledger(clean: DataFrame) -> DataFrame:
    """Payments with a ledger type, hour step and customers on both sides."""
    return timestamp_to_step(merchant_to_type(clean)).withColumns({"nameOrig": F.lit("C"), "nameDest": F.lit("C")})


def payment_ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 ledger features of every payment, with amount statistics of all payments."""
    rows = payments_as_ledger(clean_payments(spark, data_dir))
    found = ledger_row_features(rows, amount_statistics(rows)).withColumn("logAmount", F.coalesce("logAmount", F.lit(0.0)))
    names = ["amount0" if name == "amount" else name for name in LEDGER24]
    return found.select("transaction_id", "is_fraud", F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


PAYMENT_LEDGER_FEATURES_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
lg AS (
  SELECT transaction_id AS row_id, is_fraud AS isFraud, amount, 'C' AS nameOrig, 'C' AS nameDest,
    CASE WHEN merchant_category = 'ATM Withdrawal' THEN 'CASH_OUT'
      WHEN merchant_category IN ('Online Shopping', 'Electronics', 'Travel', 'Entertainment') THEN 'TRANSFER'
      WHEN merchant_category IN ('Insurance', 'Utilities', 'Education') THEN 'CASH_IN' ELSE 'PAYMENT' END AS type,
    (24 * floor(epoch("timestamp" - (SELECT min("timestamp") FROM clean)) / 86400) + hour("timestamp"))::BIGINT AS step
  FROM clean
),""" + LEDGER_FEATURES_CTE.replace(
    "ln(1 + COALESCE(lg.amount, 0))", "CASE WHEN lg.amount <= -1 THEN 0 ELSE ln(1 + COALESCE(lg.amount, 0)) END") + """
SELECT row_id AS transaction_id, isFraud AS is_fraud, [amount0, logAmount, amountToMeanRatio, isHighAmount,
  amountBin, type_CASH_IN, type_CASH_OUT, type_DEBIT, type_PAYMENT, type_TRANSFER, typeEncoded,
  isHighRiskType, isTransfer, isCashOut, origIsCustomer, destIsMerchant, destIsCustomer, isC2C,
  isC2M, hourOfDay, dayNumber, isNightTime, dayOfWeek, isWeekend]::DOUBLE[] AS features
FROM lf2"""
