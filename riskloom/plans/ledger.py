"""Ledger jobs: ingest, table-wide amount statistics and row features.

Features of a ledger row depend only on the row itself and on a handful of
table-wide statistics (mean, 75th percentile, min and max of the amount).
The statistics are computed once with distributed aggregates and applied as
literals, so the feature pass is a single narrow projection over the scan.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.amounts import amount_transforms, round_flags, size_flags
from riskloom.functions.calendar import step_columns
from riskloom.functions.encoding import party_flags, type_flags
from riskloom.operators.quantiles import column_quantiles
from riskloom.session import scratch_path, written
from riskloom.sources.ledger import ingest_ledger_rows, ledger_as_payments
from riskloom.vocab import HEURISTICS, LEDGER24, LEDGER_TYPES, SHAPE21

# Ledger rows in the DuckDB reference SQL: the row id is the 0-based row
# position in the (single) source file, as in the Spark job.
LEDGER_ROWS_CTE = """
lg AS (
  SELECT (row_number() OVER () - 1)::BIGINT AS row_id, step,
    CASE type WHEN 'Transfer' THEN 'TRANSFER' WHEN 'transfer' THEN 'TRANSFER'
      WHEN 'Withdrawal' THEN 'CASH_OUT' WHEN 'Deposit' THEN 'CASH_IN'
      WHEN 'Payment' THEN 'PAYMENT' WHEN 'payment' THEN 'PAYMENT' WHEN 'Debit' THEN 'DEBIT'
      ELSE type END AS type,
    amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
    newbalanceDest, isFraud, isFlaggedFraud
  FROM ledger_txns
)"""


def ingest_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every ledger row, type names normalised, with a stable row_id."""
    return written(ingest_ledger_rows(spark, data_dir), out_dir or scratch_path(spark, "ledger"))


INGEST_LEDGER_SQL = "WITH " + LEDGER_ROWS_CTE + " SELECT * FROM lg"


# ---------------------------------------------------------------- statistics

def amount_statistics(ledger: DataFrame, approximate: bool = False,
                      accuracy: int = 10000) -> dict:
    """Mean, 75th percentile, min and max of the non-null ledger amounts.

    The exact percentile uses distributed narrowing; ``approximate`` uses
    ``percentile_approx`` (rank error about 1/accuracy of the row count)
    for very large tables. Mean, min and max are always exact aggregates.
    """
    amounts = ledger.where(F.col("amount").isNotNull())
    row = amounts.agg(F.avg("amount").alias("mean"), F.min("amount").alias("min"),
                      F.max("amount").alias("max"),
                      F.percentile_approx("amount", 0.75, accuracy).alias("q_approx")).first()
    stats = {"mean": row["mean"], "min": row["min"], "max": row["max"]}
    if approximate:
        stats["q75"] = row["q_approx"]
    else:
        stats["q75"] = column_quantiles(amounts, "amount", [0.75]).get(0.75)
    return stats


def save_statistics(spark: SparkSession, stats: dict, path: str) -> None:
    """Persist fitted statistics as a one-row JSON table for reuse."""
    spark.createDataFrame([(json.dumps(stats),)], "stats string") \
        .write.mode("overwrite").json(path)


def load_statistics(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(path).first()["stats"])


def amount_flag_columns(stats: dict, amount: Column | None = None) -> dict[str, Column]:
    """Ratio to mean, above-75th-percentile flag and 10 right-closed bins.

    Bin = number of the nine inner edges strictly below the amount (0..9);
    a constant column puts every row in bin 4. Null amounts give 0.
    """
    a = F.col("amount") if amount is None else amount
    mean, q, lo, hi = stats["mean"], stats["q75"], stats["min"], stats["max"]
    if mean is None:
        zero = {"amountToMeanRatio": F.lit(0.0), "isHighAmount": F.lit(0), "amountBin": F.lit(0)}
        return zero
    ratio = a / F.lit(mean + 1e-10)
    high = (a > F.lit(q)).cast("int")
    if hi == lo:
        binc = F.lit(4)
    else:
        width = (hi - lo) / 10
        edges = [lo + j * width for j in range(1, 10)]
        binc = sum((a > F.lit(e)).cast("int") for e in edges)
    return {
        "amountToMeanRatio": F.when(a.isNull(), F.lit(0.0)).otherwise(ratio),
        "isHighAmount": F.when(a.isNull(), F.lit(0)).otherwise(high).cast("int"),
        "amountBin": F.when(a.isNull(), F.lit(0)).otherwise(binc).cast("int"),
    }


def amount_statistics_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger amount against exact table-wide statistics."""
    ledger = ingest_ledger_rows(spark, data_dir)
    stats = amount_statistics(ledger)
    return ledger.select("row_id", *[c.alias(n) for n, c in amount_flag_columns(stats).items()])


AMOUNT_STATS_CTE = """
st AS (
  SELECT avg(amount) AS mean, quantile_cont(amount, 0.75) AS q, min(amount) AS lo,
         max(amount) AS hi
  FROM lg WHERE amount IS NOT NULL
),
af AS (
  SELECT lg.row_id,
    CASE WHEN amount IS NULL THEN 0.0 ELSE amount / (mean + 1e-10) END AS amountToMeanRatio,
    CASE WHEN amount IS NULL THEN 0 ELSE (amount > q)::INTEGER END AS isHighAmount,
    CASE WHEN amount IS NULL THEN 0 WHEN hi = lo THEN 4 ELSE
      (SELECT count(*) FROM range(1, 10) r(j) WHERE amount > lo + j * ((hi - lo) / 10))::INTEGER
    END AS amountBin
  FROM lg, st
)"""

AMOUNT_STATISTICS_FLAGS_SQL = "WITH " + LEDGER_ROWS_CTE + "," + AMOUNT_STATS_CTE + """
SELECT row_id, amountToMeanRatio, isHighAmount, amountBin FROM af"""


def approx_amount_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """As amount_statistics_flags, with an approximate 75th percentile."""
    ledger = ingest_ledger_rows(spark, data_dir)
    stats = amount_statistics(ledger, approximate=True)
    return ledger.select("row_id", *[c.alias(n) for n, c in amount_flag_columns(stats).items()])


# ------------------------------------------------------------- row features

def step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, day number, night, weekday, weekend, day and month of a step."""
    ledger = ingest_ledger_rows(spark, data_dir)
    return ledger.select("row_id", *[c.alias(n) for n, c in step_columns("step").items()])



STEP_FEATURES_SQL = "WITH " + LEDGER_ROWS_CTE + """,
s AS (SELECT row_id, ((step % 24) + 24) % 24 AS h, floor(step / 24.0)::BIGINT AS d FROM lg)
SELECT row_id, h::INTEGER AS hourOfDay, d::INTEGER AS dayNumber,
  (h >= 23 OR h < 5)::INTEGER AS isNightTime, (((d % 7) + 7) % 7)::INTEGER AS dayOfWeek,
  ((((d % 7) + 7) % 7) IN (5, 6))::INTEGER AS isWeekend,
  ((((d % 31) + 31) % 31) + 1)::INTEGER AS day_of_month,
  least(floor(d / 30.0) + 1, 12)::INTEGER AS month
FROM s"""


def type_party_columns() -> dict[str, Column]:
    cols = type_flags("type")
    cols.update(party_flags("nameOrig", "nameDest"))
    return cols


def type_party_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type one-hot, type code, high-risk flags and party nature flags."""
    ledger = ingest_ledger_rows(spark, data_dir)
    return ledger.select("row_id", *[c.alias(n) for n, c in type_party_columns().items()])


TYPE_PARTY_CTE = """
tp AS (
  SELECT row_id,
    COALESCE((type = 'CASH_IN')::INTEGER, 0) AS type_CASH_IN,
    COALESCE((type = 'CASH_OUT')::INTEGER, 0) AS type_CASH_OUT,
    COALESCE((type = 'DEBIT')::INTEGER, 0) AS type_DEBIT,
    COALESCE((type = 'PAYMENT')::INTEGER, 0) AS type_PAYMENT,
    COALESCE((type = 'TRANSFER')::INTEGER, 0) AS type_TRANSFER,
    (CASE type WHEN 'CASH_IN' THEN 0 WHEN 'CASH_OUT' THEN 1 WHEN 'DEBIT' THEN 2
      WHEN 'PAYMENT' THEN 3 WHEN 'TRANSFER' THEN 4 ELSE 0 END)::INTEGER AS typeEncoded,
    COALESCE((type IN ('CASH_OUT', 'TRANSFER'))::INTEGER, 0) AS isHighRiskType,
    COALESCE((type = 'TRANSFER')::INTEGER, 0) AS isTransfer,
    COALESCE((type = 'CASH_OUT')::INTEGER, 0) AS isCashOut,
    COALESCE(starts_with(nameOrig, 'C')::INTEGER, 0) AS origIsCustomer,
    COALESCE(starts_with(nameDest, 'M')::INTEGER, 0) AS destIsMerchant,
    COALESCE(starts_with(nameDest, 'C')::INTEGER, 0) AS destIsCustomer
  FROM lg
),
tpx AS (
  SELECT *, origIsCustomer * destIsCustomer AS isC2C, origIsCustomer * destIsMerchant AS isC2M
  FROM tp
)"""

TYPE_PARTY_FEATURES_SQL = "WITH " + LEDGER_ROWS_CTE + "," + TYPE_PARTY_CTE + """
SELECT * FROM tpx"""


def heuristic_columns() -> dict[str, Column]:
    high, risky = F.col("isHighAmount"), F.col("isHighRiskType")
    night = F.col("isNightTime")
    return {
        "highRiskCombo": (high * risky * night).cast("int"),
        "suspiciousTransfer": (F.col("isTransfer") * high).cast("int"),
        "muleIndicator": (F.col("isC2C") * high).cast("int"),
        "fraudRiskScore": (3 * risky + 2 * high + night).cast("int"),
    }


def ledger_row_features(ledger: DataFrame, stats: dict) -> DataFrame:
    """LEDGER24, the heuristics and the raw columns for every ledger row.

    A null amount becomes 0 after the statistics are taken.
    """
    amount0 = F.coalesce(F.col("amount"), F.lit(0.0))
    cols = {"amount0": amount0, "logAmount": F.log1p(amount0)}
    cols.update(amount_flag_columns(stats))
    cols.update(type_party_columns())
    cols.update({k: v for k, v in step_columns("step").items()
                 if k in ("hourOfDay", "dayNumber", "isNightTime", "dayOfWeek", "isWeekend")})
    out = ledger.withColumns(cols)
    return out.withColumns(heuristic_columns())


def risk_heuristic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-written risk heuristics from amount, type, party and night flags."""
    ledger = ingest_ledger_rows(spark, data_dir)
    feats = ledger_row_features(ledger, amount_statistics(ledger))
    return feats.select("row_id", *HEURISTICS)


LEDGER_FEATURES_CTE = AMOUNT_STATS_CTE + "," + TYPE_PARTY_CTE + """,
lf AS (
  SELECT lg.row_id, lg.isFraud, lg.step, COALESCE(lg.amount, 0) AS amount0,
    ln(1 + COALESCE(lg.amount, 0)) AS logAmount,
    af.amountToMeanRatio, af.isHighAmount, af.amountBin, tpx.* EXCLUDE (row_id),
    ((lg.step % 24) + 24) % 24 AS hourOfDay, floor(lg.step / 24.0)::BIGINT AS dayNumber
  FROM lg JOIN af USING (row_id) JOIN tpx USING (row_id)
),
lf2 AS (
  SELECT *, (hourOfDay >= 23 OR hourOfDay < 5)::INTEGER AS isNightTime,
    ((dayNumber % 7) + 7) % 7 AS dayOfWeek,
    ((((dayNumber % 7) + 7) % 7) IN (5, 6))::INTEGER AS isWeekend
  FROM lf
),
lf3 AS (
  SELECT *, (isHighAmount * isHighRiskType * isNightTime)::INTEGER AS highRiskCombo,
    (isTransfer * isHighAmount)::INTEGER AS suspiciousTransfer,
    (isC2C * isHighAmount)::INTEGER AS muleIndicator,
    (3 * isHighRiskType + 2 * isHighAmount + isNightTime)::INTEGER AS fraudRiskScore
  FROM lf2
)"""

RISK_HEURISTIC_FLAGS_SQL = "WITH " + LEDGER_ROWS_CTE + "," + LEDGER_FEATURES_CTE + """
SELECT row_id, highRiskCombo, suspiciousTransfer, muleIndicator, fraudRiskScore FROM lf3"""


def ledger_feature_frame(ledger: DataFrame, stats: dict) -> DataFrame:
    """row_id, isFraud and the 28 ledger features as a double array."""
    feats = ledger_row_features(ledger, stats)
    names = ["amount0" if n == "amount" else n for n in LEDGER24] + HEURISTICS
    return feats.select("row_id", F.col("isFraud").cast("int").alias("isFraud"),
                        F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


def ledger_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         stats_dir: str | None = None) -> DataFrame:
    """The 24 ledger features plus four heuristics for every ledger row.

    Balance columns and the legacy flag leak the label and are not used.
    The table is written, and the fitted statistics are saved beside it so that
    later tables can reuse them.
    """
    ledger = ingest_ledger_rows(spark, data_dir).drop(
        "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud")
    stats = amount_statistics(ledger)
    table = ledger_feature_frame(ledger, stats)
    save_statistics(spark, stats, stats_dir or scratch_path(spark, "ledger-statistics"))
    return written(table, out_dir or scratch_path(spark, "ledger-features"))


LEDGER_FEATURE_TABLE_SQL = "WITH " + LEDGER_ROWS_CTE + "," + LEDGER_FEATURES_CTE + """
SELECT row_id, isFraud::INTEGER AS isFraud, [amount0, logAmount, amountToMeanRatio, isHighAmount,
  amountBin, type_CASH_IN, type_CASH_OUT, type_DEBIT, type_PAYMENT, type_TRANSFER, typeEncoded,
  isHighRiskType, isTransfer, isCashOut, origIsCustomer, destIsMerchant, destIsCustomer, isC2C,
  isC2M, hourOfDay, dayNumber, isNightTime, dayOfWeek, isWeekend, highRiskCombo,
  suspiciousTransfer, muleIndicator, fraudRiskScore]::DOUBLE[] AS features
FROM lf3"""


def shape_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 amount-shape and type features of every ledger row (null amount 0)."""
    ledger = ingest_ledger_rows(spark, data_dir)
    a = F.coalesce(F.col("amount"), F.lit(0.0))
    cols = {"step": F.col("step"), "amount": a}
    cols.update(amount_transforms(a))
    tf = type_flags("type")
    cols.update({f"type_{t}": tf[f"type_{t}"] for t in LEDGER_TYPES})
    cols["isHighRiskType"] = tf["isHighRiskType"]
    cols["is_high_risk_CASH_OUT"] = tf["isCashOut"]
    cols["is_high_risk_TRANSFER"] = tf["isTransfer"]
    cols.update(round_flags(a))
    cols.update(size_flags(a))
    return ledger.select("row_id", F.array(*[cols[n].cast("double") for n in SHAPE21])
                         .alias("features"))


SHAPE_FEATURE_TABLE_SQL = "WITH " + LEDGER_ROWS_CTE + """,
s AS (SELECT row_id, step, COALESCE(amount, 0) AS a, type FROM lg)
SELECT row_id, [step, a, ln(1 + a), sqrt(a), cbrt(a),
  COALESCE((type = 'CASH_IN')::INTEGER, 0), COALESCE((type = 'CASH_OUT')::INTEGER, 0),
  COALESCE((type = 'DEBIT')::INTEGER, 0), COALESCE((type = 'PAYMENT')::INTEGER, 0),
  COALESCE((type = 'TRANSFER')::INTEGER, 0),
  COALESCE((type IN ('CASH_OUT', 'TRANSFER'))::INTEGER, 0),
  COALESCE((type = 'CASH_OUT')::INTEGER, 0), COALESCE((type = 'TRANSFER')::INTEGER, 0),
  (a % 100 = 0)::INTEGER, (a % 1000 = 0)::INTEGER, (a % 10000 = 0)::INTEGER,
  (a < 1e3)::INTEGER, (a >= 1e3 AND a < 1e4)::INTEGER, (a >= 1e4 AND a < 1e5)::INTEGER,
  (a >= 1e5 AND a < 1e6)::INTEGER, (a >= 1e6)::INTEGER]::DOUBLE[] AS features
FROM s"""


# ------------------------------------------------------------ step velocity

def step_velocity(ledger: DataFrame, windows: tuple[int, ...] = (1, 24)) -> DataFrame:
    """Count each payer's rows in the previous k steps (same step excluded).

    Rows are counted per (payer, step) first, so a payer's window holds one row for each
    step, however many rows the payer has.
    """
    steps = ledger.groupBy("nameOrig", "step").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("nameOrig").orderBy("step")
    counts = steps.select("nameOrig", "step", *[
        F.coalesce(F.sum("_n").over(w.rangeBetween(-k, -1)), F.lit(0)).cast("int").alias(f"count_{k}h") for k in windows])
    return ledger.select("row_id", "nameOrig", "step").join(counts, ["nameOrig", "step"])


def velocity_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's rows in the previous 1 and 24 hour steps."""
    ledger = ingest_ledger_rows(spark, data_dir)
    return step_velocity(ledger).select("row_id", "count_1h", "count_24h")


VELOCITY_BY_STEP_SQL = "WITH " + LEDGER_ROWS_CTE + """
SELECT row_id,
  count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)::INTEGER AS count_1h,
  count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)::INTEGER AS count_24h
FROM lg"""


def canonicalize_ledger_as_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows in the behavioural payment layout."""
    return ledger_as_payments(ingest_ledger_rows(spark, data_dir))


CANONICALIZE_LEDGER_AS_BEHAVIOUR_SQL = "WITH " + LEDGER_ROWS_CTE + """
SELECT 'L' || row_id::VARCHAR AS transaction_id, nameOrig AS user_id,
  TIMESTAMP '2025-01-01 00:00:00' + step * INTERVAL 1 HOUR AS "timestamp", amount,
  CASE type WHEN 'TRANSFER' THEN 'Online Shopping' WHEN 'CASH_OUT' THEN 'ATM Withdrawal'
    WHEN 'CASH_IN' THEN 'Insurance' WHEN 'PAYMENT' THEN 'Grocery' WHEN 'DEBIT' THEN 'Utilities'
    ELSE 'Online Shopping' END AS merchant_category,
  'Mobile_iOS' AS device_id, 'Mumbai' AS location, isFraud::INTEGER AS is_fraud
FROM lg"""
