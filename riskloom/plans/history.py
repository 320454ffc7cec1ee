"""Per-user history jobs over clean payments.

Each job reads raw payments from ``data_dir``, derives the clean table and
computes features of every payment from the same user's *earlier* payments
(history order: timestamp, then transaction_id). The heavy lifting is in
:mod:`riskloom.operators.history`, which keeps busy users from landing in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.history import HistorySpec, with_history
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE, HISTORY_CTE
from riskloom.sources.payments import clean_payments


def payment_history(spark: SparkSession, data_dir: str, amount: str | None = None,
                    modes: tuple[str, ...] = (), windows: tuple[int, ...] = (),
                    label: str | None = None) -> DataFrame:
    """Clean payments with only the history features that the named columns and
    velocity windows ask for."""
    used = ["transaction_id", "user_id", "timestamp", *filter(None, [amount, label]), *modes]
    return with_history(clean_payments(spark, data_dir).select(*used),
                        HistorySpec(amount=amount, label=label, modes=modes, windows=windows))


def past_amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the user's earlier amounts and this amount's % deviation from it."""
    h = payment_history(spark, data_dir, amount="amount")
    return h.select("transaction_id", "user_id", "past_mean", "deviation_pct")


PAST_AMOUNT_DEVIATION_SQL = "WITH " + HISTORY_CTE + """
SELECT transaction_id, user_id, past_mean, deviation_pct FROM histx"""


def time_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the same user's previous payment (first payment: 0)."""
    h = payment_history(spark, data_dir)
    return h.select("transaction_id", "user_id", "gap_hours")


TIME_GAP_HOURS_SQL = "WITH " + HISTORY_CTE + """
SELECT transaction_id, user_id, gap_hours FROM histx"""


def velocity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier payments of the same user within the last hour and 24 hours."""
    h = payment_history(spark, data_dir, windows=(3600, 86400))
    return h.select("transaction_id", "count_1h", "count_24h")


VELOCITY_BY_TIME_SQL = "WITH " + HISTORY_CTE + """
SELECT transaction_id, count_1h, count_24h FROM histx"""


def account_age_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days since the user's first payment and 1-based position."""
    h = payment_history(spark, data_dir)
    return h.select("transaction_id", "account_age_days", "transaction_frequency")


ACCOUNT_AGE_AND_COUNT_SQL = "WITH " + HISTORY_CTE + """
SELECT transaction_id, account_age_days, transaction_frequency FROM histx"""


def past_mode_and_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used earlier device and city, and whether this payment differs."""
    h = payment_history(spark, data_dir, modes=("device_id", "location"))
    return h.select("transaction_id", "most_used_device", "most_used_location",
                    "device_changed", "location_changed")


PAST_MODE_AND_CHANGE_SQL = "WITH " + HISTORY_CTE + """
SELECT transaction_id, most_used_device, most_used_location, device_changed, location_changed
FROM histx"""


def anomaly_flags(history: DataFrame, minimum: int = 3) -> DataFrame:
    """The five-flag rule over history features; keep rows with enough flags.

    Flags: deviation above 150 %; a gap under two hours (not on the user's
    first payment); more payments in the last 24 hours than twice the user's
    usual daily rate (running count / max(account age in days, 1)); a device
    or a city different from the user's most used one so far.
    """
    ratio = F.col("transaction_frequency") / F.greatest(F.col("account_age_days"), F.lit(1.0))
    flags = history.select(
        "transaction_id", "user_id",
        (F.col("deviation_pct") > 150).cast("int").alias("high_deviation"),
        ((F.col("gap_hours") < 2) & (F.col("transaction_frequency") > 1)).cast("int")
        .alias("short_gap"),
        (F.col("count_24h") > 2 * ratio).cast("int").alias("burst"),
        F.col("device_changed").cast("int").alias("device_changed"),
        F.col("location_changed").cast("int").alias("location_changed"),
    )
    total = (F.col("high_deviation") + F.col("short_gap") + F.col("burst")
             + F.col("device_changed") + F.col("location_changed"))
    return (flags.withColumn("flag_count", total.cast("int"))
                 .where(F.col("flag_count") >= minimum)
                 .select("transaction_id", "user_id", "flag_count", "high_deviation",
                         "short_gap", "burst", "device_changed", "location_changed"))


def history_anomaly_flags(spark: SparkSession, data_dir: str, minimum: int = 3) -> DataFrame:
    """Payments that depart most from their user's own history, and why."""
    return anomaly_flags(payment_history(
        spark, data_dir, amount="amount", modes=("device_id", "location"), windows=(86400,)),
        minimum)


HISTORY_ANOMALY_FLAGS_SQL = "WITH " + HISTORY_CTE + """,
f AS (
  SELECT transaction_id, user_id,
    (deviation_pct > 150)::INTEGER AS high_deviation,
    (gap_hours < 2 AND transaction_frequency > 1)::INTEGER AS short_gap,
    (count_24h > 2 * (transaction_frequency / greatest(account_age_days, 1.0)))::INTEGER AS burst,
    device_changed, location_changed
  FROM histx
)
SELECT transaction_id, user_id,
  (high_deviation + short_gap + burst + device_changed + location_changed)::INTEGER AS flag_count,
  high_deviation, short_gap, burst, device_changed, location_changed
FROM f
WHERE high_deviation + short_gap + burst + device_changed + location_changed >= 3"""


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per user: 1 if any clean payment of the user is fraud."""
    return user_labels_of(clean_payments(spark, data_dir))


def user_labels_of(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(
        F.max("is_fraud").cast("int").alias("is_fraud_user"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("fraud_rows"))


USER_LABELS_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """
SELECT user_id, max(is_fraud)::INTEGER AS is_fraud_user, count(*) AS rows,
       sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END)::BIGINT AS fraud_rows
FROM clean GROUP BY user_id"""


def user_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of users, fraud users and fraud rows, with their shares."""
    per_user = user_labels_of(clean_payments(spark, data_dir))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("is_fraud_user").cast("long").alias("fraud_users"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("fraud_rows").cast("long").alias("fraud_rows"),
    ).select(
        "users", "fraud_users", "rows", "fraud_rows",
        F.try_divide(100.0 * F.col("fraud_users"), F.col("users")).alias("fraud_user_pct"),
        F.try_divide(100.0 * F.col("fraud_rows"), F.col("rows")).alias("fraud_row_pct"))


USER_FRAUD_SUMMARY_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
u AS (SELECT user_id, max(is_fraud) AS f, count(*) AS n,
             sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS fr FROM clean GROUP BY user_id)
SELECT count(*) AS users, sum(f)::BIGINT AS fraud_users, sum(n)::BIGINT AS rows,
       sum(fr)::BIGINT AS fraud_rows,
       100.0 * sum(f) / count(*) AS fraud_user_pct, 100.0 * sum(fr) / sum(n) AS fraud_row_pct
FROM u"""


def legit_baseline_ratios(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each payment against the user's last five earlier legitimate payments."""
    from riskloom.operators.baseline import legit_baseline, ratio
    h = payment_history(spark, data_dir, amount="amount", windows=(86400,), label="is_fraud")
    b = legit_baseline(h, k)
    return b.select(
        "transaction_id", "baseline_rows",
        ratio(F.col("amount"), F.col("base_amount")).alias("amount_ratio"),
        ratio(F.col("base_gap_hours"), F.col("gap_hours")).alias("gap_ratio"),
        ratio(F.col("count_24h").cast("double"), F.col("base_count_24h")).alias("activity_ratio"))


LEGIT_BASELINE_RATIOS_SQL = "WITH " + HISTORY_CTE + """,
q AS (SELECT *, COALESCE(sum(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY "timestamp", transaction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lb FROM histx),
e AS (SELECT user_id, lb + 1 AS r, amount, gap_hours, count_24h FROM q WHERE is_fraud = 0),
j AS (SELECT q.transaction_id, count(e.r) AS n, avg(e.amount) AS ba, avg(e.gap_hours) AS bg,
        avg(e.count_24h) AS bc, any_value(q.amount) AS amount, any_value(q.gap_hours) AS gap_hours,
        any_value(q.count_24h) AS count_24h
      FROM q LEFT JOIN e ON e.user_id = q.user_id AND e.r BETWEEN q.lb - 4 AND q.lb
      GROUP BY q.transaction_id)
SELECT transaction_id, n::INTEGER AS baseline_rows,
  CASE WHEN ba IS NULL OR ba = 0 THEN NULL ELSE amount / ba END AS amount_ratio,
  CASE WHEN gap_hours IS NULL OR gap_hours = 0 THEN NULL ELSE bg / gap_hours END AS gap_ratio,
  CASE WHEN bc IS NULL OR bc = 0 THEN NULL ELSE count_24h / bc END AS activity_ratio
FROM j"""
