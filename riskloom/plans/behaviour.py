"""Behavioural feature jobs: the 26 per-payment features (BEHAV26).

Every clean payment gets its history features (from the user's earlier
payments), category codes from the fixed vocabularies, calendar fields and
seven interaction features, collected into one ordered double array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.calendar import calendar_columns, cyclical_hour
from riskloom.functions.encoding import encode_vocab
from riskloom.operators.history import HistorySpec, with_history
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE, HISTORY_CTE
from riskloom.session import scratch_path, written
from riskloom.sources.payments import clean_payments
from riskloom.vocab import BEHAV26, DEVICES, LOCATIONS, MERCHANTS


def behaviour_columns(history: DataFrame, base: int = 1,
                      default_missing_time: bool = False,
                      calendar: dict[str, Column] | None = None) -> DataFrame:
    """Name every BEHAV26 feature on a frame that already has history columns.

    ``base`` is the first category code (1 by default; 0 for bundles that
    were trained on 0-based codes). Null amounts count as 0. With
    ``default_missing_time`` a missing time gives hour 12, weekday 1, day 15
    and month 1. ``calendar`` replaces the fields taken from ``timestamp``.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    cal = calendar or calendar_columns("timestamp", default_missing=default_missing_time)
    gap = F.col("gap_hours")
    cols = {
        "f_amount": amount,
        "merchant_category_encoded": encode_vocab("merchant_category", MERCHANTS, base),
        "time_gap_from_previous_hrs": gap,
        "amount_deviation_from_avg_pct": F.col("deviation_pct"),
        "transactions_last_1hr": F.col("count_1h"),
        "transactions_last_24hr": F.col("count_24h"),
        "avg_transaction_amount": F.col("past_mean"),
        "device_id_encoded": encode_vocab("device_id", DEVICES, base),
        "location_encoded": encode_vocab("location", LOCATIONS, base),
        "most_used_device_encoded": encode_vocab("most_used_device", DEVICES, base),
        "most_used_location_encoded": encode_vocab("most_used_location", LOCATIONS, base),
        **cal,
        "log_amount": F.log1p(F.when(amount < 0, F.lit(0.0)).otherwise(amount)),
        "amount_x_time_gap": amount * (F.lit(1.0) / F.greatest(gap, F.lit(0.01))),
        "amount_x_location_changed": amount * F.col("location_changed"),
        "tx_frequency_ratio": F.col("transaction_frequency")
        / F.greatest(F.col("account_age_days"), F.lit(1.0)),
        "amount_zscore": F.col("deviation_pct") / F.lit(100.0),
    }
    out = history.withColumns(cols)
    return out.withColumns(cyclical_hour("hour"))


def feature_array(names: list[str] = BEHAV26):
    return F.array(*[F.col("f_amount" if n == "amount" else n).cast("double") for n in names])


def behaviour_frame(clean: DataFrame, base: int = 1, label: bool = False) -> DataFrame:
    """Clean payments with history features and every BEHAV26 column."""
    spec = HistorySpec(label="is_fraud" if label else None)
    return behaviour_columns(with_history(clean, spec), base)


def behaviour_features(clean: DataFrame, base: int = 1) -> DataFrame:
    """transaction_id, user_id, is_fraud, history position and the feature array."""
    frame = behaviour_frame(clean, base)
    return frame.select("transaction_id", "user_id", "is_fraud", "timestamp",
                        "transaction_frequency", "user_rows",
                        feature_array().alias("features"))


def behaviour_feature_table(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The 26 behavioural features of every clean payment, as written."""
    feats = behaviour_features(clean_payments(spark, data_dir)).select(
        "transaction_id", "user_id", "is_fraud", "features")
    return written(feats, out_dir or scratch_path(spark, "behaviour-features"))


BEHAVIOUR_CTE = HISTORY_CTE + """,
codes AS (
  SELECT *,
    COALESCE(list_position(['Grocery', 'Restaurant', 'Gas Station', 'Online Shopping',
      'Electronics', 'Pharmacy', 'Entertainment', 'Travel', 'Utilities', 'Insurance',
      'Healthcare', 'Education', 'Clothing', 'Home Improvement', 'ATM Withdrawal'],
      merchant_category), 0) AS mc,
    COALESCE(list_position(['Mobile_iOS', 'Mobile_Android', 'Desktop_Windows', 'Desktop_Mac',
      'Tablet_iOS', 'Tablet_Android', 'Web_Browser'], device_id), 0) AS dc_,
    COALESCE(list_position(['Mumbai', 'Delhi', 'Bangalore', 'Hyderabad', 'Chennai', 'Kolkata',
      'Pune', 'Ahmedabad', 'Jaipur', 'Lucknow', 'Surat', 'Chandigarh', 'Bhopal', 'Nagpur',
      'Vadodara', 'Coimbatore', 'Indore', 'Patna'], location), 0) AS lc_,
    COALESCE(list_position(['Mobile_iOS', 'Mobile_Android', 'Desktop_Windows', 'Desktop_Mac',
      'Tablet_iOS', 'Tablet_Android', 'Web_Browser'], most_used_device), 0) AS mdc,
    COALESCE(list_position(['Mumbai', 'Delhi', 'Bangalore', 'Hyderabad', 'Chennai', 'Kolkata',
      'Pune', 'Ahmedabad', 'Jaipur', 'Lucknow', 'Surat', 'Chandigarh', 'Bhopal', 'Nagpur',
      'Vadodara', 'Coimbatore', 'Indore', 'Patna'], most_used_location), 0) AS mlc,
    COALESCE(amount, 0) AS a0, hour("timestamp") AS hr
  FROM histx
),
bf AS (
  SELECT transaction_id, user_id, is_fraud, "timestamp", transaction_frequency,
    [a0, mc, gap_hours, deviation_pct, count_1h, count_24h, account_age_days, past_mean,
     transaction_frequency, dc_, lc_, mdc, mlc, location_changed, device_changed,
     hr, isodow("timestamp") - 1, day("timestamp"), month("timestamp"),
     ln(1 + greatest(a0, 0)), a0 * (1.0 / greatest(gap_hours, 0.01)), a0 * location_changed,
     transaction_frequency / greatest(account_age_days, 1.0), deviation_pct / 100.0,
     sin(2 * pi() * hr / 24.0), cos(2 * pi() * hr / 24.0)]::DOUBLE[] AS features
  FROM codes
)"""

BEHAVIOUR_FEATURE_TABLE_SQL = "WITH " + BEHAVIOUR_CTE + """
SELECT transaction_id, user_id, is_fraud, features FROM bf"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday 0), day of month, month and cyclical hour."""
    clean = clean_payments(spark, data_dir)
    cal = calendar_columns("timestamp")
    out = clean.select("transaction_id", *[c.alias(n) for n, c in cal.items()])
    return out.withColumns(cyclical_hour("hour"))


CALENDAR_FEATURES_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """
SELECT transaction_id, hour("timestamp")::INTEGER AS hour,
  (isodow("timestamp") - 1)::INTEGER AS day_of_week, day("timestamp")::INTEGER AS day_of_month,
  month("timestamp")::INTEGER AS month, sin(2 * pi() * hour("timestamp") / 24.0) AS hour_sin,
  cos(2 * pi() * hour("timestamp") / 24.0) AS hour_cos
FROM clean"""
