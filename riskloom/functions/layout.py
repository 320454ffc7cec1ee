"""Schema adaptation between the three input layouts.

Inputs arrive as behavioural payments, hourly ledger rows or legacy network
rows, with optional columns. These helpers branch on ``df.columns`` at plan
time, so the resulting plan has no per-row layout checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import literal_map
from riskloom.vocab import DEFAULT_DEVICE, DEFAULT_LOCATION, DEFAULT_MERCHANT, LEAKY14

# Merchant category -> ledger type when a payment has no type column.
MERCHANT_TO_TYPE = {
    "ATM Withdrawal": "CASH_OUT",
    "Online Shopping": "TRANSFER",
    "Electronics": "TRANSFER",
    "Travel": "TRANSFER",
    "Entertainment": "TRANSFER",
    "Insurance": "CASH_IN",
    "Utilities": "CASH_IN",
    "Education": "CASH_IN",
}


def canonicalize(df: DataFrame) -> DataFrame:
    """Bring any layout to the behavioural column names.

    User: ``user_id``, else the ledger payer ``nameOrig``, else 'UNKNOWN'
    (one key for the whole table, so such input is a single group). Label:
    ``is_fraud`` or ``isFraud``. The gap alias ``time_gap_from_previous_hr_pct``
    is renamed. Absent merchant, device and city get the defaults.
    """
    cols = set(df.columns)
    out = df
    if "user_id" not in cols:
        out = out.withColumn("user_id", F.col("nameOrig") if "nameOrig" in cols
                             else F.lit("UNKNOWN"))
    if "is_fraud" not in cols and "isFraud" in cols:
        out = out.withColumnRenamed("isFraud", "is_fraud")
    if "time_gap_from_previous_hr_pct" in cols and "time_gap_from_previous_hrs" not in cols:
        out = out.withColumnRenamed("time_gap_from_previous_hr_pct", "time_gap_from_previous_hrs")
    for name, default in (("merchant_category", DEFAULT_MERCHANT), ("device_id", DEFAULT_DEVICE),
                          ("location", DEFAULT_LOCATION)):
        if name not in cols:
            out = out.withColumn(name, F.lit(default))
    return out


def drop_leakage(df: DataFrame) -> DataFrame:
    """Drop whichever label-leaking balance columns are present."""
    return df.drop(*[c for c in LEAKY14 if c in df.columns])


def select_features(df: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Ordered feature projection: a missing column, NaN and +-inf become 0."""
    cols = []
    for n in names:
        if n in df.columns:
            v = F.col(n).cast("double")
            bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
            cols.append(F.when(bad, F.lit(0.0)).otherwise(v).alias(n))
        else:
            cols.append(F.lit(0.0).alias(n))
    return df.select(*keep, *cols)


def filter_class(df: DataFrame, label: int, column: str = "is_fraud") -> DataFrame:
    """Fraud-only (1) or legitimate-only (0) rows."""
    return df.where(F.col(column) == label)


def merchant_to_type(df: DataFrame) -> DataFrame:
    """Add a ledger ``type`` from the merchant category when there is none."""
    if "type" in df.columns:
        return df
    t = F.coalesce(F.try_element_at(literal_map(MERCHANT_TO_TYPE), F.col("merchant_category")),
                   F.lit("PAYMENT"))
    return df.withColumn("type", t)


def timestamp_to_step(df: DataFrame, time: str = "timestamp") -> DataFrame:
    """Add ``step``: 24 x whole days since the table's earliest time plus the
    clock hour; a missing time gives day 0, hour 12.

    The earliest time is one aggregate, applied as a literal. The step is
    not monotone in time, so never order by it.
    """
    if "step" in df.columns:
        return df
    from riskloom.operators.history import epoch_seconds
    first = df.agg(F.min(epoch_seconds(time)).alias("m")).first()["m"]
    secs = epoch_seconds(time)
    days = F.floor((secs - F.lit(first if first is not None else 0)) / F.lit(86400))
    step = F.when(F.col(time).isNull(), F.lit(12)).otherwise(days * 24 + F.hour(time))
    return df.withColumn("step", step.cast("long"))
