"""Legacy network export jobs: dialect reconciliation and the ten features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.calendar import calendar_columns
from riskloom.session import scratch_path, written
from riskloom.sources.network import canonical_network
from riskloom.sources.tables import read_table


def ingest_network(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one canonical row per export row, dialect decided row by row."""
    return written(canonical_network(read_table(spark, data_dir, "network_txns")),
                   out_dir or scratch_path(spark, "network"))


NETWORK_ROWS_CTE = """
nw AS (
  SELECT transaction_id,
    CASE WHEN time_text IS NULL AND step IS NOT NULL
         THEN TIMESTAMP '2025-01-01 00:00:00' + (step - 1) * INTERVAL 1 HOUR
         ELSE COALESCE(try_strptime(time_text, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(time_text, '%d/%m/%Y %H:%M')) END AS event_time,
    COALESCE(transaction_amount, amount) AS amount,
    COALESCE(transaction_type, type) AS txn_type,
    transaction_status AS status, device_used AS device, network_slice_id AS slice,
    COALESCE(latency_ms, latency) AS latency,
    COALESCE(slice_bandwidth_mbps, bandwidth) AS bandwidth
  FROM network_txns
)"""

INGEST_NETWORK_SQL = "WITH " + NETWORK_ROWS_CTE + " SELECT * FROM nw"


def network_features(rows: DataFrame) -> DataFrame:
    """The ten network features of canonical rows, as a double array."""
    t, s, d, sl = F.col("txn_type"), F.col("status"), F.col("device"), F.col("slice")
    type_code = (F.when(t.isin("Deposit", "CASH_IN"), 0)
                 .when(t.isin("Withdrawal", "CASH_OUT", "DEBIT"), 1)
                 .when(t.isin("Payment", "PAYMENT"), 3).otherwise(2))
    status_code = F.when(s.isin("Failed", "Rejected"), 0).otherwise(1)
    device_code = F.when(d.isin("Desktop", "ATM"), 1).when(d == "Tablet", 2).otherwise(0)
    digits = F.regexp_extract(sl, r"(\d+)", 1)
    slice_num = (F.when(digits != "", digits.cast("double"))
                 .when(sl == "eMBB", 1).when(sl == "URLLC", 2).when(sl == "mMTC", 3)
                 .otherwise(1))
    cal = calendar_columns("event_time", default_missing=True)
    feats = [
        F.coalesce(F.col("amount"), F.lit(500.0)),
        F.coalesce(F.col("latency"), F.lit(80.0)),
        F.coalesce(F.col("bandwidth"), F.lit(400.0)),
        type_code, status_code, device_code, slice_num,
        cal["hour"], cal["day_of_week"], cal["day_of_month"],
    ]
    return rows.select("transaction_id", F.array(*[f.cast("double") for f in feats])
                       .alias("features"))


def network_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten network-layout features for every row of the legacy export."""
    return network_features(canonical_network(read_table(spark, data_dir, "network_txns")))


NETWORK_FEATURE_TABLE_SQL = "WITH " + NETWORK_ROWS_CTE + """
SELECT transaction_id, [COALESCE(amount, 500), COALESCE(latency, 80), COALESCE(bandwidth, 400),
  CASE WHEN txn_type IN ('Deposit', 'CASH_IN') THEN 0
       WHEN txn_type IN ('Withdrawal', 'CASH_OUT', 'DEBIT') THEN 1
       WHEN txn_type IN ('Payment', 'PAYMENT') THEN 3 ELSE 2 END,
  CASE WHEN status IN ('Failed', 'Rejected') THEN 0 ELSE 1 END,
  CASE WHEN device IN ('Desktop', 'ATM') THEN 1 WHEN device = 'Tablet' THEN 2 ELSE 0 END,
  CASE WHEN regexp_extract(slice, '(\\d+)', 1) <> '' THEN regexp_extract(slice, '(\\d+)', 1)::DOUBLE
       WHEN slice = 'eMBB' THEN 1 WHEN slice = 'URLLC' THEN 2 WHEN slice = 'mMTC' THEN 3 ELSE 1 END,
  COALESCE(hour(event_time), 12), COALESCE(isodow(event_time) - 1, 1),
  COALESCE(day(event_time), 15)]::DOUBLE[] AS features
FROM nw"""
