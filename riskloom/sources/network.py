"""Ingest of the legacy network export, which merges two column dialects.

The dialect is decided per row: a first-dialect column wins when it is
present, else its second-dialect counterpart is used. Free-text times are
parsed ISO first, then day-first; when there is no text time but an hour
step, the time is 2025-01-01 00:00 plus (step - 1) hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.calendar import parse_text_time
from riskloom.sources.tables import read_table


def canonical_network(raw: DataFrame) -> DataFrame:
    start = F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'")
    from_step = F.timestamp_add("HOUR", F.col("step") - 1, start)
    event_time = F.when(F.col("time_text").isNull() & F.col("step").isNotNull(), from_step) \
        .otherwise(parse_text_time("time_text"))
    return raw.select(
        "transaction_id",
        event_time.cast("timestamp_ntz").alias("event_time"),
        F.coalesce("transaction_amount", "amount").alias("amount"),
        F.coalesce("transaction_type", "type").alias("txn_type"),
        F.col("transaction_status").alias("status"),
        F.col("device_used").alias("device"),
        F.col("network_slice_id").alias("slice"),
        F.coalesce("latency_ms", "latency").alias("latency"),
        F.coalesce("slice_bandwidth_mbps", "bandwidth").alias("bandwidth"),
    )


def ingest_network(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = canonical_network(read_table(spark, data_dir, "network_txns"))
    if out_dir:
        rows.write.mode("overwrite").parquet(out_dir)
    return rows
