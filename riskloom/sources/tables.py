"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema keeps jobs independent of file-level type
inference and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PAYMENTS_SCHEMA = (
    "transaction_id string, user_id string, timestamp timestamp_ntz, amount double, "
    "merchant_category string, device_id string, location string, is_fraud int, "
    "ingested_at timestamp_ntz"
)

LEDGER_SCHEMA = (
    "step bigint, type string, amount double, nameOrig string, oldbalanceOrg double, "
    "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, "
    "isFraud int, isFlaggedFraud int"
)

NETWORK_SCHEMA = (
    "transaction_id string, time_text string, transaction_amount double, "
    "transaction_type string, transaction_status string, device_used string, "
    "network_slice_id string, latency_ms double, slice_bandwidth_mbps double, "
    "step bigint, type string, amount double, latency double, bandwidth double"
)

UPLOADS_SCHEMA = "upload_id bigint, line_no bigint, line string"

LIVE_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"

MODEL_SCORES_SCHEMA = (
    "transaction_id string, model string, model_version string, score double, "
    "scored_at timestamp_ntz"
)

MODEL_REGISTRY_SCHEMA = (
    "model_name string, version string, role string, threshold double, "
    "feature_names array<string>, code_base int, "
    "blend_weights struct<row: double, sequence: double>, params string, "
    "metrics struct<precision: double, recall: double, f1: double, roc_auc: double, "
    "average_precision: double>, saved_at timestamp_ntz"
)

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "ledger_txns": LEDGER_SCHEMA,
    "network_txns": NETWORK_SCHEMA,
    "live_requests": LIVE_REQUESTS_SCHEMA,
    "live_feed": LIVE_REQUESTS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
