"""Ingest of behavioural payments: validation, quarantine and deduplication.

The raw feed holds one row per delivered version of a transaction: exact
redeliveries, later corrections of the same ``transaction_id`` and a few
invalid rows. The clean table keeps, for every transaction, the valid version
with the latest ``ingested_at``. Invalid rows go to a quarantine table with a
reason. The result does not depend on file order, partitioning or batching,
so reloading the same input gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import scratch_path, written
from riskloom.sources.tables import read_table

PAYMENT_COLUMNS = [
    "transaction_id", "user_id", "timestamp", "amount", "merchant_category",
    "device_id", "location", "is_fraud", "ingested_at",
]


def rejection_reason() -> Column:
    """Why a raw payment row cannot enter the clean table (null if valid)."""
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
        .when(F.col("ingested_at").isNull(), F.lit("missing ingested_at"))
        .when(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False)),
              F.lit("is_fraud not 0 or 1"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with the reason they were set aside."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per transaction_id: the version with the latest ingested_at.

    A grouped ``max_by`` per column, so columns a job never uses are pruned from
    the scan. Few transactions have a second version, so rows are shuffled as they
    are: aggregating before the shuffle as well would sort all of them twice. Rows
    equal in (transaction_id, ingested_at) are copies of one delivery, so every
    column comes from the same version.
    """
    others = [c for c in PAYMENT_COLUMNS if c not in ("transaction_id", "ingested_at")]
    picked = valid.repartition("transaction_id").groupBy("transaction_id").agg(
        *[F.max_by(F.col(c), F.col("ingested_at")).alias(c) for c in others],
        F.max("ingested_at").alias("ingested_at"))
    return picked.select(*PAYMENT_COLUMNS)


def clean_payments_from(raw: DataFrame) -> DataFrame:
    """The clean payment table derived from raw payment rows."""
    valid = raw.where(rejection_reason().isNull())
    return latest_versions(valid)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw payments from ``data_dir`` and return the clean table."""
    return clean_payments_from(read_table(spark, data_dir, "payments"))


def ingest_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Write the clean table and the quarantined rows with their reasons.

    Both go to fresh folders under the checkpoint folder unless named. A rerun over
    the same input replaces the previous tables with identical content.
    """
    raw = read_table(spark, data_dir, "payments")
    written(quarantine(raw), quarantine_dir or scratch_path(spark, "payments-quarantine"))
    return written(clean_payments_from(raw), out_dir or scratch_path(spark, "payments"))
