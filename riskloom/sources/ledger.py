"""Ingest of the hourly mobile-money ledger.

The ledger has no key and exact repeats are real rows, so every input row is
kept. Each row gets a stable 64-bit ``row_id`` from its position in its
source file: the file's ordinal among the input files (sorted by path) in the
high bits and the Parquet row index in the low 40 bits. Rereading the same
files gives the same ids, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.encoding import normalize_type
from riskloom.sources.tables import read_table
from riskloom.vocab import TYPE_TO_MERCHANT

LEDGER_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

ROW_INDEX_BITS = 40


MAX_BROADCAST_FILES = 100_000


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a stable row id from (file ordinal, row index within the file).

    The file table has one row per input file; it is broadcast when the
    driver's file listing shows at most ``MAX_BROADCAST_FILES`` files.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row_index"))
    files = located.select("_file").distinct()
    files = files.withColumn("_file_no", F.row_number().over(Window.orderBy("_file")) - 1)
    small = len(df.inputFiles()) <= MAX_BROADCAST_FILES
    joined = located.join(F.broadcast(files) if small else files, "_file")
    rid = F.shiftleft(F.col("_file_no").cast("long"), ROW_INDEX_BITS) + F.col("_row_index")
    return joined.withColumn("row_id", rid).drop("_file", "_file_no", "_row_index")


def ingest_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with a stable row_id and legacy type names mapped."""
    raw = read_table(spark, data_dir, "ledger_txns")
    out = with_row_id(raw).withColumn("type", normalize_type("type"))
    return out.select("row_id", *LEDGER_COLUMNS)


def ingest_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = ingest_ledger_rows(spark, data_dir)
    if out_dir:
        rows.write.mode("overwrite").parquet(out_dir)
    return rows


def ledger_as_payments(ledger: DataFrame) -> DataFrame:
    """View ledger rows in the behavioural payment layout.

    user = payer, label = isFraud, time = 2025-01-01 00:00 plus ``step``
    hours, merchant from the normalised type (default Online Shopping),
    device Mobile_iOS and city Mumbai, id 'L' + row_id.
    """
    from riskloom.functions.encoding import literal_map
    from riskloom.vocab import DEFAULT_DEVICE, DEFAULT_LOCATION, DEFAULT_MERCHANT
    merchant = F.coalesce(F.try_element_at(literal_map(TYPE_TO_MERCHANT), F.col("type")),
                          F.lit(DEFAULT_MERCHANT))
    start = F.expr("TIMESTAMP_NTZ'2025-01-01 00:00:00'")
    return ledger.select(
        F.concat(F.lit("L"), F.col("row_id").cast("string")).alias("transaction_id"),
        F.col("nameOrig").alias("user_id"),
        F.timestamp_add("HOUR", F.col("step"), start).alias("timestamp"),
        F.col("amount"),
        merchant.alias("merchant_category"),
        F.lit(DEFAULT_DEVICE).alias("device_id"),
        F.lit(DEFAULT_LOCATION).alias("location"),
        F.col("isFraud").cast("int").alias("is_fraud"),
    )
