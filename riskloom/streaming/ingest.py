"""Streaming ingest of payments into the clean table (merge on read).

Each micro-batch writes its valid rows, already reduced to the latest
version per transaction_id, to its own ``epoch=<id>`` folder, and its
invalid rows to the quarantine table. A replayed micro-batch (after a
restart) overwrites exactly its own folder, so the table never holds a
batch twice. Reading the table merges all folders with the same
latest-version rule as the batch job, so corrections replace earlier
versions, redeliveries change nothing, and the result equals batch ingest
of the whole input for any batching. ``compact`` rewrites the merged table
as a new base when the number of folders grows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import scratch_path
from riskloom.sources.payments import PAYMENT_COLUMNS, latest_versions, quarantine, rejection_reason
from riskloom.streaming.sources import table_stream


def _epoch_writer(table_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.where(rejection_reason().isNull())
        latest_versions(valid).write.mode("overwrite").parquet(
            os.path.join(table_dir, f"epoch={epoch_id}"))
        quarantine(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, f"epoch={epoch_id}"))
    return write


def start_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                 available_now: bool = True):
    """Start the upserting ingest query; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(_epoch_writer(table_dir, quarantine_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current clean table: all epoch folders merged by latest version."""
    deltas = spark.read.parquet(table_dir).select(*PAYMENT_COLUMNS)
    return latest_versions(deltas)


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    read_clean_table(spark, table_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "epoch=-1"))


def stream_ingest_payments(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Ingest the payments feed as a stream and return the resulting table."""
    root = out_dir or scratch_path(spark, "stream-ingest")
    q = start_ingest(table_stream(spark, data_dir, "payments"), os.path.join(root, "table"),
                     os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return read_clean_table(spark, os.path.join(root, "table"))


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "quarantine")).drop("epoch")
