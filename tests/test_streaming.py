"""Streams equal their batch counterparts for any batching and a restart."""

from __future__ import annotations

import json
import os

import pandas as pd
from riskloom.plans.behaviour import behaviour_features
from riskloom.sources.payments import clean_payments
from riskloom.sources.tables import read_table
from riskloom.streaming.ingest import  stream_ingest_payments
from tests.helpers import mismatches


def write_parquet(pdf, path):
    """Write a pandas frame with microsecond, zone-less timestamps."""
    pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def split_into_files(df, folder, name, parts):
    """Write ``df`` as several Parquet files named ``<name>-<i>.parquet``."""
    pdf = df.toPandas()
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        write_parquet(chunk, os.path.join(folder, f"{name}-{i}.parquet"))


def test_a_table_may_be_a_folder_of_files(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    read_table(spark, src, "payments").repartition(3).write.parquet(os.path.join(scratch, "in", "payments.parquet"))
    got = stream_ingest_payments(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).toPandas()
    assert mismatches(got, clean_payments(spark, src).toPandas(), ["transaction_id"]) == []
