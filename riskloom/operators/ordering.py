"""Chronological order of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chronological(df: DataFrame, user: str = "user_id", time: str = "timestamp",
                  key: str = "transaction_id") -> DataFrame:
    """Order by user, then time (missing times last), then key.

    A range-partitioned sort: Spark samples the (user, time) keys, so a busy
    user's rows are spread over several partitions instead of one.
    """
    return df.orderBy(F.col(user), F.col(time).asc_nulls_last(), F.col(key))
