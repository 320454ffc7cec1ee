"""Model scores and the model registry.

A (transaction, model) pair may be scored more than once; the latest score
wins (by scored_at, ties by the greater model_version). NaN scores count as
missing. Grouping by transaction keeps the scores partitioned the same way
as the clean payment table, so joining the two needs no further shuffle of
the larger side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.payments import clean_payments
from riskloom.sources.tables import read_table

MODELS = ("row", "sequence")


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def latest_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (transaction_id, model): the latest score (NaN as null)."""
    raw = read_table(spark, data_dir, "model_scores")
    return latest_long(raw)


def latest_long(raw: DataFrame) -> DataFrame:
    order = F.struct("scored_at", "model_version")
    picked = raw.groupBy("transaction_id", "model").agg(
        F.max_by(F.struct("score", "model_version", "scored_at"), order).alias("_v"))
    return picked.select("transaction_id", "model", F.col("_v.model_version").alias("model_version"),
                         nan_to_null(F.col("_v.score")).alias("score"),
                         F.col("_v.scored_at").alias("scored_at"))


def latest_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction with a row or sequence score row (full outer)."""
    raw = read_table(spark, data_dir, "model_scores").where(F.col("model").isin(*MODELS))
    aggs = []
    for m, name in (("row", "row_score"), ("sequence", "seq_score")):
        order = F.when(F.col("model") == m, F.struct("scored_at", "model_version"))
        aggs.append(F.max_by(F.col("score"), order).alias(name))
    wide = raw.groupBy("transaction_id").agg(*aggs)
    return wide.select("transaction_id", nan_to_null(F.col("row_score")).alias("row_score"),
                       nan_to_null(F.col("seq_score")).alias("seq_score"))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(transaction_id, model, score, is_fraud): latest non-null scores with labels."""
    scores = latest_scores_long(spark, data_dir).where(F.col("score").isNotNull())
    labels = clean_payments(spark, data_dir).select("transaction_id", "is_fraud")
    return scores.join(labels, "transaction_id").select("transaction_id", "model", "score",
                                                        "is_fraud")


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


# Latest non-null score per (transaction, model) with labels, in DuckDB SQL,
# for the reference statements of the metric jobs.
SCORED_ROWS_SQL_CTE = """
ls AS (
  SELECT transaction_id, model, model_version,
    CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model
                                     ORDER BY scored_at DESC, model_version DESC) AS _rk
        FROM model_scores) WHERE _rk = 1
),
sr AS (
  SELECT ls.transaction_id, ls.model, ls.score, clean.is_fraud
  FROM ls JOIN clean USING (transaction_id) WHERE ls.score IS NOT NULL
)"""
