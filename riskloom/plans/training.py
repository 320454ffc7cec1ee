"""Training-set preparation: scaled splits, class weights and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.scaling import (
    fit_robust, fit_standard, save_scaler, scale_array, scale_windows,
)
from riskloom.plans.behaviour import BEHAVIOUR_CTE, behaviour_features
from riskloom.plans.sampling import (
    STRATIFIED_SPLIT_CTE, USER_SPLIT_CTE, class_weights_of, stratified_split_of, user_split_of,
)
from riskloom.plans.sequences import TRAINING_WINDOWS_CTE, training_windows_of
from riskloom.session import materialize, scratch_path
from riskloom.sources.payments import clean_payments
from riskloom.vocab import BEHAV26

WIDTH = len(BEHAV26)


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """BEHAV26 features of clean payments with the stratified split attached."""
    feats = behaviour_features(clean_payments(spark, data_dir)).select("transaction_id", "is_fraud", "features")
    return materialize(stratified_split_of(feats))


def standard_scale(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Standard-scale BEHAV26 with train-only mean and population deviation."""
    df = split_features(spark, data_dir)
    stats = fit_standard(df.where(F.col("split") == "train"), WIDTH)
    save_scaler(spark, stats, stats_dir or scratch_path(spark, "scaler"))
    return df.select("transaction_id", "split", scale_array(F.col("features"), stats)
                     .alias("features"))


SPLIT_FEATURES_CTE = BEHAVIOUR_CTE + "," + STRATIFIED_SPLIT_CTE.replace("FROM clean", "FROM clean") + """,
sf AS (SELECT bf.transaction_id, bf.is_fraud, ss.split, bf.features FROM bf JOIN ss USING (transaction_id)),
x AS (SELECT transaction_id, split, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM sf)"""

STANDARD_SCALE_SQL = "WITH " + SPLIT_FEATURES_CTE + """,
st AS (SELECT i, avg(v) AS m, stddev_pop(v) AS s FROM x WHERE split = 'train' GROUP BY i)
SELECT transaction_id, split,
  list((v - m) / CASE WHEN s = 0 OR s IS NULL THEN 1 ELSE s END ORDER BY i) AS features
FROM x JOIN st USING (i) GROUP BY transaction_id, split"""


def robust_scale(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Robust-scale BEHAV26 with train-only median and interquartile range."""
    df = split_features(spark, data_dir)
    stats = fit_robust(df.where(F.col("split") == "train"), WIDTH)
    save_scaler(spark, stats, stats_dir or scratch_path(spark, "scaler"))
    return df.select("transaction_id", "split", scale_array(F.col("features"), stats)
                     .alias("features"))


ROBUST_SCALE_SQL = "WITH " + SPLIT_FEATURES_CTE + """,
st AS (SELECT i, quantile_cont(v, 0.5) AS m,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS s FROM x WHERE split = 'train' GROUP BY i)
SELECT transaction_id, split,
  list((v - m) / CASE WHEN s = 0 OR s IS NULL THEN 1 ELSE s END ORDER BY i) AS features
FROM x JOIN st USING (i) GROUP BY transaction_id, split"""


def training_set_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       stats_dir: str | None = None) -> DataFrame:
    """Split, standard-scale, weight and store train and test together.

    The store is written partitioned by split and read back; with no
    ``out_dir`` it goes to a fresh folder under the checkpoint directory.
    """
    df = split_features(spark, data_dir)
    train = df.where(F.col("split") == "train")
    stats = fit_standard(train, WIDTH)
    weights = class_weights_of(train).select("is_fraud", "weight")
    out = df.join(F.broadcast(weights), "is_fraud", "left").select(
        "transaction_id", "split", F.col("is_fraud").cast("int").alias("is_fraud"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"),
        scale_array(F.col("features"), stats).alias("features"))
    path = out_dir or scratch_path(spark, "training-store")
    out.write.mode("overwrite").partitionBy("split").parquet(path)
    save_scaler(spark, stats, stats_dir or scratch_path(spark, "scaler"))
    back = spark.read.parquet(path)
    return back.select("transaction_id", "split", "is_fraud", "weight", "features")


TRAINING_SET_STORE_SQL = "WITH " + SPLIT_FEATURES_CTE + """,
st AS (SELECT i, avg(v) AS m, stddev_pop(v) AS s FROM x WHERE split = 'train' GROUP BY i),
sc AS (SELECT transaction_id, split,
         list((v - m) / CASE WHEN s = 0 OR s IS NULL THEN 1 ELSE s END ORDER BY i) AS features
       FROM x JOIN st USING (i) GROUP BY transaction_id, split),
cw AS (SELECT is_fraud, count(*) AS n FROM sf WHERE split = 'train' GROUP BY is_fraud),
w AS (SELECT is_fraud, CASE WHEN is_fraud = 1 THEN
        1.0 * COALESCE((SELECT n FROM cw WHERE is_fraud = 0), 0) / greatest((SELECT n FROM cw WHERE is_fraud = 1), 1)
        ELSE 1.0 END AS weight FROM cw)
SELECT sc.transaction_id, sc.split, sf.is_fraud::INTEGER AS is_fraud, COALESCE(w.weight, 1.0) AS weight,
  sc.features
FROM sc JOIN sf USING (transaction_id) LEFT JOIN w USING (is_fraud)"""


def scale_sequences(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Robust-scale training windows with statistics of the training users'
    windows (all 15 positions, padding included)."""
    clean = clean_payments(spark, data_dir)
    windows = training_windows_of(clean)
    users = user_split_of(clean).select("user_id", "split")
    w = materialize(windows.join(users, "user_id"))
    stats = fit_robust(w.where(F.col("split") == "train"), WIDTH, col="seq", nested=True)
    save_scaler(spark, stats, stats_dir or scratch_path(spark, "scaler"))
    return w.select("end_transaction_id", "split", scale_windows(F.col("seq"), stats).alias("seq"),
                    "is_fraud")


SCALE_SEQUENCES_SQL = "WITH " + TRAINING_WINDOWS_CTE + "," + USER_SPLIT_CTE + """,
tws AS (SELECT tw.*, us.split FROM tw JOIN us USING (user_id)),
x AS (SELECT end_transaction_id, split, unnest(flatten(seq)) AS v,
        generate_subscripts(flatten(seq), 1) AS k FROM tws),
st AS (SELECT (k - 1) % 26 AS f, quantile_cont(v, 0.5) AS m,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS s
       FROM x WHERE split = 'train' GROUP BY 1),
y AS (SELECT end_transaction_id, split, (k - 1) // 26 AS r, (k - 1) % 26 AS f,
        (v - m) / CASE WHEN s = 0 OR s IS NULL THEN 1 ELSE s END AS z
      FROM x JOIN st ON st.f = (x.k - 1) % 26),
rows_ AS (SELECT end_transaction_id, split, r, list(z ORDER BY f) AS row_ FROM y GROUP BY ALL)
SELECT end_transaction_id, split, list(row_ ORDER BY r) AS seq, tws.is_fraud
FROM rows_ JOIN tws USING (end_transaction_id, split) GROUP BY end_transaction_id, split, tws.is_fraud"""
