"""Deterministic splits, folds and samples of clean payments and users.

Selection orders rows by the seeded hash h(seed, key) within a class, ties
by key, so results do not depend on partitioning or file order. Quotas are
rounded half up in exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_hash
from riskloom.operators.ranking import hash_rank, quota_half_up
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE
from riskloom.plans.history import user_labels_of
from riskloom.plans.ingest import read_csv, write_csv
from riskloom.session import scratch_path
from riskloom.sources.payments import clean_payments

PAYMENT_OUT = ["transaction_id", "user_id", "timestamp", "amount", "merchant_category",
               "device_id", "location", "is_fraud"]


def hash_sql(seed: int, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT"


def split_by_hash(df: DataFrame, key: str, label: str, test: float = 0.20,
                  seed: int = 42) -> DataFrame:
    """Add ``split`` ('test'/'train'): the first round(test x class size)
    rows of each class in hash order are test.

    Only keys, which must be unique, are ranked: the last test key of each class tells
    the parts apart, so the rows themselves are not moved."""
    ranked = hash_rank(df.select(key, label), key, seed, by=label)
    in_test = F.col("_rank") <= quota_half_up(F.col("_size"), test)
    last = ranked.groupBy(label).agg(F.max(F.when(in_test, F.struct("_h", F.col(key).alias("_key")))).alias("_last"))
    place = F.struct(seeded_hash(seed, key).alias("_h"), F.col(key).alias("_key"))
    split = F.when(place <= F.col("_last"), F.lit("test")).otherwise(F.lit("train"))
    return df.join(F.broadcast(last), label).select(*df.columns, split.alias("split"))


def stratified_split_of(clean: DataFrame, test: float = 0.20, seed: int = 42) -> DataFrame:
    return split_by_hash(clean, "transaction_id", "is_fraud", test, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic class-preserving train/test split of clean payments."""
    s = stratified_split_of(clean_payments(spark, data_dir))
    return s.select("transaction_id", "is_fraud", "split")


STRATIFIED_SPLIT_CTE = """
ss AS (
  SELECT transaction_id, is_fraud,
    CASE WHEN row_number() OVER (PARTITION BY is_fraud ORDER BY """ + hash_sql(42, "transaction_id") + """, transaction_id)
              <= round(0.20 * count(*) OVER (PARTITION BY is_fraud)) THEN 'test' ELSE 'train' END AS split
  FROM clean
)"""

STRATIFIED_SPLIT_SQL = "WITH " + CLEAN_PAYMENTS_CTE + "," + STRATIFIED_SPLIT_CTE + """
SELECT transaction_id, is_fraud, split FROM ss"""


def user_split_of(clean: DataFrame, test: float = 0.20, seed: int = 42) -> DataFrame:
    users = user_labels_of(clean)
    s = split_by_hash(users, "user_id", "is_fraud_user", test, seed)
    return s.select("user_id", "is_fraud_user", "split")


def assert_no_overlap(splits: DataFrame, key: str) -> None:
    """Raise if any key is on both sides of a split."""
    both = splits.groupBy(key).agg(F.count_distinct("split").alias("n")).where("n > 1").count()
    if both:
        raise AssertionError(f"{both} {key} values appear in both train and test")


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users, stratified by their label, with no user on both sides."""
    s = user_split_of(clean_payments(spark, data_dir))
    assert_no_overlap(s, "user_id")
    return s


USER_SPLIT_CTE = """
ul AS (SELECT user_id, max(is_fraud)::INTEGER AS is_fraud_user FROM clean GROUP BY user_id),
us AS (
  SELECT user_id, is_fraud_user,
    CASE WHEN row_number() OVER (PARTITION BY is_fraud_user ORDER BY """ + hash_sql(42, "user_id") + """, user_id)
              <= round(0.20 * count(*) OVER (PARTITION BY is_fraud_user)) THEN 'test' ELSE 'train' END AS split
  FROM ul
)"""

USER_SPLIT_SQL = "WITH " + CLEAN_PAYMENTS_CTE + "," + USER_SPLIT_CTE + " SELECT * FROM us"


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                     by: str = "row") -> DataFrame:
    """Assign each payment (or each user) to one of k stratified folds."""
    clean = clean_payments(spark, data_dir)
    if by == "row":
        r = hash_rank(clean, "transaction_id", seed, by="is_fraud")
        return r.select("transaction_id", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")
                        .alias("fold"))
    users = hash_rank(user_labels_of(clean), "user_id", seed, by="is_fraud_user")
    folds = users.select("user_id", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold"))
    return clean.join(folds, "user_id").select("transaction_id", "fold")


STRATIFIED_FOLDS_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """
SELECT transaction_id, ((row_number() OVER (PARTITION BY is_fraud ORDER BY """ + hash_sql(42, "transaction_id") + """, transaction_id) - 1) % 5)::INTEGER AS fold
FROM clean"""


def search_sample(spark: SparkSession, data_dir: str, fraction: float = 0.15,
                  minimum: int = 1000, seed: int = 42) -> DataFrame:
    """Whole histories of a hash sample of users: 15 % with a floor of 1,000."""
    clean = clean_payments(spark, data_dir)
    users = clean.select("user_id").distinct()
    ranked = hash_rank(users, "user_id", seed)
    m = F.least(F.col("_size"), F.greatest(F.lit(minimum), quota_half_up(F.col("_size"), fraction)))
    chosen = ranked.where(F.col("_rank") <= m).select("user_id")
    return clean.join(chosen, "user_id", "left_semi").select("transaction_id", "user_id")


SEARCH_SAMPLE_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
u AS (SELECT DISTINCT user_id FROM clean),
r AS (SELECT user_id, row_number() OVER (ORDER BY """ + hash_sql(42, "user_id") + """, user_id) AS rk,
        count(*) OVER () AS n FROM u)
SELECT transaction_id, user_id FROM clean
WHERE user_id IN (SELECT user_id FROM r WHERE rk <= least(n, greatest(1000, round(0.15 * n))))"""


def class_weights_of(train: DataFrame, mult: float = 1.0, balanced: bool = False) -> DataFrame:
    """Per-class weights: negatives 1 and positives mult x N0 / max(N1, 1),
    or N / (2 x class size) when balanced. One row per class present."""
    counts = train.groupBy(F.col("is_fraud").cast("int").alias("is_fraud")).agg(
        F.count(F.lit(1)).alias("rows"))
    sizes = {r["is_fraud"]: r["rows"] for r in counts.collect()}
    n, n0, n1 = sum(sizes.values()), sizes.get(0, 0), sizes.get(1, 0)
    if balanced:
        w = F.lit(float(n)) / (2.0 * F.col("rows"))
    else:
        w = F.when(F.col("is_fraud") == 1, F.lit(mult * n0 / max(n1, 1))).otherwise(1.0)
    return counts.select("is_fraud", "rows", w.cast("double").alias("weight"))


def class_weights(spark: SparkSession, data_dir: str, mult: float = 1.0,
                  balanced: bool = False) -> DataFrame:
    """Training weights per class from the train split."""
    split = stratified_split_of(clean_payments(spark, data_dir))
    return class_weights_of(split.where(F.col("split") == "train"), mult, balanced)


CLASS_WEIGHTS_SQL = "WITH " + CLEAN_PAYMENTS_CTE + "," + STRATIFIED_SPLIT_CTE + """,
c AS (SELECT is_fraud::INTEGER AS is_fraud, count(*) AS rows FROM ss WHERE split = 'train' GROUP BY 1)
SELECT is_fraud, rows, CASE WHEN is_fraud = 1 THEN
  1.0 * COALESCE((SELECT rows FROM c WHERE is_fraud = 0), 0) / greatest((SELECT rows FROM c WHERE is_fraud = 1), 1)
  ELSE 1.0 END AS weight FROM c"""


def review_sample(clean: DataFrame, rows: int = 10000, fraud: int = 500,
                  seed: int = 42) -> DataFrame:
    """Up to ``fraud`` fraud payments filled to ``rows`` with legitimate ones,
    each class taken in hash order."""
    ranked = hash_rank(clean, "transaction_id", seed, by="is_fraud")
    classes = clean.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["is_fraud"]: r["n"] for r in classes}
    f = min(fraud, sizes.get(1, 0))
    g = min(rows - f, sizes.get(0, 0))
    keep = ((F.col("is_fraud") == 1) & (F.col("_rank") <= f)) | \
           ((F.col("is_fraud") == 0) & (F.col("_rank") <= g))
    return ranked.where(keep).select(*PAYMENT_OUT)


def review_test_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The manual review file: up to 500 fraud payments in 10,000 rows, as headered CSV."""
    sample = review_sample(clean_payments(spark, data_dir))
    path = out_dir or scratch_path(spark, "review-csv")
    write_csv(sample, path)
    return read_csv(spark, path, sample.schema)


REVIEW_TEST_FILE_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY """ + hash_sql(42, "transaction_id") + """, transaction_id) AS rk
      FROM clean),
q AS (SELECT least(500, (SELECT count(*) FROM clean WHERE is_fraud = 1)) AS f)
SELECT transaction_id, user_id, "timestamp", amount, merchant_category, device_id, location, is_fraud
FROM r, q
WHERE (is_fraud = 1 AND rk <= f)
   OR (is_fraud = 0 AND rk <= least(10000 - f, (SELECT count(*) FROM clean WHERE is_fraud = 0)))"""


def first_users_export(spark: SparkSession, data_dir: str, k: int = 2000,
                       out_dir: str | None = None) -> DataFrame:
    """Whole clean histories of the k smallest user ids, in history order, as headered CSV.

    The k users come from a top-k (bounded by k per task) and are broadcast
    to filter the payments.
    """
    clean = clean_payments(spark, data_dir)
    users = clean.select("user_id").distinct().orderBy("user_id").limit(k)
    out = clean.join(F.broadcast(users), "user_id", "left_semi").select(*PAYMENT_OUT) \
        .orderBy("user_id", "timestamp", "transaction_id")
    path = out_dir or scratch_path(spark, "first-users-csv")
    write_csv(out, path)
    return read_csv(spark, path, out.schema).orderBy("user_id", "timestamp", "transaction_id")


FIRST_USERS_EXPORT_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """
SELECT transaction_id, user_id, "timestamp", amount, merchant_category, device_id, location, is_fraud
FROM clean WHERE user_id IN (SELECT DISTINCT user_id FROM clean ORDER BY user_id LIMIT 2000)
ORDER BY user_id, "timestamp", transaction_id"""


def planted_fraud_episodes(spark: SparkSession, data_dir: str, profile: str = "v3",
                           seed: int = 42) -> DataFrame:
    """Clean payments with labelled fraud episodes planted on a user share,
    for testing detectors on cases whose answer is known."""
    from riskloom.operators.episodes import inject_fraud
    return inject_fraud(clean_payments(spark, data_dir), profile, seed).select(*PAYMENT_OUT)
