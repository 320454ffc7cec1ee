"""Profiling jobs over raw and clean payments and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling as P
from riskloom.plans.behaviour import behaviour_frame
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE
from riskloom.plans.ledger import LEDGER_ROWS_CTE
from riskloom.sources.ledger import ingest_ledger_rows
from riskloom.sources.payments import PAYMENT_COLUMNS, clean_payments
from riskloom.sources.tables import read_table
from riskloom.vocab import BEHAV26

BOTH_CTE = CLEAN_PAYMENTS_CTE + "," + LEDGER_ROWS_CTE


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values per column of raw payments, in table order."""
    return P.null_profile(read_table(spark, data_dir, "payments"))


NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c == "amount" else "") + ") AS missing FROM payments"
    for i, c in enumerate(PAYMENT_COLUMNS)) + ")"
NULL_PROFILE_SQL = ("SELECT column_name, rows, missing, CASE WHEN rows = 0 THEN 0.0 ELSE "
                    "100.0 * missing / rows END AS missing_pct FROM (" + NULL_PROFILE_SQL
                    + ") ORDER BY pos")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label with share and legitimate-to-fraud ratio, both datasets."""
    pay = P.class_balance(clean_payments(spark, data_dir), "is_fraud", "payments")
    led = P.class_balance(ingest_ledger_rows(spark, data_dir), "isFraud", "ledger")
    return pay.unionByName(led)


CLASS_BALANCE_SQL = "WITH " + BOTH_CTE + """,
c AS (SELECT 'payments' AS dataset, is_fraud::INTEGER AS label, count(*) AS rows FROM clean GROUP BY 2
      UNION ALL
      SELECT 'ledger', isFraud::INTEGER, count(*) FROM lg GROUP BY 2)
SELECT dataset, label, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY dataset) AS share_pct,
  CASE WHEN COALESCE(sum(rows) FILTER (WHERE label = 1) OVER (PARTITION BY dataset), 0) = 0 THEN NULL
       ELSE COALESCE(sum(rows) FILTER (WHERE label = 0) OVER (PARTITION BY dataset), 0)::DOUBLE
            / sum(rows) FILTER (WHERE label = 1) OVER (PARTITION BY dataset) END AS legit_per_fraud
FROM c"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of merchant categories as stored, most frequent first."""
    return P.value_counts(clean_payments(spark, data_dir), "merchant_category")


VALUE_COUNTS_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """
SELECT merchant_category, count(*) AS count FROM clean WHERE merchant_category IS NOT NULL
GROUP BY 1 ORDER BY count DESC, merchant_category"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud % per ledger type and per payment merchant category."""
    led = P.fraud_rate_by(ingest_ledger_rows(spark, data_dir), "type", "isFraud", "type")
    pay = P.fraud_rate_by(clean_payments(spark, data_dir), "merchant_category", "is_fraud",
                          "merchant")
    return led.unionByName(pay).orderBy("dimension", F.col("fraud_pct").desc(), "value")


FRAUD_RATE_BY_CATEGORY_SQL = "WITH " + BOTH_CTE + """
SELECT 'type' AS dimension, type AS value, count(*) AS rows, 100.0 * avg(isFraud) AS fraud_pct
FROM lg GROUP BY type
UNION ALL
SELECT 'merchant', merchant_category, count(*), 100.0 * avg(is_fraud) FROM clean
GROUP BY merchant_category"""


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50,
                     cap: float = 1_000_000.0) -> DataFrame:
    """Per-class histogram of capped ledger amounts in equal-width bins.

    Bin edges come from each class's own min and max (a two-row statistics
    table, broadcast); bins are left-closed and the max falls in the last.
    """
    led = ingest_ledger_rows(spark, data_dir).where(F.col("amount").isNotNull())
    capped = led.select("isFraud", F.least(F.col("amount"), F.lit(cap)).alias("a"))
    rng = capped.groupBy("isFraud").agg(F.min("a").alias("lo"), F.max("a").alias("hi"))
    j = capped.join(F.broadcast(rng), "isFraud")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("a") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counts = j.groupBy("isFraud", b.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("isFraud").cast("int").alias("isFraud"), "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        "count")


AMOUNT_HISTOGRAM_SQL = "WITH " + LEDGER_ROWS_CTE + """,
c AS (SELECT isFraud, least(amount, 1000000.0) AS a FROM lg WHERE amount IS NOT NULL),
r AS (SELECT isFraud, min(a) AS lo, max(a) AS hi FROM c GROUP BY isFraud),
b AS (SELECT c.isFraud, lo, hi, (hi - lo) / 50.0 AS w,
        CASE WHEN hi = lo THEN 0 ELSE least(floor((a - lo) / ((hi - lo) / 50.0)), 49) END::INTEGER AS bin
      FROM c JOIN r USING (isFraud))
SELECT isFraud::INTEGER AS isFraud, bin, lo + bin * w AS lower,
  CASE WHEN hi = lo THEN hi ELSE lo + (bin + 1) * w END AS upper, count(*) AS count
FROM b GROUP BY isFraud, bin, lo, hi, w"""

CORR_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                "newbalanceDest", "isFraud"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of ledger amount, the four balances and the label."""
    led = ingest_ledger_rows(spark, data_dir).where(F.col("amount").isNotNull())
    return P.correlation_matrix(led, CORR_COLUMNS)


CORRELATION_MATRIX_SQL = "WITH " + LEDGER_ROWS_CTE + ", d AS (SELECT * FROM lg WHERE amount IS NOT NULL) " + \
    " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN regr_sxx(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE) * "
        f"regr_syy(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE) = 0 THEN NULL ELSE "
        f"regr_sxy(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE) / sqrt(regr_sxx(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE) * "
        f"regr_syy(\"{a}\"::DOUBLE, \"{b}\"::DOUBLE)) END AS corr FROM d"
        for a in CORR_COLUMNS for b in CORR_COLUMNS)


def fraud_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud ledger rows per hour step (steps without fraud omitted)."""
    led = ingest_ledger_rows(spark, data_dir)
    return led.where(F.col("isFraud") == 1).groupBy("step").agg(
        F.count(F.lit(1)).alias("fraud_rows"))


FRAUD_TIMELINE_SQL = "WITH " + LEDGER_ROWS_CTE + """
SELECT step, count(*) AS fraud_rows FROM lg WHERE isFraud = 1 GROUP BY step"""


def dataset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, fraud count and amount range of the payments and ledger tables."""
    def one(df: DataFrame, label: str, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("fraud_rows"),
            F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"),
            F.avg("amount").alias("amount_mean"),
        ).select(F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns"),
                 "fraud_rows",
                 F.when(F.col("rows") == 0, F.lit(0.0))
                 .otherwise(F.lit(100.0) * F.col("fraud_rows") / F.col("rows")).alias("fraud_pct"),
                 "amount_min", "amount_max", "amount_mean")
    pay = one(clean_payments(spark, data_dir), "is_fraud", "payments")
    led = one(ingest_ledger_rows(spark, data_dir), "isFraud", "ledger")
    return pay.unionByName(led)


DATASET_COMPARISON_SQL = "WITH " + BOTH_CTE + """
SELECT 'payments' AS dataset, count(*) AS rows, 9 AS columns,
  sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END)::BIGINT AS fraud_rows,
  100.0 * sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_pct,
  min(amount) AS amount_min, max(amount) AS amount_max, avg(amount) AS amount_mean FROM clean
UNION ALL
SELECT 'ledger', count(*), 12, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END)::BIGINT,
  100.0 * sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / count(*),
  min(amount), max(amount), avg(amount) FROM lg"""


def class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each BEHAV26 feature per class, with % difference and ratio."""
    frame = behaviour_frame(clean_payments(spark, data_dir))
    name = {n: ("f_amount" if n == "amount" else n) for n in BEHAV26}
    aggs = []
    for i, n in enumerate(BEHAV26):
        v = F.col(name[n]).cast("double")
        aggs += [F.avg(F.when(F.col("is_fraud") == 0, v)).alias(f"l{i}"),
                 F.avg(F.when(F.col("is_fraud") == 1, v)).alias(f"f{i}")]
    row = frame.agg(*aggs)
    items = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("feature"),
                               F.col(f"l{i}").alias("legit_mean"),
                               F.col(f"f{i}").alias("fraud_mean"))
                      for i, n in enumerate(BEHAV26)])
    long = row.select(F.explode(items).alias("s")).select("s.*")
    lm, fm = F.col("legit_mean"), F.col("fraud_mean")
    bad = lm.isNull() | fm.isNull() | (lm == 0)
    return long.select(
        "feature", "legit_mean", "fraud_mean",
        F.when(bad, F.lit(None).cast("double")).otherwise(F.lit(100.0) * (fm - lm) / lm)
        .alias("diff_pct"),
        F.when(bad, F.lit(None).cast("double")).otherwise(fm / lm).alias("ratio"),
        "pos").orderBy("pos").drop("pos")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant category's share of rows within each class, ranked."""
    return P.category_share(clean_payments(spark, data_dir), "merchant_category", "is_fraud")


CATEGORY_SHARE_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
c AS (SELECT is_fraud, merchant_category, count(*) AS rows FROM clean GROUP BY ALL)
SELECT is_fraud::INTEGER AS is_fraud, merchant_category, rows,
  100.0 * rows / sum(rows) OVER (PARTITION BY is_fraud) AS share_pct,
  dense_rank() OVER (PARTITION BY is_fraud ORDER BY rows DESC)::INTEGER AS rank
FROM c"""


def _class_contrast_sql() -> str:
    from riskloom.plans.behaviour import BEHAVIOUR_CTE
    names = "[" + ", ".join(f"'{n}'" for n in BEHAV26) + "]"
    return "WITH " + BEHAVIOUR_CTE + """,
x AS (SELECT is_fraud, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM bf),
m AS (SELECT i, avg(v) FILTER (WHERE is_fraud = 0) AS lm, avg(v) FILTER (WHERE is_fraud = 1) AS fm
      FROM x GROUP BY i)
SELECT """ + names + """[i] AS feature, lm AS legit_mean, fm AS fraud_mean,
  CASE WHEN lm IS NULL OR fm IS NULL OR lm = 0 THEN NULL ELSE 100.0 * (fm - lm) / lm END AS diff_pct,
  CASE WHEN lm IS NULL OR fm IS NULL OR lm = 0 THEN NULL ELSE fm / lm END AS ratio
FROM m ORDER BY i"""


CLASS_CONTRAST_SQL = _class_contrast_sql()
