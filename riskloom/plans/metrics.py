"""Evaluation jobs over stored model scores.

Scored rows are the latest non-null score per (transaction, model) joined to
the clean payment label. Each job evaluates every model found in the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE
from riskloom.session import materialize, scratch_path, written
from riskloom.sources.payments import clean_payments
from riskloom.sources.scores import SCORED_ROWS_SQL_CTE, latest_scores_wide, scored_rows

SCORED_CTE = CLEAN_PAYMENTS_CTE + "," + SCORED_ROWS_SQL_CTE


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.50) -> DataFrame:
    """Confusion counts and ratios per model at one threshold."""
    return M.confusion_metrics(scored_rows(spark, data_dir), threshold)


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END"


CONFUSION_METRICS_SQL = "WITH " + SCORED_CTE + """,
c AS (
  SELECT model,
    count(*) FILTER (WHERE score >= 0.5 AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE score >= 0.5 AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND is_fraud = 1) AS fn,
    count(*) FILTER (WHERE score < 0.5 AND is_fraud <> 1) AS tn
  FROM sr GROUP BY model
),
r AS (
  SELECT *, """ + _ratio_sql("tp", "tp + fp") + """ AS precision,
    """ + _ratio_sql("tp", "tp + fn") + """ AS recall,
    """ + _ratio_sql("fp", "fp + tn") + """ AS fpr,
    """ + _ratio_sql("tp + tn", "tp + fp + fn + tn") + """ AS accuracy
  FROM c
)
SELECT model, tp, fp, fn, tn, precision, recall,
  """ + _ratio_sql("2 * precision * recall", "precision + recall") + """ AS f1, fpr, accuracy
FROM r"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion metrics of each model at 0.05, 0.10, ..., 0.95."""
    return M.threshold_sweep(scored_rows(spark, data_dir))


SWEEP_CTE = """
g AS (SELECT (i * 0.05)::DECIMAL(4,2)::DOUBLE AS threshold FROM range(1, 20) t(i)),
sw AS (
  SELECT model, threshold,
    count(*) FILTER (WHERE score >= threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE score >= threshold AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score < threshold AND is_fraud = 1) AS fn,
    count(*) FILTER (WHERE score < threshold AND is_fraud <> 1) AS tn
  FROM sr, g GROUP BY model, threshold
),
swr AS (
  SELECT *, """ + _ratio_sql("tp", "tp + fp") + """ AS precision,
    """ + _ratio_sql("tp", "tp + fn") + """ AS recall FROM sw
),
swf AS (
  SELECT *, """ + _ratio_sql("2 * precision * recall", "precision + recall") + """ AS f1
  FROM swr WHERE tp + fp > 0
)"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + "," + SWEEP_CTE + """
SELECT model, threshold, tp, fp, fn, tn, precision, recall, f1 FROM swf"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of each model."""
    return M.pr_curve(scored_rows(spark, data_dir))


CURVE_CTE = """
ds AS (
  SELECT model, score, count(*) FILTER (WHERE is_fraud = 1) AS pos,
         count(*) FILTER (WHERE is_fraud <> 1) AS neg
  FROM sr GROUP BY model, score
),
cv AS (
  SELECT model, score AS threshold, pos, neg,
    sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
    sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM ds
),
cvr AS (
  SELECT *, """ + _ratio_sql("tp", "tp + fp") + """ AS precision,
    """ + _ratio_sql("tp", "P") + """ AS recall FROM cv
),
cvf AS (
  SELECT *, """ + _ratio_sql("2 * precision * recall", "precision + recall") + """ AS f1 FROM cvr
)"""

PR_CURVE_SQL = "WITH " + SCORED_CTE + "," + CURVE_CTE + """
SELECT model, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision, recall FROM cvf"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (the reported PR-AUC) per model."""
    return M.average_precision(scored_rows(spark, data_dir))


AVERAGE_PRECISION_SQL = "WITH " + SCORED_CTE + "," + CURVE_CTE + """
SELECT model, COALESCE(sum(""" + _ratio_sql("pos", "P") + """ * precision), 0.0) AS average_precision
FROM cvf GROUP BY model"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, tied scores counting half."""
    return M.roc_auc(scored_rows(spark, data_dir))


ROC_AUC_SQL = "WITH " + SCORED_CTE + "," + CURVE_CTE + """
SELECT model, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
  ELSE sum(pos * (N - fp + 0.5 * neg)) / (max(P)::DOUBLE * max(N)::DOUBLE) END AS roc_auc
FROM cvf GROUP BY model"""


def best_f1_threshold(spark: SparkSession, data_dir: str, floor: float | None = None) -> DataFrame:
    """Max-F1 threshold per model, optionally raised to a floor."""
    return M.best_f1_threshold(scored_rows(spark, data_dir), floor)


BEST_F1_CTE = """
bt AS (
  SELECT m.model, CASE WHEN b.f1 > 0 THEN b.threshold ELSE 0.5 END AS threshold
  FROM (SELECT DISTINCT model FROM sr) m LEFT JOIN (
    SELECT model, arg_min(threshold, (-f1, threshold)) AS threshold, max(f1) AS f1
    FROM cvf GROUP BY model) b USING (model)
),
bm AS (
  SELECT bt.model, bt.threshold,
    count(*) FILTER (WHERE score >= bt.threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE score >= bt.threshold AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score < bt.threshold AND is_fraud = 1) AS fn
  FROM bt JOIN sr USING (model) GROUP BY bt.model, bt.threshold
),
bmr AS (
  SELECT model, threshold, """ + _ratio_sql("tp", "tp + fp") + """ AS precision,
    """ + _ratio_sql("tp", "tp + fn") + """ AS recall FROM bm
)"""

BEST_F1_THRESHOLD_SQL = "WITH " + SCORED_CTE + "," + CURVE_CTE + "," + BEST_F1_CTE + """
SELECT model, threshold, precision, recall,
  """ + _ratio_sql("2 * precision * recall", "precision + recall") + """ AS f1 FROM bmr"""


def precision_target_threshold(spark: SparkSession, data_dir: str, target: float = 0.60,
                               min_recall: float = 0.25, relax: bool = True) -> DataFrame:
    """Highest-recall threshold meeting a precision target, with fallbacks."""
    return M.precision_target_threshold(scored_rows(spark, data_dir), target, min_recall, relax)


PRECISION_TARGET_THRESHOLD_SQL = "WITH " + SCORED_CTE + "," + CURVE_CTE + "," + BEST_F1_CTE + """,
ta AS (SELECT model, arg_min({'t': threshold, 'p': precision, 'r': recall}, (-recall, threshold)) AS a
       FROM cvf WHERE precision >= 0.6 AND recall >= 0.25 GROUP BY model),
tb AS (SELECT model, arg_min({'t': threshold, 'p': precision, 'r': recall}, (-recall, threshold)) AS b
       FROM cvf WHERE precision >= 0.6 GROUP BY model)
SELECT bmr.model,
  COALESCE(ta.a.t, tb.b.t, bmr.threshold) AS threshold,
  COALESCE(ta.a.p, tb.b.p, bmr.precision) AS precision,
  COALESCE(ta.a.r, tb.b.r, bmr.recall) AS recall,
  CASE WHEN ta.a IS NOT NULL THEN 'target' WHEN tb.b IS NOT NULL THEN 'relaxed' ELSE 'best_f1' END AS rule
FROM bmr LEFT JOIN ta USING (model) LEFT JOIN tb USING (model)"""


def grid_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """First best-F1 threshold on the 0.30..0.90 grid by 0.01."""
    return M.grid_f1_threshold(scored_rows(spark, data_dir))


GRID_F1_THRESHOLD_SQL = "WITH " + SCORED_CTE + """,
g AS (SELECT (i * 0.01)::DECIMAL(4,2)::DOUBLE AS threshold FROM range(30, 91) t(i)),
c AS (
  SELECT model, threshold,
    count(*) FILTER (WHERE score >= threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE score >= threshold AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score < threshold AND is_fraud = 1) AS fn
  FROM sr, g GROUP BY model, threshold
),
r AS (SELECT *, """ + _ratio_sql("tp", "tp + fp") + """ AS p, """ + _ratio_sql("tp", "tp + fn") + """ AS rc FROM c),
f AS (SELECT model, threshold, """ + _ratio_sql("2 * p * rc", "p + rc") + """ AS f1 FROM r)
SELECT model, CASE WHEN max(f1) > 0 THEN arg_min(threshold, (-f1, threshold)) ELSE 0.5 END AS threshold,
  max(f1) AS f1
FROM f GROUP BY model"""


def recommend_thresholds(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Balanced, best-F1 and high-precision thresholds from the sweep.

    The balanced one is saved as each model's threshold: a table of (model, threshold).
    """
    found = materialize(M.recommend_thresholds(scored_rows(spark, data_dir)))
    written(found.select("model", F.col("balanced").alias("threshold")),
            out_dir or scratch_path(spark, "model-thresholds"))
    return found


RECOMMEND_THRESHOLDS_SQL = "WITH " + SCORED_CTE + "," + SWEEP_CTE + """
SELECT m.model, r.balanced, r.best_f1, r.high_precision
FROM (SELECT DISTINCT model FROM sr) m LEFT JOIN (
  SELECT model, arg_min(threshold, (abs(precision - recall), threshold)) AS balanced,
    arg_min(threshold, (-f1, threshold)) AS best_f1,
    max(threshold) FILTER (WHERE precision >= 0.9 AND recall >= 0.3) AS high_precision
  FROM swf GROUP BY model) r USING (model)"""


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean focal loss (gamma 2, alpha 0.25) of each model's scores."""
    return M.focal_loss(scored_rows(spark, data_dir))


FOCAL_LOSS_SQL = "WITH " + SCORED_CTE + """,
p AS (SELECT model, is_fraud, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM sr),
q AS (SELECT model, CASE WHEN is_fraud = 1 THEN p ELSE 1 - p END AS pt FROM p)
SELECT model, avg(0.25 * pow(1 - pt, 2) * (-ln(pt))) AS focal_loss FROM q GROUP BY model"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, minimum, maximum and mean score per model."""
    return M.score_summary(scored_rows(spark, data_dir))


SCORE_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT model, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
  avg(score) AS mean_score FROM sr GROUP BY model"""


def blended_scored_rows(spark: SparkSession, data_dir: str,
                        weights: tuple[float, float] = (0.4, 0.6)) -> DataFrame:
    """Scored rows of the row, sequence and blended scores (long format)."""
    wide = latest_scores_wide(spark, data_dir)
    labels = clean_payments(spark, data_dir).select("transaction_id", "is_fraud")
    wr, ws = weights
    blend = F.coalesce(F.lit(wr) * F.col("row_score") + F.lit(ws) * F.col("seq_score"),
                       F.col("row_score"), F.col("seq_score"))
    w = wide.join(labels, "transaction_id").withColumn("blend", blend)
    long = w.select("transaction_id", "is_fraud", F.explode(F.array(
        F.struct(F.lit("row").alias("model"), F.col("row_score").alias("score")),
        F.struct(F.lit("sequence").alias("model"), F.col("seq_score").alias("score")),
        F.struct(F.lit("blend").alias("model"), F.col("blend").alias("score")))).alias("s"))
    return long.select("transaction_id", F.col("s.model").alias("model"),
                       F.col("s.score").alias("score"), "is_fraud").where(
        F.col("score").isNotNull())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, AP and ROC-AUC of row, sequence and blend side by side."""
    scored = blended_scored_rows(spark, data_dir).cache()
    thr = spark.createDataFrame([("row", 0.65), ("sequence", 0.50), ("blend", 0.55)],
                                "model string, threshold double")
    conf = M.metrics_at(scored, thr).select("model", "precision", "recall", "f1")
    out = (conf.join(M.average_precision(scored), "model", "left")
               .join(M.roc_auc(scored), "model", "left"))
    return out.select("model", "precision", "recall", "f1", "average_precision", "roc_auc")


COMPARE_MODELS_SQL = "WITH " + CLEAN_PAYMENTS_CTE + """,
ls AS (
  SELECT transaction_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model
                                     ORDER BY scored_at DESC, model_version DESC) AS _rk
        FROM model_scores WHERE model IN ('row', 'sequence')) WHERE _rk = 1
),
lw AS (
  SELECT transaction_id, max(score) FILTER (WHERE model = 'row') AS r,
         max(score) FILTER (WHERE model = 'sequence') AS s
  FROM ls GROUP BY transaction_id
),
lab AS (SELECT lw.*, clean.is_fraud FROM lw JOIN clean USING (transaction_id)),
sr AS (
  SELECT * FROM (
    SELECT transaction_id, 'row' AS model, r AS score, is_fraud FROM lab
    UNION ALL SELECT transaction_id, 'sequence', s, is_fraud FROM lab
    UNION ALL SELECT transaction_id, 'blend', COALESCE(0.4 * r + 0.6 * s, r, s), is_fraud FROM lab
  ) WHERE score IS NOT NULL
),""" + CURVE_CTE + """,
th AS (SELECT * FROM (VALUES ('row', 0.65), ('sequence', 0.50), ('blend', 0.55)) t(model, thr)),
cm AS (
  SELECT model,
    count(*) FILTER (WHERE score >= thr AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE score >= thr AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score < thr AND is_fraud = 1) AS fn
  FROM sr JOIN th USING (model) GROUP BY model
),
cr AS (SELECT model, """ + _ratio_sql("tp", "tp + fp") + """ AS precision,
         """ + _ratio_sql("tp", "tp + fn") + """ AS recall FROM cm),
ap AS (SELECT model, COALESCE(sum(""" + _ratio_sql("pos", "P") + """ * precision), 0.0) AS average_precision
       FROM cvf GROUP BY model),
au AS (SELECT model, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
         ELSE sum(pos * (N - fp + 0.5 * neg)) / (max(P)::DOUBLE * max(N)::DOUBLE) END AS roc_auc
       FROM cvf GROUP BY model)
SELECT cr.model, precision, recall,
  """ + _ratio_sql("2 * precision * recall", "precision + recall") + """ AS f1,
  average_precision, roc_auc
FROM cr LEFT JOIN ap USING (model) LEFT JOIN au USING (model)"""
