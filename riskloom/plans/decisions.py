"""Decision jobs: blended scores, bands, actions, confidence, reasons, reports.

Scores are the latest row and sequence scores per transaction (NaN as
missing), full-outer across the two models, joined to the clean payment for
its user and amount. Both inputs are grouped by transaction_id, so the join
reuses their partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.formatting import percent, round_half_up, rupees
from riskloom.operators import decisions as D
from riskloom.operators.history import HistorySpec, with_history
from riskloom.plans.clean_sql import CLEAN_PAYMENTS_CTE, HISTORY_CTE
from riskloom.session import scratch_path, written
from riskloom.sources.payments import clean_payments
from riskloom.sources.scores import latest_long, latest_scores_wide, registry
from riskloom.sources.tables import read_table


def scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row and sequence scores per transaction with payment context."""
    wide = latest_scores_wide(spark, data_dir)
    pay = clean_payments(spark, data_dir).select(
        "transaction_id", "user_id", "amount", "merchant_category", "device_id", "location")
    return wide.join(pay, "transaction_id", "left")


def blend_scores(spark: SparkSession, data_dir: str, preset: str = "live") -> DataFrame:
    """Pair the two models' scores per transaction and blend them."""
    return D.with_blend(scored_payments(spark, data_dir), preset).select(
        "transaction_id", "row_score", "seq_score", "blend", "flagged")


WIDE_SCORES_CTE = """
ls AS (
  SELECT transaction_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model
                                     ORDER BY scored_at DESC, model_version DESC) AS _rk
        FROM model_scores WHERE model IN ('row', 'sequence')) WHERE _rk = 1
),
lw AS (
  SELECT transaction_id, max(score) FILTER (WHERE model = 'row') AS row_score,
         max(score) FILTER (WHERE model = 'sequence') AS seq_score
  FROM ls GROUP BY transaction_id
),
sp AS (
  SELECT lw.*, clean.user_id, clean.amount, clean.merchant_category, clean.device_id, clean.location
  FROM lw LEFT JOIN clean USING (transaction_id)
)"""


def _blend_sql(wr: float, ws: float, t: float, name: str) -> str:
    return f""",
{name} AS (
  SELECT *, COALESCE({wr} * row_score + {ws} * seq_score, row_score, seq_score) AS blend,
    COALESCE({wr} * row_score + {ws} * seq_score, row_score, seq_score) >= {t} AS flagged
  FROM sp
)"""


LIVE_CTE = CLEAN_PAYMENTS_CTE + "," + WIDE_SCORES_CTE + _blend_sql(0.4, 0.6, 0.55, "bl")
BATCH_CTE = CLEAN_PAYMENTS_CTE + "," + WIDE_SCORES_CTE + _blend_sql(0.5, 0.5, 0.60, "bl")

BLEND_SCORES_SQL = "WITH " + LIVE_CTE + """
SELECT transaction_id, row_score, seq_score, blend, flagged FROM bl"""

BANDS_SQL = """
  CASE WHEN blend IS NULL THEN NULL WHEN blend <= 0.3 THEN 'Low' WHEN blend <= 0.6 THEN 'Medium'
       WHEN blend <= 0.8 THEN 'High' ELSE 'Critical' END AS band,
  CASE WHEN blend IS NULL THEN NULL WHEN blend >= 0.85 THEN 'Auto-Blocked'
       WHEN blend >= 0.60 THEN 'Trigger 2FA / Review' ELSE 'Processed Normally' END AS action"""


def risk_bands_frame(spark: SparkSession, data_dir: str, preset: str = "live") -> DataFrame:
    b = D.with_blend(scored_payments(spark, data_dir), preset)
    return b.withColumns({"band": D.band(F.col("blend")), "action": D.action(F.col("blend")),
                          "tier": D.tier(F.col("blend"))})


def risk_bands_and_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band, review action and tier of every blended score (live preset)."""
    return risk_bands_frame(spark, data_dir).select(
        "transaction_id", "blend", "band", "action", "tier")


RISK_BANDS_AND_ACTIONS_SQL = "WITH " + LIVE_CTE + """
SELECT transaction_id, blend, """ + BANDS_SQL + """,
  CASE WHEN blend IS NULL THEN NULL WHEN blend >= 0.85 THEN 'High' WHEN blend >= 0.60 THEN 'Medium'
       ELSE 'Low' END AS tier
FROM bl"""


def decision_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How confident each blended decision is (batch preset)."""
    b = D.with_blend(scored_payments(spark, data_dir), "batch")
    return b.select("transaction_id", D.confidence(F.col("row_score"), F.col("seq_score"),
                                                   F.col("blend")).alias("confidence"))


CONFIDENCE_SQL = """
  CASE WHEN blend IS NULL THEN NULL
       WHEN row_score IS NOT NULL AND seq_score IS NOT NULL
            AND (row_score >= 0.65) = (seq_score >= 0.50) THEN 'High'
       WHEN blend >= 0.65 OR blend <= 0.35 THEN 'Medium' ELSE 'Low' END AS confidence"""

DECISION_CONFIDENCE_SQL = "WITH " + BATCH_CTE + """
SELECT transaction_id, """ + CONFIDENCE_SQL + " FROM bl"


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable reasons for flagged transactions (live style)."""
    b = D.with_blend(scored_payments(spark, data_dir), "live")
    reason = D.live_reason(F.col("row_score"), F.col("seq_score"), F.col("blend"),
                           F.col("flagged"), F.col("amount"))
    return b.select("transaction_id", reason.alias("reason"))


def _pct_sql(expr: str, places: int) -> str:
    return f"printf('%.{places}f', round(({expr} * 100)::DECIMAL(38,10), {places})::DOUBLE) || '%'"


FIRED_SQL = """concat_ws('+', CASE WHEN row_score >= 0.65 THEN 'XGBoost' END,
                          CASE WHEN seq_score >= 0.50 THEN 'LSTM' END)"""

REASON_CODES_SQL = "WITH " + LIVE_CTE + """,
r AS (SELECT *, concat_ws('+', CASE WHEN row_score >= 0.65 THEN 'XGBoost' END,
                          CASE WHEN seq_score >= 0.50 THEN 'LSTM' END,
                          CASE WHEN amount > 20000 THEN 'High amount' END) AS reasons FROM bl)
SELECT transaction_id,
  CASE WHEN flagged IS NULL THEN NULL WHEN NOT flagged THEN 'Legitimate transaction'
       WHEN reasons <> '' THEN 'Flagged by ' || reasons
       ELSE 'Model score ' || """ + _pct_sql("blend", 1) + """ END AS reason
FROM r"""


def sequence_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence model's own decision for every payment it scored, with context and reasons."""
    latest = latest_long(read_table(spark, data_dir, "model_scores").where("model = 'sequence'"))
    scores = latest.where("score IS NOT NULL").select("transaction_id", F.col("score").alias("probability"))
    rows = with_history(clean_payments(spark, data_dir), HistorySpec(amount=None, windows=())).join(scores, "transaction_id")
    p, changed = F.col("probability"), [F.col(f"{c}_changed") == 1 for c in ("location", "device")]
    reasons = F.concat_ws(", ", F.when(changed[0], "Location changed"), F.when(changed[1], "Device changed"),
                          F.when(F.col("amount") > D.HIGH_AMOUNT, "High amount"))
    reason = (F.when(p < D.SEQ_FLAG, "Legitimate transaction").when(reasons != "", reasons)
              .otherwise(F.concat(F.lit("Model score "), percent(p, 1))))
    return rows.select(
        "transaction_id", "user_id",
        *[F.coalesce(c, F.lit("Unknown")).alias(name) for c, name in
          (("merchant_category", "merchant"), ("device_id", "device"), ("location", "location"))],
        changed[0].alias("location_changed"), changed[1].alias("device_changed"), rupees("amount").alias("amount_inr"),
        "probability", percent(p, 2).alias("probability_pct"), (p >= D.SEQ_FLAG).alias("flagged"), D.band(p).alias("band"),
        reason.alias("reason"))


SEQUENCE_DECISION_REPORT_SQL = "WITH " + HISTORY_CTE + """,
latest AS (
  SELECT transaction_id, score AS p FROM model_scores WHERE model = 'sequence'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, model_version DESC) = 1
),
r AS (
  SELECT h.*, p, concat_ws(', ', CASE WHEN location_changed = 1 THEN 'Location changed' END,
    CASE WHEN device_changed = 1 THEN 'Device changed' END,
    CASE WHEN amount > 20000 THEN 'High amount' END) AS reasons
  FROM histx h JOIN latest USING (transaction_id) WHERE p IS NOT NULL AND NOT isnan(p)
)
SELECT transaction_id, user_id, COALESCE(merchant_category, 'Unknown') AS merchant,
  COALESCE(device_id, 'Unknown') AS device, COALESCE(location, 'Unknown') AS location,
  location_changed = 1 AS location_changed, device_changed = 1 AS device_changed,
  '₹' || format('{:,.2f}', COALESCE(amount, 0.0)) AS amount_inr, p AS probability,
  """ + _pct_sql("p", 2) + """ AS probability_pct, p >= 0.5 AS flagged,
  CASE WHEN p <= 0.3 THEN 'Low' WHEN p <= 0.6 THEN 'Medium' WHEN p <= 0.8 THEN 'High' ELSE 'Critical' END AS band,
  CASE WHEN p < 0.5 THEN 'Legitimate transaction' WHEN reasons <> '' THEN reasons
       ELSE 'Model score ' || """ + _pct_sql("p", 1) + """ END AS reason
FROM r"""


def decision_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored transaction with the batch-preset decision columns."""
    clean = clean_payments(spark, data_dir)
    used = clean.select("transaction_id", "user_id", "timestamp", "device_id", "location")
    changes = with_history(used, HistorySpec(amount=None, windows=())).select(
        "transaction_id", "device_changed", "location_changed")
    b = D.with_blend(scored_payments(spark, data_dir), "batch").join(
        changes, "transaction_id", "left")
    row, seq, bl = F.col("row_score"), F.col("seq_score"), F.col("blend")
    unknown = F.lit("Unknown")
    return b.select(
        "transaction_id", "user_id",
        F.coalesce("merchant_category", unknown).alias("merchant"),
        F.coalesce("device_id", unknown).alias("device"),
        F.coalesce("location", unknown).alias("location"),
        rupees("amount").alias("amount_inr"),
        round_half_up(row, 4).alias("row_score"), round_half_up(seq, 4).alias("seq_score"),
        round_half_up(bl, 4).alias("blend"),
        F.when(bl.isNotNull(), percent(bl, 2)).alias("blend_pct"),
        "flagged", D.band(bl).alias("band"), D.action(bl).alias("action"),
        D.confidence(row, seq, bl).alias("confidence"),
        D.report_reason(row, seq, bl, F.col("flagged"), F.col("amount"),
                        F.col("location_changed"), F.col("device_changed")).alias("reason"))


def decision_report(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    json_dir: str | None = None) -> DataFrame:
    """Per-transaction hybrid decision report, written as a table and as JSON lines."""
    report = written(decision_frame(spark, data_dir),
                     table_dir or scratch_path(spark, "decisions"))
    report.write.mode("overwrite").json(json_dir or scratch_path(spark, "decisions-json"))
    return report


def _round_sql(expr: str, places: int) -> str:
    return f"round(({expr})::DECIMAL(38,10), {places})::DOUBLE"


DECISION_REPORT_SQL = "WITH " + HISTORY_CTE + "," + WIDE_SCORES_CTE + _blend_sql(
    0.5, 0.5, 0.60, "bl") + """,
r AS (SELECT bl.*, h.device_changed, h.location_changed, """ + FIRED_SQL + """ AS fired
      FROM bl LEFT JOIN histx h USING (transaction_id)),
r2 AS (SELECT *, concat_ws(', ', CASE WHEN fired <> '' THEN 'Flagged by ' || fired END,
         CASE WHEN location_changed = 1 THEN 'Location changed' END,
         CASE WHEN device_changed = 1 THEN 'Device changed' END,
         CASE WHEN COALESCE(amount, 0) > 20000 THEN 'High amount' END) AS parts FROM r)
SELECT transaction_id, user_id, COALESCE(merchant_category, 'Unknown') AS merchant,
  COALESCE(device_id, 'Unknown') AS device, COALESCE(location, 'Unknown') AS location,
  '₹' || format('{:,.2f}', COALESCE(amount, 0.0)) AS amount_inr,
  """ + _round_sql("row_score", 4) + """ AS row_score, """ + _round_sql("seq_score", 4) + """ AS seq_score,
  """ + _round_sql("blend", 4) + """ AS blend,
  CASE WHEN blend IS NOT NULL THEN """ + _pct_sql("blend", 2) + """ END AS blend_pct,
  flagged, """ + BANDS_SQL + """, """ + CONFIDENCE_SQL + """,
  CASE WHEN flagged IS NULL THEN NULL WHEN NOT flagged THEN 'Legitimate transaction'
       WHEN parts <> '' THEN parts ELSE 'Model score ' || """ + _pct_sql("blend", 1) + """ END AS reason
FROM r2"""


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of scored, flagged and per-band transactions (live run)."""
    return D.detection_summary(risk_bands_frame(spark, data_dir))


DETECTION_SUMMARY_SQL = "WITH " + LIVE_CTE + """,
b AS (SELECT flagged, """ + BANDS_SQL + """ FROM bl WHERE blend IS NOT NULL)
SELECT count(*) AS total, count(*) FILTER (WHERE flagged) AS flagged,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round((100.0 * count(*) FILTER (WHERE flagged) / count(*))::DECIMAL(38,10), 2)::DOUBLE END AS flagged_pct,
  count(*) FILTER (WHERE band = 'Low') AS low, count(*) FILTER (WHERE band = 'Medium') AS medium,
  count(*) FILTER (WHERE band = 'High') AS high, count(*) FILTER (WHERE band = 'Critical') AS critical
FROM b"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the row and sequence models agree on a flag."""
    return D.model_agreement(scored_payments(spark, data_dir))


MODEL_AGREEMENT_SQL = "WITH " + LIVE_CTE + """
SELECT count(*) FILTER (WHERE row_score >= 0.65) AS row_flags,
  count(*) FILTER (WHERE seq_score >= 0.50) AS seq_flags,
  count(*) FILTER (WHERE row_score >= 0.65 AND seq_score >= 0.50) AS both_fraud,
  count(*) FILTER (WHERE row_score < 0.65 AND seq_score < 0.50) AS both_legit,
  count(*) FILTER (WHERE (row_score >= 0.65) <> (seq_score >= 0.50)) AS disagree
FROM bl WHERE row_score IS NOT NULL AND seq_score IS NOT NULL"""


def result_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 50) -> DataFrame:
    """One page of the decision report in transaction order."""
    report = decision_frame(spark, data_dir).select("transaction_id", "blend", "action")
    return report.orderBy("transaction_id").offset((page - 1) * size).limit(size)


RESULT_PAGE_SQL = "WITH " + BATCH_CTE + """
SELECT transaction_id, """ + _round_sql("blend", 4) + """ AS blend,
  CASE WHEN blend IS NULL THEN NULL WHEN blend >= 0.85 THEN 'Auto-Blocked'
       WHEN blend >= 0.60 THEN 'Trigger 2FA / Review' ELSE 'Processed Normally' END AS action
FROM bl ORDER BY transaction_id LIMIT 50 OFFSET 0"""


def registered_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every score row with its model version's registered threshold.

    The registry is a handful of saved bundles, so it is broadcast.
    """
    scores = read_table(spark, data_dir, "model_scores")
    reg = registry(spark, data_dir).select(F.col("version").alias("model_version"),
                                           F.col("threshold").alias("_reg"))
    j = scores.join(F.broadcast(reg.dropDuplicates(["model_version"])), "model_version", "left")
    default = F.when(F.col("model") == "row", F.lit(0.60)).when(
        F.col("model") == "sequence", F.lit(0.50))
    thr = F.coalesce(F.col("_reg"), default)
    score = F.when(F.isnan("score"), F.lit(None).cast("double")).otherwise(F.col("score"))
    return j.select("transaction_id", "model", "model_version", thr.alias("threshold"),
                    (score >= thr).alias("flagged"))


REGISTERED_THRESHOLD_FLAGS_SQL = """
WITH r AS (SELECT DISTINCT version, threshold FROM model_registry),
j AS (SELECT s.*, COALESCE(r.threshold, CASE WHEN s.model = 'row' THEN 0.60
                                             WHEN s.model = 'sequence' THEN 0.50 END) AS thr
      FROM model_scores s LEFT JOIN r ON r.version = s.model_version)
SELECT transaction_id, model, model_version, thr AS threshold,
  (CASE WHEN isnan(score) THEN NULL ELSE score END) >= thr AS flagged
FROM j"""
