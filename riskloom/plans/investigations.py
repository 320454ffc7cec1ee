"""Jobs that follow fraud across payments: mule accounts, and what each fraud episode cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.decisions import with_blend
from riskloom.operators.history import HistorySpec, epoch_seconds, with_history
from riskloom.plans.decisions import LIVE_CTE, scored_payments
from riskloom.plans.ledger import LEDGER_FEATURES_CTE, LEDGER_ROWS_CTE, amount_statistics, ledger_row_features
from riskloom.sources.ledger import ingest_ledger_rows
from riskloom.sources.payments import clean_payments

PEAK_STEPS = 24


def peak_payers(transfers: DataFrame, steps: int = PEAK_STEPS) -> DataFrame:
    """Per ``account``, the most distinct payers within ``steps`` steps, and where that span begins.

    A payer counts in a span that begins at ``s`` through its first step from ``s`` on. Each
    step of a payer thus counts for one run of beginnings, which starts after the payer's
    previous step. Runs are added up as changes along the account's steps, so no two
    transfers are ever paired.
    """
    paid = transfers.select("account", "payer", "step").distinct()
    before = F.lag("step").over(Window.partitionBy("account", "payer").orderBy("step"))
    paid = paid.withColumn("first", F.greatest(before + 1, F.col("step") - (steps - 1)))
    changes = paid.select("account", F.inline(F.array(*[
        F.struct(at.cast("long").alias("at"), F.lit(change).alias("change"), F.lit(own).alias("own"))
        for at, change, own in ((F.col("first"), 1, False), (F.col("step") + 1, -1, False), (F.col("step"), 0, True))])))
    along = changes.groupBy("account", "at").agg(F.sum("change").alias("change"), F.max("own").alias("own"))
    payers = F.sum("change").over(Window.partitionBy("account").orderBy("at"))
    best = F.max(F.struct(F.col("payers"), (-F.col("at")).alias("back")))
    return (along.withColumn("payers", payers).where("own").groupBy("account").agg(best.alias("best"))
            .select("account", F.col("best.payers").alias("peak_payers"), (-F.col("best.back")).alias("peak_step")))


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that receive large amounts from customers: from how many, in all and within a day."""
    ledger = ingest_ledger_rows(spark, data_dir)
    large = ledger_row_features(ledger, amount_statistics(ledger)).where("muleIndicator = 1").select(
        F.col("nameDest").alias("account"), F.col("nameOrig").alias("payer"), "step", "amount", "isFraud")
    by_payer = large.groupBy("account", "payer").agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount"), F.count_if(F.col("isFraud") == 1).alias("fraud"))
    totals = by_payer.groupBy("account").agg(
        F.sum("transfers").alias("transfers"), F.count("*").alias("payers"), F.sum("amount").alias("amount"),
        F.sum("fraud").alias("fraud_transfers"))
    return totals.join(peak_payers(large), "account")


MULE_ACCOUNTS_SQL = "WITH " + LEDGER_ROWS_CTE + "," + LEDGER_FEATURES_CTE + """,
m AS (SELECT lg.nameDest AS account, lg.nameOrig AS payer, lg.step, lg.amount, lg.isFraud
      FROM lg JOIN lf3 USING (row_id) WHERE muleIndicator = 1),
spans AS (SELECT s.account, s.step, count(DISTINCT m.payer) AS payers
          FROM (SELECT DISTINCT account, step FROM m) s
          JOIN m ON m.account = s.account AND m.step BETWEEN s.step AND s.step + 23 GROUP BY ALL),
peaks AS (SELECT account, payers AS peak_payers, step AS peak_step FROM spans
          QUALIFY row_number() OVER (PARTITION BY account ORDER BY payers DESC, step) = 1)
SELECT account, count(*) AS transfers, count(DISTINCT payer) AS payers, sum(amount) AS amount,
  count(*) FILTER (WHERE isFraud = 1) AS fraud_transfers, any_value(peak_payers) AS peak_payers,
  any_value(peak_step) AS peak_step
FROM m JOIN peaks USING (account) GROUP BY account"""


def fraud_episode_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon the blended decision caught each fraud episode, and the money lost before.

    An episode is a user's unbroken run of fraud payments: those with the same number of
    legitimate payments before them.
    """
    history = with_history(clean_payments(spark, data_dir).select("transaction_id", "user_id", "timestamp", "amount", "is_fraud"),
                           HistorySpec(amount=None, label="is_fraud", modes=(), windows=()))
    decided = with_blend(scored_payments(spark, data_dir), "live").select("transaction_id", "blend", "flagged")
    rows = history.where("is_fraud = 1").join(decided, "transaction_id", "left").withColumns({
        "at": epoch_seconds("timestamp"), "money": F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))})
    episode = Window.partitionBy("user_id", "legit_before")
    rows = rows.withColumn("place", F.row_number().over(episode.orderBy("timestamp", "transaction_id")).cast("long"))
    rows = rows.withColumn("caught", F.min(F.when(F.col("flagged"), F.col("place"))).over(episode))
    lost = F.coalesce(F.col("place") < F.col("caught"), F.lit(True))
    found = rows.groupBy("user_id", "legit_before").agg(
        F.min_by("transaction_id", "place").alias("transaction_id"), F.count("*").alias("payments"),
        F.sum("money").alias("amount"), F.first("caught").alias("first_flag"),
        ((F.min(F.when(F.col("place") == F.col("caught"), F.col("at"))) - F.min("at")) / 60.0).alias("minutes_to_flag"),
        F.sum(F.when(lost, F.col("money")).otherwise(0.0)).alias("lost"),
        F.sum(F.when(lost, 0.0).otherwise(F.col("money"))).alias("stopped"), F.count("blend").alias("scored"))
    return found.where("scored > 0").select("transaction_id", "user_id", "payments", "amount", "first_flag",
                                            "minutes_to_flag", "lost", "stopped")


FRAUD_EPISODE_LOSSES_SQL = "WITH " + LIVE_CTE + """,
h AS (SELECT *, sum(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id ORDER BY "timestamp", transaction_id ROWS UNBOUNDED PRECEDING) AS episode FROM clean),
f AS (SELECT h.*, blend, COALESCE(flagged, false) AS flagged, greatest(COALESCE(h.amount, 0), 0) AS money,
        row_number() OVER (PARTITION BY h.user_id, episode ORDER BY "timestamp", transaction_id) AS place
      FROM h LEFT JOIN (SELECT transaction_id, blend, flagged FROM bl) b USING (transaction_id) WHERE is_fraud = 1),
g AS (SELECT *, min(place) FILTER (WHERE flagged) OVER (PARTITION BY user_id, episode) AS caught FROM f)
SELECT min_by(transaction_id, place) AS transaction_id, user_id, count(*) AS payments, sum(money) AS amount,
  any_value(caught) AS first_flag,
  date_diff('second', min("timestamp"), min("timestamp") FILTER (WHERE place = caught)) / 60.0 AS minutes_to_flag,
  COALESCE(sum(money) FILTER (WHERE caught IS NULL OR place < caught), 0) AS lost,
  COALESCE(sum(money) FILTER (WHERE place >= caught), 0) AS stopped
FROM g GROUP BY user_id, episode HAVING count(blend) > 0"""
