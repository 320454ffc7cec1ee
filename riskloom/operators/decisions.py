"""Turn model scores into decisions: blend, bands, actions, confidence, reasons.

All rules are plain column expressions over score columns, so they run
inside whole-stage code generation and can be checked on fixed scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.formatting import percent


@dataclass(frozen=True)
class BlendPreset:
    row_weight: float
    seq_weight: float
    threshold: float


# Blend presets: batch scoring uses an even vote at 0.60; live scoring leans
# on the sequence model at 0.55.
PRESETS = {
    "batch": BlendPreset(0.5, 0.5, 0.60),
    "live": BlendPreset(0.4, 0.6, 0.55),
}

# Each model's own flag threshold, used for agreement and reasons.
ROW_FLAG = 0.65
SEQ_FLAG = 0.50
HIGH_AMOUNT = 20000.0


def blend(row: Column, seq: Column, preset: BlendPreset) -> Column:
    """Weighted soft vote; the available score alone if one is missing."""
    both = F.lit(preset.row_weight) * row + F.lit(preset.seq_weight) * seq
    return F.coalesce(both, row, seq)


def with_blend(df: DataFrame, preset: str | BlendPreset = "live") -> DataFrame:
    p = PRESETS[preset] if isinstance(preset, str) else preset
    out = df.withColumn("blend", blend(F.col("row_score"), F.col("seq_score"), p))
    return out.withColumn("flagged", F.col("blend") >= F.lit(p.threshold))


def band(b: Column) -> Column:
    """Low up to 0.3 (0 included), Medium to 0.6, High to 0.8, Critical above."""
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(b <= 0.3, "Low").when(b <= 0.6, "Medium").when(b <= 0.8, "High")
            .otherwise("Critical"))


def action(b: Column) -> Column:
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(b >= 0.85, "Auto-Blocked").when(b >= 0.60, "Trigger 2FA / Review")
            .otherwise("Processed Normally"))


def tier(b: Column) -> Column:
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(b >= 0.85, "High").when(b >= 0.60, "Medium").otherwise("Low"))


def confidence(row: Column, seq: Column, b: Column) -> Column:
    """High when both models scored and agree; Medium when the blend is far
    from the middle; else Low; null without a blend."""
    agree = (row >= ROW_FLAG) == (seq >= SEQ_FLAG)
    both = row.isNotNull() & seq.isNotNull()
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(both & agree, "High")
            .when((b >= 0.65) | (b <= 0.35), "Medium").otherwise("Low"))


def _fired(row: Column, seq: Column) -> Column:
    return F.concat_ws("+", F.when(row >= ROW_FLAG, F.lit("XGBoost")),
                       F.when(seq >= SEQ_FLAG, F.lit("LSTM")))


def live_reason(row: Column, seq: Column, b: Column, flagged: Column, amount: Column) -> Column:
    """'Flagged by ' and what applies of the two models and a high amount, else the
    blend score; 'Legitimate transaction' when not flagged; null without a blend."""
    high = F.when(amount > HIGH_AMOUNT, F.lit("High amount"))
    by = F.concat_ws("+", F.when(row >= ROW_FLAG, F.lit("XGBoost")), F.when(seq >= SEQ_FLAG, F.lit("LSTM")), high)
    return (F.when(flagged.isNull(), F.lit(None).cast("string"))
            .when(~flagged, F.lit("Legitimate transaction"))
            .when(by != "", F.concat(F.lit("Flagged by "), by))
            .otherwise(F.concat(F.lit("Model score "), percent(b, 1))))


def report_reason(row: Column, seq: Column, b: Column, flagged: Column, amount: Column,
                  location_changed: Column, device_changed: Column) -> Column:
    """Comma-joined reasons: models that fired, context changes, high amount."""
    fired = _fired(row, seq)
    parts = F.concat_ws(
        ", ",
        F.when(fired != "", F.concat(F.lit("Flagged by "), fired)),
        F.when(location_changed == 1, F.lit("Location changed")),
        F.when(device_changed == 1, F.lit("Device changed")),
        F.when(F.coalesce(amount, F.lit(0.0)) > HIGH_AMOUNT, F.lit("High amount")))
    score = F.concat(F.lit("Model score "), percent(b, 1))
    return (F.when(flagged.isNull(), F.lit(None).cast("string"))
            .when(~flagged, F.lit("Legitimate transaction"))
            .when(parts != "", parts).otherwise(score))


def detection_summary(decisions: DataFrame, *by: str) -> DataFrame:
    """Totals of scored, flagged and per-band transactions (non-null blends), in all or per ``by``."""
    d = decisions.where(F.col("blend").isNotNull())
    agg = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("flagged")).alias("flagged"),
        *[F.count_if(F.col("band") == b).alias(b.lower()) for b in
          ("Low", "Medium", "High", "Critical")])
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("flagged") / F.col("total"), 2))
    return agg.select(*by, "total", "flagged", pct.alias("flagged_pct"), "low", "medium", "high",
                      "critical")


def model_agreement(scores: DataFrame, *by: str) -> DataFrame:
    """Flags per model and agreement counts over rows with both scores, in all or per ``by``."""
    both = scores.where(F.col("row_score").isNotNull() & F.col("seq_score").isNotNull())
    r, s = F.col("row_score") >= ROW_FLAG, F.col("seq_score") >= SEQ_FLAG
    return both.groupBy(*by).agg(
        F.count_if(r).alias("row_flags"), F.count_if(s).alias("seq_flags"),
        F.count_if(r & s).alias("both_fraud"), F.count_if(~r & ~s).alias("both_legit"),
        F.count_if(r != s).alias("disagree"))
