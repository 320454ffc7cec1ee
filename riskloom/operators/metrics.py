"""Classification metrics and threshold selection over scored rows.

Inputs are frames of ``(model, score, label)`` rows; everything is grouped
by model, so one call evaluates several scorers side by side. A row is
predicted positive when ``score >= threshold`` and an undefined ratio is 0.

The precision-recall curve needs, for every distinct score, the number of
positives and negatives scoring at or above it: a suffix sum in score order.
A window over a whole model would run in one task, so the sum is done in two
levels: distinct scores are dealt into ranges of about equal size, range totals
(small) give each range's offset, and a window inside each (model, range)
finishes the running sum. Grid sweeps count rows per grid cell instead, so
they never sort at all.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

MODEL, SCORE, LABEL = "model", "score", "is_fraud"


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f1_of(precision: Column, recall: Column) -> Column:
    return _ratio(2 * precision * recall, precision + recall)


def grid(start: str, stop: str, step: str) -> list[float]:
    """Decimal grid points as doubles, e.g. grid("0.05", "0.95", "0.05")."""
    a, b, s = Decimal(start), Decimal(stop), Decimal(step)
    out, x = [], a
    while x <= b:
        out.append(float(x))
        x += s
    return out


# --------------------------------------------------------------- confusion

def confusion(scored: DataFrame, threshold: float | Column) -> DataFrame:
    """tp, fp, fn, tn and the derived ratios per model at one threshold.

    ``threshold`` may be a column (e.g. a per-model threshold joined in).
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(SCORE) >= t
    pos = F.col(LABEL) == 1
    counts = scored.groupBy(MODEL).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    return with_ratios(counts)


def with_ratios(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.withColumns({
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "fpr": _ratio(fp, fp + tn),
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
    })
    return out.withColumn("f1", f1_of(F.col("precision"), F.col("recall")))


def confusion_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return confusion(scored, threshold).select(
        MODEL, "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr", "accuracy")


# ------------------------------------------------------------- grid sweeps

def grid_counts(scored: DataFrame, points: list[float]) -> DataFrame:
    """tp, fp, fn, tn per (model, grid threshold), from per-cell counts.

    Each row's cell is the number of grid points at or below its score, so
    ``score >= point_g`` exactly when cell >= g (1-based g).
    """
    arr = F.array(*[F.lit(p) for p in points])
    cell = F.size(F.filter(arr, lambda g: F.col(SCORE) >= g))
    cells = scored.groupBy(MODEL, cell.alias("cell")).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) != 1).alias("neg"))
    # At most len(points) + 1 rows per model, so a per-model window is tiny.
    g = F.explode(F.sequence(F.lit(1), F.lit(len(points)))).alias("g")
    totals = cells.groupBy(MODEL).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    expanded = cells.select(MODEL, "cell", "pos", "neg", g).where(F.col("cell") >= F.col("g"))
    above = expanded.groupBy(MODEL, "g").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid_rows = totals.select(MODEL, "P", "N", g)
    full = grid_rows.join(above, [MODEL, "g"], "left").fillna(0, ["tp", "fp"])
    thr = F.element_at(F.array(*[F.lit(p) for p in points]), F.col("g"))
    out = full.select(MODEL, thr.alias("threshold"), F.col("tp").cast("long").alias("tp"),
                      F.col("fp").cast("long").alias("fp"),
                      (F.col("P") - F.col("tp")).cast("long").alias("fn"),
                      (F.col("N") - F.col("fp")).cast("long").alias("tn"))
    return with_ratios(out)


SWEEP_GRID = ("0.05", "0.95", "0.05")
F1_GRID = ("0.30", "0.90", "0.01")


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Confusion metrics at 0.05, 0.10, ..., 0.95 where anything is flagged."""
    sweep = grid_counts(scored, grid(*SWEEP_GRID))
    return sweep.where(F.col("tp") + F.col("fp") > 0).select(
        MODEL, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def grid_f1_threshold(scored: DataFrame) -> DataFrame:
    """Lowest grid point (0.30..0.90 by 0.01) with the best F1; 0.5 if all F1 are 0."""
    g = grid_counts(scored, grid(*F1_GRID))
    best = g.groupBy(MODEL).agg(F.min_by(F.struct("threshold", "f1"),
                                         F.struct(-F.col("f1"), F.col("threshold"))).alias("b"))
    f1 = F.col("b.f1")
    return best.select(MODEL, F.when(f1 > 0, F.col("b.threshold")).otherwise(F.lit(0.5))
                       .alias("threshold"), f1.alias("f1"))


def recommend_thresholds(scored: DataFrame) -> DataFrame:
    """Balanced (smallest |P - R|), best-F1 and high-precision thresholds per model."""
    sweep = threshold_sweep(scored)
    gap = F.abs(F.col("precision") - F.col("recall"))
    rec = sweep.groupBy(MODEL).agg(
        F.min_by("threshold", F.struct(gap, F.col("threshold"))).alias("balanced"),
        F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).alias("best_f1"),
        F.max(F.when((F.col("precision") >= 0.90) & (F.col("recall") >= 0.30),
                     F.col("threshold"))).alias("high_precision"))
    models = scored.select(MODEL).distinct()
    return models.join(rec, MODEL, "left")


# ---------------------------------------------------------------- PR curve

def score_ranges(per: DataFrame, ranges: int | None = None) -> DataFrame:
    """Number rows by score range (``_bk``, rising with the score within a model).

    Spark picks the bounds from the scores, so that ranges hold about equally many
    rows however the scores crowd together; the result is stored to fix the numbers.
    """
    ranged = per.repartitionByRange(*[ranges] * bool(ranges), MODEL, SCORE)
    return materialize(ranged.withColumn("_bk", F.spark_partition_id()))


def score_curve(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per (model, distinct score): pos, neg at the score; tp, fp at or above it; P, N."""
    per = score_ranges(scored.groupBy(MODEL, SCORE).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) != 1).alias("neg")),
        ranges)
    tot = per.groupBy(MODEL, "_bk").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher = Window.partitionBy(MODEL).orderBy(F.col("_bk").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(MODEL)
    offsets = tot.select(
        MODEL, "_bk",
        F.coalesce(F.sum("_bp").over(higher), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(higher), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    joined = per.join(offsets, [MODEL, "_bk"])
    run = Window.partitionBy(MODEL, "_bk").orderBy(F.col(SCORE).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        MODEL, F.col(SCORE).alias("threshold"), "pos", "neg",
        (F.col("_op") + F.sum("pos").over(run)).cast("long").alias("tp"),
        (F.col("_on") + F.sum("neg").over(run)).cast("long").alias("fp"),
        F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"))


def pr_curve(scored: DataFrame) -> DataFrame:
    c = score_curve(scored)
    return c.select(MODEL, "threshold", "tp", "fp",
                    _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _ratio(F.col("tp"), F.col("P")).alias("recall"))


def curve_with_f1(scored: DataFrame) -> DataFrame:
    c = score_curve(scored)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("P"))
    return c.withColumns({"precision": p, "recall": r}).withColumn(
        "f1", f1_of(F.col("precision"), F.col("recall")))


def average_precision(scored: DataFrame) -> DataFrame:
    """Sum over distinct thresholds (descending) of recall gain x precision."""
    c = score_curve(scored)
    term = _ratio(F.col("pos"), F.col("P")) * _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    ap = c.groupBy(MODEL).agg(F.sum(term).alias("average_precision"))
    return scored.select(MODEL).distinct().join(ap, MODEL, "left").fillna(
        0.0, ["average_precision"])


def roc_auc(scored: DataFrame) -> DataFrame:
    """P(random positive outscores random negative), ties counting half."""
    c = score_curve(scored)
    term = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    agg = c.groupBy(MODEL).agg(F.sum(term).alias("_s"), F.first("P").alias("P"),
                               F.first("N").alias("N"))
    auc = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return agg.select(MODEL, auc.alias("roc_auc"))


def _pick_best_f1(curve: DataFrame) -> DataFrame:
    return curve.groupBy(MODEL).agg(
        F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).alias("_t"),
        F.max("f1").alias("_f1"))


def best_f1_threshold(scored: DataFrame, floor: float | None = None) -> DataFrame:
    """Max-F1 point of each model's curve (lowest threshold on ties).

    0.5 when there are no points or every F1 is 0; with a floor the
    threshold is raised to it. Metrics are those at the returned threshold.
    """
    best = _pick_best_f1(curve_with_f1(scored))
    models = scored.select(MODEL).distinct().join(best, MODEL, "left")
    t = F.when(F.col("_f1") > 0, F.col("_t")).otherwise(F.lit(0.5))
    if floor is not None:
        t = F.greatest(t, F.lit(float(floor)))
    chosen = models.select(MODEL, t.alias("threshold"))
    return metrics_at(scored, chosen).select(MODEL, "threshold", "precision", "recall", "f1")


def metrics_at(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Confusion metrics per model at a per-model threshold table.

    The threshold table has one row per model, so it is broadcast.
    """
    j = scored.join(F.broadcast(thresholds), MODEL)
    conf = confusion(j.withColumnRenamed("threshold", "_thr"), F.col("_thr"))
    return thresholds.join(conf, MODEL, "left")


def precision_target_threshold(scored: DataFrame, target: float = 0.60,
                               min_recall: float = 0.25, relax: bool = True) -> DataFrame:
    """Highest recall with precision >= target (and recall >= minimum),
    lowest threshold on ties; then without the recall bound; then best F1."""
    curve = curve_with_f1(scored)
    order = F.struct(-F.col("recall"), F.col("threshold"))
    ok = F.col("precision") >= target
    agg = curve.groupBy(MODEL).agg(
        F.min_by(F.when(ok & (F.col("recall") >= min_recall),
                        F.struct("threshold", "precision", "recall")),
                 F.when(ok & (F.col("recall") >= min_recall), order)).alias("_a"),
        F.min_by(F.when(ok, F.struct("threshold", "precision", "recall")),
                 F.when(ok, order)).alias("_b"))
    fallback = best_f1_threshold(scored).select(
        MODEL, F.struct("threshold", "precision", "recall").alias("_c"))
    models = scored.select(MODEL).distinct().join(agg, MODEL, "left").join(fallback, MODEL, "left")
    use_b = F.lit(relax) & F.col("_a").isNull() & F.col("_b").isNotNull()
    pick = F.when(F.col("_a").isNotNull(), F.col("_a")).when(use_b, F.col("_b")) \
        .otherwise(F.col("_c"))
    rule = F.when(F.col("_a").isNotNull(), F.lit("target")).when(use_b, F.lit("relaxed")) \
        .otherwise(F.lit("best_f1"))
    return models.select(MODEL, pick["threshold"].alias("threshold"),
                         pick["precision"].alias("precision"), pick["recall"].alias("recall"),
                         rule.alias("rule"))


# ------------------------------------------------------------------ others

def focal_loss(scored: DataFrame, gamma: float = 2.0, alpha: float = 0.25) -> DataFrame:
    p = F.least(F.greatest(F.col(SCORE), F.lit(1e-7)), F.lit(1 - 1e-7))
    pt = F.when(F.col(LABEL) == 1, p).otherwise(1 - p)
    loss = F.lit(alpha) * F.pow(1 - pt, F.lit(gamma)) * (-F.log(pt))
    return scored.groupBy(MODEL).agg(F.avg(loss).alias("focal_loss"))


def score_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("rows"), F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"), F.avg(SCORE).alias("mean_score"))
