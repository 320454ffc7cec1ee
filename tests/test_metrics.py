"""Metric and threshold rules on fixed scores."""

from __future__ import annotations

import itertools

import pytest

from riskloom.operators import metrics as M

SCORED = "model string, score double, is_fraud int"


def scored(spark, scores, labels, model="m"):
    return spark.createDataFrame([(model, float(s), int(y)) for s, y in zip(scores, labels)],
                                 SCORED)


def test_worked_example(spark):
    df = scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert M.average_precision(df).first()["average_precision"] == pytest.approx(0.833333, 1e-5)
    assert M.roc_auc(df).first()["roc_auc"] == pytest.approx(0.75)
    assert M.best_f1_threshold(df).first()["threshold"] == pytest.approx(0.35)


def test_confusion_ratios_from_counts(spark):
    rows = ([(1.0, 1)] * 1271 + [(1.0, 0)] * 192 + [(0.0, 1)] * 173 + [(0.0, 0)] * 4140)
    df = scored(spark, [r[0] for r in rows], [r[1] for r in rows])
    r = M.confusion_metrics(df, 0.5).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1271, 192, 173, 4140)
    assert r.precision == pytest.approx(0.868763, abs=1e-6)
    assert r.recall == pytest.approx(0.880194, abs=1e-6)
    assert r.f1 == pytest.approx(0.874441, abs=1e-6)
    assert r.fpr == pytest.approx(0.044321, abs=1e-6)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(scores, labels):
    P = sum(labels)
    ap, prev = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        rec = tp / P
        ap += (rec - prev) * (tp / (tp + fp))
        prev = rec
    return ap


def test_curve_metrics_match_brute_force_with_ties(spark):
    import random
    rng = random.Random(3)
    scores = [round(rng.random(), 2) for _ in range(400)] + [0.0, 1.0, 1.0]
    labels = [1 if rng.random() < s * 0.6 else 0 for s in scores]
    df = scored(spark, scores, labels)
    assert M.roc_auc(df).first()["roc_auc"] == pytest.approx(brute_auc(scores, labels))
    assert M.average_precision(df).first()["average_precision"] == pytest.approx(
        brute_ap(scores, labels))
    curve = {r.threshold: (r.tp, r.fp) for r in M.pr_curve(df).collect()}
    for t in (0.0, 0.37, 1.0):
        assert curve[t] == (sum(1 for s, y in zip(scores, labels) if s >= t and y == 1),
                            sum(1 for s, y in zip(scores, labels) if s >= t and y == 0))


def test_grid_points_are_decimals(spark):
    g = M.grid(*M.F1_GRID)
    assert len(g) == 61 and g[0] == 0.30 and g[-1] == 0.90 and 0.57 in g
    df = scored(spark, [0.57, 0.2], [1, 0])
    sweep = {r.threshold: r.tp for r in M.grid_counts(df, g).collect()}
    assert sweep[0.57] == 1 and sweep[0.58] == 0


def test_no_positive_class(spark):
    df = scored(spark, [0.2, 0.3], [0, 0])
    assert M.roc_auc(df).first()["roc_auc"] is None
    assert M.average_precision(df).first()["average_precision"] == 0.0
    assert M.best_f1_threshold(df).first()["threshold"] == 0.5


def test_crowded_scores_spread_over_ranges_with_exact_curves(spark):
    scores = [i * 1e-8 for i in range(990)] + [0.5 + i / 100 for i in range(10)]
    labels = [i % 7 == 0 for i in range(1000)]
    df = scored(spark, scores, labels)
    per = M.score_ranges(df.select("model", "score"), 8)
    assert max(r["count"] for r in per.groupBy("_bk").count().collect()) < 300
    curve = {r["threshold"]: (r["tp"], r["fp"]) for r in M.score_curve(df, 8).collect()}
    for k in (0, 1, 500, 995):
        above = labels[k:]
        assert curve[scores[k]] == (sum(above), len(above) - sum(above))
    assert M.roc_auc(df).first()["roc_auc"] == pytest.approx(brute_auc(scores, labels))
