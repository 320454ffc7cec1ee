"""Peak payer counts on a hand-worked account and on random transfers."""

from __future__ import annotations

import random

from riskloom.plans.investigations import peak_payers

SCHEMA = "account string, payer string, step long"


def test_a_payer_counts_once_in_a_span(spark):
    rows = [("m", payer, step) for payer, step in (("A", 1), ("B", 20), ("A", 30), ("C", 60))]
    assert tuple(peak_payers(spark.createDataFrame(rows, SCHEMA)).first()) == ("m", 2, 1)


def test_peaks_match_a_count_of_every_span(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), rng.choice("ABCDEFG"), rng.randint(1, 120)) for _ in range(150)]
    expected = set()
    for account in "xyz":
        own = [(p, s) for a, p, s in rows if a == account]
        count, back = max((len({p for p, t in own if s <= t < s + 24}), -s) for _, s in own)
        expected.add((account, count, -back))
    assert set(map(tuple, peak_payers(spark.createDataFrame(rows, SCHEMA)).collect())) == expected
