"""Approximate amount flags stay within the allowed error of the exact job."""

from __future__ import annotations

import os

from riskloom.plans.ledger import amount_statistics_flags, approx_amount_flags


def test_approximate_flags_differ_on_at_most_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.row_id: r for r in amount_statistics_flags(spark, folder).collect()}
    approx = {r.row_id: r for r in approx_amount_flags(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    differ = sum(1 for k in exact if exact[k].isHighAmount != approx[k].isHighAmount)
    assert differ <= 0.01 * len(exact) + 1
    assert all(exact[k].amountBin == approx[k].amountBin for k in exact)
    assert all(exact[k].amountToMeanRatio == approx[k].amountToMeanRatio for k in exact)
