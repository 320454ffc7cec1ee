"""The sequence model's parameter search, with few and small trials."""

from __future__ import annotations

import random

import pytest
from riskloom.plans.sequence_search import assert_users_in_one_fold, draw_sequence_params
from riskloom.sources.payments import clean_payments


def test_parameters_follow_from_the_seed():
    first, again = ([draw_sequence_params(rng) for _ in range(50)] for rng in (random.Random(3), random.Random(3)))
    assert first == again and len({p["learning_rate"] for p in first}) == 50
    assert all(0.0001 <= p["learning_rate"] <= 0.003 and 0.15 <= p["dropout"] <= 0.5 for p in first)


def test_a_user_in_two_folds_is_refused(spark):
    windows = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1)], "user_id string, fold int")
    assert_users_in_one_fold(windows)
    with pytest.raises(AssertionError, match="1 users"):
        assert_users_in_one_fold(windows.union(spark.createDataFrame([("b", 0)], windows.schema)))
