"""Awkward documents shared by the tests of the text jobs."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, edits, shared passages, nulls, empty, very long and repeated rows."""
    base, other = words(1, 200), words(2, 120)
    edited = base[:100] + ["changed"] + base[101:]
    return [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, " ".join(other)),
        (5, " ".join(words(3, 30) + base[20:60] + words(4, 30))), (6, None), (7, ""), (8, "  \n\t"),
        (9, "three short words"), (10, "three short words"), (11, " ".join(words(5, 30_000))),
        (12, "Zwölf Boxkämpfer jagen\nüber den Deich\n" + " ".join(other[:40])), (12, "same id, other text"),
        (4, " ".join(other)), (None, " ".join(base[:150])), (None, None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "k") for i, t in odd_texts], SCHEMA)
