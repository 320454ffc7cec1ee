"""Collocations against a count of every phrase, on small awkward texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from riskloom.llm import collocations
from tests.llm.conftest import SCHEMA


def scored(rows, min_count, max_words=5):
    """The same report from a plain count of all phrases."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[1:][i:j]) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p))
              if a >= f[(p[0], *p[1:][i:j])] and j - i < len(p) - 1}
    out = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * n[lang] // (x * y), k) for k, (x, y) in enumerate(cuts))
            out[lang, " ".join(words)] = (a, *cuts[k], n[lang], score)
    return out


def test_phrases_and_scores_match_a_count_of_every_phrase(spark, odd_texts):
    rng = random.Random(8)
    common = ["the", "of", "New", "york", "City", "é", "Ω", "a-b", "x"]

    def text():
        parts = [rng.choice([*common, "new york city hall", "one two three four five six", "of the"]) for _ in range(60)]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\r\n"]) for p in parts)
    rows = [(rng.choice(["en", "en", None, "und", "fr"]), text()) for _ in range(120)] + [(None, t) for _, t in odd_texts]
    docs = spark.createDataFrame([(i, t, lang, "s", 0, "k") for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations.collocations(docs, min_count=12).collect()
    assert len(got) == len({(r["lang"], r["phrase"]) for r in got})
    assert {(r["lang"], r["phrase"]): tuple(r)[2:] for r in got} == scored(rows, 12)


def test_dense_tiles_and_sorted_pairs_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 16)
    monkeypatch.setattr(collocations, "TILED", 64)
    rng = np.random.default_rng(2)
    first, second = (np.minimum(rng.geometric(0.05, 5000) - 1, 200) for _ in range(2))
    keys, counts, place = collocations.count_pairs(first, second)
    assert (keys[place] == (first << 32 | second)).all()
    assert dict(zip(keys.tolist(), counts.tolist())) == Counter((first << 32 | second).tolist())


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**12
    row = ("en", "new york", 2, big, [2 * big, big], [2 * big + 1, big], None, 10**14)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(
        [row], "lang string, phrase string, words int, count long, starts array<long>, ends array<long>, longer long, n long"))
    assert collocations.collocations(None).first()["score"] == 1000 * big * 10**14 // (2 * big * (2 * big + 1))


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
