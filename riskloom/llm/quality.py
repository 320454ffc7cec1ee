"""Selection of documents by an ordinal quality model.

Graded ratings (0 toxic, 1 poor, 2 good) are ordered, so one weight vector over
hashed text features places a document on a scale and two ordered thresholds cut
that scale: ``P(grade <= k) = sigmoid(threshold_k - score)``. The model yields an
expected grade and the probability of the highest grade, which selects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shingles import mix, text_slices, word_hashes
from riskloom.llm.stored import in_arrow, read_text_table
from riskloom.session import ship_package

FEATURE_BITS = 18
RATED_ROWS = 20_000
MIN_GOOD = 0.5

_BREAKS = np.ones(256, bool)
_BREAKS[128:] = False
for _first, _last in (b"09", b"AZ", b"az"):
    _BREAKS[_first:_last + 1] = False
# Bytes counted together: capitals, digits, and every other ASCII character by itself.
_SIGNS = np.arange(256)
_SIGNS[65:91] = 65
_SIGNS[48:58] = 48
_SIGNS[97:123] = _SIGNS[128:] = 97


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature numbers of each text: its distinct words, and how it is written.

    The latter are coarse levels of the share of capitals, of digits and of each sign
    among all characters, and of distinct words among all words.
    """
    top = np.uint64(64 - FEATURE_BITS)
    for _, data, offsets in text_slices(texts):
        hashes, _, _, first = word_hashes(data, offsets, _BREAKS)
        words = (hashes >> top).astype(np.int32)
        signs = _SIGNS[data]
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            distinct = np.unique(words[a:b])
            shares = np.bincount(signs[offsets[i]:offsets[i + 1]], minlength=128)[:128]
            levels = np.log2(shares * 1000 / max(shares.sum(), 1) + 1)
            levels[97] = len(distinct) / max(b - a, 1) * 10
            codes = np.arange(128) * 64 + levels.astype(int) + 1
            style = (mix(codes[levels > 0].astype(np.uint64)) >> top).astype(np.int32)
            yield np.union1d(distinct, style)


@dataclass
class OrdinalModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each threshold ``k``, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int = 3,
                epochs: int = 30, rate: float = 0.05, decay: float = 1e-4,
                min_rows: int = 5, seed: int = 0) -> OrdinalModel:
    """Fit by mini-batch Adam; features in fewer than ``min_rows`` rows get no weight.

    Threshold gaps are kept positive by learning their logarithms.
    """
    lengths = np.array([len(f) for f in features])
    flat = np.concatenate(features)
    counts = np.bincount(flat, minlength=1 << FEATURE_BITS)
    used = np.flatnonzero(counts >= min_rows)
    place = np.full(1 << FEATURE_BITS, -1)
    place[used] = np.arange(len(used))
    kept = place[flat]
    rows = np.repeat(np.arange(len(features)), lengths)[kept >= 0]
    kept = kept[kept >= 0]
    ends = np.searchsorted(rows, np.arange(len(features) + 1))
    size = len(used)
    # Parameters: weights, the lowest threshold, logarithms of the gaps above it.
    x = np.zeros(size + n_grades - 1)
    x[size] = -4.0
    m, v, rng, step = np.zeros_like(x), np.zeros_like(x), np.random.default_rng(seed), 0
    for epoch in range(epochs):
        order = rng.permutation(len(features))
        for batch in np.array_split(order, max(min(30, len(order)), len(order) // 256)):
            n = ends[batch + 1] - ends[batch]
            at = np.repeat(ends[batch] - np.cumsum(n) + n, n) + np.arange(n.sum())
            row = np.repeat(np.arange(len(batch)), n)
            scores = np.bincount(row, x[kept[at]], len(batch))
            gaps = np.exp(x[size + 1:])
            cuts = x[size] + np.concatenate([[0], np.cumsum(gaps)])
            tail = 1 / (1 + np.exp(np.clip(cuts - scores[:, None], -30, 30)))
            # Gradient of the log-likelihood of the grade's own interval.
            hi = np.concatenate([np.ones((len(batch), 1)), tail], axis=1)
            lo = np.concatenate([tail, np.zeros((len(batch), 1))], axis=1)
            grade = grades[batch]
            own = np.maximum(hi[np.arange(len(batch)), grade] - lo[np.arange(len(batch)), grade], 1e-9)
            slope = tail * (1 - tail) / own[:, None]
            k = np.arange(n_grades - 1)
            by_cut = slope * ((grade[:, None] == k) * 1.0 - (grade[:, None] == k + 1))
            by_score = -by_cut.sum(axis=1)
            g = np.zeros_like(x)
            g[:size] = -np.bincount(kept[at], by_score[row], size) / len(batch) + decay * x[:size]
            cut = -by_cut.mean(axis=0)
            g[size] = cut.sum()
            g[size + 1:] = np.cumsum(cut[::-1])[::-1][1:] * gaps
            step += 1
            m = 0.9 * m + 0.1 * g
            v = 0.99 * v + 0.01 * g * g
            speed = rate * (1 - epoch / epochs)
            x -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = x[:size]
    return OrdinalModel(weights, x[size] + np.concatenate([[0], np.cumsum(np.exp(x[size + 1:]))]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(text_features(batch.column(1)), pa.list_(pa.int32()))],
            ["grade", "features"])


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        rated_rows: int = RATED_ROWS) -> OrdinalModel | None:
    """Fit on at most ``rated_rows`` rated documents, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and the 0/1 ratings ``quality`` and ``toxic``; rows
    with a null rating or id are ignored. Without any rated document there is no model.
    """
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    rated = (labels.select("doc_id", grade.alias("grade")).dropna().dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rated_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    rows = in_arrow(texts.select("grade", "text"), _feature_rows,
                    "grade int, features array<int>").toArrow()
    if not len(rows):
        return None
    features = [np.asarray(x.values) for x in rows["features"]]
    return fit_ordinal(features, np.asarray(rows["grade"], dtype=int))


def rating(model: OrdinalModel, text: str = "text") -> Column:
    """A struct column ``(expected_grade, p_good)`` rating the text column named ``text``."""
    @F.arrow_udf("struct<expected_grade: double, p_good: double>")
    def rate(texts: pa.Array) -> pa.Array:
        scores = np.array([model.weights[f].sum() for f in text_features(texts)], float)
        tails = model.tails(scores)
        return pa.StructArray.from_arrays([tails.sum(axis=1), tails[:, -1]],
                                          ["expected_grade", "p_good"])
    return rate(F.col(text))


def select_good(docs: DataFrame, labels: DataFrame, min_good: float = MIN_GOOD) -> DataFrame:
    """Documents that reach the highest grade with probability ``min_good`` or more.

    All columns are kept and a struct column ``rating`` is added (replacing one of
    that name). Every row is judged on its own whole text, repeated rows alike; a
    text that is null or holds no letters or digits is rejected. If no document is rated,
    nothing tells good from bad: all others stay, with a null rating.
    """
    ship_package(docs.sparkSession)
    model = train_quality_model(docs, labels)
    readable = docs.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    if model is None:
        return readable.withColumn("rating", F.lit(None).cast("struct<expected_grade: double, p_good: double>"))
    return readable.withColumn("rating", rating(model)).where(F.col("rating.p_good") >= min_good)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents worth training on, with their expected grade."""
    chosen = select_good(read_text_table(spark, data_dir, "documents"),
                         read_text_table(spark, data_dir, "labels"))
    return chosen.select("doc_id", "rating.expected_grade", "rating.p_good")
