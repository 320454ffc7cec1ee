"""Exact, linearly interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` merges every distinct value into one buffer in
the final aggregation task. Here each wanted rank is found by narrowing: a
pass counts the candidate values in equal-width buckets (a small grouped
count), the bucket holding the rank becomes the next candidate interval,
and once an interval holds few enough values they are fetched and the rank
is read off. Every pass is a distributed scan with a tiny result, and the
values of a bucket form a contiguous run in sorted order, so the answer is
exact.

Arrays with one value per feature are handled without making a row of every value
(:func:`array_quantiles`): tasks count a few leading bits of each feature's values in small
histograms that add up, and the next pass looks at the next bits of the values that
share the wanted rank's bits so far. Five passes settle all 64 bits.

Quantiles use the usual linear interpolation between the order statistics
at ranks floor(p (n - 1)) and ceil(p (n - 1)) (0-based).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import ship_package

DIGIT_BITS = 13
SHIFTS = (52, 39, 26, 13, 0)  # the first pass takes sign and exponent
_SIGN = np.uint64(1 << 63)


def order_statistics(long_df: DataFrame, ranks: dict, buckets: int = 2048,
                     fetch_limit: int = 20000, max_rounds: int = 12) -> dict:
    """Values at the requested 0-based ranks of each group.

    ``long_df`` has columns ``g`` (group) and ``v`` (double, non-null);
    ``ranks`` maps group -> iterable of ranks. Returns {(g, rank): value}.
    """
    spark = long_df.sparkSession
    bounds = {row["g"]: (row["lo"], row["hi"], row["n"]) for row in
              long_df.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                        F.count(F.lit(1)).alias("n")).collect()}
    # state per target: (g, rank) -> [a, b, below, count]
    state = {}
    for g, rs in ranks.items():
        if g not in bounds:
            continue
        lo, hi, n = bounds[g]
        for r in rs:
            state[(g, r)] = [lo, hi, 0, n]
    result = {}
    for _ in range(max_rounds):
        open_t = {}
        for key, (a, b, below, cnt) in state.items():
            if key in result:
                continue
            if a == b:
                result[key] = a
            else:
                open_t[key] = (a, b, below, cnt)
        if not open_t:
            break
        small = [k for k, s in open_t.items() if s[3] <= fetch_limit]
        big = [k for k, s in open_t.items() if s[3] > fetch_limit]
        # Fetch small intervals whole (bounded by fetch_limit values each).
        if small:
            ivs = spark.createDataFrame(
                [(str(i), k[0], float(open_t[k][0]), float(open_t[k][1]))
                 for i, k in enumerate(small)], "tid string, g string, a double, b double")
            got = (long_df.join(F.broadcast(ivs), "g")
                   .where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
                   .groupBy("tid").agg(F.sort_array(F.collect_list("v")).alias("vs"))
                   .collect())
            by_tid = {row["tid"]: row["vs"] for row in got}
            for i, k in enumerate(small):
                vs = by_tid[str(i)]
                result[k] = vs[k[1] - open_t[k][2]]
        if not big:
            continue
        ivs = spark.createDataFrame(
            [(str(i), k[0], float(open_t[k][0]), float(open_t[k][1]))
             for i, k in enumerate(big)], "tid string, g string, a double, b double")
        width = (F.col("b") - F.col("a"))
        bucket = F.least(F.floor((F.col("v") - F.col("a")) / width * F.lit(buckets)),
                         F.lit(buckets - 1)).cast("int")
        hist = (long_df.join(F.broadcast(ivs), "g")
                .where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
                .groupBy("tid", bucket.alias("bk"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .collect())
        per = {}
        for row in hist:
            per.setdefault(row["tid"], []).append((row["bk"], row["n"], row["lo"], row["hi"]))
        for i, k in enumerate(big):
            a, b, below, cnt = open_t[k]
            need = k[1] - below
            acc = 0
            for bk, n, lo, hi in sorted(per[str(i)]):
                if acc + n > need:
                    state[k] = [lo, hi, below + acc, n]
                    break
                acc += n
    missing = [k for k in state if k not in result]
    if missing:
        raise RuntimeError(f"quantile search did not converge for {missing[:3]}")
    return result


def exact_quantiles(long_df: DataFrame, probs: list[float], **kw) -> dict:
    """Interpolated quantiles per group: {(g, p): value} over ``g``/``v`` columns."""
    counts = {row["g"]: row["n"] for row in
              long_df.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranks: dict = {}
    for g, n in counts.items():
        rs = set()
        for p in probs:
            pos = p * (n - 1)
            rs.update({math.floor(pos), math.ceil(pos)})
        ranks[g] = sorted(rs)
    stats = order_statistics(long_df, ranks, **kw)
    out = {}
    for g, n in counts.items():
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            vlo, vhi = stats[(g, lo)], stats[(g, hi)]
            out[(g, p)] = vlo + (pos - lo) * (vhi - vlo)
    return out


def column_quantiles(df: DataFrame, column: str, probs: list[float], **kw) -> dict:
    """Interpolated quantiles of one column's non-null values: {p: value}."""
    long_df = df.select(F.lit("_").alias("g"), F.col(column).cast("double").alias("v")) \
        .where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))
    q = exact_quantiles(long_df, probs, **kw)
    return {p: q[("_", p)] for p in probs if ("_", p) in q}


def _sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers in the same order; both zeros are equal."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN, ~bits, bits | _SIGN)


def _double(key: int) -> float:
    bits = np.uint64(key)
    return float((bits ^ _SIGN if bits & _SIGN else ~bits).view(np.float64))


def _count_digits(width: int, shift: int, wanted: list[tuple[int, int]]):
    """Histograms of the digit at ``shift`` among values of a feature that start with a prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(wanted), 1 << DIGIT_BITS), np.int64)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            digits = {}
            for slot, (feature, prefix) in enumerate(wanted):
                if feature not in digits:
                    own = rows[:, feature]
                    digits[feature] = _sortable(own[~np.isnan(own)]) >> np.uint64(shift)
                own = digits[feature]
                own = own[own >> np.uint64(DIGIT_BITS) == np.uint64(prefix)] & np.uint64((1 << DIGIT_BITS) - 1)
                counts[slot] += np.bincount(own.astype(np.int64), minlength=1 << DIGIT_BITS)
        slot, digit = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(digit), pa.array(counts[slot, digit])], ["slot", "digit", "n"])
    return run


def array_quantiles(arrays: DataFrame, width: int, probs: list[float]) -> list[dict[float, float]]:
    """Interpolated quantiles of each feature: one ``{p: value}`` per feature, empty without values.

    The only column of ``arrays`` holds arrays of doubles whose positions repeat the
    ``width`` features in order. Nulls and NaN are left out. ``arrays`` is read five times;
    each time the driver gets at most 8,192 counts for each feature and wanted rank.
    """
    ship_package(arrays.sparkSession)

    def histograms(shift: int, wanted: list[tuple[int, int]]) -> np.ndarray:
        found = (arrays.mapInArrow(_count_digits(width, shift, wanted), "slot long, digit long, n long")
                 .groupBy("slot", "digit").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros((len(wanted), 1 << DIGIT_BITS), np.int64)
        counts[found["slot"].astype(int), found["digit"].astype(int)] = found["n"]
        return counts.cumsum(axis=1)

    wanted = [(feature, 0) for feature in range(width)]
    totals = histograms(SHIFTS[0], wanted)
    last = totals[:, -1] - 1
    # Where each wanted rank lies: its bits so far, and its rank among the values that share them.
    places = {(feature, rank): (0, rank) for feature in range(width) if last[feature] >= 0
              for p in probs for rank in (math.floor(p * last[feature]), math.ceil(p * last[feature]))}
    for shift in SHIFTS:
        if shift != SHIFTS[0]:
            wanted = sorted({(feature, prefix) for (feature, _), (prefix, _) in places.items()})
            totals = histograms(shift, wanted)
        slots = {key: slot for slot, key in enumerate(wanted)}
        for (feature, rank), (prefix, left) in places.items():
            total = totals[slots[feature, prefix]]
            digit = int(np.searchsorted(total, left, side="right"))
            places[feature, rank] = (prefix << DIGIT_BITS | digit, left - (int(total[digit - 1]) if digit else 0))

    def quantile(feature: int, p: float) -> float:
        at = p * last[feature]
        low, high = (_double(places[feature, rank][0]) for rank in (math.floor(at), math.ceil(at)))
        return low + (at - math.floor(at)) * (high - low)
    return [{p: quantile(feature, p) for p in probs} if last[feature] >= 0 else {} for feature in range(width)]
