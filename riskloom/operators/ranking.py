"""Deterministic, partition-independent ranks by a seeded hash.

Sampling, splitting and fold assignment all order rows within a class by
``h(seed, key)`` (ties by key) and then take ranks against a quota. A window
partitioned by class would put each class in a single task, so the rank is
computed in two levels instead: the hash space is cut into equal-width
buckets (the hash is uniform, so buckets are balanced), rows are counted per
(class, bucket), running offsets over those small counts give each bucket's
first rank, and a row number inside the (class, bucket) partition finishes
the job. The hash space is cut into a fixed number of buckets, so the counts
table is bounded by (classes x buckets) whatever the data size and is
broadcast, and each row-level window holds about rows / buckets rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_hash

HASH_SPACE = 1 << 32


def hash_rank(df: DataFrame, key: str, seed: int | str = 42, by: str | None = None,
              buckets: int = 65536) -> DataFrame:
    """Add ``_h`` (the hash), ``_rank`` (1-based within ``by``) and ``_size``.

    ``_size`` is the number of rows in the row's ``by`` group (whole table if
    ``by`` is None). The offsets table has at most (groups x buckets) rows,
    a bound that does not grow with the data, so it is broadcast.
    """
    group = by or "_all"
    d = df.withColumn("_h", seeded_hash(seed, key))
    if by is None:
        d = d.withColumn("_all", F.lit(0))
    d = d.withColumn("_bk", F.floor(F.col("_h") * F.lit(buckets) / F.lit(HASH_SPACE)).cast("int"))
    counts = d.groupBy(group, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group, "_bk",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_bk")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_size"))
    joined = d.join(F.broadcast(offsets), [group, "_bk"])
    w = Window.partitionBy(group, "_bk").orderBy("_h", key)
    ranked = joined.withColumn("_rank", F.col("_off") + F.row_number().over(w))
    drop = ["_bk", "_off"] + (["_all"] if by is None else [])
    return ranked.drop(*drop)


def half_up(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def quota_half_up(size: Column, fraction: float | str) -> Column:
    """round(fraction x size), halves rounded up, in exact decimal arithmetic."""
    frac = Decimal(str(fraction))
    return F.round(size.cast("decimal(38,0)") * F.lit(frac), 0).cast("long")
