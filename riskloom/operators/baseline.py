"""Compare each row with the user's last few earlier legitimate rows.

With the history pass each row knows ``legit_before`` (L), the number of
the user's legitimate rows before it, and each legitimate row its own legit
rank r = L + 1. A row's baseline is then the legitimate rows with rank in
[L - k + 1, L]: a range frame over one key. Rows are grouped in blocks of
consecutive legit ranks per user, and each block also receives the last
k - 1 legitimate rows of the previous block, so no window ever needs a
user's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def legit_baseline(history: DataFrame, k: int = 5, user: str = "user_id",
                   label: str = "is_fraud", block: int = 4096,
                   values: tuple[str, ...] = ("amount", "gap_hours", "count_24h")) -> DataFrame:
    """Add ``baseline_rows`` and ``base_<v>`` (mean over the baseline) per value."""
    if block < k:
        raise ValueError("block must be at least k")
    L = F.col("legit_before")
    queries = history.withColumn("_key", L).withColumn("_entry", F.lit(False)) \
        .withColumn("_blk", F.floor(L / block))
    legit = history.where(F.col(label) == 0).select(
        user, *[F.col(v).alias(f"_v_{v}") for v in values], (L + 1).alias("_key"))
    legit = legit.withColumn("_entry", F.lit(True)).withColumn("_blk", F.floor(F.col("_key") / block))
    halo = legit.where(F.pmod(F.col("_key"), F.lit(block)) >= block - (k - 1)) \
        .withColumn("_blk", F.col("_blk") + 1)
    rows = queries.unionByName(legit, allowMissingColumns=True) \
        .unionByName(halo, allowMissingColumns=True).repartition(user, "_blk")
    w = Window.partitionBy(user, "_blk").orderBy("_key").rangeBetween(-(k - 1), 0)
    entry = F.col("_entry")
    cols = {"baseline_rows": F.count(F.when(entry, F.lit(1))).over(w).cast("int")}
    for v in values:
        cols[f"base_{v}"] = F.avg(F.when(entry, F.col(f"_v_{v}"))).over(w)
    out = rows.withColumns(cols).where(~entry)
    return out.drop("_key", "_entry", "_blk", *[f"_v_{v}" for v in values])


def ratio(num, den):
    """num / den, null when the divisor is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)
