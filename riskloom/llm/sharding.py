"""Uniform shuffle of rows into shards of exact sizes.

How many rows each input partition sends to each shard follows the multivariate
hypergeometric law: it is what a uniform permutation of all rows would give. Drawing
that small matrix first makes the rest local: rows are permuted within their
partition, dealt to shards by position, exchanged, and permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.stored import read_text_table, stored

SHARDS = 8
ROWS_PER_SORT = 50_000
_DRAWN_SINGLY = 32


def _draw(counts: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows drawn without replacement come from each partition.

    Taking every row with the same probability gives a uniform choice of about ``n`` rows;
    the few too many or too few are drawn in the same way. This is exact at every size.
    """
    if n <= _DRAWN_SINGLY:
        drawn = np.zeros_like(counts)
        for _ in range(n):
            left = np.cumsum(counts - drawn)
            drawn[np.searchsorted(left, rng.integers(left[-1]), "right")] += 1
        return drawn
    drawn = rng.binomial(counts, n / int(counts.sum()))
    more = n - int(drawn.sum())
    return drawn + _draw(counts - drawn, more, rng) if more >= 0 else drawn - _draw(drawn, -more, rng)


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (first axis) sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    left = np.array(counts, np.int64)
    total, matrix = int(left.sum()), []
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        matrix.append(_draw(left, size, rng))
        left = left - matrix[-1]
    return np.array(matrix).T


def _order(seed: int) -> Column:
    return F.xxhash64("row_no", F.lit(seed))


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal every row of ``docs`` to a ``shard`` and a ``slot`` in it.

    Shard sizes differ by one row at most. ``slot`` counts from 0 without gaps and
    orders the shard at random. Content plays no part, so nulls, long texts and
    repeated rows are dealt like any others. The result is two columns ``doc`` (a
    struct of the row) and ``place``, which keeps equal column names apart.

    The driver sees one number per input partition and shard, never rows.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.struct("*").alias("doc"), F.spark_partition_id().alias("part"),
                              F.monotonically_increasing_id().alias("row_no")), "rows")
    counts = sorted(rows.groupBy("part").count().collect())
    matrix = communication_matrix([c["count"] for c in counts], shards, seed)
    # One row per input partition: small enough for every executor.
    ends = spark.createDataFrame(
        [(c["part"], e) for c, e in zip(counts, np.cumsum(matrix, axis=1).tolist())],
        "part int, ends array<bigint>")
    place = F.row_number().over(Window.partitionBy("part").orderBy(_order(seed), "row_no"))
    dealt = (rows.select("part", "row_no").withColumn("place", place)
             .join(F.broadcast(ends), "part")
             .select("row_no", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard")))
    # Each shard is permuted in ranges of the second hash that one task can sort.
    ranges = max(1, sum(c["count"] for c in counts) // (shards * ROWS_PER_SORT))
    dealt = dealt.withColumn("range", F.pmod(_order(seed + 1), F.lit(ranges)))
    sizes = dealt.groupBy("shard", "range").count()
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy(_order(seed + 2), "row_no"))
    slots = (dealt.withColumn("inside", inside).join(first, ["shard", "range"])
             .select("row_no", F.struct("shard", (F.col("first") + F.col("inside") - 1).alias("slot"))
                     .alias("place")))
    return rows.join(slots, "row_no").select("doc", "place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and position, with the size and checksum of its text."""
    placed = shuffle_into_shards(read_text_table(spark, data_dir, "documents"))
    text = F.coalesce("doc.text", F.lit(""))
    return placed.select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))
