"""Table profiles: missing values, class balance, frequencies and contrasts.

Every profile is one or two grouped aggregations with map-side partial
aggregation; results are small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and missing values per column (NaN counts as missing for doubles)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.col(f"m_{f.name}").alias("missing"))
        for i, f in enumerate(df.schema.fields)])).alias("s")
    long = wide.select("_rows", stack)
    return long.select(
        F.col("s.column_name").alias("column_name"), F.col("_rows").alias("rows"),
        F.col("s.missing").alias("missing"),
        F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * F.col("s.missing") / F.col("_rows")).alias("missing_pct"),
        F.col("s.pos").alias("_pos")).orderBy("_pos").drop("_pos")


def class_balance(df: DataFrame, label: str, dataset: str) -> DataFrame:
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    total = F.sum("rows").over(w)
    fraud = F.sum(F.when(F.col("label") == 1, F.col("rows"))).over(w)
    legit = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(w)
    return counts.select(
        F.lit(dataset).alias("dataset"), "label", "rows",
        (F.lit(100.0) * F.col("rows") / total).alias("share_pct"),
        F.when(F.coalesce(fraud, F.lit(0)) == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(legit, F.lit(0)) / fraud).alias("legit_per_fraud"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, most frequent first, then by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.col("count").desc(), F.col(column)))


def fraud_rate_by(df: DataFrame, column: str, label: str, dimension: str) -> DataFrame:
    """Rows and 100 x mean label per value (null is a group), highest first."""
    g = df.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), (F.lit(100.0) * F.avg(label)).alias("fraud_pct"))
    return g.select(F.lit(dimension).alias("dimension"), "value", "rows", "fraud_pct")


def category_share(df: DataFrame, column: str, label: str) -> DataFrame:
    """Each category's share of rows within each class, dense-ranked."""
    c = df.groupBy(label, column).agg(F.count(F.lit(1)).alias("rows"))
    cls = Window.partitionBy(label)
    return c.select(
        F.col(label).cast("int").alias(label), column, "rows",
        (F.lit(100.0) * F.col("rows") / F.sum("rows").over(cls)).alias("share_pct"),
        F.dense_rank().over(cls.orderBy(F.col("rows").desc())).cast("int").alias("rank"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; null when a column is constant.

    Uses the centred co-moment aggregates (numerically stable and mergeable
    across partitions), all in one aggregation pass.
    """
    cast = {c: F.col(c).cast("double") for c in columns}
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            y, x = cast[a], cast[b]
            corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            aggs.append(corr.alias(f"c_{i}_{columns.index(b)}"))
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  F.col(f"c_{lo}_{hi}").alias("corr")))
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.x", "p.y", "p.corr")
