"""Per-user history features that never put one user's whole history in one task.

Every feature here is a function of a user's *earlier* rows in history order
(time, then key): running count, mean of earlier amounts, gap since the
previous row, counts of earlier rows within the last hour and day, account
age, and the most used earlier device and location.

The obvious plan, a window partitioned by user, sends each user's whole
history to one task. One busy account can hold a large share of all rows, so
the histories of busy users (more than ``hot_rows`` rows) are cut into chunks
of about ``chunk_rows`` rows, whatever time they span; every other user is a
single chunk. Rows are partitioned by (user, chunk), and each chunk receives
what it needs from earlier chunks as *carry rows* in the same shuffle: one per
(user, chunk) with prefix totals over all earlier chunks (row count, amount
sum, last time, first time, best mode so far), and one per (user, chunk,
value) with the earlier count of that value. They come from small
pre-aggregated chunk tables of the busy users, so they are cheap. All windows then
run on (user, chunk) partitions, one hash exchange serves them all, and results are
exact: the prefixes are plain sums, maxima and minima. The number of partitions
follows the number of rows, so a task sorts no more rows when the table grows.
Left to adaptive execution it would follow the bytes shuffled, and numbers like
these take few bytes there but many once they are sorted.

Chunk borders and velocity counts of busy users come from running totals per
second: the rows since ``t - k`` are all rows so far less those before
``t - k``. No row is copied, and one day of a user has at most 86,400 seconds,
however many rows lie in them. Rows of one second stay in one chunk.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

KIND_CARRY = 0
KIND_REAL = 1
DAY = 86400
# Carry rows stand before every payment, whatever its date.
CARRY_TIME = -2**62

# Exact decimal type for amount sums, so means do not depend on the order in
# which partial sums are combined.
SUM_TYPE = "decimal(38,10)"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (no zone maths)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), c)


def mode_names(column: str) -> tuple[str, str]:
    """Output names for the past mode of ``column`` and its change flag."""
    stem = column[:-3] if column.endswith("_id") else column
    return f"most_used_{stem}", f"{stem}_changed"


@dataclass(frozen=True)
class HistorySpec:
    """Which columns play which role, and the window and chunk sizes."""

    user: str = "user_id"
    time: str = "timestamp"
    key: str = "transaction_id"
    amount: str | None = "amount"
    label: str | None = None
    modes: tuple[str, ...] = ("device_id", "location")
    windows: tuple[int, ...] = (3600, 86400)
    # Users with more rows than this are split into chunks; others keep their
    # whole history in one window group.
    hot_rows: int = 100_000
    chunk_rows: int = 50_000
    # About so many rows are sorted by one task.
    task_rows: int = 100_000
    # The busy-user list is broadcast only when it has at most this many ids.
    max_hot_broadcast: int = 200_000


def velocity_name(seconds: int) -> str:
    if seconds % 3600 == 0:
        return f"count_{seconds // 3600}h"
    return f"count_{seconds}s"


def _second_totals(rows: DataFrame, spec: HistorySpec, tasks: int = 1) -> DataFrame:
    """Per user and second ``_t``: the chunk ``_c``, and for each velocity window the
    rows before it (``_old_<k>``). The result is partitioned by user and second.

    Every second asks for the running total just before its windows begin. Questions and
    counts are laid on one time line, which is cut by day.
    """
    u = spec.user
    counts = rows.groupBy(u, "_t").agg(F.count(F.lit(1)).alias("_n"))
    asked = F.explode(F.array(*[F.lit(w) for w in (0, *spec.windows)])).alias("_w")
    line = (counts.select(u, F.col("_t").alias("_at"), "_n", F.lit(None).cast("int").alias("_w"), "_t")
            .unionByName(counts.select(u, "_t", asked).select(
                u, (F.col("_t") - F.col("_w")).alias("_at"), F.lit(0).cast("long").alias("_n"), "_w", "_t"))
            .withColumn("_day", F.floor(F.col("_at") / DAY)).repartition(tasks, u, "_day"))
    days = line.groupBy(u, "_day").agg(F.sum("_n").alias("_day_n"))
    earlier = Window.partitionBy(u).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(u, "_day", F.coalesce(F.sum("_day_n").over(earlier), F.lit(0)).alias("_days_before"))
    before = Window.partitionBy(u, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    total = F.col("_days_before") + F.coalesce(F.sum("_n").over(before), F.lit(0))
    answers = line.join(days, [u, "_day"]).withColumn("_total", total).where("_w IS NOT NULL")

    def answer(window: int) -> Column:
        return F.max(F.when(F.col("_w") == window, F.col("_total")))
    return answers.select(u, "_t", "_w", "_total").repartition(tasks, u, "_t").groupBy(u, "_t").agg(
        F.floor(answer(0) / spec.chunk_rows).alias("_c"), *[answer(w).alias(f"_old_{w}") for w in spec.windows])


def with_history(df: DataFrame, spec: HistorySpec = HistorySpec()) -> DataFrame:
    """Add history features to every row of ``df``.

    Added columns: ``transaction_frequency`` (1-based position in the user's
    history), ``user_rows`` (rows of the user), ``past_mean`` and
    ``deviation_pct`` (if an amount column is given; null amounts count as
    0), ``gap_hours``, one ``count_<k>h`` per velocity window (earlier rows
    at or after t - k, same-instant earlier rows included), ``account_age_days``,
    ``most_used_<x>`` and ``<x>_changed`` per mode column, and
    ``legit_before`` (earlier rows with label 0) if a label column is given.
    Input columns are kept unchanged.
    """
    u = spec.user
    # Every branch below reads the input; storing it once keeps its own shuffles
    # (such as picking the latest versions) from running for each of them.
    timed = materialize(df).withColumn("_t", epoch_seconds(spec.time))
    # The list of busy users is stored, as several steps read it. It is broadcast when its
    # size is within bounds, else joined with a shuffle.
    hot = materialize(timed.groupBy(u).agg(F.count(F.lit(1)).alias("_un")).where(F.col("_un") > spec.hot_rows))
    n_hot, n_busy = hot.agg(F.count(F.lit(1)), F.sum("_un")).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(timed.count() / spec.task_rows))
    if spec.amount:
        timed = timed.withColumn("_a", F.coalesce(F.col(spec.amount), F.lit(0.0)).cast(SUM_TYPE))
    whole = {"_c": F.lit(0).cast("long"), **{f"_old_{w}": F.lit(None).cast("long") for w in spec.windows}}
    if n_hot:
        hot = hot.select(u)
        side = F.broadcast(hot) if n_hot <= spec.max_hot_broadcast else hot
        # Every second is laid on the time line once as a count and once for each question.
        parts = math.ceil(n_busy * (2 + len(spec.windows)) / spec.task_rows)
        busy = timed.join(side, u).repartition(parts, u, "_t")
        busy = materialize(busy.join(_second_totals(busy, spec, parts), [u, "_t"]))
        rows = (timed.join(side, u, "left_anti").withColumns(whole).unionByName(busy)
                .withColumn("_kind", F.lit(KIND_REAL)))
        for carry in _carry_rows(busy, spec):
            rows = rows.unionByName(carry, allowMissingColumns=True)
    else:
        rows = timed.withColumns(whole).withColumn("_kind", F.lit(KIND_REAL))
    # Without busy users every history is one chunk, and the user alone tells them apart.
    place = [u, "_c"] if n_hot else [u]
    return _with_features(rows.repartition(tasks, *place), spec, place, bool(n_hot))


def _carry_rows(base: DataFrame, spec: HistorySpec) -> list[DataFrame]:
    """What each chunk of the busy users' rows needs from their earlier chunks."""
    u, k = spec.user, spec.key
    unb = Window.unboundedPreceding
    # One grouping-sets aggregation yields the per-(user, chunk) totals and,
    # for every mode column, the per-(user, chunk, value) counts.
    sets = [[u, "_c"]] + [[u, "_c", m] for m in spec.modes]
    group_cols = [u, "_c"] + list(spec.modes)
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("_t").alias("_tmax"),
            F.min("_t").alias("_tmin"),
            F.max(F.struct(F.col("_t"), F.col(k).alias("_k"))).alias("_last")]
    if spec.amount:
        aggs.append(F.sum("_a").alias("_s"))
    if spec.label:
        aggs.append(F.sum(F.when(F.col(spec.label) == 0, 1).otherwise(0)).alias("_nl"))
    gid = F.grouping_id(*group_cols).alias("_gid")
    if spec.modes:
        stats = base.groupingSets(sets, *group_cols).agg(gid, *aggs)
        full_mask = (1 << len(spec.modes)) - 1
        chunks = stats.where(F.col("_gid") == full_mask)
    else:
        chunks = base.groupBy(u, "_c").agg(*aggs)

    value_carries = []
    for i, m in enumerate(spec.modes):
        # Only column m is grouped: every other mode column is aggregated away.
        mask = ((1 << len(spec.modes)) - 1) & ~(1 << (len(spec.modes) - 1 - i))
        vals = stats.where((F.col("_gid") == mask) & F.col(m).isNotNull()).select(
            u, "_c", m, "_n", "_last")
        vals = vals.withColumn(
            "_cum", F.sum("_n").over(Window.partitionBy(u, m).orderBy("_c")
                                     .rowsBetween(unb, Window.currentRow)))
        value_carries.append(vals.select(
            u, "_c", m, (F.col("_cum") - F.col("_n")).alias(f"_w_{m}")).where(f"_w_{m} > 0"))
        # Best (count, first to reach it) at the end of each chunk, as a
        # struct whose minimum is the mode: (-count, time, key, value).
        best = vals.groupBy(u, "_c").agg(F.min(F.struct(
            (-F.col("_cum")).alias("c"), F.col("_last._t").alias("t"),
            F.col("_last._k").alias("id"), F.col(m).alias("v"))).alias(f"_b_{m}"))
        chunks = chunks.join(best, [u, "_c"], "left")

    wu = Window.partitionBy(u).orderBy("_c")
    prev = wu.rowsBetween(unb, -1)
    whole = Window.partitionBy(u)
    carried = {
        "p_rows": F.coalesce(F.sum("_n").over(prev), F.lit(0)).cast("long"),
        "p_last_t": F.max("_tmax").over(prev),
        "first_t": F.min("_tmin").over(whole),
        "user_rows": F.sum("_n").over(whole).cast("long"),
    }
    if spec.amount:
        carried["p_sum"] = F.coalesce(F.sum("_s").over(prev), F.lit(0).cast(SUM_TYPE))
    if spec.label:
        carried["p_legit"] = F.coalesce(F.sum("_nl").over(prev), F.lit(0)).cast("long")
    for m in spec.modes:
        carried[f"best_{m}"] = F.min(f"_b_{m}").over(prev)
    carry = chunks.select(
        F.col(u), F.col("_c"),
        F.struct(*[v.alias(n) for n, v in carried.items()]).alias("_carry"),
        F.lit(CARRY_TIME).alias("_t"),
        F.lit("").alias(k),
        F.lit(KIND_CARRY).alias("_kind"))

    return [carry, *[vc.withColumn("_t", F.lit(CARRY_TIME)).withColumn(k, F.lit(""))
                     .withColumn("_kind", F.lit(KIND_CARRY)) for vc in value_carries]]


def _with_features(rows: DataFrame, spec: HistorySpec, place: list[str], carried: bool) -> DataFrame:
    """The history features of rows that are partitioned by ``place``, user and chunk.

    Only busy users have carry rows, and with ``carried`` false nobody has; a history that
    is whole starts from nothing.
    """
    k = spec.key
    unb = Window.unboundedPreceding
    W = Window.partitionBy(*place).orderBy("_t", k)
    run = W.rowsBetween(unb, Window.currentRow)
    before = W.rowsBetween(unb, -1)
    is_real = F.col("_kind") == KIND_REAL
    real_i = is_real.cast("long")

    # Running count of each mode value, seeded by its value-carry row.
    for m in spec.modes:
        wm = Window.partitionBy(*place, m).orderBy("_t", k).rowsBetween(unb, Window.currentRow)
        weight = F.when(is_real & F.col(m).isNotNull(), F.lit(1)).otherwise(
            F.coalesce(F.col(f"_w_{m}"), F.lit(0)) if carried else F.lit(0))
        rows = rows.withColumn(f"_cnt_{m}", F.sum(weight).over(wm))

    cols = {
        "_rn_local": F.sum(real_i).over(run),
        "_first_local": F.min(F.when(is_real, F.col("_t"))).over(run),
        "_prev_local": F.max(F.when(is_real, F.col("_t"))).over(before),
    }
    if carried:
        cols["_cy"] = F.max("_carry").over(run)
    if spec.amount:
        cols["_psum_local"] = F.sum(F.when(is_real, F.col("_a"))).over(before)
    if spec.label:
        cols["_legit_local"] = F.sum(F.when(is_real & (F.col(spec.label) == 0), 1)
                                     .otherwise(0)).over(before)
    for m in spec.modes:
        s_m = F.when(is_real & F.col(m).isNotNull(), F.struct(
            (-F.col(f"_cnt_{m}")).alias("c"), F.col("_t").alias("t"),
            F.col(k).alias("id"), F.col(m).alias("v")))
        cols[f"_within_{m}"] = F.min(s_m).over(before)
    rows = rows.withColumns(cols)
    # These windows come later, as they can use the order that the rows have by then.
    Wt = Window.partitionBy(*place).orderBy("_t")
    rows = rows.withColumns({
        "_rows_local": F.sum(real_i).over(Window.partitionBy(*place)),
        **{f"_old_{w}": F.coalesce(F.col(f"_old_{w}"), F.sum(real_i).over(Wt.rangeBetween(unb, -w - 1)), F.lit(0))
           for w in spec.windows}}).where(is_real)

    def or_carried(name: str, otherwise: Column) -> Column:
        return F.coalesce(F.col(f"_cy.{name}"), otherwise) if carried else otherwise

    rn = or_carried("p_rows", F.lit(0).cast("long")) + F.col("_rn_local")
    prev_t = F.coalesce(F.col("_prev_local"), F.col("_cy.p_last_t")) if carried else F.col("_prev_local")
    out = {
        "transaction_frequency": rn,
        "user_rows": or_carried("user_rows", F.col("_rows_local")),
        "gap_hours": F.when(prev_t.isNull(), F.lit(0.0))
                      .otherwise((F.col("_t") - prev_t) / F.lit(3600.0)),
        "account_age_days": (F.col("_t") - or_carried("first_t", F.col("_first_local"))) / F.lit(86400.0),
    }
    for w in spec.windows:
        out[velocity_name(w)] = (rn - 1 - F.col(f"_old_{w}")).cast("int")
    if spec.label:
        out["legit_before"] = or_carried("p_legit", F.lit(0).cast("long")) + F.coalesce(F.col("_legit_local"), F.lit(0))
    if spec.amount:
        own = F.coalesce(F.col(spec.amount), F.lit(0.0))
        psum = or_carried("p_sum", F.lit(0).cast(SUM_TYPE)) + F.coalesce(F.col("_psum_local"), F.lit(0).cast(SUM_TYPE))
        out["past_mean"] = F.when(rn == 1, own).otherwise(
            psum.cast("double") / (rn - 1).cast("double"))
    for m in spec.modes:
        most, changed = mode_names(m)
        best = F.col(f"_within_{m}")
        if carried:
            best = F.least(F.col(f"_cy.best_{m}"), best)
        out[most] = F.coalesce(best.getField("v"), F.col(m))
    rows = rows.withColumns(out)
    tail = {}
    if spec.amount:
        own = F.coalesce(F.col(spec.amount), F.lit(0.0))
        pm = F.col("past_mean")
        tail["deviation_pct"] = F.when(pm == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * (own - pm) / pm)
    for m in spec.modes:
        most, changed = mode_names(m)
        tail[changed] = F.when(F.col(m).eqNullSafe(F.col(most)), F.lit(0)).otherwise(F.lit(1))
    rows = rows.withColumns(tail)
    helpers = [c for c in rows.columns if c.startswith("_")]
    return rows.drop(*helpers)
