"""Plant labelled fraud episodes into an existing payment table.

A share of users is picked, and the user's last few payments become a fraud
episode: the amount is scaled from the user's mean amount before the
episode, and the city, device and merchant may change. Times stay as they
are. Every random draw is a seeded hash of the user or transaction id, so
the result is reproducible and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.hashing import seeded_hash
from riskloom.operators.history import HistorySpec, with_history
from riskloom.vocab import DEVICES, LOCATIONS


@dataclass(frozen=True)
class EpisodeProfile:
    users: float            # share of users given an episode
    min_rows: int           # episode length range (last rows of the user)
    max_rows: int
    high_share: float       # share of episode rows using the high amount range
    high: tuple             # amount multiplier range for high rows
    low: tuple              # multiplier range for the other rows
    new_location: float     # probability of a different city
    new_device: float       # probability of a different device
    atm: float              # probability of an ATM withdrawal
    online_share: float     # of the rest: probability of an online-style merchant


# Episode profiles: a 15% / 2-4 row profile with strong amount jumps, an
# 18% variant for test files, and a 10% / 2-5 row profile with milder jumps
# and fewer context changes.
PROFILES = {
    "v2": EpisodeProfile(0.15, 2, 4, 1.0, (1.5, 3.0), (1.5, 3.0), 0.65, 0.60, 0.30, 0.0),
    "test": EpisodeProfile(0.18, 2, 4, 1.0, (1.5, 3.0), (1.5, 3.0), 0.65, 0.60, 0.35, 0.0),
    "v3": EpisodeProfile(0.10, 2, 5, 0.6, (1.1, 2.5), (0.6, 1.1), 0.35, 0.30, 0.20, 0.20),
}

ONLINE_MERCHANTS = ["Electronics", "Online Shopping", "Travel"]


def _u(seed: int, tag: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from the seeded hash of (tag, key)."""
    return seeded_hash(f"{seed}:{tag}", key).cast("double") / F.lit(float(1 << 32))


def _other(values: list[str], current: Column, draw: Column) -> Column:
    """A vocabulary value different from ``current`` (any value if unknown)."""
    n = len(values)
    arr = F.array(*[F.lit(v) for v in values])
    pos = F.coalesce(F.array_position(arr, current), F.lit(0))
    step = F.floor(draw * F.lit(n - 1)).cast("int") + 1
    idx = F.when(pos > 0, F.pmod(pos - 1 + step, F.lit(n))).otherwise(
        F.floor(draw * F.lit(n)).cast("int"))
    return F.element_at(arr, (idx + 1).cast("int"))


def inject_fraud(clean: DataFrame, profile: str | EpisodeProfile = "v3", seed: int = 42) -> DataFrame:
    """Return the payments with fraud episodes planted (same columns)."""
    p = PROFILES[profile] if isinstance(profile, str) else profile
    cols = clean.columns
    h = with_history(clean, HistorySpec(amount=None, modes=(), windows=()))
    user, txn = F.col("user_id"), F.col("transaction_id")
    picked = _u(seed, "user", user) < p.users
    length = F.lit(p.min_rows) + F.floor(_u(seed, "length", user)
                                         * F.lit(p.max_rows - p.min_rows + 1)).cast("int")
    h = h.withColumn("_len", F.when(picked, length).otherwise(F.lit(0)))
    h = h.withColumn("_ep", F.col("transaction_frequency") > F.col("user_rows") - F.col("_len"))
    amount0 = F.coalesce(F.col("amount"), F.lit(0.0))
    base = h.groupBy("user_id").agg(
        F.avg(F.when(~F.col("_ep"), amount0)).alias("_before"),
        F.min_by(amount0, F.col("transaction_frequency")).alias("_first"))
    h = h.join(base, "user_id")
    mean = F.coalesce(F.col("_before"), F.col("_first"))
    high = _u(seed, "kind", txn) < p.high_share
    d = _u(seed, "amount", txn)
    mult = F.when(high, F.lit(p.high[0]) + d * F.lit(p.high[1] - p.high[0])) \
        .otherwise(F.lit(p.low[0]) + d * F.lit(p.low[1] - p.low[0]))
    merchant = (F.when(_u(seed, "atm", txn) < p.atm, F.lit("ATM Withdrawal"))
                .when(_u(seed, "online", txn) < p.online_share,
                      F.element_at(F.array(*[F.lit(m) for m in ONLINE_MERCHANTS]),
                                   F.floor(_u(seed, "which", txn) * 3).cast("int") + 1))
                .otherwise(F.col("merchant_category")))
    ep = F.col("_ep")
    changed = {
        "amount": F.when(ep, F.round(mean * mult, 2)).otherwise(F.col("amount")),
        "location": F.when(ep & (_u(seed, "loc", txn) < p.new_location),
                           _other(LOCATIONS, F.col("location"), _u(seed, "locv", txn)))
        .otherwise(F.col("location")),
        "device_id": F.when(ep & (_u(seed, "dev", txn) < p.new_device),
                            _other(DEVICES, F.col("device_id"), _u(seed, "devv", txn)))
        .otherwise(F.col("device_id")),
        "merchant_category": F.when(ep, merchant).otherwise(F.col("merchant_category")),
        "is_fraud": F.when(ep, F.lit(1)).otherwise(F.col("is_fraud")).cast("int"),
    }
    return h.withColumns(changed).select(*cols)
