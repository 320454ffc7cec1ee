"""Seeded, portable hash used to order rows for deterministic sampling.

``h(seed, key)`` is the first eight hex digits of md5("<seed>:<key>") read
as an unsigned integer. It depends only on the key, so a selection that
orders by it is independent of partitioning and file order, and any SQL
engine with md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
