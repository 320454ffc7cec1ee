"""Amount shape features: log/root transforms, round-number and size flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_transforms(amount: Column | str) -> dict[str, Column]:
    a = _col(amount)
    return {"amount_log": F.log1p(a), "amount_sqrt": F.sqrt(a), "amount_cuberoot": F.cbrt(a)}


def round_flags(amount: Column | str) -> dict[str, Column]:
    """Amount is an exact multiple of 100, 1,000 and 10,000."""
    a = _col(amount)
    return {f"is_round_{m}": ((a % F.lit(float(m))) == 0).cast("int")
            for m in (100, 1000, 10000)}


def size_flags(amount: Column | str) -> dict[str, Column]:
    """Left-closed size bands with cuts at 1e3, 1e4, 1e5 and 1e6."""
    a = _col(amount)
    return {
        "is_very_small": (a < 1e3).cast("int"),
        "is_small": ((a >= 1e3) & (a < 1e4)).cast("int"),
        "is_medium": ((a >= 1e4) & (a < 1e5)).cast("int"),
        "is_large": ((a >= 1e5) & (a < 1e6)).cast("int"),
        "is_very_large": (a >= 1e6).cast("int"),
    }
