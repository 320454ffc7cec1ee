"""Calendar features from timestamps and from ledger hour steps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(ts: Column | str, default_missing: bool = False) -> dict[str, Column]:
    """hour, day_of_week (Monday 0), day_of_month, month of a timestamp.

    With ``default_missing`` a null timestamp gives 12, 1, 15, 1.
    """
    t = _col(ts)
    cols = {
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "day_of_month": F.dayofmonth(t),
        "month": F.month(t),
    }
    if default_missing:
        defaults = {"hour": 12, "day_of_week": 1, "day_of_month": 15, "month": 1}
        cols = {k: F.coalesce(v, F.lit(defaults[k])) for k, v in cols.items()}
    return {k: v.cast("int") for k, v in cols.items()}


def cyclical_hour(hour: Column | str) -> dict[str, Column]:
    h = _col(hour).cast("double")
    angle = F.lit(2 * math.pi) * h / F.lit(24.0)
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def step_columns(step: Column | str) -> dict[str, Column]:
    """Ledger hour step -> hour of day, day number, night, weekday, weekend, day, month."""
    s = _col(step)
    hour = F.pmod(s, F.lit(24))
    day = F.floor(s / F.lit(24))
    dow = F.pmod(day, F.lit(7))
    return {
        "hourOfDay": hour.cast("int"),
        "dayNumber": day.cast("int"),
        "isNightTime": ((hour >= 23) | (hour < 5)).cast("int"),
        "dayOfWeek": dow.cast("int"),
        "isWeekend": dow.isin(5, 6).cast("int"),
        "day_of_month": (F.pmod(day, F.lit(31)) + 1).cast("int"),
        "month": F.least(F.floor(day / F.lit(30)) + 1, F.lit(12)).cast("int"),
    }


def parse_text_time(text: Column | str) -> Column:
    """Parse ISO ``yyyy-MM-dd HH:mm:ss``, else day-first ``dd/MM/yyyy HH:mm``; else null.

    Impossible dates give null rather than an error.
    """
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm")),
    ).cast("timestamp_ntz")
