"""Small column helpers shared by the rule and parsing functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(value: str | dt.datetime | None) -> dt.datetime:
    """A timezone-aware UTC instant from ISO text (``Z`` or offset) or a datetime; now when None."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    out = dt.datetime.fromisoformat(text)
    return out if out.tzinfo else out.replace(tzinfo=dt.timezone.utc)


def instant_literal(value: str | dt.datetime | None) -> Column:
    """A timestamp literal for a run time, resolved once on the driver so every task sees the same value."""
    return F.lit(parse_instant(value)).cast("timestamp")


def parse_interval(text: str | dt.timedelta) -> dt.timedelta:
    """Parse ``"1 hour"``, ``"24 hours"``, ``"30 minutes"``, ``"1 day"`` or a timedelta."""
    if isinstance(text, dt.timedelta):
        return text
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return dt.timedelta(seconds=float(amount) * seconds)
