"""Event-time features and wire formatting of timestamps.

Hour buckets, hour of day and weekday are defined in UTC. They are computed
from the instant's epoch microseconds, so the result does not depend on the
session time zone, and the arithmetic stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.columns import as_column

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# English weekday names starting from Thursday, the weekday of 1970-01-01.
_WEEKDAYS_FROM_EPOCH = ("Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday")


def hour_start(ts: Column | str) -> Column:
    """The UTC hour an instant falls in (the instant truncated to the hour)."""
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, used as the day partition."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """0-23, the UTC hour of an instant, as a 64-bit integer."""
    micros = F.unix_micros(as_column(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("long")


def day_of_week(ts: Column | str) -> Column:
    """Full English weekday name of an instant in UTC."""
    days = F.floor(F.unix_micros(as_column(ts)) / F.lit(_MICROS_PER_DAY))
    names = F.array(*[F.lit(n) for n in _WEEKDAYS_FROM_EPOCH])
    return F.when(days.isNotNull(), F.element_at(names, (F.pmod(days, F.lit(7)) + 1).cast("int")))


def wire_timestamp(ts: Column | str) -> Column:
    """ISO 8601 UTC text ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``; the fraction only when microseconds are not 0."""
    c = as_column(ts)
    micros = F.unix_micros(c)
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    second_of_day = F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000))
    frac = F.pmod(micros, F.lit(1_000_000))

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(second_of_day / 3600)),
        two(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        two(F.pmod(second_of_day, F.lit(60))),
    )
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), clock, fraction, F.lit("Z")))
