"""Exact money sums.

Floating-point sums depend on the order rows arrive in, so the same hour could
total 3300.0099999999998 in one run and 3300.0100000000002 in the next. Amounts
are therefore summed in fixed point, as whole ten-thousandths of a unit in a
64-bit integer: exact for any amount with up to four decimals (cents and
half-cents alike), as fast as a floating sum, and combinable map-side. The
units are summed in two parts, whole billions and the rest, so that no number
of rows that a table can hold overflows either.

Each sum carries four partial aggregates: the two parts, a plain floating sum,
and the largest rounding residue seen. A group whose amounts all sit on the
fixed-point grid reports the exact total; any other group, such as one holding an amount with more decimals,
a NaN or an infinity, reports the floating sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.columns import as_column

# Fixed-point resolution: amounts are counted in ten-thousandths.
MONEY_SCALE = 10_000
# Largest distance from the grid still read as an on-grid amount (float noise of amount * scale).
RESIDUE_TOLERANCE = 1e-3
BILLION = 1_000_000_000
# From this size on a double no longer holds an amount to four decimals.
MAX_EXACT_AMOUNT = 1e11


def _units(amount: Column) -> Column:
    return F.rint(amount * F.lit(float(MONEY_SCALE)))


def _exact_ok(amount: Column) -> Column:
    return ~F.isnan(amount) & (F.abs(amount) < F.lit(MAX_EXACT_AMOUNT))


def money_parts(amount: Column | str, prefix: str) -> list[Column]:
    """Partial aggregates of an exact sum of ``amount``, in the columns of :func:`money_columns`."""
    a = as_column(amount)
    ok = _exact_ok(a)
    units = F.when(ok, _units(a)).cast("long")
    residue = F.when(a.isNull(), F.lit(0.0)).when(ok, F.abs(a * F.lit(float(MONEY_SCALE)) - _units(a))) \
        .otherwise(F.lit(float("inf")))
    return [
        F.sum(units % BILLION).alias(f"{prefix}_units"),
        F.sum(((units - units % BILLION) / BILLION).cast("long")).alias(f"{prefix}_billions"),
        F.sum(a).alias(f"{prefix}_float"),
        F.max(residue).alias(f"{prefix}_residue"),
    ]


def merge_money_parts(prefix: str, keep: Column | None = None) -> list[Column]:
    """Aggregates that combine partial rows of :func:`money_parts` (optionally only rows where ``keep``)."""
    def pick(c: str) -> Column:
        return F.when(keep, F.col(c)) if keep is not None else F.col(c)

    return [
        F.sum(pick(f"{prefix}_units")).alias(f"{prefix}_units"),
        F.sum(pick(f"{prefix}_billions")).alias(f"{prefix}_billions"),
        F.sum(pick(f"{prefix}_float")).alias(f"{prefix}_float"),
        F.max(pick(f"{prefix}_residue")).alias(f"{prefix}_residue"),
    ]


def money_total(prefix: str) -> Column:
    """The sum from its parts: exact when every amount was on the grid, else the floating sum."""
    units = F.col(f"{prefix}_billions").cast("decimal(19,0)") * F.lit(BILLION).cast("decimal(10,0)") + F.col(f"{prefix}_units")
    exact = (units * F.lit("0.0001").cast("decimal(4,4)")).cast("double")
    on_grid = (F.col(f"{prefix}_residue") <= F.lit(RESIDUE_TOLERANCE)) & F.col(f"{prefix}_units").isNotNull()
    return F.when(on_grid, exact).otherwise(F.col(f"{prefix}_float"))


def money_columns(prefix: str) -> list[str]:
    return [f"{prefix}_units", f"{prefix}_billions", f"{prefix}_float", f"{prefix}_residue"]
