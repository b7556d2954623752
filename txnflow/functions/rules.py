"""Business rules that enrich a transaction: merchant category, risk score and amount band.

Every rule list is ordered and the first rule that holds wins. The tables are
arguments so that a deployment can change them; the defaults are the rules the
pipeline has always applied. All rules compile to one ``CASE WHEN`` chain, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions.columns import as_column

# Current merchant rules: category, then the exact, case-sensitive merchant names it covers.
MERCHANT_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("E-commerce", ("Amazon", "Apple", "Steam")),
    ("Retail", ("Walmart", "Target")),
    ("Food & Beverage", ("Local_Cafe",)),
    ("Fuel", ("Gas_Station",)),
)

# Older merchant rules, used before Retail and Fuel were introduced.
LEGACY_MERCHANT_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("E-commerce", ("Amazon", "Apple", "Steam")),
    ("Food & Beverage", ("Local_Cafe",)),
)

DEFAULT_CATEGORY = "Other"

# Risk rules: (requires the fraud flag, amount strictly above this or None, score).
RISK_RULES: tuple[tuple[bool, float | None, float], ...] = (
    (True, 1000.0, 0.9),
    (True, None, 0.7),
    (False, 500.0, 0.3),
)
DEFAULT_RISK = 0.1

# Amount bands: (amount strictly below this, label); anything else gets the last label.
AMOUNT_BUCKETS: tuple[tuple[float, str], ...] = (
    (50.0, "Small (<$50)"),
    (200.0, "Medium ($50-$200)"),
    (1000.0, "Large ($200-$1000)"),
)
TOP_BUCKET = "Very Large (>$1000)"

# Risk score at or above which a transaction counts as high risk.
HIGH_RISK_THRESHOLD = 0.7


def categorize_merchant(
    merchant: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = MERCHANT_CATEGORIES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of a merchant name by exact, case-sensitive match; ``default`` when no rule names it."""
    m = as_column(merchant)
    expr: Column | None = None
    for category, names in rules:
        cond = m.isin(list(names)) if len(names) > 1 else m == names[0]
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def categorize_merchant_legacy(merchant: Column | str) -> Column:
    """Category under the older rule table, which has no Retail or Fuel."""
    return categorize_merchant(merchant, LEGACY_MERCHANT_CATEGORIES)


def score_risk(
    flag: Column | str,
    amount: Column | str,
    rules: Sequence[tuple[bool, float | None, float]] = RISK_RULES,
    default: float = DEFAULT_RISK,
) -> Column:
    """Risk score from the fraud flag and the amount.

    A null flag or amount makes every rule that uses it false, so such rows fall
    through to later rules exactly as SQL three-valued logic does.
    """
    f, a = as_column(flag), as_column(amount)
    expr: Column | None = None
    for needs_flag, above, score in rules:
        parts = ([f] if needs_flag else []) + ([a > F.lit(above)] if above is not None else [])
        cond = parts[0]
        for p in parts[1:]:
            cond = cond & p
        value = F.lit(float(score))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = F.lit(float(default))
    return fallback if expr is None else expr.otherwise(fallback)


def bucket_amount(
    amount: Column | str,
    buckets: Sequence[tuple[float, str]] = AMOUNT_BUCKETS,
    top: str = TOP_BUCKET,
) -> Column:
    """Amount band label. A null amount satisfies no comparison and gets the top band."""
    a = as_column(amount)
    expr: Column | None = None
    for below, label in buckets:
        cond = a < F.lit(below)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(top) if expr is None else expr.otherwise(F.lit(top))
