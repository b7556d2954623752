"""Shared builders and comparisons for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from txnflow.schemas import BRONZE


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def norm(v, digits: int | None = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v if digits is None else round(v, digits)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def bag(rows, digits: int | None = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def wire_time(ts: dt.datetime) -> str:
    base = ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    return base + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "Z"


def payload(tid, user, amount, merchant, ts, flag, **extra) -> str:
    body = {"transaction_id": tid, "user_id": user, "amount": amount, "merchant": merchant,
            "timestamp": wire_time(ts) if isinstance(ts, dt.datetime) else ts, "is_fraud_candidate": flag}
    body.update(extra)
    return json.dumps(body)


def bronze_frame(spark, rows):
    """rows: (data, message_id, publish_time) tuples; subscription and attributes are filled in."""
    out = [(d, "projects/test/subscriptions/landing", m, p, json.dumps({"transaction_id": m})) for d, m, p in rows]
    return spark.createDataFrame(out, BRONZE)


# The boundary transactions of a Monday (2024-01-15), published at their event time:
# (id, user, amount, merchant, time, flag, expected category, risk, bucket).
BOUNDARY = [
    ("t01", "u1", 49.99, "Amazon", utc(2024, 1, 15, 14, 0, 0), False, "E-commerce", 0.1, "Small (<$50)"),
    ("t02", "u2", 50.00, "Amazon", utc(2024, 1, 15, 14, 10, 0, 500000), False, "E-commerce", 0.1, "Medium ($50-$200)"),
    ("t03", "u3", 200.00, "Walmart", utc(2024, 1, 15, 14, 20, 0), False, "Retail", 0.1, "Large ($200-$1000)"),
    ("t04", "u1", 500.00, "Target", utc(2024, 1, 15, 14, 30, 0), False, "Retail", 0.1, "Large ($200-$1000)"),
    ("t05", "u2", 500.01, "Gas_Station", utc(2024, 1, 15, 14, 40, 0), False, "Fuel", 0.3, "Large ($200-$1000)"),
    ("t06", "u3", 1000.00, "Unknown_Vendor", utc(2024, 1, 15, 14, 50, 0), True, "Other", 0.7, "Very Large (>$1000)"),
    ("t07", "u3", 1000.01, "Unknown_Vendor", utc(2024, 1, 15, 14, 59, 59, 999999), True, "Other", 0.9,
     "Very Large (>$1000)"),
    ("t08", "u1", 15.00, "Local_Cafe", utc(2024, 1, 15, 15, 0, 0), False, "Food & Beverage", 0.1, "Small (<$50)"),
    ("t09", "u4", 1500.00, "Steam", utc(2024, 1, 15, 15, 30, 0), False, "E-commerce", 0.3, "Very Large (>$1000)"),
    ("t10", "u4", 199.99, "Apple", utc(2024, 1, 15, 15, 45, 0), False, "E-commerce", 0.1, "Medium ($50-$200)"),
]


def boundary_bronze(spark, ids=None):
    rows = [(payload(t, u, a, m, ts, f), f"m-{t}", ts) for t, u, a, m, ts, f, *_ in BOUNDARY
            if ids is None or t in ids]
    return bronze_frame(spark, rows)
