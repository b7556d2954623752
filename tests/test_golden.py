"""Boundary rows, irregular payloads and the hourly metrics they give."""

import json

import pytest

from helpers import  bronze_frame, payload, utc
from txnflow.operators import parsing
from txnflow.operators.aggregates import hourly_fraud_metrics, merchant_hourly_stats
from txnflow.plans.gold import build_fraud_metrics, build_merchant_analytics

AS_OF = utc(2024, 1, 16, 0, 0, 0)


GOOD = dict(tid="p1", user="u1", amount=10.0, merchant="Amazon", ts="2024-01-15T14:00:00Z", flag=False)


def variant(**change):
    body = {"transaction_id": GOOD["tid"], "user_id": GOOD["user"], "amount": GOOD["amount"],
            "merchant": GOOD["merchant"], "timestamp": GOOD["ts"], "is_fraud_candidate": GOOD["flag"]}
    for k, v in change.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


# Deliberately malformed payloads, made up for the test: (data, expected reason or None when valid).
IRREGULAR = [
    ("{oops", "malformed_json"),
    (None, "malformed_json"),
    ('["not", "an", "object"]', "malformed_json"),
    (variant(transaction_id=KeyError), "missing_id"),
    (variant(transaction_id=None), "missing_id"),
    (variant(user_id=None), "missing_field"),
    (variant(merchant={"value": "Amazon"}), "missing_field"),
    (variant(amount=KeyError), "missing_field"),
    (variant(amount=[1, 2]), "missing_field"),
    (variant(amount="abc"), "bad_amount"),
    (variant(amount="1,273.00"), "bad_amount"),
    (variant(timestamp="2024-01-15 14:00:00"), "bad_timestamp"),
    (variant(timestamp="2024-02-30T00:00:00Z"), "bad_timestamp"),
    (variant(timestamp="2024-01-15T14:00:00+01:00"), "bad_timestamp"),
    (variant(timestamp=1705327200), "bad_timestamp"),
    (variant(is_fraud_candidate="yes"), "bad_flag"),
    (variant(is_fraud_candidate=1), "bad_flag"),
    (variant(amount="12.50"), None),
    (variant(amount=-5), None),
    (variant(amount=4.143e1), None),
    (variant(is_fraud_candidate="TRUE"), None),
    (variant(merchant="amazon"), None),
    (variant(merchant='{"value": 1}'), None),
    (variant(transaction_id=""), None),
    (variant(channel="web"), None),
    (variant(user_id=None, amount="abc"), "missing_field"),
    ('{"transaction_id": "p1", "user_id": "u1", "amount": NaN, "merchant": "Amazon", '
     '"timestamp": "2024-01-15T14:00:00Z", "is_fraud_candidate": false}', "bad_amount"),
]


def test_irregular_payload_reasons(spark):
    ts = utc(2024, 1, 15, 14)
    bronze = bronze_frame(spark, [(d, f"m{i}", ts) for i, (d, _) in enumerate(IRREGULAR)])
    got = {r.message_id: r.reason for r in parsing.with_payload(bronze).select("message_id", "reason").collect()}
    assert got == {f"m{i}": reason for i, (_, reason) in enumerate(IRREGULAR)}


def test_late_delivery_bands(spark):
    from txnflow.operators.audits import late_deliveries

    ev = utc(2024, 1, 15, 12)
    cases = [(utc(2024, 1, 15, 12, 0, 30), "under_1_minute"), (utc(2024, 1, 15, 12, 30), "under_1_hour"),
             (utc(2024, 1, 15, 20), "under_1_day"), (utc(2024, 1, 18, 12), "over_1_day"),
             (utc(2024, 1, 15, 11), "future"), (utc(2024, 1, 15, 13), "under_1_day")]
    rows = [(payload(f"l{i}", "u", 1.0, "Amazon", ev, False), f"m{i}", p) for i, (p, _) in enumerate(cases)]
    got = {(r.publish_date.day, r.lateness): r.message_count for r in late_deliveries(bronze_frame(spark, rows)).collect()}
    assert got == {(15, "under_1_minute"): 1, (15, "under_1_hour"): 1, (15, "under_1_day"): 2, (18, "over_1_day"): 1,
                   (15, "future"): 1}
