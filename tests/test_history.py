"""Behaviour before a transaction and merchant alerts, at their boundaries."""

import datetime as dt

from helpers import bag, utc
from txnflow.operators.history import merchant_fraud_alerts, user_history_signals
from txnflow.schemas import MERCHANT_ANALYTICS

NOON = utc(2024, 1, 15, 12)
TICK = dt.timedelta(microseconds=1)
DAY = dt.timedelta(days=1)


def silver(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, user_id string, amount double, merchant string, "
                                       "transaction_timestamp timestamp")


ROWS = [
    ("a", "u", 10.005, "Shop", NOON - DAY - TICK), ("b", "u", 20.0, "Shop", NOON - DAY), ("b", "u", 20.0, "Shop", NOON - DAY),
    ("c", "u", 5.0, "shop", NOON), ("d", "u", 7.0, "Shop", NOON), ("e", "U", 1.0, "Shop", NOON),
]


def test_a_day_includes_its_first_instant_and_no_row_of_the_same_instant(spark):
    got = {r.transaction_id: r for r in user_history_signals(silver(spark, ROWS)).collect()}
    assert [(got[i].transactions_24h, got[i].volume_24h, got[i].is_new_merchant) for i in "abcde"] == [
        (0, 0.0, True), (1, 10.005, False), (2, 40.0, True), (2, 40.0, False), (0, 0.0, True)]
    assert got["a"].seconds_since_previous is None and got["a"].average_before is None
    assert (got["b"].seconds_since_previous, got["c"].seconds_since_previous) == (1e-6, 86400.0)
    assert abs(got["c"].average_before - 50.005 / 3) < 1e-12


def test_later_transactions_change_no_signal(spark):
    before = bag(user_history_signals(silver(spark, ROWS)).collect(), digits=None)
    later = [("z", "u", 1e6, "Other", NOON + TICK), ("y", "u", 1.0, "Other", NOON + 9 * DAY)]
    after = user_history_signals(silver(spark, ROWS + later)).where("transaction_id not in ('y', 'z')")
    assert bag(after.collect(), digits=None) == before
    assert user_history_signals(silver(spark, [])).count() == 0


def test_alerts_on_exact_equality_and_on_a_clean_past(spark):
    def hour(merchant, at, count, flagged, category="Other"):
        return merchant, category, at, count, flagged, 0.0, 1.0, 1.0

    rows = [
        hour("even", NOON - 7 * DAY, 10, 1), hour("even", NOON, 10, 3),                       # 0.3 = 3 x 0.1
        hour("split", NOON - DAY, 5, 0, "Old"), hour("split", NOON - DAY, 5, 1), hour("split", NOON, 10, 3),
        hour("below", NOON - DAY, 10, 1), hour("below", NOON, 11, 3),
        hour("clean", NOON - DAY, 10, 0), hour("clean", NOON, 100, 3),
        hour("few", NOON - DAY, 10, 0), hour("few", NOON, 2, 2),
        hour("new", NOON - 7 * DAY - TICK, 10, 0), hour("new", NOON, 3, 3),
        hour("idle", NOON - DAY, 0, 0), hour("idle", NOON, 3, 3),
    ]
    got = merchant_fraud_alerts(spark.createDataFrame(rows, MERCHANT_ANALYTICS)).collect()
    assert {(r.merchant, r.fraud_rate, r.baseline_rate) for r in got} == {
        ("even", 0.3, 0.1), ("split", 0.3, 0.1), ("clean", 0.03, 0.0)}
