"""Hot keys: one user, one merchant and one hour each hold a large share of the rows."""

import random
from collections import Counter, defaultdict

import pytest

from helpers import utc
from txnflow.operators.aggregates import hourly_fraud_metrics, merchant_hourly_stats
from txnflow.schemas import SILVER


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        user = "hot-user" if hot else f"u{rng.randrange(400)}"
        merchant = "Amazon" if hot or i % 5 == 0 else f"m{rng.randrange(60)}"
        hour = 7 if hot else rng.randrange(24)
        ts = utc(2024, 1, 15, hour, rng.randrange(60), rng.randrange(60), rng.randrange(1_000_000))
        flag = rng.random() < 0.1
        amount = round(rng.uniform(-5, 2000), 2)
        risk = 0.9 if flag and amount > 1000 else 0.7 if flag else 0.3 if amount > 500 else 0.1
        rows.append((f"t{i}", user, amount, merchant, "Other", ts, flag, risk, "b", hour, "Monday", utc(2024, 1, 16)))
    return rows, spark.createDataFrame(rows, SILVER).repartition(7)


def test_hourly_metrics_under_skew(skewed):
    rows, df = skewed
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[r[5].hour].append(r)
    got = {r.metric_timestamp.hour: r for r in hourly_fraud_metrics(df).collect()}
    assert got.keys() == by_hour.keys()
    for hour, rs in by_hour.items():
        g = got[hour]
        counts = Counter(r[3] for r in rs)
        best = max(counts.values())
        assert g.total_transactions == len(rs)
        assert g.fraud_transactions == sum(r[6] for r in rs)
        assert g.total_volume == pytest.approx(sum(r[2] for r in rs), abs=1e-6)
        assert g.top_merchant == min(m for m, n in counts.items() if n == best)
        assert g.high_risk_users_count == len({r[1] for r in rs if r[7] >= 0.7})


def test_merchant_metrics_under_skew(skewed):
    rows, df = skewed
    expected = Counter((r[3], r[5].hour) for r in rows)
    got = {(r.merchant, r.metric_timestamp.hour): r.transaction_count for r in merchant_hourly_stats(df).collect()}
    assert got == dict(expected)
