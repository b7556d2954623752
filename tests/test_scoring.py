"""Learned fraud scores: quality on transactions not learned from, and independence from the senders' flags."""

from pyspark.sql import functions as F

from helpers import bronze_frame, payload, utc
from txnflow.operators.parsing import parse_transactions
from txnflow.plans.scoring import FraudModel, learn_fraud_model, unflagged_transactions
from txnflow.session import fresh_folder


def test_flags_change_no_score_and_a_stored_model_scores_alike(spark):
    at = utc(2024, 1, 15)
    past = spark.createDataFrame([("Shop", 10.0 + i % 7, False) for i in range(50)] + [("Shop", 900.0, True)] * 3,
                                 "merchant string, amount double, is_fraud_candidate boolean")
    path = fresh_folder(spark, "model-test") + "/model"
    model = learn_fraud_model(past, path)
    sent = [payload(f"t{i}", "u", 800.0, "Shop", at, flag) for i, flag in enumerate([True, False, "maybe", None, {"a": 1}])]
    sent += ['{"transaction_id":"t5","user_id":"u","amount":800,"merchant":"Shop","timestamp":"2024-01-15T00:00:00Z"}',
             payload("new", "u", 12.0, "Elsewhere", at, True), payload("bad", "u", "x", "Shop", at, True), None]
    rows = unflagged_transactions(bronze_frame(spark, [(d, f"m{i}", at) for i, d in enumerate(sent)]))
    got = {r.transaction_id: r.fraud_probability for r in model.score(rows).collect()}
    assert set(got) == {"t0", "t1", "t2", "t3", "t4", "t5", "new"}
    assert len({got[f"t{i}"] for i in range(6)}) == 1 and got["t0"] > 0.5 > got["new"] >= 0
    assert {r.transaction_id: r.fraud_probability for r in FraudModel.load(spark, path).score(rows).collect()} == got
    assert model.score(rows).where(F.isnan("fraud_probability")).count() == 0
