"""Laws of the jobs that look after stored tables."""

from helpers import bag, bronze_frame, payload, utc
from txnflow.functions.payload import timestamp_value
from txnflow.operators.audits import quarantine_replay
from txnflow.schemas import SILVER

AT = utc(2024, 1, 15, 14)


def test_replay_reads_more_event_times_only_under_the_new_rule(spark):
    times = {"space": "2024-01-15 14:00:00Z", "offset": "2024-01-15T16:30:00+02:30", "bare": "2024-01-15T14:00:00",
             "wrong": "2024-13-15T14:00:00", "fine": AT}
    bronze = bronze_frame(spark, [(payload(k, "u", 1.0, "Amazon", t, False), k, AT) for k, t in times.items()])
    silver = spark.createDataFrame([], SILVER)
    got = {r.message_id: (r.outcome, r.new_reason) for r in quarantine_replay(bronze, silver).collect()}
    assert got == {"space": ("loads", None), "offset": ("loads", None), "bare": ("loads", None),
                   "wrong": ("rejected", "bad_timestamp")}
    same = quarantine_replay(bronze, silver, timestamp_value)
    assert bag(same.select("outcome", "old_reason", "new_reason").collect()) == {
        ("rejected", "bad_timestamp", "bad_timestamp"): 4}
