"""Streams: closed windows only, exactly-once landing, restart without loss or repeats, replay safety."""

import os
import tempfile

import pytest

from helpers import BOUNDARY, bag, boundary_bronze, payload, utc
from txnflow.schemas import INBOUND, SILVER
from txnflow.sources.warehouse import Warehouse

AS_OF = utc(2024, 1, 16)


def folder(label):
    return tempfile.mkdtemp(prefix=f"{label}-")


def inbound_rows(spark, ids):
    rows = [(f"m-{t}", ts, payload(t, u, a, m, ts, f), {"transaction_id": t, "origin": "edge"})
            for t, u, a, m, ts, f, *_ in BOUNDARY if t in ids]
    return spark.createDataFrame(rows, INBOUND)


def test_load_that_broke_off_is_completed(spark):
    wh = Warehouse.create(spark, folder("wh") + "/wh")
    rows = boundary_bronze(spark).unionAll(boundary_bronze(spark, {"t01"}))
    wh.append(boundary_bronze(spark, {"t02"}), "bronze")
    wh.append_once(boundary_bronze(spark, {"t01", "t04"}), "bronze", "a")
    os.rmdir(f"{wh.root}/_loads/bronze/a/done")  # as if the load had stopped after two rows
    for _ in range(2):
        wh.append_once(rows, "bronze", "a")
    assert bag(wh.read("bronze").collect()) == bag(rows.unionAll(boundary_bronze(spark, {"t02"})).collect())
