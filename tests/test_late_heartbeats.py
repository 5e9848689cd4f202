"""Ticks from a heartbeat stream when heartbeats come late, against the batch report."""

import datetime as dt

from changewatch import model
from changewatch.operators.ticks import cdc_cycle_intervals
from changewatch.plans.state import StateStore
from changewatch.streaming.reports import stream_ticks
from tests.oracle import assert_same, rows_of_spark

NOON = dt.datetime(2025, 1, 1, 12)


def test_a_late_heartbeat_withdraws_the_only_tick(spark, tmp_path):
    at = lambda minute: NOON + dt.timedelta(minutes=minute)
    beat = lambda table, minute, top: (f"{table}{minute}", table, "ts", top if top is None else at(top), 1, 0, 0, 0, at(minute), 0)
    store = StateStore(spark, f"{tmp_path}/state")
    for beats in ([beat("a", 0, 0), beat("a", 2, 2), beat("b", 0, 0), beat("b", 2, 1)], [beat("a", 1, None)], [beat("b", 1, -5)]):
        spark.createDataFrame(beats, model.HEARTBEAT_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = stream_ticks(spark, f"{tmp_path}/in", store, f"{tmp_path}/checkpoint")
        want = cdc_cycle_intervals(spark.read.parquet(f"{tmp_path}/in")).drop("heartbeat_id")
        assert_same(rows_of_spark(got.select(want.columns)), rows_of_spark(want))
    assert {row.target_table for row in got.collect()} == {"b"}
