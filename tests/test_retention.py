"""Nightly retention of the change log: against SQL, after stops and repeats, and without the old events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changewatch.plans.retention import RETENTION_RUN_SQL, RetentionStore, retention_run_job
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

MIDNIGHT = dt.datetime(2025, 3, 10)


def log(spark, *events):
    """Events given as (change_id, days before MIDNIGHT, latency)."""
    rows = [(i, "t", "I", "1", None if days is None else MIDNIGHT - dt.timedelta(days), latency) for i, days, latency in events]
    schema = "change_id string, target_table string, change_type string, row_pk string, observed_at timestamp_ntz, observation_latency_sec bigint"
    missing = [F.lit(None).cast("timestamp_ntz").alias("source_lastupdateddate"), F.lit(None).cast("string").alias("cdcstatus_observed")]
    return spark.createDataFrame(rows, schema).select("*", *missing)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(retention_run_job(spark, data_dir)), rows_of_duck(duck(data_dir), RETENTION_RUN_SQL))


def test_limits_are_inclusive(spark, state_dir):
    store = RetentionStore(spark, state_dir)
    second = 1 / 86400
    days = [1, 30, 30 + second, 90, 90 + second, 365, 365 + second, 0, None]
    store.run(log(spark, *[(str(i), day, 5) for i, day in enumerate(days)], ("0", 1, 5), (None, 1, None), (None, 1, None)), MIDNIGHT)
    counts = {row.tier: row.n for row in store.totals().groupBy("tier").agg(F.sum("event_count").alias("n")).collect()}
    assert counts == {"detail": 4, "hourly": 2, "daily": 2}


def test_totals_outlive_their_events(spark, state_dir, monkeypatch):
    first = log(spark, ("a", 1, 10), ("b", 1.01, 20), ("c", 1.02, None), ("d", 30, 7), ("e", 89.5, 9))
    store = RetentionStore(spark, state_dir)
    assert store.run(first, MIDNIGHT)
    before = sorted(rows_of_spark(store.totals()), key=str)

    def stop(*_):
        raise OSError("stopped")

    later = MIDNIGHT + dt.timedelta(40)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_finish", stop)
        with pytest.raises(OSError):
            store.run(log(spark), later)
    assert sorted(rows_of_spark(store.totals()), key=str) == before

    assert store.run(log(spark), later)  # the first events are no longer in the log
    assert not store.run(first, later) and not store.run(first, MIDNIGHT)
    assert store.expired() == [] and store.read("detail").isEmpty()
    got = {(row.tier, row.event_count, row.avg_latency_sec, row.max_latency_sec) for row in store.totals().collect()}
    assert got == {("hourly", 1, 10.0, 10), ("hourly", 2, 20.0, 20), ("hourly", 1, 7.0, 7), ("daily", 1, 9.0, 9)}

    RetentionStore(spark, state_dir).run(log(spark), MIDNIGHT + dt.timedelta(100))
    got = {(row.tier, row.event_count, row.avg_latency_sec) for row in RetentionStore(spark, state_dir).totals().collect()}
    assert got == {("daily", 1, 10.0), ("daily", 2, 20.0), ("daily", 1, 7.0), ("daily", 1, 9.0)}
