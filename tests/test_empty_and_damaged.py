"""Empty feeds, damaged state and long error texts."""

import os

import pytest

from changewatch.operators.audit import key_profile
from changewatch.plans import monitor
from changewatch.plans.state import StateStore


def test_empty_feed_has_a_row_for_each_key(spark):
    rows = key_profile(spark.createDataFrame([], "a long, b long"), ["a", "b"]).orderBy("key_column").collect()
    assert [(r.key_column, r.rows, r.null_keys, r.distinct_keys, r.surplus_rows, r.uniqueness_ratio) for r in rows] == [
        ("a", 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, None),
    ]


def test_damaged_state_is_not_empty_state(spark, state_dir):
    store = StateStore(spark, state_dir)
    assert store.read_raw("seen_pks").count() == 0
    os.makedirs(f"{state_dir}/seen_pks/cycle=1")
    with open(f"{state_dir}/seen_pks/cycle=1/part-0.parquet", "w") as file:
        file.write("made up for the test: no Parquet")
    with pytest.raises(Exception):
        store.read_raw("seen_pks").count()


def test_error_texts_stay_whole(spark):
    import datetime as dt

    outcome = monitor.TableOutcome("t", False, "x" * 2000)
    now = dt.datetime(2024, 1, 1)
    assert monitor.run_records(spark, "c", "poll", [outcome], now, now).first().error_msg == "x" * 2000


def test_seeding_reports_an_unreadable_source(spark, data_root, state_dir):
    from changewatch.plans.jobs import FACT_FEED, FLAGGED_SOURCE, _frames

    def unreadable():
        raise OSError("source is unreadable (made up for the test)")

    folder = f"{data_root}/sf0.001"
    store = StateStore(spark, state_dir)
    start = spark.read.parquet(f"{folder}/skill_snapshots.parquet").selectExpr("min(snapshot_at) AS t").first().t
    frames = dict(_frames(spark, folder), **{FLAGGED_SOURCE.name: unreadable})
    with pytest.raises(RuntimeError, match="unreadable"):
        monitor.seed(store, frames, [FLAGGED_SOURCE, FACT_FEED], start)
    assert [r.target_table for r in store.read("run_log").where("status = 'ERROR'").collect()] == [FLAGGED_SOURCE.name]
    assert {r.target_table for r in store.read("seen_pks").select("target_table").distinct().collect()} == {FACT_FEED.name}
