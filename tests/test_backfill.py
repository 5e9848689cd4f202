"""Repairs of the fact feed's log and proposals for the watch list, against SQL."""

import datetime as dt

import pytest

from changewatch.plans.backfill import FACT_BACKFILL_SQL, fact_backfill_job, missed_events, repair_feed
from changewatch.plans.reports import HISTORY_END
from changewatch.plans.state import StateStore
from changewatch.plans.watching import PROPOSE_WATCH_LIST_SQL, propose_watch_list_report
from changewatch.sources.catalog import FACT_FEED, read_table
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repair_logs_what_polls_missed(spark, data_root, state_dir, dataset, monkeypatch):
    data_dir, first = f"{data_root}/{dataset}", HISTORY_END - dt.timedelta(days=7)
    want = rows_of_duck(duck(data_dir), FACT_BACKFILL_SQL)
    assert {row[3] for row in want} == {"no_time", "late", "reused_key"}
    with monkeypatch.context() as patch:  # the first repair stops before its commit
        commit = StateStore.commit
        patch.setattr(StateStore, "commit", lambda store, cycle, tables, kind, through: 1 / 0 if kind == "repair" else commit(store, cycle, tables, kind, through))
        with pytest.raises(ZeroDivisionError):
            fact_backfill_job(spark, data_dir, state_dir)
    store, feed = StateStore(spark, state_dir), read_table(spark, data_dir, "activity_fact")
    before = store.read("change_log").count()
    assert_same(rows_of_spark(fact_backfill_job(spark, data_dir, state_dir)), want)
    assert store.read("change_log").count() == before + len(want)
    assert missed_events(feed, store.read("change_log"), FACT_FEED, first, HISTORY_END).isEmpty()
    assert repair_feed(store, feed, FACT_FEED, first, HISTORY_END).isEmpty()
    assert store.read("change_log").count() == before + len(want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_proposed_settings(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(propose_watch_list_report(spark, data_dir)), rows_of_duck(duck(data_dir), PROPOSE_WATCH_LIST_SQL))


def test_settings_of_a_table_that_loses_keys(spark):
    from changewatch.operators.watching import proposed_settings

    times = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]
    rows = [("a", times[0], "1", None), ("a", times[2], "1", None), ("b", times[0], "1", "U"), ("b", times[0], "2", "D"), ("b", times[1], "2", "D"), ("b", times[2], "1", "I"), ("b", times[2], None, "D")]
    src = spark.createDataFrame(rows, "target_table string, snapshot_at timestamp_ntz, row_pk string, cdc_status string")
    watch = spark.createDataFrame([("b", True, False, True)], "target_table string, has_status boolean, soft_deletes boolean, sweep boolean")
    got = {row.target_table: tuple(row)[1:] for row in proposed_settings(src, watch).collect()}
    assert got == {"a": (False, True, False, 0, False, 0, False, None), "b": (True, False, True, 1, True, 2, True, ["soft_deletes"])}
