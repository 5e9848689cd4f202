"""Monitoring a whole watch list, in batch and as a service, against going through the copies one by one."""

import datetime as dt
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from changewatch import model
from changewatch.operators import backtest
from changewatch.plans.state import StateStore
from changewatch.plans.watching import POLL_WATCH_LIST_SQL, poll_ledger, poll_watch_list_job, refresh_strategy_backtest_job, watch_copies, watched_rows
from changewatch.streaming.watching import SplitCopyError, start_watching
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_polls_match_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(poll_watch_list_job(spark, folder, copies_per_batch=3)), rows_of_duck(duck(folder), POLL_WATCH_LIST_SQL))


def plain_log(folder, upto=None):
    """The change log of all polls and sweeps: (table, type, key, source time, status, observed)."""
    read = lambda name: duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'").fetchall()
    copies, log = {}, []
    for copied_at, table, key, ts, status in read("source_copies"):
        copies.setdefault(copied_at, {}).setdefault(table, []).append((key, ts, status))
    times = sorted(copies)[:upto]
    for table, _, _, has_status, soft, sweep, _ in read("watch_list"):
        first = copies[times[0]].get(table, [])
        seen = {key for key, ts, _ in first if has_status or ts and ts > times[0] - DAY}
        held, mark, counted, vanished = {key for key, _, _ in first}, model.WATERMARK_FLOOR, set(), set()
        for at in times[1:]:
            rows = copies[at].get(table)
            if not rows:
                continue
            bound = mark - dt.timedelta(seconds=60) if has_status else at - DAY
            new = [row for row in rows if row[0] is not None and row[0] not in seen and row[1] and row[1] > bound]
            log += [(table, "I", str(key), ts, status if has_status else "I", at) for key, ts, status in new]
            seen |= {key for key, _, _ in new}
            flags = {row for row in rows if row[0] is not None and has_status and (row[2] == "U" or row[2] == "D" and soft)} - counted
            log += [(table, status, str(key), ts, status, at) for key, ts, status in flags]
            counted |= flags
            mark = max((ts for _, ts, _ in rows if ts), default=mark)
            now = {key for key, _, _ in rows}
            gone = (held - now - vanished - {None}) if sweep else set()
            log += [(table, "D", str(key), None, "silent-disappear", at) for key in gone]
            vanished, held = vanished | gone, now
    return log


def logged(store):
    rows = store.read("change_log").select("target_table", "change_type", "row_pk", "source_lastupdateddate", "cdcstatus_observed", "observed_at")
    return rows_of_spark(rows)


def arrive(spark, folder, target, first, last):
    """The copies from number ``first`` to before ``last`` appear in the folder ``target``, in several files."""
    copies = spark.read.parquet(f"{folder}/source_copies.parquet")
    times = sorted(row[0] for row in copies.select("copied_at").distinct().collect())[first:last]
    copies.where(F.col("copied_at").isin(times)).repartition(3).write.mode("append").parquet(target)


def test_service_runs_until_stopped_and_goes_on_after_a_restart(spark, data_root, tmp_path):
    folder, source, store = f"{data_root}/odd", f"{tmp_path}/copies", StateStore(spark, f"{tmp_path}/state")
    watch = spark.read.parquet(f"{folder}/watch_list.parquet")
    arrive(spark, folder, source, 0, 2)
    query = start_watching(spark, source, watch, store, f"{tmp_path}/checkpoint", every="1 second")
    query.processAllAvailable()
    assert query.isActive
    assert_same(logged(store), plain_log(folder, 2))
    arrive(spark, folder, source, 2, 5)
    for _ in range(120):
        if store.run_ledger().agg(F.max("started_at")).first()[0] == sorted({row[5] for row in plain_log(folder, 5)})[-1] and not query.status["isTriggerActive"]:
            break
        time.sleep(0.5)
    query.stop()
    assert_same(logged(store), plain_log(folder, 5))
    arrive(spark, folder, source, 5, 8)
    start_watching(spark, source, watch, store, f"{tmp_path}/checkpoint", every=None).awaitTermination()
    assert_same(logged(store), plain_log(folder))
    runs = store.run_ledger()
    assert runs.count() == runs.select("run_id").distinct().count() == 7 * (watch.count() + watch.where("sweep").count())


def test_split_copies_are_rejected_before_they_are_polled(spark, data_root, tmp_path):
    folder, source, store = f"{data_root}/odd", f"{tmp_path}/copies", StateStore(spark, f"{tmp_path}/state")
    watch = spark.read.parquet(f"{folder}/watch_list.parquet")
    arrive(spark, folder, source, 0, 2)
    with pytest.raises(Exception, match="split over micro-batches"):
        start_watching(spark, source, watch, store, f"{tmp_path}/a", every=None, max_files_per_trigger=2).awaitTermination()
    assert store.commits().count() == 0 and issubclass(SplitCopyError, RuntimeError)
    start_watching(spark, source, watch, store, f"{tmp_path}/b", every=None).awaitTermination()
    assert_same(logged(store), plain_log(folder, 2))


def test_a_table_that_breaks_while_it_is_read_stops_no_other(spark, data_root, tmp_path):
    folder, store = f"{data_root}/odd", StateStore(spark, f"{tmp_path}/state")
    watch = spark.read.parquet(f"{folder}/watch_list.parquet")
    bad = watch.where("sweep").first().target_table
    rows = watched_rows(spark.read.parquet(f"{folder}/source_copies.parquet"))
    times = [row[0] for row in rows.select("snapshot_at").distinct().collect()]
    broken = rows.withColumn("cdc_status", F.when(F.col("target_table") == bad, F.raise_error("disk lost")).otherwise(F.col("cdc_status")))
    watch_copies(store, rows, watch, sorted(times)[:1])
    watch_copies(store, broken, watch, times)
    ledger = poll_ledger(store)
    assert {row.status for row in ledger.where(F.col("target_table") == bad).collect()} == {"ERROR"}
    assert "disk lost" in store.run_ledger().where(F.col("target_table") == bad).first().error_msg
    assert_same([row for row in logged(store)], [row for row in plain_log(folder) if row[0] != bad])


def test_an_empty_watch_list(spark, data_root, tmp_path):
    store = StateStore(spark, f"{tmp_path}/state")
    rows = watched_rows(spark.read.parquet(f"{data_root}/odd/source_copies.parquet"))
    watch = spark.read.parquet(f"{data_root}/odd/watch_list.parquet").limit(0)
    watch_copies(store, rows, watch, [row[0] for row in rows.select("snapshot_at").distinct().collect()])
    assert poll_ledger(store).count() == store.read("change_log").count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_backtest_matches_replicas_kept_copy_by_copy(spark, data_root, tmp_path, dataset):
    folder = f"{data_root}/{dataset}"
    copies, events, want = {}, {}, []
    for copied_at, table, key, ts, status in duckdb.sql(f"SELECT * FROM '{folder}/source_copies.parquet'").fetchall():
        copies.setdefault(copied_at, {}).setdefault(table, {}).setdefault(key, []).append(str((ts, status)))
    for table, _, key, _, _, at in plain_log(folder):
        events.setdefault((table, at), set()).add(int(key))
    first, *later = sorted(copies)
    for (table,) in duckdb.sql(f"SELECT target_table FROM '{folder}/watch_list.parquet'").fetchall():
        replica = dict(copies[first].get(table, {}))
        for at in later:
            if now := copies[at].get(table):
                refreshed = events.get((table, at), set())
                replica.update({key: now.get(key, []) for key in refreshed})
                wrong = [key for key in {*now, *replica} - {None} if sorted(now.get(key, [])) != sorted(replica.get(key, []))]
                want.append((table, at, sum(map(len, now.values())), sum(len(now.get(key, [])) for key in refreshed), len(wrong)))
    assert any(row[4] for row in want)
    assert_same(rows_of_spark(refresh_strategy_backtest_job(spark, folder, str(tmp_path))), want)


def test_backtest_deals_keys_over_tasks_by_their_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(backtest, "TASK_ROWS", 2)
    t0, t1, t2 = (dt.datetime(2025, 1, day) for day in (1, 2, 3))
    held = [(t0, "a", t0), (t0, "b", t0), (t1, "a", t1), (t1, "b", t0), (t1, "c", t1), (t2, "b", t0), (t2, "c", t1)]
    rows = spark.createDataFrame([("t", *row, None) for row in held], "target_table string, snapshot_at timestamp_ntz, row_pk string, source_ts timestamp_ntz, cdc_status string")
    events = spark.createDataFrame([("t", "a", t1)], "target_table string, row_pk string, observed_at timestamp_ntz")
    found = backtest.refresh_backtest(rows, events, t0)
    assert sorted(map(tuple, found.collect())) == [("t", t1, 3, 1, 1), ("t", t2, 2, 0, 2)]
    found.explain()
    assert "4), REPARTITION_BY_NUM" in capsys.readouterr().out
