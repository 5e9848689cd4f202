"""The stored-state jobs: against plain-Python replays, DuckDB statements, reruns and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changewatch import model
from changewatch.plans import jobs, monitor, reports
from changewatch.plans.state import StateStore
from changewatch.sources.catalog import FACT_FEED, FLAGGED_SOURCE, read_table
from tests import brute
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


class Stopped(Exception):
    pass


def stopping_store(spark, root, kind, batches):
    """A store whose user is stopped right after committing so many batches of a kind."""
    store = StateStore(spark, root)
    commit, left = store.commit, iter(range(batches - 1, -1, -1))

    def counted(cycle, tables, task_kind, through):
        commit(cycle, tables, task_kind, through)
        if task_kind == kind and next(left) == 0:
            raise Stopped

    store.commit = counted
    return store


def _events(df):
    return [
        (r.change_type, r.row_pk, r.source_lastupdateddate, r.cdcstatus_observed, r.observed_at, r.observation_latency_sec)
        for r in df.filter(F.col("target_table") == FLAGGED_SOURCE.name).collect()
    ]


def _feed_events(df):
    return [
        (r.change_type, r.row_pk, r.source_lastupdateddate, r.cdcstatus_observed, r.observed_at, r.observation_latency_sec)
        for r in df.collect()
    ]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_copy_replay_matches_poll_by_poll(spark, data_root, state_dir, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = _events(jobs.replay_snapshot_polls_job(spark, data_dir, state_dir))
    want = brute.replay_copies(read_table(spark, data_dir, "skill_snapshots").toPandas())
    assert_same(got, want)


def test_copy_replay_resumes_with_same_log(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    df = read_table(spark, data_dir, "skill_snapshots")
    whole = _events(jobs.replay_snapshot_polls_job(spark, data_dir, str(tmp_path / "whole")))
    root = str(tmp_path / "parts")
    for size, batches in ((3, 1), (1, 2)):
        with pytest.raises(Stopped):
            monitor.replay_copies(stopping_store(spark, root, "copies", batches), df, FLAGGED_SOURCE, copies_per_batch=size)
    store = StateStore(spark, root)
    resumed = _events(monitor.replay_copies(store, df, FLAGGED_SOURCE, copies_per_batch=4))
    assert_same(resumed, whole)
    runs = store.read("run_log")
    assert runs.filter(F.col("task_kind") == "heartbeat_and_changes").count() == 11
    assert runs.filter(F.col("task_kind") == "snapshot_diff").count() == 11
    assert store.read("heartbeat_log").count() == 11


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_feed_replay_matches_poll_by_poll(spark, data_root, state_dir, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = _feed_events(jobs.replay_fact_polls_job(spark, data_dir, state_dir))
    end = reports.HISTORY_END
    want = brute.replay_feed(read_table(spark, data_dir, "activity_fact").toPandas(), end - dt.timedelta(days=7), end)
    assert_same(got, want)


def test_feed_replay_resumes_with_same_events(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    df = read_table(spark, data_dir, "activity_fact")
    end = reports.HISTORY_END
    start = end - dt.timedelta(days=7)
    whole = _feed_events(monitor.replay_feed(StateStore(spark, str(tmp_path / "a")), df, FACT_FEED, start, end))
    with pytest.raises(Stopped):
        monitor.replay_feed(stopping_store(spark, str(tmp_path / "b"), "feed", 2), df, FACT_FEED, start, end, polls_per_batch=24)
    store = StateStore(spark, str(tmp_path / "b"))
    resumed = _feed_events(monitor.replay_feed(store, df, FACT_FEED, start, end, polls_per_batch=50))
    assert_same(resumed, whole)
    assert store.read("heartbeat_log").count() == 168


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,fn,sql",
    [
        ("seed_baseline", jobs.seed_baseline_job, jobs.SEED_BASELINE_SQL),
        ("poll_cycle", jobs.poll_cycle_job, jobs.POLL_CYCLE_SQL),
        ("delete_sweep", jobs.delete_sweep_job, jobs.DELETE_SWEEP_SQL),
    ],
)
def test_jobs_match_duckdb(spark, data_root, state_dir, dataset, name, fn, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(fn(spark, data_dir, state_dir)), rows_of_duck(duck(data_dir), sql))


def _frames(spark, data_dir):
    return {
        FLAGGED_SOURCE.name: read_table(spark, data_dir, "skill_snapshots"),
        FACT_FEED.name: read_table(spark, data_dir, "activity_fact"),
    }


def _times(spark, data_dir):
    from changewatch.sources.scan import copy_times

    return copy_times(read_table(spark, data_dir, "skill_snapshots"), FLAGGED_SOURCE)


def test_seed_twice_is_a_no_op(spark, data_root, state_dir):
    data_dir = f"{data_root}/odd"
    store = StateStore(spark, state_dir)
    t0 = _times(spark, data_dir)[0]
    specs = [FLAGGED_SOURCE, FACT_FEED]
    monitor.seed(store, _frames(spark, data_dir), specs, t0)
    first = sorted(store.read("seen_pks").collect())
    snap = sorted(store.snapshot().collect())
    wm = sorted(store.watermarks().collect())
    monitor.seed(store, _frames(spark, data_dir), specs, t0)
    assert sorted(store.read("seen_pks").collect()) == first
    assert sorted(store.snapshot().collect()) == snap
    assert sorted(store.watermarks().collect()) == wm
    assert store.read("change_log").count() == 0
    assert {r.last_seen_at for r in wm} == {model.WATERMARK_FLOOR}


def test_rerunning_a_poll_leaves_the_same_state(spark, data_root, state_dir):
    data_dir = f"{data_root}/odd"
    store = StateStore(spark, state_dir)
    t = _times(spark, data_dir)
    specs = [FLAGGED_SOURCE, FACT_FEED]
    monitor.seed(store, _frames(spark, data_dir), specs, t[0])
    monitor.poll_cycle(store, _frames(spark, data_dir), specs, t[1])
    log = sorted(store.read("change_log").collect())
    seen = sorted(store.read("seen_pks").collect())
    monitor.poll_cycle(store, _frames(spark, data_dir), specs, t[1])
    assert sorted(store.read("change_log").collect()) == log
    assert sorted(store.read("seen_pks").collect()) == seen
    ids = [r.change_id for r in log]
    assert None not in ids and len(set(ids)) == len(ids)
    wm = {r.target_table: r.last_seen_at for r in store.watermarks().collect()}
    hb = {r.target_table: r.max_source_ts for r in store.read("heartbeat_log").collect()}
    assert wm == hb
    ledger = reports.runs.run_ledger(store.read("run_log")).collect()
    assert {(r.target_table, r.status) for r in ledger} == {(FLAGGED_SOURCE.name, "OK"), (FACT_FEED.name, "OK")}
    counts = {r.target_table: r.rows_inserted_to_changelog for r in ledger}
    by_table = {}
    for r in log:
        by_table[r.target_table] = by_table.get(r.target_table, 0) + 1
    assert counts == by_table
    assert {r.target_table: r.possible_missed_window for r in ledger} == {FLAGGED_SOURCE.name: True, FACT_FEED.name: True}


def test_a_failing_source_does_not_stop_the_other(spark, data_root, state_dir):
    data_dir = f"{data_root}/sf0.001"
    store = StateStore(spark, state_dir)
    t = _times(spark, data_dir)
    frames = _frames(spark, data_dir)
    monitor.seed(store, frames, [FLAGGED_SOURCE, FACT_FEED], t[0])

    def unreadable():
        raise OSError("source is unreadable (made up for the test)")

    broken = dict(frames, **{FLAGGED_SOURCE.name: unreadable})
    before = sorted(store.snapshot().collect())
    monitor.poll_cycle(store, broken, [FLAGGED_SOURCE, FACT_FEED], t[1])
    monitor.delete_sweep(store, broken, [FLAGGED_SOURCE], t[1])
    ledger = {(r.target_table, r.task_kind): r for r in reports.runs.run_ledger(store.read("run_log")).collect()}
    assert ledger[(FLAGGED_SOURCE.name, model.TASK_POLL)].status == "ERROR"
    assert "unreadable" in ledger[(FLAGGED_SOURCE.name, model.TASK_POLL)].error_msg
    assert ledger[(FACT_FEED.name, model.TASK_POLL)].status == "OK"
    assert ledger[(FLAGGED_SOURCE.name, model.TASK_SWEEP)].status == "ERROR"
    log = store.read("change_log")
    assert log.filter(F.col("target_table") == FLAGGED_SOURCE.name).count() == 0
    assert log.filter(F.col("target_table") == FACT_FEED.name).count() > 0
    assert sorted(store.snapshot().collect()) == before


def test_a_source_that_breaks_in_mid_read(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    t, frames, specs = _times(spark, data_dir), _frames(spark, data_dir), [FLAGGED_SOURCE, FACT_FEED]
    copies = frames[FLAGGED_SOURCE.name]
    fails = F.when(F.col("candskillid") % 7 == 0, F.raise_error(F.lit("connection lost (made up for the test)")).cast("string"))
    broken = dict(frames, **{FLAGGED_SOURCE.name: copies.withColumn("cdcstatus", fails.otherwise(F.col("cdcstatus")))})
    clean, store = StateStore(spark, str(tmp_path / "clean")), StateStore(spark, str(tmp_path / "retried"))
    for s in (clean, store):
        monitor.seed(s, frames, specs, t[0])
    monitor.poll_cycle(store, broken, specs, t[1])
    before = sorted(store.snapshot().collect())
    lost = dict(frames, **{FLAGGED_SOURCE.name: copies.withColumn("lastupdateddate", fails.cast("timestamp_ntz"))})
    monitor.delete_sweep(store, lost, specs, t[1])
    assert sorted(store.snapshot().collect()) == before
    ledger = {(r.target_table, r.task_kind): r for r in reports.runs.run_ledger(store.read("run_log")).collect()}
    assert {k: r.status for k, r in ledger.items()} == {
        (FLAGGED_SOURCE.name, model.TASK_POLL): "ERROR",
        (FLAGGED_SOURCE.name, model.TASK_SWEEP): "ERROR",
        (FACT_FEED.name, model.TASK_POLL): "OK",
    }
    assert "connection lost" in ledger[(FLAGGED_SOURCE.name, model.TASK_POLL)].error_msg
    assert {r.target_table for r in store.read("change_log").collect()} == {FACT_FEED.name}
    for s in (clean, store):
        monitor.poll_cycle(s, frames, specs, t[1])
        monitor.delete_sweep(s, frames, specs, t[1])
    for name in ("change_log", "seen_pks", "watermark_state", "pk_snapshot", "heartbeat_log"):
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, clean.read(name).collect())), name
    assert not list((tmp_path / "retried/_reads").iterdir())


def test_log_append_keeps_the_log_and_adds_unique_ids(spark, data_root, state_dir):
    data_dir = f"{data_root}/sf0.01"
    out = jobs.log_append_job(spark, data_dir, state_dir)
    log = read_table(spark, data_dir, "change_log")
    added = out.join(log.select("change_id").distinct(), "change_id", "left_anti")
    assert out.count() == log.count() + added.count()
    ids = [r.change_id for r in added.collect()]
    assert None not in ids and len(ids) == len(set(ids))
    assert_same(
        rows_of_spark(added.drop("change_id")),
        rows_of_duck(duck(data_dir), jobs.POLL_CYCLE_SQL),
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_merge_adds_each_new_identity_once(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    out = reports.merge_change_events_report(spark, data_dir)
    ident = rows_of_spark(out.select(*model.EVENT_IDENTITY))
    assert len(ident) == len(set(ident))
    assert_same(ident, rows_of_duck(duck(data_dir), reports.MERGE_CHANGE_EVENTS_IDENTITIES_SQL))
    log = read_table(spark, data_dir, "change_log")
    assert out.subtract(log.select(*model.CHANGE_LOG_COLUMNS)).count() == 0
    cutoff = reports.HISTORY_END - dt.timedelta(days=1)
    merged = log.filter(F.col("observed_at") <= F.lit(str(cutoff)).cast("timestamp_ntz")).unionByName(out)
    again = reports.changes.merge_change_events(merged, log.filter(F.col("observed_at") > F.lit(str(cutoff)).cast("timestamp_ntz")))
    assert again.count() == 0
