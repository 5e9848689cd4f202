"""Monitoring all tables of a watch list from copies that hold many tables.

The stored-state jobs: take the baseline of every watched table, then poll (and sweep) them at each later copy.
A table that has no rows at a copy, or breaks while it is read, gets an ``ERROR`` run and keeps its state; the
others go on. Each batch of copies is one cycle of the state store: it starts from the state before it, replaces
what an earlier attempt left, and commits last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import model
from changewatch.functions.time import ts_lit, whole_seconds_between
from changewatch.operators.backtest import refresh_backtest
from changewatch.operators.watching import KEY, proposed_settings, watched_deletes, watched_events, watched_polls, watched_presence
from changewatch.plans.monitor import heartbeat_ids, with_change_ids
from changewatch.plans.state import StateStore, cycle_id
from changewatch.session import scratch_dir, use_utc
from changewatch.sources.catalog import read_table

#: The job kind under which watch-list progress is committed.
WATCH = "watch"


def watched_rows(copies: DataFrame) -> DataFrame:
    """``source_copies`` rows (copied_at, target_table, source_key, source_ts, cdcstatus) in the ``src`` shape."""
    return copies.select(
        "target_table",
        F.col("copied_at").cast("timestamp_ntz").alias("snapshot_at"),
        F.col("source_key").cast("string").alias("row_pk"),
        F.col("source_ts").cast("timestamp_ntz").alias("source_ts"),
        F.col("cdcstatus").alias("cdc_status"),
    )


def _stored(store: StateStore, rows: DataFrame, tables: Sequence[str], folder: str) -> tuple[DataFrame, dict[str, str]]:
    """``rows`` of the watched tables, written once; with the errors of tables that break while they are read."""
    rows = rows.where(F.col("target_table").isin(*tables)) if tables else rows.limit(0)
    paths, errors = [f"{folder}/all"], {}
    try:
        rows.write.parquet(paths[0])
    except Exception:
        paths = []
        for number, table in enumerate(tables):
            try:
                rows.where(F.col("target_table") == table).write.parquet(f"{folder}/{number}")
                paths.append(f"{folder}/{number}")
            except Exception as error:
                errors[table] = f"{type(error).__name__}: {error}"
    return (store.spark.read.parquet(*paths) if paths else store.spark.createDataFrame([], model.SRC)), errors


def _names(watch: DataFrame) -> list[str]:
    """The watched tables; a watch list is short."""
    return sorted(row.target_table for row in watch.select("target_table").collect())


def seed_watched(store: StateStore, rows: DataFrame, watch: DataFrame, at: dt.datetime) -> None:
    """Take the baseline at the copy ``at``: keys count as seen, watermarks start at the floor, no events.

    Of fact feeds only the keys of the trailing window are seen. Swept tables get their key snapshot.
    """
    cycle, tables = cycle_id(at, model.TASK_SEED), _names(watch)
    folder = store.new_folder("_reads")
    try:
        stored, _ = _stored(store, rows.where(F.col("snapshot_at") == ts_lit(at)), tables, folder)
        keyed = stored.where(F.col("row_pk").isNotNull()).join(watch.select("target_table", "has_status", "sweep"), "target_table")
        recent = F.col("source_ts") > F.timestamp_add("HOUR", F.lit(-model.FACT_WINDOW_HOURS), ts_lit(at))
        key = ["target_table", F.col("row_pk").alias("pk_value")]
        store.write("seen_pks", keyed.where(F.col("has_status") | recent).select(key).distinct().withColumn("first_seen_at", ts_lit(at)), cycle)
        store.write("pk_snapshot", keyed.where("sweep").select(key).distinct().withColumn("snapshot_at", ts_lit(at)), cycle)
        floor = watch.select("target_table", F.col("ts_column").alias("watermark_column"), ts_lit(model.WATERMARK_FLOOR).alias("last_seen_at"), ts_lit(at).alias("updated_at"))
        store.write("watermark_state", floor, cycle)
        store.commit(cycle, tables, model.TASK_SEED, at)
    finally:
        store.drop(folder)


def poll_watched(store: StateStore, rows: DataFrame, watch: DataFrame, times: Sequence[dt.datetime], sweep: bool = True) -> None:
    """Poll every watched table at each copy of ``times``, and sweep those that ask for it.

    Logs the events and writes one heartbeat per readable table and poll, and one run record per table for each poll and each
    sweep. All copies are worked on in one plan; how they are split over calls makes no difference.
    """
    times = sorted(times)
    cycle, tables = cycle_id(times[-1], WATCH), _names(watch)
    folder = store.new_folder("_reads")
    watch = watch if sweep else watch.withColumn("sweep", F.lit(False))
    try:
        stored, errors = _stored(store, rows.where(F.col("snapshot_at").isin(*map(ts_lit, times))), tables, folder)
        marks = store.watermarks(before=cycle).join(watch.selectExpr("target_table", "ts_column AS watermark_column"), ["target_table", "watermark_column"], "left_semi")
        watched_polls(stored, watch, times, marks).write.parquet(f"{folder}/polls")
        polls = store.spark.read.parquet(f"{folder}/polls")  # small, and so known to be

        log = store.read("change_log", before=cycle)
        silent = F.coalesce(F.col("cdcstatus_observed") == model.SILENT_DELETE, F.lit(False))
        seen = store.read("seen_pks", before=cycle).withColumnRenamed("pk_value", "row_pk")
        logged = log.where(F.col("change_type").isin("U", "D") & ~silent).withColumnRenamed("source_lastupdateddate", "source_ts")
        events = watched_events(stored, polls, seen, logged)
        if sweep:
            presence = watched_presence(stored, polls, store.snapshot(before=cycle).withColumnRenamed("pk_value", "row_pk"))
            events = events.union(watched_deletes(presence, polls, log.where(silent)))
            last = polls.where("readable AND ordinal = last_ordinal").select("target_table", "snapshot_at")
            kept = presence.where("ordinal = last_ordinal AND ordinal > 0").join(last, "target_table")
            store.write("pk_snapshot", kept.withColumnRenamed("row_pk", "pk_value"), cycle)
        store.write("change_log", with_change_ids(events, cycle), cycle)
        written = store.read_raw("change_log").where(F.col("cycle") == cycle)
        new = written.where("change_type = 'I'").groupBy(KEY).agg(F.min("observed_at").alias("first_seen_at"))
        store.write("seen_pks", new.withColumnRenamed("row_pk", "pk_value"), cycle)
        store.write("watermark_state", polls.where("max_source_ts IS NOT NULL").groupBy("target_table", F.col("ts_column").alias("watermark_column")).agg(
            F.max_by("max_source_ts", "snapshot_at").alias("last_seen_at"), F.max("snapshot_at").alias("updated_at")
        ), cycle)
        store.write("heartbeat_log", heartbeat_ids(_heartbeats(polls), cycle), cycle)
        store.write_runs(_runs(store.spark, polls, written, errors), cycle, "1-close")
        store.commit(cycle, tables, WATCH, times[-1])
    finally:
        store.drop(folder)


def _heartbeats(polls: DataFrame) -> DataFrame:
    counts = [F.when(F.col("has_status"), F.col(f"cdc_{flag}_count")).alias(f"cdc_{flag}_count") for flag in "iud"]
    return polls.where("readable").select(
        "target_table", F.col("ts_column").alias("source_ts_column"), "max_source_ts", "row_count", *counts,
        F.col("snapshot_at").alias("observed_at"), whole_seconds_between("max_source_ts", "snapshot_at").alias("staleness_sec"),
    )


def _runs(spark: SparkSession, polls: DataFrame, events: DataFrame, errors: dict[str, str]) -> DataFrame:
    """One record per table for each poll, and for each sweep of those that are swept."""
    silent = F.coalesce(F.col("cdcstatus_observed") == model.SILENT_DELETE, F.lit(False))
    kind = F.when(silent, model.TASK_SWEEP).otherwise(model.TASK_POLL).alias("task_kind")
    counts = events.groupBy("target_table", F.col("observed_at").alias("snapshot_at"), kind).agg(F.count("*").alias("logged"))
    broken = spark.createDataFrame([*errors.items()], "target_table string, error string")
    kinds = F.when(F.col("sweep"), F.array(F.lit(model.TASK_POLL), F.lit(model.TASK_SWEEP))).otherwise(F.array(F.lit(model.TASK_POLL)))
    runs = polls.withColumn("task_kind", F.explode(kinds)).join(counts, ["target_table", "snapshot_at", "task_kind"], "left").join(broken, "target_table", "left")
    return runs.select(
        F.sha2(F.concat_ws("|", "target_table", "task_kind", F.col("snapshot_at").cast("string")), 256).alias("run_id"),
        "target_table", "task_kind", F.col("snapshot_at").alias("started_at"), F.col("snapshot_at").alias("finished_at"),
        F.when(F.col("readable"), "OK").otherwise("ERROR").alias("status"),
        F.when(~F.col("readable"), F.coalesce("error", F.lit("no rows could be read"))).alias("error_msg"),
        F.coalesce("logged", F.lit(0)).alias("rows_inserted_to_changelog"),
        (F.col("possible_missed_window") & (F.col("task_kind") == model.TASK_POLL)).alias("possible_missed_window"),
    )


def watch_copies(store: StateStore, rows: DataFrame, watch: DataFrame, times: Sequence[dt.datetime], sweep: bool = True, copies_per_batch: int | None = None) -> None:
    """Seed at the first of ``times`` if nothing is seeded yet, then poll at the later ones, unless that is done.

    Progress is stored, so a run that was stopped goes on where it was.
    """
    times = sorted(times)
    done = store.commits().where(F.col("task_kind").isin(WATCH, model.TASK_SEED)).agg(F.max("through")).first()[0]
    if done is None and times:
        seed_watched(store, rows, watch, times[0])
        done = times[0]
    todo = [time for time in times if time > done]
    size = copies_per_batch or max(len(todo), 1)
    for start in range(0, len(todo), size):
        poll_watched(store, rows, watch, todo[start : start + size], sweep)


def poll_ledger(store: StateStore) -> DataFrame:
    """One row per watched table and poll: its status, what it found by kind, and the missed-window flag."""
    silent = F.coalesce(F.col("cdcstatus_observed") == model.SILENT_DELETE, F.lit(False))
    found = store.read("change_log").where(~silent).groupBy("target_table", F.col("observed_at").alias("polled_at")).agg(
        *(F.count_if(F.col("change_type") == kind).alias(name) for kind, name in (("I", "inserts"), ("U", "updates"), ("D", "soft_deletes")))
    )
    runs = store.run_ledger().where(F.col("task_kind") == model.TASK_POLL).withColumnRenamed("started_at", "polled_at")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("inserts", "updates", "soft_deletes")]
    return runs.join(found, ["target_table", "polled_at"], "left").select("target_table", "polled_at", "status", *counts, "possible_missed_window")


def poll_watch_list_job(spark: SparkSession, data_dir: str, state_dir: str | None = None, copies_per_batch: int | None = None) -> DataFrame:
    """Poll every table of the watch list at each copy after the first; one run record per table and poll."""
    use_utc(spark)
    store = StateStore(spark, state_dir or scratch_dir(spark, "watch-list"))
    copies = read_table(spark, data_dir, "source_copies")
    times = [row.copied_at for row in copies.select("copied_at").distinct().collect()]  # one per copy
    watch_copies(store, watched_rows(copies), read_table(spark, data_dir, "watch_list"), times, False, copies_per_batch)
    return poll_ledger(store)


#: What :func:`poll_watch_list_job` returns, in DuckDB's SQL.
POLL_WATCH_LIST_SQL = """
WITH RECURSIVE times AS (
    SELECT copied_at AS t, row_number() OVER (ORDER BY copied_at) - 1 AS n FROM (SELECT DISTINCT copied_at FROM source_copies)
), polls AS (
    SELECT w.*, t, n, (SELECT t FROM times WHERE n = 0) AS t0, c.top, c.top_any
    FROM watch_list w CROSS JOIN times
    LEFT JOIN (SELECT target_table, copied_at, max(source_ts) AS top, true AS top_any FROM source_copies GROUP BY ALL) c
        ON c.target_table = w.target_table AND copied_at = t
), marked AS (
    SELECT *, coalesce(last_value(if(n > 0, top, NULL) IGNORE NULLS) OVER (PARTITION BY target_table ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        TIMESTAMP '2000-01-01') AS mark
    FROM polls
), rows AS (
    SELECT m.target_table, n, source_key, source_ts, cdcstatus, has_status, soft_deletes,
        if(n = 0, has_status OR source_ts > t - INTERVAL 24 HOUR, source_ts > if(has_status, mark - INTERVAL 60 SECOND, t - INTERVAL 24 HOUR)) AS fresh
    FROM marked m JOIN source_copies s ON s.target_table = m.target_table AND s.copied_at = t
    WHERE source_key IS NOT NULL
), inserts AS (
    SELECT target_table, n, count(*) AS inserts
    FROM (SELECT *, min(n) OVER (PARTITION BY target_table, source_key) AS first FROM rows WHERE fresh) WHERE n = first GROUP BY ALL
), flags AS (
    SELECT target_table, n, count(*) FILTER (cdcstatus = 'U') AS updates, count(*) FILTER (cdcstatus = 'D') AS soft_deletes
    FROM (SELECT target_table, source_key, source_ts, cdcstatus, min(n) AS n FROM rows
        WHERE n > 0 AND has_status AND (cdcstatus = 'U' OR cdcstatus = 'D' AND soft_deletes) GROUP BY ALL) GROUP BY ALL
)
SELECT target_table, t AS polled_at, if(top_any, 'OK', 'ERROR') AS status, coalesce(inserts, 0) AS inserts,
    coalesce(updates, 0) AS updates, coalesce(f.soft_deletes, 0) AS soft_deletes, coalesce(epoch_us(top) - epoch_us(mark) > 600000000, false) AS possible_missed_window
FROM marked m LEFT JOIN inserts USING (target_table, n) LEFT JOIN flags f USING (target_table, n) WHERE n > 0
"""


def propose_watch_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list settings that fit every table found in the copies, and where the watch list differs."""
    return proposed_settings(watched_rows(read_table(spark, data_dir, "source_copies")), read_table(spark, data_dir, "watch_list"))


#: What :func:`propose_watch_list_report` returns, in DuckDB's SQL.
PROPOSE_WATCH_LIST_SQL = """
WITH copies AS (
    SELECT *, lead(copied_at) OVER (PARTITION BY target_table ORDER BY copied_at) AS following FROM (SELECT DISTINCT target_table, copied_at FROM source_copies)
), gone AS (
    SELECT target_table, count(DISTINCT source_key) AS vanished FROM source_copies s JOIN copies USING (target_table, copied_at)
    WHERE following IS NOT NULL AND source_key IS NOT NULL
        AND NOT EXISTS (FROM source_copies x WHERE x.target_table = s.target_table AND x.copied_at = following AND x.source_key = s.source_key)
    GROUP BY ALL
), repeated AS (
    SELECT DISTINCT target_table FROM (SELECT target_table, source_key FROM source_copies GROUP BY target_table, copied_at, source_key HAVING count(*) > 1 OR source_key IS NULL)
), found AS (
    SELECT target_table, target_table NOT IN (FROM repeated) AS key_unique, count(cdcstatus) > 0 AS has_status,
        count(DISTINCT source_key) FILTER (cdcstatus = 'D') AS flagged_keys, flagged_keys > 0 AS soft_deletes,
        coalesce(any_value(vanished), 0) AS vanished_keys, vanished_keys > 0 AS sweep
    FROM source_copies LEFT JOIN gone USING (target_table) GROUP BY target_table
)
SELECT f.target_table, w.target_table IS NOT NULL AS watched, key_unique, f.has_status, flagged_keys, f.soft_deletes, vanished_keys, f.sweep,
    if(w.target_table IS NULL, NULL, list_filter([if(f.has_status <> w.has_status, 'has_status', NULL), if(f.soft_deletes <> w.soft_deletes, 'soft_deletes', NULL),
        if(f.sweep <> w.sweep, 'sweep', NULL)], lambda x: x IS NOT NULL)) AS differs
FROM found f LEFT JOIN watch_list w USING (target_table)
"""


def refresh_strategy_backtest_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monitor the watch list over all copies, then compare full refreshes of each table with those of changed keys only."""
    use_utc(spark)
    store = StateStore(spark, state_dir or scratch_dir(spark, "backtest"))
    watch = read_table(spark, data_dir, "watch_list")
    rows = watched_rows(read_table(spark, data_dir, "source_copies"))
    times = sorted(row.snapshot_at for row in rows.select("snapshot_at").distinct().collect())  # one per copy
    watch_copies(store, rows, watch, times)
    return refresh_backtest(rows.join(watch, "target_table", "left_semi"), store.read("change_log"), times[0])
