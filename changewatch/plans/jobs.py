"""Monitor jobs run over a data folder, each in a fresh state folder under the checkpoint root.

These run the stored-state jobs of :mod:`changewatch.plans.monitor` on the
flagged source and the fact feed and return what they logged, read back
from the state they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch import model
from changewatch.functions.time import ts_lit
from changewatch.model import OVERLAP_SEC, WATERMARK_FLOOR
from changewatch.operators.replay import poll_copies
from changewatch.plans import monitor
from changewatch.plans.detection import feed, flagged
from changewatch.plans.reports import HISTORY_END
from changewatch.plans.state import StateStore
from changewatch.session import scratch_dir, use_utc
from changewatch.sources.catalog import FACT_FEED, FLAGGED_SOURCE, read_table
from changewatch.sources.scan import normalize

SPECS = [FLAGGED_SOURCE, FACT_FEED]


def new_store(spark: SparkSession, name: str, root: str | None = None) -> StateStore:
    """A state store at ``root``, or in a fresh folder under the checkpoint root."""
    use_utc(spark)
    return StateStore(spark, root or scratch_dir(spark, name))


def _frames(spark, data_dir):
    return {FLAGGED_SOURCE.name: flagged(spark, data_dir)[0], FACT_FEED.name: feed(spark, data_dir)}


def seed_baseline_job(spark, data_dir, state_dir=None) -> DataFrame:
    """Seed at the earliest copy: the seen keys of both sources, a key snapshot and watermarks."""
    store = new_store(spark, "seed", state_dir)
    times = flagged(spark, data_dir)[1]
    monitor.seed(store, _frames(spark, data_dir), SPECS, times[0])
    return store.read("seen_pks")


def poll_cycle_job(spark, data_dir, state_dir=None) -> DataFrame:
    """Seed at the earliest copy, then poll both sources at the second; returns the events."""
    store = new_store(spark, "poll", state_dir)
    frames = _frames(spark, data_dir)
    times = flagged(spark, data_dir)[1]
    monitor.seed(store, frames, SPECS, times[0])
    monitor.poll_cycle(store, frames, SPECS, times[1])
    return store.read("change_log").select(*model.EVENT_COLUMNS)


def delete_sweep_job(spark, data_dir, state_dir=None) -> DataFrame:
    """Seed the key snapshot at the earliest copy, then sweep at the second; returns the deletes."""
    store = new_store(spark, "sweep", state_dir)
    frames = _frames(spark, data_dir)
    times = flagged(spark, data_dir)[1]
    monitor.seed(store, frames, [FLAGGED_SOURCE], times[0])
    monitor.delete_sweep(store, frames, [FLAGGED_SOURCE], times[1])
    return store.read("change_log").select(*model.EVENT_COLUMNS)


def log_append_job(spark, data_dir, state_dir=None) -> DataFrame:
    """The stored change log with one poll cycle's events appended under fresh event IDs."""
    store = new_store(spark, "append", state_dir)
    frames = _frames(spark, data_dir)
    times = flagged(spark, data_dir)[1]
    monitor.seed(store, frames, SPECS, times[0])
    monitor.poll_cycle(store, frames, SPECS, times[1])
    existing = read_table(spark, data_dir, "change_log").select(*model.CHANGE_LOG_COLUMNS)
    return existing.unionByName(store.read("change_log"))


def replay_snapshot_polls_job(spark, data_dir, state_dir=None, copies_per_batch=None) -> DataFrame:
    """Seed at the first copy, then poll and sweep every later copy; returns the change log."""
    store = new_store(spark, "replay-copies", state_dir)
    df = flagged(spark, data_dir)[0]
    return monitor.replay_copies(store, df, FLAGGED_SOURCE, copies_per_batch)


def replay_fact_polls_job(
    spark, data_dir, state_dir=None, last_poll=HISTORY_END, days=7, polls_per_batch=None
) -> DataFrame:
    """Hourly polls of the fact feed over the week before ``last_poll``; returns the inserts logged."""
    store = new_store(spark, "replay-feed", state_dir)
    first = last_poll - dt.timedelta(days=days)
    return monitor.replay_feed(store, feed(spark, data_dir), FACT_FEED, first, last_poll, 3600, polls_per_batch)


def fact_poll_ledger_job(spark, data_dir, state_dir=None, polls_per_batch=None) -> DataFrame:
    """Run record, heartbeat and watermark of every hourly poll of the fact feed over its last week."""
    store = new_store(spark, "feed-ledger", state_dir)
    first = HISTORY_END - dt.timedelta(days=7)
    monitor.replay_feed(store, feed(spark, data_dir), FACT_FEED, first, HISTORY_END, 3600, polls_per_batch)
    return monitor.feed_ledger(store, FACT_FEED)


def insert_miss_audit_job(spark, data_dir, overlap_sec=OVERLAP_SEC) -> DataFrame:
    """Keys new to the flagged source that the copy replay never reports as inserts.

    Runs the replay's closed form from the seed state, then keeps each key
    first found at copy k ≥ 1 with no insert event, with its greatest time at
    that copy and the bound it had to exceed there.
    """
    use_utc(spark)
    df, times = flagged(spark, data_dir)
    rows = normalize(df, FLAGGED_SOURCE)
    later = [(FLAGGED_SOURCE.name, t, i + 1) for i, t in enumerate(times[1:])]
    copies = spark.createDataFrame(later, "target_table string, snapshot_at timestamp_ntz, idx int")
    base = (
        rows.filter((F.col("snapshot_at") == ts_lit(times[0])) & F.col("row_pk").isNotNull())
        .select("target_table", F.col("row_pk").alias("pk_value"))
        .distinct()
    )
    empty_ids = spark.createDataFrame([], "target_table string, row_pk string, change_type string, source_ts timestamp_ntz")
    empty_keys = spark.createDataFrame([], "target_table string, pk_value string")
    floor = spark.createDataFrame([(FLAGGED_SOURCE.name,)], "target_table string").select(
        "target_table", ts_lit(WATERMARK_FLOOR).alias("last_seen_at")
    )
    res = poll_copies(
        rows.filter(F.col("snapshot_at") > ts_lit(times[0])),
        copies,
        base,
        floor,
        empty_ids,
        base,
        empty_keys,
        {FLAGGED_SOURCE.name: FLAGGED_SOURCE.ts_col},
        [FLAGGED_SOURCE.name],
        [FLAGGED_SOURCE.name],
        overlap_sec,
    )
    idx = F.broadcast(copies)
    keyed = rows.filter(F.col("row_pk").isNotNull())
    first = (
        keyed.join(idx, ["target_table", "snapshot_at"], "left")
        .withColumn("idx", F.coalesce(F.col("idx"), F.lit(0)))
        .groupBy("target_table", "row_pk")
        .agg(F.min("idx").alias("idx"))
        .filter(F.col("idx") > 0)
    )
    inserted = res.events.filter(F.col("change_type") == "I").select("target_table", "row_pk")
    missed = first.join(inserted, ["target_table", "row_pk"], "left_anti")
    at_first = keyed.join(idx, ["target_table", "snapshot_at"]).join(missed, ["target_table", "row_pk", "idx"], "left_semi")
    times_at = at_first.groupBy("target_table", "row_pk", "idx", "snapshot_at").agg(
        F.max("source_ts").alias("source_lastupdateddate")
    )
    bounds = F.broadcast(res.bounds.select("target_table", "idx", "bound"))
    return times_at.join(bounds, ["target_table", "idx"]).select(
        "row_pk",
        F.col("snapshot_at").alias("first_snapshot_at"),
        "source_lastupdateddate",
        "bound",
    )



# SQL statements of the seed, the first poll and the first sweep for DuckDB, used by tests.

def _secs(a: str, b: str) -> str:
    return f"CAST(epoch(date_trunc('second', {b})) - epoch(date_trunc('second', {a})) AS BIGINT)"


_T01 = """
c AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) - 1 AS idx
      FROM (SELECT DISTINCT snapshot_at FROM skill_snapshots)),
t0 AS (SELECT snapshot_at AS t_at FROM c WHERE idx = 0),
t1 AS (SELECT snapshot_at AS t_at FROM c WHERE idx = 1),
s0 AS (SELECT * FROM skill_snapshots WHERE snapshot_at = (SELECT t_at FROM t0) AND candskillid IS NOT NULL),
s1 AS (SELECT * FROM skill_snapshots WHERE snapshot_at = (SELECT t_at FROM t1) AND candskillid IS NOT NULL),
f0 AS (SELECT DISTINCT activityeventkey FROM activity_fact WHERE activityeventkey IS NOT NULL
       AND landed_at <= (SELECT t_at FROM t0) AND actdatetime > (SELECT t_at FROM t0) - INTERVAL 24 HOUR)"""

SEED_BASELINE_SQL = f"""
WITH {_T01}
SELECT DISTINCT 'skill_snapshots' AS target_table, CAST(candskillid AS VARCHAR) AS pk_value,
       (SELECT t_at FROM t0) AS first_seen_at FROM s0
UNION ALL
SELECT 'activity_fact', CAST(activityeventkey AS VARCHAR), (SELECT t_at FROM t0) FROM f0"""
POLL_CYCLE_SQL = f"""
WITH {_T01}
SELECT 'skill_snapshots' AS target_table, 'I' AS change_type, CAST(candskillid AS VARCHAR) AS row_pk,
       lastupdateddate AS source_lastupdateddate, cdcstatus AS cdcstatus_observed, snapshot_at AS observed_at,
       {_secs('lastupdateddate', 'snapshot_at')} AS observation_latency_sec
FROM s1 WHERE lastupdateddate > TIMESTAMP '1999-12-31 23:59:00' AND candskillid NOT IN (SELECT candskillid FROM s0)
UNION ALL
SELECT DISTINCT 'skill_snapshots', cdcstatus, CAST(candskillid AS VARCHAR), lastupdateddate, cdcstatus, snapshot_at,
       {_secs('lastupdateddate', 'snapshot_at')}
FROM s1 WHERE cdcstatus IN ('U', 'D')
UNION ALL
SELECT 'activity_fact', 'I', CAST(activityeventkey AS VARCHAR), actdatetime, 'I', (SELECT t_at FROM t1),
       {_secs('actdatetime', '(SELECT t_at FROM t1)')}
FROM activity_fact WHERE activityeventkey IS NOT NULL AND landed_at <= (SELECT t_at FROM t1)
  AND actdatetime > (SELECT t_at FROM t1) - INTERVAL 24 HOUR AND activityeventkey NOT IN (SELECT activityeventkey FROM f0)"""
DELETE_SWEEP_SQL = f"""
WITH {_T01}
SELECT DISTINCT 'skill_snapshots' AS target_table, 'D' AS change_type, CAST(candskillid AS VARCHAR) AS row_pk,
       CAST(NULL AS TIMESTAMP) AS source_lastupdateddate, 'silent-disappear' AS cdcstatus_observed,
       (SELECT t_at FROM t1) AS observed_at, CAST(NULL AS BIGINT) AS observation_latency_sec
FROM s0 WHERE candskillid NOT IN (SELECT candskillid FROM s1)"""
#: What :func:`fact_poll_ledger_job` returns.
FACT_POLL_LEDGER_SQL = f"""
WITH polls AS (SELECT unnest(generate_series(TIMESTAMP '{HISTORY_END}' - INTERVAL 7 DAY, TIMESTAMP '{HISTORY_END}', INTERVAL 1 HOUR)) AS p),
f AS (SELECT *, (SELECT min(p) FROM polls WHERE p >= landed_at) AS seen_at FROM activity_fact WHERE landed_at <= TIMESTAMP '{HISTORY_END}'),
new AS (SELECT activityeventkey, seen_at FROM f WHERE activityeventkey IS NOT NULL AND actdatetime > seen_at - INTERVAL 24 HOUR),
fired AS (SELECT seen_at AS p, count(*) AS n FROM (SELECT *, min(seen_at) OVER (PARTITION BY activityeventkey) AS first FROM new) WHERE seen_at = first GROUP BY 1),
beats AS (SELECT p, count(f.landed_at) AS row_count, max(actdatetime) AS top FROM polls LEFT JOIN f ON seen_at <= p GROUP BY p),
marked AS (SELECT *, coalesce(last_value(if(p > TIMESTAMP '{HISTORY_END}' - INTERVAL 7 DAY, top, NULL) IGNORE NULLS)
    OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '2000-01-01') AS prior FROM beats)
SELECT p AS polled_at, row_count, top AS max_source_ts, {_secs('top', 'p')} AS staleness_sec, coalesce(n, 0) AS events_logged,
       prior AS prior_watermark, coalesce(epoch_us(top) - epoch_us(prior) > 600000000, false) AS possible_missed_window
FROM marked LEFT JOIN fired USING (p) WHERE p > TIMESTAMP '{HISTORY_END}' - INTERVAL 7 DAY"""
