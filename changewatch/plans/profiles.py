"""Profile reports and the monitor's status report over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.operators import profiles
from changewatch.plans import reports
from changewatch.plans.reports import HISTORY_END
from changewatch.sources.catalog import read_table


def refresh_cycle_drift_report(spark, data_dir):
    """Drift of the measured refresh cycle from the advertised 15 minutes, by weekday and hour."""
    return profiles.refresh_cycle_drift(read_table(spark, data_dir, "heartbeat_log"))


def latency_by_source_age_report(spark, data_dir):
    """Observation latency with cold-start updates set apart from live ones."""
    return profiles.latency_by_source_age(read_table(spark, data_dir, "change_log"))


def refresh_bucket_profile_report(spark, data_dir, as_of=HISTORY_END):
    """The evidence for each watched table's refresh strategy."""
    tables = [read_table(spark, data_dir, name) for name in ("watch_list", "heartbeat_log", "change_log")]
    return profiles.refresh_bucket_profile(*tables, as_of)


def stall_triage_report(spark, data_dir, as_of=HISTORY_END):
    """Stretches without a refresh beyond 15 minutes: a stall of the source, or an outage of the monitor."""
    return profiles.stall_triage(read_table(spark, data_dir, "heartbeat_log"), read_table(spark, data_dir, "run_log"), as_of)


def status_sections(spark, data_dir, as_of=HISTORY_END) -> dict[str, DataFrame]:
    """The five parts of the status report, each with all columns of its own report."""
    return {
        "freshness": reports.current_freshness_report(spark, data_dir),
        "heartbeats": reports.heartbeat_coverage_report(spark, data_dir),
        "changes": reports.change_volume_report(spark, data_dir, as_of),
        "runs": reports.run_health_report(spark, data_dir, as_of),
        "recent": reports.recent_runs_report(spark, data_dir),
    }


#: Per section: the columns that give kind, status, amount, latest_at and seconds.
_STATUS_COLUMNS = {
    "freshness": (None, None, "row_count", "max_source_ts", "staleness_sec"),
    "heartbeats": (None, None, "n", "last_seen", None),
    "changes": ("change_type", None, "event_count", None, "max_latency_sec"),
    "runs": ("task_kind", "status", "run_count", None, "max_runtime_sec"),
    "recent": ("task_kind", "status", "rows_inserted_to_changelog", "started_at", None),
}


def status_report(spark, data_dir, as_of=HISTORY_END):
    """All sections of :func:`status_sections` in one table, numbered in reading order.

    Sections are aggregates with a few rows per table, so ordering each in one
    place is cheap whatever the length of the logs.
    """
    types = {"kind": "string", "status": "string", "amount": "bigint", "latest_at": "timestamp_ntz", "seconds": "bigint"}
    by_name = [F.col(c).asc_nulls_first() for c in ("target_table", "kind", "status")]
    newest = [F.col("started_at").desc_nulls_last(), F.col("run_id").asc_nulls_last()]
    out = None
    for section, frame in status_sections(spark, data_dir, as_of).items():
        columns = zip(types.items(), _STATUS_COLUMNS[section], strict=True)
        named = {name: (F.col(c) if c else F.lit(None)).cast(kind) for (name, kind), c in columns}
        rows = frame.withColumns({"section": F.lit(section), **named})
        order = Window.partitionBy("section").orderBy(*(newest if section == "recent" else by_name))
        part = rows.withColumn("position", F.row_number().over(order)).select("section", "position", "target_table", *types)
        out = part if out is None else out.unionByName(part)
    return out


# What the reports return, as SQL for DuckDB.

_CYCLES = """
WITH hb AS (SELECT DISTINCT target_table, heartbeat_id, observed_at, max_source_ts FROM heartbeat_log
            WHERE observed_at IS NOT NULL),
s AS (SELECT *, lag(max_source_ts) OVER (PARTITION BY target_table ORDER BY observed_at, heartbeat_id) AS before FROM hb),
ticks AS (SELECT target_table, observed_at, lag(observed_at) OVER (PARTITION BY target_table ORDER BY observed_at, heartbeat_id) AS prev
          FROM s WHERE max_source_ts > before),
cycles AS (SELECT target_table, timezone('America/New_York', timezone('UTC', observed_at)) AS local_time,
                  epoch(date_trunc('second', observed_at)) - epoch(date_trunc('second', prev)) AS sec
           FROM ticks WHERE prev IS NOT NULL)"""
REFRESH_CYCLE_DRIFT_SQL = _CYCLES + """
SELECT target_table, CAST(isodow(local_time) AS INTEGER) AS weekday_et, CAST(hour(local_time) AS INTEGER) AS hour_of_day_et,
       count(*) AS cycle_count, quantile_cont(sec, 0.5) AS p50_cycle_sec, quantile_cont(sec, 0.5) - 900 AS drift_sec,
       avg(CASE WHEN sec > 900 THEN 1.0 ELSE 0.0 END) AS over_advertised_share
FROM cycles GROUP BY ALL"""
LATENCY_BY_SOURCE_AGE_SQL = """
WITH e AS (SELECT DISTINCT change_id, target_table, row_pk, change_type, observed_at, observation_latency_sec AS sec
           FROM change_log WHERE observed_at IS NOT NULL),
f AS (SELECT *, observed_at = min(observed_at) OVER (PARTITION BY target_table, row_pk) AS first_sight FROM e),
g AS (SELECT *, max(CASE WHEN first_sight THEN sec END) OVER (PARTITION BY target_table, row_pk) AS age FROM f)
SELECT target_table, change_type,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 1800 THEN 'up to 30 min' WHEN age <= 86400 THEN 'up to 24 h'
            ELSE 'older' END AS source_age,
       first_sight, count(*) AS event_count, avg(sec) AS avg_latency_sec, quantile_cont(sec, 0.5) AS p50_latency_sec,
       quantile_cont(sec, 0.95) AS p95_latency_sec, max(sec) AS max_latency_sec
FROM g GROUP BY ALL"""
REFRESH_BUCKET_PROFILE_SQL = _CYCLES + """,
size AS (SELECT target_table, row_count FROM heartbeat_log
         QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY observed_at DESC NULLS LAST, heartbeat_id NULLS LAST) = 1),
cycle AS (SELECT target_table, quantile_cont(sec, 0.5) AS p50 FROM cycles GROUP BY 1),
e AS (SELECT DISTINCT change_id, target_table, row_pk, change_type, observation_latency_sec AS sec FROM change_log
      WHERE observed_at > TIMESTAMP '2025-03-14' - INTERVAL 30 DAY),
c AS (SELECT target_table, count(DISTINCT row_pk) AS changed, count(DISTINCT CASE WHEN change_type = 'D' THEN row_pk END) AS deleted,
             quantile_cont(sec, 0.95) AS p95 FROM e GROUP BY 1)
SELECT w.target_table, row_count, p50 AS p50_cycle_sec, coalesce(changed, 0) AS changed_keys, coalesce(deleted, 0) AS deleted_keys,
       coalesce(changed, 0) / nullif(row_count, 0) AS changed_share, p95 AS p95_latency_sec
FROM watch_list w LEFT JOIN size USING (target_table) LEFT JOIN cycle USING (target_table) LEFT JOIN c USING (target_table)"""
STALL_TRIAGE_SQL = f"""
WITH hb AS (SELECT DISTINCT target_table, heartbeat_id, observed_at, max_source_ts FROM heartbeat_log WHERE observed_at < TIMESTAMP '{HISTORY_END}'),
s AS (SELECT *, lag(observed_at) OVER w AS prior, coalesce(max_source_ts > lag(max_source_ts) OVER w, false) AS tick, row_number() OVER w = 1 AS first
      FROM hb WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id)),
q AS (SELECT target_table, observed_at AS quiet_from, coalesce(lead(observed_at) OVER w, TIMESTAMP '{HISTORY_END}') AS quiet_to,
             coalesce(lead(prior) OVER w, (SELECT max(observed_at) FROM hb WHERE hb.target_table = s.target_table)) AS watched_to
      FROM s WHERE tick OR first WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id)),
t AS (SELECT *, CAST(epoch(date_trunc('second', quiet_to)) - epoch(date_trunc('second', quiet_from)) AS BIGINT) AS quiet_sec,
             CAST(epoch(date_trunc('second', watched_to)) - epoch(date_trunc('second', quiet_from)) AS BIGINT) AS watched_sec FROM q)
SELECT *, CASE WHEN watched_sec > 900 OR quiet_sec - watched_sec <= 90 THEN 'upstream'
    WHEN EXISTS (FROM run_log r WHERE r.target_table = t.target_table AND task_kind = 'heartbeat_and_changes'
        AND started_at > watched_to AND started_at <= quiet_to - INTERVAL 60 SECOND) THEN 'failed_runs'
    WHEN NOT EXISTS (FROM run_log WHERE started_at <= watched_to) THEN 'unknown' ELSE 'no_runs' END AS cause
FROM t WHERE quiet_sec > 900"""
