"""Report plans over the monitor's own logs in a data folder.

Each function reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame. ``as_of`` replaces the wall clock; its default is the end of the
recorded history these logs cover.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.operators import changes, freshness, runs, ticks, watermarks
from changewatch.sources.catalog import read_table

#: End of the recorded monitor history: the query time of the standard reports.
HISTORY_END = dt.datetime(2025, 3, 14)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Heartbeat log -------------------------------------------------------------

def current_freshness_report(spark, data_dir):
    """Each table's newest heartbeat, staleness as of that heartbeat."""
    return freshness.current_freshness(_t(spark, data_dir, "heartbeat_log"))


def stalest_tables_report(spark, data_dir):
    """Current freshness, worst staleness first."""
    return freshness.stalest_tables(_t(spark, data_dir, "heartbeat_log"))


def cdc_ticks_report(spark, data_dir):
    """Heartbeats at which a table's maximum source time advanced."""
    return ticks.cdc_ticks(_t(spark, data_dir, "heartbeat_log")).drop("heartbeat_id")


def cdc_cycle_intervals_report(spark, data_dir):
    """Refresh ticks with the time since the table's previous tick."""
    return ticks.cdc_cycle_intervals(_t(spark, data_dir, "heartbeat_log")).drop("heartbeat_id")


def cdc_interval_by_table_report(spark, data_dir, as_of=HISTORY_END):
    """Tick count and exact interval statistics per table over the last 24 hours."""
    return freshness.cdc_interval_by_table(_t(spark, data_dir, "heartbeat_log"), as_of)


def cdc_interval_by_table_approx_report(spark, data_dir, as_of=HISTORY_END):
    """The 24-hour interval statistics with sketched percentiles."""
    return freshness.cdc_interval_by_table(_t(spark, data_dir, "heartbeat_log"), as_of, approx=True)


def cdc_cycle_interval_by_table_report(spark, data_dir, as_of=HISTORY_END):
    """Exact statistics of the time between successive ticks over the last 24 hours."""
    return freshness.cdc_cycle_interval_by_table(_t(spark, data_dir, "heartbeat_log"), as_of)


def cdc_interval_by_hour_report(spark, data_dir, as_of=HISTORY_END):
    """Tick count and exact interval percentiles per table and New York hour, last 7 days."""
    return freshness.cdc_interval_by_hour(_t(spark, data_dir, "heartbeat_log"), as_of)


def cdc_interval_by_hour_approx_report(spark, data_dir, as_of=HISTORY_END):
    """The hour-of-day report with sketched percentiles."""
    return freshness.cdc_interval_by_hour(_t(spark, data_dir, "heartbeat_log"), as_of, approx=True)


def heartbeat_coverage_report(spark, data_dir):
    """Heartbeats per table over all history, with first and last observation."""
    return freshness.heartbeat_coverage(_t(spark, data_dir, "heartbeat_log"))


def missed_window_history_report(spark, data_dir):
    """Every heartbeat whose maximum jumped more than ten minutes past the previous one's."""
    return ticks.missed_window_history(_t(spark, data_dir, "heartbeat_log")).drop("prev_observed_at")


def missed_window_triage_report(spark, data_dir):
    """Missed-window jumps labelled as a skipped poll or a long upstream cycle."""
    return ticks.missed_window_triage(_t(spark, data_dir, "heartbeat_log"))


def polling_gaps_report(spark, data_dir):
    """Gaps over ninety seconds between successive heartbeats of a table."""
    return ticks.polling_gaps(_t(spark, data_dir, "heartbeat_log"))


# Change log ----------------------------------------------------------------

def change_volume_report(spark, data_dir, as_of=HISTORY_END):
    """Events and exact latency statistics per table and change type, last 24 hours."""
    return changes.change_volume(_t(spark, data_dir, "change_log"), as_of)


def change_volume_approx_report(spark, data_dir, as_of=HISTORY_END):
    """The 24-hour change volume with sketched latency percentiles."""
    return changes.change_volume(_t(spark, data_dir, "change_log"), as_of, approx=True)


def lag_breaches_report(spark, data_dir, as_of=HISTORY_END):
    """Events of the last 24 hours observed more than thirty minutes late, slowest first."""
    return changes.lag_breaches(_t(spark, data_dir, "change_log"), as_of)


def change_log_detail_retention_report(spark, data_dir, as_of=HISTORY_END):
    """Detail tier of the change-log retention: events of the last 30 days."""
    return changes.detail_retention(_t(spark, data_dir, "change_log"), as_of)


def change_log_hourly_summary_report(spark, data_dir, as_of=HISTORY_END):
    """Summary tier: hourly counts and latency per table and change type over 90 days."""
    return changes.hourly_summary(_t(spark, data_dir, "change_log"), as_of)


def change_log_daily_totals_report(spark, data_dir, as_of=HISTORY_END):
    """Totals tier: daily counts per table and change type over 365 days."""
    return changes.daily_totals(_t(spark, data_dir, "change_log"), as_of)


def event_identity_duplicates_report(spark, data_dir):
    """Event identities logged under more than one event ID."""
    return changes.event_identity_duplicates(_t(spark, data_dir, "change_log"))


def merge_change_events_report(spark, data_dir, cutoff=HISTORY_END - dt.timedelta(days=1)):
    """Merge the events observed after ``cutoff`` into the log as it stood at ``cutoff``."""
    log = _t(spark, data_dir, "change_log")
    old = log.filter(F.col("observed_at") <= ts_lit(cutoff))
    batch = log.filter(F.col("observed_at") > ts_lit(cutoff))
    return changes.merge_change_events(old, batch)


# Run log ---------------------------------------------------------------------

def run_ledger_report(spark, data_dir):
    """One current record per run."""
    return runs.run_ledger(_t(spark, data_dir, "run_log"))


def run_health_report(spark, data_dir, as_of=HISTORY_END):
    """Run counts, changes logged, missed windows and runtimes per table, kind and status."""
    return runs.run_health(_t(spark, data_dir, "run_log"), as_of)


def recent_runs_report(spark, data_dir):
    """The ten newest runs."""
    return runs.recent_runs(_t(spark, data_dir, "run_log"))


def failure_streaks_report(spark, data_dir):
    """Tasks failing on every recent run, with streak length and last error."""
    return runs.failure_streaks(_t(spark, data_dir, "run_log"))


# Watermarks --------------------------------------------------------------------

def init_watermarks_report(spark, data_dir, as_of=HISTORY_END):
    """The watermark table with a floor row added for each watched column lacking one."""
    wm = _t(spark, data_dir, "watermark_state")
    added = watermarks.init_watermarks(_t(spark, data_dir, "watch_list"), wm, as_of)
    return wm.unionByName(added)


def advance_watermarks_report(spark, data_dir, as_of=HISTORY_END):
    """The watermark table after setting each watched table's row to its latest poll maximum."""
    return watermarks.advance_watermarks(
        _t(spark, data_dir, "watch_list"),
        _t(spark, data_dir, "watermark_state"),
        _t(spark, data_dir, "heartbeat_log"),
        as_of,
    )


def missed_window_report(spark, data_dir):
    """Per watched table: newest maximum, prior watermark and the missed-window flag."""
    return watermarks.missed_window(
        _t(spark, data_dir, "watch_list"),
        _t(spark, data_dir, "watermark_state"),
        _t(spark, data_dir, "heartbeat_log"),
    )


# SQL statements of the same reports for DuckDB, over the tables registered by
# name; tests compare each report with its statement.

def _secs(a: str, b: str) -> str:
    return f"CAST(epoch(date_trunc('second', {b})) - epoch(date_trunc('second', {a})) AS BIGINT)"


_AS_OF = "TIMESTAMP '2025-03-14 00:00:00'"
_SERIES = """
WITH hb AS (SELECT DISTINCT * FROM heartbeat_log WHERE observed_at IS NOT NULL),
s AS (
  SELECT *, lag(max_source_ts) OVER w AS prev_max_source_ts, lag(observed_at) OVER w AS prev_observed_at
  FROM hb WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id)
)"""
_TICKS = _SERIES + f""",
ticks AS (
  SELECT target_table, heartbeat_id, observed_at AS tick_observed_at, max_source_ts AS tick_max_source_ts,
         prev_max_source_ts, prev_observed_at, {_secs('prev_observed_at', 'observed_at')} AS interval_sec
  FROM s WHERE max_source_ts > prev_max_source_ts
),
cyc AS (
  SELECT *, {_secs('lag(tick_observed_at) OVER (PARTITION BY target_table ORDER BY tick_observed_at, heartbeat_id)', 'tick_observed_at')} AS cycle_interval_sec
  FROM ticks
)"""

CURRENT_FRESHNESS_SQL = f"""
SELECT target_table, source_ts_column, max_source_ts, row_count, cdc_i_count, cdc_u_count, cdc_d_count,
       observed_at, {_secs('max_source_ts', 'observed_at')} AS staleness_sec
FROM (SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY observed_at DESC NULLS LAST,
                                   heartbeat_id ASC NULLS LAST) AS rn FROM heartbeat_log)
WHERE rn = 1
"""
STALEST_TABLES_SQL = f"SELECT * FROM ({CURRENT_FRESHNESS_SQL}) ORDER BY staleness_sec DESC NULLS FIRST, target_table"
CDC_TICKS_SQL = _TICKS + """
SELECT target_table, tick_observed_at, tick_max_source_ts, prev_max_source_ts, prev_observed_at, interval_sec FROM ticks"""
CDC_CYCLE_INTERVALS_SQL = _TICKS + """
SELECT target_table, tick_observed_at, tick_max_source_ts, prev_max_source_ts, prev_observed_at, interval_sec,
       cycle_interval_sec FROM cyc"""
CDC_INTERVAL_BY_TABLE_SQL = _TICKS + f"""
SELECT target_table, count(*) AS tick_count, avg(interval_sec) AS avg_interval_sec,
       quantile_cont(interval_sec, 0.5) AS p50_interval_sec, quantile_cont(interval_sec, 0.95) AS p95_interval_sec,
       max(interval_sec) AS max_interval_sec, min(interval_sec) AS min_interval_sec
FROM ticks WHERE tick_observed_at > {_AS_OF} - INTERVAL 24 HOUR GROUP BY target_table"""
CDC_CYCLE_INTERVAL_BY_TABLE_SQL = _TICKS + f"""
SELECT target_table, count(*) AS tick_count, avg(cycle_interval_sec) AS avg_cycle_interval_sec,
       quantile_cont(cycle_interval_sec, 0.5) AS p50_cycle_interval_sec,
       quantile_cont(cycle_interval_sec, 0.95) AS p95_cycle_interval_sec,
       max(cycle_interval_sec) AS max_cycle_interval_sec, min(cycle_interval_sec) AS min_cycle_interval_sec
FROM cyc WHERE tick_observed_at > {_AS_OF} - INTERVAL 24 HOUR GROUP BY target_table"""
CDC_INTERVAL_BY_HOUR_SQL = _TICKS + f"""
SELECT target_table,
       CAST(hour(timezone('America/New_York', timezone('UTC', tick_observed_at))) AS INTEGER) AS hour_of_day_et,
       count(*) AS tick_count, quantile_cont(interval_sec, 0.5) AS p50_interval_sec,
       quantile_cont(interval_sec, 0.95) AS p95_interval_sec
FROM ticks WHERE tick_observed_at > {_AS_OF} - INTERVAL 7 DAY GROUP BY ALL"""
HEARTBEAT_COVERAGE_SQL = """
SELECT target_table, count(*) AS n, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM (SELECT DISTINCT * FROM heartbeat_log) GROUP BY target_table"""
MISSED_WINDOW_HISTORY_SQL = _SERIES + """
SELECT target_table, observed_at, max_source_ts, prev_max_source_ts,
       (epoch_us(max_source_ts) - epoch_us(prev_max_source_ts)) / 1e6 AS gap_sec
FROM s WHERE (epoch_us(max_source_ts) - epoch_us(prev_max_source_ts)) / 1e6 > 600"""
MISSED_WINDOW_TRIAGE_SQL = _SERIES + """
SELECT target_table, observed_at, prev_observed_at, max_source_ts, prev_max_source_ts,
       (epoch_us(max_source_ts) - epoch_us(prev_max_source_ts)) / 1e6 AS gap_sec,
       CASE WHEN (epoch_us(observed_at) - epoch_us(prev_observed_at)) / 1e6 > 90 THEN 'poll_gap' ELSE 'long_cycle' END AS cause
FROM s WHERE (epoch_us(max_source_ts) - epoch_us(prev_max_source_ts)) / 1e6 > 600"""
POLLING_GAPS_SQL = _SERIES + f""",
g AS (SELECT target_table, prev_observed_at AS gap_start, observed_at AS gap_end,
             {_secs('prev_observed_at', 'observed_at')} AS gap_sec
      FROM s WHERE (epoch_us(observed_at) - epoch_us(prev_observed_at)) / 1e6 > 90)
SELECT *, CAST(round(gap_sec / 60.0) AS BIGINT) - 1 AS missed_polls FROM g"""

_EVENTS = "(SELECT DISTINCT * FROM change_log)"
CHANGE_VOLUME_SQL = f"""
SELECT target_table, change_type, count(*) AS event_count, avg(observation_latency_sec) AS avg_latency_sec,
       quantile_cont(observation_latency_sec, 0.5) AS p50_latency_sec,
       quantile_cont(observation_latency_sec, 0.95) AS p95_latency_sec,
       max(observation_latency_sec) AS max_latency_sec
FROM {_EVENTS} WHERE observed_at > {_AS_OF} - INTERVAL 24 HOUR GROUP BY ALL"""
LAG_BREACHES_SQL = f"""
SELECT target_table, change_type, row_pk, source_lastupdateddate, observed_at, observation_latency_sec,
       cdcstatus_observed, change_id
FROM {_EVENTS} WHERE observation_latency_sec > 1800 AND observed_at > {_AS_OF} - INTERVAL 24 HOUR
ORDER BY observation_latency_sec DESC, change_id"""
CHANGE_LOG_DETAIL_RETENTION_SQL = f"SELECT * FROM {_EVENTS} WHERE observed_at > {_AS_OF} - INTERVAL 30 DAY"
CHANGE_LOG_HOURLY_SUMMARY_SQL = f"""
SELECT target_table, change_type, date_trunc('hour', observed_at) AS hour_start, count(*) AS event_count,
       count(observation_latency_sec) AS latency_events, avg(observation_latency_sec) AS avg_latency_sec,
       max(observation_latency_sec) AS max_latency_sec
FROM {_EVENTS} WHERE observed_at > {_AS_OF} - INTERVAL 90 DAY GROUP BY ALL"""
CHANGE_LOG_DAILY_TOTALS_SQL = f"""
SELECT target_table, change_type, CAST(observed_at AS DATE) AS day, count(*) AS event_count
FROM {_EVENTS} WHERE observed_at > {_AS_OF} - INTERVAL 365 DAY GROUP BY ALL"""
EVENT_IDENTITY_DUPLICATES_SQL = """
SELECT target_table, row_pk, change_type, source_lastupdateddate, count(DISTINCT change_id) AS change_ids,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM change_log GROUP BY ALL HAVING count(DISTINCT change_id) > 1"""

_LEDGER = """
(SELECT * EXCLUDE (rk) FROM (
   SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
       CASE WHEN status IN ('OK', 'ERROR') THEN 2 WHEN status = 'RUNNING' THEN 1 ELSE 0 END DESC,
       finished_at DESC NULLS LAST) AS rk
   FROM (SELECT DISTINCT * FROM run_log WHERE run_id IS NOT NULL)) WHERE rk = 1
 UNION ALL SELECT * FROM run_log WHERE run_id IS NULL)"""
RUN_LEDGER_SQL = f"SELECT * FROM {_LEDGER}"
RUN_HEALTH_SQL = f"""
SELECT target_table, task_kind, status, count(*) AS run_count,
       CAST(sum(coalesce(rows_inserted_to_changelog, 0)) AS BIGINT) AS total_changes_logged,
       count(*) FILTER (WHERE possible_missed_window) AS possibly_missed_windows,
       avg({_secs('started_at', 'finished_at')}) AS avg_runtime_sec,
       max({_secs('started_at', 'finished_at')}) AS max_runtime_sec
FROM {_LEDGER} WHERE started_at > {_AS_OF} - INTERVAL 24 HOUR GROUP BY ALL"""
RECENT_RUNS_SQL = f"""
SELECT target_table, task_kind, started_at, finished_at, status, error_msg, rows_inserted_to_changelog,
       possible_missed_window, run_id
FROM {_LEDGER} ORDER BY started_at DESC NULLS LAST, run_id NULLS LAST LIMIT 10"""
FAILURE_STREAKS_SQL = f"""
WITH r AS (SELECT * FROM {_LEDGER} WHERE status IS DISTINCT FROM 'RUNNING'),
o AS (SELECT *, row_number() OVER (PARTITION BY target_table, task_kind ORDER BY started_at DESC, run_id DESC) AS back
      FROM r),
b AS (SELECT target_table, task_kind, min(back) FILTER (WHERE status IS DISTINCT FROM 'ERROR') AS brk,
             max(started_at) FILTER (WHERE status = 'OK') AS last_ok_at
      FROM o GROUP BY ALL)
SELECT o.target_table, o.task_kind, count(*) AS consecutive_errors, min(started_at) AS first_error_at,
       max(started_at) AS last_error_at, any_value(b.last_ok_at) AS last_ok_at,
       arg_min(error_msg, back) AS last_error_msg
FROM o JOIN b USING (target_table, task_kind)
WHERE back < coalesce(brk, 1e18) GROUP BY ALL"""

INIT_WATERMARKS_SQL = f"""
SELECT * FROM watermark_state
UNION ALL
SELECT w.target_table, w.ts_column, TIMESTAMP '2000-01-01 00:00:00', {_AS_OF}
FROM watch_list w
WHERE NOT EXISTS (SELECT 1 FROM watermark_state s WHERE s.target_table = w.target_table
                  AND s.watermark_column = w.ts_column)"""
_LATEST_MAX = """
(SELECT target_table, max_source_ts FROM (
   SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY observed_at DESC NULLS LAST,
                                heartbeat_id NULLS LAST) AS rn FROM heartbeat_log) WHERE rn = 1)"""
ADVANCE_WATERMARKS_SQL = f"""
WITH n AS (SELECT w.target_table, w.ts_column AS watermark_column, l.max_source_ts AS new_ts
           FROM watch_list w JOIN {_LATEST_MAX} l USING (target_table) WHERE l.max_source_ts IS NOT NULL)
SELECT s.target_table, s.watermark_column, coalesce(n.new_ts, s.last_seen_at) AS last_seen_at,
       CASE WHEN n.new_ts IS NOT NULL THEN {_AS_OF} ELSE s.updated_at END AS updated_at
FROM watermark_state s LEFT JOIN n USING (target_table, watermark_column)
UNION ALL
SELECT n.target_table, n.watermark_column, n.new_ts, {_AS_OF} FROM n
WHERE NOT EXISTS (SELECT 1 FROM watermark_state s WHERE s.target_table = n.target_table
                  AND s.watermark_column = n.watermark_column)"""
MISSED_WINDOW_SQL = f"""
SELECT w.target_table, l.max_source_ts, p.prior_watermark,
       coalesce((epoch_us(l.max_source_ts) - epoch_us(p.prior_watermark)) / 1e6 > 600, false) AS possible_missed_window
FROM watch_list w LEFT JOIN {_LATEST_MAX} l USING (target_table)
LEFT JOIN (SELECT target_table, watermark_column, max(last_seen_at) AS prior_watermark FROM watermark_state GROUP BY ALL) p
  ON p.target_table = w.target_table AND p.watermark_column = w.ts_column"""

MERGE_CHANGE_EVENTS_IDENTITIES_SQL = """
SELECT DISTINCT target_table, row_pk, change_type, source_lastupdateddate FROM change_log b
WHERE observed_at > TIMESTAMP '2025-03-13 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM change_log l WHERE l.observed_at <= TIMESTAMP '2025-03-13 00:00:00'
    AND l.target_table = b.target_table AND l.row_pk = b.row_pk AND l.change_type = b.change_type
    AND l.source_lastupdateddate IS NOT DISTINCT FROM b.source_lastupdateddate)"""
