"""The monitor's state tables and standard reports as views for ad-hoc SQL.

Views are stored as SQL text and planned at each use, so they show what was added to the tables since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changewatch.model import BREACH_SEC, BUSINESS_TZ
from changewatch.plans.reports import HISTORY_END
from changewatch.session import use_utc

STATE_TABLES = ("heartbeat_log", "change_log", "run_log", "watermark_state")


def _seconds(start: str, end: str) -> str:
    return f"timestampdiff(SECOND, date_trunc('second', {start}), date_trunc('second', {end}))"


def _spread(column: str, name: str) -> str:
    return f"avg({column}) AS avg_{name}, percentile({column}, 0.5) AS p50_{name}, percentile({column}, 0.95) AS p95_{name}, max({column}) AS max_{name}"


#: Each report over the state tables; ``{as_of}`` is the query time.
REPORTS = {
    "current_freshness": f"""
        SELECT target_table, source_ts_column, max_source_ts, row_count, cdc_i_count, cdc_u_count, cdc_d_count, observed_at,
            {_seconds('max_source_ts', 'observed_at')} AS staleness_sec
        FROM (SELECT *, row_number() OVER (PARTITION BY target_table ORDER BY observed_at DESC, heartbeat_id NULLS LAST) AS place FROM heartbeat_log)
        WHERE place = 1""",
    "cdc_ticks": f"""
        SELECT target_table, observed_at AS tick_observed_at, max_source_ts AS tick_max_source_ts, prev_max_source_ts, prev_observed_at,
            {_seconds('prev_observed_at', 'observed_at')} AS interval_sec
        FROM (SELECT *, lag(max_source_ts) OVER polls AS prev_max_source_ts, lag(observed_at) OVER polls AS prev_observed_at
            FROM (SELECT DISTINCT * FROM heartbeat_log WHERE observed_at IS NOT NULL)
            WINDOW polls AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id NULLS LAST))
        WHERE max_source_ts > prev_max_source_ts""",
    "cdc_interval_by_table_24h": f"""
        SELECT target_table, count(*) AS tick_count, {_spread('interval_sec', 'interval_sec')}, min(interval_sec) AS min_interval_sec
        FROM cdc_ticks WHERE tick_observed_at > {{as_of}} - INTERVAL 24 HOURS GROUP BY target_table""",
    "cdc_interval_by_hour_of_day_et": f"""
        SELECT target_table, hour(convert_timezone('UTC', '{BUSINESS_TZ}', tick_observed_at)) AS hour_of_day_et, count(*) AS tick_count,
            percentile(interval_sec, 0.5) AS p50_interval_sec, percentile(interval_sec, 0.95) AS p95_interval_sec
        FROM cdc_ticks WHERE tick_observed_at > {{as_of}} - INTERVAL 7 DAYS GROUP BY ALL""",
    "change_volume_24h": f"""
        SELECT target_table, change_type, count(*) AS event_count, {_spread('observation_latency_sec', 'latency_sec')}
        FROM (SELECT DISTINCT * FROM change_log) WHERE observed_at > {{as_of}} - INTERVAL 24 HOURS GROUP BY target_table, change_type""",
    "lag_breaches": f"""
        SELECT target_table, change_type, row_pk, source_lastupdateddate, observed_at, observation_latency_sec, cdcstatus_observed, change_id
        FROM (SELECT DISTINCT * FROM change_log)
        WHERE observation_latency_sec > {BREACH_SEC} AND observed_at > {{as_of}} - INTERVAL 24 HOURS
        ORDER BY observation_latency_sec DESC, change_id""",
    "run_health_24h": f"""
        WITH latest AS (
            SELECT DISTINCT *, row_number() OVER (PARTITION BY run_id ORDER BY
                CASE WHEN status IN ('OK', 'ERROR') THEN 0 WHEN status = 'RUNNING' THEN 1 ELSE 2 END, finished_at DESC) AS place
            FROM run_log)
        SELECT target_table, task_kind, status, count(*) AS run_count, sum(coalesce(rows_inserted_to_changelog, 0)) AS total_changes_logged,
            count_if(possible_missed_window) AS possibly_missed_windows,
            avg({_seconds('started_at', 'finished_at')}) AS avg_runtime_sec, max({_seconds('started_at', 'finished_at')}) AS max_runtime_sec
        FROM latest WHERE (place = 1 OR run_id IS NULL) AND started_at > {{as_of}} - INTERVAL 24 HOURS GROUP BY target_table, task_kind, status""",
}


def create_views(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = HISTORY_END) -> list[str]:
    """Create a session view for each state table in ``data_dir`` and each report; returns their names.

    With ``as_of`` None, the reports follow the clock.
    """
    use_utc(spark)
    now = "CAST(current_timestamp() AS TIMESTAMP_NTZ)" if as_of is None else f"TIMESTAMP_NTZ '{as_of}'"
    tables = {name: f"SELECT * FROM parquet.`{data_dir.rstrip('/')}/{name}.parquet`" for name in STATE_TABLES}
    for name, text in (tables | REPORTS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text.replace('{as_of}', now)}")
    return [*tables, *REPORTS]


def report_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each view has; the views stay open to further SQL in the session."""
    names = create_views(spark, data_dir)
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in names))
