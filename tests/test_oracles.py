"""Each report, detector and audit against a DuckDB statement of what it returns."""

import pytest

from changewatch.plans import audits, detection, reports
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = {
    "current_freshness": (reports.current_freshness_report, reports.CURRENT_FRESHNESS_SQL),
    "stalest_tables": (reports.stalest_tables_report, reports.STALEST_TABLES_SQL),
    "cdc_ticks": (reports.cdc_ticks_report, reports.CDC_TICKS_SQL),
    "cdc_cycle_intervals": (reports.cdc_cycle_intervals_report, reports.CDC_CYCLE_INTERVALS_SQL),
    "cdc_interval_by_table": (reports.cdc_interval_by_table_report, reports.CDC_INTERVAL_BY_TABLE_SQL),
    "cdc_cycle_interval_by_table": (reports.cdc_cycle_interval_by_table_report, reports.CDC_CYCLE_INTERVAL_BY_TABLE_SQL),
    "cdc_interval_by_hour": (reports.cdc_interval_by_hour_report, reports.CDC_INTERVAL_BY_HOUR_SQL),
    "heartbeat_coverage": (reports.heartbeat_coverage_report, reports.HEARTBEAT_COVERAGE_SQL),
    "missed_window_history": (reports.missed_window_history_report, reports.MISSED_WINDOW_HISTORY_SQL),
    "missed_window_triage": (reports.missed_window_triage_report, reports.MISSED_WINDOW_TRIAGE_SQL),
    "polling_gaps": (reports.polling_gaps_report, reports.POLLING_GAPS_SQL),
    "change_volume": (reports.change_volume_report, reports.CHANGE_VOLUME_SQL),
    "lag_breaches": (reports.lag_breaches_report, reports.LAG_BREACHES_SQL),
    "change_log_detail_retention": (reports.change_log_detail_retention_report, reports.CHANGE_LOG_DETAIL_RETENTION_SQL),
    "change_log_hourly_summary": (reports.change_log_hourly_summary_report, reports.CHANGE_LOG_HOURLY_SUMMARY_SQL),
    "change_log_daily_totals": (reports.change_log_daily_totals_report, reports.CHANGE_LOG_DAILY_TOTALS_SQL),
    "event_identity_duplicates": (reports.event_identity_duplicates_report, reports.EVENT_IDENTITY_DUPLICATES_SQL),
    "run_ledger": (reports.run_ledger_report, reports.RUN_LEDGER_SQL),
    "run_health": (reports.run_health_report, reports.RUN_HEALTH_SQL),
    "recent_runs": (reports.recent_runs_report, reports.RECENT_RUNS_SQL),
    "failure_streaks": (reports.failure_streaks_report, reports.FAILURE_STREAKS_SQL),
    "init_watermarks": (reports.init_watermarks_report, reports.INIT_WATERMARKS_SQL),
    "advance_watermarks": (reports.advance_watermarks_report, reports.ADVANCE_WATERMARKS_SQL),
    "missed_window": (reports.missed_window_report, reports.MISSED_WINDOW_SQL),
    "source_scan": (detection.source_scan_report, detection.SOURCE_SCAN_SQL),
    "source_validation": (detection.source_validation_report, detection.SOURCE_VALIDATION_SQL),
    "watermark_window": (detection.watermark_window_report, detection.WATERMARK_WINDOW_SQL),
    "trailing_window": (detection.trailing_window_report, detection.TRAILING_WINDOW_SQL),
    "change_events": (detection.change_events_report, detection.CHANGE_EVENTS_SQL),
    "heartbeat": (detection.heartbeat_report, detection.HEARTBEAT_SQL),
    "snapshot_heartbeats": (detection.snapshot_heartbeats_report, detection.SNAPSHOT_HEARTBEATS_SQL),
    "detect_inserts": (detection.detect_inserts_report, detection.DETECT_INSERTS_SQL),
    "detect_updates": (detection.detect_updates_report, detection.DETECT_UPDATES_SQL),
    "detect_soft_deletes": (detection.detect_soft_deletes_report, detection.DETECT_SOFT_DELETES_SQL),
    "detect_silent_deletes": (detection.detect_silent_deletes_report, detection.DETECT_SILENT_DELETES_SQL),
    "seed_seen_keys": (detection.seed_seen_keys_report, detection.SEED_SEEN_KEYS_SQL),
    "seed_fact_keys": (detection.seed_fact_keys_report, detection.SEED_FACT_KEYS_SQL),
    "extend_seen_keys": (detection.extend_seen_keys_report, detection.EXTEND_SEEN_KEYS_SQL),
    "snapshot_refresh": (detection.snapshot_refresh_report, detection.SNAPSHOT_REFRESH_SQL),
    "detect_fact_inserts": (detection.detect_fact_inserts_report, detection.DETECT_FACT_INSERTS_SQL),
    "key_profile": (audits.key_profile_report, audits.KEY_PROFILE_SQL),
    "key_inversion_rate": (audits.key_inversion_rate_report, audits.KEY_INVERSION_RATE_SQL),
    "snapshot_drift": (audits.snapshot_drift_report, audits.SNAPSHOT_DRIFT_SQL),
    "late_fact_misses": (audits.late_fact_misses_report, audits.LATE_FACT_MISSES_SQL),
    "fact_arrival_lateness": (audits.fact_arrival_lateness_report, audits.FACT_ARRIVAL_LATENESS_SQL),
    "fact_key_collisions": (audits.fact_key_collisions_report, audits.FACT_KEY_COLLISIONS_SQL),
    "content_changes": (audits.content_changes_report, audits.CONTENT_CHANGES_SQL),
}
ORDERED = {"stalest_tables", "lag_breaches", "recent_runs"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    fn, sql = CASES[name]
    got = rows_of_spark(fn(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same(got, want, ordered=name in ORDERED)
