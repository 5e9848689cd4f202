"""Profile reports against DuckDB statements, and the status report against its sections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changewatch.operators.profiles import stall_triage
from changewatch.plans import profiles
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "report,sql",
    [
        (profiles.refresh_cycle_drift_report, profiles.REFRESH_CYCLE_DRIFT_SQL),
        (profiles.latency_by_source_age_report, profiles.LATENCY_BY_SOURCE_AGE_SQL),
        (profiles.refresh_bucket_profile_report, profiles.REFRESH_BUCKET_PROFILE_SQL),
        (profiles.stall_triage_report, profiles.STALL_TRIAGE_SQL),
    ],
)
def test_profiles_match_duckdb(spark, data_root, report, sql, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(report(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def test_status_report_holds_every_section_in_order(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = profiles.status_report(spark, data_dir).collect()
    for section, frame in profiles.status_sections(spark, data_dir).items():
        mine = sorted((r for r in rows if r.section == section), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, frame.count() + 1))
        if section == "recent":
            assert [(r.target_table, r.latest_at) for r in mine] == [(r.target_table, r.started_at) for r in frame.collect()]
        else:
            order = [tuple((v is not None, v or "") for v in (r.target_table, r.kind, r.status)) for r in mine]
            assert order == sorted(order)


def test_causes_of_stalls(spark):
    start = dt.datetime(2025, 1, 1)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    ticks = {"late": [0, 16, 17], "down": [0, 20], "broken": [0, 20], "early": [0, 20]}
    watched = {"late": range(18), "down": [5, 7], "broken": [1, 2], "early": [1]}
    beats = [(name, f"{name}{minute}", at(minute + 60 * (name != "early")), at(max(t for t in ticks[name] if t <= minute)))
             for name in ticks for minute in sorted({*ticks[name], *watched[name]})]
    runs = [("broken", "heartbeat_and_changes", at(65)), ("down", "delete_sweep", at(70)), ("down", "heartbeat_and_changes", at(67)), ("down", "heartbeat_and_changes", at(79.5)), ("late", "x", at(30)), ("late", "x", None)]
    columns = ["source_ts_column", "row_count", "cdc_i_count", "cdc_u_count", "cdc_d_count", "staleness_sec"]
    heartbeats = spark.createDataFrame(beats, "target_table string, heartbeat_id string, observed_at timestamp_ntz, max_source_ts timestamp_ntz").select("*", *(F.lit(0).alias(c) for c in columns))
    log = spark.createDataFrame(runs, "target_table string, task_kind string, started_at timestamp_ntz")
    found = stall_triage(heartbeats, log, at(81)).where("quiet_to < timestamp_ntz'2025-01-01 01:21:00'").collect()
    assert {row.target_table: (row.quiet_sec, row.watched_sec, row.cause) for row in found} == {
        "late": (960, 900, "upstream"), "down": (1200, 420, "no_runs"), "broken": (1200, 120, "failed_runs"), "early": (1200, 60, "unknown"),
    }
