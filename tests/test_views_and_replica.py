"""Views over the state tables, and a replica refreshed from logged changes."""

from collections import Counter

import duckdb
import pytest

from changewatch.plans import reports
from changewatch.plans.replica import incremental_refresh_gap_job, read_replica
from changewatch.plans.views import STATE_TABLES, create_views, report_views_report
from tests.brute import replay_copies
from tests.oracle import assert_same, rows_of_spark

SAME = {
    "current_freshness": reports.current_freshness_report,
    "cdc_ticks": reports.cdc_ticks_report,
    "cdc_interval_by_table_24h": reports.cdc_interval_by_table_report,
    "cdc_interval_by_hour_of_day_et": reports.cdc_interval_by_hour_report,
    "change_volume_24h": reports.change_volume_report,
    "lag_breaches": reports.lag_breaches_report,
    "run_health_24h": reports.run_health_report,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_views_equal_reports(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    counts = {row.view_name: row.row_count for row in report_views_report(spark, folder).collect()}
    assert len(counts) == 11
    for name, report in SAME.items():
        view, want = spark.sql(f"SELECT * FROM {name.upper()}"), report(spark, folder)
        assert_same(rows_of_spark(view.select(want.columns)), rows_of_spark(want))
        assert counts[name] == want.count() and len(view.columns) == len(want.columns)


def test_views_show_rows_added_later(spark, data_root, tmp_path):
    for name in STATE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    create_views(spark, str(tmp_path))
    before = spark.table("heartbeat_log").count(), spark.table("current_freshness").count()
    new = spark.table("heartbeat_log").limit(1).selectExpr("*").replace({spark.table("heartbeat_log").first().target_table: "another"}, subset=["target_table"])
    new.write.mode("append").parquet(f"{tmp_path}/heartbeat_log.parquet")
    assert (spark.table("heartbeat_log").count(), spark.table("current_freshness").count()) == (before[0] + 1, before[1] + 1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_replica_refreshed_from_changes(spark, data_root, tmp_path, dataset):
    path = f"{data_root}/{dataset}/skill_snapshots.parquet"
    events = replay_copies(duckdb.sql(f"FROM '{path}'").df())
    copies = {}
    for at, key, *content in duckdb.sql(f"SELECT * FROM '{path}' WHERE candskillid IS NOT NULL").fetchall():
        copies.setdefault(at, {}).setdefault(key, Counter())[tuple(content)] += 1
    times = sorted(copies)
    replica = dict(copies[times[0]])
    for _, key, _, _, at, _ in sorted(events, key=lambda event: event[4]):
        replica.pop(int(key), None)
        if int(key) in copies[at]:
            replica[int(key)] = copies[at][int(key)]
    source = copies[times[-1]]
    kind = lambda key: "missing" if key not in replica else "extra" if key not in source else "stale"
    want = [(key, kind(key)) for key in replica.keys() | source.keys() if replica.get(key) != source.get(key)]
    found = incremental_refresh_gap_job(spark, f"{data_root}/{dataset}", f"{tmp_path}/replica")
    assert sorted(map(tuple, found.collect())) == sorted(want) and want
    assert read_replica(spark, f"{tmp_path}/replica").count() == sum(sum(rows.values()) for rows in replica.values())
