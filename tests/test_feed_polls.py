"""The ledger of feed polls and the stream that forgets old keys, against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changewatch.plans import jobs
from changewatch.plans.state import StateStore
from changewatch.sources.catalog import FACT_FEED
from changewatch.streaming.common import batch_cycle
from changewatch.streaming.monitor import stream_first_seen, stream_first_seen_within
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

HORIZON_SQL = """
SELECT 'activity_fact', CAST(activityeventkey AS VARCHAR), landed_at FROM (
    SELECT *, lag(landed_at) OVER (PARTITION BY activityeventkey ORDER BY landed_at) AS before
    FROM (SELECT DISTINCT activityeventkey, landed_at FROM activity_fact WHERE activityeventkey IS NOT NULL))
WHERE before IS NULL OR landed_at - before > INTERVAL 24 HOUR"""


def test_ledger_of_polls(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    want = rows_of_duck(duck(folder), jobs.FACT_POLL_LEDGER_SQL)
    assert_same(rows_of_spark(jobs.fact_poll_ledger_job(spark, folder, f"{tmp_path}/a")), want)
    assert_same(rows_of_spark(jobs.fact_poll_ledger_job(spark, folder, f"{tmp_path}/b", polls_per_batch=60)), want)


def test_keys_are_forgotten_after_a_day(spark, data_root, tmp_path):
    folder, source = f"{data_root}/odd", f"{tmp_path}/arriving"
    feed = spark.read.parquet(f"{folder}/activity_fact.parquet")
    days = sorted(row[0] for row in feed.select(F.to_date("landed_at")).distinct().collect())
    found = None
    for some in (days[:5], days[5:6], days[6:]):  # stopped and started again in between
        for day in some:
            feed.where(F.to_date("landed_at") == F.lit(day)).coalesce(1).write.mode("append").parquet(source)
        found = stream_first_seen_within(spark, source, FACT_FEED, f"{tmp_path}/found", f"{tmp_path}/checkpoint", max_files_per_trigger=2)
    assert_same(rows_of_spark(found), rows_of_duck(duck(folder), HORIZON_SQL))


def test_a_key_that_comes_back(spark, tmp_path):
    start, found = dt.datetime(2025, 1, 1), None
    for number, hours in enumerate([(0, 10), (34,), (58.001, 60), (120,), (121, 145)]):
        rows = [(1, start + dt.timedelta(hours=h), start) for h in hours] + [(100 + number, start + dt.timedelta(hours=hours[-1]), start), (None, start, start)]
        spark.createDataFrame(rows, "activityeventkey long, landed_at timestamp_ntz, actdatetime timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/in")
        found = stream_first_seen_within(spark, f"{tmp_path}/in", FACT_FEED, f"{tmp_path}/found", f"{tmp_path}/checkpoint")
    got = sorted((row.landed_at - start).total_seconds() / 3600 for row in found.where("row_pk = '1'").collect())
    assert got == pytest.approx([0, 58.001, 120])


def test_only_the_last_day_is_remembered(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    for day in range(4):
        rows = [(10 * day + k, start + dt.timedelta(days=day, hours=k), start) for k in range(5)]
        spark.createDataFrame(rows, "activityeventkey long, landed_at timestamp_ntz, actdatetime timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/in")
        found = stream_first_seen_within(spark, f"{tmp_path}/in", FACT_FEED, f"{tmp_path}/found", f"{tmp_path}/checkpoint")
    assert found.count() == 20
    kept = spark.read.parquet(f"{tmp_path}/checkpoint/landings/3")
    assert sorted(int(row.row_pk) for row in kept.collect()) == [23, 24, *range(30, 35)]


def test_more_keys_are_compared_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("changewatch.streaming.common.TASK_ROWS", 100, raising=False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tasks are not put together
    store = StateStore(spark, f"{tmp_path}/state")
    for k in range(2):  # half of the keys have landed before
        rows = spark.range(1000 * k, 1000 * k + 2000).selectExpr("id AS activityeventkey", f"timestamp_ntz '2025-01-0{k + 1} 00:00:00' AS landed_at")
        rows.write.mode("append").parquet(f"{tmp_path}/in")
        found = stream_first_seen(spark, f"{tmp_path}/in", FACT_FEED, store, f"{tmp_path}/checkpoint")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(row.day, row["count"]) for row in found.groupBy(F.dayofmonth("first_landed_at").alias("day")).count().collect()} == {(1, 2000), (2, 1000)}
    written = spark.read.parquet(f"{tmp_path}/state/first_seen/cycle={batch_cycle(1)}").groupBy(F.input_file_name()).count()
    assert written.count() == 1 + 4000 // 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
