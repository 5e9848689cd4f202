"""Repair of a fact feed's change log: events that the polls missed are found, explained and logged."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.keys import key_text
from changewatch.functions.time import shift_seconds, ts_lit
from changewatch.model import TableSpec
from changewatch.operators.audit import first_poll_after
from changewatch.operators.events import change_events
from changewatch.plans import jobs, monitor
from changewatch.plans.detection import feed
from changewatch.plans.reports import HISTORY_END
from changewatch.plans.state import StateStore, cycle_id
from changewatch.sources.catalog import FACT_FEED


def missed_events(rows: DataFrame, log: DataFrame, spec: TableSpec, first_poll: dt.datetime, last_poll: dt.datetime, window_hours: int = 24) -> DataFrame:
    """Events (key and time) that landed after ``first_poll``, up to ``last_poll``, and are not in the change log.

    A NULL time equals a NULL time. An event lands with the first of its deliveries. ``cause`` tells why hourly polls
    missed it: it has ``no_time``, it was too ``late`` for the window of the first poll after it landed, or else it is
    a ``reused_key`` that the polls had already seen. Feed and log meet in one aggregation, combined map-side.
    """
    key = key_text(spec.key, rows.schema[spec.key].dataType).alias("row_pk")
    landed = rows.filter(F.col(spec.key).isNotNull() & (F.col(spec.arrival_col) <= ts_lit(last_poll))).select(
        key, F.col(spec.ts_col).alias("source_lastupdateddate"), F.col(spec.arrival_col).alias("landed_at"), F.lit(False).alias("logged")
    )
    known = log.filter(F.col("target_table") == spec.name).select(
        "row_pk", "source_lastupdateddate", F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(True).alias("logged")
    )
    events = landed.union(known).groupBy("row_pk", "source_lastupdateddate").agg(F.min("landed_at").alias("landed_at"), F.max("logged").alias("logged"))
    time = F.col("source_lastupdateddate")
    late = time <= shift_seconds(first_poll_after("landed_at"), -window_hours * 3600)
    cause = F.when(time.isNull(), "no_time").when(late, "late").otherwise("reused_key")
    return events.filter(~F.col("logged") & (F.col("landed_at") > ts_lit(first_poll))).select("row_pk", time, "landed_at", cause.alias("cause"))


def repair_feed(store: StateStore, rows: DataFrame, spec: TableSpec, first_poll: dt.datetime, last_poll: dt.datetime) -> DataFrame:
    """Log every missed event as an insert observed at ``last_poll``; returns the missed events of this repair.

    They are stored in the table ``repairs`` first and become visible together with their log entries. A repair that
    stops before that leaves no trace, and repeating a finished one finds and adds nothing. Seen keys stay as they are.
    """
    cycle = f"{cycle_id(last_poll, 'repair')}-{uuid.uuid4().hex}"
    missed = missed_events(rows, store.read("change_log"), spec, first_poll, last_poll)
    schema = missed.schema
    store.write_extra("repairs", missed, cycle)
    found = store.spark.read.schema(schema).parquet(f"{store.path('repairs')}/cycle={cycle}")
    source = found.select(F.lit(spec.name).alias("target_table"), "row_pk", F.col("source_lastupdateddate").alias("source_ts"))
    store.write("change_log", monitor.with_change_ids(change_events(source, "I", last_poll, "I"), cycle), cycle)
    store.commit(cycle, [spec.name], "repair", last_poll)
    return found


def fact_backfill_job(spark, data_dir, state_dir=None) -> DataFrame:
    """Replay a week of hourly polls of the fact feed, then repair the log; returns what the polls had missed."""
    store = jobs.new_store(spark, "backfill", state_dir)
    jobs.replay_fact_polls_job(spark, data_dir, store.root)
    return repair_feed(store, feed(spark, data_dir), FACT_FEED, HISTORY_END - dt.timedelta(days=7), HISTORY_END)


_FIRST, _LAST = f"TIMESTAMP '{HISTORY_END - dt.timedelta(days=7)}'", f"TIMESTAMP '{HISTORY_END}'"
#: What :func:`fact_backfill_job` returns, in DuckDB's SQL.
FACT_BACKFILL_SQL = f"""
WITH landed AS (
    SELECT activityeventkey, actdatetime, landed_at, greatest({_FIRST}, time_bucket(INTERVAL 1 HOUR, landed_at + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND)) AS polled_at
    FROM activity_fact WHERE activityeventkey IS NOT NULL AND landed_at <= {_LAST}
), fresh AS (
    SELECT *, min(polled_at) OVER (PARTITION BY activityeventkey) AS first FROM landed WHERE actdatetime > polled_at - INTERVAL 24 HOUR
), logged AS (SELECT DISTINCT activityeventkey, actdatetime FROM fresh WHERE polled_at = first AND first > {_FIRST}),
events AS (SELECT activityeventkey, actdatetime, min(landed_at) AS landed_at, min(polled_at) AS polled_at FROM landed GROUP BY ALL HAVING min(landed_at) > {_FIRST})
SELECT CAST(activityeventkey AS VARCHAR) AS row_pk, actdatetime AS source_lastupdateddate, landed_at,
    CASE WHEN actdatetime IS NULL THEN 'no_time' WHEN actdatetime <= polled_at - INTERVAL 24 HOUR THEN 'late' ELSE 'reused_key' END AS cause
FROM events WHERE (activityeventkey, actdatetime) NOT IN (SELECT (activityeventkey, actdatetime) FROM logged) OR actdatetime IS NULL"""
