"""Profiles of the watched tables over the whole history: refresh cycles, latency and refresh strategy.

Exact percentiles are taken over counted values, so no task gathers the raw
values of a busy table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import shift_seconds, ts_lit, whole_seconds_between
from changewatch.model import BUSINESS_TZ, POLL_GAP_SEC, POLL_PERIOD_SEC, TASK_POLL
from changewatch.operators.freshness import current_freshness
from changewatch.operators.ticks import cdc_cycle_intervals, heartbeat_series

#: The refresh cycle that the upstream system advertises.
ADVERTISED_CYCLE_SEC = 900


def refresh_cycle_drift(
    heartbeats: DataFrame, advertised_sec: int = ADVERTISED_CYCLE_SEC, tz: str = BUSINESS_TZ
) -> DataFrame:
    """How far the median refresh cycle lies from the advertised one, per table, local weekday and hour.

    A cycle counts at its later tick. ``drift_sec`` is positive where the
    table refreshes more slowly than advertised.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("tick_observed_at"))
    cycles = cdc_cycle_intervals(heartbeats).filter(F.col("cycle_interval_sec").isNotNull())
    return (
        cycles.groupBy(
            "target_table", (F.weekday(local) + 1).alias("weekday_et"), F.hour(local).alias("hour_of_day_et")
        )
        .agg(
            F.count(F.lit(1)).alias("cycle_count"),
            F.percentile("cycle_interval_sec", 0.5).alias("p50_cycle_sec"),
            F.avg((F.col("cycle_interval_sec") > advertised_sec).cast("int")).alias("over_advertised_share"),
        )
        .select(
            "target_table",
            "weekday_et",
            "hour_of_day_et",
            "cycle_count",
            "p50_cycle_sec",
            (F.col("p50_cycle_sec") - advertised_sec).alias("drift_sec"),
            "over_advertised_share",
        )
    )


def latency_by_source_age(change_log: DataFrame) -> DataFrame:
    """Event counts and latency by how old the source row was when first seen.

    Updates of rows that were already over a day old at first sight come from
    a cold start; kept apart, they do not distort the latency of live events.
    """
    seen = change_log.filter(F.col("observed_at").isNotNull())
    events = seen.select(
        "change_id", "target_table", "row_pk", "change_type", "observed_at", "observation_latency_sec"
    ).distinct()
    key = ["target_table", "row_pk"]
    sights = events.groupBy(*key, "observed_at").agg(F.max("observation_latency_sec").alias("age"))
    first = sights.groupBy(*key).agg(F.min(F.struct("observed_at", "age")).alias("first"))
    age = F.col("first.age")
    source_age = (
        F.when(age.isNull(), "unknown").when(age <= 1800, "up to 30 min").when(age <= 86400, "up to 24 h").otherwise("older")
    )
    group = ["target_table", "change_type", "source_age", "first_sight"]
    counted = (
        events.join(first, key)
        .groupBy(
            "target_table",
            "change_type",
            source_age.alias("source_age"),
            (F.col("observed_at") == F.col("first.observed_at")).alias("first_sight"),
            F.col("observation_latency_sec").alias("latency"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.when(F.col("latency").isNotNull(), F.col("n"))
    return (
        counted.groupBy(*group)
        .agg(
            F.sum("n").alias("event_count"),
            (F.sum(F.col("latency") * F.col("n")) / F.sum(known)).alias("avg_latency_sec"),
            F.percentile("latency", [0.5, 0.95], F.col("n")).alias("_q"),
            F.max("latency").alias("max_latency_sec"),
        )
        .select(
            *group,
            "event_count",
            "avg_latency_sec",
            F.col("_q")[0].alias("p50_latency_sec"),
            F.col("_q")[1].alias("p95_latency_sec"),
            "max_latency_sec",
        )
    )


def refresh_bucket_profile(
    watch_list: DataFrame, heartbeats: DataFrame, change_log: DataFrame, as_of: dt.datetime, days: int = 30
) -> DataFrame:
    """Per watched table, what speaks for incremental or full refreshes: size, cycle, changes, deletes, latency."""
    sizes = current_freshness(heartbeats).select("target_table", "row_count")
    cycles = cdc_cycle_intervals(heartbeats).groupBy("target_table").agg(
        F.percentile("cycle_interval_sec", 0.5).alias("p50_cycle_sec")
    )
    recent = change_log.filter(F.col("observed_at") > ts_lit(as_of - dt.timedelta(days=days)))
    keys = (
        recent.groupBy("target_table", "row_pk")
        .agg(F.max((F.col("change_type") == "D").cast("int")).alias("deleted"))
        .groupBy("target_table")
        .agg(F.count(F.lit(1)).alias("changed_keys"), F.sum("deleted").alias("deleted_keys"))
    )
    latency = (
        recent.filter(F.col("observation_latency_sec").isNotNull())
        .select("change_id", "target_table", "observation_latency_sec")
        .distinct()
        .groupBy("target_table", "observation_latency_sec")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("target_table")
        .agg(F.percentile("observation_latency_sec", 0.95, F.col("n")).alias("p95_latency_sec"))
    )
    out = watch_list.select("target_table")
    for part in (sizes, cycles, keys, latency):
        out = out.join(part, "target_table", "left")
    changed = F.coalesce("changed_keys", F.lit(0))
    return out.select(
        "target_table",
        "row_count",
        "p50_cycle_sec",
        changed.alias("changed_keys"),
        F.coalesce("deleted_keys", F.lit(0)).alias("deleted_keys"),
        F.when(F.col("row_count") != 0, changed / F.col("row_count")).alias("changed_share"),
        "p95_latency_sec",
    )


def stall_triage(heartbeats: DataFrame, runs: DataFrame, as_of: dt.datetime, advertised_sec: int = ADVERTISED_CYCLE_SEC) -> DataFrame:
    """Stretches without a refresh beyond the advertised cycle, with their ``cause``.

    A stretch lasts from a tick, or a table's first heartbeat, to the next tick or ``as_of``. If heartbeats went on
    past the advertised cycle or up to the end, the source stalled (``upstream``). Otherwise the monitor was down:
    polls ran but left no heartbeat (``failed_runs``), none ran (``no_runs``), or the run log does not reach back that far
    (``unknown``). The latest poll before each end is found in one ordered pass over runs and stretches together.
    """
    order = Window.partitionBy("target_table").orderBy("observed_at", "heartbeat_id")
    tick = F.coalesce(F.col("max_source_ts") > F.col("prev_max_source_ts"), F.lit(False))
    series = heartbeat_series(heartbeats.filter(F.col("observed_at") < ts_lit(as_of)))
    numbered = series.withColumn("stretch", F.count_if(tick).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = numbered.groupBy("target_table", "stretch").agg(F.min("observed_at").alias("quiet_from"), F.max("observed_at").alias("watched_to"))
    next_tick = F.lead("quiet_from").over(Window.partitionBy("target_table").orderBy("stretch"))
    quiet = stretches.withColumn("quiet_to", F.coalesce(next_tick, ts_lit(as_of))).select(
        "target_table", "quiet_from", "quiet_to", "watched_to",
        whole_seconds_between("quiet_from", "quiet_to").alias("quiet_sec"), whole_seconds_between("quiet_from", "watched_to").alias("watched_sec"),
    ).filter(F.col("quiet_sec") > advertised_sec)

    polls = runs.filter((F.col("task_kind") == TASK_POLL) & F.col("started_at").isNotNull()).select("target_table", F.col("started_at").alias("at"), F.col("started_at").alias("polled"))
    ends = quiet.withColumn("at", shift_seconds("quiet_to", -POLL_PERIOD_SEC))
    before = Window.partitionBy("target_table").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = ends.unionByName(polls, allowMissingColumns=True).withColumn("polled", F.max("polled").over(before)).filter(F.col("quiet_from").isNotNull())
    first_run = runs.select(F.min("started_at")).scalar()
    cause = (
        F.when((F.col("watched_sec") > advertised_sec) | (F.col("quiet_sec") - F.col("watched_sec") <= POLL_GAP_SEC), "upstream")
        .when(F.col("polled") > F.col("watched_to"), "failed_runs")
        .when(F.coalesce(first_run <= F.col("watched_to"), F.lit(False)), "no_runs")
        .otherwise("unknown")
    )
    return both.select(*quiet.columns, cause.alias("cause"))
