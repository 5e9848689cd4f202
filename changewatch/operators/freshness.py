"""Freshness and refresh-interval reports over the heartbeat log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit, whole_seconds_between
from changewatch.model import BUSINESS_TZ
from changewatch.operators.ticks import cdc_cycle_intervals, cdc_ticks

FRESHNESS_COLUMNS = [
    "target_table",
    "source_ts_column",
    "max_source_ts",
    "row_count",
    "cdc_i_count",
    "cdc_u_count",
    "cdc_d_count",
    "observed_at",
    "staleness_sec",
]


def current_freshness(heartbeats: DataFrame) -> DataFrame:
    """Each table's newest heartbeat, staleness recomputed as of that heartbeat.

    Newest is the greatest ``observed_at``, ties to the smallest ``heartbeat_id``;
    Spark keeps only the top row per table on both sides of the shuffle.
    Staleness freezes if polling stops.
    """
    w = Window.partitionBy("target_table").orderBy(
        F.col("observed_at").desc_nulls_last(), F.col("heartbeat_id").asc_nulls_last()
    )
    latest = heartbeats.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.withColumn(
        "staleness_sec", whole_seconds_between("max_source_ts", "observed_at")
    ).select(*FRESHNESS_COLUMNS)


def stalest_tables(heartbeats: DataFrame) -> DataFrame:
    """:func:`current_freshness`, worst staleness first, NULL first, ties by table."""
    return current_freshness(heartbeats).orderBy(
        F.col("staleness_sec").desc_nulls_first(), F.col("target_table").asc()
    )


def _quantiles(c: str, approx: bool) -> Column:
    if approx:
        return F.percentile_approx(c, [0.5, 0.95])
    return F.percentile(c, F.array(F.lit(0.5), F.lit(0.95)))


def interval_stats(
    ticks: DataFrame,
    interval_col: str,
    as_of: dt.datetime,
    hours: int = 24,
    approx: bool = False,
    prefix: str | None = None,
) -> DataFrame:
    """Per table over ticks of the trailing ``hours``: count and statistics of ``interval_col``.

    Percentiles are exact (linear interpolation at rank p·(n−1)) unless
    ``approx``, which uses a quantile sketch with a rank error far below 1%.
    Both quantiles come from one aggregate.
    """
    name = prefix or interval_col
    recent = ticks.filter(F.col("tick_observed_at") > ts_lit(as_of - dt.timedelta(hours=hours)))
    agg = recent.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.avg(interval_col).alias(f"avg_{name}"),
        _quantiles(interval_col, approx).alias("_q"),
        F.max(interval_col).alias(f"max_{name}"),
        F.min(interval_col).alias(f"min_{name}"),
    )
    return agg.select(
        "target_table",
        "tick_count",
        f"avg_{name}",
        F.col("_q")[0].cast("double").alias(f"p50_{name}"),
        F.col("_q")[1].cast("double").alias(f"p95_{name}"),
        f"max_{name}",
        f"min_{name}",
    )


def cdc_interval_by_table(
    heartbeats: DataFrame, as_of: dt.datetime, hours: int = 24, approx: bool = False
) -> DataFrame:
    """How often each table refreshed in the trailing window (gap since the previous heartbeat)."""
    return interval_stats(cdc_ticks(heartbeats), "interval_sec", as_of, hours, approx)


def cdc_cycle_interval_by_table(
    heartbeats: DataFrame, as_of: dt.datetime, hours: int = 24, approx: bool = False
) -> DataFrame:
    """The same statistics over the time between successive ticks, the real refresh cycle.

    Cycle intervals are computed over all history, then the ticks are windowed,
    so a window's first tick keeps the interval from the tick before it.
    """
    return interval_stats(
        cdc_cycle_intervals(heartbeats), "cycle_interval_sec", as_of, hours, approx
    )


def cdc_interval_by_hour(
    heartbeats: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    tz: str = BUSINESS_TZ,
    approx: bool = False,
) -> DataFrame:
    """Tick count and interval percentiles per table and local hour of day in ``tz``."""
    ticks = cdc_ticks(heartbeats).filter(
        F.col("tick_observed_at") > ts_lit(as_of - dt.timedelta(days=days))
    )
    local_hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("tick_observed_at")))
    agg = ticks.groupBy("target_table", local_hour.alias("hour_of_day_et")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        _quantiles("interval_sec", approx).alias("_q"),
    )
    return agg.select(
        "target_table",
        "hour_of_day_et",
        "tick_count",
        F.col("_q")[0].cast("double").alias("p50_interval_sec"),
        F.col("_q")[1].cast("double").alias("p95_interval_sec"),
    )


def heartbeat_coverage(heartbeats: DataFrame) -> DataFrame:
    """Per table over all history: heartbeats (a repeat counting once), first and last observation."""
    distinct = heartbeats.select("target_table", "heartbeat_id", "observed_at").distinct()
    return distinct.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )
