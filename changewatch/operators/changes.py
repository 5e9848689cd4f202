"""Reports over the change log: volume, latency, breaches, retention tiers, identity upkeep.

The log may hold exact repeats of an event (same ``change_id``); each report
counts an event once by dropping repeats of the columns it reads, which is a
map-side-combined shuffle on evenly spread event IDs before any grouping on
(possibly skewed) table keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.model import BREACH_SEC, CHANGE_LOG_COLUMNS, EVENT_IDENTITY


def recent_events(change_log: DataFrame, as_of: dt.datetime, hours: float, columns: list[str]) -> DataFrame:
    """Distinct events (by ``change_id`` and ``columns``) observed in the trailing ``hours``."""
    cut = ts_lit(as_of - dt.timedelta(hours=hours))
    cols = ["change_id", *[c for c in columns if c != "change_id"]]
    return change_log.filter(F.col("observed_at") > cut).select(*cols).distinct()


def change_volume(
    change_log: DataFrame, as_of: dt.datetime, hours: int = 24, approx: bool = False
) -> DataFrame:
    """Per table and change type: events (NULL latencies included) and latency statistics.

    Latency statistics skip NULLs and keep negative (future-dated) values.
    Percentiles are exact unless ``approx``; for exact ones, events are counted by
    latency first, so a busy table's percentiles need only its distinct values.
    """
    ev = recent_events(
        change_log, as_of, hours, ["target_table", "change_type", "observation_latency_sec"]
    )
    lat = "observation_latency_sec"
    if approx:
        counted, q = ev.withColumn("_n", F.lit(1)), F.percentile_approx(lat, [0.5, 0.95])
    else:
        counted = ev.groupBy("target_table", "change_type", lat).agg(F.count(F.lit(1)).alias("_n"))
        q = F.percentile(lat, F.array(F.lit(0.5), F.lit(0.95)), F.col("_n"))
    known = F.sum(F.when(F.col(lat).isNotNull(), F.col("_n")))
    agg = counted.groupBy("target_table", "change_type").agg(
        F.sum("_n").alias("event_count"),
        (F.sum(F.col(lat) * F.col("_n").cast("double")) / known).alias("avg_latency_sec"),
        q.alias("_q"),
        F.max(lat).alias("max_latency_sec"),
    )
    return agg.select(
        "target_table",
        "change_type",
        "event_count",
        "avg_latency_sec",
        F.col("_q")[0].cast("double").alias("p50_latency_sec"),
        F.col("_q")[1].cast("double").alias("p95_latency_sec"),
        "max_latency_sec",
    )


LAG_BREACH_COLUMNS = [
    "target_table",
    "change_type",
    "row_pk",
    "source_lastupdateddate",
    "observed_at",
    "observation_latency_sec",
    "cdcstatus_observed",
    "change_id",
]


def lag_breaches(
    change_log: DataFrame, as_of: dt.datetime, threshold_sec: int = BREACH_SEC, hours: int = 24
) -> DataFrame:
    """Recent events with latency strictly above ``threshold_sec``, slowest first, ties by ID."""
    cut = ts_lit(as_of - dt.timedelta(hours=hours))
    hits = change_log.filter(
        (F.col("observed_at") > cut) & (F.col("observation_latency_sec") > F.lit(threshold_sec))
    ).select(*LAG_BREACH_COLUMNS).distinct()
    return hits.orderBy(F.col("observation_latency_sec").desc(), F.col("change_id").asc())


def detail_retention(change_log: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Detail tier: the events of the last ``days``, one row per event, as stored."""
    cut = ts_lit(as_of - dt.timedelta(days=days))
    return change_log.filter(F.col("observed_at") > cut).select(*CHANGE_LOG_COLUMNS).distinct()


def hourly_summary(change_log: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Summary tier: events and latency per table, change type and hour of observation."""
    ev = recent_events(
        change_log,
        as_of,
        days * 24,
        ["target_table", "change_type", "observed_at", "observation_latency_sec"],
    )
    lat = "observation_latency_sec"
    hour = F.date_trunc("hour", F.col("observed_at")).cast("timestamp_ntz")
    return ev.groupBy("target_table", "change_type", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(lat).alias("latency_events"),
        F.avg(lat).alias("avg_latency_sec"),
        F.max(lat).alias("max_latency_sec"),
    )


def daily_totals(change_log: DataFrame, as_of: dt.datetime, days: int = 365) -> DataFrame:
    """Totals tier: events per table, change type and UTC day of observation."""
    ev = recent_events(change_log, as_of, days * 24, ["target_table", "change_type", "observed_at"])
    return ev.groupBy("target_table", "change_type", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def event_identity_duplicates(change_log: DataFrame) -> DataFrame:
    """Event identities logged under more than one distinct ``change_id``.

    The identity's NULL source time groups with NULL. Exact repeats of one
    event share an ID and so never make an identity appear.
    """
    per_id = change_log.groupBy(*EVENT_IDENTITY, "change_id").agg(
        F.min("observed_at").alias("_first"), F.max("observed_at").alias("_last")
    )
    return (
        per_id.groupBy(*EVENT_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("change_ids"),
            F.min("_first").alias("first_observed_at"),
            F.max("_last").alias("last_observed_at"),
        )
        .filter(F.col("change_ids") > 1)
    )


def merge_change_events(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert-only merge on event identity: the batch rows whose identity is not yet logged.

    One row per new identity; when batch rows share it, the one with the
    smallest ``change_id`` is kept whole. Merging the same batch again adds
    nothing. A single aggregation over the tagged union does the dedupe and
    the anti join, combining map-side.
    """
    row = F.struct(*[F.col(c) for c in CHANGE_LOG_COLUMNS])
    tagged = batch.select(*EVENT_IDENTITY, F.lit(0).alias("_logged"), row.alias("_row")).unionByName(
        log.select(*EVENT_IDENTITY, F.lit(1).alias("_logged"), F.lit(None).cast(row_type(batch)).alias("_row"))
    )
    merged = (
        tagged.groupBy(*EVENT_IDENTITY)
        .agg(F.max("_logged").alias("_logged"), F.min("_row").alias("_row"))
        .filter(F.col("_logged") == 0)
    )
    return merged.select(*[F.col("_row")[c].alias(c) for c in CHANGE_LOG_COLUMNS])


def row_type(df: DataFrame) -> str:
    """DDL of the change-log row struct of ``df``."""
    fields = ", ".join(f"{c}: {df.schema[c].dataType.simpleString()}" for c in CHANGE_LOG_COLUMNS)
    return f"struct<{fields}>"
