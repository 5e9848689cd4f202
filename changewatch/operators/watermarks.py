"""Watermark upkeep: one last-seen source maximum per watched table and time column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import fractional_seconds_between, ts_lit
from changewatch.model import MISSED_WINDOW_SEC, WATERMARK_FLOOR


def init_watermarks(
    watch: DataFrame,
    watermarks: DataFrame,
    as_of: dt.datetime,
    floor: dt.datetime = WATERMARK_FLOOR,
) -> DataFrame:
    """Watermark rows to add: one at ``floor`` per watch entry lacking a row for its time column.

    Existing rows are never touched, so applying the result twice adds nothing.
    """
    wanted = watch.select("target_table", F.col("ts_column").alias("watermark_column")).distinct()
    have = watermarks.select("target_table", "watermark_column")
    return wanted.join(have, ["target_table", "watermark_column"], "left_anti").select(
        "target_table",
        "watermark_column",
        ts_lit(floor).alias("last_seen_at"),
        ts_lit(as_of).alias("updated_at"),
    )


def latest_poll_maximum(heartbeats: DataFrame) -> DataFrame:
    """``(target_table, max_source_ts)`` of each table's newest heartbeat.

    Newest is the greatest ``observed_at``, ties going to the smallest
    ``heartbeat_id``; the maximum may be NULL after an empty read.
    """
    w = Window.partitionBy("target_table").orderBy(
        F.col("observed_at").desc_nulls_last(), F.col("heartbeat_id").asc_nulls_last()
    )
    return (
        heartbeats.select("target_table", "observed_at", "heartbeat_id", "max_source_ts")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("target_table", "max_source_ts")
    )


def advance_watermarks(
    watch: DataFrame,
    watermarks: DataFrame,
    heartbeats: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """The watermark table after a poll: each table's rows set to its newest poll maximum.

    The value is assigned, not maximized, so a rebuilt source moves it back;
    microseconds are kept. A table whose newest maximum is NULL, or which has
    no heartbeat, keeps its rows; a table with a maximum but no row gets one.
    """
    latest = latest_poll_maximum(heartbeats).filter(F.col("max_source_ts").isNotNull())
    new = watch.select("target_table", F.col("ts_column").alias("watermark_column")).join(
        latest, "target_table"
    ).select("target_table", "watermark_column", F.col("max_source_ts").alias("_new")).distinct()
    updated = watermarks.join(new, ["target_table", "watermark_column"], "left").select(
        "target_table",
        "watermark_column",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
        F.when(F.col("_new").isNotNull(), ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    added = new.join(watermarks.select("target_table", "watermark_column"), ["target_table", "watermark_column"], "left_anti").select(
        "target_table",
        "watermark_column",
        F.col("_new").alias("last_seen_at"),
        ts_lit(as_of).alias("updated_at"),
    )
    return updated.unionByName(added)


def prior_watermarks(watch: DataFrame, watermarks: DataFrame) -> DataFrame:
    """``(target_table, prior_watermark)``: the greatest watermark kept for each entry's time column."""
    wm = watermarks.groupBy("target_table", "watermark_column").agg(
        F.max("last_seen_at").alias("prior_watermark")
    )
    return watch.select("target_table", F.col("ts_column").alias("watermark_column")).join(
        wm, ["target_table", "watermark_column"], "left"
    ).select("target_table", "prior_watermark")


def missed_window(
    watch: DataFrame,
    watermarks: DataFrame,
    heartbeats: DataFrame,
    gap_sec: int = MISSED_WINDOW_SEC,
) -> DataFrame:
    """Per watch entry: newest poll maximum, prior watermark, and whether it jumped over ``gap_sec``.

    The jump is measured with fractions of a second; a missing side gives false.
    """
    latest = latest_poll_maximum(heartbeats)
    out = (
        watch.select("target_table")
        .join(latest, "target_table", "left")
        .join(prior_watermarks(watch, watermarks), "target_table", "left")
    )
    jump = fractional_seconds_between(F.col("prior_watermark"), F.col("max_source_ts"))
    return out.select(
        "target_table",
        "max_source_ts",
        "prior_watermark",
        F.coalesce(jump > F.lit(float(gap_sec)), F.lit(False)).alias("possible_missed_window"),
    )
