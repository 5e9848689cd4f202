"""The heartbeat series of each table: refresh ticks, cycle intervals, jumps and polling gaps.

Heartbeats are put in poll order per table (``observed_at``, ties by
``heartbeat_id``) with one window, so each report costs one shuffle on
``target_table``; per table the series grows with the poll rate, not with the
data. A heartbeat without ``observed_at`` cannot be placed in time and is left
out of the series. An exact repeat sits next to its original and carries the
same values, so it never ticks, never opens a gap and is dropped from output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import fractional_seconds_between, whole_seconds_between
from changewatch.model import MISSED_WINDOW_SEC, POLL_GAP_SEC, POLL_PERIOD_SEC



def _poll_order() -> Window:
    return Window.partitionBy("target_table").orderBy("observed_at", "heartbeat_id")

_VALUE_COLUMNS = [
    "source_ts_column",
    "max_source_ts",
    "row_count",
    "cdc_i_count",
    "cdc_u_count",
    "cdc_d_count",
    "staleness_sec",
]


def heartbeat_series(heartbeats: DataFrame) -> DataFrame:
    """Heartbeats with the previous heartbeat's ``observed_at``, ``max_source_ts`` and a repeat flag."""
    hb = heartbeats.filter(F.col("observed_at").isNotNull())
    order = _poll_order()
    prev = {c: F.lag(c).over(order) for c in ["heartbeat_id", "observed_at", *_VALUE_COLUMNS]}
    same = F.lit(True)
    for c in ["heartbeat_id", "observed_at", *_VALUE_COLUMNS]:
        same = same & F.col(c).eqNullSafe(prev[c])
    return hb.select(
        "*",
        prev["observed_at"].alias("prev_observed_at"),
        prev["max_source_ts"].alias("prev_max_source_ts"),
        F.coalesce(same, F.lit(False)).alias("_repeat"),
    )


def cdc_ticks(heartbeats: DataFrame) -> DataFrame:
    """Heartbeats whose maximum strictly exceeds the previous heartbeat's.

    ``interval_sec`` is the gap since the previous *heartbeat*, not since the
    previous tick (see :func:`cdc_cycle_intervals` for that).
    """
    s = heartbeat_series(heartbeats)
    ticks = s.filter(F.col("max_source_ts") > F.col("prev_max_source_ts"))
    return ticks.select(
        "target_table",
        F.col("observed_at").alias("tick_observed_at"),
        F.col("max_source_ts").alias("tick_max_source_ts"),
        "prev_max_source_ts",
        "prev_observed_at",
        whole_seconds_between("prev_observed_at", "observed_at").alias("interval_sec"),
        "heartbeat_id",
    )


def cdc_cycle_intervals(heartbeats: DataFrame) -> DataFrame:
    """Ticks with ``cycle_interval_sec``, whole seconds since the table's previous tick."""
    ticks = cdc_ticks(heartbeats)
    w = Window.partitionBy("target_table").orderBy("tick_observed_at", "heartbeat_id")
    return ticks.withColumn(
        "cycle_interval_sec",
        whole_seconds_between(F.lag("tick_observed_at").over(w), F.col("tick_observed_at")),
    )


def missed_window_history(heartbeats: DataFrame, gap_sec: int = MISSED_WINDOW_SEC) -> DataFrame:
    """Heartbeats whose maximum jumped more than ``gap_sec`` past the previous one's, with fractions."""
    s = heartbeat_series(heartbeats).filter(~F.col("_repeat"))
    gap = fractional_seconds_between("prev_max_source_ts", "max_source_ts")
    return s.withColumn("gap_sec", gap).filter(F.col("gap_sec") > F.lit(float(gap_sec))).select(
        "target_table",
        "observed_at",
        "prev_observed_at",
        "max_source_ts",
        "prev_max_source_ts",
        "gap_sec",
    )


def missed_window_triage(
    heartbeats: DataFrame,
    gap_sec: int = MISSED_WINDOW_SEC,
    poll_gap_sec: int = POLL_GAP_SEC,
) -> DataFrame:
    """Jumps labelled ``poll_gap`` when the polls themselves were over ``poll_gap_sec`` apart,
    else ``long_cycle``, a genuinely long upstream refresh."""
    jumps = missed_window_history(heartbeats, gap_sec)
    apart = fractional_seconds_between("prev_observed_at", "observed_at")
    return jumps.withColumn(
        "cause",
        F.when(apart > F.lit(float(poll_gap_sec)), F.lit("poll_gap")).otherwise(F.lit("long_cycle")),
    )


def polling_gaps(
    heartbeats: DataFrame,
    poll_gap_sec: int = POLL_GAP_SEC,
    period_sec: int = POLL_PERIOD_SEC,
) -> DataFrame:
    """Successive heartbeats more than ``poll_gap_sec`` apart, with the polls the schedule skipped."""
    s = heartbeat_series(heartbeats).filter(~F.col("_repeat"))
    apart = fractional_seconds_between("prev_observed_at", "observed_at")
    gaps = s.filter(apart > F.lit(float(poll_gap_sec)))
    secs = whole_seconds_between("prev_observed_at", "observed_at")
    return gaps.select(
        "target_table",
        F.col("prev_observed_at").alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
        secs.alias("gap_sec"),
        (F.round(secs / F.lit(float(period_sec))).cast("bigint") - 1).alias("missed_polls"),
    )
