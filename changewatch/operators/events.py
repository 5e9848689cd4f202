"""Shaping source rows into change events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit, whole_seconds_between


def change_events(
    rows: DataFrame,
    change_type: str | Column,
    as_of: dt.datetime | Column,
    status: str | Column | None = None,
) -> DataFrame:
    """Events from ``src``-shaped rows observed at ``as_of``.

    ``cdcstatus_observed`` is the row's own flag unless ``status`` is given.
    Latency is whole seconds from the source time to the observation, both cut
    to the second; negative for future-dated rows, NULL without a source time.
    """
    observed = ts_lit(as_of) if isinstance(as_of, dt.datetime) else as_of
    kind = F.lit(change_type) if isinstance(change_type, str) else change_type
    if status is None:
        flag = F.col("cdc_status")
    else:
        flag = F.lit(status) if isinstance(status, str) else status
    return rows.select(
        "target_table",
        kind.alias("change_type"),
        "row_pk",
        F.col("source_ts").alias("source_lastupdateddate"),
        flag.cast("string").alias("cdcstatus_observed"),
        observed.alias("observed_at"),
        whole_seconds_between(F.col("source_ts"), observed).alias("observation_latency_sec"),
    )
