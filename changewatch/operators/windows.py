"""Row windows: which source rows a poll looks at.

Every comparison is strict and no window has an upper bound, so future-dated
rows always pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import shift_seconds, ts_lit
from changewatch.model import FACT_WINDOW_HOURS, OVERLAP_SEC, WATERMARK_FLOOR


def watermark_window(
    src: DataFrame,
    watermarks: DataFrame | None = None,
    overlap_sec: int = OVERLAP_SEC,
    floor: dt.datetime = WATERMARK_FLOOR,
    bound: Column | None = None,
) -> DataFrame:
    """Rows with ``source_ts`` above the prior watermark minus ``overlap_sec``.

    ``watermarks`` has one row per table, ``(target_table, last_seen_at)``; a table
    without one uses ``floor``. When the bound is already known, pass it as
    ``bound`` instead: a literal bound reaches the Parquet scan as a filter.
    NULL times never pass.
    """
    if bound is not None:
        return src.filter(F.col("source_ts") > bound)
    if watermarks is None:
        return src.filter(F.col("source_ts") > shift_seconds(ts_lit(floor), -overlap_sec))
    wm = watermarks.select("target_table", F.col("last_seen_at").alias("_wm"))
    cut = shift_seconds(F.coalesce(F.col("_wm"), ts_lit(floor)), -overlap_sec)
    return src.join(wm, "target_table", "left").filter(F.col("source_ts") > cut).drop("_wm")


def trailing_window(
    df: DataFrame,
    ts_col: str,
    as_of: dt.datetime,
    hours: int = FACT_WINDOW_HOURS,
) -> DataFrame:
    """Rows whose ``ts_col`` is strictly after ``as_of`` minus ``hours``; NULL never passes."""
    return df.filter(F.col(ts_col) > ts_lit(as_of - dt.timedelta(hours=hours)))
