"""Change detectors: inserts, flagged updates and deletes, and vanished keys.

Keys are ``(target_table, row_pk)``; the state tables call the second column
``pk_value``. NULL keys are dropped before detection (heartbeats still count
them). Set differences are written as anti joins or, where rows may be
collapsed anyway, as one grouped aggregation over a tagged union: that needs a
single shuffle, combines map-side, and treats NULL times as equal for free.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.model import FACT_WINDOW_HOURS, OVERLAP_SEC, SILENT_DELETE, WATERMARK_FLOOR
from changewatch.operators.events import change_events
from changewatch.operators.windows import trailing_window, watermark_window


def _seen_keys(seen: DataFrame) -> DataFrame:
    return seen.select("target_table", F.col("pk_value").alias("row_pk"))


def detect_inserts(
    src: DataFrame,
    seen: DataFrame,
    watermarks: DataFrame | None,
    as_of: dt.datetime,
    overlap_sec: int = OVERLAP_SEC,
    floor: dt.datetime = WATERMARK_FLOOR,
    bound=None,
) -> DataFrame:
    """An ``I`` event per flagged row in the watermark window whose key was never seen.

    The row's own status is recorded, so a new row already flagged ``U`` also
    yields an update event from :func:`detect_flagged`. Rows sharing a new key
    each give an event.
    """
    rows = watermark_window(src, watermarks, overlap_sec, floor, bound).filter(F.col("row_pk").isNotNull())
    new = rows.join(_seen_keys(seen), ["target_table", "row_pk"], "left_anti")
    return change_events(new, "I", as_of)


def detect_fact_inserts(
    src: DataFrame,
    seen: DataFrame,
    as_of: dt.datetime,
    hours: int = FACT_WINDOW_HOURS,
) -> DataFrame:
    """An ``I`` event (status ``I``) per fact row of the trailing event-time window with an unseen key."""
    rows = trailing_window(src, "source_ts", as_of, hours).filter(F.col("row_pk").isNotNull())
    new = rows.join(_seen_keys(seen), ["target_table", "row_pk"], "left_anti")
    return change_events(new, "I", as_of, status="I")


def logged_identities(change_log: DataFrame, change_type: str | None = None) -> DataFrame:
    """``(target_table, row_pk, change_type, source_ts)`` of logged events."""
    log = change_log if change_type is None else change_log.filter(F.col("change_type") == change_type)
    return log.select(
        "target_table",
        "row_pk",
        "change_type",
        F.col("source_lastupdateddate").alias("source_ts"),
    )


def detect_flagged(
    src: DataFrame,
    logged: DataFrame,
    as_of: dt.datetime,
    flag: str,
) -> DataFrame:
    """One event of type ``flag`` per distinct ``(key, source_ts)`` flagged exactly ``flag``.

    ``logged`` holds identities already in the change log (see
    :func:`logged_identities`); a NULL time matches a logged NULL time. There
    is no time window: a row still flagged with a rewritten time is new.
    """
    cand = (
        src.filter((F.col("cdc_status") == F.lit(flag)) & F.col("row_pk").isNotNull())
        .select("target_table", "row_pk", "source_ts", F.lit(0).alias("_logged"))
    )
    done = (
        logged.filter(F.col("change_type") == F.lit(flag))
        .select("target_table", "row_pk", "source_ts", F.lit(1).alias("_logged"))
    )
    fresh = (
        cand.unionByName(done)
        .groupBy("target_table", "row_pk", "source_ts")
        .agg(F.max("_logged").alias("_logged"))
        .filter(F.col("_logged") == 0)
    )
    return change_events(fresh, flag, as_of, status=flag)


def detect_silent_deletes(
    snapshot: DataFrame,
    current_keys: DataFrame,
    vanished: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """A ``D`` event per stored snapshot key now absent and never logged as vanished.

    ``snapshot`` and ``vanished`` hold ``(target_table, pk_value)``;
    ``current_keys`` holds ``(target_table, row_pk)`` of every current row, of
    any status. Source time and latency are NULL, status ``silent-disappear``.
    """
    tagged = (
        snapshot.select("target_table", F.col("pk_value").alias("row_pk"), F.lit(1).alias("_tag"))
        .unionByName(current_keys.select("target_table", "row_pk", F.lit(2).alias("_tag")))
        .unionByName(vanished.select("target_table", F.col("pk_value").alias("row_pk"), F.lit(4).alias("_tag")))
        .filter(F.col("row_pk").isNotNull())
    )
    gone = (
        tagged.groupBy("target_table", "row_pk")
        .agg(F.bit_or("_tag").alias("_tags"))
        .filter(F.col("_tags") == 1)
        .select("target_table", "row_pk", F.lit(None).cast("timestamp_ntz").alias("source_ts"))
    )
    return change_events(gone, "D", as_of, status=SILENT_DELETE)


def vanished_keys(change_log: DataFrame) -> DataFrame:
    """``(target_table, pk_value)`` of keys already logged as silently vanished."""
    return change_log.filter(F.col("cdcstatus_observed") == SILENT_DELETE).select(
        "target_table", F.col("row_pk").alias("pk_value")
    )
