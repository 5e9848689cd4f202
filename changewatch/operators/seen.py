"""Upkeep of the set of keys ever seen, against which inserts are detected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.model import FACT_WINDOW_HOURS
from changewatch.operators.windows import trailing_window


def new_keys(keys: DataFrame, seen: DataFrame, first_seen_at) -> DataFrame:
    """Distinct non-NULL ``(target_table, row_pk)`` of ``keys`` that are not in ``seen``.

    Returned as seen-set rows ``(target_table, pk_value, first_seen_at)``.
    One aggregation over the tagged union does the distinct and the difference.
    """
    stamp = ts_lit(first_seen_at) if isinstance(first_seen_at, dt.datetime) else first_seen_at
    tagged = keys.filter(F.col("row_pk").isNotNull()).select(
        "target_table", "row_pk", stamp.alias("_at"), F.lit(0).alias("_seen")
    ).unionByName(
        seen.select(
            "target_table",
            F.col("pk_value").alias("row_pk"),
            F.lit(None).cast("timestamp_ntz").alias("_at"),
            F.lit(1).alias("_seen"),
        )
    )
    return (
        tagged.groupBy("target_table", "row_pk")
        .agg(F.max("_seen").alias("_seen"), F.min("_at").alias("first_seen_at"))
        .filter(F.col("_seen") == 0)
        .select("target_table", F.col("row_pk").alias("pk_value"), "first_seen_at")
    )


def seed_seen_keys(src: DataFrame, seen: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keys of a flagged source to add to the seen set when taking its baseline.

    Every existing key, whatever its status or time; keys already seen are left
    as they are, so seeding twice adds nothing the second time.
    """
    return new_keys(src.select("target_table", "row_pk"), seen, as_of)


def seed_fact_keys(
    src: DataFrame,
    seen: DataFrame,
    as_of: dt.datetime,
    hours: int = FACT_WINDOW_HOURS,
) -> DataFrame:
    """Fact keys of the trailing event-time window to add to the seen set.

    Older keys are not seeded: they can no longer enter a poll's window, so the
    seen set stays bounded by the window, not by the feed's history.
    """
    recent = trailing_window(src, "source_ts", as_of, hours)
    return new_keys(recent.select("target_table", "row_pk"), seen, as_of)


def extend_seen_keys(seen: DataFrame, inserts: DataFrame) -> DataFrame:
    """Distinct keys of newly detected insert events, to append to the seen set.

    ``first_seen_at`` is the event's observation time. A key carried by several
    insert rows is added once.
    """
    keys = inserts.filter(F.col("change_type") == "I").select(
        "target_table", "row_pk", F.col("observed_at").alias("_obs")
    )
    tagged = keys.select("target_table", "row_pk", "_obs", F.lit(0).alias("_seen")).unionByName(
        seen.select(
            "target_table",
            F.col("pk_value").alias("row_pk"),
            F.lit(None).cast("timestamp_ntz").alias("_obs"),
            F.lit(1).alias("_seen"),
        )
    )
    return (
        tagged.groupBy("target_table", "row_pk")
        .agg(F.max("_seen").alias("_seen"), F.min("_obs").alias("first_seen_at"))
        .filter(F.col("_seen") == 0)
        .select("target_table", F.col("row_pk").alias("pk_value"), "first_seen_at")
    )
