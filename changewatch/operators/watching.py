"""Polls and sweeps of many watched tables at once, each by its own settings.

The settings are a table like any other (the watch list), so one plan serves any number of watched tables and
any mix of rules. Several copies of the sources can be polled together: a key's insert belongs to the first poll
at which one of its rows is new enough, a flagged identity to the first poll that shows it, and a vanished key to
the first readable copy without it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import fractional_seconds_between, shift_seconds, ts_lit
from changewatch.model import FACT_WINDOW_HOURS, MISSED_WINDOW_SEC, OVERLAP_SEC, SILENT_DELETE, WATERMARK_FLOOR
from changewatch.operators.events import change_events

KEY = ["target_table", "row_pk"]


def watched_polls(rows: DataFrame, watch: DataFrame, times: Sequence[dt.datetime], watermarks: DataFrame) -> DataFrame:
    """What each poll of each watched table sees, and the bound for its inserts: one row per table and poll.

    ``rows`` are ``src`` rows of all copies at ``times``, ``watermarks`` has ``(target_table, last_seen_at)``. A
    table without rows at a poll is not ``readable`` there and keeps its watermark. ``ordinal`` numbers a
    table's readable copies from 1. Inserts of flagged tables have to be newer than the prior watermark minus
    the overlap, those of fact feeds newer than the trailing window.
    """
    seen = rows.groupBy("target_table", "snapshot_at").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.count("*").alias("row_count"),
        *(F.count_if(F.col("cdc_status") == flag).alias(f"cdc_{flag.lower()}_count") for flag in "IUD"),
    )
    settings = watch.select("target_table", "ts_column", "has_status", "soft_deletes", "sweep")
    polls = settings.withColumn("snapshot_at", F.explode(F.array(*map(ts_lit, times))))
    polls = polls.join(seen, ["target_table", "snapshot_at"], "left").join(watermarks.select("target_table", "last_seen_at"), "target_table", "left")
    order = Window.partitionBy("target_table").orderBy("snapshot_at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumns({
        "readable": F.col("row_count").isNotNull(),
        "ordinal": F.count("row_count").over(order),
        "last_ordinal": F.count("row_count").over(Window.partitionBy("target_table")),
        "prior_watermark": F.coalesce(F.last("max_source_ts", ignorenulls=True).over(before), "last_seen_at", ts_lit(WATERMARK_FLOOR)),
    })
    jump = fractional_seconds_between("prior_watermark", "max_source_ts")
    trailing = F.timestamp_add("HOUR", F.lit(-FACT_WINDOW_HOURS), F.col("snapshot_at"))
    return polls.drop("last_seen_at").withColumns({
        "bound": F.when(F.col("has_status"), shift_seconds("prior_watermark", -OVERLAP_SEC)).otherwise(trailing),
        "possible_missed_window": F.coalesce(jump > float(MISSED_WINDOW_SEC), F.lit(False)),
    })


def watched_events(rows: DataFrame, polls: DataFrame, seen: DataFrame, logged: DataFrame) -> DataFrame:
    """Inserts, updates and soft deletes of all ``polls``, as change events.

    ``seen`` has the keys seen before ``(target_table, row_pk)`` and ``logged`` the identities logged before
    ``(target_table, row_pk, change_type, source_ts)``. Every new row of a key's first insert is an event of its own; updates
    and deletes count once per key and source time, NULL times being equal. Rows without a key never count.
    """
    settings = polls.select("target_table", "snapshot_at", "bound", "has_status", "soft_deletes")
    keyed = rows.where(F.col("row_pk").isNotNull()).join(settings, ["target_table", "snapshot_at"])

    fresh = keyed.where(F.col("source_ts") > F.col("bound")).join(seen.select(KEY), KEY, "left_anti")
    fresh = fresh.withColumn("first", F.min("snapshot_at").over(Window.partitionBy(KEY))).where("snapshot_at = first")
    inserts = change_events(fresh, "I", F.col("snapshot_at"), F.when(F.col("has_status"), F.col("cdc_status")).otherwise("I"))

    flagged = keyed.where("has_status AND (cdc_status = 'U' OR cdc_status = 'D' AND soft_deletes)")
    identity = [*KEY, "cdc_status", "source_ts"]
    first = flagged.groupBy(identity).agg(F.min("snapshot_at").alias("snapshot_at")).alias("new")
    old = logged.alias("old")
    same = [F.col(f"new.{a}").eqNullSafe(F.col(f"old.{b}")) for a, b in zip(identity, [*KEY, "change_type", "source_ts"], strict=True)]
    changes = change_events(first.join(old, same, "left_anti"), F.col("cdc_status"), F.col("snapshot_at"))
    return inserts.union(changes)


def watched_presence(rows: DataFrame, polls: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Which readable copies of swept tables hold each key: ``(target_table, row_pk, ordinal, last_ordinal)``.

    Ordinal 0 stands for the stored key ``snapshot`` ``(target_table, row_pk)``.
    """
    swept = polls.where("sweep")
    now = rows.where(F.col("row_pk").isNotNull()).join(swept.select("target_table", "snapshot_at", "ordinal", "last_ordinal"), ["target_table", "snapshot_at"])
    last = swept.select("target_table", "last_ordinal").distinct()
    stored = snapshot.select(KEY).join(last, "target_table").select(*KEY, F.lit(0).cast("long").alias("ordinal"), "last_ordinal")
    return now.select(*KEY, "ordinal", "last_ordinal").union(stored).distinct()


def watched_deletes(presence: DataFrame, polls: DataFrame, vanished: DataFrame) -> DataFrame:
    """A silent delete for each key at the first copy without it, unless it is among the keys ``vanished`` before."""
    following = F.lead("ordinal").over(Window.partitionBy(KEY).orderBy("ordinal"))
    gaps = presence.withColumn("following", following).where("ordinal < last_ordinal AND coalesce(following > ordinal + 1, true)")
    gone = gaps.groupBy(KEY).agg((F.min("ordinal") + 1).alias("ordinal")).join(vanished.select(KEY), KEY, "left_anti")
    at = polls.where("readable").select("target_table", "ordinal", "snapshot_at")
    rows = gone.join(at, ["target_table", "ordinal"]).withColumn("source_ts", F.lit(None).cast("timestamp_ntz"))
    return change_events(rows, "D", F.col("snapshot_at"), SILENT_DELETE)


def proposed_settings(rows: DataFrame, watch: DataFrame) -> DataFrame:
    """Settings that fit each table found in ``rows`` (``src`` rows of all copies), compared with the ``watch`` list.

    A table needs soft deletes if it flags any key as deleted, and a sweep if any key of one of its copies is missing
    in its next one. Copy times without rows of a table are skipped for it. ``differs`` names the settings that the
    watch list has otherwise; it is NULL for tables that are not watched.
    """
    cells = rows.groupBy(*KEY, "snapshot_at").agg(
        F.count("*").alias("n"), F.count("cdc_status").alias("flags"), F.count_if(F.col("cdc_status") == "D").alias("deleted")
    )
    next_copy = F.lead("snapshot_at").over(Window.partitionBy("target_table").orderBy("snapshot_at"))
    copies = rows.select("target_table", "snapshot_at").distinct().withColumn("next_copy", next_copy)
    following = F.lead("snapshot_at").over(Window.partitionBy(*KEY).orderBy("snapshot_at"))
    missing = F.col("next_copy").isNotNull() & F.coalesce(F.col("following") > F.col("next_copy"), F.lit(True))
    keys = cells.join(copies, ["target_table", "snapshot_at"]).withColumn("following", following).groupBy(*KEY).agg(
        F.max("n").alias("n"), F.max("flags").alias("flags"), F.max("deleted").alias("deleted"), F.max(missing).alias("vanished")
    )
    keyed = F.col("row_pk").isNotNull()
    tables = keys.groupBy("target_table").agg(
        F.min(keyed & (F.col("n") == 1)).alias("key_unique"),
        (F.max("flags") > 0).alias("has_status"),
        F.count_if(keyed & (F.col("deleted") > 0)).alias("flagged_keys"),
        F.count_if(keyed & F.col("vanished")).alias("vanished_keys"),
    ).withColumns({"soft_deletes": F.col("flagged_keys") > 0, "sweep": F.col("vanished_keys") > 0})
    settings = ["has_status", "soft_deletes", "sweep"]
    listed = watch.select("target_table", F.lit(True).alias("listed"), *(F.col(name).alias(f"listed_{name}") for name in settings))
    differs = F.array_compact(F.array(*(F.when(F.col(name) != F.col(f"listed_{name}"), name) for name in settings)))
    return tables.join(listed, "target_table", "left").select(
        "target_table", F.coalesce("listed", F.lit(False)).alias("watched"), "key_unique", "has_status", "flagged_keys", "soft_deletes",
        "vanished_keys", "sweep", F.when(F.col("listed"), differs).alias("differs"),
    )
