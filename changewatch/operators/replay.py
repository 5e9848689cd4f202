"""Polls and sweeps over many observations in one job.

A monitor that polls a source repeatedly reports each key's insert at the
first poll where one of its rows is new enough, each flagged identity at the
first poll that shows it, and each vanished key at the first sweep that misses
it. Those "first time" rules have a closed form, so a whole batch of
observations (copies of a flagged source, or hourly polls of a fact feed)
becomes grouped aggregations and equi-joins keyed by ``(target_table,
row_pk)``, starting from the state left by earlier batches. A batch of one
observation is exactly one poll and sweep.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import (
    fractional_seconds_between,
    shift_seconds,
    ts_lit,
    whole_seconds_between,
)
from changewatch.model import (
    FACT_WINDOW_HOURS,
    MISSED_WINDOW_SEC,
    OVERLAP_SEC,
    SILENT_DELETE,
    WATERMARK_FLOOR,
)
from changewatch.operators.events import change_events


@dataclass
class CopyPollResult:
    """What one batch of copies adds: events and the state to carry forward."""

    events: DataFrame  # change events, EVENT shape
    new_seen: DataFrame  # (target_table, pk_value, first_seen_at)
    watermarks: DataFrame  # (target_table, last_seen_at) after the batch's last copy
    snapshot: DataFrame  # (target_table, pk_value, snapshot_at) of each table's last copy
    heartbeats: DataFrame  # one per table and copy, without heartbeat_id
    runs: DataFrame  # (target_table, snapshot_at, task_kind, rows_inserted, possible_missed_window)
    bounds: DataFrame  # (target_table, idx, snapshot_at, bound, watermark) per copy
    presence: DataFrame  # (target_table, row_pk, _s, _m, _gone): copies holding each key


def copy_bounds(
    rows: DataFrame,
    copies: DataFrame,
    prior_watermarks: DataFrame,
    overlap_sec: int = OVERLAP_SEC,
    floor: dt.datetime = WATERMARK_FLOOR,
    gap_sec: int = MISSED_WINDOW_SEC,
) -> DataFrame:
    """Per table and copy: the insert bound (previous watermark minus overlap) and the new watermark.

    A copy's watermark is its greatest source time, or the previous one when
    it has none; the first copy's previous watermark is the stored one.
    ``copies`` is small: one row per table and copy.
    """
    per_copy = rows.groupBy("target_table", "snapshot_at").agg(F.max("source_ts").alias("_max"))
    prior = prior_watermarks.select("target_table", F.col("last_seen_at").alias("_prior"))
    cw = copies.join(per_copy, ["target_table", "snapshot_at"], "left").join(prior, "target_table", "left")
    w = Window.partitionBy("target_table").orderBy("idx")
    running = F.last("_max", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.coalesce(F.col("_prior"), ts_lit(floor))
    cw = cw.withColumn("watermark", F.coalesce(running, start))
    prev = F.coalesce(F.lag("watermark").over(w), start)
    jump = fractional_seconds_between(prev, F.col("_max"))
    return cw.select(
        "target_table",
        "idx",
        "snapshot_at",
        shift_seconds(prev, -overlap_sec).alias("bound"),
        "watermark",
        F.col("_max").alias("max_source_ts"),
        F.coalesce(jump > F.lit(float(gap_sec)), F.lit(False)).alias("possible_missed_window"),
    )


def poll_copies(
    rows: DataFrame,
    copies: DataFrame,
    seen: DataFrame,
    prior_watermarks: DataFrame,
    logged: DataFrame,
    snapshot: DataFrame,
    vanished: DataFrame,
    ts_columns: dict[str, str],
    soft_delete_tables: list[str],
    sweep_tables: list[str],
    overlap_sec: int = OVERLAP_SEC,
    floor: dt.datetime = WATERMARK_FLOOR,
) -> CopyPollResult:
    """Poll, then sweep, each copy of a batch in ``snapshot_at`` order.

    ``rows`` are ``src`` rows of the batch's copies; ``copies`` numbers them
    per table, ``(target_table, snapshot_at, idx)`` with ``idx`` from 1.
    Stored state: ``seen`` and ``snapshot`` keys and ``vanished`` keys
    ``(target_table, pk_value)``, ``prior_watermarks``
    ``(target_table, last_seen_at)``, and ``logged`` identities
    ``(target_table, row_pk, change_type, source_ts)`` of the change log.
    ``ts_columns`` names each table's time column for heartbeats,
    ``soft_delete_tables`` lists the tables whose ``D`` flags are logged and
    ``sweep_tables`` those swept for vanished keys.

    At each copy: an ``I`` per row above the bound whose key is unseen (the
    key then becomes seen); a ``U`` or ``D`` per flagged identity not yet
    logged; then a silent ``D`` per key of the previous copy (or stored
    snapshot) that is absent and never vanished before.
    """
    copies = F.broadcast(copies.select("target_table", "snapshot_at", "idx"))
    r = rows.join(copies, ["target_table", "snapshot_at"])
    # Rows without a key take no part in detection, nor in the watermark.
    keyed_rows = rows.filter(F.col("row_pk").isNotNull()).join(copies, ["target_table", "snapshot_at"], "left_semi")
    bounds = copy_bounds(keyed_rows, copies, prior_watermarks, overlap_sec, floor)
    small_bounds = F.broadcast(bounds.select("target_table", "idx", "bound"))
    at = F.broadcast(copies.select("target_table", "idx", F.col("snapshot_at").alias("_at")))

    # Inserts: every row above its copy's bound, at the key's first such copy.
    keyed = r.filter(F.col("row_pk").isNotNull())
    elig = keyed.join(small_bounds, ["target_table", "idx"]).filter(F.col("source_ts") > F.col("bound"))
    elig = elig.join(
        seen.select("target_table", F.col("pk_value").alias("row_pk")), ["target_table", "row_pk"], "left_anti"
    )
    first = elig.groupBy("target_table", "row_pk").agg(F.min("idx").alias("_first"))
    ins_rows = elig.join(first, ["target_table", "row_pk"]).filter(F.col("idx") == F.col("_first"))
    inserts = change_events(ins_rows, "I", F.col("snapshot_at"))

    # Presence per key and copy: stored snapshot is copy 0, a past vanish is -1.
    pres = (
        keyed.select("target_table", "row_pk", "idx")
        .unionByName(snapshot.select("target_table", F.col("pk_value").alias("row_pk"), F.lit(0).alias("idx")))
        .unionByName(vanished.select("target_table", F.col("pk_value").alias("row_pk"), F.lit(-1).alias("idx")))
    )
    n_copies = F.broadcast(copies.groupBy("target_table").agg(F.max("idx").alias("_m")))
    sets = pres.groupBy("target_table", "row_pk").agg(F.collect_set("idx").alias("_s")).join(n_copies, "target_table")
    gone_at = F.array_min(
        F.filter(
            F.sequence(F.lit(1), F.col("_m")),
            lambda j: F.array_contains(F.col("_s"), j - 1) & ~F.array_contains(F.col("_s"), j),
        )
    )
    sets = sets.withColumn(
        "_gone", F.when(~F.array_contains(F.col("_s"), F.lit(-1)), gone_at)
    )
    swept = F.col("target_table").isin(*sweep_tables) if sweep_tables else F.lit(False)
    gone = sets.filter(F.col("_gone").isNotNull() & swept).select(
        "target_table", "row_pk", F.col("_gone").alias("idx"), F.lit(None).cast("timestamp_ntz").alias("source_ts")
    ).join(at, ["target_table", "idx"])
    silent = change_events(gone, "D", F.col("_at"), status=SILENT_DELETE)

    # Flagged identities at their first copy, unless already logged.
    soft = F.col("target_table").isin(*soft_delete_tables) if soft_delete_tables else F.lit(False)
    flagged = keyed.filter((F.col("cdc_status") == "U") | ((F.col("cdc_status") == "D") & soft))
    cand = flagged.select(
        "target_table", "row_pk", F.col("cdc_status").alias("change_type"), "source_ts", "idx"
    )
    prior_ids = logged.filter(F.col("change_type").isin("U", "D")).select(
        "target_table", "row_pk", "change_type", "source_ts", F.lit(0).alias("idx")
    )
    ident = (
        cand.unionByName(prior_ids)
        .groupBy("target_table", "row_pk", "change_type", "source_ts")
        .agg(F.min("idx").alias("idx"))
        .filter(F.col("idx") > 0)
    )
    # A NULL-time D matches the identity of a silent delete logged earlier in the batch.
    null_d = (F.col("change_type") == "D") & F.col("source_ts").isNull()
    blockers = gone.select("target_table", "row_pk", F.col("idx").alias("_v"))
    ident = ident.join(blockers, ["target_table", "row_pk"], "left").filter(
        ~null_d | F.col("_v").isNull() | (F.col("_v") >= F.col("idx"))
    ).drop("_v").join(at, ["target_table", "idx"])
    flag_events = change_events(ident, F.col("change_type"), F.col("_at"), status=F.col("change_type"))

    events = inserts.unionByName(flag_events).unionByName(silent)

    new_seen = ins_rows.groupBy("target_table", "row_pk").agg(F.min("snapshot_at").alias("first_seen_at")).select(
        "target_table", F.col("row_pk").alias("pk_value"), "first_seen_at"
    )
    last = bounds.join(n_copies, "target_table").filter(F.col("idx") == F.col("_m"))
    watermarks = last.select("target_table", F.col("watermark").alias("last_seen_at"))
    last_at = F.broadcast(last.select("target_table", F.col("snapshot_at").alias("snapshot_at")))
    snap = sets.filter(F.array_contains(F.col("_s"), F.col("_m"))).select(
        "target_table", F.col("row_pk").alias("pk_value")
    ).join(last_at, "target_table")

    hb = r.groupBy("target_table", "snapshot_at").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cdc_status") == "I").alias("cdc_i_count"),
        F.count_if(F.col("cdc_status") == "U").alias("cdc_u_count"),
        F.count_if(F.col("cdc_status") == "D").alias("cdc_d_count"),
    )
    names = F.create_map(*[F.lit(x) for kv in ts_columns.items() for x in kv])
    heartbeats = hb.select(
        "target_table",
        names[F.col("target_table")].alias("source_ts_column"),
        "max_source_ts",
        "row_count",
        "cdc_i_count",
        "cdc_u_count",
        "cdc_d_count",
        F.col("snapshot_at").alias("observed_at"),
        whole_seconds_between("max_source_ts", "snapshot_at").alias("staleness_sec"),
    )

    counts = events.groupBy("target_table", "observed_at").agg(
        F.count_if(F.col("cdcstatus_observed") != SILENT_DELETE).alias("_poll"),
        F.count_if(F.col("cdcstatus_observed") == SILENT_DELETE).alias("_sweep"),
    ).withColumnRenamed("observed_at", "snapshot_at")
    per_copy = bounds.join(counts, ["target_table", "snapshot_at"], "left")
    runs = per_copy.select(
        "target_table",
        "snapshot_at",
        F.lit("heartbeat_and_changes").alias("task_kind"),
        F.coalesce(F.col("_poll"), F.lit(0)).alias("rows_inserted"),
        "possible_missed_window",
    ).unionByName(
        per_copy.select(
            "target_table",
            "snapshot_at",
            F.lit("snapshot_diff").alias("task_kind"),
            F.coalesce(F.col("_sweep"), F.lit(0)).alias("rows_inserted"),
            F.lit(False).alias("possible_missed_window"),
        )
    )
    return CopyPollResult(events, new_seen, watermarks, snap, heartbeats, runs, bounds, sets)


def first_poll_at_or_after(c, start: dt.datetime, period_sec: int):
    """The first poll of the grid ``start + k·period`` (k ≥ 0) at or after ``c``."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit(start), c)
    period = period_sec * 1_000_000
    steps = F.greatest(F.ceil(micros / F.lit(float(period))).cast("long"), F.lit(0))
    return F.timestamp_add("MICROSECOND", steps * F.lit(period), ts_lit(start))


@dataclass
class FeedPollResult:
    """What a run of fact-feed polls adds."""

    events: DataFrame
    new_seen: DataFrame
    heartbeats: DataFrame


def poll_feed(
    rows: DataFrame,
    seen: DataFrame,
    first_poll: dt.datetime,
    last_poll: dt.datetime,
    period_sec: int = 3600,
    hours: int = FACT_WINDOW_HOURS,
) -> FeedPollResult:
    """Fact-feed polls at ``first_poll``, ``first_poll + period`` … ``last_poll``.

    ``rows`` are ``src`` rows plus ``arrived_at``, when each became visible. A
    row is visible from the first poll at or after its arrival and new while
    its event time is inside the trailing ``hours``; a key fires at its first
    poll with such a row, once per such row, then is seen. Rows arriving too
    late for every window, and new events reusing a seen key, never fire.
    """
    visible_at = first_poll_at_or_after(F.col("arrived_at"), first_poll, period_sec)
    vis = rows.withColumn("_poll", visible_at).filter(F.col("_poll") <= ts_lit(last_poll))
    window_open = F.col("source_ts") > F.timestamp_add("HOUR", F.lit(-hours), F.col("_poll"))
    elig = vis.filter(F.col("row_pk").isNotNull() & window_open).join(
        seen.select("target_table", F.col("pk_value").alias("row_pk")), ["target_table", "row_pk"], "left_anti"
    )
    first = elig.groupBy("target_table", "row_pk").agg(F.min("_poll").alias("_first"))
    ins = elig.join(first, ["target_table", "row_pk"]).filter(F.col("_poll") == F.col("_first"))
    events = change_events(ins, "I", F.col("_poll"), status="I")
    new_seen = first.select("target_table", F.col("row_pk").alias("pk_value"), F.col("_first").alias("first_seen_at"))

    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(period_sec))
    grid = rows.select("target_table").distinct().select(
        "target_table", F.explode(F.sequence(ts_lit(first_poll), ts_lit(last_poll), step)).alias("_poll")
    )
    per_poll = vis.groupBy("target_table", "_poll").agg(
        F.count(F.lit(1)).alias("_n"), F.max("source_ts").alias("_max")
    )
    w = Window.partitionBy("target_table").orderBy("_poll").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hb = grid.join(per_poll, ["target_table", "_poll"], "left").select(
        "target_table",
        "_poll",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("row_count"),
        F.max("_max").over(w).alias("max_source_ts"),
    )
    heartbeats = hb.select(
        "target_table",
        "max_source_ts",
        "row_count",
        F.col("_poll").alias("observed_at"),
        whole_seconds_between("max_source_ts", "_poll").alias("staleness_sec"),
    )
    return FeedPollResult(events, new_seen, heartbeats)
