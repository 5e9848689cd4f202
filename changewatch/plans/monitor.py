"""The monitor's jobs over stored state: seed, poll cycle, delete sweep, and batched replays.

Each job reads the state left by earlier cycles (never its own, so a rerun
gives the same result), computes everything in one Spark plan per step, writes
only its own cycle folders and commits last. A source that cannot be read or
does not match its spec is left out and its run recorded as ``ERROR``; the
other sources go on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch import model
from changewatch.functions.hashing import encoded_value
from changewatch.functions.keys import key_text
from changewatch.functions.time import fractional_seconds_between, ts_lit
from changewatch.model import TableSpec
from changewatch.operators.detect import (
    detect_fact_inserts,
    detect_flagged,
    detect_inserts,
    detect_silent_deletes,
    logged_identities,
    vanished_keys,
)
from changewatch.operators.heartbeat import heartbeat
from changewatch.operators.replay import poll_copies, poll_feed
from changewatch.operators.seen import seed_fact_keys, seed_seen_keys
from changewatch.operators.watermarks import init_watermarks
from changewatch.plans.state import StateStore, cycle_id
from changewatch.sources.scan import normalize, rows_at
from changewatch.sources.validation import schema_problems

#: The shape of :func:`~changewatch.sources.scan.normalize`.
SRC_SCHEMA = (
    "target_table string, snapshot_at timestamp_ntz, row_pk string, source_ts timestamp_ntz, cdc_status string"
)

SourceInput = DataFrame | Callable[[], DataFrame]


@dataclass
class TableOutcome:
    table: str
    ok: bool
    error: str | None = None


def load_sources(
    frames: Mapping[str, SourceInput], specs: Sequence[TableSpec]
) -> tuple[dict[str, DataFrame], list[TableOutcome]]:
    """Resolve and check each source; unreadable or mismatched ones are reported, not raised."""
    good: dict[str, DataFrame] = {}
    failed: list[TableOutcome] = []
    for spec in specs:
        try:
            obj = frames[spec.name]
            df = obj() if callable(obj) else obj
            problems = schema_problems(df, spec)
            if problems:
                raise ValueError("; ".join(problems))
            good[spec.name] = df
        except Exception as exc:
            failed.append(TableOutcome(spec.name, False, f"{type(exc).__name__}: {exc}"))
    return good, failed


def read_once(
    store: StateStore, good: Mapping[str, DataFrame], specs: Sequence[TableSpec], as_of: dt.datetime
) -> tuple[DataFrame, list[TableSpec], list[TableOutcome], str]:
    """Store what every source shows at ``as_of``, so that all later steps see the same rows.

    Returns the stored rows, the specs read, the failures and the folder to
    :func:`~StateStore.drop` after the commit. Sources are read in one job; if
    that fails, each is read by itself, so one that breaks in mid-read is left
    out and the others stay whole.
    """
    folder = store.new_folder("_reads")
    parts = {s.name: normalize(rows_at(good[s.name], s, as_of), s) for s in specs}
    paths, read, failed = [], list(specs), []
    try:
        if parts:
            _union(list(parts.values())).write.parquet(f"{folder}/all")
            paths.append(f"{folder}/all")
    except Exception:
        read = []
        for number, spec in enumerate(specs):
            try:
                parts[spec.name].write.parquet(f"{folder}/{number}")
                paths.append(f"{folder}/{number}")
                read.append(spec)
            except Exception as exc:
                failed.append(TableOutcome(spec.name, False, f"{type(exc).__name__}: {exc}"))
    reader = store.spark.read.schema(SRC_SCHEMA)
    src = reader.parquet(*paths) if paths else store.spark.createDataFrame([], SRC_SCHEMA)
    return src, read, failed, folder


def with_change_ids(events: DataFrame, cycle: str) -> DataFrame:
    """Give each event an ID from the cycle, its content and its ordinal among equal events.

    Equal events (rows sharing a new key can repeat exactly) are counted,
    not ranked in a window, so a group of copies never lands in one task;
    the same cycle always gives the same IDs.
    """
    cols = model.EVENT_COLUMNS
    counted = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_k"))
    types = {f.name: f.dataType for f in events.schema.fields}
    parts = [F.lit(cycle)] + [encoded_value(F.col(c), types[c]) for c in cols] + [F.col("_k").cast("string")]
    return rows.select(F.sha2(F.concat_ws("|", *parts), 256).alias("change_id"), *cols)


def heartbeat_ids(hb: DataFrame, cycle: str) -> DataFrame:
    hid = F.sha2(F.concat_ws("|", F.lit(cycle), F.col("target_table"), F.col("observed_at").cast("string")), 256)
    return hb.select(hid.alias("heartbeat_id"), *[c for c in model.HEARTBEAT_COLUMNS if c != "heartbeat_id"])


def run_records(
    spark: SparkSession,
    cycle: str,
    kind: str,
    outcomes: Sequence[TableOutcome],
    started: dt.datetime,
    finished: dt.datetime | None,
    counts: DataFrame | None = None,
    missed: DataFrame | None = None,
) -> DataFrame:
    """One run record per table: ``RUNNING`` while ``finished`` is None, else ``OK`` or ``ERROR``."""
    rows = [
        (
            o.table,
            "RUNNING" if finished is None else ("OK" if o.ok else "ERROR"),
            None if (finished is None or o.error is None) else o.error,
        )
        for o in outcomes
    ]
    df = spark.createDataFrame(rows, "target_table string, status string, error_msg string")
    if counts is not None:
        df = df.join(counts, "target_table", "left")
    else:
        df = df.withColumn("_rows", F.lit(None).cast("bigint"))
    if missed is not None:
        df = df.join(missed, "target_table", "left")
    else:
        df = df.withColumn("_missed", F.lit(None).cast("boolean"))
    run_id = F.sha2(F.concat_ws("|", F.col("target_table"), F.lit(kind), F.lit(cycle)), 256)
    closed = F.lit(finished is not None)
    return df.select(
        run_id.alias("run_id"),
        "target_table",
        F.lit(kind).alias("task_kind"),
        ts_lit(started).alias("started_at"),
        (ts_lit(finished) if finished else F.lit(None).cast("timestamp_ntz")).alias("finished_at"),
        "status",
        "error_msg",
        F.when(closed, F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint").alias("rows_inserted_to_changelog"),
        F.when(closed, F.coalesce(F.col("_missed"), F.lit(False))).alias("possible_missed_window"),
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _watch(spark: SparkSession, specs: Sequence[TableSpec]) -> DataFrame:
    return spark.createDataFrame(
        [(s.name, s.key, s.ts_col, not s.is_fact, s.soft_deletes, s.sweep) for s in specs],
        "target_table string, key_column string, ts_column string, has_status boolean, "
        "soft_deletes boolean, sweep boolean",
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def seed(
    store: StateStore,
    frames: Mapping[str, SourceInput],
    specs: Sequence[TableSpec],
    as_of: dt.datetime,
) -> DataFrame:
    """Take the baseline so rows already present are never reported as inserts.

    Flagged tables: every existing key becomes seen; fact feeds: the keys of
    the trailing window. Swept tables get their key snapshot, every table a
    watermark at the floor if it has none. No events are logged; seeding the
    same input again adds nothing. Returns the seen keys added. If a source
    cannot be read, the others are seeded, it gets an ``ERROR`` run, and the
    call raises; seeding again takes the rest.
    """
    spark = store.spark
    cycle = cycle_id(as_of, model.TASK_SEED)
    good, failed = load_sources(frames, specs)
    stored, ok_specs, broken, folder = read_once(store, good, [s for s in specs if s.name in good], as_of)
    failed += broken
    try:
        seen = store.read("seen_pks", before=cycle)
        adds = []
        snaps = []
        for spec in ok_specs:
            src = stored.filter(F.col("target_table") == spec.name)
            if spec.is_fact:
                adds.append(seed_fact_keys(src, seen, as_of))
            else:
                adds.append(seed_seen_keys(src, seen, as_of))
            if spec.sweep:
                snaps.append(
                    src.filter(F.col("row_pk").isNotNull())
                    .select("target_table", F.col("row_pk").alias("pk_value"))
                    .distinct()
                    .withColumn("snapshot_at", ts_lit(as_of))
                )
        added = _union(adds)
        if added is not None:
            store.write("seen_pks", added, cycle)
        if snaps:
            store.write("pk_snapshot", _union(snaps), cycle)
        wm = init_watermarks(_watch(spark, ok_specs), store.watermarks(before=cycle), as_of)
        store.write("watermark_state", wm, cycle)
        store.commit(cycle, [s.name for s in ok_specs], model.TASK_SEED, as_of)
    finally:
        store.drop(folder)
    if failed:
        # without a baseline, the next poll would report old rows as new
        store.write_runs(run_records(spark, cycle, model.TASK_SEED, failed, as_of, _now()), cycle, "1-close")
        raise RuntimeError("not seeded: " + "; ".join(f"{o.table}: {o.error}" for o in failed))
    return store.read("seen_pks").filter(F.col("first_seen_at") == ts_lit(as_of)) if added is not None else added


def poll_cycle(
    store: StateStore,
    frames: Mapping[str, SourceInput],
    specs: Sequence[TableSpec],
    as_of: dt.datetime,
) -> DataFrame:
    """One observation of every watched table at ``as_of``; returns the events logged.

    Writes one heartbeat per readable source, the inserts (flagged tables:
    watermark window; facts: trailing event-time window), flagged updates and
    soft deletes, the new keys, each watermark set to this poll's maximum
    (unchanged when there is none), and an ``OK`` or ``ERROR`` run record per
    source with its event count and missed-window flag.
    """
    spark = store.spark
    cycle = cycle_id(as_of, model.TASK_POLL)
    started = _now()
    good, failed = load_sources(frames, specs)
    outcomes = [TableOutcome(s.name, s.name in good) for s in specs]
    store.write_runs(run_records(spark, cycle, model.TASK_POLL, outcomes, started, None), cycle, "0-open")
    src, ok_specs, broken, folder = read_once(store, good, [s for s in specs if s.name in good], as_of)
    errors = {o.table: o.error for o in failed + broken}
    try:
        events, missed = _poll_tables(store, src, ok_specs, as_of, cycle)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        final = [TableOutcome(s.name, False, errors.get(s.name, error)) for s in specs]
        store.write_runs(run_records(spark, cycle, model.TASK_POLL, final, started, _now()), cycle, "1-close")
        raise
    finally:
        store.drop(folder)
    counts = events.groupBy("target_table").agg(F.count(F.lit(1)).alias("_rows"))
    final = [TableOutcome(s.name, s.name not in errors, errors.get(s.name)) for s in specs]
    store.write_runs(
        run_records(spark, cycle, model.TASK_POLL, final, started, _now(), counts, missed), cycle, "1-close"
    )
    return events.select(*model.EVENT_COLUMNS)


def _poll_tables(store, src, specs, as_of, cycle):
    """Write the cycle's heartbeats, events, keys and watermarks from the stored rows, then commit."""
    spark = store.spark
    if not specs:
        # an earlier attempt of this cycle may have left some
        store.write("heartbeat_log", spark.createDataFrame([], model.HEARTBEAT_LOG), cycle)
        store.commit(cycle, [], model.TASK_POLL, as_of)
        return spark.createDataFrame([], model.CHANGE_LOG), None
    hb = heartbeat_ids(heartbeat(spark, src, specs, as_of), cycle)
    store.write("heartbeat_log", hb, cycle)
    hb = store.read_raw("heartbeat_log").filter(F.col("cycle") == cycle)

    seen = store.read("seen_pks", before=cycle)
    log = store.read("change_log", before=cycle)
    watch = _watch(spark, specs)
    wm = store.watermarks(before=cycle).join(
        watch.select("target_table", F.col("ts_column").alias("watermark_column")),
        ["target_table", "watermark_column"],
        "left_semi",
    )
    prior = wm.groupBy("target_table").agg(F.max("last_seen_at").alias("last_seen_at"))

    flagged = [s.name for s in specs if not s.is_fact]
    facts = [s.name for s in specs if s.is_fact]
    soft = [s.name for s in specs if s.soft_deletes]
    out = []
    if flagged:
        fsrc = src.filter(F.col("target_table").isin(*flagged))
        logged = logged_identities(log)
        out.append(detect_inserts(fsrc, seen, prior, as_of))
        out.append(detect_flagged(fsrc, logged, as_of, "U"))
        if soft:
            out.append(detect_flagged(fsrc.filter(F.col("target_table").isin(*soft)), logged, as_of, "D"))
    if facts:
        out.append(detect_fact_inserts(src.filter(F.col("target_table").isin(*facts)), seen, as_of))
    events = with_change_ids(_union(out), cycle)
    store.write("change_log", events, cycle)
    written = store.read_raw("change_log").filter(F.col("cycle") == cycle)

    new_seen = written.filter(F.col("change_type") == "I").groupBy("target_table", "row_pk").agg(
        F.min("observed_at").alias("first_seen_at")
    ).select("target_table", F.col("row_pk").alias("pk_value"), "first_seen_at")
    store.write("seen_pks", new_seen, cycle)

    advanced = hb.filter(F.col("max_source_ts").isNotNull()).join(
        watch.select("target_table", F.col("ts_column").alias("watermark_column")), "target_table"
    ).select("target_table", "watermark_column", F.col("max_source_ts").alias("last_seen_at"), ts_lit(as_of).alias("updated_at"))
    store.write("watermark_state", advanced, cycle)

    jump = fractional_seconds_between(F.col("last_seen_at"), F.col("max_source_ts"))
    missed = hb.join(prior, "target_table", "left").select(
        "target_table", F.coalesce(jump > F.lit(float(model.MISSED_WINDOW_SEC)), F.lit(False)).alias("_missed")
    )
    store.commit(cycle, [s.name for s in specs], model.TASK_POLL, as_of)
    return written.select(*model.CHANGE_LOG_COLUMNS), missed


def delete_sweep(
    store: StateStore,
    frames: Mapping[str, SourceInput],
    specs: Sequence[TableSpec],
    as_of: dt.datetime,
) -> DataFrame:
    """Log keys of the stored snapshot that vanished, then refresh the snapshot.

    Only ``sweep`` tables take part. One read of the current keys feeds both
    the detector and the new snapshot, written to the cycle's own folder so
    readers keep the previous snapshot until the commit. An unreadable source
    gives an ``ERROR`` run, no events and an unchanged snapshot.
    """
    spark = store.spark
    cycle = cycle_id(as_of, model.TASK_SWEEP)
    started = _now()
    swept = [s for s in specs if s.sweep]
    good, failed = load_sources(frames, swept)
    outcomes = [TableOutcome(s.name, s.name in good) for s in swept]
    store.write_runs(run_records(spark, cycle, model.TASK_SWEEP, outcomes, started, None), cycle, "0-open")
    keys, ok_specs, broken, folder = read_once(store, good, [s for s in swept if s.name in good], as_of)
    errors = {o.table: o.error for o in failed + broken}
    names = [s.name for s in ok_specs]
    try:
        snap = store.snapshot(before=cycle).filter(F.col("target_table").isin(*names) if names else F.lit(False))
        gone = vanished_keys(store.read("change_log", before=cycle))
        events = with_change_ids(detect_silent_deletes(snap, keys.select("target_table", "row_pk"), gone, as_of), cycle)
        store.write("change_log", events, cycle)
        fresh = keys.filter(F.col("row_pk").isNotNull()).select(
            "target_table", F.col("row_pk").alias("pk_value")
        ).distinct().withColumn("snapshot_at", ts_lit(as_of))
        store.write("pk_snapshot", fresh, cycle)
        store.commit(cycle, names, model.TASK_SWEEP, as_of)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        final = [TableOutcome(s.name, False, errors.get(s.name, error)) for s in swept]
        store.write_runs(run_records(spark, cycle, model.TASK_SWEEP, final, started, _now()), cycle, "1-close")
        raise
    finally:
        store.drop(folder)
    written = store.read_raw("change_log").filter(F.col("cycle") == cycle).select(*model.CHANGE_LOG_COLUMNS)
    counts = written.groupBy("target_table").agg(F.count(F.lit(1)).alias("_rows"))
    final = [TableOutcome(s.name, s.name not in errors, errors.get(s.name)) for s in swept]
    store.write_runs(run_records(spark, cycle, model.TASK_SWEEP, final, started, _now(), counts), cycle, "1-close")
    return written.select(*model.EVENT_COLUMNS)


def poll_copy_batch(
    store: StateStore,
    rows: DataFrame,
    specs: Sequence[TableSpec],
    times: Sequence[dt.datetime],
) -> DataFrame:
    """Poll and sweep every copy at ``times`` (oldest first) of copy-series sources in one job.

    ``rows`` are the sources' ``src`` rows with ``snapshot_at``. The state
    before the batch's first copy is read, the closed form of
    :func:`~changewatch.operators.replay.poll_copies` computes all events, and
    the state after its last copy is written under one cycle with one poll and
    one sweep run record per copy. Returns the batch's events.
    """
    spark = store.spark
    times = sorted(times)
    cycle = cycle_id(times[-1], "copies")
    names = [s.name for s in specs]
    copies = spark.createDataFrame(
        [(name, t, i + 1) for name in names for i, t in enumerate(times)],
        "target_table string, snapshot_at timestamp_ntz, idx int",
    )
    seen = store.read("seen_pks", before=cycle)
    log = store.read("change_log", before=cycle)
    watch = _watch(spark, specs)
    wm = store.watermarks(before=cycle).join(
        watch.select("target_table", F.col("ts_column").alias("watermark_column")),
        ["target_table", "watermark_column"],
        "left_semi",
    ).groupBy("target_table").agg(F.max("last_seen_at").alias("last_seen_at"))
    res = poll_copies(
        rows.filter(F.col("snapshot_at").isin(*[ts_lit(t) for t in times])),
        copies,
        seen,
        wm,
        logged_identities(log),
        store.snapshot(before=cycle).select("target_table", "pk_value"),
        vanished_keys(log),
        {s.name: s.ts_col for s in specs},
        [s.name for s in specs if s.soft_deletes],
        [s.name for s in specs if s.sweep],
    )
    # The per-copy bounds and the key presence sets feed several outputs;
    # keep them rather than recompute them from the copies for each write.
    res.bounds.persist()
    res.presence.persist()
    store.write("change_log", with_change_ids(res.events, cycle), cycle)
    written = store.read_raw("change_log").filter(F.col("cycle") == cycle)
    new_seen = written.filter(F.col("change_type") == "I").groupBy("target_table", "row_pk").agg(
        F.min("observed_at").alias("first_seen_at")
    ).select("target_table", F.col("row_pk").alias("pk_value"), "first_seen_at")
    store.write("seen_pks", new_seen, cycle)
    ts_cols = F.create_map(*[F.lit(x) for s in specs for x in (s.name, s.ts_col)])
    store.write(
        "watermark_state",
        res.watermarks.select(
            "target_table",
            ts_cols[F.col("target_table")].alias("watermark_column"),
            "last_seen_at",
            ts_lit(times[-1]).alias("updated_at"),
        ),
        cycle,
    )
    swept = [s.name for s in specs if s.sweep]
    store.write("pk_snapshot", res.snapshot.filter(F.col("target_table").isin(*swept) if swept else F.lit(False)), cycle)
    store.write("heartbeat_log", heartbeat_ids(res.heartbeats, cycle), cycle)
    counts = written.groupBy("target_table", F.col("observed_at").alias("snapshot_at")).agg(
        F.count_if(F.col("cdcstatus_observed") != model.SILENT_DELETE).alias("_poll"),
        F.count_if(F.col("cdcstatus_observed") == model.SILENT_DELETE).alias("_sweep"),
    )
    per_copy = res.bounds.join(counts, ["target_table", "snapshot_at"], "left")
    kinds = F.explode(
        F.array(
            F.struct(F.lit(model.TASK_POLL).alias("k"), F.coalesce("_poll", F.lit(0)).alias("n"), F.col("possible_missed_window").alias("m")),
            F.struct(F.lit(model.TASK_SWEEP).alias("k"), F.coalesce("_sweep", F.lit(0)).alias("n"), F.lit(False).alias("m")),
        )
    )
    per_run = per_copy.select("target_table", "snapshot_at", kinds.alias("_r")).filter(
        (F.col("_r.k") == model.TASK_POLL) | F.col("target_table").isin(*swept) if swept else F.col("_r.k") == model.TASK_POLL
    )
    run_id = F.sha2(F.concat_ws("|", F.col("target_table"), F.col("_r.k"), F.col("snapshot_at").cast("string")), 256)
    runs = per_run.select(
        run_id.alias("run_id"),
        "target_table",
        F.col("_r.k").alias("task_kind"),
        F.col("snapshot_at").alias("started_at"),
        ts_lit(_now()).alias("finished_at"),
        F.lit("OK").alias("status"),
        F.lit(None).cast("string").alias("error_msg"),
        F.col("_r.n").cast("bigint").alias("rows_inserted_to_changelog"),
        F.col("_r.m").alias("possible_missed_window"),
    )
    store.write_runs(runs, cycle, "1-close")
    store.commit(cycle, names, "copies", times[-1])
    res.bounds.unpersist()
    res.presence.unpersist()
    return written.select(*model.EVENT_COLUMNS)


def replay_copies(
    store: StateStore,
    df: DataFrame,
    spec: TableSpec,
    copies_per_batch: int | None = None,
) -> DataFrame:
    """Replay the monitor over every copy of a copy-series source.

    The first copy seeds; each later copy is polled, then swept, in batches of
    ``copies_per_batch`` copies (all at once by default). Progress is stored,
    so a run that was stopped resumes after its last whole batch
    and the final change log is the same whatever the batch sizes.
    """
    from changewatch.sources.scan import copy_times

    times = copy_times(df, spec)
    if not times:
        return store.spark.createDataFrame([], model.EVENT)
    seeded = store.progress(model.TASK_SEED).filter(F.col("target_table") == spec.name).count() > 0
    if not seeded:
        seed(store, {spec.name: df}, [spec], times[0])
    done = store.progress("copies").filter(F.col("target_table") == spec.name).collect()
    through = done[0]["through"] if done else times[0]
    todo = [t for t in times[1:] if t > through]
    size = copies_per_batch or max(len(todo), 1)
    rows = normalize(df, spec)
    for start in range(0, len(todo), size):
        poll_copy_batch(store, rows, [spec], todo[start : start + size])
    return store.read("change_log").select(*model.EVENT_COLUMNS)


def replay_feed(
    store: StateStore,
    df: DataFrame,
    spec: TableSpec,
    first_poll: dt.datetime,
    last_poll: dt.datetime,
    period_sec: int = 3600,
    polls_per_batch: int | None = None,
) -> DataFrame:
    """Replay polls of a landed fact feed every ``period_sec`` from ``first_poll`` to ``last_poll``.

    The first poll only seeds. Later polls run in batches of
    ``polls_per_batch`` (all at once by default), each writing its events, new
    seen keys, and for every poll a heartbeat, a watermark and a run record;
    progress is stored so a stopped replay resumes with the same events.
    """
    step = dt.timedelta(seconds=period_sec)
    seeded = store.progress(model.TASK_SEED).filter(F.col("target_table") == spec.name).count() > 0
    if not seeded:
        seed(store, {spec.name: df}, [spec], first_poll)
    done = store.progress("feed").filter(F.col("target_table") == spec.name).collect()
    through = done[0]["through"] if done else first_poll
    polls = []
    t = through + step
    while t <= last_poll:
        polls.append(t)
        t += step
    size = polls_per_batch or max(len(polls), 1)
    rows = df.select(
        F.lit(spec.name).alias("target_table"),
        key_text(spec.key, df.schema[spec.key].dataType).alias("row_pk"),
        F.col(spec.ts_col).cast("timestamp_ntz").alias("source_ts"),
        F.col(spec.arrival_col).cast("timestamp_ntz").alias("arrived_at"),
    )
    for start in range(0, len(polls), size):
        batch = polls[start : start + size]
        cycle = cycle_id(batch[-1], "feed")
        res = poll_feed(rows, store.read("seen_pks", before=cycle), batch[0], batch[-1], period_sec)
        store.write("change_log", with_change_ids(res.events, cycle), cycle)
        written = store.read_raw("change_log").filter(F.col("cycle") == cycle)
        new_seen = written.groupBy("target_table", "row_pk").agg(F.min("observed_at").alias("first_seen_at"))
        store.write("seen_pks", new_seen.withColumnRenamed("row_pk", "pk_value"), cycle)
        hb = res.heartbeats.select(
            "target_table",
            F.lit(spec.ts_col).alias("source_ts_column"),
            "max_source_ts",
            "row_count",
            F.lit(None).cast("bigint").alias("cdc_i_count"),
            F.lit(None).cast("bigint").alias("cdc_u_count"),
            F.lit(None).cast("bigint").alias("cdc_d_count"),
            "observed_at",
            "staleness_sec",
        )
        store.write("heartbeat_log", heartbeat_ids(hb, cycle), cycle)
        beats = store.read_raw("heartbeat_log").filter(F.col("cycle") == cycle)
        marks = _feed_watermarks(beats, store.watermarks(before=cycle))
        store.write("watermark_state", marks.select(
            "target_table", F.col("source_ts_column").alias("watermark_column"),
            F.coalesce("max_source_ts", "prior_watermark").alias("last_seen_at"), F.col("observed_at").alias("updated_at"),
        ), cycle)
        store.write_runs(_feed_runs(marks, written), cycle, "1-close")
        store.commit(cycle, [spec.name], "feed", batch[-1])
    return store.read("change_log").select(*model.EVENT_COLUMNS)


def _feed_watermarks(beats: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Heartbeats of successive polls with the ``prior_watermark`` of each."""
    before = Window.partitionBy("target_table").orderBy("observed_at").rowsBetween(Window.unboundedPreceding, -1)
    stored = watermarks.select("target_table", F.col("watermark_column").alias("source_ts_column"), "last_seen_at")
    prior = F.coalesce(F.last("max_source_ts", ignorenulls=True).over(before), "last_seen_at", ts_lit(model.WATERMARK_FLOOR))
    return beats.join(stored, ["target_table", "source_ts_column"], "left").withColumn("prior_watermark", prior)


def _feed_runs(marks: DataFrame, events: DataFrame) -> DataFrame:
    """One closed run record per poll of a feed."""
    counts = events.groupBy("target_table", "observed_at").agg(F.count("*").alias("logged"))
    jump = fractional_seconds_between("prior_watermark", "max_source_ts")
    return marks.join(counts, ["target_table", "observed_at"], "left").select(
        F.sha2(F.concat_ws("|", "target_table", F.lit(model.TASK_POLL), F.col("observed_at").cast("string")), 256).alias("run_id"),
        "target_table",
        F.lit(model.TASK_POLL).alias("task_kind"),
        F.col("observed_at").alias("started_at"),
        F.col("observed_at").alias("finished_at"),
        F.lit("OK").alias("status"),
        F.lit(None).cast("string").alias("error_msg"),
        F.coalesce("logged", F.lit(0)).alias("rows_inserted_to_changelog"),
        F.coalesce(jump > float(model.MISSED_WINDOW_SEC), F.lit(False)).alias("possible_missed_window"),
    )


def feed_ledger(store: StateStore, spec: TableSpec) -> DataFrame:
    """One row per poll of a feed: what it saw, the events it logged, the watermark before it and its missed-window flag."""
    mine = F.col("target_table") == spec.name
    beats = store.read("heartbeat_log").filter(mine).select("observed_at", "row_count", "max_source_ts", "staleness_sec")
    runs = store.run_ledger().filter(mine & (F.col("status") == "OK")).select(
        F.col("started_at").alias("observed_at"), F.col("rows_inserted_to_changelog").alias("events_logged"), "possible_missed_window"
    )
    marks = store.visible("watermark_state").filter(mine).select("last_seen_at", "updated_at")
    prior = F.lag("last_seen_at").over(Window.partitionBy(F.lit(spec.name)).orderBy("updated_at"))
    marks = marks.select(F.col("updated_at").alias("observed_at"), prior.alias("prior_watermark"))
    return beats.join(runs, "observed_at").join(marks, "observed_at").select(
        F.col("observed_at").alias("polled_at"), "row_count", "max_source_ts", "staleness_sec", "events_logged", "prior_watermark", "possible_missed_window"
    )
