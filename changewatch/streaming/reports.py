"""Monitor reports kept current over its logs read as streams."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from changewatch import model
from changewatch.functions.hashing import row_fingerprint
from changewatch.functions.time import ts_lit, whole_seconds_between
from changewatch.model import MISSED_WINDOW_SEC
from changewatch.operators.freshness import FRESHNESS_COLUMNS
from changewatch.plans.state import StateStore
from changewatch.session import use_utc
from changewatch.streaming.common import batch_cycle, read_stream, run_to_completion

_MICROS_EPOCH = "1970-01-01 00:00:00"


def _micros(c):
    return F.timestamp_diff("MICROSECOND", ts_lit(_MICROS_EPOCH), F.col(c))


def _latest_cycle(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max("cycle").over(w)).filter(F.col("cycle") == F.col("_last")).drop("_last")


def stream_current_freshness(
    spark: SparkSession, source_dir: str, store: StateStore, checkpoint: str, max_files_per_trigger=None
) -> DataFrame:
    """The newest heartbeat per table while heartbeats arrive out of order, with repeats.

    A streaming aggregation keeps, per table, the least of (−observed_at,
    heartbeat_id, row): the newest heartbeat, ties to the smallest ID. A late
    row never replaces a newer one. Complete mode re-emits one row per table.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    hb = read_stream(spark, source_dir, schema, max_files_per_trigger)
    order = F.coalesce(-_micros("observed_at"), F.lit(2**62))
    row = F.struct(*[F.col(c) for c in model.HEARTBEAT_COLUMNS])
    best = hb.groupBy("target_table").agg(
        F.min(F.struct(order.alias("o"), F.col("heartbeat_id").alias("i"), row.alias("r"))).alias("_b")
    )
    name = "current_freshness"

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*[F.col("_b.r")[c].alias(c) for c in model.HEARTBEAT_COLUMNS])
        store.write_extra(name, out, batch_cycle(batch_id))
        store.commit(batch_cycle(batch_id), ["heartbeat_log"], name, None)

    run_to_completion(best, handle, checkpoint, output_mode="complete")
    latest = _latest_cycle(store.read_extra(name, model.HEARTBEAT_LOG), [])
    return latest.withColumn("staleness_sec", whole_seconds_between("max_source_ts", "observed_at")).select(
        *FRESHNESS_COLUMNS
    )


def stream_run_ledger(
    spark: SparkSession, source_dir: str, store: StateStore, checkpoint: str, max_files_per_trigger=None
) -> DataFrame:
    """One current record per run while run images arrive; a closed run is never reopened.

    A streaming aggregation per ``run_id`` keeps the greatest of (closed,
    finished_at, row). Rows without a ``run_id`` are grouped by their content
    and counted, so each is returned as it came.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    runs = read_stream(spark, source_dir, schema, max_files_per_trigger)
    status = F.col("status")
    rank = F.when(status.isin("OK", "ERROR"), 2).when(status == "RUNNING", 1).otherwise(0)
    row = F.struct(*[F.col(c) for c in model.RUN_COLUMNS])
    content = F.when(F.col("run_id").isNull(), row_fingerprint(runs, model.RUN_COLUMNS))
    agg = runs.groupBy(F.col("run_id"), content.alias("_content")).agg(
        F.max(F.struct(rank.alias("k"), F.col("finished_at").alias("f"), row.alias("r"))).alias("_b"),
        F.count(F.lit(1)).alias("_n"),
    )
    name = "run_ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "run_id", "_content", "_n", *[F.col("_b.r")[c].alias(f"r_{c}") for c in model.RUN_COLUMNS]
        )
        store.write_extra(name, out, batch_cycle(batch_id))
        store.commit(batch_cycle(batch_id), ["run_log"], name, None)

    run_to_completion(agg, handle, checkpoint, output_mode="update")
    kept = store.read_extra(
        name,
        spark.createDataFrame(
            [], "run_id string, _content string, _n bigint, " + ", ".join(
                f"r_{f.name} {f.dataType.simpleString()}" for f in model.RUN_LOG.fields
            )
        ).schema,
    )
    latest = _latest_cycle(kept, ["run_id", "_content"])
    copies = F.when(F.col("run_id").isNull(), F.col("_n")).otherwise(F.lit(1))
    return latest.select(
        *[F.col(f"r_{c}").alias(c) for c in model.RUN_COLUMNS],
        F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_copy"),
    ).drop("_copy")


def stream_lag_breaches(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str, threshold_sec: int = model.BREACH_SEC,
    max_files_per_trigger=None,
) -> DataFrame:
    """Alert once per event whose latency exceeds ``threshold_sec``, over the whole log.

    Streaming ``dropDuplicates`` on the event ID keeps every ID seen; a file
    sink with a checkpoint writes each alert exactly once.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    log = read_stream(spark, source_dir, schema, max_files_per_trigger)
    alerts = log.filter(F.col("observation_latency_sec") > F.lit(threshold_sec)).dropDuplicates(["change_id"])
    q = (
        alerts.select(*model.CHANGE_LOG_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(model.CHANGE_LOG).parquet(sink_dir)


def stream_change_volume(
    spark: SparkSession, source_dir: str, store: StateStore, checkpoint: str, max_files_per_trigger=None
) -> DataFrame:
    """Hourly event volume and latency per table and change type, over the log read as a stream.

    Streaming ``dropDuplicates`` counts each event once; each batch's new
    events are folded into additive partial aggregates per hour, so a late
    event updates its own hour and the result covers the whole log.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    log = read_stream(spark, source_dir, schema, max_files_per_trigger)
    fresh = log.dropDuplicates(["change_id"])
    name = "change_volume_parts"
    lat = F.col("observation_latency_sec")

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("observed_at")).cast("timestamp_ntz")
        parts = batch.groupBy("target_table", "change_type", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(lat).alias("nl"),
            F.sum(lat).alias("sl"),
            F.max(lat).alias("ml"),
        )
        store.write_extra(name, parts, batch_cycle(batch_id))
        store.commit(batch_cycle(batch_id), ["change_log"], name, None)

    run_to_completion(fresh, handle, checkpoint)
    parts = store.read_extra(
        name,
        spark.createDataFrame(
            [], "target_table string, change_type string, window_start timestamp_ntz, n bigint, nl bigint, sl bigint, ml bigint"
        ).schema,
    )
    return parts.groupBy("target_table", "change_type", "window_start").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        (F.sum("sl") / F.sum("nl")).alias("avg_latency_sec"),
        F.max("ml").alias("max_latency_sec"),
    )


_TICK_STATE = "obs array<bigint>, ids array<string>, mx array<bigint>"
_TICK_OUT = (
    "target_table string, tick_observed_at timestamp_ntz, tick_max_source_ts timestamp_ntz, "
    "prev_max_source_ts timestamp_ntz, prev_observed_at timestamp_ntz, interval_sec bigint, "
    "cycle_interval_sec bigint, possible_missed_window boolean"
)
_NULL = -(2**63)


def _sec(a):
    import numpy as np

    return np.floor_divide(a, 1_000_000)


def _us(a):
    return pd.to_datetime(a, unit="us")


def _ticks_of(table: str, obs, ids, mx) -> pd.DataFrame:
    """Ticks of one table's heartbeat series, given in poll order."""
    import numpy as np

    obs = np.asarray(obs, dtype="int64")
    mx = np.asarray(mx, dtype="int64")
    n = len(obs)
    if n < 2:
        return pd.DataFrame(columns=_TICK_COLUMNS)
    prev_mx, prev_obs = mx[:-1], obs[:-1]
    cur_mx, cur_obs = mx[1:], obs[1:]
    tick = (cur_mx != _NULL) & (prev_mx != _NULL) & (cur_mx > prev_mx)
    t_obs, t_mx, p_mx, p_obs = cur_obs[tick], cur_mx[tick], prev_mx[tick], prev_obs[tick]
    cycle = np.empty(len(t_obs), dtype="float64")
    cycle[:] = np.nan
    if len(t_obs) > 1:
        cycle[1:] = _sec(t_obs[1:]) - _sec(t_obs[:-1])
    return pd.DataFrame(
        {
            "target_table": table,
            "tick_observed_at": _us(t_obs),
            "tick_max_source_ts": _us(t_mx),
            "prev_max_source_ts": _us(p_mx),
            "prev_observed_at": _us(p_obs),
            "interval_sec": _sec(t_obs) - _sec(p_obs),
            "cycle_interval_sec": pd.array(cycle, dtype="Int64") if len(cycle) else pd.array([], dtype="Int64"),
            "possible_missed_window": (t_mx - p_mx) > MISSED_WINDOW_SEC * 1_000_000,
        }
    )


_TICK_COLUMNS = [
    "target_table",
    "tick_observed_at",
    "tick_max_source_ts",
    "prev_max_source_ts",
    "prev_observed_at",
    "interval_sec",
    "cycle_interval_sec",
    "possible_missed_window",
]


def _update_ticks(key, pdfs, state):
    """Merge a batch of one table's heartbeats into its stored series and recompute its ticks.

    Rows arrive unsorted and in chunks; the series is kept sorted, exact
    repeats once, so a late heartbeat lands in its place. A row without times
    ends the table's ticks, so that even a table left with none replaces its old ones.
    """
    (table,) = key
    if state.exists:
        obs, ids, mx = state.get
        old = pd.DataFrame({"obs": list(obs), "ids": list(ids), "mx": list(mx)})
    else:
        old = pd.DataFrame({"obs": [], "ids": [], "mx": []})
    frames = [old]
    for pdf in pdfs:
        frames.append(pdf[["obs", "ids", "mx"]])
    allhb = pd.concat(frames, ignore_index=True)
    allhb["mx"] = allhb["mx"].fillna(_NULL).astype("int64")
    allhb["obs"] = allhb["obs"].astype("int64")
    allhb = allhb.drop_duplicates().sort_values(["obs", "ids"], kind="mergesort")
    state.update((allhb["obs"].tolist(), allhb["ids"].tolist(), allhb["mx"].tolist()))
    yield _ticks_of(table, allhb["obs"].to_numpy(), allhb["ids"].tolist(), allhb["mx"].to_numpy())
    yield pd.DataFrame({"target_table": [table]}).reindex(columns=_TICK_COLUMNS).astype({"possible_missed_window": object})


def stream_ticks(
    spark: SparkSession, source_dir: str, store: StateStore, checkpoint: str, max_files_per_trigger=None
) -> DataFrame:
    """Refresh ticks, cycle intervals and missed-window flags kept current from a heartbeat stream.

    ``applyInPandasWithState`` keeps each table's heartbeat series in poll
    order (one group per table; its size grows with the poll schedule, not
    with the data watched) and re-derives the table's ticks when its
    heartbeats arrive, so rows arriving out of order and repeats give the
    same result as the batch report.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    hb = read_stream(spark, source_dir, schema, max_files_per_trigger).filter(F.col("observed_at").isNotNull())
    slim = hb.select(
        "target_table",
        _micros("observed_at").alias("obs"),
        F.col("heartbeat_id").alias("ids"),
        _micros("max_source_ts").alias("mx"),
    )
    ticks = slim.groupBy("target_table").applyInPandasWithState(
        _update_ticks, _TICK_OUT, _TICK_STATE, "update", GroupStateTimeout.NoTimeout
    )
    name = "ticks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_extra(name, batch, batch_cycle(batch_id))
        store.commit(batch_cycle(batch_id), ["heartbeat_log"], name, None)

    run_to_completion(ticks, handle, checkpoint, output_mode="update")
    rows = store.read_extra(name, spark.createDataFrame([], _TICK_OUT).schema)
    last = rows.groupBy("target_table").agg(F.max("cycle").alias("cycle"))
    return rows.join(last, ["target_table", "cycle"], "left_semi").filter("tick_observed_at IS NOT NULL").select(*_TICK_COLUMNS)
