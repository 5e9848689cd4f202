"""Reports over the monitor's own run ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit, whole_seconds_between
from changewatch.model import RUN_COLUMNS


def run_ledger(run_log: DataFrame) -> DataFrame:
    """One current record per ``run_id`` from raw run images.

    A closed image (``OK`` or ``ERROR``) wins over a ``RUNNING`` one, and the
    latest ``finished_at`` among closed ones; a run never closed keeps its
    ``RUNNING`` image. One map-side-combined aggregation on ``run_id``; rows
    without a ``run_id`` pass through as they are.
    """
    status = F.col("status")
    rank = F.when(status.isin("OK", "ERROR"), F.lit(2)).when(status == "RUNNING", F.lit(1)).otherwise(F.lit(0))
    row = F.struct(*[F.col(c) for c in RUN_COLUMNS])
    order = F.struct(rank.alias("r"), F.col("finished_at").alias("f"), row.alias("row"))
    keyed = run_log.filter(F.col("run_id").isNotNull())
    best = keyed.groupBy("run_id").agg(F.max(order).alias("_best"))
    current = best.select(*[F.col("_best.row")[c].alias(c) for c in RUN_COLUMNS])
    return current.unionByName(run_log.filter(F.col("run_id").isNull()).select(*RUN_COLUMNS))


def runtime_sec():
    return whole_seconds_between("started_at", "finished_at")


def run_health(run_log: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Per table, task kind and status over runs started in the trailing ``hours``."""
    runs = run_ledger(run_log).filter(F.col("started_at") > ts_lit(as_of - dt.timedelta(hours=hours)))
    rt = runtime_sec()
    return runs.groupBy("target_table", "task_kind", "status").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.sum(F.coalesce(F.col("rows_inserted_to_changelog"), F.lit(0))).cast("bigint").alias("total_changes_logged"),
        F.count_if(F.col("possible_missed_window")).alias("possibly_missed_windows"),
        F.avg(rt).alias("avg_runtime_sec"),
        F.max(rt).alias("max_runtime_sec"),
    )


RECENT_RUN_COLUMNS = [
    "target_table",
    "task_kind",
    "started_at",
    "finished_at",
    "status",
    "error_msg",
    "rows_inserted_to_changelog",
    "possible_missed_window",
    "run_id",
]


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs by start time, newest first, ties by ``run_id``."""
    return (
        run_ledger(run_log)
        .orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").asc_nulls_last())
        .limit(n)
        .select(*RECENT_RUN_COLUMNS)
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Tasks whose latest runs all failed: the trailing unbroken run of ``ERROR``.

    Per table and task kind, closed runs in start order (ties by ``run_id``);
    the streak runs back to the latest run that was not an error. Reports the
    streak's length, first and last start, the latest ``OK`` start and the
    last error text. One window per task; its size grows with the schedule,
    not with the data watched.
    """
    runs = run_ledger(run_log).filter(F.col("status").isNull() | (F.col("status") != "RUNNING"))
    task = ["target_table", "task_kind"]
    w = Window.partitionBy(*task).orderBy("started_at", "run_id")
    not_error = F.when(F.col("status").eqNullSafe(F.lit("ERROR")), F.lit(0)).otherwise(F.lit(1))
    marked = runs.select(
        *task,
        "started_at",
        "run_id",
        "status",
        "error_msg",
        F.sum(not_error).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_breaks"),
    )
    whole = Window.partitionBy(*task)
    tail = marked.withColumn("_last_breaks", F.max("_breaks").over(whole)).withColumn(
        "_last_ok", F.max(F.when(F.col("status") == "OK", F.col("started_at"))).over(whole)
    ).filter((F.col("_breaks") == F.col("_last_breaks")) & F.col("status").eqNullSafe(F.lit("ERROR")))
    order = F.struct("started_at", "run_id")
    return tail.groupBy(*task).agg(
        F.count(F.lit(1)).alias("consecutive_errors"),
        F.min("started_at").alias("first_error_at"),
        F.max("started_at").alias("last_error_at"),
        F.first("_last_ok").alias("last_ok_at"),
        F.max_by("error_msg", order).alias("last_error_msg"),
    )
