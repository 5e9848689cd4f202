"""The monitor as a service: polls and sweeps all watched tables whenever new copies arrive, until stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewatch.plans.state import StateStore
from changewatch.plans.watching import watch_copies, watched_rows
from changewatch.session import use_utc
from changewatch.streaming.common import read_stream


class SplitCopyError(RuntimeError):
    """A micro-batch holds only a part of a copy; polling it would report the other rows as deleted."""


def whole_copies(batch: DataFrame, source: DataFrame, copy_col: str) -> list[dt.datetime]:
    """The copies in a micro-batch, oldest first, after a check that ``source`` holds no more rows of them.

    Raises :class:`SplitCopyError` otherwise. Nothing of the batch has been polled by then. Start again with a new
    checkpoint folder and larger micro-batches: the stored progress skips the copies that are done.
    """
    per_copy = lambda rows: {row[0]: row[1] for row in rows.where(F.col(copy_col).isNotNull()).groupBy(copy_col).count().collect()}
    here = per_copy(batch)
    if here:
        there = per_copy(source.where(F.col(copy_col).between(min(here), max(here))))
        split = [f"{time} ({here[time]} of {there[time]} rows)" for time in sorted(here) if here[time] != there.get(time)]
        if split:
            raise SplitCopyError("copies split over micro-batches: " + ", ".join(split))
    return sorted(here)


def start_watching(
    spark: SparkSession,
    source_dir: str,
    watch: DataFrame,
    store: StateStore,
    checkpoint: str,
    every: str | None = "60 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Poll and sweep all tables of ``watch`` at each copy that arrives in ``source_dir``; returns the running query.

    The first copy is the baseline. ``query.stop()`` ends it; started again with the same ``store`` and
    ``checkpoint``, it goes on where it was. With ``every`` None it stops by itself when all copies there are polled.
    A copy has to arrive in one micro-batch (:func:`whole_copies`). The events, heartbeats and run records are in ``store``.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema

    def handle(batch: DataFrame, _: int) -> None:
        times = whole_copies(batch, spark.read.schema(schema).parquet(source_dir), "copied_at")
        watch_copies(store, watched_rows(batch), watch, times)

    writer = read_stream(spark, source_dir, schema, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(handle).trigger(**({"processingTime": every} if every else {"availableNow": True})).start()
