"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changewatch.plans.state import StateStore

#: Rows that one task compares, about.
TASK_ROWS = 1_000_000


def batch_cycle(batch_id: int) -> str:
    """A sortable cycle ID for a micro-batch."""
    return f"{batch_id:012d}-stream"


def read_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_to_completion(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None] | None,
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop; progress is checkpointed."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(handler).trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def emit_once(
    store: StateStore,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    first_col: str,
    batch_id: int,
    table: str,
) -> None:
    """Record each key of ``keys`` the first time it appears, with the least ``first_col``.

    Keys already recorded by earlier batches add nothing; NULL key parts
    match NULL. One aggregation over the batch and the stored keys, in as many
    tasks as their number asks for, as the stored keys only ever grow.
    """
    cycle = batch_cycle(batch_id)
    out_schema = batch.select(*keys, first_col).schema
    known = store.read_extra(name, out_schema, before=cycle).select(*keys, F.lit(1).alias("_known"), F.lit(None).cast(out_schema[first_col].dataType).alias(first_col))
    fresh = batch.select(*keys, F.lit(0).alias("_known"), first_col)
    rows = fresh.unionByName(known)
    conf = batch.sparkSession.conf  # of this stream alone
    conf.set("spark.sql.shuffle.partitions", max(int(conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // TASK_ROWS))
    new = (
        rows.groupBy(*keys)
        .agg(F.max("_known").alias("_known"), F.min(first_col).alias(first_col))
        .filter(F.col("_known") == 0)
        .drop("_known")
    )
    store.write_extra(name, new, cycle)
    store.commit(cycle, [table], name, None)
