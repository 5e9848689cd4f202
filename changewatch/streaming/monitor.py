"""The monitor as streams: copies of a flagged source, a landed fact feed, flagged events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch import model
from changewatch.functions.keys import key_text
from changewatch.functions.time import ts_lit
from changewatch.model import TableSpec
from changewatch.plans import monitor
from changewatch.plans.state import StateStore
from changewatch.session import use_utc
from changewatch.sources.scan import normalize
from changewatch.streaming.common import emit_once, read_stream, run_to_completion
from changewatch.streaming.watching import whole_copies


def stream_snapshot_polls(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    store: StateStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Poll and sweep each copy of a copy-series source as it arrives; returns the change log.

    Each micro-batch has to hold whole copies; one with a part of a copy is rejected
    (:func:`~changewatch.streaming.watching.whole_copies`). The first copy ever seen
    seeds; every later copy is polled and swept, all copies of a batch in one
    job (:func:`~changewatch.plans.monitor.poll_copy_batch`). Copies at or
    before the stored progress are skipped, so a replayed batch adds nothing.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        times = whole_copies(batch, spark.read.schema(schema).parquet(source_dir), spec.copy_col)
        if not times:
            return
        seeded = store.progress(model.TASK_SEED).filter(F.col("target_table") == spec.name).collect()
        if not seeded:
            monitor.seed(store, {spec.name: batch}, [spec], times[0])
            times = times[1:]
            through = None
        else:
            done = store.progress("copies").filter(F.col("target_table") == spec.name).collect()
            through = done[0]["through"] if done else seeded[0]["through"]
        todo = [t for t in times if through is None or t > through]
        if todo:
            monitor.poll_copy_batch(store, normalize(batch, spec), [spec], todo)

    run_to_completion(read_stream(spark, source_dir, schema, max_files_per_trigger), handle, checkpoint)
    return store.read("change_log").select(*model.EVENT_COLUMNS)


def stream_first_seen(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    store: StateStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The first landing of each key of a fact feed read as a stream, never forgetting keys.

    Returns ``(target_table, row_pk, first_landed_at)``: one row per distinct
    non-NULL key with the least landing time among its rows, whatever the
    batch sizes or restarts, given batches arrive in landing order.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    name = "first_seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            F.lit(spec.name).alias("target_table"),
            key_text(spec.key, batch.schema[spec.key].dataType).alias("row_pk"),
            F.col(spec.arrival_col).alias("first_landed_at"),
        ).filter(F.col("row_pk").isNotNull())
        emit_once(store, name, keyed, ["target_table", "row_pk"], "first_landed_at", batch_id, spec.name)

    run_to_completion(read_stream(spark, source_dir, schema, max_files_per_trigger), handle, checkpoint)
    out = spark.createDataFrame([], "target_table string, row_pk string, first_landed_at timestamp_ntz").schema
    return store.read_extra(name, out).select("target_table", "row_pk", "first_landed_at")


def stream_first_seen_within(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    out: str,
    checkpoint: str,
    hours: int = 24,
    late: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each landing of a key that did not land in the ``hours`` before it, from a fact feed read as a stream.

    Every delivery renews its key, which is forgotten once ``hours`` have passed without one; a key that
    comes back later is reported again. So only the keys of the last ``hours`` and ``late`` are remembered, however long the
    stream runs. Rows may arrive up to ``late`` after newer ones of an earlier micro-batch, but those of one key in
    their order. Returns ``(target_table, row_pk, landed_at)``.

    Each micro-batch writes what it found below ``out`` and each remembered key's last landing below ``checkpoint``; one
    that is run again replaces both.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    row = "row_pk string, landed_at timestamp_ntz"
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.schema(row).parquet(f"{checkpoint}/landings/{batch_id - 1}") if batch_id else spark.createDataFrame([], row)
        known = known.withColumnRenamed("landed_at", "last")
        landed = batch.select(key_text(spec.key, schema[spec.key].dataType).alias("row_pk"), F.col(spec.arrival_col).cast("timestamp_ntz").alias("landed_at"))
        latest = known.agg(F.max("last")).first()[0]
        landed = landed.where("row_pk IS NOT NULL AND landed_at IS NOT NULL").distinct()
        if latest is not None:
            landed = landed.where(F.col("landed_at") > ts_lit(latest) - F.expr(f"INTERVAL '{late}'"))

        prior = F.greatest("last", F.lag("landed_at").over(Window.partitionBy("row_pk").orderBy("landed_at")))
        new = landed.join(known, "row_pk", "left").withColumn("prior", prior)
        new = new.where(F.col("prior").isNull() | (F.col("landed_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("prior"))))
        new.select("row_pk", "landed_at").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

        latest = max(filter(None, (latest, landed.agg(F.max("landed_at")).first()[0])), default=None)
        last = landed.union(known).groupBy("row_pk").agg(F.max("landed_at").alias("landed_at"))
        if latest is not None:
            last = last.where(F.timestamp_add("HOUR", F.lit(hours), F.col("landed_at")) >= ts_lit(latest) - F.expr(f"INTERVAL '{late}'"))
        written.append(f"{checkpoint}/landings/{batch_id}")
        last.write.mode("overwrite").parquet(written[-1])
        if len(written) > 2:  # the batch before this one may have to be read again
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    run_to_completion(read_stream(spark, source_dir, schema, max_files_per_trigger), handle, checkpoint)
    return spark.read.schema(row).parquet(out).select(F.lit(spec.name).alias("target_table"), "row_pk", "landed_at")


def stream_change_events(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    store: StateStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each flagged update or delete identity of a copy series once, with the first copy holding it.

    Identity is (key, flag, source time), NULL times equal. Returns
    ``(target_table, change_type, row_pk, source_lastupdateddate, first_snapshot_at)``.
    """
    use_utc(spark)
    schema = spark.read.parquet(source_dir).schema
    name = "flag_identities"
    keys = ["target_table", "change_type", "row_pk", "source_lastupdateddate"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        src = normalize(batch, spec).filter(F.col("row_pk").isNotNull() & F.col("cdc_status").isin("U", "D"))
        rows = src.select(
            "target_table",
            F.col("cdc_status").alias("change_type"),
            "row_pk",
            F.col("source_ts").alias("source_lastupdateddate"),
            F.col("snapshot_at").alias("first_snapshot_at"),
        )
        emit_once(store, name, rows, keys, "first_snapshot_at", batch_id, spec.name)

    run_to_completion(read_stream(spark, source_dir, schema, max_files_per_trigger), handle, checkpoint)
    out = spark.createDataFrame(
        [],
        "target_table string, change_type string, row_pk string, source_lastupdateddate timestamp_ntz, "
        "first_snapshot_at timestamp_ntz",
    ).schema
    return store.read_extra(name, out).select(*keys, "first_snapshot_at")
