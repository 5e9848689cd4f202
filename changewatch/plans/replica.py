"""A replica of a watched source that is kept up to date from logged changes alone.

The replica is stored as one folder per refresh with the rows of the keys refreshed there, so replacing single keys
never rewrites the others. A key that the source no longer holds leaves a row without content. Readers take each key from
its latest refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.functions.hashing import row_fingerprint
from changewatch.functions.keys import key_text
from changewatch.model import TableSpec
from changewatch.plans.jobs import replay_snapshot_polls_job
from changewatch.session import scratch_dir
from changewatch.sources.catalog import FLAGGED_SOURCE, read_table


def refresh_replica(replica_dir: str, copies: DataFrame, spec: TableSpec, refreshed: DataFrame) -> None:
    """Store the rows that ``copies`` hold of each refreshed key at the time of its refresh.

    ``refreshed`` has ``(row_pk, at)``, one row per key and refresh. The folders of these refreshes are replaced, so a retry adds nothing.
    """
    keys = refreshed.select("row_pk", F.col("at").alias("refreshed_at"))
    content = F.struct(*(name for name in copies.columns if name != spec.copy_col)).alias("content")
    rows = copies.select(key_text(spec.key, copies.schema[spec.key].dataType).alias("row_pk"), F.col(spec.copy_col).alias("refreshed_at"), content)
    found = keys.join(rows, ["row_pk", "refreshed_at"], "left")
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("refreshed_at").parquet(replica_dir)


def read_replica(spark: SparkSession, replica_dir: str) -> DataFrame:
    """The replica's rows: each key as of its latest refresh."""
    rows = spark.read.parquet(replica_dir)
    latest = F.max("refreshed_at").over(Window.partitionBy("row_pk"))
    return rows.withColumn("latest", latest).where("refreshed_at = latest AND content IS NOT NULL").select("content.*")


def differing_keys(replica: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``missing`` from the replica, ``extra`` in it, or ``stale``.

    All columns count, NULL equals NULL, and so does how often a row is repeated. Rows without a key are left out.
    """
    columns = [name for name in source.columns if name != key]
    sides = [
        rows.where(F.col(key).isNotNull()).select(key, row_fingerprint(rows, columns).alias("row"), F.lit(a).alias("here"), F.lit(1 - a).alias("there"))
        for rows, a in ((replica, 1), (source, 0))
    ]
    counts = sides[0].union(sides[1]).groupBy(key, "row").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    keys = counts.groupBy(key).agg(F.sum("here").alias("here"), F.sum("there").alias("there"), F.bool_or(F.col("here") != F.col("there")).alias("differs"))
    problem = F.when(F.col("here") == 0, "missing").when(F.col("there") == 0, "extra").otherwise("stale")
    return keys.where("differs").select(key, problem.alias("problem"))


def incremental_refresh_gap_job(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Keys of the flagged source that are wrong in a replica refreshed only from the monitor's change log.

    The replica starts as the first copy; each later copy replaces the keys for which the monitor logged a change.
    """
    events = replay_snapshot_polls_job(spark, data_dir)
    replica_dir = replica_dir or f"{scratch_dir(spark, 'replica')}/rows"
    spec, copies = FLAGGED_SOURCE, read_table(spark, data_dir, FLAGGED_SOURCE.name)
    first, last = copies.agg(F.min(spec.copy_col), F.max(spec.copy_col)).first()
    start = copies.where((F.col(spec.copy_col) == F.lit(first)) & F.col(spec.key).isNotNull())
    start = start.select(F.col(spec.key).cast("string").alias("row_pk"), F.col(spec.copy_col).alias("at"))
    refresh_replica(replica_dir, copies, spec, start.union(events.select("row_pk", F.col("observed_at").alias("at"))).distinct())
    return differing_keys(read_replica(spark, replica_dir), copies.where(F.col(spec.copy_col) == F.lit(last)).drop(spec.copy_col), spec.key)
