"""Tables of a monitor data folder, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewatch.model import TableSpec
from changewatch.session import use_utc

#: The flagged source: a mutable table with a status flag, kept as a series of full
#: copies (one per ``snapshot_at``), with soft deletes and a vanished-key sweep.
FLAGGED_SOURCE = TableSpec(
    name="skill_snapshots",
    key="candskillid",
    ts_col="lastupdateddate",
    status_col="cdcstatus",
    soft_deletes=True,
    sweep=True,
    copy_col="snapshot_at",
)

#: The fact feed: append-only activities keyed by a not-quite-unique event key,
#: whose rows become visible when the loader lands them (``landed_at``).
FACT_FEED = TableSpec(
    name="activity_fact",
    key="activityeventkey",
    ts_col="actdatetime",
    arrival_col="landed_at",
)

#: Columns of the flagged source that carry its content (all but key and copy time).
FLAGGED_CONTENT = ["candid", "skillname", "skilllevel", "skillnote", "lastupdateddate", "cdcstatus"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the data folder ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
