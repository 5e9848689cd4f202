"""Heartbeats: one freshness reading per source per poll."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit, whole_seconds_between
from changewatch.model import TableSpec


def heartbeat(
    spark: SparkSession,
    src: DataFrame,
    specs: Sequence[TableSpec],
    as_of: dt.datetime,
) -> DataFrame:
    """Per watched table: maximum source time, row and status counts, staleness at ``as_of``.

    One partial-and-final aggregation over ``src``; every table of ``specs``
    gets a row, an empty one with count 0 and NULL maximum. Rows with NULL keys
    count. Status counts are exact-match and NULL for fact feeds.
    """
    names = spark.createDataFrame(
        [(s.name, s.ts_col, s.is_fact) for s in specs],
        "target_table string, source_ts_column string, _fact boolean",
    )
    agg = src.groupBy("target_table").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cdc_status") == "I").alias("_i"),
        F.count_if(F.col("cdc_status") == "U").alias("_u"),
        F.count_if(F.col("cdc_status") == "D").alias("_d"),
    )
    observed = ts_lit(as_of)
    out = F.broadcast(names).join(agg, "target_table", "left")

    def status_count(c: str):
        return F.when(F.col("_fact"), F.lit(None).cast("bigint")).otherwise(F.coalesce(F.col(c), F.lit(0)))

    return out.select(
        "target_table",
        "source_ts_column",
        "max_source_ts",
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        status_count("_i").alias("cdc_i_count"),
        status_count("_u").alias("cdc_u_count"),
        status_count("_d").alias("cdc_d_count"),
        observed.alias("observed_at"),
        whole_seconds_between(F.col("max_source_ts"), observed).alias("staleness_sec"),
    )


def copy_heartbeats(src: DataFrame, ts_column_name: str) -> DataFrame:
    """The heartbeat a poll would have recorded at each copy of a copy series."""
    agg = src.groupBy("target_table", "snapshot_at").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cdc_status") == "I").alias("cdc_i_count"),
        F.count_if(F.col("cdc_status") == "U").alias("cdc_u_count"),
        F.count_if(F.col("cdc_status") == "D").alias("cdc_d_count"),
    )
    return agg.select(
        "target_table",
        F.lit(ts_column_name).alias("source_ts_column"),
        "max_source_ts",
        "row_count",
        "cdc_i_count",
        "cdc_u_count",
        "cdc_d_count",
        F.col("snapshot_at").alias("observed_at"),
        whole_seconds_between(F.col("max_source_ts"), F.col("snapshot_at")).alias("staleness_sec"),
    )
