"""Checks run on each source before detection, so a bad source is left out, not fatal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.keys import is_key_type
from changewatch.model import TableSpec

VALID_STATUSES = ("I", "U", "D")


def schema_problems(df: DataFrame, spec: TableSpec) -> list[str]:
    """Reasons the source cannot be watched as specified; empty when it can."""
    names = set(df.columns)
    problems = [
        f"missing column {c}"
        for c in (spec.key, spec.ts_col, spec.status_col, spec.copy_col, spec.arrival_col)
        if c and c not in names
    ]
    if spec.key in names and not is_key_type(df.schema[spec.key].dataType):
        problems.append(f"key column {spec.key} has type {df.schema[spec.key].dataType.simpleString()}")
    return problems


def validate_source(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Row, NULL-key, NULL-time and bad-status counts, per copy for a copy series.

    Columns: target_table, snapshot_at, row_count, null_keys, null_times,
    bad_status (NULL without a status column), key_type_ok, valid.
    """
    names = set(df.columns)
    key_ok = spec.key in names and is_key_type(df.schema[spec.key].dataType)
    valid = not schema_problems(df, spec)
    copy = F.col(spec.copy_col) if spec.copy_col and spec.copy_col in names else F.lit(None).cast("timestamp_ntz")
    key_null = F.col(spec.key).isNull() if spec.key in names else F.lit(True)
    ts_null = F.col(spec.ts_col).isNull() if spec.ts_col in names else F.lit(True)
    if spec.status_col and spec.status_col in names:
        status = F.col(spec.status_col)
        bad = F.count_if(status.isNull() | ~status.isin(*VALID_STATUSES))
    else:
        bad = F.lit(None).cast("bigint")
    copy = copy.cast("timestamp_ntz").alias("snapshot_at")
    # without copies the whole table is one group, which has a row even if it is empty
    grouped = df.groupBy(copy) if spec.copy_col else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(key_null).alias("null_keys"),
        F.count_if(ts_null).alias("null_times"),
        bad.alias("bad_status"),
    ).select(
        F.lit(spec.name).alias("target_table"),
        "snapshot_at" if spec.copy_col else copy,
        "row_count",
        "null_keys",
        "null_times",
        "bad_status",
        F.lit(key_ok).alias("key_type_ok"),
        F.lit(valid).alias("valid"),
    )
