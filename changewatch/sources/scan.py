"""Normalize watched sources to one shape so one plan serves any number of tables.

``src(target_table, snapshot_at, row_pk, source_ts, cdc_status)``: the table's
name, the copy time for a source kept as a series of copies (else NULL), the key
as text, the source time and the status flag (NULL for fact feeds).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.keys import key_text
from changewatch.functions.time import ts_lit
from changewatch.model import TableSpec


def normalize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` to the ``src`` shape; only the key, time, status and copy columns are read."""
    key_type = df.schema[spec.key].dataType
    copy = F.col(spec.copy_col).cast("timestamp_ntz") if spec.copy_col else F.lit(None).cast("timestamp_ntz")
    status = F.col(spec.status_col).cast("string") if spec.status_col else F.lit(None).cast("string")
    return df.select(
        F.lit(spec.name).alias("target_table"),
        copy.alias("snapshot_at"),
        key_text(spec.key, key_type).alias("row_pk"),
        F.col(spec.ts_col).cast("timestamp_ntz").alias("source_ts"),
        status.alias("cdc_status"),
    )


def source_scan(frames: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """All watched sources in the ``src`` shape, one row per source row, repeats kept."""
    parts = [normalize(frames[spec.name], spec) for spec in specs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rows_at(df: DataFrame, spec: TableSpec, as_of: dt.datetime) -> DataFrame:
    """The source as it looked at ``as_of``.

    A copy series gives its copy taken at ``as_of``; a landed feed the rows
    landed by then; any other source is returned whole.
    """
    if spec.copy_col:
        return df.filter(F.col(spec.copy_col) == ts_lit(as_of))
    if spec.arrival_col:
        return df.filter(F.col(spec.arrival_col) <= ts_lit(as_of))
    return df


def copy_times(df: DataFrame, spec: TableSpec) -> list[dt.datetime]:
    """The distinct copy times of a copy series, oldest first.

    One value per copy reaches the driver, never the rows.
    """
    rows = df.select(spec.copy_col).where(F.col(spec.copy_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)
