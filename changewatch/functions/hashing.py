"""Content fingerprints that treat NULL as its own value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changewatch.functions.time import ts_lit

_EPOCH = "1970-01-01 00:00:00"


def _exact_text(c: Column, dtype: T.DataType) -> Column:
    """A text form that is equal exactly when the values are equal."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.timestamp_diff("MICROSECOND", ts_lit(_EPOCH), c.cast("timestamp_ntz")).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def encoded_value(c: Column, dtype: T.DataType) -> Column:
    """``N`` for NULL, else ``V<length>:<text>``; the length prefix keeps fields apart."""
    text = _exact_text(c, dtype)
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 (hex) over the NULL-aware encoding of ``columns`` of ``df``.

    Two rows get the same fingerprint exactly when every listed column agrees,
    NULL agreeing only with NULL (not with '' or 0), strings exactly and times
    to the microsecond. The value is stable across runs, machines and versions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [encoded_value(F.col(name), types[name]) for name in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)
