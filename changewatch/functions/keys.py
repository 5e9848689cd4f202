"""Source keys as text, so one change log can hold the keys of every table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_key_type(dtype: T.DataType) -> bool:
    """True for key types whose text form is exact: integers, scale-0 decimals, strings.

    Floating keys print with exponents (``1.2345678E7``) and scaled decimals
    with fractions (``7.00``), so their text would not round-trip.
    """
    if isinstance(dtype, _INTEGRAL) or isinstance(dtype, T.StringType):
        return True
    return isinstance(dtype, T.DecimalType) and dtype.scale == 0


def key_text(c: Column | str, dtype: T.DataType) -> Column:
    """The key as plain decimal digits (leading '-' when negative) or the string itself.

    Raises ``TypeError`` for any other key type.
    """
    col = F.col(c) if isinstance(c, str) else c
    if not is_key_type(dtype):
        raise TypeError(f"key column of type {dtype.simpleString()} cannot be used as a key")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")
