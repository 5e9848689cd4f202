"""Column-level helpers shared by all operators."""

from changewatch.functions.hashing import row_fingerprint
from changewatch.functions.keys import is_key_type, key_text
from changewatch.functions.time import (
    epoch_seconds,
    fractional_seconds_between,
    shift_seconds,
    ts_lit,
    whole_seconds_between,
)

__all__ = [
    "epoch_seconds",
    "fractional_seconds_between",
    "is_key_type",
    "key_text",
    "row_fingerprint",
    "shift_seconds",
    "ts_lit",
    "whole_seconds_between",
]
