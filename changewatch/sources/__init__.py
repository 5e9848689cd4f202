"""Reading watched sources into the normalized ``src`` shape, and checking them first."""

from changewatch.sources.catalog import FACT_FEED, FLAGGED_SOURCE, read_table
from changewatch.sources.scan import (
    copy_times,
    normalize,
    rows_at,
    source_scan,
)
from changewatch.sources.validation import validate_source

__all__ = [
    "FACT_FEED",
    "FLAGGED_SOURCE",
    "copy_times",
    "normalize",
    "read_table",
    "rows_at",
    "source_scan",
    "validate_source",
]
