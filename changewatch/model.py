"""The monitor's data model: watched-table specs and the schemas of its logs and state."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

#: Watermark given to a table that has never been polled, so every row passes.
WATERMARK_FLOOR = dt.datetime(2000, 1, 1)
#: Grace subtracted from a flagged table's watermark, for rows stamped late.
OVERLAP_SEC = 60
#: Trailing event-time window in which fact rows are considered new.
FACT_WINDOW_HOURS = 24
#: A jump of the maximum source time above this many seconds may hide a whole cycle.
MISSED_WINDOW_SEC = 600
#: Observation latency above this many seconds is a breach.
BREACH_SEC = 1800
#: Successive heartbeats further apart than this mean the monitor skipped polls.
POLL_GAP_SEC = 90
#: The monitor's poll period in seconds.
POLL_PERIOD_SEC = 60
#: Zone of the upstream business hours.
BUSINESS_TZ = "America/New_York"

TASK_POLL = "heartbeat_and_changes"
TASK_SWEEP = "snapshot_diff"
TASK_SEED = "seed"

SILENT_DELETE = "silent-disappear"


@dataclass(frozen=True)
class TableSpec:
    """One watched table.

    ``name`` is the table name recorded in the logs; ``key``, ``ts_col`` and
    ``status_col`` are the source columns read (a table without ``status_col``
    is an append-only fact feed). ``soft_deletes`` turns on the flagged-delete
    detector and ``sweep`` the vanished-key detector. A source holding a series
    of full copies names the copy-time column in ``copy_col``; a feed whose rows
    become visible when loaded names the load-time column in ``arrival_col``.
    """

    name: str
    key: str
    ts_col: str
    status_col: str | None = None
    soft_deletes: bool = False
    sweep: bool = False
    copy_col: str | None = None
    arrival_col: str | None = None

    @property
    def is_fact(self) -> bool:
        return self.status_col is None


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(ddl: str) -> T.StructType:
    """A nullable schema from ``"name type, ..."``, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SRC = _schema(
    "target_table string, snapshot_at timestamp_ntz, row_pk string, "
    "source_ts timestamp_ntz, cdc_status string"
)
EVENT = _schema(
    "target_table string, change_type string, row_pk string, "
    "source_lastupdateddate timestamp_ntz, cdcstatus_observed string, "
    "observed_at timestamp_ntz, observation_latency_sec bigint"
)
CHANGE_LOG = _schema(
    "change_id string, target_table string, change_type string, row_pk string, "
    "source_lastupdateddate timestamp_ntz, cdcstatus_observed string, "
    "observed_at timestamp_ntz, observation_latency_sec bigint"
)
HEARTBEAT_LOG = _schema(
    "heartbeat_id string, target_table string, source_ts_column string, "
    "max_source_ts timestamp_ntz, row_count bigint, cdc_i_count bigint, "
    "cdc_u_count bigint, cdc_d_count bigint, observed_at timestamp_ntz, staleness_sec bigint"
)
WATERMARK_STATE = _schema(
    "target_table string, watermark_column string, last_seen_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)
SEEN_PKS = _schema("target_table string, pk_value string, first_seen_at timestamp_ntz")
PK_SNAPSHOT = _schema("target_table string, pk_value string, snapshot_at timestamp_ntz")
RUN_LOG = _schema(
    "run_id string, target_table string, task_kind string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, status string, error_msg string, "
    "rows_inserted_to_changelog bigint, possible_missed_window boolean"
)
WATCH_LIST = _schema(
    "target_table string, key_column string, ts_column string, has_status boolean, "
    "soft_deletes boolean, sweep boolean, added_at timestamp_ntz"
)

EVENT_COLUMNS = [f.name for f in EVENT.fields]
CHANGE_LOG_COLUMNS = [f.name for f in CHANGE_LOG.fields]
HEARTBEAT_COLUMNS = [f.name for f in HEARTBEAT_LOG.fields]
RUN_COLUMNS = [f.name for f in RUN_LOG.fields]
#: A change event's identity: the same change observed twice is one event.
EVENT_IDENTITY = ["target_table", "row_pk", "change_type", "source_lastupdateddate"]
