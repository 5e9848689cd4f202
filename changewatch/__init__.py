"""changewatch: change detection and data-freshness analytics on Spark.

Watches tables that can be read but offer no change feed. From each table's
key, timestamp and optional status column it infers inserts, updates, flagged
deletes and silently vanished rows, keeps a change log with per-event
observation latency, and reports freshness, refresh intervals, change volume,
latency breaches and the health of its own runs.

Modules:

* ``functions``  column helpers: whole-second time arithmetic, key text, row fingerprints
* ``sources``    reading watched sources into one normalized shape, validation
* ``operators``  DataFrame operators: windows, detectors, state upkeep, reports, audits
* ``plans``      composed jobs (seed, poll, sweep, replays) and their stored state
* ``streaming``  Structured Streaming forms of the monitor
"""

from changewatch.model import TableSpec

__all__ = ["TableSpec"]
__version__ = "0.1.0"
