"""Retention of the change log in three stored tiers: events, hourly summaries and daily totals.

Each nightly run takes in the events observed since the run before it, rolls up the days that have grown too old
for their tier, and then counts as finished. Every tier is stored by day of observation.

Runs are at midnight and limits are whole days, so a day changes its tier as a whole, and the last finished run alone
tells which tier holds it. Finishing a run makes its rows valid and the rolled-up ones invalid in one step (see
:mod:`changewatch.plans.folders`), so a stop at any point loses and doubles nothing. A finished run is not repeated.

Events have to be in the log by the midnight after they were observed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.model import CHANGE_LOG, CHANGE_LOG_COLUMNS
from changewatch.plans.folders import RunFolders
from changewatch.plans.reports import HISTORY_END
from changewatch.session import scratch_dir
from changewatch.sources.catalog import read_table

#: The greatest age in days at which each tier still holds an event.
LIMITS = {"detail": 30, "hourly": 90, "daily": 365}

_SUMMARY = (
    "target_table string, change_type string, period_start timestamp_ntz, "
    "event_count bigint, latency_events bigint, latency_sum bigint, max_latency_sec bigint"
)
_EVENTS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CHANGE_LOG)


def _single(events: DataFrame) -> DataFrame:
    """Each event as a summary of itself."""
    latency = F.col("observation_latency_sec").cast("bigint")
    known = latency.isNotNull().cast("bigint").alias("latency_events")
    return events.select(
        "day", "target_table", "change_type", F.col("observed_at").alias("period_start"), F.lit(1).cast("bigint").alias("event_count"),
        known, latency.alias("latency_sum"), latency.alias("max_latency_sec"),
    )


def _rolled_up(summaries: DataFrame, unit: str) -> DataFrame:
    """Summaries of the same table, change type and ``unit`` of time, added up."""
    period = F.date_trunc(unit, "period_start").cast("timestamp_ntz").alias("period_start")
    added = [F.sum(c).alias(c) for c in ("event_count", "latency_events", "latency_sum")]
    return summaries.groupBy("day", "target_table", "change_type", period).agg(*added, F.max("max_latency_sec").alias("max_latency_sec"))


class RetentionStore(RunFolders):
    """The three tiers below one shared folder."""

    @staticmethod
    def _days(tier: str, as_of: dt.datetime) -> tuple[dt.date, dt.date]:
        """The first day that ``tier`` holds after the run at ``as_of``, and the day after its last one."""
        younger = [days for days in LIMITS.values() if days < LIMITS[tier]]
        return (as_of - dt.timedelta(LIMITS[tier])).date(), (as_of - dt.timedelta(max(younger, default=0))).date()

    def _of(self, rows: DataFrame, tier: str, as_of: dt.datetime) -> DataFrame:
        start, end = self._days(tier, as_of)
        return rows.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))

    def read(self, tier: str) -> DataFrame:
        """What ``tier`` holds since the last finished run, with the ``day`` of observation."""
        schema = f"{_EVENTS if tier == 'detail' else _SUMMARY}, run string, day date"
        runs = self.finished()
        if not runs:
            return self.spark.createDataFrame([], schema).drop("run")
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/{tier}")
        return self._of(stored.filter(F.col("run").isin(runs)), tier, self.last_run()).drop("run")

    def run(self, change_log: DataFrame, as_of: dt.datetime) -> bool:
        """Take in what was observed before midnight ``as_of`` and roll up what is too old; False if that was done.

        Rows with the same ``change_id`` are one event, rows without one each count, and rows without ``observed_at``
        are left out. ``change_log`` needs to hold only events since the last run.
        """
        if as_of.time() != dt.time():
            raise ValueError("retention runs at midnight")
        last = self.last_run()
        if last is not None and last >= as_of:
            return False
        start = max(as_of - dt.timedelta(max(LIMITS.values())), last or dt.datetime.min)
        taken = change_log.filter((F.col("observed_at") >= ts_lit(start)) & (F.col("observed_at") < ts_lit(as_of))).select(*CHANGE_LOG_COLUMNS)
        named = taken.filter(F.col("change_id").isNotNull()).dropDuplicates(["change_id"])
        new = named.union(taken.filter(F.col("change_id").isNull())).withColumn("day", F.to_date("observed_at"))

        events = new.unionByName(self.read("detail"))
        old_hours = self._of(self.read("hourly"), "daily", as_of)
        name = self._new_run(as_of)
        self._write("detail", name, self._of(new, "detail", as_of))
        self._write("hourly", name, _rolled_up(_single(self._of(events, "hourly", as_of)), "hour"))
        self._write("daily", name, _rolled_up(_single(self._of(events, "daily", as_of)).unionByName(old_hours), "day"))
        self._finish(name)
        self.drop_expired()
        return True

    def _write(self, tier: str, run: str, rows: DataFrame) -> None:
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(self._folder(tier, run))

    def expired(self) -> list[str]:
        """Folders of days that nothing reads any more: rolled up, past the last limit, or of a run that stopped."""
        runs, last, found = set(self.finished()), self.last_run(), []
        for tier in LIMITS if runs else ():
            start, end = self._days(tier, last)
            files, path = self._files(f"{self.root}/{tier}/run=*/day=*")
            for status in files.globStatus(path):
                run, day = (part.split("=")[1] for part in status.getPath().toString().split("/")[-2:])
                if run not in runs or not start <= dt.date.fromisoformat(day) < end:
                    found.append(f"{self.root}/{tier}/run={run}/day={day}")
        return found

    def drop_expired(self) -> None:
        """Remove the expired folders that this store object wrote itself.

        :meth:`expired` lists those of earlier processes for the storage's own clean-up.
        """
        for folder in self.expired():
            self._drop(folder)

    def totals(self) -> DataFrame:
        """Events and latency by tier, table, change type and period: days in ``daily``, else hours."""
        tiers = {"detail": _rolled_up(_single(self.read("detail")), "hour"), "hourly": self.read("hourly"), "daily": self.read("daily")}
        parts = [
            rows.select(
                F.lit(tier).alias("tier"), "target_table", "change_type", "period_start", "event_count",
                F.when(F.col("latency_events") > 0, F.col("latency_sum") / F.col("latency_events")).alias("avg_latency_sec"), "max_latency_sec",
            )
            for tier, rows in tiers.items()
        ]
        return parts[0].union(parts[1]).union(parts[2])


def retention_run_job(spark, data_dir, end=HISTORY_END, nights=8, state_dir=None) -> DataFrame:
    """Run the retention policy on each of the last ``nights`` midnights up to ``end``; returns what is left."""
    store = RetentionStore(spark, state_dir or scratch_dir(spark, "retention"))
    for back in reversed(range(nights)):
        store.run(read_table(spark, data_dir, "change_log"), end - dt.timedelta(back))
    return store.totals()


#: What `retention_run_job` returns, in DuckDB's SQL.
RETENTION_RUN_SQL = f"""
WITH events AS (
    SELECT DISTINCT ON (change_id) * FROM change_log WHERE change_id IS NOT NULL
    UNION ALL SELECT * FROM change_log WHERE change_id IS NULL),
aged AS (SELECT *, TIMESTAMP '{HISTORY_END}' - observed_at AS age FROM events WHERE observed_at < TIMESTAMP '{HISTORY_END}'),
tiers AS (SELECT *, CASE WHEN age <= INTERVAL 30 DAY THEN 'detail' WHEN age <= INTERVAL 90 DAY THEN 'hourly' ELSE 'daily' END AS tier
    FROM aged WHERE age <= INTERVAL 365 DAY)
SELECT tier, target_table, change_type,
       CASE tier WHEN 'daily' THEN date_trunc('day', observed_at) ELSE date_trunc('hour', observed_at) END AS period_start,
       count(*) AS event_count, avg(observation_latency_sec) AS avg_latency_sec, max(observation_latency_sec) AS max_latency_sec
FROM tiers GROUP BY ALL"""
