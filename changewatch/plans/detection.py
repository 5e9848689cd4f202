"""Detection plans over the watched sources of a data folder.

The flagged source is kept as a series of full copies; "the source at T" is
its copy taken at T, and the state a poll at T would start from is derived
from the earlier copies. The fact feed's rows are visible once landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.model import OVERLAP_SEC, WATERMARK_FLOOR
from changewatch.operators import detect, events, heartbeat, seen, windows
from changewatch.plans.reports import HISTORY_END
from changewatch.sources.catalog import FACT_FEED, FLAGGED_SOURCE, read_table
from changewatch.sources.scan import copy_times, normalize, rows_at
from changewatch.sources.validation import validate_source


def flagged(spark, data_dir) -> tuple[DataFrame, list[dt.datetime]]:
    """The flagged source and its copy times, oldest first."""
    df = read_table(spark, data_dir, FLAGGED_SOURCE.name)
    return df, copy_times(df, FLAGGED_SOURCE)


def feed(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, FACT_FEED.name)


def copy_src(df: DataFrame, at: dt.datetime) -> DataFrame:
    return normalize(rows_at(df, FLAGGED_SOURCE, at), FLAGGED_SOURCE)


def copy_keys(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Distinct non-NULL keys of one copy as seen-set rows ``(target_table, pk_value)``."""
    return (
        copy_src(df, at)
        .filter(F.col("row_pk").isNotNull())
        .select("target_table", F.col("row_pk").alias("pk_value"))
        .distinct()
    )


def copy_watermark(df: DataFrame, at: dt.datetime) -> DataFrame:
    """``(target_table, last_seen_at)``: the greatest source time of one copy."""
    return copy_src(df, at).groupBy("target_table").agg(F.max("source_ts").alias("last_seen_at"))


def copy_bound(df: DataFrame, at: dt.datetime, overlap_sec: int = OVERLAP_SEC):
    """The insert bound after copy ``at``: its greatest source time minus the overlap, as a literal.

    One value per table reaches the driver; as a literal the bound is pushed
    to the Parquet scan, and no join against a one-row table is needed.
    """
    top = copy_src(df, at).agg(F.max("source_ts")).first()[0]
    start = top if top is not None else WATERMARK_FLOOR
    return ts_lit(start - dt.timedelta(seconds=overlap_sec))


def _src_only(df: DataFrame) -> DataFrame:
    return df.select("target_table", "row_pk", "source_ts", "cdc_status")


def source_scan_report(spark, data_dir):
    """Every row of every copy of the flagged source and of the fact feed, in the ``src`` shape."""
    return normalize(flagged(spark, data_dir)[0], FLAGGED_SOURCE).unionByName(
        normalize(feed(spark, data_dir), FACT_FEED)
    )


def source_validation_report(spark, data_dir):
    """Key type, required columns, and NULL-key, NULL-time and bad-status counts per source."""
    return validate_source(flagged(spark, data_dir)[0], FLAGGED_SOURCE).unionByName(
        validate_source(feed(spark, data_dir), FACT_FEED)
    )


def watermark_window_report(spark, data_dir, overlap_sec=OVERLAP_SEC):
    """Rows of the latest copy newer than the previous copy's maximum minus the overlap."""
    df, times = flagged(spark, data_dir)
    bound = copy_bound(df, times[-2], overlap_sec)
    return _src_only(windows.watermark_window(copy_src(df, times[-1]), bound=bound))


def trailing_window_report(spark, data_dir, as_of=HISTORY_END):
    """Fact rows whose event time falls in the trailing 24 hours."""
    return _src_only(windows.trailing_window(normalize(feed(spark, data_dir), FACT_FEED), "source_ts", as_of))


def change_events_report(spark, data_dir):
    """The latest copy's rows flagged exactly ``U``, shaped as update events."""
    df, times = flagged(spark, data_dir)
    rows = copy_src(df, times[-1]).filter(F.col("row_pk").isNotNull() & (F.col("cdc_status") == "U"))
    return events.change_events(rows, "U", times[-1])


def heartbeat_report(spark, data_dir):
    """One freshness reading per source at the latest copy time."""
    df, times = flagged(spark, data_dir)
    at = times[-1]
    src = copy_src(df, at).unionByName(normalize(rows_at(feed(spark, data_dir), FACT_FEED, at), FACT_FEED))
    return heartbeat.heartbeat(spark, src, [FLAGGED_SOURCE, FACT_FEED], at)


def snapshot_heartbeats_report(spark, data_dir):
    """The heartbeat a poll would have recorded at each copy of the flagged source."""
    df, _ = flagged(spark, data_dir)
    return heartbeat.copy_heartbeats(normalize(df, FLAGGED_SOURCE), FLAGGED_SOURCE.ts_col)


def _earlier_keys(df: DataFrame, before: dt.datetime) -> DataFrame:
    return (
        normalize(df.filter(F.col(FLAGGED_SOURCE.copy_col) < ts_lit(before)), FLAGGED_SOURCE)
        .filter(F.col("row_pk").isNotNull())
        .select("target_table", F.col("row_pk").alias("pk_value"))
        .distinct()
    )


def detect_inserts_report(spark, data_dir):
    """Inserts at the latest copy: rows in the watermark window with a key of no earlier copy."""
    df, times = flagged(spark, data_dir)
    bound = copy_bound(df, times[-2])
    return detect.detect_inserts(copy_src(df, times[-1]), _earlier_keys(df, times[-1]), None, times[-1], bound=bound)


def _flag_report(spark, data_dir, flag):
    df, times = flagged(spark, data_dir)
    prev = copy_src(df, times[-2]).filter(F.col("cdc_status") == flag).select(
        "target_table", "row_pk", F.lit(flag).alias("change_type"), "source_ts"
    )
    return detect.detect_flagged(copy_src(df, times[-1]), prev, times[-1], flag)


def detect_updates_report(spark, data_dir):
    """Updates at the latest copy not already flagged in the copy before it."""
    return _flag_report(spark, data_dir, "U")


def detect_soft_deletes_report(spark, data_dir):
    """Soft deletes at the latest copy not already flagged in the copy before it."""
    return _flag_report(spark, data_dir, "D")


def vanished_before(df: DataFrame, times: list[dt.datetime], upto: int) -> DataFrame:
    """Keys that vanished at some copy ``1..upto``: present in a copy, absent from the next."""
    idx = df.sparkSession.createDataFrame(
        [(t, i) for i, t in enumerate(times[: upto + 1])], "snapshot_at timestamp_ntz, idx int"
    )
    pres = (
        normalize(df, FLAGGED_SOURCE)
        .filter(F.col("row_pk").isNotNull())
        .join(F.broadcast(idx), "snapshot_at")
        .groupBy("target_table", "row_pk")
        .agg(F.collect_set("idx").alias("_s"))
    )
    gone = F.exists(
        F.sequence(F.lit(1), F.lit(max(upto, 1))),
        lambda j: (j <= F.lit(upto)) & F.array_contains(F.col("_s"), j - 1) & ~F.array_contains(F.col("_s"), j),
    )
    return pres.filter(gone).select("target_table", F.col("row_pk").alias("pk_value"))


def detect_silent_deletes_report(spark, data_dir):
    """Keys of the second-latest copy missing from the latest that never vanished before."""
    df, times = flagged(spark, data_dir)
    k = len(times) - 2
    snapshot = copy_keys(df, times[k])
    current = copy_src(df, times[-1]).select("target_table", "row_pk")
    return detect.detect_silent_deletes(snapshot, current, vanished_before(df, times, k), times[-1])


def seed_seen_keys_report(spark, data_dir):
    """The seen set after seeding the earliest copy, then seeding the latest copy again."""
    df, times = flagged(spark, data_dir)
    base = copy_keys(df, times[0]).withColumn("first_seen_at", ts_lit(times[0]))
    added = seen.seed_seen_keys(copy_src(df, times[-1]), base, times[-1])
    return base.unionByName(added)


def seed_fact_keys_report(spark, data_dir, as_of=HISTORY_END - dt.timedelta(days=1)):
    """Fact keys of the trailing 24 hours of the feed as landed at ``as_of``."""
    src = normalize(rows_at(feed(spark, data_dir), FACT_FEED, as_of), FACT_FEED)
    empty = spark.createDataFrame([], "target_table string, pk_value string")
    return seen.seed_fact_keys(src, empty, as_of)


def extend_seen_keys_report(spark, data_dir, overlap_sec=OVERLAP_SEC):
    """The seen set of the earliest copy extended by the inserts detected at the next copy."""
    df, times = flagged(spark, data_dir)
    base = copy_keys(df, times[0]).withColumn("first_seen_at", ts_lit(times[0]))
    bound = copy_bound(df, times[0], overlap_sec)
    inserts = detect.detect_inserts(copy_src(df, times[1]), base, None, times[1], bound=bound)
    return base.unionByName(seen.extend_seen_keys(base, inserts))


def snapshot_refresh_report(spark, data_dir):
    """The key snapshot of the flagged source taken from its latest copy."""
    df, times = flagged(spark, data_dir)
    return copy_keys(df, times[-1]).withColumn("snapshot_at", ts_lit(times[-1]))


def detect_fact_inserts_report(spark, data_dir, as_of=HISTORY_END, seen_lag_hours=1):
    """Fact inserts at ``as_of`` against the keys landed at least ``seen_lag_hours`` earlier."""
    rows = feed(spark, data_dir)
    landed = rows.filter(F.col(FACT_FEED.arrival_col) <= ts_lit(as_of - dt.timedelta(hours=seen_lag_hours)))
    known = (
        normalize(landed, FACT_FEED)
        .filter(F.col("row_pk").isNotNull())
        .select("target_table", F.col("row_pk").alias("pk_value"))
        .distinct()
    )
    return detect.detect_fact_inserts(normalize(rows, FACT_FEED), known, as_of)


# SQL statements of the same queries for DuckDB, used by tests.

def _secs(a: str, b: str) -> str:
    return f"CAST(epoch(date_trunc('second', {b})) - epoch(date_trunc('second', {a})) AS BIGINT)"


_COPIES = """
c AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) - 1 AS idx
      FROM (SELECT DISTINCT snapshot_at FROM skill_snapshots)),
s AS (SELECT x.*, c.idx FROM skill_snapshots x JOIN c USING (snapshot_at)),
n AS (SELECT max(idx) AS last FROM c)"""
_EVENT = "'skill_snapshots' AS target_table"

SOURCE_SCAN_SQL = """
SELECT 'skill_snapshots' AS target_table, snapshot_at, CAST(candskillid AS VARCHAR) AS row_pk,
       lastupdateddate AS source_ts, cdcstatus AS cdc_status FROM skill_snapshots
UNION ALL
SELECT 'activity_fact', CAST(NULL AS TIMESTAMP), CAST(activityeventkey AS VARCHAR), actdatetime, CAST(NULL AS VARCHAR)
FROM activity_fact"""
SOURCE_VALIDATION_SQL = """
SELECT 'skill_snapshots' AS target_table, snapshot_at, count(*) AS row_count,
       count(*) FILTER (WHERE candskillid IS NULL) AS null_keys, count(*) FILTER (WHERE lastupdateddate IS NULL) AS null_times,
       count(*) FILTER (WHERE cdcstatus IS NULL OR cdcstatus NOT IN ('I', 'U', 'D')) AS bad_status,
       true AS key_type_ok, true AS valid
FROM skill_snapshots GROUP BY snapshot_at
UNION ALL
SELECT 'activity_fact', NULL, count(*), count(*) FILTER (WHERE activityeventkey IS NULL),
       count(*) FILTER (WHERE actdatetime IS NULL), NULL, true, true FROM activity_fact"""
WATERMARK_WINDOW_SQL = f"""
WITH {_COPIES}
SELECT 'skill_snapshots' AS target_table, CAST(candskillid AS VARCHAR) AS row_pk, lastupdateddate AS source_ts,
       cdcstatus AS cdc_status
FROM s, n WHERE idx = n.last AND lastupdateddate >
  (SELECT max(lastupdateddate) FROM s, n WHERE idx = n.last - 1) - INTERVAL 60 SECOND"""
TRAILING_WINDOW_SQL = """
SELECT 'activity_fact' AS target_table, CAST(activityeventkey AS VARCHAR) AS row_pk, actdatetime AS source_ts,
       CAST(NULL AS VARCHAR) AS cdc_status
FROM activity_fact WHERE actdatetime > TIMESTAMP '2025-03-13 00:00:00'"""
CHANGE_EVENTS_SQL = f"""
WITH {_COPIES}
SELECT {_EVENT}, 'U' AS change_type, CAST(candskillid AS VARCHAR) AS row_pk,
       lastupdateddate AS source_lastupdateddate, cdcstatus AS cdcstatus_observed, snapshot_at AS observed_at,
       {_secs('lastupdateddate', 'snapshot_at')} AS observation_latency_sec
FROM s, n WHERE idx = n.last AND candskillid IS NOT NULL AND cdcstatus = 'U'"""
HEARTBEAT_SQL = f"""
WITH t AS (SELECT max(snapshot_at) AS at FROM skill_snapshots)
SELECT 'skill_snapshots' AS target_table, 'lastupdateddate' AS source_ts_column, max(lastupdateddate) AS max_source_ts,
       count(*) AS row_count, count(*) FILTER (WHERE cdcstatus = 'I') AS cdc_i_count,
       count(*) FILTER (WHERE cdcstatus = 'U') AS cdc_u_count, count(*) FILTER (WHERE cdcstatus = 'D') AS cdc_d_count,
       any_value(t.at) AS observed_at, {_secs('max(lastupdateddate)', 'any_value(t.at)')} AS staleness_sec
FROM skill_snapshots, t WHERE snapshot_at = t.at
UNION ALL
SELECT 'activity_fact', 'actdatetime', max(actdatetime), count(*), NULL, NULL, NULL, any_value(t.at),
       {_secs('max(actdatetime)', 'any_value(t.at)')}
FROM activity_fact, t WHERE landed_at <= t.at"""
SNAPSHOT_HEARTBEATS_SQL = f"""
SELECT 'skill_snapshots' AS target_table, 'lastupdateddate' AS source_ts_column, max(lastupdateddate) AS max_source_ts,
       count(*) AS row_count, count(*) FILTER (WHERE cdcstatus = 'I') AS cdc_i_count,
       count(*) FILTER (WHERE cdcstatus = 'U') AS cdc_u_count, count(*) FILTER (WHERE cdcstatus = 'D') AS cdc_d_count,
       snapshot_at AS observed_at, {_secs('max(lastupdateddate)', 'snapshot_at')} AS staleness_sec
FROM skill_snapshots GROUP BY snapshot_at"""
DETECT_INSERTS_SQL = f"""
WITH {_COPIES}
SELECT {_EVENT}, 'I' AS change_type, CAST(candskillid AS VARCHAR) AS row_pk,
       lastupdateddate AS source_lastupdateddate, cdcstatus AS cdcstatus_observed, snapshot_at AS observed_at,
       {_secs('lastupdateddate', 'snapshot_at')} AS observation_latency_sec
FROM s, n WHERE idx = n.last AND candskillid IS NOT NULL
  AND lastupdateddate > (SELECT max(lastupdateddate) FROM s, n WHERE idx = n.last - 1) - INTERVAL 60 SECOND
  AND candskillid NOT IN (SELECT candskillid FROM s, n WHERE idx < n.last AND candskillid IS NOT NULL)"""


def _flag_sql(flag: str) -> str:
    return f"""
WITH {_COPIES},
cur AS (SELECT DISTINCT candskillid, lastupdateddate, snapshot_at FROM s, n
        WHERE idx = n.last AND candskillid IS NOT NULL AND cdcstatus = '{flag}')
SELECT {_EVENT}, '{flag}' AS change_type, CAST(candskillid AS VARCHAR) AS row_pk,
       lastupdateddate AS source_lastupdateddate, '{flag}' AS cdcstatus_observed, snapshot_at AS observed_at,
       {_secs('lastupdateddate', 'snapshot_at')} AS observation_latency_sec
FROM cur WHERE NOT EXISTS (SELECT 1 FROM s p, n WHERE p.idx = n.last - 1 AND p.cdcstatus = '{flag}'
  AND p.candskillid = cur.candskillid AND p.lastupdateddate IS NOT DISTINCT FROM cur.lastupdateddate)"""


DETECT_UPDATES_SQL = _flag_sql("U")
DETECT_SOFT_DELETES_SQL = _flag_sql("D")
DETECT_SILENT_DELETES_SQL = f"""
WITH {_COPIES},
k AS (SELECT DISTINCT candskillid, idx FROM s WHERE candskillid IS NOT NULL),
gone AS (SELECT DISTINCT a.candskillid FROM k a, n WHERE a.idx < n.last - 1
         AND NOT EXISTS (SELECT 1 FROM k b WHERE b.candskillid = a.candskillid AND b.idx = a.idx + 1))
SELECT {_EVENT}, 'D' AS change_type, CAST(a.candskillid AS VARCHAR) AS row_pk,
       CAST(NULL AS TIMESTAMP) AS source_lastupdateddate, 'silent-disappear' AS cdcstatus_observed,
       (SELECT max(snapshot_at) FROM c) AS observed_at, CAST(NULL AS BIGINT) AS observation_latency_sec
FROM k a, n WHERE a.idx = n.last - 1
  AND NOT EXISTS (SELECT 1 FROM k b WHERE b.candskillid = a.candskillid AND b.idx = n.last)
  AND a.candskillid NOT IN (SELECT candskillid FROM gone)"""
SEED_SEEN_KEYS_SQL = f"""
WITH {_COPIES},
base AS (SELECT DISTINCT candskillid, (SELECT min(snapshot_at) FROM c) AS first_seen_at FROM s
         WHERE idx = 0 AND candskillid IS NOT NULL)
SELECT {_EVENT}, CAST(candskillid AS VARCHAR) AS pk_value, first_seen_at FROM base
UNION ALL
SELECT DISTINCT {_EVENT}, CAST(candskillid AS VARCHAR), (SELECT max(snapshot_at) FROM c)
FROM s, n WHERE idx = n.last AND candskillid IS NOT NULL AND candskillid NOT IN (SELECT candskillid FROM base)"""
SEED_FACT_KEYS_SQL = """
SELECT DISTINCT 'activity_fact' AS target_table, CAST(activityeventkey AS VARCHAR) AS pk_value,
       TIMESTAMP '2025-03-13 00:00:00' AS first_seen_at
FROM activity_fact WHERE landed_at <= TIMESTAMP '2025-03-13 00:00:00'
  AND actdatetime > TIMESTAMP '2025-03-12 00:00:00' AND activityeventkey IS NOT NULL"""
EXTEND_SEEN_KEYS_SQL = f"""
WITH {_COPIES},
base AS (SELECT DISTINCT candskillid FROM s WHERE idx = 0 AND candskillid IS NOT NULL)
SELECT {_EVENT}, CAST(candskillid AS VARCHAR) AS pk_value, (SELECT min(snapshot_at) FROM c) AS first_seen_at FROM base
UNION ALL
SELECT DISTINCT {_EVENT}, CAST(candskillid AS VARCHAR), snapshot_at FROM s
WHERE idx = 1 AND candskillid IS NOT NULL AND candskillid NOT IN (SELECT candskillid FROM base)
  AND lastupdateddate > (SELECT max(lastupdateddate) FROM s WHERE idx = 0) - INTERVAL 60 SECOND"""
SNAPSHOT_REFRESH_SQL = f"""
WITH {_COPIES}
SELECT DISTINCT {_EVENT}, CAST(candskillid AS VARCHAR) AS pk_value, snapshot_at FROM s, n
WHERE idx = n.last AND candskillid IS NOT NULL"""
DETECT_FACT_INSERTS_SQL = f"""
SELECT 'activity_fact' AS target_table, 'I' AS change_type, CAST(activityeventkey AS VARCHAR) AS row_pk,
       actdatetime AS source_lastupdateddate, 'I' AS cdcstatus_observed, TIMESTAMP '2025-03-14 00:00:00' AS observed_at,
       {_secs('actdatetime', "TIMESTAMP '2025-03-14 00:00:00'")} AS observation_latency_sec
FROM activity_fact f WHERE activityeventkey IS NOT NULL AND actdatetime > TIMESTAMP '2025-03-13 00:00:00'
  AND activityeventkey NOT IN (SELECT activityeventkey FROM activity_fact
      WHERE landed_at <= TIMESTAMP '2025-03-13 23:00:00' AND activityeventkey IS NOT NULL)"""
