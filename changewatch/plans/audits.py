"""Audit plans over the sources of a data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.operators import audit
from changewatch.plans.detection import feed, flagged
from changewatch.sources.catalog import FACT_FEED, FLAGGED_CONTENT, FLAGGED_SOURCE
from changewatch.sources.scan import normalize

FACT_KEYS = ["activityeventkey", "actid"]


def key_profile_report(spark, data_dir):
    """Rows, NULL keys, distinct keys, surplus rows and uniqueness of each candidate fact key."""
    return audit.key_profile(feed(spark, data_dir), FACT_KEYS)


def key_inversion_rate_report(spark, data_dir):
    """Share of time-adjacent fact rows whose candidate key decreases."""
    return audit.key_inversion_rate(feed(spark, data_dir), FACT_KEYS, FACT_FEED.ts_col)


def row_fingerprints_report(spark, data_dir):
    """A NULL-aware content fingerprint of every row of every copy of the flagged source."""
    df, _ = flagged(spark, data_dir)
    return audit.row_fingerprints(df, ["snapshot_at", "candskillid"], FLAGGED_CONTENT)


def content_changes_report(spark, data_dir):
    """Rows whose content changed between consecutive copies while their time did not."""
    df, times = flagged(spark, data_dir)
    index = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "snapshot_at timestamp_ntz, idx int")
    compare = [c for c in FLAGGED_CONTENT if c != FLAGGED_SOURCE.ts_col]
    return audit.content_changes(df, index, "candskillid", "snapshot_at", FLAGGED_SOURCE.ts_col, compare)


def snapshot_drift_report(spark, data_dir, lag_copies=3):
    """Drift of the copy ``lag_copies`` behind the latest, standing for a lagging replica."""
    df, times = flagged(spark, data_dir)
    src = normalize(df, FLAGGED_SOURCE)
    source = src.filter(F.col("snapshot_at") == ts_lit(times[-1]))
    replica = src.filter(F.col("snapshot_at") == ts_lit(times[-1 - lag_copies]))
    return audit.snapshot_drift(source, replica, FLAGGED_SOURCE.name)


def late_fact_misses_report(spark, data_dir):
    """Per landing day, fact rows that landed too late for any hourly poll's window."""
    return audit.late_fact_misses(feed(spark, data_dir), FACT_FEED.ts_col, FACT_FEED.arrival_col)


def fact_key_collisions_report(spark, data_dir):
    """New fact events whose key had already landed, so a seen-key test misses them."""
    return audit.fact_key_collisions(
        feed(spark, data_dir),
        FACT_FEED.key,
        FACT_FEED.arrival_col,
        ["activityeventkey", "actid", "actdatetime", "landed_at"],
    )


def fact_arrival_lateness_report(spark, data_dir):
    """How late fact rows land after their event time, per activity type."""
    return audit.fact_arrival_lateness(feed(spark, data_dir), FACT_FEED.ts_col, FACT_FEED.arrival_col, "acttype")


# SQL statements of the same audits for DuckDB, used by tests.

def _secs(a: str, b: str) -> str:
    return f"CAST(epoch(date_trunc('second', {b})) - epoch(date_trunc('second', {a})) AS BIGINT)"


KEY_PROFILE_SQL = """
SELECT key_column, count(*) AS rows, count(*) FILTER (WHERE k IS NULL) AS null_keys, count(DISTINCT k) AS distinct_keys,
       count(*) - count(*) FILTER (WHERE k IS NULL) - count(DISTINCT k) AS surplus_rows,
       CASE WHEN count(k) > 0 THEN count(DISTINCT k) / count(k) END AS uniqueness_ratio
FROM (SELECT 'activityeventkey' AS key_column, activityeventkey AS k FROM activity_fact
      UNION ALL SELECT 'actid', actid FROM activity_fact) GROUP BY key_column"""
KEY_INVERSION_RATE_SQL = """
WITH r AS (SELECT 'activityeventkey' AS key_column, activityeventkey AS k, actdatetime AS t FROM activity_fact
           WHERE activityeventkey IS NOT NULL AND actdatetime IS NOT NULL
           UNION ALL SELECT 'actid', actid, actdatetime FROM activity_fact WHERE actid IS NOT NULL AND actdatetime IS NOT NULL),
p AS (SELECT key_column, k, t, lag(k) OVER w AS pk, lag(t) OVER w AS pt FROM r
      WINDOW w AS (PARTITION BY key_column ORDER BY t, k))
SELECT key_column, greatest(count(*) - 1, 0) AS pairs, count(*) FILTER (WHERE k < pk AND t > pt) AS inversions,
       CASE WHEN count(*) > 1 THEN (count(*) FILTER (WHERE k < pk AND t > pt)) / (count(*) - 1) END AS inversion_rate
FROM p GROUP BY key_column"""
SNAPSHOT_DRIFT_SQL = f"""
WITH c AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at DESC) AS back
           FROM (SELECT DISTINCT snapshot_at FROM skill_snapshots)),
src AS (SELECT x.* FROM skill_snapshots x JOIN c USING (snapshot_at) WHERE back = 1),
rep AS (SELECT x.* FROM skill_snapshots x JOIN c USING (snapshot_at) WHERE back = 4),
sk AS (SELECT candskillid, max(lastupdateddate) AS ts FROM src WHERE candskillid IS NOT NULL GROUP BY 1),
rk AS (SELECT candskillid, max(lastupdateddate) AS ts FROM rep WHERE candskillid IS NOT NULL GROUP BY 1)
SELECT 'skill_snapshots' AS target_table,
  (SELECT count(*) FROM sk WHERE candskillid NOT IN (SELECT candskillid FROM rk)) AS missing_keys,
  (SELECT count(*) FROM rk WHERE candskillid NOT IN (SELECT candskillid FROM sk)) AS extra_keys,
  (SELECT count(*) FROM sk JOIN rk USING (candskillid) WHERE rk.ts < sk.ts OR (rk.ts IS NULL AND sk.ts IS NOT NULL)) AS stale_keys,
  {_secs('(SELECT max(lastupdateddate) FROM rep)', '(SELECT max(lastupdateddate) FROM src)')} AS max_ts_gap_sec"""
LATE_FACT_MISSES_SQL = """
WITH r AS (SELECT *, CASE WHEN date_trunc('hour', landed_at) = landed_at THEN landed_at
                          ELSE date_trunc('hour', landed_at) + INTERVAL 1 HOUR END AS p FROM activity_fact)
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows_landed,
       count(*) FILTER (WHERE actdatetime IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE actdatetime <= p - INTERVAL 24 HOUR) AS too_late_rows,
       (count(*) FILTER (WHERE actdatetime <= p - INTERVAL 24 HOUR)) / count(*) AS late_share
FROM r GROUP BY 1"""
FACT_ARRIVAL_LATENESS_SQL = f"""
WITH r AS (SELECT lower(trim(acttype)) AS acttype, {_secs('actdatetime', 'landed_at')} AS l
           FROM activity_fact WHERE actdatetime IS NOT NULL)
SELECT acttype, count(*) AS rows, quantile_cont(l, 0.5) AS p50_lateness_sec, quantile_cont(l, 0.95) AS p95_lateness_sec,
       max(l) AS max_lateness_sec, avg(CASE WHEN l > 86400 THEN 1.0 ELSE 0.0 END) AS over_24h_share,
       avg(CASE WHEN l < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM r GROUP BY acttype"""
FACT_KEY_COLLISIONS_SQL = """
WITH f AS (SELECT * FROM activity_fact WHERE activityeventkey IS NOT NULL),
k AS (SELECT activityeventkey, min(landed_at) AS first_landed_at FROM f GROUP BY 1)
SELECT f.activityeventkey, f.actid, f.actdatetime, f.landed_at, k.first_landed_at
FROM f JOIN k USING (activityeventkey)
WHERE f.landed_at > k.first_landed_at
  AND NOT EXISTS (SELECT 1 FROM f e WHERE e.landed_at < f.landed_at
      AND e.activityeventkey = f.activityeventkey AND e.actid IS NOT DISTINCT FROM f.actid
      AND e.actdatetime IS NOT DISTINCT FROM f.actdatetime AND e.acttype IS NOT DISTINCT FROM f.acttype
      AND e.candid IS NOT DISTINCT FROM f.candid AND e.actuser IS NOT DISTINCT FROM f.actuser
      AND e.subject IS NOT DISTINCT FROM f.subject AND e.duration_sec IS NOT DISTINCT FROM f.duration_sec)"""
CONTENT_CHANGES_SQL = """
WITH c AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS idx FROM (SELECT DISTINCT snapshot_at FROM skill_snapshots)),
s AS (SELECT x.*, c.idx FROM skill_snapshots x JOIN c USING (snapshot_at) WHERE candskillid IS NOT NULL),
one AS (SELECT * FROM s WHERE (idx, candskillid) IN (SELECT idx, candskillid FROM s GROUP BY ALL HAVING count(*) = 1))
SELECT b.snapshot_at, b.candskillid, b.lastupdateddate,
       list_filter([CASE WHEN a.candid IS DISTINCT FROM b.candid THEN 'candid' END,
                    CASE WHEN a.cdcstatus IS DISTINCT FROM b.cdcstatus THEN 'cdcstatus' END,
                    CASE WHEN a.skilllevel IS DISTINCT FROM b.skilllevel THEN 'skilllevel' END,
                    CASE WHEN a.skillname IS DISTINCT FROM b.skillname THEN 'skillname' END,
                    CASE WHEN a.skillnote IS DISTINCT FROM b.skillnote THEN 'skillnote' END], lambda x: x IS NOT NULL) AS changed_columns
FROM one a JOIN one b ON b.candskillid = a.candskillid AND b.idx = a.idx + 1
WHERE a.lastupdateddate IS NOT DISTINCT FROM b.lastupdateddate
  AND (a.candid IS DISTINCT FROM b.candid OR a.cdcstatus IS DISTINCT FROM b.cdcstatus OR a.skilllevel IS DISTINCT FROM b.skilllevel
       OR a.skillname IS DISTINCT FROM b.skillname OR a.skillnote IS DISTINCT FROM b.skillnote)"""
