"""Plain-Python replays of the monitor, one poll at a time, to check the Spark jobs against."""

from __future__ import annotations

import datetime as dt

import pandas as pd

FLOOR = dt.datetime(2000, 1, 1)


def _secs(a: pd.Timestamp, b: pd.Timestamp):
    if pd.isna(a) or pd.isna(b):
        return None
    return int(b.floor("s").timestamp()) - int(a.floor("s").timestamp())


def _ts(v):
    return None if pd.isna(v) else pd.Timestamp(v).to_pydatetime()


def replay_copies(pdf: pd.DataFrame) -> list[tuple]:
    """Seed at the first copy, then poll and sweep each later copy, with Python sets as state."""
    times = sorted(pdf["snapshot_at"].dropna().unique())
    copies = {t: pdf[(pdf["snapshot_at"] == t) & pdf["candskillid"].notna()] for t in times}
    first = copies[times[0]]
    seen = set(first["candskillid"].astype("int64"))
    snapshot = set(seen)
    watermark = pd.Timestamp(FLOOR)
    logged: set = set()
    vanished: set = set()
    out = []
    for t in times[1:]:
        rows = copies[t]
        bound = watermark - pd.Timedelta(seconds=60)
        new_keys = set()
        for r in rows.itertuples(index=False):
            k = int(r.candskillid)
            if pd.notna(r.lastupdateddate) and r.lastupdateddate > bound and k not in seen:
                out.append(("I", str(k), _ts(r.lastupdateddate), r.cdcstatus, _ts(t), _secs(r.lastupdateddate, t)))
                new_keys.add(k)
        seen |= new_keys
        flagged = set()
        for r in rows.itertuples(index=False):
            if r.cdcstatus in ("U", "D"):
                flagged.add((r.cdcstatus, int(r.candskillid), _ts(r.lastupdateddate)))
        for flag, k, ts in sorted(flagged, key=str):
            if (flag, k, ts) not in logged:
                logged.add((flag, k, ts))
                out.append((flag, str(k), ts, flag, _ts(t), _secs(pd.Timestamp(ts) if ts else None, t)))
        if rows["lastupdateddate"].notna().any():
            watermark = rows["lastupdateddate"].max()
        present = set(rows["candskillid"].astype("int64"))
        for k in sorted(snapshot - present):
            if k not in vanished:
                vanished.add(k)
                logged.add(("D", k, None))
                out.append(("D", str(k), None, "silent-disappear", _ts(t), None))
        snapshot = present
    return out


def replay_feed(pdf: pd.DataFrame, first: dt.datetime, last: dt.datetime) -> list[tuple]:
    """Hourly polls of the fact feed; the first only seeds."""
    rows = pdf[pdf["activityeventkey"].notna()]
    p0 = pd.Timestamp(first)
    win = pd.Timedelta(hours=24)
    seed = rows[(rows["landed_at"] <= p0) & (rows["actdatetime"] > p0 - win)]
    seen = set(seed["activityeventkey"].astype("int64"))
    out = []
    p = p0 + pd.Timedelta(hours=1)
    while p <= pd.Timestamp(last):
        vis = rows[(rows["landed_at"] <= p) & (rows["actdatetime"] > p - win)]
        new = vis[~vis["activityeventkey"].astype("int64").isin(seen)]
        for r in new.itertuples(index=False):
            out.append(("I", str(int(r.activityeventkey)), _ts(r.actdatetime), "I", _ts(p), _secs(r.actdatetime, p)))
        seen |= set(new["activityeventkey"].astype("int64"))
        p += pd.Timedelta(hours=1)
    return out
