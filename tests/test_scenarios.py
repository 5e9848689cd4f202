"""Hand-worked cases: time arithmetic, keys, fingerprints, and a seed-poll-sweep scenario."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changewatch import TableSpec
from changewatch.functions import fractional_seconds_between, key_text, ts_lit, whole_seconds_between
from changewatch.functions.hashing import row_fingerprint
from changewatch.plans import monitor
from changewatch.plans.state import StateStore


def test_seconds_count_boundaries_crossed(spark):
    row = spark.range(1).select(
        whole_seconds_between(ts_lit("2024-01-01 00:00:00.9"), ts_lit("2024-01-01 00:00:01.1")).alias("w"),
        fractional_seconds_between(ts_lit("2024-01-01 00:00:00"), ts_lit("2024-01-01 00:10:00.5")).alias("f"),
    ).first()
    assert row.w == 1
    assert row.f == pytest.approx(600.5)


def test_key_text_is_plain_digits_and_rejects_floats(spark):
    df = spark.createDataFrame([(12345678901, -7)], "a long, b int")
    row = df.select(key_text("a", T.LongType()), key_text("b", T.IntegerType())).first()
    assert tuple(row) == ("12345678901", "-7")
    with pytest.raises(TypeError):
        key_text("a", T.DoubleType())


def test_fingerprint_tells_null_from_empty(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, "", 0), (3, None, None), (4, "a|b", 1), (5, "a", None)],
        "k int, s string, n int",
    )
    h = {r.k: r.h for r in df.select("k", row_fingerprint(df, ["s", "n"]).alias("h")).collect()}
    assert h[1] == h[3]
    assert len({h[1], h[2], h[4], h[5]}) == 4


# The rows below are made up for the test: three versions of one flagged table.
SPEC = TableSpec("t", key="id", ts_col="lastupdateddate", status_col="cdcstatus", soft_deletes=True, sweep=True)
A = [(1, "09:00:00", "I"), (2, "09:30:00", "U"), (3, "09:40:00", "I"), (4, "09:50:00", "I")]
B = [
    (1, "09:00:00", "I"), (2, "10:00:00", "U"), (3, "10:00:00", "D"), (5, "10:00:00", "I"),
    (6, "10:00:00", "U"), (7, "09:49:00", "I"), (8, "09:49:01", "I"),
]
C = B + [(4, "10:05:30", "I")]


def _version(spark, rows):
    data = [(k, dt.datetime.fromisoformat(f"2024-01-01 {t}"), s) for k, t, s in rows]
    return spark.createDataFrame(data, "id long, lastupdateddate timestamp_ntz, cdcstatus string")


def _at(hhmm):
    return dt.datetime.fromisoformat(f"2024-01-01 {hhmm}:00")


def test_flagged_table_scenario(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    a, b, c = (_version(spark, v) for v in (A, B, C))
    monitor.seed(store, {"t": a}, [SPEC], _at("10:00"))
    got = {}
    for t, src, job in [
        ("10:01", a, monitor.poll_cycle),
        ("10:02", a, monitor.poll_cycle),
        ("10:03", b, monitor.poll_cycle),
        ("10:04", b, monitor.poll_cycle),
        ("10:05", b, monitor.delete_sweep),
        ("10:06", c, monitor.poll_cycle),
    ]:
        ev = job(store, {"t": src}, [SPEC], _at(t))
        got[t] = sorted((r.change_type, r.row_pk, r.observation_latency_sec) for r in ev.collect())
    assert got["10:01"] == [("U", "2", 1860)]
    assert got["10:02"] == []
    assert got["10:03"] == sorted(
        [("I", "5", 180), ("I", "6", 180), ("I", "8", 839), ("U", "2", 180), ("U", "6", 180), ("D", "3", 180)]
    )
    assert got["10:04"] == []
    assert got["10:05"] == [("D", "4", None)]
    assert got["10:06"] == []
    hb = {r.observed_at: r for r in store.read("heartbeat_log").collect()}
    first = hb[_at("10:01")]
    assert (first.row_count, first.cdc_i_count, first.cdc_u_count, first.cdc_d_count, first.staleness_sec) == (4, 3, 1, 0, 660)
    last = hb[_at("10:06")]
    assert (last.row_count, last.cdc_i_count, last.staleness_sec) == (8, 5, 30)
    runs = store.read("run_log").filter(F.col("finished_at").isNotNull())
    flags = {r.started_at: r.possible_missed_window for r in runs.filter(F.col("task_kind") == "heartbeat_and_changes").collect()}
    assert sorted(flags.values()) == [False, False, False, False, True]


# Made-up fact rows: one poll at 2024-01-02 12:00:00 with key 10 already seen.
FACTS = [
    (10, "2024-01-02 11:00:00"),
    (11, "2024-01-01 12:00:00"),
    (12, "2024-01-01 12:00:01"),
    (13, "2024-01-02 11:30:00"),
    (13, "2024-01-02 11:45:00"),
    (14, "2024-01-02 13:00:00"),
    (None, "2024-01-02 11:00:00"),
]


def test_fact_table_scenario(spark, tmp_path):
    spec = TableSpec("f", key="k", ts_col="act")
    rows = [(k, dt.datetime.fromisoformat(t)) for k, t in FACTS]
    df = spark.createDataFrame(rows, "k long, act timestamp_ntz")
    store = StateStore(spark, str(tmp_path / "state"))
    seen_only = spark.createDataFrame([(10, dt.datetime(2024, 1, 2, 11))], "k long, act timestamp_ntz")
    monitor.seed(store, {"f": seen_only}, [spec], dt.datetime(2024, 1, 2, 11, 30))
    ev = monitor.poll_cycle(store, {"f": df}, [spec], dt.datetime(2024, 1, 2, 12))
    got = sorted((r.row_pk, r.observation_latency_sec, r.cdcstatus_observed) for r in ev.collect())
    assert got == [("12", 86399, "I"), ("13", 900, "I"), ("13", 1800, "I"), ("14", -3600, "I")]
    hb = store.read("heartbeat_log").first()
    assert (hb.row_count, hb.cdc_i_count, hb.staleness_sec) == (7, None, -3600)
