"""Merging the state store's cycles: readers see the same rows before, during and after it."""

import datetime as dt
import os

import pytest

from changewatch import model
from changewatch.plans.state import StateStore, cycle_id

START = dt.datetime(2025, 1, 1)
MINUTE = dt.timedelta(minutes=1)


def fill(spark, store, minutes, commit=lambda k: True):
    """One cycle per minute, each with one change event, heartbeat, watermark and run of table t."""
    for k in minutes:
        at = START + k * MINUTE
        cycle = cycle_id(at, "poll")
        store.write("change_log", spark.createDataFrame([(str(k), "t", "I", str(k), at, "I", at, 0)], model.CHANGE_LOG), cycle)
        store.write("watermark_state", spark.createDataFrame([("t", "ts", at, at)], model.WATERMARK_STATE), cycle)
        store.write_runs(spark.createDataFrame([(str(k), "t", "poll", at, at, "OK", None, 1, False)], model.RUN_LOG), cycle, "1-close")
        if commit(k):
            store.commit(cycle, ["t"], "poll", at)


def seen(store):
    return sorted(int(row.change_id) for row in store.read("change_log").collect()), store.run_ledger().count(), store.watermarks().collect()


def test_readers_see_the_same_rows(spark, tmp_path, monkeypatch):
    store = StateStore(spark, f"{tmp_path}/state")
    fill(spark, store, range(6), lambda k: k != 2)
    before = seen(store)
    assert before[0] == [0, 1, 3, 4, 5]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # a stop at the last moment
        files = store._files
        patch.setattr(store, "_files", lambda path: stop() if "~" in path else files(path))
        with pytest.raises(KeyboardInterrupt):
            store.merge_cycles(START, START + 4 * MINUTE)
    assert seen(store) == before
    reader = store.read("change_log")  # begins before the merge, reads after it
    assert store.merge_cycles(START, START + 4 * MINUTE) == 4
    assert seen(store) == before and reader.count() == 5
    assert store.merge_cycles(START, START + 4 * MINUTE) == 0

    store.commit(cycle_id(START + 2 * MINUTE, "poll"), ["t"], "poll", START)  # its run ends late
    assert seen(store)[0] == [0, 1, 2, 3, 4, 5]
    with pytest.raises(ValueError, match="has been merged"):
        fill(spark, store, [1])
    assert store.drop_merged_cycles() == 4 * 4 - 1 and seen(store)[0] == [0, 1, 2, 3, 4, 5]
    fill(spark, store, [6])
    assert store.merge_cycles(START - MINUTE, START + 60 * MINUTE) == 3
    assert seen(store)[0] == [0, 1, 2, 3, 4, 5, 6] and seen(StateStore(spark, store.root)) == seen(store)


def test_number_of_files_stays_level(spark, tmp_path):
    store = StateStore(spark, f"{tmp_path}/state")
    counts = []
    for hour in range(4):
        fill(spark, store, range(10 * hour, 10 * hour + 10))
        store.merge_cycles(START, START + dt.timedelta(days=1))
        store.drop_merged_cycles()
        counts.append(sum(name.endswith(".parquet") for _, _, names in os.walk(store.root) for name in names))
    assert store.read("change_log").count() == 40 and counts[-1] <= 4 * counts[0] <= 40
