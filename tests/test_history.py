"""The stored history of rows: against SQL, copy by copy, and looked up at every copy."""

import pytest
from pyspark.sql import functions as F

from changewatch.plans.history import ROW_HISTORY_SQL, RowHistory, row_history_job
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert_same(rows_of_spark(row_history_job(spark, data_dir)), rows_of_duck(duck(data_dir), ROW_HISTORY_SQL))


def test_copies_taken_in_one_by_one(spark, state_dir, monkeypatch):
    rows = [  # copy, key, text
        (1, 1, "a"), (1, 1, "a"), (1, 2, None), (1, None, "x"), (1, 3, "c"),
        (2, 1, "A"), (2, 2, None), (2, 3, "c"), (2, 3, "d"),
        (3, 1, "a"), (3, 2, None),
        (4, None, "x"),
        (5, 2, None), (5, 1, "a"),
    ]
    at = F.timestamp_add("HOUR", F.col("hour"), F.lit("2025-01-01").cast("timestamp_ntz")).alias("copied_at")
    copies = spark.createDataFrame(rows, "hour int, id long, note string").select(at, "id", "note").cache()
    fields = [copies.schema["id"], copies.schema["note"]]
    history = RowHistory(spark, f"{state_dir}/a", fields, "id")
    assert history.read().isEmpty()
    for hour in range(1, 6):
        so_far = copies.where(F.hour("copied_at") <= hour)
        with monkeypatch.context() as patch:  # a first attempt that stops before it has finished
            patch.setattr(history, "_finish", lambda _: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                history.take_in(so_far, "copied_at")
        history = RowHistory(spark, f"{state_dir}/a", fields, "id")
        assert history.take_in(so_far, "copied_at") == 1
        assert history.take_in(so_far, "copied_at") == 0
    hours = lambda found: {(r.id, r.note, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in found.collect()}
    want = {(1, "a", 1, 2), (1, "A", 2, 3), (1, "a", 3, 4), (1, "a", 5, None), (2, None, 1, 4), (2, None, 5, None), (3, "c", 1, 3), (3, "d", 2, 3)}
    assert hours(history.read()) == want and history.read().count() == len(want)
    whole = RowHistory(spark, f"{state_dir}/b", fields, "id")
    assert whole.take_in(copies, "copied_at") == 5 and hours(whole.read()) == want
    for (time,) in copies.select("copied_at").distinct().collect():
        shown = {(i, note) for hour, i, note in rows if hour == time.hour and i is not None}
        assert sorted(map(tuple, whole.at(time).collect()), key=str) == sorted(shown, key=str)
