"""Backtest of incremental against full refresh of replicas, over the stored copies of their sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.time import ts_lit
from changewatch.operators.watching import KEY


#: Rows of the copies that one task compares, about.
TASK_ROWS = 250_000


def refresh_backtest(rows: DataFrame, events: DataFrame, start: dt.datetime) -> DataFrame:
    """What each refresh after the copy at ``start`` writes, and the keys that incremental refresh leaves wrong.

    ``rows`` are ``src`` rows of all copies and ``events`` the changes logged from them. A replica starts as the copy
    at ``start``; later, each key with an event is replaced by what the copy holds for it. A key is wrong while its rows
    differ in number, source time or status; NULL equals NULL. Copies without rows of a table are skipped for it.

    A key is looked at where a copy holds it and where it has events. From the copy after that to the next such place
    the source has no rows of it, so wrong keys are counted by where they begin and end. Keys are dealt over as many tasks as
    there are rows for, so that a task's memory does not grow with the copies.
    """
    in_order = Window.partitionBy("target_table").orderBy("snapshot_at")
    copies = rows.groupBy("target_table", "snapshot_at").agg(F.count("*").alias("full_rows")).withColumn("place", F.row_number().over(in_order))
    places = copies.select("target_table", "snapshot_at", "place")

    line = ["source_ts", "cdc_status"]
    held = rows.filter(F.col("row_pk").isNotNull()).groupBy(*KEY, "snapshot_at", *line).agg(F.count("*").alias("n"))
    held = held.withColumn("refreshed", F.col("snapshot_at") == ts_lit(start))
    changed = events.select(*KEY, F.col("observed_at").alias("snapshot_at")).distinct()
    changed = changed.select("*", *(F.lit(None).alias(name) for name in line), F.lit(0).alias("n"), F.lit(True).alias("refreshed"))
    cells = held.union(changed).join(places, ["target_table", "snapshot_at"]).repartition(1 + rows.count() // TASK_ROWS, *KEY)
    content = F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct(*line, "n"))))
    cells = cells.groupBy(*KEY, "place").agg(content.alias("content"), F.sum("n").alias("key_rows"), F.max("refreshed").alias("refreshed"))

    by_key = Window.partitionBy(*KEY).orderBy("place")
    replica = F.last(F.when(F.col("refreshed"), F.col("content")), ignorenulls=True).over(by_key)
    cells = cells.withColumns({"replica": F.coalesce(replica, F.slice("content", 1, 0)), "following": F.lead("place").over(by_key)})
    wrong = (F.col("content") != F.col("replica")).cast("int")
    gone = F.coalesce(F.col("following") > F.col("place") + 1, F.lit(True)) & (F.size("replica") > 0)
    written = F.when(F.col("refreshed"), F.col("key_rows")).otherwise(0)
    step = lambda place, by, rows: F.struct(place.alias("place"), by.alias("step"), rows.cast("bigint").alias("written"))
    steps = cells.select("target_table", F.inline(F.array(
        step(F.col("place"), wrong, written),
        step(F.col("place") + 1, gone.cast("int") - wrong, F.lit(0)),
        step(F.col("following"), -gone.cast("int"), F.lit(0)),
    )))
    sums = steps.groupBy("target_table", "place").agg(F.sum("step").alias("step"), F.sum("written").alias("incremental_rows"))
    so_far = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("target_table").orderBy("place"))
    return copies.join(sums, ["target_table", "place"], "left").withColumn("wrong_keys", so_far).filter(F.col("snapshot_at") > ts_lit(start)).select(
        "target_table", F.col("snapshot_at").alias("copied_at"), "full_rows", F.coalesce("incremental_rows", F.lit(0)).alias("incremental_rows"), "wrong_keys"
    )
