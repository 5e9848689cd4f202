"""Audits of watched sources: key quality, hidden edits, drift and what the detectors miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewatch.functions.hashing import row_fingerprint
from changewatch.functions.time import epoch_seconds, shift_seconds, whole_seconds_between


def key_profile(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Per candidate key column: rows, NULL keys, distinct keys, surplus rows, uniqueness ratio."""
    long = None
    for c in key_cols:
        part = df.select(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("_k"))
        long = part if long is None else long.unionByName(part)
    # Distinct values per key column first, with their multiplicity, so the
    # counting shuffle is map-side combined even for a very frequent key.
    per_value = long.groupBy("key_column", "_k").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.groupBy("key_column").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count("_k").alias("distinct_keys"),
    )
    # an empty feed still has a row for each key
    keys = df.sparkSession.createDataFrame([(c,) for c in key_cols], "key_column string")
    agg = F.broadcast(keys).join(agg, "key_column", "left").fillna(0, ["rows", "null_keys", "distinct_keys"])
    non_null = F.col("rows") - F.col("null_keys")
    return agg.select(
        "key_column",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (non_null - F.col("distinct_keys")).cast("bigint").alias("surplus_rows"),
        F.when(non_null > 0, F.col("distinct_keys") / non_null).alias("uniqueness_ratio"),
    )


def key_inversion_rate(df: DataFrame, key_cols: Sequence[str], ts_col: str) -> DataFrame:
    """Share of time-adjacent row pairs whose key decreases, per candidate key column.

    Rows with a NULL key or time are dropped; the rest are ordered by time,
    ties by key, so equal times never invert. Only the smallest and largest key
    of a time can meet another time's, so the rows are first aggregated by time,
    combining map-side. ``lag`` then compares the times within each hour, and
    the pairs between hours come from one row per hour.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("k")) for c in key_cols])
    rows = df.filter(F.col(ts_col).isNotNull()).select(F.col(ts_col).alias("_t"), F.inline(keys)).filter(F.col("k").isNotNull())
    hour = F.floor(epoch_seconds("_t") / 3600).alias("_hour")
    times = rows.groupBy("key_column", hour, "_t").agg(
        F.count(F.lit(1)).alias("_n"), F.min("k").alias("_low"), F.max("k").alias("_high")
    )
    before = F.lag("_high").over(Window.partitionBy("key_column", "_hour").orderBy("_t"))
    hours = times.withColumn("_before", before).groupBy("key_column", "_hour").agg(
        F.sum("_n").alias("_n"),
        F.count_if(F.col("_low") < F.col("_before")).alias("_inv"),
        F.min_by("_low", "_t").alias("_first"),
        F.max_by("_high", "_t").alias("_last"),
    )
    previous = F.lag("_last").over(Window.partitionBy("key_column").orderBy("_hour"))
    edges = hours.withColumn("_edge", F.when(F.col("_first") < previous, 1).otherwise(0))
    agg = edges.groupBy("key_column").agg(F.sum("_n").alias("_n"), F.sum(F.col("_inv") + F.col("_edge")).alias("_inv"))
    names = df.sparkSession.createDataFrame([(c,) for c in key_cols], "key_column string")
    out = names.join(agg, "key_column", "left")
    pairs = F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - 1, F.lit(0))
    inversions = F.coalesce(F.col("_inv"), F.lit(0))
    return out.select(
        "key_column",
        pairs.cast("bigint").alias("pairs"),
        inversions.cast("bigint").alias("inversions"),
        F.when(pairs > 0, inversions / pairs).alias("inversion_rate"),
    )


def row_fingerprints(df: DataFrame, id_cols: Sequence[str], content_cols: Sequence[str]) -> DataFrame:
    """``id_cols`` and ``row_hash``, a NULL-aware SHA-256 of ``content_cols``."""
    return df.select(*id_cols, row_fingerprint(df, content_cols).alias("row_hash"))


def content_changes(
    copies: DataFrame,
    copy_index: DataFrame,
    key: str,
    copy_col: str,
    ts_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Keys whose content changed between consecutive copies while their time did not.

    ``copy_index`` maps each copy time to its position ``idx``. Only keys held
    exactly once in both copies are compared; NULL equals only NULL and strings
    compare exactly. ``changed_columns`` lists the differing columns by name.
    """
    idx = F.broadcast(copy_index.select(F.col("snapshot_at").alias(copy_col), "idx"))
    rows = copies.filter(F.col(key).isNotNull()).join(idx, copy_col)
    single = rows.groupBy("idx", key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(copy_col, ts_col, *compare_cols)).alias("_r"),
    ).filter(F.col("_n") == 1)
    cur = single.select("idx", key, "_r")
    prev = single.select((F.col("idx") + 1).alias("idx"), key, F.col("_r").alias("_p"))
    pair = cur.join(prev, ["idx", key])
    names = sorted(compare_cols)
    diffs = F.array_compact(
        F.array(*[F.when(~F.col("_r")[c].eqNullSafe(F.col("_p")[c]), F.lit(c)) for c in names])
    )
    return (
        pair.filter(F.col("_r")[ts_col].eqNullSafe(F.col("_p")[ts_col]))
        .select(
            F.col("_r")[copy_col].alias(copy_col),
            key,
            F.col("_r")[ts_col].alias(ts_col),
            diffs.alias("changed_columns"),
        )
        .filter(F.size("changed_columns") > 0)
    )


def snapshot_drift(source: DataFrame, replica: DataFrame, table: str) -> DataFrame:
    """Missing, extra and stale keys of a lagging copy, and the gap between maximum times.

    Both sides are ``(row_pk, source_ts)`` rows; a key's time is its greatest,
    and the maximum times are over all rows. One aggregation over the tagged
    union replaces a full outer join.
    """
    tagged = source.select("row_pk", "source_ts", F.lit(1).alias("_side")).unionByName(
        replica.select("row_pk", "source_ts", F.lit(2).alias("_side"))
    )
    per_key = tagged.groupBy("row_pk").agg(
        F.bit_or("_side").alias("_sides"),
        F.max(F.when(F.col("_side") == 1, F.col("source_ts"))).alias("_s"),
        F.max(F.when(F.col("_side") == 2, F.col("source_ts"))).alias("_r"),
    )
    keyed = F.col("row_pk").isNotNull()
    stale = keyed & (F.col("_sides") == 3) & (
        (F.col("_r") < F.col("_s")) | (F.col("_r").isNull() & F.col("_s").isNotNull())
    )
    # The NULL-key group takes part in the maxima only, not in the key counts.
    out = per_key.agg(
        F.count_if(keyed & (F.col("_sides") == 1)).alias("missing_keys"),
        F.count_if(keyed & (F.col("_sides") == 2)).alias("extra_keys"),
        F.count_if(stale).alias("stale_keys"),
        F.max("_s").alias("_smax"),
        F.max("_r").alias("_rmax"),
    )
    return out.select(
        F.lit(table).alias("target_table"),
        "missing_keys",
        "extra_keys",
        "stale_keys",
        whole_seconds_between("_rmax", "_smax").alias("max_ts_gap_sec"),
    )


def first_poll_after(c, period_sec: int = 3600):
    """The first whole period boundary (of ``period_sec`` since 1970) at or after ``c``."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c) if isinstance(c, str) else c)
    period = period_sec * 1_000_000
    boundary = F.ceil(micros / F.lit(float(period))).cast("long") * F.lit(period)
    return F.timestamp_add("MICROSECOND", boundary, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def late_fact_misses(feed: DataFrame, ts_col: str, arrival_col: str, window_hours: int = 24) -> DataFrame:
    """Per landing day: rows landed, rows without a time, rows too late for any hourly poll.

    A row is too late when, at the first whole hour at or after it landed, its
    event time is already outside the trailing ``window_hours``.
    """
    first_poll = first_poll_after(arrival_col)
    too_late = F.col(ts_col) <= shift_seconds(first_poll, -window_hours * 3600)
    agg = feed.groupBy(F.to_date(arrival_col).alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(F.col(ts_col).isNull()).alias("null_time_rows"),
        F.count_if(too_late).alias("too_late_rows"),
    )
    return agg.withColumn("late_share", F.col("too_late_rows") / F.col("rows_landed"))


def fact_key_collisions(feed: DataFrame, key: str, arrival_col: str, out_cols: Sequence[str]) -> DataFrame:
    """Rows landing after their key's first landing that are not re-deliveries of an earlier row.

    A re-delivery has the same content (every column but the landing time) as
    a row landed earlier. Content is grouped exactly; each distinct content's
    first delivery keeps its multiplicity, and is a collision when the key had
    landed before it. All steps are map-side-combined aggregations and one join
    on the key.
    """
    content = [c for c in feed.columns if c != arrival_col]
    rows = feed.filter(F.col(key).isNotNull())
    deliveries = rows.groupBy(*content, arrival_col).agg(F.count(F.lit(1)).alias("_n"))
    first = deliveries.groupBy(*content).agg(
        F.min(F.struct(F.col(arrival_col).alias("at"), F.col("_n").alias("n"))).alias("_first")
    ).select(*content, F.col("_first.at").alias(arrival_col), F.col("_first.n").alias("_n"))
    key_first = rows.groupBy(key).agg(F.min(arrival_col).alias("first_landed_at"))
    hits = first.join(key_first, key).filter(F.col(arrival_col) > F.col("first_landed_at"))
    return hits.select(
        *out_cols, "first_landed_at", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy")
    ).drop("_copy")


def fact_arrival_lateness(feed: DataFrame, ts_col: str, arrival_col: str, type_col: str) -> DataFrame:
    """How late rows land after their event time, per normalized type (trimmed, lower case).

    Rows are counted by lateness first, so a frequent type's percentiles need only its distinct values.
    """
    late = whole_seconds_between(ts_col, arrival_col)
    rows = feed.filter(F.col(ts_col).isNotNull()).select(F.lower(F.trim(F.col(type_col))).alias(type_col), late.alias("_late"))
    counted = rows.groupBy(type_col, "_late").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n")
    agg = counted.groupBy(type_col).agg(
        total.alias("rows"),
        F.percentile("_late", F.array(F.lit(0.5), F.lit(0.95)), F.col("_n")).alias("_q"),
        F.max("_late").alias("max_lateness_sec"),
        (F.sum(F.when(F.col("_late") > 86400, F.col("_n")).otherwise(0)) / total).alias("over_24h_share"),
        (F.sum(F.when(F.col("_late") < 0, F.col("_n")).otherwise(0)) / total).alias("negative_share"),
    )
    return agg.select(
        type_col,
        "rows",
        F.col("_q")[0].cast("double").alias("p50_lateness_sec"),
        F.col("_q")[1].cast("double").alias("p95_lateness_sec"),
        "max_lateness_sec",
        "over_24h_share",
        "negative_share",
    )

