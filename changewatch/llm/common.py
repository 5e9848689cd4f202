"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The rows of `frame`, stored in the session's checkpoint folder.

    A local session without such a folder gets a temporary one. A cluster has to name a shared
    folder in `spark.checkpoint.dir`, because executors cannot read each other's disks.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return frame.checkpoint()


def join_spread(rows: DataFrame, lookup: DataFrame, counts: DataFrame, on: list[str], by: str, total: int) -> DataFrame:
    """`rows` with what `lookup` holds for their key `on`; frequent keys are dealt over several tasks.

    `lookup` has one row for each key, and `counts` tells in `n` how many of the `total` rows have it. A key
    with more than a task's fair share of them is split by a hash of `by`, and its lookup row goes to each
    part. Such keys are fewer than tasks, which bounds their broadcast. Rows that `lookup` lacks are left out.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.floor(F.col("n") * tasks / max(total, 1)).cast("int") + 1
    frequent = F.broadcast(counts.select(*on, parts.alias("parts")).where("parts > 1"))
    count = F.coalesce("parts", F.lit(1))
    dealt = rows.join(frequent, on, "left").withColumn("part", F.pmod(F.xxhash64(by), count).cast("int"))
    copied = lookup.join(frequent, on, "left").withColumn("part", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.drop("parts").join(copied.drop("parts"), [*on, "part"]).drop("part")


#: Links that a task of a pass of `components` takes.
_EDGES = 200_000


def components(links: DataFrame) -> DataFrame:
    """The connected components of undirected `links` (a, b): one row (node, component) per node.

    `component` is the smallest node that can be reached. Every pass replaces each node's links by
    links to its smallest neighbour (larger neighbours first, then smaller ones), which halves
    paths and never gathers a node's neighbours in one place. It ends when each node's only link
    leads to the root of a star. Links with a null end are ignored. As the links dwindle, so do the
    tasks of a pass, each of which takes about `_EDGES` of them.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        total = edges.count()
        tasks = total // _EDGES + 1
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count_if(F.col("b") > F.col("a")).alias("n")).coalesce(tasks)
        large = join_spread(both.where("b > a"), least.drop("n"), least, ["a"], "b", total).select(F.col("b").alias("a"), F.col("root").alias("b")).coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n")).coalesce(tasks)
        small = join_spread(large, least.drop("n"), least, ["a"], "b", total).where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        after = cut_lineage(small.coalesce(tasks).union(least.select("a", F.col("root").alias("b"))).distinct().coalesce(tasks))
        ends = after.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into"))
        ends = ends.union(after.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
        edges = after
        if ends.where("out + into > 1 and out > 0").isEmpty():
            break
    roots = edges.select("b").distinct()
    return edges.toDF("node", "component").union(roots.select(F.col("b"), F.col("b")))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values, so that their order and each of their bits look random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def random_words(seed: int, count: int) -> np.ndarray:
    """Fixed odd 64-bit numbers."""
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive index ranges whose sizes sum to about `most` at most; one item may exceed it."""
    ends, start, total = [], 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            ends.append((start, i))
            start, total = i, 0
        total += size
    return [*ends, (start, len(sizes))] if len(sizes) else []


_LETTERS = random_words(31, 256)
_STEP = random_words(32, 1)[0]


def word_codes(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the words in `data`, the runs of bytes where `inside` holds: hash, first byte and end of each."""
    start = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    stop = np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1
    if not len(start):
        return np.empty(0, np.uint64), start, stop
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    powers = np.cumprod(np.full(int((stop - start).max()), _STEP, np.uint64))
    codes = _LETTERS[data] * powers[np.minimum(place, len(powers) - 1)]
    codes[~inside] = 0
    return mixed(np.add.reduceat(codes, start)), start, stop
