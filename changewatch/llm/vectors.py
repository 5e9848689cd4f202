"""Embedding near-duplicates by counting collisions of one-dimensional projections.

Vectors are scaled to length one and projected on many fixed orthogonal directions. Around each query,
a window on every projection takes in most of what is close to it and misses much of the rest. Pairs
that meet in enough windows are verified in double precision. The number of windows is calibrated: a
pair just at the threshold reaches it with all but a millionth of its chance.

Equal vectors are one class, so large groups of copies are compared once. Classes are compared block by
block inside the tasks; only sums of links and each block's connected groups leave them. The count of
compared pairs grows with the square of the classes, at some hundredths of a nanosecond per window.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import components, cut_lineage, join_spread, table

COSINE = 0.9
PROJECTIONS = 32
_BLOCK = 4_096
_STRIPE = 256


def _directions(size: int) -> np.ndarray:
    """Orthogonal unit columns, at most as many as the vectors have components."""
    made, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, min(size, PROJECTIONS))))
    return made


def collisions_needed(windows: int, chance: float, miss: float = 1e-6) -> int:
    """The most collisions that a pair with `chance` for each of `windows` fails to reach with `miss` at most."""
    below = 0.0
    for count in range(windows + 1):
        below += comb(windows, count) * chance**count * (1 - chance) ** (windows - count)
        if below > miss:
            return count
    return windows


def _local_groups(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest index that each of `count` nodes reaches by the links x - y."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[x], root[y])
        after = root.copy()
        for side in (x, y):
            np.minimum.at(after, root[side], least)
            np.minimum.at(after, side, least)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Of each linked vector in a pair of blocks: the smallest one it reaches in them, and its links."""
        order = np.argsort(table.column("vec_id").to_numpy())
        table = table.take(pa.array(order))
        ids, side, copies, alone = (table.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "side", "copies", "alone"))
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        size = vectors.shape[1]
        directions = _directions(size)
        spread = sqrt((2 - 2 * cosine) / size)  # of a projected difference at the threshold
        needed = collisions_needed(directions.shape[1], erf(2 / sqrt(2))) if size >= 16 else 0
        scale = 20 / (2 * spread)  # a half-window has 20 steps; rounding takes one more
        cells = np.floor(vectors @ directions * scale).astype(np.int64).astype(np.uint8).T.copy()
        left = np.flatnonzero(side == 0)
        right = left if alone.any() else np.flatnonzero(side == 1)
        found = []
        for start in range(0, len(left), _STRIPE):
            queries = left[start : start + _STRIPE]
            count = np.zeros((len(queries), len(right)), np.uint8)
            for cell in cells:
                count += (cell[queries][:, None] - cell[right][None, :] + np.uint8(21)) <= 42
            a, b = np.nonzero(count >= needed)
            a, b = queries[a], right[b]
            if alone.any():
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 100_000):
                x, y = a[k : k + 100_000], b[k : k + 100_000]
                near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine
                found.append((x[near], y[near]))
        x, y = (np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in (zip(*found, strict=True) if found else ((), ())))
        links = np.bincount(x, copies[y], minlength=len(ids)) + np.bincount(y, copies[x], minlength=len(ids))
        root, linked = _local_groups(len(ids), x, y), links > 0
        return pa.table({"vec_id": ids[linked], "root": ids[root[linked]], "links": links[linked].astype(np.int64)})

    return compare


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors (vec_id, embedding) with at least this cosine: one row per input row.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by
    links, itself included) and kept (whether that is itself). Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of different length. Rows with
    equal vec_id count as vectors of their own in n_links. Under 16 components, all pairs are verified.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    classes = cut_lineage(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    firsts, counts = classes.withColumnRenamed("vec_id", "first"), classes.withColumnRenamed("copies", "n")
    members = join_spread(valid, firsts, counts, ["embedding"], "vec_id", valid.count()).select("vec_id", "first", "copies")
    blocks = max(1, -(-classes.count() // _BLOCK))
    mine = classes.withColumns({"size": F.size("embedding"), "block": F.pmod(F.hash("vec_id"), F.lit(blocks))})
    sent = mine.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "size", F.least("block", "other").alias("l"), F.greatest("block", "other").alias("r"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), (F.col("block") == F.col("other")).alias("alone"), "vec_id", "copies", "embedding",
    )
    found = cut_lineage(sent.groupBy("size", "l", "r").applyInArrow(_compare(cosine), "vec_id long, root long, links long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    counted = members.join(links, "first", "left").groupBy("vec_id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    groups = components(found.select("vec_id", "root").union(members.select("vec_id", "first")).toDF("a", "b"))
    result = rows.select("vec_id").join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding, whatever its label."""
    return link_vectors(table(spark, folder, "embeddings"))
