"""The tree of shared conversation beginnings: what prefix caching saves and where conversations branch.

Each node stands for a sequence of turns that at least one conversation starts with. Conversations, as hashes
of their turns, are range-partitioned and sorted, so that each task holds a contiguous slice of the tree. It
peels its slice from the deepest turn upwards: conversations that end at a depth join the nodes that survived
from below, the last turn is stripped, and what has become equal is merged, with all figures added up on the way.

Only nodes on the first and last conversation of a slice can go on in another one. They are at most two per
slice and depth, and one more peel joins them. A beginning or a conversation that a third of all rows share is
just spread over many slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.common import cut_lineage

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "slice int, key binary, parent_key binary"
)
#: What a node that may go on in other slices has besides: words of its last turn, and the conversations that end there.
_OPEN = ", words long, ends string, ends_from long"


def _shared(start: np.ndarray, size: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many turns each of the sorted conversations shares with the one before it."""
    shared = np.zeros(len(size), np.int64)
    most = np.minimum(size, np.append(0, size[:-1]))
    depth, rows = 0, np.flatnonzero(most)
    while len(rows):
        rows = rows[(turns[start[rows] + depth] == turns[start[rows - 1] + depth]).all(1)]
        depth += 1
        shared[rows] = depth
        rows = rows[most[rows] > depth]
    return shared


def _keys(turns: np.ndarray) -> list[bytes]:
    """Names of the nodes on the path of one conversation, from the root on."""
    digest = blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one slice of sorted conversations (conv_id, turns, words)."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ids = table.column("conv_id").to_numpy()
    words = table.column("words").combine_chunks()
    start, words = words.offsets.to_numpy().astype(np.int64), words.flatten().to_numpy()
    start, size = start[:-1] - start[0], np.diff(start)
    turns = table.column("turns").combine_chunks().flatten().to_numpy().reshape(-1, 2)
    shared = _shared(start, size, turns)
    keys = _keys(turns[: size[0]]), _keys(turns[start[-1] :])
    names, part = list(map(str, ids.tolist())), TaskContext.get().partitionId()

    by_size = np.argsort(size, kind="stable")
    deepest = int(size.max())
    bounds = np.searchsorted(size[by_size], np.arange(deepest + 2))
    none = np.zeros(0, np.int64)
    below = {"first": none, "least": none, "n": none, "leaves": none, "saved": none, "open": none.astype(bool)}
    levels = []
    for depth in range(deepest, -1, -1):
        ending = by_size[bounds[depth] : bounds[depth + 1]]
        first = np.concatenate([below["first"], ending])
        order = np.argsort(first, kind="stable")
        first, old = first[order], order < len(below["first"])
        starts = np.flatnonzero(np.append(True, shared[first[1:]] < depth))
        merged = lambda old, new, how=np.add: how.reduceat(np.concatenate([old, np.broadcast_to(new, len(ending))])[order], starts)
        whole = ~below["open"]  # an open child is added to its parent when slices are joined
        node = {"first": first[starts], "least": merged(below["least"], ids[ending], np.minimum), "n": merged(below["n"], 1)}
        node["ended"], node["children"] = merged(0 * below["n"], 1), merged(whole.astype(np.int64), 0)
        node["leaves"], node["saved"] = merged(below["leaves"] * whole, 0), merged(below["saved"] * whole, 0)
        node["words"] = words[start[node["first"]] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64)
        node["open"] = node["first"] == 0
        node["open"][-1] |= size[-1] >= depth
        whole = ~node["open"]
        node["leaves"][whole & (node["children"] == 0)] = 1
        node["saved"] += np.where(whole, (node["n"] - 1) * node["words"], 0)
        if levels:
            levels[-1]["parent"] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(first))))[old]
        levels.append(node)
        below = node
    levels[-1]["parent"] = np.zeros(1, np.int64)

    for depth, node in zip(range(deepest, -1, -1), levels, strict=True):
        above = levels[deepest - depth + 1] if depth else None
        key = lambda place, at: keys[0][at] if place == 0 else keys[1][at]
        ends = [",".join(names[a : a + n]) for a, n in zip(node["first"].tolist(), node["ended"].tolist(), strict=True)]
        is_open = node["open"].tolist()
        firsts = node["first"].tolist()
        parents = node["parent"].tolist()
        up_open, up_first, up_least = (above[name].tolist() for name in ("open", "first", "least")) if above else ([False], [0], [None])
        yield pa.RecordBatch.from_pydict({
            "conv_id": node["least"], "depth": np.full(len(firsts), depth), "parent_conv_id": pa.array([up_least[p] for p in parents], pa.int64()),
            "n_convs": node["n"], "n_children": node["children"], "n_leaves": node["leaves"], "saved_tokens": node["saved"],
            "ends_sha256": pa.array([None if o else sha256(e.encode()).hexdigest() for o, e in zip(is_open, ends, strict=True)], pa.string()),
            "slice": np.full(len(firsts), part, np.int32),
            "key": pa.array([key(f, depth) if o else None for o, f in zip(is_open, firsts, strict=True)], pa.binary()),
            "parent_key": pa.array([key(up_first[p], depth - 1) if up_open[p] else None for p in parents], pa.binary()),
            "words": node["words"], "ends": pa.array([e if o and e else None for o, e in zip(is_open, ends, strict=True)], pa.string()),
            "ends_from": ids[node["first"]],
        })


def _join_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that slices have in common, deepest first and each one's ends in order, as whole nodes."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        for row in batch.to_pylist():
            node = nodes.setdefault(row["key"], row | {"sha": sha256(), "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ended": False})
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
            if row["ends"]:
                node["sha"].update(("," * node["ended"] + row["ends"]).encode())
                node["ended"] = True
    for node in nodes.values():
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["ends_sha256"] = node["sha"].hexdigest()
        if parent := nodes.get(node["parent_key"]):
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent"] = parent
    for node in nodes.values():
        node["parent_conv_id"] = node["parent"]["conv_id"] if "parent" in node else None
    names = [field.split()[0] for field in _NODE.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in _NODE.split(", ")])
    yield pa.RecordBatch.from_pylist([{name: node[name] for name in names} for node in nodes.values()], schema)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, given by `turns` (conv_id, turn, role, text): one row per node.

    Turns stand in the order of `turn` (null first), equal ones in the order of role and a hash of the text.
    A null role or text is empty; rows without conv_id form one conversation, whose id is the smallest long.
    `conversations` (conv_id) may name more of them, which have no turns. Without any conversation there is no node.

    Returns conv_id (the smallest of the conversations that start so), depth (number of turns), parent_conv_id,
    n_convs (conversations that start so), n_children, n_leaves (nodes without children below, or itself),
    saved_tokens (words that need no second reading if each node's last text is read once, summed over the
    node and all below) and ends_sha256 (digest of the ids, in order and joined by commas, that end here).
    """
    number = F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv_id")
    said = turns.select(number, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct(
        "turn", "role", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = said.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(number).distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("said"))
    paths = whole.select("conv_id", F.expr("flatten(transform(said, x -> array(x.a, x.b)))").alias("turns"), F.col("said.words").alias("words"))

    slices = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = cut_lineage(slices.mapInArrow(_peel, _NODE + _OPEN))
    parts = nodes.where("key IS NOT NULL")
    joined = cut_lineage(parts.repartition(1).sortWithinPartitions(F.desc("depth"), "key", "ends_from").mapInArrow(_join_slices, _NODE))
    parents = parts.select("slice", "key").join(joined.select("key", F.col("conv_id").alias("whole_id")), "key").withColumnRenamed("key", "parent_key")
    closed = nodes.where("key IS NULL").join(parents, ["slice", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("whole_id", "parent_conv_id"))
    names = [field.split()[0] for field in _NODE.split(", ")][:8]
    return closed.select(names).union(joined.select(names))
