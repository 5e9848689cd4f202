"""Hard negatives for contrastive training: rows of another label that lie almost as close as the positives.

Scores are inner products of vectors brought to whole numbers. Most pairs never get one. Each vector is turned
by a fixed rotation and stored as a few one-bit codes: the signs of its components, then those of what the code
before left over, each with its alignment (its inner product with what it stands for). For an anchor, cut to
bit planes, counting common bits estimates the score, and the Cauchy-Schwarz inequality on what neither side's
code holds bounds the error without exception. Only pairs whose interval reaches what an anchor still
needs are scored, in integers, so the result is exact.

Anchors meet all rows in blocks, each pair of blocks in one task. A block returns at most a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.llm.common import cut_lineage

#: One-bit codes of a vector, and bits of an anchor's components.
CODES, PLANES = 4, 6
#: Vectors take no part if a component has this size as a whole number; below it, scores fit into 64 bits.
LARGEST = 2**20
#: Most anchors and rows of a block, and those that are compared at once.
_ANCHORS, _ROWS, _STEP = 16_384, 65_536, 512


@lru_cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _bits(signs: np.ndarray) -> np.ndarray:
    """Boolean rows as 64-bit words."""
    packed = np.packbits(signs, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _store_codes(scale: float) -> Callable:
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole numbers, codes and measures (alignments, length of what is left over, length) of vectors of any sizes."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                vectors = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                numbers = np.floor(scale * vectors)
                rest = numbers @ _rotation(size)
                codes, measures = [], []
                for _ in range(CODES):
                    code = rest > 0
                    aligned = np.abs(rest).sum(1) / np.sqrt(size)
                    rest = rest - np.where(code, 1, -1) * (aligned / np.sqrt(size))[:, None]
                    codes.append(_bits(code))
                    measures.append(aligned)
                measures += [np.linalg.norm(rest, axis=1), np.linalg.norm(numbers, axis=1)]
                stored = {"numbers": numbers.astype(np.int32), "codes": np.concatenate(codes, 1), "measures": np.stack(measures, 1).astype(np.float32)}
                columns = [pa.array([row.tobytes() for row in values], pa.binary()) for values in stored.values()]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("vec_id", "label", "size", "is_anchor")), *columns], ["vec_id", "label", "size", "is_anchor", *stored])

    return store


def _first(owner: np.ndarray, score: np.ndarray, number: np.ndarray, most: int) -> np.ndarray:
    """Indices of each owner's best rows: high scores first, ties by the smaller number."""
    order = np.lexsort((number, -score, owner))
    owner = owner[order]
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[: len(owner)]
    rank = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
    return order[rank < most]


class _Rows:
    """The distinct rows of one side of a block."""

    def __init__(self, table: pa.Table) -> None:
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(table), -1)
        self.ids, self.label, self.numbers = table.column("vec_id").to_numpy(), table.column("label").to_numpy(), read("numbers", np.int32)
        self.codes, self.measures = read("codes", np.uint64).reshape(len(table), CODES, -1), read("measures", np.float32)
        self.wanted = table.column("wanted").to_pylist()


def _estimate(planes: np.ndarray, step: np.ndarray, low: np.ndarray, codes: np.ndarray, measures: np.ndarray, size: int) -> np.ndarray:
    """Scores of all anchors with all rows, as far as codes and planes tell, by counting common bits."""
    sums = np.float32(size) * low + step * (np.bitwise_count(planes).sum(2) * (1 << np.arange(PLANES))).sum(1)
    total = np.zeros((len(planes), len(codes)), np.float32)
    both, count = np.empty(total.shape, np.uint64), np.empty(total.shape, np.uint8)
    for k in range(CODES):
        common = np.zeros(total.shape, np.uint32 if size > 1_000 else np.uint16)
        for plane in range(PLANES):
            for word in range(codes.shape[2]):
                np.bitwise_and(planes[:, plane, word, None], codes[None, :, k, word], out=both)
                common += np.left_shift(np.bitwise_count(both, out=count), plane, dtype=common.dtype)
        ones = np.bitwise_count(codes[:, k]).sum(1, dtype=np.float32)
        total += (2 * (low[:, None] * ones + step[:, None] * common) - sums[:, None]) * (measures[:, k] / np.float32(np.sqrt(size)))
    return total


def _search(same: bool, most: int, bounds: Callable) -> Callable:
    def search(table: pa.Table) -> pa.Table:
        """For each anchor and wanted score of one block: its best rows, with the same label or with another one."""
        table = table.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("numbers", "ascending")])
        ids, side = table.column("vec_id").to_numpy(), table.column("side").to_numpy()
        if side.min() == side.max():
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "wanted", "other_id", "score")})
        size = table.column("size")[0].as_py()
        anchors, rows = (
            _Rows(table.take(pa.array(at[np.append(True, ids[at[1:]] != ids[at[:-1]])[: len(at)]])))
            for at in (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        )
        found = []
        by_label = np.argsort(rows.label, kind="stable")
        for label in np.unique(anchors.label) if same else [None]:
            mine = np.flatnonzero(anchors.label == label) if same else np.arange(len(anchors.ids))
            a, b = np.searchsorted(rows.label[by_label], [label, label + 1]) if same else (0, len(rows.ids))
            for k in range(0, len(mine), _STEP):
                found += _compare(anchors, mine[k : k + _STEP], rows, by_label[a:b], size)
        owner, wanted, other, score = (np.concatenate([part[i] for part in found]) if found else np.zeros(0, np.int64) for i in range(4))
        return pa.table({"anchor_id": anchors.ids[owner], "wanted": wanted, "other_id": rows.ids[other], "score": score})

    def _compare(anchors: _Rows, mine: np.ndarray, rows: _Rows, others: np.ndarray, size: int) -> list:
        turned = anchors.numbers[mine] @ _rotation(size)
        low = turned.min(1)
        step = np.maximum(turned.max(1) - low, 1e-9) / (2**PLANES - 1)
        cells = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
        lost = np.linalg.norm(turned - low[:, None] - step[:, None] * cells, axis=1).astype(np.float32)
        planes = np.stack([_bits(cells >> plane & 1) for plane in range(PLANES)], 1)
        long = anchors.measures[mine, -1]

        # One slot for each anchor and wanted score; `need` rises to the worst score that still gets into the slot.
        wanted = np.array([score for i in mine for score in anchors.wanted[i]], np.int64)
        slots = np.array([len(anchors.wanted[i]) for i in mine])
        start = np.append(0, np.cumsum(slots))
        least, greatest = bounds(wanted)
        need = least.copy()
        best = np.zeros((3, 0), np.int64)  # slot, row, score
        edges = [0, *range(_STEP // 8, len(others), _STEP), len(others)]
        for now in (others[a:b] for a, b in zip(edges, edges[1:]) if a < b):
            measures = rows.measures[now]
            about = _estimate(planes, step.astype(np.float32), low.astype(np.float32), rows.codes[now], measures, size)
            error = long[:, None] * (measures[:, -2] + 1e-4 * measures[:, -1]) + lost[:, None] * (measures[:, -1] + measures[:, -2])
            enough = (about + error >= np.minimum.reduceat(need, start[:-1])[:, None]) & (about - error <= np.maximum.reduceat(greatest, start[:-1])[:, None])
            i, j = np.nonzero(enough)
            fit = ((anchors.label[mine[i]] == rows.label[now[j]]) == same) & (anchors.ids[mine[i]] != rows.ids[now[j]])
            i, j = i[fit], now[j[fit]]
            score = np.einsum("ij,ij->i", anchors.numbers[mine[i]], rows.numbers[j], dtype=np.int64)
            slot = np.repeat(start[i], slots[i]) + np.arange(slots[i].sum()) - np.repeat(np.cumsum(slots[i]) - slots[i], slots[i])
            j, score = np.repeat(j, slots[i]), np.repeat(score, slots[i])
            fit = (score >= need[slot]) & (score <= greatest[slot])
            best = np.concatenate([best, [slot[fit], j[fit], score[fit]]], 1)
            best = best[:, _first(best[0], best[2], rows.ids[best[1]], most)]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(need)) == most)
            worst = np.full(len(need), np.iinfo(np.int64).max)
            np.minimum.at(worst, best[0], best[2])
            need[full] = worst[full]
        owner = np.repeat(mine, slots)
        return [(owner[best[0]], wanted[best[0]], best[1], best[2])]

    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, same: bool, most: int, bounds: Callable) -> DataFrame:
    """The `most` best rows for each anchor and wanted score: anchor_id, wanted, other_id, score, rank."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_anchors, n_rows = anchors.count(), rows.count()
    across = n_anchors // _ANCHORS + 1
    down = max(n_rows // _ROWS, min(tasks // across, n_rows // 1_024)) + 1
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumns({"side": F.lit(0), "across": block(across), "down": every(down)})
    right = rows.withColumns({"wanted": F.lit(None).cast("array<long>"), "side": F.lit(1), "across": every(across), "down": block(down)})
    met = left.unionByName(right).groupBy("size", "across", "down")
    found = met.applyInArrow(_search(same, most, bounds), "anchor_id long, wanted long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, nearest: int = 95, farthest: int = 50, scale: float = 256
) -> DataFrame:
    """Hard negatives among `vectors` (vec_id, embedding, label) for the rows where `is_anchor` holds.

    Components become floor(scale * x), and scores are the inner products of those whole numbers. An anchor's
    positives are the `positives` best other rows of its label. The negatives of each positive are the `negatives`
    best rows of other labels whose score is between `farthest` and `nearest` percent of the positive's. Ties go
    to the smaller vec_id. Where there are fewer rows, there are fewer results.

    Rows without vec_id or label and vectors that are null, empty or hold null, non-finite or very large
    components (`LARGEST`) take no part. Vectors of different length are never compared. Of rows with equal vec_id one counts,
    the one with the smallest label.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score, negative_score.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size("embedding").alias("size"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col("embedding").cast("array<double>"))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.col("size") > 0) & fits)
    stored = cut_lineage(rows.mapInArrow(_store_codes(scale), "vec_id long, label long, size int, is_anchor boolean, numbers binary, codes binary, measures binary"))
    anchors, rows = stored.where("is_anchor").drop("is_anchor"), stored.drop("is_anchor")

    anything = lambda wanted: (wanted - 2**62, wanted + 2**62)
    close = _best_rows(anchors.withColumn("wanted", F.array(F.lit(0).cast("long"))), rows, True, positives, anything)
    close = cut_lineage(close.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    between = lambda wanted: (-(-farthest * wanted // 100), nearest * wanted // 100)
    scores = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    hard = _best_rows(anchors.join(scores, "vec_id"), rows, False, negatives, between).withColumnRenamed("wanted", "positive_score")
    return close.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
