"""MinHash near-duplicate detection with min-max hashing.

A document is the set of its 5-word shingles. Each permutation gives two signature values, the
smallest and the largest permuted shingle, so a signature takes half the hash evaluations, and as the
two are hardly ever the same shingle's luck, estimates vary less. Documents that share a band of
signature values are candidates; each candidate link is confirmed on the full sets.

Documents with equal sets are one class, of which only the smallest document goes on. Each document
is first compared with the smallest one in each of its buckets, which links nearly all groups. Buckets
chained by such comparisons form a family. Only where a family's documents are not all linked yet, the
rest is compared with the family, block by block inside the tasks: just links leave them, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm.common import components, cut_lineage, join_spread, mixed, random_words, slices, table, word_codes

SHINGLE_WORDS = 5
#: Links need this share of common shingles, in percent of all shingles of both.
PERCENT = 75
#: Permutations; each gives two values, and two permutations make a band of four. A pair at 75 % shares
#: a band with probability 1 - (1 - 0.75 ** 4) ** 36, all but one in a million.
PERMUTATIONS = 72

#: Documents in a block, and shingles that are compared at once.
_BLOCK = 512
_COLUMNS = 8_192

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False
_PARTS = random_words(41, SHINGLE_WORDS)
_PERMUTE = random_words(42, PERMUTATIONS)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; fewer words than a shingle count as one."""
    out: list[np.ndarray] = []
    encoded = [(text or "").encode("utf-8", "replace").translate(_FOLD) + b"\n" for text in texts]
    for a, b in slices(np.array([len(text) for text in encoded]), 500_000):
        data = np.frombuffer(b"".join(encoded[a:b]), np.uint8)
        words, start, _ = word_codes(data, _WORD[data])
        cuts = np.searchsorted(start, np.cumsum([0, *map(len, encoded[a:b])]))
        padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
        codes = mixed(sum(padded[k : k + len(words)] * _PARTS[k] for k in range(SHINGLE_WORDS))) if len(words) else words
        for first, end in zip(cuts, cuts[1:], strict=False):
            if end - first >= SHINGLE_WORDS:
                out.append(np.unique(codes[first : end - SHINGLE_WORDS + 1]))
            elif end > first:
                whole = (words[first:end] * _PARTS[: end - first]).sum(keepdims=True) + np.uint64(end - first)
                out.append(mixed(whole))
            else:
                out.append(words[:0])
    return out


def _bands(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a set: one per band of two permutations' smallest and largest values."""
    least, most = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 4_096):
        permuted = np.multiply.outer(_PERMUTE, shingles[at : at + 4_096])
        np.minimum(least, permuted.min(1), out=least)
        np.maximum(most, permuted.max(1), out=most)
    half = PERMUTATIONS // 2
    band = least[:half] * _PARTS[0] + most[:half] * _PARTS[1] + least[half:] * _PARTS[2] + most[half:] * _PARTS[3]
    return mixed(band + np.arange(half, dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1).to_pylist())
        sums = np.array([[s.sum(), mixed(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        filled = [i for i, s in enumerate(sets) if len(s)]
        bands = np.concatenate([_bands(sets[i]) for i in filled]) if filled else np.empty(0, np.uint64)
        size = np.zeros(len(sets) + 1, np.int32)
        size[np.array(filled, np.int64) + 1] = PERMUTATIONS // 2
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.cumsum(size, dtype=np.int32)), pa.array(bands.view(np.int64))),
            ],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 1_000):
            part = batch.slice(a, 1_000)
            sets = shingle_sets(part.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) whose full sets are similar enough."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    common = F.size(F.array_intersect("left", "right"))
    counts = pairs.groupBy("a").agg(F.count("*").alias("n"))
    compared = join_spread(pairs, left, counts, ["a"], "b", pairs.count()).join(right, "b")
    compared = compared.select("a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("either"))
    return compared.where(F.col("common") * 100 >= F.col("either") * percent).select("a", "b")


def _compare_blocks(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links between the two sides of a pair of blocks, one for each document and other component."""
        side, doc, component = (table.column(name).to_numpy() for name in ("side", "doc_id", "component"))
        column = table.column("shingles").combine_chunks()
        size = column.value_lengths().to_numpy().astype(np.int64)
        shingles, owner = column.flatten().to_numpy(), np.repeat(np.arange(len(doc)), size)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        number = np.cumsum(np.r_[True, shingles[1:] != shingles[:-1]]) - 1
        row = np.empty(len(doc), np.int64)
        sides = [np.flatnonzero(side == k) for k in (0, 1)]
        for rows in sides:
            row[rows] = np.arange(len(rows))
        common = np.zeros([len(rows) for rows in sides], np.float32)
        edges = np.searchsorted(number, np.arange(0, number[-1] + 1 + _COLUMNS, _COLUMNS))
        for a, b in zip(edges, edges[1:], strict=False):
            flags = [np.zeros((len(rows), _COLUMNS), np.float32) for rows in sides]
            for k in (0, 1):
                mine = np.flatnonzero(side[owner[a:b]] == k) + a
                flags[k][row[owner[mine]], number[mine] % _COLUMNS] = 1
            common += flags[0] @ flags[1].T
        either = size[sides[0]][:, None] + size[sides[1]][None, :] - common
        x, y = np.nonzero((common * 100 >= either * percent) & (component[sides[0]][:, None] != component[sides[1]][None, :]))
        x, y = sides[0][x], sides[1][y]
        _, one = np.unique(np.column_stack([x, component[y]]), axis=0, return_index=True) if len(x) else (x, x)
        return pa.table({"a": doc[x[one]], "b": doc[y[one]]})

    return compare


def _link_rest(tried: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that the compared pairs `tried` missed: between documents of a family in different `groups`."""
    families = components(tried).toDF("doc_id", "family")
    placed = cut_lineage(families.join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    parts = placed.groupBy("family", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"), F.count("*").alias("split_in")
    ).where("split_in > 1 and n > 2")
    blocks = lambda rows: F.ceil(rows / F.lit(_BLOCK)).cast("int")
    rows = join_spread(placed, split, split, ["family"], "doc_id", placed.count()).withColumns({"lefts": blocks(F.col("n") - F.col("most")), "rights": blocks(F.col("n"))})
    mine = lambda count: F.pmod(F.hash("doc_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = rows.where("component <> main").select("family", "doc_id", "component", F.lit(0).alias("side"), mine("lefts").alias("l"), every("rights").alias("r"))
    right = rows.select("family", "doc_id", "component", F.lit(1).alias("side"), mine("rights").alias("r"), every("lefts").alias("l"))
    pairs = left.unionByName(right).join(sets, "doc_id")
    return pairs.groupBy("family", "l", "r").applyInArrow(_compare_blocks(percent), "a long, b long")


def link_near_copies(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of near copies of each document (doc_id, text): one row per input row.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself included) and
    kept (whether that is itself). Words are runs of anything but ASCII white space, with A-Z in lower
    case. A text with one to four words has them as its only shingle; a null or blank one has none and
    links with nothing. Rows with equal doc_id count as one document; its row repeats. A null doc_id
    links with nothing and has a null component_id.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = cut_lineage(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"))
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    same, total = ["n_shingles", "sum_a", "sum_b"], filled.count()
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    members = join_spread(filled.select("doc_id", *same), classes, classes, same, "doc_id", total).select("doc_id", "first")
    heads = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = join_spread(buckets, shared, shared, ["bucket"], "doc_id", total * PERMUTATIONS // 2)
    tried = cut_lineage(met.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct())
    involved = tried.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = cut_lineage(sets.mapInArrow(_sets, "doc_id long, shingles array<long>"))
    # stars of the groups found so far stand in for their links, so that the last search takes few passes
    stars = components(_confirmed(tried, sets, percent))
    links = stars.toDF("a", "b").union(_link_rest(tried, stars, sets, percent)).union(members.where("doc_id <> first"))
    groups = components(links).withColumnRenamed("node", "doc_id")
    found = sketch.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_near_copies(table(spark, folder, "documents"))
