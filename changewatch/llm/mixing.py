"""Mixing sources to target weights with a proportionally fair schedule.

Each source's documents are cut into blocks of equal size. Time runs in slots of one block. Block j of
a source with weight w is released at slot floor(j / w) and due by ceil((j + 1) / w); the released
block with the earliest deadline runs next. Then every source has had less than one block more or
less than its share after each slot.

The schedule is computed for one period, long enough for the smallest weight to have its turn, and repeats
from then on; each block finds its slot by a join. Numbers within a source come from counts of many small
groups of its documents, so no source is ever gathered in one task.
"""

from __future__ import annotations

import heapq
from collections import Counter
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewatch.llm.common import table

#: Slots after which the schedule repeats: at least, and at most. A smaller weight than one in the latter counts as that.
PERIOD, LONGEST_PERIOD = 10_000, 1_000_000
BLOCK_BYTES = 65_536
#: Documents in one numbered group of a source, about.
GROUP_ROWS = 4_096


def schedule(weights: dict[str | None, float], period: int = PERIOD) -> list[tuple[str | None, int, int]]:
    """Earliest deadline first over one period: (source, number of its block in the period, slot).

    After each slot every source has had less than one block more or less than its weight's share. Sources
    without weight are left out.
    """
    sources = sorted((source for source, weight in weights.items() if weight > 0), key=lambda source: (source is None, source or ""))
    if not sources:
        return []
    least = sum(max(weight, 0) for weight in weights.values()) / LONGEST_PERIOD
    exact = [Fraction(max(weights[source], least)) for source in sources]
    scale = max(weight.denominator for weight in exact)  # of floats, all are powers of two
    shares = [int(weight * scale) for weight in exact]
    total = sum(shares)
    later = [(0, i, 0) for i in range(len(sources))]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slots = []
    for slot in range(max(period, -(-total // min(shares)))):
        while later[0][0] <= slot:
            _, i, block = later[0]
            heapq.heappush(ready, (-(-(block + 1) * total // shares[i]), i, block))
            heapq.heapreplace(later, ((block + 1) * total // shares[i], i, block + 1))
        _, i, block = heapq.heappop(ready)
        slots.append((sources[i], block, slot))
    return slots


def balanced_weights(documents: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Target weights that rise with a source's bytes to `power`: small sources get more than their share.

    The result has one number per source; use it where sources are as few as a mixture has.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    return {row.source: row.size**power for row in documents.groupBy("source").agg(size.alias("size")).collect()}


def mix(documents: DataFrame, weights: dict[str | None, float], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All columns of `documents` (doc_id, source, text) plus where each one stands in the mixture.

    Added columns: `mix_block` (block within the source), `mix_period` and `mix_slot`. Sorted by
    (mix_period, mix_slot, mix_place), documents follow `weights` at every point, until a source runs
    out; from then on the others share its slots by their weights. Every row is kept once, repeated rows
    too. A source that `weights` lacks, or with weight 0, comes after all others (mix_period null).
    The order within a source is by a hash of doc_id; null is a source like any other. A document
    belongs to the block in which it starts. Existing columns of these names are replaced.
    """
    added = ["mix_block", "mix_period", "mix_slot", "mix_place"]
    documents = documents.drop(*added)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    groups = max(1, -(-documents.count() // GROUP_ROWS))
    key: Column = F.xxhash64("doc_id")
    keyed = documents.withColumns({"mix_size": size, "mix_place": key, "mix_group": F.pmod(F.shiftright(key, 20), F.lit(groups))})
    before = Window.partitionBy("source").orderBy("mix_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source", "mix_group").agg(F.sum("mix_size").alias("mix_sum"))
    offsets = offsets.select("source", "mix_group", F.coalesce(F.sum("mix_sum").over(before), F.lit(0)).alias("mix_offset"))
    within = Window.partitionBy("source", "mix_group").orderBy("mix_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = keyed.withColumn("mix_start", F.coalesce(F.sum("mix_size").over(within), F.lit(0)))
    offsets = offsets.withColumnsRenamed({"source": "mix_source", "mix_group": "mix_of"})
    placed = numbered.join(offsets, numbered.source.eqNullSafe(offsets.mix_source) & (numbered.mix_group == offsets.mix_of))
    placed = placed.withColumn("mix_block", F.floor((F.col("mix_start") + F.col("mix_offset")) / block_bytes))

    turns = schedule(weights)
    counts = Counter(source for source, _, _ in turns)
    spark = documents.sparkSession
    kind = documents.schema["source"].dataType.simpleString()
    shares = spark.createDataFrame([*counts.items()], f"mix_source {kind}, mix_count long")
    slots = spark.createDataFrame(turns, f"mix_source {kind}, mix_j long, mix_slot long")
    placed = placed.drop("mix_source", "mix_of")
    placed = placed.join(F.broadcast(shares), placed.source.eqNullSafe(shares.mix_source), "left").drop("mix_source")
    placed = placed.withColumn("mix_period", F.floor(F.col("mix_block") / F.col("mix_count")))
    turn = placed.source.eqNullSafe(slots.mix_source) & (F.pmod("mix_block", "mix_count") == slots.mix_j)
    return placed.join(F.broadcast(slots), turn, "left").select(*documents.columns, *added)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    documents = table(spark, folder, "documents")
    mixture = mix(documents, balanced_weights(documents))
    return mixture.select("doc_id", "source", "mix_period", "mix_slot", "mix_block", "mix_place")
