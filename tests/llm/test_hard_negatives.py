"""Hard negatives, against scoring every pair of rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from changewatch.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, is_anchor, scale=256):
    """All results for rows with equal vec_id counted once, by the smallest label."""
    valid = {}
    for number, vector, label in sorted((row for row in rows if row[0] is not None and row[2] is not None), key=lambda row: (row[0], row[2])):
        if vector and all(x is not None and math.isfinite(x) and abs(x) * scale < 2**20 for x in vector):
            valid.setdefault(number, (label, [math.floor(scale * float(np.float32(x))) for x in vector]))
    for anchor in filter(is_anchor, valid):
        label, mine = valid[anchor]
        scored = sorted((-sum(x * y for x, y in zip(mine, other)), number, kind) for number, (kind, other) in valid.items() if number != anchor and len(other) == len(mine))
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            hard = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            yield from ((anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(hard[:3], 1))


def check(spark, rows, is_anchor, condition):
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS size", "0 AS side", "-1 AS is_anchor").repartition(5)
    got = sorted(map(tuple, mine_hard_negatives(frame, condition).collect()))
    assert got == sorted(plain(rows, is_anchor))
    return got


def test_groups_copies_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 70))
    rows = [(int(i), (centres[i % 12] + draw.normal(size=70) * draw.uniform(0, 1)).tolist(), int(draw.integers(4))) for i in draw.permutation(900)]
    rows += [(1_000 + i, rows[0][1], i % 2) for i in range(300)]  # ties
    rows += [rows[5], rows[5], (rows[6][0], rows[7][1], 9), (None, rows[0][1], 1), (2_000, None, 1), (2_001, [], 1), (2_002, rows[0][1], None)]
    rows += [(2_003, [math.nan] * 70, 1), (2_004, [1.0] * 69 + [None], 1), (2_005, [math.inf] * 70, 1), (2_006, [1e6] * 70, 1), (2_010, [0.0] * 70, 1), (2_007, [1.0] * 3, 1), (2_008, [2.0] * 3, 1), (2_020, [1.5] * 3, 2)]
    assert len(check(spark, rows, lambda i: i % 10 == 0, F.col("vec_id") % 10 == 0)) > 500


def test_few_rows(spark):
    assert check(spark, [], lambda i: True, F.lit(True)) == []
    assert check(spark, [(1, [1.0], 1), (2, [1.0], 2)], lambda i: True, F.lit(True)) == []
    opposite = [(1, [1.0, 0.0], 1), (2, [-1.0, 0.0], 1), (3, [-0.7, 0.0], 2), (4, [0.0, 1.0], 2)]
    check(spark, opposite, lambda i: True, F.lit(True))
