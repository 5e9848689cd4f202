"""Near copies and close vectors, against comparing all pairs."""

import random
import re

import numpy as np

from changewatch.llm.near_copies import link_near_copies
from changewatch.llm.vectors import link_vectors


def reach(ids, linked):
    """The smallest id that each one reaches."""
    group = {i: i for i in ids}
    while True:
        after = {i: min([group[i], *(group[j] for j in linked[i])]) for i in ids}
        if after == group:
            return group
        group = after


def test_near_copies(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A  b\nc d e", "a b c d f"]
    for _ in range(12):
        base = [word() for _ in range(random.randint(20, 150))]
        for _ in range(8):
            copy = list(base)
            for _ in range(random.randint(0, len(base) // 20 + 1)):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    ids = random.sample(range(1000), len(texts))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = dict(zip(ids, map(shingles, texts)))
    near = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    groups = reach(ids, {i: [j for j in ids if near(sets[i], sets[j])] for i in ids})
    rows = [*zip(ids, texts), (ids[20], texts[20])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as component")
    got = link_near_copies(frame).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), groups[row.doc_id], groups[row.doc_id] == row.doc_id)


def test_close_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(25, 32))
    rows = [centre + draw.normal(size=32) * draw.uniform(0, 0.45) for centre in centres for _ in range(8)]
    rows = [(row * draw.uniform(0.1, 9)).astype(np.float32).tolist() for row in rows]
    rows += [rows[3], rows[3], rows[9], None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [1.0, 2.0]]
    ids = draw.permutation(len(rows)).tolist()
    valid = {i: np.array(row, np.float64) for i, row in zip(ids, rows) if row and None not in row and np.isfinite(row).all() and any(row)}
    near = lambda a, b: len(a) == len(b) and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
    linked = {i: [j for j in valid if j != i and i in valid and near(valid[i], valid[j])] for i in ids}
    groups = reach(ids, linked)
    frame = spark.createDataFrame(list(zip(ids, rows)), "vec_id long, embedding array<float>")
    got = link_vectors(frame).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_links, row.component_id, row.kept) == (len(linked[row.vec_id]), groups[row.vec_id], groups[row.vec_id] == row.vec_id)


def test_empty_tables(spark):
    assert link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
