"""Suffix arrays and the removal of repeated strings, against brute force."""

import random

import numpy as np
import pytest

from changewatch.llm.repeats import remove_repeats
from changewatch.llm.suffixes import common_prefixes, suffix_order


@pytest.mark.parametrize("letters", [2, 5, 1])
def test_suffix_order_and_prefixes(letters):
    random.seed(letters)
    tokens = np.array([random.randrange(letters) for _ in range(400)], np.uint8)
    depth = 20
    cut = [tuple(tokens[i : i + depth]) for i in range(len(tokens))]
    order, rank = suffix_order(tokens, depth)
    assert order.tolist() == sorted(range(len(tokens)), key=lambda i: (cut[i], i))
    shared = common_prefixes(tokens, order, rank, depth, lanes=7)
    for k in range(1, len(order)):
        a, b = cut[order[k - 1]], cut[order[k]]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == same


def brute(rows, length):
    """doc_id -> (bytes, removed, spans, kept), by looking every string up in all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted({(d, t) for d, t in rows if d is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("hot_in_batch, hot", [(64, 8192), (1, 1), (64, 2)])
def test_removes_what_starts_earlier(spark, hot_in_batch, hot):
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(2, 7)))
    passage = [" ".join(word() for _ in range(n)) for n in (18, 30, 60, 200)]
    texts = []
    for _ in range(120):
        parts = [" ".join(word() for _ in range(random.randint(0, 40)))]
        for _ in range(random.randint(0, 3)):
            picked = random.choice(passage)
            start = random.randint(0, 40)
            parts += [picked[start:], " ".join(word() for _ in range(random.randint(0, 30)))]
        texts.append(" ".join(parts))
    texts += [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, texts[0], texts[0], "y" * 99, passage[3] * 3]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)] + [(5000, texts[3]), (5000, texts[3]), (None, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeats(frame, 100, hot_in_batch, hot).collect()
    assert len(got) == len(rows)
    expected = brute(rows, 100)
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id], row.doc_id


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
