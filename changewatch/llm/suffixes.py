"""Suffix arrays in numpy, as deep as a task needs them."""

from __future__ import annotations

import numpy as np


def suffix_order(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in the order of their suffixes, compared by up to `depth` tokens; each position's rank.

    Refinement after Larsson and Sadakane: a suffix's rank is where its group of equal beginnings
    starts in the order. Each pass compares the members of a group by the ranks that stand further on,
    which multiplies the compared length, and leaves groups of one alone. Equal suffixes share a rank and
    keep the order of their positions.
    """
    count = len(tokens)
    if not count:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = (int(tokens.max()) + 1).bit_length()
    known = max(1, min(62 // bits, depth))  # so many tokens fit in one number
    padded = np.append(tokens.astype(np.int64) + 1, np.zeros(known, np.int64))
    keys = np.zeros(count, np.int64)
    for k in range(known):
        keys = (keys << bits) | padded[k : k + count]
    order = np.argsort(keys, kind="stable")
    rank = np.zeros(count + 1, np.int64)  # the last one stands for the end, before all others
    rank[order] = _group_starts(keys[order]) + 1
    active = order
    while known < depth:
        sizes = np.bincount(rank[active], minlength=count + 2)
        active = active[sizes[rank[active]] > 1]
        if not len(active):
            break
        step = min(known, depth - known)
        keys = rank[active] * (count + 1) + rank[np.minimum(active + step, count)]
        by = np.argsort(keys, kind="stable")
        active, keys = active[by], keys[by]
        group = keys // (count + 1)
        starts = _group_starts(keys)
        rank[active] = group + starts - starts[_group_starts(group)]
        known += step
    return np.argsort(rank[:count], kind="stable"), rank[:count]


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each element of sorted values, the index of the first equal one."""
    new = np.r_[True, values[1:] != values[:-1]]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def common_prefixes(tokens: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int, lanes: int = 64) -> np.ndarray:
    """How many tokens, up to `most`, each suffix in `order` shares with the one before it.

    Kasai's rule: the suffix one position on shares at least one token less. The positions are cut into
    stretches of `lanes` length, and all stretches advance together. Suffixes of equal rank share `most`
    tokens, the depth of the order; the rule does not reach past them, as what follows is not in order.
    """
    count = len(tokens)
    before = np.full(count, count, np.int64)
    before[order[1:]] = order[:-1]
    equal = np.zeros(count, bool)
    equal[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    padded = np.append(tokens, [-1, -2]).astype(np.int64)
    shared = np.zeros(count, np.int64)
    place = np.arange(0, count, lanes)
    length = np.zeros(len(place), np.int64)
    for _ in range(lanes):
        inside = place < count
        place, length = place[inside], np.maximum(length[inside] - 1, 0)
        other = before[place]
        length[(other >= count) | equal[place]] = 0
        going = np.flatnonzero((other < count) & ~equal[place])
        while len(going):
            a, b = place[going] + length[going], other[going] + length[going]
            same = padded[np.minimum(a, count)] == padded[np.where(b < count, b, count + 1)]
            going = going[same]
            length[going] += 1
            going = going[length[going] < most]
        shared[place] = np.where(equal[place], np.minimum(most, count - np.maximum(place, other)), length)
        place = place + 1
    return shared[order]
