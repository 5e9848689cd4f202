"""The tree of conversation beginnings, against walking through every beginning of every conversation."""

import random
import re
from hashlib import sha256

from changewatch.llm.turn_tree import conversation_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    """All nodes of `conversations`, a dict from id to a list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * words
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if len(conversations[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()


def rows_of(conversations):
    return [(conv, place, role, text) for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]


def tree(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS words", "'' AS key").repartition(7)
    found = conversation_tree(turns, ids and spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()), key=str)


def test_branching_conversations(spark):
    # Made-up turns; few different ones, so that many conversations start alike.
    random.seed(8)
    said = [("user", "how are\tyou"), ("user", ""), ("assistant", "fine \x0b thanks, and you?"), ("", "été 日本"), ("user", "how are you"), ("assistant", "x" * 50_000)]
    conversations = {}
    for conv in random.sample(range(-50, 5_000), 700):
        turns = random.choices(said, [5, 1, 1, 1, 1, 1], k=random.randint(0, 7))
        conversations[conv] = [said[0], *turns] if random.random() < 0.6 else turns
    conversations |= dict.fromkeys(range(6_000, 6_400), said[:3])  # copies that fill several slices
    long = random.choices(said[:5], k=300)
    conversations |= {7_000: long, 7_001: long[:250], 7_002: [*long[:299], said[5]]}
    assert tree(spark, rows_of(conversations), conversations) == sorted(plain(conversations), key=str)


def test_nulls_and_equal_turns(spark):
    rows = [(1, 3, None, None), (1, None, "user", "first"), (1, 3, "a", "b"), (1, 3, "a", "b"), (None, 0, "user", "first"), (2, 0, "user", "first")]
    first = ("user", "first")
    whole = {1: [first, ("", ""), ("a", "b"), ("a", "b")], -(2**63): [first], 2: [first]}
    assert tree(spark, rows) == sorted(plain(whole), key=str)


def test_few_conversations(spark):
    assert tree(spark, []) == []
    assert tree(spark, [], [5, 3]) == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,5").hexdigest())]
