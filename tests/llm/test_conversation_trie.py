"""The tree of openings against one kept in dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from acqlens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name_1 string, n_convs string"


def expected(rows, without_turns=()):
    said = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(said):
        for depth in range(len(said[conv_id]) + 1):
            members[said[conv_id][:depth]].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        children[node[:-1]] += [node] if node else []
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[n] for n in below)
        ends = ",".join(str(c) for c in members[node] if said[c] == node)
        out.append(
            (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below), leaves[node],
             saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(out, key=str)


# all turns are made up for the test
@pytest.mark.parametrize("deepest", [1, 8, 21])
def test_tree_matches_dictionaries(spark, deepest):
    pick = random.Random(deepest)
    rows = [
        (conv_id, turn if turn != 2 else None, pick.choice(["user", None, ""]), pick.choice(["yes", "no", "né", None][: 1 + turn % 4]))
        for conv_id in [*range(-3, 40), None]
        for turn in range(pick.randint(1, deepest))
    ]
    rows += [(100 + k, turn, "user", f"copied {turn}") for k in range(30) for turn in range(deepest)]
    rows += [(200, 1, "user", "twice"), (200, 1, "user", "twice"), (201, 1, "user", "x" * 200_000)]
    table = spark.createDataFrame([(*r, "kept", "kept", "kept") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    assert sorted(map(tuple, conversation_trie(table, ids).collect()), key=str) == expected(rows, [500, 3])


def test_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(table).count() == 0
    (only,) = conversation_trie(table, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert tuple(only)[:7] == (7, 0, None, 1, 0, 1, 0)
