"""The trie of conversations against one built from all their beginnings."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tickflow.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, keys int"


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(turn[2:] for turn in sorted(some)) for conv, some in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, some in whole.items():
        for depth in range(len(some) + 1):
            members[some[:depth]].append(conv)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        below = children[start]
        leaves[start] = sum(leaves[c] for c in below) or 1
        saved[start] = sum(saved[c] for c in below)
        if start:
            children[start[:-1]].append(start)
            saved[start] += (len(members[start]) - 1) * len(start[-1][1].encode())
        ends = ",".join(map(str, sorted(conv for conv in members[start] if whole[conv] == start)))
        yield (
            min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
            len(below), leaves[start], saved[start], sha256(ends.encode()).hexdigest(),
        )


# Made-up chat turns.
def conversations():
    chance = random.Random(11)
    rows = []
    for conv in range(120):
        for turn in range(chance.choice([0, 1, 2, 3, 5])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", chance.choice(["hi", "hé", "", None]), 1))
    rows += [(200 + copy, turn, "user", f"turn {turn}", 1) for copy in range(3) for turn in range(60 + copy)]
    rows += [(5_000 * copy, 0, "user", "copied", 1) for copy in range(1, 9)]
    rows += [(300, None, None, "first", 1), (300, 0, "user", "b", 1), (300, 0, "user", "a", 1), (300, 0, "user", "a", 1)]
    return rows + [(None, 0, "user", "nobody", 1)]


@pytest.mark.parametrize("group", [3, 100, 1_000])
def test_trie(spark, monkeypatch, group):
    monkeypatch.setattr(trie, "GROUP", group)  # Few together: Spark regroups many depths; many: tasks do all.
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 900, None)], "conv_id long")
    found = trie.conversation_trie(turns, ids).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(rows, (1, 900)), key=str)


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
