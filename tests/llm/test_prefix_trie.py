"""Nodes of the trie against a plain one that lists every beginning. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from eventide.llm.prefix_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, path string, container string"


def plain_trie(turns_of):
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in turns_of.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[s] for s in below[start]) or 1
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[s] for s in below[start])
    ends = {s: ",".join(str(c) for c in sorted(m) if len(turns_of[c]) == len(s)) for s, m in members.items()}
    return sorted((min(m), len(s), min(members[s[:-1]]) if s else None, len(m), len(below[s]), leaves[s], saved[s],
                   hashlib.sha256(ends[s].encode()).hexdigest()) for s, m in members.items())


def conversations(kind):
    say = lambda *words: tuple(("user" if k % 2 else "system", w) for k, w in enumerate(words))
    if kind == "copies":
        return {k: say("same", "words") for k in range(700)} | {k: say("same") for k in range(700, 720)}
    if kind == "one start":  # all share three turns, many share six, one ends where they part
        return {k: say("a", "é", "c", *(["d", "e", "f"] if k % 3 else []), f"own {k}", "end") for k in range(900)} | {-5: say("a", "é", "c")}
    if kind == "nested":  # every burst takes one conversation away
        return {1000 - k: say(*(f"turn {i}" for i in range(k))) for k in range(1, 260)}
    return {1: say("x"), 2: say("x", ""), 3: say("", "x"), 4: say("xx")}


@pytest.mark.parametrize("kind", ["copies", "one start", "nested", "few"])
def test_nodes_as_in_a_plain_trie(spark, kind):
    turns_of = conversations(kind)
    rows = [(c, k, role, text, "x", "y") for c, turns in turns_of.items() for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in prefix_trie(turn_sequences(df.repartition(5))).collect()) == plain_trie(turns_of)


def test_odd_rows(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(1, 2, None, "b", "", ""), (1, None, "user", None, "", ""), (1, 2, None, "b", "", ""), (None, 1, "user", "lost", "", ""), (2, 0, "user", "", "", "")]
    sequences = turn_sequences(spark.createDataFrame(rows, SCHEMA))
    silent = sequences.where("conv_id = 2").selectExpr("3L as conv_id", "slice(turns, 1, 0) as turns")
    want = plain_trie({1: (("user", ""), ("", "b"), ("", "b")), 2: (("user", ""),), 3: ()})
    assert sorted(tuple(r) for r in prefix_trie(sequences.unionByName(silent)).collect()) == want
