"""The trie of conversations against one built from tuples of turns."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from scrubline.llm.prefix_trie import Slots, gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def by_tuples(convs):
    members, ends = {}, {}
    for conv, turns in convs:
        if conv is None:
            continue
        turns = [(r or "", t or "") for r, t in turns or []]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {n: [c for c in members if c and c[:-1] == n] for n in members}

    def below(node):
        leaves = 0 if children[node] else 1
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below(node),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def nodes(spark, convs, **kind):
    df = spark.createDataFrame([(c, t, "x") for c, t in convs], SCHEMA)
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(df, **kind).collect())


def some_conversations(rng, n):
    # Made up: few different texts, so that many conversations begin alike.
    turn = lambda d: ("user" if d % 2 else "assistant", rng.choice(["yes", "no", "é", ""]))
    return [(i, [turn(d) for d in range(rng.randrange(7))]) for i in range(n)]


@pytest.mark.parametrize("shard_turns", [1, 20, 1000])
def test_same_nodes_as_tuples(spark, shard_turns):
    rng = random.Random(shard_turns)
    convs = some_conversations(rng, 300) + [(1000 + i, [("user", "same"), ("assistant", "again")]) for i in range(200)]
    rng.shuffle(convs)
    assert nodes(spark, convs, shard_turns=shard_turns) == by_tuples(convs)


def test_odd_conversations(spark):
    long = [("user", f"turn {i}") for i in range(2000)]
    convs = [(5, None), (5, []), (None, [("user", "lost")]), (-3, [(None, None)]), (8, [("", "")]), (9, [("a", "bc")]), (10, [("ab", "c")]), (11, long)]
    got = nodes(spark, convs)
    assert [n for n in got if n[0] != 11] == [n for n in by_tuples(convs[:-1] + [(11, long[:1])]) if n[0] != 11]
    assert sum(n[0] == 11 for n in got) == 2000


def test_no_conversations(spark):
    assert nodes(spark, []) == []


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 1, "a", "y", 0), (1, 1, "a", "y", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    assert [tuple(t) for t in gather_turns(df).first()["turns"]] == [("", ""), ("a", "y"), ("a", "y"), ("b", "x")]


def test_slots_are_a_permutation_and_verified():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5001, 2), np.uint64).view("V16").reshape(-1)
    slots = Slots(digests[:-1])
    assert sorted(slots.of(digests[:-1])) == list(range(5000))
    with pytest.raises(KeyError):
        slots.of(digests[-1:])
