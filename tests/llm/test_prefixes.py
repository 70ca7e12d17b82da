"""The tree of conversation openings against one built from all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidemark.llm.prefixes import common_turns, median_order, prefix_report

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def brute_force(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    saved = defaultdict(int)
    children, leaves = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]] += 1
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
            saved[path[:-1]] += saved[path]
        leaves[path] += not children[path]
        if path:
            leaves[path[:-1]] += leaves[path]
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


def conversations():
    """Made-up conversations that share openings, with one opening and one whole conversation in a third of them."""
    rng = random.Random(3)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", "x"), ("1", ":x"), (None, None), ("assistant", "long" * 20)]
    out = [(i, [rng.choice(turns) for _ in range(rng.randrange(0, 7))]) for i in range(300)]
    out += [(i, [turns[0], turns[2]]) for i in range(300, 420)] + [(i, [turns[0], *rng.choices(turns, k=3)]) for i in range(420, 560)]
    return [*out, (560, None), (561, [turns[1]] * 300), (562, [turns[1]] * 299)]


@pytest.mark.parametrize("size", [3, 40, 200_000])
def test_matches_all_prefixes(spark, size):
    convs = conversations()
    df = spark.createDataFrame(convs, TURNS).repartition(5)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_report(df, tree_turns=size, chunk=7).collect())
    assert got == brute_force(convs)


def test_odd_rows(spark):
    assert prefix_report(spark.createDataFrame([], TURNS)).collect() == []
    twice = spark.createDataFrame([(None, [("user", "ab")]), (4, [("user", "ab")]), (4, [("user", "ab")])], TURNS)
    assert {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in prefix_report(twice).collect()} == {(4, 0, 3, 4), (4, 1, 3, 4)}


def test_helpers():
    assert sorted(median_order(9)) == list(range(9)) and next(median_order(9)) == 4
    a, b = b"x" * 16, b"y" * 16
    assert [common_turns(a + b, o) for o in (None, b"", b, a, a + b, a + b + a, a + a)] == [-1, 0, 0, 1, 2, 2, 1]
