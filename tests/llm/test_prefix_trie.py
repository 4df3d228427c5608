"""Shared openings of conversations against plain Python."""

import hashlib
import random

import pytest

from motiflane.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key_a string, depth int"


def expected_nodes(conversations):
    """Every opening by definition, from lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("piece, per_trie", [(4096, 1 << 18), (3, 40)])
def test_openings_equal_brute_force(spark, monkeypatch, piece, per_trie):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TRIE", per_trie)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 4)
    # Chat turns made up for this test.
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "hello", "a\nb"])) for _ in range(rng.choice([1, 2, 4, 11]))] for c in range(-3, 90)}
    conversations |= {c: [("user", "hello"), ("bot", "é" * 30)] for c in range(100, 140)}
    conversations |= {500: [("user", "hello")] * 20, 501: [("user", "hello")] * 19, 700: []}
    rows = [(c, t, role or None, text or None, "x", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(c, t or None, *rest) for c, t, *rest in rows] + [(None, 1, "user", "no conversation", "x", 1)]
    found = prefix_trie.shared_openings(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(700,), (500,), (None,)], "conv_id long"))
    found = [tuple(r) for r in found.collect()]
    expected = expected_nodes(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "ab", "x", 1)] * 2
    assert sorted((r.depth, r.saved_tokens) for r in prefix_trie.shared_openings(spark.createDataFrame(rows, SCHEMA)).collect()) == [(0, 0), (1, 0), (2, 0)]


def test_no_conversations(spark):
    assert prefix_trie.shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_trie.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
