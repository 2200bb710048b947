"""The trie of conversations against one built in memory. All turns are made up."""

import hashlib
import random

import pytest

from cardlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, digest string"  # with clashing names


def _nodes(rows, turnless=()):
    """All nodes and endings by plain comparison of sequences."""
    convs = {c: [] for c in turnless}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found, ends = [], []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved))
        ends += [(min(inside), len(node), c) for c in inside if len(convs[c]) == len(node)]
    return sorted(found, key=str), sorted(ends)


def _check(spark, rows, turnless=()):
    named = spark.createDataFrame([(c,) for c in turnless], "conv_id long")
    nodes, ends = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), named)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    want = _nodes(rows, turnless)
    assert sorted((tuple(r) for r in nodes.select(columns).collect()), key=str) == want[0]
    assert sorted(tuple(r) for r in ends.select("conv_id", "depth", "ending").collect()) == want[1]


@pytest.mark.parametrize("cells", [1 << 26, 1])
def test_nodes_match_plain_comparison(spark, monkeypatch, cells):
    monkeypatch.setattr(trie, "MOST_CELLS", cells)  # 1: a sketch so small that it rules out little
    rng = random.Random(4)
    rows = []
    for c in range(300):
        same = c % 3 == 0  # a third of the conversations are alike
        for turn in range(3 if same else rng.randrange(1, 6)):
            text = "hello" if same else rng.choice(["a", "é", "", "long " * 50])
            rows.append((c, turn, ("user", "assistant")[turn % 2], text, 7, "x"))
    _check(spark, rows, turnless=[1000, 1001])


def test_odd_turns(spark):
    rows = [(1, None, None, None, 0, ""), (1, 0, "user", "b", 0, ""), (1, 0, "user", "a", 0, ""), (1, 0, "user", "a", 0, ""),
            (2, None, "", "", 0, ""), (2, 3, "user", "a", 0, ""), (3, 0, "usera", "", 0, ""), (4, 0, "user", "a", 0, ""),
            (None, 0, "user", "a", 0, ""), (5, 0, "user", "x" * 3_000_000, 0, "")]
    _check(spark, rows)


def test_no_conversation(spark):
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == ends.collect() == []


def test_digests_of_numbers(spark):
    rows = [(k, n) for k in (1, 2, None) for n in (10, 9, 100)]
    got = trie.text_digests(spark.createDataFrame(rows, "k long, n long"), ["k"], "n").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((k, hashlib.sha256(b"9,10,100").hexdigest()) for k in (1, 2, None)), key=str)
