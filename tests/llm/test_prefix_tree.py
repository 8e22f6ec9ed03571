"""The prefix tree against a plain one built in Python, on short conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import prefix_tree as tree

TURNS = "conv_id bigint, turn bigint, role string, text string, path string"


def _plain(turns):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    def subtree(node):
        return [node] + [x for child in below[node] for x in subtree(child)]

    out = set()
    for node, convs in members.items():
        own = subtree(node)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below[node]), sum(not below[x] for x in own),
                 sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in own if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _turns(seed, convs=300):
    """A third of all conversations are equal; the others share openings of any length."""
    rng, rows = random.Random(seed), []
    for conv in range(convs):
        texts = ["the same", "ü", "again"] if conv % 3 == 0 else [rng.choice(["a", "b", "漢字", "", None]) for _ in range(rng.randint(1, 6))]
        rows += [(conv * 7 % convs, k if k else None, rng.choice(["user", None]) if conv % 50 == 1 else "user", text, "x") for k, text in enumerate(texts)]
    return rows + [(None, 0, "user", "of no conversation", "x"), (5000, 0, "user", "deep", "x")] + [(5001, k, "user", "deep", "x") for k in range(300)]


@pytest.mark.parametrize("shards,block", [(64, 100_000), (3, 2), (1, 5)])
def test_equals_plain_tree(spark, monkeypatch, shards, block):
    monkeypatch.setattr(tree, "LEAST_SHARDS", shards)
    monkeypatch.setattr(tree, "BLOCK_IDS", block)
    turns = _turns(shards)
    found = tree.prefix_tree(tree.conversation_paths(spark.createDataFrame(turns, TURNS).repartition(4))).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _plain(turns)


def test_conversations_without_turns(spark):
    rows = spark.createDataFrame([(3, []), (12, None), (None, [])], "conv_id bigint, codes array<binary>")
    assert [tuple(r) for r in tree.prefix_tree(rows).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
    assert tree.prefix_tree(rows.limit(0)).count() == 0
