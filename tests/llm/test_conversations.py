"""The conversation trie against a plain one. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfstat.llm import conversations

#: conv_id, turn, role, text
ODD = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "hi, what can I do for you?"),
    (2, 5, "user", "hello"),
    (2, 7, "assistant", "hi, what can I do for you?"),
    (2, 7, "assistant", "hi, what can I do for you?"),
    (3, None, None, None),
    (3, 0, "user", "ça va ?"),
    (4, 3, "", ""),
    (None, 0, "user", "hello"),
    (-5, 0, "user", "hello"),
    (6, 0, "user", "x" * 100_000),
    (7, None, "user", "only one turn, without a number"),
]


def branching(seed: int, count: int) -> list[tuple]:
    """Conversations of few different turns, a third of which begin alike."""
    dice = random.Random(seed)
    out = []
    for conv_id in range(count):
        said = [("user", "hello")] * (conv_id % 3 == 0) + [("user", dice.choice("abc")) for _ in range(dice.randint(0, 9))]
        out += [(conv_id, at, *turn) for at, turn in enumerate(said)]
    return out


def plain_trie(rows, ids=()):
    said = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv_id: tuple(turn[2:] for turn in sorted(turns)) for conv_id, turns in said.items()}
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node])
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if said[c] == node)))
        yield min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.fixture(scope="module")
def make_turns(spark):
    """Turns with columns whose names the operator uses itself."""
    names = "conv_id long, turn long, role string, text string, key string, up long, depth string, shard long, size string, a string"
    return lambda rows: spark.createDataFrame([(*row, "k", 1, "d", 2, "s", "a") for row in rows], names)


@pytest.mark.parametrize("top_nodes", [1, 12, 4096])
@pytest.mark.parametrize("rows", [ODD, branching(1, 150)], ids=["odd", "branching"])
def test_nodes_and_totals(spark, make_turns, monkeypatch, rows, top_nodes):
    monkeypatch.setattr(conversations, "TOP_NODES", top_nodes)
    ids = [1, 3, 900, 901, 901, None]  # 900 and 901 have no turns
    found = conversations.summarize(make_turns(rows), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_trie(rows, [i for i in ids if i])))


def test_no_conversations_have_no_trie(make_turns):
    assert conversations.summarize(make_turns([])).count() == 0


def test_blocks_of_ids_are_hashed_in_order(spark):
    ends = spark.range(-2500, 7000, 7).selectExpr("X'00' AS key", "id AS conv_id")
    ids = ",".join(map(str, range(-2500, 7000, 7)))
    assert conversations.digest_ends(ends).first().ends_sha256 == hashlib.sha256(ids.encode()).hexdigest()


@pytest.mark.parametrize("room", [2, 10_000])
def test_queues_spill(room, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)
    dice = np.random.default_rng(4)
    keys = [np.sort(np.frombuffer(dice.bytes(16 * 40), "S16")) for _ in range(6)]
    levels = []
    for depth in range(5, 0, -1):
        nodes = np.zeros(40, conversations.NODE)
        nodes["key"], nodes["up"] = keys[depth], dice.choice(keys[depth - 1], 40)
        nodes["depth"], nodes["n_convs"], nodes["conv_id"] = depth, 1, np.arange(40) + 100 * depth
        levels.append(nodes)
    every = np.concatenate(levels)
    found = np.concatenate(list(conversations.add_up((every[i : i + 7].copy() for i in range(0, len(every), 7)), room)))
    assert sorted(found["key"]) == sorted(every["key"])
    own = {key: conv_id for key, conv_id in zip(every["key"], every["conv_id"])}
    leaves = defaultdict(int)
    for node in every:  # deepest first
        leaves[node["key"]] = leaves[node["key"]] or 1
        leaves[node["up"]] += leaves[node["key"]]
    for node in found:
        assert node["n_leaves"] == leaves[node["key"]]
        assert node["has_parent"] == (node["depth"] > 1) and (node["depth"] == 1 or node["parent_conv_id"] == own[node["up"]])
