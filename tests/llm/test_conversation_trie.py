"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starloom.llm.conversation_trie import conversation_trie, prefix_trie

_SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, nodes = {}, {}, []
    for turns in sorted(members, key=len, reverse=True):
        count = len(members[turns])
        leaves[turns] = sum(leaves[child] for child in children[turns]) or 1
        saved[turns] = sum(saved[child] for child in children[turns]) + (count - 1) * len(turns[-1][1].encode() if turns else b"")
        above = min(members[turns[:-1]]) if turns else None
        nodes.append((len(turns), min(members[turns]), above, count, len(children[turns]), leaves[turns], saved[turns]))
    return sorted(nodes, key=str)


def _found(nodes) -> list[tuple]:
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return sorted(map(tuple, nodes.select(*columns).collect()), key=str)


@pytest.fixture()
def many_partitions(spark):
    """Keep small partitions apart, so that nodes lie across their borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", range(3))
def test_nodes_and_ends_match_a_trie_built_turn_by_turn(spark, many_partitions, seed):
    # Made-up chat turns: few different ones, so that many conversations begin alike and some are copies.
    dice = random.Random(seed)
    turns = [("user", "é"), ("user", ""), ("assistant", "yes"), ("", "no " * 50)]
    conversations = {i: [dice.choice(turns) for _ in range(dice.choice([1, 2, 3, 5, 9]))] for i in range(120)}
    conversations |= {1000 + i: [turns[0], turns[2]] for i in range(80)}
    conversations[7] = [turns[2]] * 3000
    rows = [(i, at, role or None, text or None, "x", 1) for i, said in conversations.items() for at, (role, text) in enumerate(said)]
    dice.shuffle(rows)
    trie = conversation_trie(spark.createDataFrame(rows, _SCHEMA))
    assert _found(trie.nodes) == _expected(conversations)
    depth = {bytes(node["node"]): node["depth"] for node in trie.nodes.collect()}
    assert {end["conv_id"]: depth[bytes(end["node"])] for end in trie.ends.collect()} == {
        i: len(said) for i, said in conversations.items()
    }


def test_odd_rows(spark):
    # Made-up chat turns.
    rows = [
        (1, None, "user", "first"), (1, 5, "user", "b"), (1, 5, "user", "b"), (2, 0, "user", "first"), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, repeated = ("user", "first"), ("user", "b")
    assert _found(conversation_trie(turns).nodes) == _expected({1: [first, repeated, repeated], 2: [first]})
    assert conversation_trie(turns.limit(0)).nodes.isEmpty()
    empty = spark.createDataFrame([(3, None, None), (4, None, None)], "conv_id long, turn long, digest binary")
    assert _found(prefix_trie(empty).nodes) == _expected({3: [], 4: []})
