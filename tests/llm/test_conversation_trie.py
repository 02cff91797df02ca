"""The prefix trie against one built in memory from nested turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from termlens.llm import conversation_trie
from termlens.llm.conversation_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part string"


def expected_nodes(conversations):
    """Every node as a row, from ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if tuple(conversations[c]) == node)
    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node], saved[node],
        hashlib.sha256(ends(node).encode()).hexdigest(),
    ) for node, convs in members.items())


def found_nodes(spark, rows, conversations=None):
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(-1 if value is None else value for value in row) for row in prefix_trie(turns, conversations).collect())


def test_random_conversations(spark):
    draw = random.Random(3)
    conversations = {c: [("user", draw.choice(["a", "bé", ""])) for _ in range(draw.randint(1, 6))] for c in range(60)}
    conversations[-7] = conversations[3]  # a copy with a smaller number
    conversations[70] = [("user", f"turn {i}") for i in range(3000)]  # longer than any task's share
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    conversations[80] = []
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_nodes(spark, rows, every) == expected_nodes(conversations)


def test_a_full_sketch_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SKETCH_CELLS", 1 << 15)
    conversations = {c: [("user", str(c % 9)), *(("bot", f"{c} {i}") for i in range(40))] for c in range(900)}
    rows = [(c, i, *turn, None, None) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    assert found_nodes(spark, rows) == expected_nodes(conversations)


def test_odd_rows(spark):
    # Null turns come first, nulls are empty, rows without a conversation are left out, repeated rows are turns of their own.
    rows = [(1, 2, "user", "b", None, None), (1, None, None, "a", None, None), (None, 1, "user", "x", None, None),
            (2, 5, "", "a", None, None), (2, 5, "", "a", None, None), (3, 1, "user", None, None, None)]
    assert found_nodes(spark, rows) == expected_nodes({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("", "a")], 3: [("user", "")]})


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "x", None, None)]])
def test_empty_tables_have_no_nodes(spark, rows):
    assert found_nodes(spark, rows) == []
