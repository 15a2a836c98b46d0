"""The prefix tree equals one built turn by turn.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidepool.llm import queries
from tidepool.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows, ids):
    """Every beginning as a tuple of turns, with the conversations that have it."""
    said = {conv_id: [] for conv_id in ids}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda row: (row[0] or 0, row[1] is not None, row[1] or 0)):
        if conv_id is not None:
            said.setdefault(conv_id, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, turns in sorted(said.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        waiting = [node]
        while waiting:
            yield (here := waiting.pop())
            waiting += children[here]

    out = {}
    for node, ids_here in members.items():
        ends = ",".join(str(i) for i in ids_here if len(said[i]) == len(node))
        subtree = list(below(node))
        out[ids_here[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids_here), len(children[node]),
            sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def found_tree(spark, rows, ids, parts=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = queries.conversation_prefixes(turns.repartition(parts) if parts else turns, conversations).collect()
    out = {(row["conv_id"], row["depth"]): tuple(row)[2:] for row in found}
    assert len(out) == len(found)
    return out


@pytest.mark.parametrize("seed, parts", [(1, 1), (2, 5), (3, 13)])
def test_equals_plain_tree(spark, seed, parts):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(0, 150, 2):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["", "ja", "né 😀"])) for _ in range(rng.randrange(1, 14))]
        rows += [(conv_id, turn * 3, role, text, "x") for turn, (role, text) in enumerate(turns)]
    same = [("user", "hello"), ("bot", "hello to you")] * 6
    for conv_id in range(200, 260):
        rows += [(conv_id, turn, role, text, None) for turn, (role, text) in enumerate(same[:rng.choice([5, 8, 12])])]
    ids = [row[0] for row in rows] + [900, 901]
    assert found_tree(spark, rows, set(ids), parts) == plain_tree(rows, ids)


def test_one_conversation_holds_most_rows(spark):
    rows = [(5, turn, "user", f"turn {turn}", None) for turn in range(120)]
    rows += [(i, turn, "user", f"turn {turn}", None) for i in (7, 9) for turn in range(i)]
    assert found_tree(spark, rows, {5, 7, 9}, 8) == plain_tree(rows, {5, 7, 9})


def test_odd_turns(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", None, None), (2, 4, None, "", None), (None, 1, "user", "lost", None),
            (3, 1, "", "", None), (3, 2, "user", "", None)]
    assert found_tree(spark, rows, {1, 2, 3}) == plain_tree(rows, {1, 2, 3})


def test_nothing_said(spark):
    assert found_tree(spark, [], []) == {}
    assert list(found_tree(spark, [], [4, 2])) == [(2, 0)]


def test_ids_alone_make_a_tree(spark):
    tree = prefix_tree(spark.createDataFrame([(1, 0, "user", "hi", None)], SCHEMA))
    assert {(row["depth"], row["n_convs"]) for row in tree.nodes.collect()} == {(0, 1), (1, 1)}
