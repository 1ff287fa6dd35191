"""The prefix tree against one built from rebuilt texts. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from matchlens.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"  # the last clashes with a result's name
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_tree(rows, rebuilt):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    whole = {conv: tuple(turns.get(begins, [])[:head] + turns.get(conv, [])[head:]) for conv, begins, head in rebuilt}
    members = defaultdict(list)
    for conv, sequence in sorted(whole.items()):
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    result = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(conv) for conv in inside if whole[conv] == node)
        result.append((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside),
                       sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                       sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def made_up(seed, count=60):
    chosen = random.Random(seed)
    rows = [(conv, turn, chosen.choice(["user", "assistant", None]), chosen.choice(["", "yes", "no", "ä€", None, "maybe so"]), "x")
            for conv in range(count) for turn in range(chosen.randint(0, 6))]
    rows += [(7, None, "user", "first", "x"), (7, 1, "user", "tie", None), (8, 2, None, None, "x"), (None, 1, "user", "lost", "x")]
    rows += rows[:5] + [(100, turn, "user", "on and on", "x") for turn in range(2500)]
    rebuilt = [(conv, conv - conv % 3, chosen.randint(0, 5)) for conv in range(count)] + [(100, 100, 2), (101, 100, 1500), (102, 999, 3)]
    return rows, rebuilt


def build(spark, rows, rebuilt):
    recipe = spark.createDataFrame(rebuilt, "conv_id long, begins long, head int")
    result = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA), recipe).select(*COLUMNS)
    return sorted((tuple(row) for row in result.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_matches_rebuilt_texts(spark, seed):
    rows, rebuilt = made_up(seed)
    rows = [row for row in rows if row[0] != 100 or row[1] < 30 + seed] if seed == 1 else rows[:120]
    assert build(spark, rows, rebuilt) == plain_tree(rows, rebuilt)


def test_long_conversation_spans_blocks(spark):
    rows, rebuilt = made_up(3, count=2)
    found = build(spark, rows, rebuilt)
    assert max(row[1] for row in found) == 2500
    root = next(row for row in found if row[1] == 0)
    assert root[6] >= 1500 * len("on and on") and root[3] == len(rebuilt)


def test_colliding_fingerprints_are_built_anew(spark, monkeypatch):
    rows, rebuilt = made_up(4)
    rows = rows[:150]
    tried = []

    def crowded(turns, recipe, base, make=prefixes.rebuilt_prefixes):
        tried.append(base)
        if len(tried) == 1:  # every prefix of a depth gets the same name
            return make(turns, recipe, base).selectExpr("* EXCEPT (node, parent)", "'' || depth AS node", "nullif('' || (depth - 1), '-1') AS parent")
        return make(turns, recipe, base)

    monkeypatch.setattr(prefixes, "rebuilt_prefixes", crowded)
    assert build(spark, rows, rebuilt) == plain_tree(rows, rebuilt)
    assert len(tried) == 2


def test_conversations_as_they_are_and_none(spark):
    rows = [(1, 0, "user", "hello", None), (2, 0, "user", "hello", None), (2, 1, "assistant", "hi", None)]
    found = prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()
    assert sorted((tuple(row) for row in found), key=str) == plain_tree(rows, [(1, 1, 0), (2, 2, 0)])
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
