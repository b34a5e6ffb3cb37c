import random
from hashlib import sha256

import pytest

from eventlens.llm import prefix_tree as tree


def plain_tree(conversations):
    """Every node by comparing whole beginnings; ``conversations`` maps a conv_id to its turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = set()
    for start, own in members.items():
        subtree = [n for n in members if n[:len(start)] == start]
        children = [n for n in subtree if len(n) == len(start) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        result.add((min(own), len(start), min(members[start[:-1]]) if start else None, len(own), len(children),
                    len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize(("shard", "width"), [(500_000, 64), (12, 2)])
def test_tree_against_plain_comparison(spark, monkeypatch, shard, width):
    monkeypatch.setattr(tree, "SHARD", shard)
    monkeypatch.setattr(tree, "WIDTH", width)
    monkeypatch.setattr(tree, "PIECE", 3)
    rng = random.Random(shard)
    made = {i: [(rng.choice(["user", "assistant"]), rng.choice(["é", "yes"])) for _ in range(rng.randint(1, 5))]
            for i in range(60)}
    # A third are the same; some begin others, and one is long.
    made |= {i: [("user", "Hi"), ("assistant", "")] for i in range(100, 130)}
    made |= {200: [("user", "Hi")], 201: [("user", "Hi")] * 150, 202: [("", "")]}
    rows = [(c, i, *turn, "x") for c, turns in made.items() for i, turn in enumerate(turns)]
    rows[rows.index((202, 0, "", "", "x"))] = (202, None, None, None, "x")
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    found = tree.prefix_tree(tree.paths(turns))
    assert found.columns == tree.COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_tree(made)


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, path array<long>, sizes array<long>")
    assert tree.prefix_tree(none).count() == 0
    bare = spark.createDataFrame([(4, [], []), (3, [], [])], none.schema)
    assert [tuple(r) for r in tree.prefix_tree(bare).collect()] == [
        (3, 0, None, 2, 0, 1, 0, sha256(b"3,4").hexdigest())]
    assert tree.paths(spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")).count() == 0
