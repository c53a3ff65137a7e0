import hashlib
import random
from collections import defaultdict

import pytest

from martflow.llm import prefix_tree


def brute_force(conversations):
    """Every prefix with its values, computed from the full lists of turns."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    result = {}
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = {d: [p for p in members if len(p) == len(d) + 1 and p[:len(d)] == d] for d in below}
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        result[min(ids), len(path)] = (
            min(members[path[:-1]]) if path else None, len(ids), len(children[path]), sum(not c for c in children.values()),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return result


def built(nodes, ends):
    rows = nodes.join(prefix_tree.end_digests(ends), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or none)
             for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("wide", [prefix_tree.WIDE_LEAST, 1])
def test_tree_matches_brute_force(spark, monkeypatch, wide):
    monkeypatch.setattr(prefix_tree, "WIDE_LEAST", wide)
    chance = random.Random(5)
    # Made-up chats of few different turns, so that many share a beginning.
    said = [("user", "hi"), ("user", "é" * 3), ("assistant", "hi"), ("", "userhi"), ("user", "")]
    conversations = {i * 1_000: [said[min(4, int(chance.expovariate(1)))] for _ in range(chance.randrange(6))] for i in range(120)}
    conversations[7] = conversations[8] = [said[0]] * 12
    rows = [(c, None if i == 0 else i, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", 0)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert built(*prefix_tree.prefix_tree(turns.repartition(3), ids)) == brute_force(conversations)


def test_no_conversation_has_no_tree(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_tree.prefix_tree(turns)
    assert nodes.collect() == [] and ends.collect() == []


def test_repeated_turns_count_each_time(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_tree.prefix_tree(turns)
    assert built(nodes, ends) == brute_force({1: [("user", "a")] * 2, 2: [("user", "a")]})


def test_long_lists_of_ends_are_digested_in_order(spark):
    ends = spark.range(0, 30_000, 3).selectExpr("'n' AS node", "id AS conv_id").repartition(7)
    expected = hashlib.sha256(",".join(map(str, range(0, 30_000, 3))).encode()).hexdigest()
    assert prefix_tree.end_digests(ends).collect() == [("n", expected)]
