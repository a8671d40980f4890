"""The prefix trie of conversations on small ones that the tests make up."""

from __future__ import annotations

import pytest

from pitwall.llm.prefix_trie import end_digests, prefix_trie

# Invented turns: three conversations open alike, two of them are equal.
TURNS = [
    (7, 1, "user", "hi"), (7, 2, "bot", "hello"), (7, 3, "user", "bye"),
    (3, 2, "bot", "hello"), (3, 1, "user", "hi"),
    (9, None, "user", "hi"), (9, 5, "bot", "hello"),
    (4, 1, "bot", "hi"),
    (5, 1, None, None), (None, 1, "user", "hi"),
]


@pytest.mark.parametrize("shard_turns", [1, 3, 1000])
def test_shared_openings(spark, shard_turns):
    turns = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn int, role string, text string, node string, depth int")
    trie = prefix_trie(turns, spark.createDataFrame([(3,), (8,)], "conv_id long"), shard_turns)
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars) for r in trie.nodes.collect()}
    assert found == {
        (3, 0): (None, 6, 3, 3, 14), (3, 1): (3, 3, 1, 1, 14), (3, 2): (3, 3, 1, 1, 10), (7, 3): (3, 1, 0, 1, 0),
        (4, 1): (3, 1, 0, 1, 0), (5, 1): (3, 1, 0, 1, 0),
    }
    names = {r.node: (r.conv_id, r.depth) for r in trie.nodes.collect()}
    ends = {}
    for r in sorted(trie.ends.collect(), key=lambda r: r.part):
        ends.setdefault(names[r.node], []).extend(r.conv_ids)
    assert ends == {(3, 0): [8], (3, 2): [3, 9], (7, 3): [7], (4, 1): [4], (5, 1): [5]}
    assert end_digests(trie.ends).count() == 5


def test_a_very_long_and_a_repeated_conversation(spark):
    long = [(1, i, "user", "same") for i in range(3000)] + [(2, 0, "user", "y" * 100_000)] * 3
    nodes = prefix_trie(spark.createDataFrame(long, "conv_id long, turn int, role string, text string"), shard_turns=100).nodes
    assert nodes.count() == 1 + 3000 + 3 and nodes.where("n_children = 0").count() == 2


def test_empty_table(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.count() == 0 and end_digests(trie.ends).count() == 0
