"""Nodes of the trie against a plain one, and digests of ids against hashlib."""

import hashlib
import random
from collections import defaultdict

from dialbook.llm.conversation_trie import prefix_trie
from dialbook.llm.id_digests import id_digests

TURNS = "conv_id long, turn long, role string, text string, path string"


def plain(conversations):
    """(depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens) for {conv_id: [(role, text)]}."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves = lambda p: sum(map(leaves, below[p])) or 1
    saved = lambda p: sum(map(saved, below[p])) + ((len(members[p]) - 1) * len(p[-1][1].split()) if p else 0)
    return {(len(p), min(m), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves(p), saved(p))
            for p, m in list(members.items())}


def test_equals_a_plain_trie(spark):
    # turns made up for the test
    draw, conversations = random.Random(8), {}
    for conv in range(60):
        conversations[conv * 7] = [(draw.choice(["user", ""]), draw.choice(["yes", "no no", "", "a b c"]))
                                   for _ in range(draw.randint(1, 5))]
    conversations[5] = [("user", "long " * 1000)] * 12
    rows = [(c, None if at == 0 else at, role or None, text or None, "extra")
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    conversations |= {-3: [], 1000: []}
    trie = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "nobody", "extra")], TURNS),
                       spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    nodes = trie.nodes.collect()
    got = [tuple(r)[1:] for r in nodes]
    assert len(got) == len(set(got)) and set(got) == plain(conversations)
    depth = {r.node: r.depth for r in nodes}
    assert {r.conv_id: depth[r.node] for r in trie.ends.collect()} == {c: len(t) for c, t in conversations.items()}


def test_role_and_text_stay_apart_and_repeated_rows_are_turns(spark):
    # turns made up for the test
    rows = [(1, 0, "ab", "c", None), (2, 0, "a", "bc", None), (3, 0, "a", "bc", None), (3, 0, "a", "bc", None)]
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in nodes) == [(0, 1, 3), (1, 1, 1), (1, 2, 2), (2, 3, 1)]


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


def test_digests_of_ids(spark):
    groups = {"a": [5, -70000, 12, 10 ** 12, 65536, 65535], "b": [0], "c": list(range(200000, 0, -7))}
    rows = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids], "name string, id long")
    assert {r.name: r.sha256 for r in id_digests(rows, "name", "id").collect()} == {
        g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in groups.items()}
    assert id_digests(rows.limit(0), "name", "id").collect() == []
