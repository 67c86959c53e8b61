"""The conversation trie against one built node by node, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from revscope.llm import prefix_trie

SCHEMA = "conv_id int, turn int, role string, text string, depth string"
TURN_IDS = "conv_id long, place int, turn_id binary, n_bytes long"


def expected_nodes(rows):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(convs) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[c] for c in children[node])
        ends = ",".join(str(conv) for conv in convs if len(talks[conv]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[convs[0], len(node)] = (parent, len(convs), len(children[node]), leaves[node], saved[node], digest)
    return out


def trie(spark, rows):
    turns = prefix_trie.identify_turns(spark.createDataFrame(rows, SCHEMA))
    nodes = prefix_trie.build_trie(turns).collect()
    out = {(n.conv_id, n.depth): tuple(n[2:]) for n in nodes}
    assert len(out) == len(nodes)
    return out


def test_nodes_of_random_conversations(spark, monkeypatch):
    draw = random.Random(3)
    texts = ["", None, "a", "ä b", "a\nb"]
    rows = []
    for conv in range(-20, 4200, 40):
        for turn in range(draw.choice([1, 2, 5, 8, 9, 16, 17, 30])):
            # Rare choices make most conversations start alike, and some repeat others.
            text = draw.choice(texts) if draw.random() < 0.15 else "same"
            rows.append((conv, None if turn == 0 and draw.random() < 0.1 else turn, "user" if turn % 2 else None, text, "x"))
    rows += [rows[0], (None, 1, "user", "nobody's", "x"), (7, 1, "user", "tie", "x"), (7, 1, "assistant", "tie", "x")]
    expected = expected_nodes(rows)
    assert trie(spark, rows) == expected
    monkeypatch.setattr(prefix_trie, "HUB_CHILDREN", 2)
    assert trie(spark, rows) == expected


def test_conversations_without_turns(spark):
    turns = prefix_trie.identify_turns(spark.createDataFrame([(3, 0, "user", "hello", "")], SCHEMA))
    none = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (3, None, None, None)], TURN_IDS)
    nodes = {(n.conv_id, n.depth): n for n in prefix_trie.build_trie(turns.union(none)).collect()}
    assert set(nodes) == {(1, 0), (3, 1)}
    root = nodes[1, 0]
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (2, 1, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"1").hexdigest() and nodes[3, 1].parent_conv_id == 1
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
