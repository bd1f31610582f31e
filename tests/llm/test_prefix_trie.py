"""The trie of conversations equals one built from all prefixes in memory."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from skyfare.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def every_prefix(rows, ids):
    """Node -> what the trie should say of it, by listing each prefix of each conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c in ids:
        path = tuple(t[2:] for t in sorted(turns[c]))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    found = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^ \t-\r]+", n[-1][1])) for n in below if n)
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                      sum(not children[n] for n in below), saved))
    return sorted(found, key=repr)


def found_nodes(trie):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    return sorted(map(tuple, trie.nodes.select(columns).collect()), key=repr)


def test_trie_equals_all_prefixes(spark):
    rng = random.Random(4)
    # Made-up turns: few texts, so that many conversations begin alike; one conversation holds a third of all rows.
    texts = ["a b", "a  b", "", None, "c\n\x0bd e", " f "]
    rows = [(c, t, rng.choice(["user", "user", "user", "assistant", None]), texts[min(int(rng.expovariate(1)), 5)], "clash")
            for c in range(120) for t in range(rng.choice([1, 2, 4, 5, 9]))]
    rows += [(c, t, "user", "a b", "") for c in range(200, 230) for t in range(8)]
    rows += [(500, t, "user", "a b", "") for t in range(400)]
    rows += [(501, None, "user", "a b", ""), (501, 0, "user", "c", ""), (501, 1, None, None, ""), (501, 2, "u", "w", "")]
    ids = sorted({r[0] for r in rows} | {-7, 900})
    table = spark.createDataFrame(rows, SCHEMA)
    trie = prefix_trie.build(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found_nodes(trie) == every_prefix(rows, ids)
    ends = {r.conv_id: r.node for r in trie.ends.collect()}
    assert sorted(ends) == ids
    assert ends[200] == ends[229] != ends[500]


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "a", ""), (None, 1, "user", "a", "")]])
def test_empty_tables_and_null_ids(spark, rows):
    trie = prefix_trie.build(spark.createDataFrame(rows, SCHEMA))
    assert [n[1] for n in found_nodes(trie)] == ([0, 1, 2] if rows else [])
    assert trie.ends.count() == bool(rows)
