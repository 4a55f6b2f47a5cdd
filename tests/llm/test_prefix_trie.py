from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from ecoshelf.llm.prefix_trie import DoubleArray, shared_openings

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_openings(conversations):
    """The same nodes from a dictionary of all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[: len(leaf)] == leaf and len(o) > len(leaf) for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_nodes_equal_a_dictionary_of_prefixes(spark, work_dir):
    rng = random.Random(2)
    made_up = [("user", "hi"), ("user", "h"), ("userh", "i"), ("", ""), ("assistant", "안녕 é"), ("user", "x" * 500), ("assistant", "ok")]
    conversations = {i: [rng.choice(made_up[: 2 + i % 6]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(300)}
    conversations |= {i: [("user", "hi"), ("assistant", "ok")] for i in range(1000, 1100)} | {-5: [made_up[0]] * 60}
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for shard_turns in (10**6, 50):
        got = shared_openings(turns, ids, f"{work_dir}/{shard_turns}", shard_turns=shard_turns)
        assert sorted((tuple(r) for r in got.select(COLUMNS).collect()), key=repr) == plain_openings(conversations)
    assert shared_openings(turns.limit(0), ids.limit(0), f"{work_dir}/none").count() == 0


def test_turns_with_equal_numbers_have_one_order(spark, work_dir):
    rows = [(1, 1, "a", "x"), (1, 1, "b", "y"), (1, 1, "b", "y"), (2, 1, "b", "y"), (2, 1, "a", "x"), (2, 1, "b", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = shared_openings(turns, turns.select("conv_id").distinct(), work_dir).collect()
    assert sorted((r.depth, r.n_convs) for r in nodes) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_double_array_finds_what_was_packed_and_nothing_else():
    rng = random.Random(4)
    sequences = sorted({tuple(rng.choices(range(40), k=rng.randint(1, 4))) for _ in range(400)})
    trie = DoubleArray(np.cumsum([0, *map(len, sequences)]), np.array([s for q in sequences for s in q]))
    prefixes = {q[:n] for q in sequences for n in range(len(q) + 1)}
    assert (trie.check >= 0).sum() == len(prefixes)
    for q in [*prefixes, *(tuple(rng.choices(range(45), k=3)) for _ in range(300))]:
        node = np.array([0])
        for symbol in q:
            node = trie.step(node, np.array([symbol])) if node[0] >= 0 else node
        assert (node[0] >= 0) == (q in prefixes)
