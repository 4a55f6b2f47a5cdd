"""Which openings conversations share: a trie over their turns, with what each node's subtree holds.

Conversations become sequences of turn ids, equal sequences are merged, and the rest is cut into shards in sorted order, so
that a shard holds whole ranges of prefixes however many conversations begin alike. Each shard packs its sequences into a
double array and walks them. Only the nodes at a shard's two edges can also lie in other shards: those are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoshelf.llm.common import written

SHARD_TURNS = 500_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("node binary, parent binary, above array<binary>, parent_conv_id long, conv_id long, depth long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, size long, sequence binary")


class DoubleArray:
    """A trie over dense symbols in two arrays: the child of ``node`` on ``symbol`` is ``base[node] + symbol``.

    ``check`` holds each slot's parent, or -1 where the slot is free. Node 0 is the root.
    """

    def __init__(self, starts: np.ndarray, symbols: np.ndarray) -> None:
        """``symbols`` holds all sequences one after the other, the i-th from ``starts[i]`` to ``starts[i + 1]``."""
        self.base, self.check, self._free = [0], [0], 1
        lengths, count = np.diff(starts), int(symbols.max(initial=0)) + 1
        rows, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            rows = rows[lengths[rows] > depth]
            edges, edge_of = np.unique(node[rows] * count + symbols[starts[rows] + depth], return_inverse=True)
            parents, first = np.unique(edges // count, return_index=True)
            slots = np.empty(len(edges), np.int64)
            for parent, begin, end in zip(parents.tolist(), first.tolist(), [*first[1:].tolist(), len(edges)]):
                children = edges[begin:end] % count
                slots[begin:end] = self._place(parent, children.tolist()) + children
            node[rows] = slots[edge_of]
        self.base, self.check = np.array(self.base), np.array(self.check)

    def _place(self, parent: int, children: list[int]) -> int:
        """Find the first base at which the slots of all ``children`` (ascending) are free, and take them."""
        check, spread = self.check, children[-1] - children[0]
        slot = self._free
        while True:
            if slot + spread >= len(check):
                self.base.extend([0] * (slot + spread + 1 - len(check)))
                check.extend([-1] * (slot + spread + 1 - len(check)))
            base = slot - children[0]
            if all(check[base + child] < 0 for child in children):
                break
            slot += 1
        self.base[parent] = base
        for child in children:
            check[base + child] = parent
        while self._free < len(check) and check[self._free] >= 0:
            self._free += 1
        return base

    def step(self, node: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The children of ``node`` on ``symbols``, or -1 where there is none."""
        slot = self.base[node] + symbols
        inside = (slot > 0) & (slot < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slot, 0)] == node), slot, -1)


def shard_nodes(shard: pa.Table) -> pa.Table | None:
    """All trie nodes of one shard of sorted, distinct sequences (``turns, sizes, sequence, n, conv_id``)."""
    turns, sizes = shard["turns"].combine_chunks(), shard["sizes"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).to_numpy())]).astype(np.int64)
    coded = turns.flatten().dictionary_encode()
    symbols, size_of = coded.indices.to_numpy().astype(np.int64), sizes.flatten().to_numpy()
    n, first_id = shard["n"].to_numpy(), shard["conv_id"].to_numpy()
    trie = DoubleArray(starts, symbols)

    total, used = len(trie.check), trie.check >= 0
    depth, size, ends = np.zeros(total, np.int64), np.zeros(total, np.int64), np.full(total, -1)
    n_convs, conv_id = np.zeros(total, np.int64), np.full(total, np.iinfo(np.int64).max)
    rows, node, level = np.arange(len(n)), np.zeros(len(n), np.int64), 0
    while len(rows):
        np.add.at(n_convs, node[rows], n[rows])
        np.minimum.at(conv_id, node[rows], first_id[rows])
        over = np.diff(starts)[rows] == level
        ends[node[rows[over]]] = rows[over]
        rows = rows[~over]
        at = starts[rows] + level
        node[rows] = trie.step(node[rows], symbols[at])
        level += 1
        depth[node[rows]], size[node[rows]] = level, size_of[at]

    names = {0: hashlib.sha256(b"").digest()}  # of the nodes on the way to the first and the last sequence
    for row in (0, len(n) - 1):
        slot = 0
        for symbol in symbols[starts[row] : starts[row + 1]]:
            name = names[slot] + coded.dictionary[int(symbol)].as_py()
            slot = int(trie.base[slot] + symbol)
            names[slot] = hashlib.sha256(name).digest()
    edge = np.zeros(total, bool)
    edge[list(names)] = True
    parent = np.where(used, trie.check, 0)
    inner = used & ~edge  # whole subtrees of this shard
    n_children = np.bincount(parent[inner], minlength=total)
    n_leaves = (inner & (n_children == 0)).astype(np.int64)
    saved = np.where(inner, (n_convs - 1) * size, 0)
    order = np.flatnonzero(used)[1:]
    order = order[np.argsort(-depth[order], kind="stable")]
    for below in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(n_leaves, parent[below], n_leaves[below])
        np.add.at(saved, parent[below], saved[below])

    out = np.flatnonzero(used)
    above: list[list[bytes] | None] = []
    for slot in out.tolist():
        ways = None
        if slot in names:
            ways = [names[slot]]
            while slot:
                slot = int(parent[slot])
                ways.append(names[slot])
        above.append(ways)
    up = parent[out]
    return pa.table({
        "node": pa.array([names.get(s) for s in out.tolist()], pa.binary()),
        "parent": pa.array([names.get(p) if s else None for s, p in zip(out.tolist(), up.tolist())], pa.binary()),
        "above": pa.array(above, pa.list_(pa.binary())),
        "parent_conv_id": pa.array(conv_id[up], pa.int64(), mask=edge[up]),
        "conv_id": conv_id[out], "depth": depth[out], "n_convs": n_convs[out], "n_children": n_children[out],
        "n_leaves": n_leaves[out], "saved_tokens": saved[out], "size": size[out],
        "sequence": shard["sequence"].combine_chunks().take(pa.array(ends[out], pa.int64(), mask=ends[out] < 0)),
    })


def hashed_ids(rows: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: a hash over the ascending ids of the conversations with the same turns.

    Ids pass by one after the other, so a sequence that very many conversations have needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, state = None, None
        for batch in batches:
            names, hashes = [], []
            for sequence, conv_id in zip(batch["sequence"].to_pylist(), batch["conv_id"].to_pylist()):
                if sequence != known:
                    if state is not None:
                        names.append(known)
                        hashes.append(state.hexdigest())
                    known, state = sequence, hashlib.sha256(b"%d" % conv_id)
                else:
                    state.update(b",%d" % conv_id)
            yield pa.record_batch({"sequence": pa.array(names, pa.binary()), "ends_sha256": pa.array(hashes, pa.string())})
        if state is not None:
            yield pa.record_batch({"sequence": pa.array([known], pa.binary()), "ends_sha256": [state.hexdigest()]})

    ordered = rows.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    return ordered.mapInArrow(digest, "sequence binary, ends_sha256 string")


def shared_openings(turns: DataFrame, conversations: DataFrame, work_dir: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening (the first ``depth`` turns) of the ``conversations`` (``conv_id``, each once).

    ``turns`` holds ``conv_id, turn, role, text``. Turns count as equal if role and text are; null ones are empty. They are
    ordered by ``turn``, null first; turns with the same number go in an order that depends only on their content, and
    repeated rows are turns of their own. Conversations without turns belong to the root alone. Without conversations
    there are no rows. Other columns are not read.

    A node is named by its smallest conversation and its depth. One conversation has to fit into a task. Work at the edges of shards
    grows with the square of a conversation's turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32))
    one = F.struct("turn", key.alias("key"), F.char_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", one.alias("one")).unionByName(conversations.select("conv_id", F.lit(None).alias("one")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    sequence = F.unhex(F.sha2(F.concat(F.lit(b""), F.array_join(F.transform("all.key", F.hex), "").cast("binary")), 256))
    members = ordered.select("conv_id", F.col("all.key").alias("turns"), F.col("all.size").alias("sizes"), sequence.alias("sequence"))
    members = written(members, f"{work_dir}/sequences")

    distinct = members.groupBy("sequence").agg(
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
    )
    length = members.agg(F.sum(F.size("turns") + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [batch for batch in batches if batch.num_rows]
        if shard:
            yield from shard_nodes(pa.Table.from_batches(shard)).to_batches(max_chunksize=50_000)

    sharded = distinct.repartitionByRange(length // shard_turns + 1, "turns").sortWithinPartitions("turns")
    nodes = written(sharded.mapInArrow(build, NODE), f"{work_dir}/nodes")

    edge = nodes.where("node is not null")
    merged = edge.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"), F.min("conv_id").alias("conv_id"),
        F.max("sequence").alias("sequence"), F.first("above").alias("above"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    merged = written(merged, f"{work_dir}/merged")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    counted = merged.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = counted.select(
        F.explode("above").alias("node"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    ).groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    upper = counted.join(own, "node").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved"),
        "parent_conv_id": F.lit(None).cast("long"),
    })

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence"]
    below_edge = nodes.where("node is null")
    inside = below_edge.where("parent is null").select(*columns)
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    hanging = below_edge.where("parent is not null").unionByName(upper.where("parent is not null"), allowMissingColumns=True)
    hanging = hanging.join(names, "parent").withColumn("parent_conv_id", F.col("found")).select(*columns)
    found = inside.unionByName(hanging).unionByName(upper.where("parent is null").select(*columns))
    ending = found.where("sequence is not null").join(hashed_ids(members), "sequence").drop("sequence")
    passing = found.where("sequence is null").drop("sequence").withColumn("ends_sha256", F.lit(NO_ENDS))
    return ending.unionByName(passing)
