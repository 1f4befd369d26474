"""Prefix trie of conversations: what they share from their first turn on, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.common import saved
from moodlens.session import ship_package

WORDS = r"[^\x20\x09-\x0D]+"
#: So many turns of each conversation form one padded matrix.
COLUMNS = 16
#: So many characters of a text order turns with the same number and role.
TIE_CHARACTERS = 32

_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = "conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{s} long" for s in _SUMS)
_SCHEMA = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *_SUMS)),
                     *((c, pa.string()) for c in ("ends_sha256", "name", "parent_name"))])


def turn_sequences(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, as two fingerprints and a number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    half = lambda *c: F.shiftrightunsigned(F.xxhash64(*c), 1)
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(TIE_CHARACTERS)).alias("start"),
        half(role, text).alias("a"), half(F.lit(1), role, text).alias("b"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if every is not None:
        rows = rows.union(every.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["words"]))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))


class Shard:
    """Conversations that are neighbours in the order of their turns, then ids, and the trie's nodes over them.

    ``before`` and ``after`` are the numbers of turns that the first and the last one share
    with their neighbours in other shards (-1 without any).
    """

    def __init__(self, table: pa.Table, before: int, after: int):
        self.ids = table["conv_id"].to_numpy()
        lists = table["turns"].combine_chunks()
        self.first = lists.offsets.to_numpy().astype(np.int64)
        self.lengths = np.diff(self.first)
        flat = lists.values
        a, b, words = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        order = np.lexsort((b, a))
        new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))[:len(a)]
        self.turn_ids = np.empty(len(a), np.int64)
        self.turn_ids[order] = np.cumsum(new)  # from 1; 0 pads
        self.halves = a, b
        self.words = np.append(0, np.cumsum(words))
        self.order = np.argsort(self.ids, kind="stable")
        self.shared = np.full(len(self.ids), -1)  # turns shared with the conversation before
        self.blocks: list[tuple] = []
        self.sort()
        self.shared[:1] = before
        self.before, self.after = before, after

    def sort(self) -> None:
        """Sort by ``COLUMNS`` turns at a time; only conversations that go on are looked at again."""
        at, group, start = np.arange(len(self.ids)), np.zeros(len(self.ids), np.int64), 0
        while len(at):
            rows = self.order[at]
            column = start + np.arange(COLUMNS)
            there = column < self.lengths[rows][:, None]
            matrix = np.zeros(there.shape, np.int64)
            matrix[there] = self.turn_ids[(self.first[rows][:, None] + column)[there]]
            by = np.lexsort((self.ids[rows], *matrix.T[::-1], group))
            self.order[at], matrix, group = rows[by], matrix[by], group[by]
            new = np.ones(matrix.shape, bool)
            new[1:] = matrix[1:] != matrix[:-1]
            new[1:, 0] |= group[1:] != group[:-1]
            new = np.logical_or.accumulate(new, axis=1)
            found = new.any(1) & (self.shared[at] < 0)
            self.shared[at[found]] = start + new[found].argmax(1)
            self.blocks.append((start, at, matrix > 0, new))
            goes_on = self.lengths[self.order[at]] > start + COLUMNS
            group = np.cumsum(new[:, -1])[goes_on]
            at, start = at[goes_on], start + COLUMNS
        same = self.shared < 0
        self.shared[same] = self.lengths[self.order[same]]

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each depth with the places of its conversations and where among them its nodes start."""
        if len(self.ids):
            yield 0, np.arange(len(self.ids)), np.zeros(1, np.int64)
        for start, at, there, new in self.blocks:
            for j in range(COLUMNS):
                members = np.flatnonzero(there[:, j])
                if not len(members):
                    break
                yield start + j + 1, at[members], np.flatnonzero(new[members, j])

    def path(self, place: int, depth: int) -> list[str]:
        """Names of the nodes on the path to the conversation at ``place``, down to ``depth``."""
        start = self.first[self.order[place]]
        name, found = hashlib.md5(), []
        for d in range(depth + 1):
            if d:
                name.update(np.array([half[start + d - 1] for half in self.halves]).tobytes())
            found.append(name.hexdigest())
        return found

    def nodes(self) -> Iterator[pa.Table]:
        """All nodes, depth by depth, with sums over this shard's conversations.

        The words that sharing saves are those of all members from the node on, less those of
        the subtree's nodes, counted where each first occurs. Both are sums over
        conversations, as are children and leaves, so the parts of a node just add up. A node
        that other shards have too gets a name and lists the conversations that end there.
        """
        ids, lengths, first = self.ids[self.order], self.lengths[self.order], self.first[:-1][self.order]
        ends = self.words[first + lengths]
        leaf = np.append(self.shared[1:], self.after) < lengths
        edges = [(0, self.path(0, self.before)), (len(ids) - 1, self.path(-1, self.after))]
        least, names, node = np.zeros(1, np.int64), np.full(1, None, object), np.zeros(len(ids), np.int64)
        for depth, at, starts in self.levels():
            heads, done, own = at[starts], lengths[at] == depth, max(depth - 1, 0)
            words = lambda turn: ends[at] - self.words[first[at] + np.minimum(turn, lengths[at])]
            total = lambda x: pa.array(np.add.reduceat(x.astype(np.int64), starts))
            parents = node[heads]
            parent_ids, parent_names = least[parents], names[parents]
            least, names = np.minimum.reduceat(ids[at], starts), np.full(len(starts), None, object)
            node[at] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(at))))
            for place, path in edges:
                if depth < len(path):
                    names[node[place]] = path[depth]
            listed = np.split(ids[at[done]], np.cumsum(np.add.reduceat(done.astype(np.int64), starts))[:-1])
            listed = [",".join(map(str, x.tolist())) for x in listed]
            yield pa.table({
                "conv_id": least, "depth": np.full(len(starts), depth),
                "parent_conv_id": pa.array(parent_ids, mask=np.full(len(starts), depth == 0)),
                "n_convs": total(np.ones(len(at))),
                "n_children": total((self.shared[at] <= depth) & (lengths[at] > depth)),
                "n_leaves": total(leaf[at]),
                "saved_tokens": total(words(own) - words(np.maximum(own, self.shared[at]))),
                "ends_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in listed],
                "name": pa.array(names, pa.string()), "parent_name": pa.array(parent_names, pa.string()),
                "ends": pa.array([x if name else None for x, name in zip(listed, names)], pa.string())})


def _shard_nodes(table: pa.Table) -> pa.Table:
    shard = Shard(table, table["before"][0].as_py(), table["after"][0].as_py())
    nodes = pa.concat_tables(shard.nodes())
    return nodes.append_column("shard", pa.repeat(table["shard"][0], len(nodes)).cast(pa.int32()))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which come one after another in the order of their shards."""
    node, digest = None, None
    done = lambda: pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], _SCHEMA)
    for batch in batches:
        for part in batch.to_pylist():
            ends = part.pop("ends")
            if node is None or part["name"] != node["name"]:
                if node:
                    yield done()
                node, digest, any_ends = part, hashlib.sha256(ends.encode()), bool(ends)
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for key in _SUMS:
                node[key] += part[key]
            if ends:
                digest.update(f"{',' * any_ends}{ends}".encode())
                any_ends = True
    if node:
        yield done()


def _common(a: str, b: str) -> Column:
    """How many turns two sequences share from the first on; -1 if one is null."""
    n = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), n), F.slice(b, F.lit(1), n), lambda x, y: x == y)
    other = F.array_position(same, F.lit(False))
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).when(other > 0, other - 1).otherwise(n).cast("int")


def prefix_trie(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: a node for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text. Conversations are range-sharded in the order
    of their turns, so that those with a common start are neighbours, also where a third of
    them are copies. Each shard numbers its turns, sorts padded matrices of these numbers,
    marks where a node starts by the changes from row to row, and sums up every depth.
    Nodes that span shards are then joined from their parts.

    One row per node: conv_id (the smallest member), depth (0 for the root), parent_conv_id
    (the parent's conv_id, null for the root), n_convs (members), n_children, n_leaves (of
    the subtree), saved_tokens (words that needn't be stored or read again, over the
    subtree) and ends_sha256 (of the comma-joined ids of the members that end there).

    A null role or text counts as empty. Turns with the same number follow by role, then by
    text; a null number comes first, and repeated rows are turns of their own. Rows without
    a conv_id are left out. ``every`` may name conversations (conv_id) that have no turns. An
    empty table has no nodes. The fingerprints of one conversation's turns must fit in
    memory, 20 bytes a turn. Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    sequences = turn_sequences(turns, every)
    ranged = saved(sequences.repartitionByRange("turns", "conv_id").withColumn("shard", F.spark_partition_id()), "conversations")
    row, by_shard = F.struct("turns", "conv_id"), Window.orderBy("shard")
    edges = (ranged.groupBy("shard").agg(F.min(row)["turns"].alias("first"), F.max(row)["turns"].alias("last"))
             .select("shard", "first", "last", F.lag("last").over(by_shard).alias("left"), F.lead("first").over(by_shard).alias("right"))
             .select("shard", _common("left", "first").alias("before"), _common("last", "right").alias("after")))
    nodes = saved(ranged.join(edges, "shard").groupBy("shard").applyInArrow(
        _shard_nodes, f"{_NODE}, ends_sha256 string, name string, parent_name string, ends string, shard int"), "trie-nodes")
    parts = nodes.filter("name is not null").repartition("name").sortWithinPartitions("name", "shard")
    spanning = saved(parts.select(*_SCHEMA.names, "ends").mapInArrow(_joined, f"{_NODE}, ends_sha256 string, name string, parent_name string"),
                     "spanning-nodes")
    nodes = nodes.filter("name is null").select(*_SCHEMA.names).union(spanning)
    parents = spanning.select(F.col("name").alias("of_name"), F.col("conv_id").alias("of_conv"))
    columns = [c for c in _SCHEMA.names if "name" not in c]
    below = nodes.join(parents, F.col("parent_name") == F.col("of_name")).withColumn("parent_conv_id", F.col("of_conv"))
    return nodes.filter("parent_name is null").select(*columns).union(below.select(*columns))
