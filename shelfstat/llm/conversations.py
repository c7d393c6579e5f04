"""The prefix trie of conversations: which turns many of them begin with.

A node stands for the first turns of one or more conversations, its members.
Totals over subtrees are summed by time-forward processing:

1. A node's key is the combined hash of its numbered turns, so a running
   hash over each conversation names all nodes on its way.
2. Nodes that more than one in TOP_NODES turns leads to are the top of the
   trie. There are fewer than TOP_NODES of them, whatever the input. The
   subtrees below them are dealt to shards, so a first turn that a third of
   all conversations share doesn't bring these together.
3. A shard sorts its nodes from the deepest level up. Each finished node waits
   in a queue for its parent, which adds it up. Queues spill to disk.
4. Shard roots are summed for each parent, and the top is processed alike.
"""

from __future__ import annotations

import dataclasses
import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.plans.frames import materialize

#: Fewer nodes than this are processed above the shards.
TOP_NODES = 4096
#: Nodes that a queue holds in memory, and that it reads back at once.
ROOM, BLOCK = 500_000, 20_000
#: Consecutive ids that are written out together.
ID_BLOCK = 1000
COUNTS = ["depth", "conv_id", "n_convs", "size", "n_children", "n_leaves", "saved_bytes", "parent_conv_id", "has_parent"]
NODE = np.dtype([("key", "S16"), ("up", "S16"), *((name, "i8") for name in COUNTS)])
NODE_SCHEMA = ", ".join(["key binary", "up binary", *(f"{name} long" for name in COUNTS)])


@dataclasses.dataclass(frozen=True)
class Trie:
    """`nodes` has one row for each node, `ends` one for each conversation: the key of its last node, and conv_id."""

    nodes: DataFrame
    ends: DataFrame


class Run:
    """Nodes in the order of their parents' keys, in memory or in a temporary file that goes with this object."""

    def __init__(self, nodes: np.ndarray, spill: bool):
        self.nodes, self.file = nodes[np.argsort(nodes["up"], kind="stable")], None
        if spill:
            self.file = tempfile.TemporaryFile()
            self.nodes.tofile(self.file)
            self.file.seek(0)
            self.nodes = self.nodes[:0]

    def take(self, last: bytes | None) -> Iterator[np.ndarray]:
        """The next nodes, up to those whose parent is `last`, or all."""
        while True:
            end = len(self.nodes) if last is None else int(np.searchsorted(self.nodes["up"], last, "right"))
            yield self.nodes[:end]
            self.nodes = self.nodes[end:]
            if len(self.nodes) or self.file is None:
                return
            self.nodes = np.fromfile(self.file, NODE, BLOCK)
            if not len(self.nodes):
                self.file.close()
                self.file = None


class ParentQueue:
    """Finished nodes of one level that wait for their parents, taken in the order of the parents' keys."""

    def __init__(self, room: int = ROOM):
        self.room, self.new, self.held, self.runs = room, [], 0, []

    def push(self, nodes: np.ndarray) -> None:
        self.new.append(nodes)
        self.held += len(nodes)
        if self.held > self.room:
            self._sort(spill=True)

    def _sort(self, spill: bool) -> None:
        if self.new:
            self.runs.append(Run(np.concatenate(self.new), spill))
            self.new, self.held = [], 0

    def take(self, last: bytes | None = None) -> Iterator[np.ndarray]:
        self._sort(spill=False)
        for run in self.runs:
            yield from run.take(last)


def _from_arrow(batch: pa.RecordBatch) -> np.ndarray:
    nodes = np.zeros(batch.num_rows, NODE)
    for name in NODE.names:
        column = batch.column(name)
        nodes[name] = np.frombuffer(b"".join(column.to_pylist()), "S16") if NODE[name].kind == "S" else column.to_numpy()
    return nodes


def _to_arrow(nodes: np.ndarray) -> pa.RecordBatch:
    binary = lambda values: pa.Array.from_buffers(pa.binary(16), len(nodes), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())
    columns = [binary(nodes[name]) if NODE[name].kind == "S" else pa.array(nodes[name]) for name in NODE.names]
    return pa.RecordBatch.from_arrays(columns, names=list(NODE.names))


def add_up(batches: Iterator[np.ndarray], room: int = ROOM) -> Iterator[np.ndarray]:
    """Complete the totals of nodes that come from the deepest level up, each level by key.

    Nodes may come with totals of children from elsewhere. Each node leaves
    when its parent has come, with the parent's conv_id. Nodes whose parent
    doesn't come leave without one.
    """
    level, waiting, filling = None, ParentQueue(room), ParentQueue(room)
    for batch in batches:
        for nodes in np.split(batch, np.flatnonzero(np.diff(batch["depth"])) + 1):
            if len(nodes) and nodes["depth"][0] != level:
                yield from waiting.take()
                if level is not None and nodes["depth"][0] < level - 1:
                    yield from filling.take()
                level, waiting, filling = nodes["depth"][0], filling, ParentQueue(room)
            for children in waiting.take(nodes["key"][-1]) if len(nodes) else ():
                at = np.searchsorted(nodes["key"], children["up"])
                here = nodes["key"][at] == children["up"]
                children, at = children.copy(), at[here]
                children["parent_conv_id"][here], children["has_parent"][here] = nodes["conv_id"][at], 1
                np.add.at(nodes["n_children"], at, 1)
                for total in ("n_leaves", "saved_bytes"):
                    np.add.at(nodes[total], at, children[total][here])
                yield children
            nodes["n_leaves"][nodes["n_children"] == 0] = 1
            nodes["saved_bytes"] += (nodes["n_convs"] - 1) * nodes["size"]
            filling.push(nodes)
    yield from waiting.take()
    yield from filling.take()


def _total(nodes: DataFrame) -> DataFrame:
    """`add_up` in every partition of `nodes`."""
    in_order = nodes.select(*NODE.names).sortWithinPartitions(F.desc("depth"), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_arrow(found) for found in add_up(map(_from_arrow, batches)) if len(found))

    return in_order.mapInArrow(run, NODE_SCHEMA)


def _key(a: str, b: str) -> Column:
    """Two hashes as one key of 16 bytes."""
    return F.unhex(F.concat(*(F.lpad(F.hex(part), 16, "0") for part in (a, b))))


def _ways(turns: DataFrame) -> DataFrame:
    """Every turn of a conversation with its node (a, b), the node before (up_a, up_b), and if it is the last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), F.octet_length(text).cast("long").alias("size")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # with its number in it, no turn occurs twice in a conversation, and equal turns can't cancel out
    numbered = hashed.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("x").over(order).isNull()})
    own = numbered.withColumns({"own_a": F.xxhash64("depth", "x", "y"), "own_b": F.xxhash64(F.lit(1), "depth", "x", "y")})
    placed = own.withColumns({"a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far)})
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in ("a", "b")]
    return placed.select("conv_id", "depth", "size", "last", "a", "b", *before)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of conversations, from turns (conv_id, turn, role, text) in any order.

    Turns are ordered by `turn`, null first, and equal numbers by a hash of
    role and text. A null role or text counts as empty. Turns without
    conv_id belong to no conversation. `conversations` may list more conv_ids,
    which count even if they have no turns. Other columns are ignored.

    Nodes have: key and up (the parent's key), conv_id (the smallest
    member), depth (number of turns; 0 is the root), parent_conv_id, n_convs
    (members), n_children, n_leaves (nodes without children in the subtree) and
    saved_bytes: text bytes in the subtree that members repeat, which shared
    storage or computation of prefixes would save. Without any conversation
    there are no nodes.
    """
    ways = materialize(_ways(turns))
    top = ways.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") * TOP_NODES > ways.count()).select("a", "b", F.lit(True).alias("top"))
    below = F.when(F.col("top").isNull(), F.col("a"))
    first_below = F.first(below, ignorenulls=True).over(Window.partitionBy("conv_id").orderBy("depth"))
    placed = ways.join(F.broadcast(top), ["a", "b"], "left").withColumn("shard", first_below)
    same = [F.any_value(name).alias(name) for name in ("up_a", "up_b", "depth", "size", "shard")]
    nodes = placed.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    nothing = {name: F.lit(0).cast("long") for name in ("n_children", "n_leaves", "saved_bytes", "parent_conv_id", "has_parent")}
    nodes = materialize(nodes.select("*", _key("a", "b").alias("key"), _key("up_a", "up_b").alias("up")).withColumns(nothing))

    ends = ways.where("last").select(_key("a", "b").alias("key"), "conv_id")
    root_key = F.lit(bytes(16))
    if conversations is not None:
        more = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(more.select(root_key.alias("key"), "conv_id"))
    ends = materialize(ends)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.withColumns({"key": root_key, "up": F.lit(b"no parent       "), "depth": F.lit(0).cast("long"), "size": F.lit(0).cast("long"), **nothing})

    done = materialize(_total(nodes.where(F.col("shard").isNotNull()).repartition("shard")))
    sums = [F.count("*").alias("n_children"), *(F.sum(name).alias(name) for name in ("n_leaves", "saved_bytes"))]
    from_shards = done.where("has_parent = 0").groupBy(F.col("up").alias("key")).agg(*sums)
    upper = nodes.where(F.col("shard").isNull()).select(*NODE.names).unionByName(root.select(*NODE.names))
    upper = upper.drop("n_children", "n_leaves", "saved_bytes").join(from_shards, "key", "left").fillna(0, ["n_children", "n_leaves", "saved_bytes"])
    upper = materialize(_total(upper.coalesce(1)))

    parents = upper.select(F.col("key").alias("up"), F.col("conv_id").alias("upper_conv_id"))
    parent = F.when(F.col("has_parent") == 1, F.col("parent_conv_id")).otherwise(F.col("upper_conv_id")).alias("parent_conv_id")
    every = done.unionByName(upper).join(F.broadcast(parents), "up", "left")
    return Trie(every.select("key", "up", "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_bytes"), ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """key and ends_sha256: the hash of the ascending decimal conv_ids, joined by commas, that end at a node.

    Ids are written out in blocks, and the blocks of a node are hashed one
    after the other, so any number of conversations may be equal.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda id: id.cast("string")), ",")
    blocks = ends.groupBy("key", block).agg(ids.alias("ids")).repartition("key").sortWithinPartitions("key", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found: list[tuple[bytes, str]] = []
            for next_key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if next_key == key:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], names=["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return blocks.select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def summarize(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `build_trie` with a digest of the conversations that end at each, for comparing tries."""
    trie = build_trie(turns, conversations)
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return trie.nodes.join(digest_ends(trie.ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), digest
    )
