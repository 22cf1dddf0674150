"""The prefix trie of a set of conversations.

Conversations that begin with the same turns share the nodes of these turns, so
a model can read each shared beginning once.  Sorted conversations share most
with their neighbours.  The lengths of these common prefixes are edges between
neighbours; taken from the deepest up, each joins two sets of conversations at
the node where they part.

Sorted conversations are cut into blocks of bounded size, each with a forest of
its own.  Only the prefixes of a block's first and last conversation can go on
in another block.  These are contracted to one row each and added up over all
blocks; all other nodes are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.session import stage

#: A turn in a path: the digest of the conversation up to it, and its text's bytes.
_STEP = np.dtype([("node", "V16"), ("size", ">u8")])
_ROOT = bytes(16)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


class Trie(NamedTuple):
    """``nodes`` and, for each conversation, the node that it ends at."""

    nodes: DataFrame
    ends: DataFrame


def turn_digest(role: Column | str, text: Column | str) -> Column:
    """24 bytes for a turn: a digest of its role and text, then the text's UTF-8 bytes.

    A NULL role or text counts as empty.
    """
    role, text = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.unhex(F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")))


def conversation_trie(conversations: DataFrame) -> Trie:
    """:func:`prefix_trie` of rows with ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(conversations.select("conv_id", "turn", turn_digest("role", "text").alias("digest")))


def prefix_trie(turns: DataFrame) -> Trie:
    """Build the trie of conversations whose turns are given as digests.

    ``turns`` has ``conv_id``, ``turn`` and ``digest`` (see :func:`turn_digest`).
    Turns are ordered by ``turn``, NULL first; turns of equal number are all
    kept, in order of their digests.  A row with a NULL digest adds no turn, but
    its conversation exists even if it has no turns at all.  Rows without a
    conversation id belong to no conversation and are left out.

    Each row of ``nodes`` is a distinct sequence of first turns: ``node`` and
    ``parent`` (16 bytes each; the root has no parent), ``depth`` (turns),
    ``conv_id`` (the smallest conversation that starts so), ``parent_conv_id``
    (that of the parent), ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves`` (childless nodes from here down) and
    ``saved_bytes`` (text that need not be read again, from here down).
    ``ends`` has ``conv_id`` and ``node`` for every conversation.  An empty table
    gives no nodes.

    A conversation's path takes 24 bytes a turn and is held as one value.
    """
    turn = F.when(F.col("digest").isNotNull(), F.struct("turn", "digest"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.hex(t["digest"])), "")
    convs = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(joined.alias("turns"))
    paths = stage(convs.select("conv_id", _path(F.unhex("turns")).alias("path")), "paths")

    id_type = paths.schema["conv_id"].dataType
    sums = [T.StructField(name, T.LongType()) for name in _SUMS]
    node = [T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType()), T.StructField("depth", T.LongType())]
    schema = T.StructType([*node, T.StructField("conv_id", id_type), *sums])
    edges = [T.StructField("block", T.LongType()), T.StructField("first", T.BinaryType()), T.StructField("last", T.BinaryType())]
    found = T.StructType([*schema, T.StructField("parent_conv_id", id_type), T.StructField("final", T.BooleanType()), *edges])

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    forests = stage(ordered.mapInArrow(_forests(to_arrow_schema(found)), found), "forests")
    borders = forests.where("block IS NOT NULL").select("block", "first", "last").repartition(1).sortWithinPartitions("block")
    shared = borders.mapInArrow(_across_borders(to_arrow_schema(schema)), schema)
    merged = stage(
        forests.where("NOT final").select(*schema.names).unionByName(shared).groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _SUMS)
        ),
        "merged-nodes",
    )
    final = forests.where("final").select(*schema.names, "parent_conv_id")
    below = final.where("parent_conv_id IS NULL").drop("parent_conv_id").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = final.where("parent_conv_id IS NOT NULL").unionByName(below.join(parents, "parent", "left"))
    end = F.when(F.octet_length("path") > 0, F.substring("path", -_STEP.itemsize, 16)).otherwise(F.lit(_ROOT))
    return Trie(nodes, paths.select("conv_id", end.alias("node")))


@F.pandas_udf(T.BinaryType())
def _path(turns: pd.Series) -> pd.Series:
    """Replace each turn's digest by one of the conversation up to that turn."""

    def path(turns: bytes) -> bytes:
        steps, node = [], _ROOT
        for at in range(0, len(turns), _STEP.itemsize):
            node = hashlib.blake2b(node + turns[at : at + 16], digest_size=16).digest()
            steps += node, turns[at + 16 : at + _STEP.itemsize]
        return b"".join(steps)

    return turns.map(path)


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share.  A step names all turns up to it."""
    low, high = 0, min(len(a), len(b)) // _STEP.itemsize
    while low < high:
        middle = (low + high) // 2
        at = slice(middle * _STEP.itemsize, middle * _STEP.itemsize + 16)
        low, high = (middle + 1, high) if a[at] == b[at] else (low, middle)
    return low


class Forest:
    """The trie of one block of sorted paths.

    ``tree`` starts with one entry for each path.  An entry stands for all nodes
    from its own depth up to the one below its parent, as they have the same
    conversations.
    """

    def __init__(self, paths: list[bytes], ids: list):
        self.ids = ids
        self.steps = np.frombuffer(b"".join(paths), dtype=_STEP)
        lengths = np.array([len(path) // _STEP.itemsize for path in paths])
        self.start = np.concatenate([[0], np.cumsum(lengths)])
        self.sizes = np.concatenate([[0], np.cumsum(self.steps["size"].astype("i8"))])
        shared = np.array([common_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=int)
        self._join(lengths.tolist(), shared)

    def text_bytes(self, rows, turns):
        """Bytes of the first ``turns`` texts of the paths ``rows``."""
        return self.sizes[self.start[rows] + turns] - self.sizes[self.start[rows]]

    def _join(self, depth: list[int], shared: np.ndarray) -> None:
        count = len(depth)
        order = sorted(range(count), key=self.ids.__getitem__)
        lowest = np.argsort(order).tolist()
        first, last, convs, parent = list(range(count)), list(range(count)), [1] * count, [-1] * count
        children, leaves, saved, copy = [0] * count, [0] * count, [0] * count, [False] * count
        group, top = list(range(count)), list(range(count))  # union-find over paths; the tree entry of each set

        def find(row: int) -> int:
            while group[row] != row:
                group[row] = group[group[row]]
                row = group[row]
            return row

        bytes_shared = self.text_bytes(np.arange(1, count), shared).tolist() if count > 1 else []
        turns = shared.tolist()
        for edge in np.argsort(-shared, kind="stable").tolist():
            left, right, at = find(edge), edge + 1, turns[edge]
            a, b = top[left], top[right]
            if depth[a] > at:  # the sets part here: a new branching node
                parent[a] = len(depth)
                for column, value in (
                    (depth, at), (first, first[a]), (last, last[a]), (convs, convs[a]), (parent, -1), (children, 1),
                    (leaves, leaves[a] or 1), (saved, saved[a]), (copy, False), (lowest, lowest[a]),
                ):
                    column.append(value)
                a = top[left] = parent[a]
            if depth[b] > at:
                parent[b] = a
                children[a] += 1
                leaves[a] += leaves[b] or 1
            else:
                copy[b] = True
            convs[a] += convs[b]
            saved[a] += saved[b] + bytes_shared[edge]
            lowest[a] = min(lowest[a], lowest[b])
            last[a] = last[b]
            group[right] = left
        self.tree = pd.DataFrame(
            {"depth": depth, "first": first, "last": last, "convs": convs, "parent": parent, "children": children,
             "leaves": np.maximum(leaves, 1), "saved": saved, "lowest": np.array(order)[lowest]}
        )
        self.tree["open"] = (self.tree["first"] == 0) | (self.tree["last"] == count - 1)
        self.kept = ~np.array(copy)

    def _names(self, rows: np.ndarray, depth: np.ndarray) -> list:
        at = np.maximum(self.start[rows] + depth - 1, 0)
        names = self.steps["node"][at].tolist() if len(self.steps) else [_ROOT] * len(at)
        return [bytes(name) if turns > 0 else _ROOT if turns == 0 else None for name, turns in zip(names, depth.tolist())]

    def nodes(self) -> dict[str, list]:
        """All nodes, as columns.  ``final`` ones lie in this block alone."""
        tree = self.tree[self.kept]
        above = np.where(tree["parent"] < 0, -1, self.tree["depth"].to_numpy()[tree["parent"]])
        chain = tree["depth"].to_numpy() - above
        each = tree.loc[tree.index.repeat(chain)]
        depth = each["depth"].to_numpy() - np.concatenate([np.arange(length) for length in chain])
        deepest, highest = depth == each["depth"].to_numpy(), depth == np.repeat(above, chain) + 1
        first, final = each["first"].to_numpy(), ~each["open"].to_numpy()
        owner = self.tree.loc[np.where(highest & (each["parent"] >= 0), each["parent"], each.index)]
        known = final & ~owner["open"].to_numpy()
        read_once = self.text_bytes(first, np.maximum(depth - 1, 0))
        return {
            "node": self._names(first, depth),
            "parent": self._names(first, depth - 1),
            "depth": depth,
            "conv_id": [self.ids[row] for row in each["lowest"]],
            "n_convs": each["convs"],
            "n_children": np.where(deepest, each["children"], 1),
            "n_leaves": each["leaves"],
            "saved_bytes": each["saved"] - (each["convs"] - 1) * read_once,
            "parent_conv_id": [self.ids[row] if is_known else None for row, is_known in zip(owner["lowest"], known)],
            "final": final,
        }


def _table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of these columns; those of the schema that are missing are NULL."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema
    )


def _forests(schema: pa.Schema, block_bytes: int = 16 << 20):
    """Turn a partition of sorted paths into the nodes of its blocks, each followed by its borders."""

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        paths, ids, size = [], [], 0

        def finished():
            yield _table(Forest(paths, ids).nodes(), schema)
            yield _table({"block": [block], "first": [paths[0]], "last": [paths[-1]]}, schema)

        for batch in batches:
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                paths.append(path)
                ids.append(conv_id)
                size += len(path) + 64
                if size >= block_bytes:
                    yield from finished()
                    paths, ids, size, block = [], [], 0, block + 1
        if paths:
            yield from finished()

    return forests


def _across_borders(schema: pa.Schema):
    """What nodes count twice, or save, where one block's last path meets the next one's first."""

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for first, last in zip(batch.column("first").to_pylist(), batch.column("last").to_pylist()):
                if before is not None:
                    turns = common_turns(before, first)
                    steps = np.frombuffer(first, dtype=_STEP)[:turns]
                    names = [_ROOT, *map(bytes, steps["node"].tolist())]
                    read = np.concatenate([[0, 0], np.cumsum(steps["size"].astype("i8"))])
                    depth = np.arange(turns + 1)
                    yield _table(
                        {
                            "node": names,
                            "parent": [None, *names[:-1]],
                            "depth": depth,
                            "n_convs": np.zeros_like(depth),
                            "n_children": np.where(depth < turns, -1, 0),
                            "n_leaves": np.full_like(depth, -(turns * _STEP.itemsize == len(before))),
                            "saved_bytes": read[-1] - read[:-1],
                        },
                        schema,
                    )
                before = last

    return across
