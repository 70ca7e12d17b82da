"""The tree of shared conversation openings, and what caching them would save.

Conversations are cut into range shards in the order of their turns.  Each
shard builds ternary search trees over its own dictionary of turns; only the
nodes that neighbouring trees share are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import slice_count
from tidemark.session import ensure_checkpoint_dir

CODE = 16  # bytes of a turn's digest
TREE_TURNS = 200_000  # turns in one tree, so a task's memory doesn't grow with its shard
NO_ID = (1 << 63) - 1
CHUNK = 10_000
NODES = ("shard int, key binary, parent_key binary, shared boolean, conv_id long, parent_conv_id long, depth long, "
         "n_convs long, n_children long, n_leaves long, saved long")


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1 with the median of every range before the rest of it."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths share at their start; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // CODE
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * CODE] == b[:middle * CODE] else (low, middle - 1)
    return low


class TurnTree:
    """A ternary search tree over turns: each node is one distinct opening.

    At a node, ``less`` and ``more`` lead to other turns at the same place of
    a conversation and ``down`` to the turns behind it.  Node 0 is the root.
    """

    def __init__(self) -> None:
        self.turn, self.less, self.more, self.down, self.above = [-1], [0], [0], [0], [0]
        self.depth, self.size, self.key = [0], [0], [hashlib.md5(b"").digest()]
        self.members, self.least = [0], [NO_ID]

    def insert(self, path: bytes, turns: list[int], sizes: list[int], count: int, conv_id: int) -> None:
        """Add ``count`` conversations with one path, of which ``conv_id`` is the smallest."""
        at, digest = 0, hashlib.md5()
        for i, (turn, size) in enumerate(zip(turns, sizes, strict=True)):
            digest.update(path[i * CODE:(i + 1) * CODE])
            links, place, node = self.down, at, self.down[at]
            while node and self.turn[node] != turn:
                links, place = (self.less if turn < self.turn[node] else self.more), node
                node = links[place]
            if not node:
                node = links[place] = len(self.turn)
                for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.down, 0), (self.above, at),
                                      (self.depth, i + 1), (self.size, size), (self.key, digest.digest()),
                                      (self.members, 0), (self.least, NO_ID)):
                    column.append(value)
            at = node
        self.members[at] += count
        self.least[at] = min(self.least[at], conv_id)

    def chain(self, turns: list[int], depth: int) -> list[int]:
        """The nodes of a path from the root to ``depth``."""
        nodes = [0] if depth >= 0 else []
        for turn in turns[:max(depth, 0)]:
            node = self.down[nodes[-1]]
            while self.turn[node] != turn:
                node = self.less[node] if turn < self.turn[node] else self.more[node]
            nodes.append(node)
        return nodes


def tree_nodes(rows: list[tuple], before: bytes | None, after: bytes | None, shard: int) -> pa.RecordBatch:
    """The nodes of the conversations in ``rows``: (path, sizes, count, conv_id) in the order of paths.

    ``before`` and ``after`` are the paths next to them in other trees.  A node
    that another tree has too counts as new, for its parent and its own text,
    only in the first of them, and as a leaf in none if a later one extends it:
    so the parts of a shared node just add up.
    """
    codes = {path[i:i + CODE] for path, *_ in rows for i in range(0, len(path), CODE)}
    number = {code: n for n, code in enumerate(sorted(codes))}
    turns = [[number[path[i:i + CODE]] for i in range(0, len(path), CODE)] for path, *_ in rows]
    tree = TurnTree()
    for i in median_order(len(rows)):
        path, sizes, count, conv_id = rows[i]
        tree.insert(path, turns[i], sizes, count, conv_id)
    old = set(tree.chain(turns[0], common_turns(before, rows[0][0])))
    extended = set(tree.chain(turns[-1], common_turns(rows[-1][0], after)))
    shared = old | extended | {0}
    n = len(tree.turn)
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # a node is always made after the one above it
        new = node not in old
        leaves[node] += not tree.down[node] and node not in extended
        saved[node] += (tree.members[node] - new) * tree.size[node]
        if node:
            up = tree.above[node]
            children[up] += new
            for column in (tree.members, leaves, saved):
                column[up] += column[node]
            tree.least[up] = min(tree.least[up], tree.least[node])
    up = tree.above
    return pa.record_batch([
        pa.array([shard] * n, pa.int32()), pa.array(tree.key, pa.binary()),
        pa.array([tree.key[up[i]] if i else None for i in range(n)], pa.binary()), pa.array([i in shared for i in range(n)]),
        pa.array(tree.least), pa.array([None if up[i] in shared else tree.least[up[i]] for i in range(n)], pa.int64()),
        *(pa.array(c, pa.int64()) for c in (tree.depth, tree.members, children, leaves, saved))],
        names=["shard", "key", "parent_key", "shared", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved"])


def shard_trees(edges: dict[int, tuple[bytes | None, bytes | None]], tree_turns: int):
    """A function that turns the sorted rows of a shard into nodes, one tree after another."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before, shard = [], 0, None, None
        for batch in batches:
            for shard_, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if shard is None:
                    shard, before = shard_, edges[shard_][0]
                if size >= tree_turns:
                    yield tree_nodes(held, before, row[0], shard)
                    held, size, before = [], 0, held[-1][0]
                held.append(tuple(row))
                size += len(row[0]) // CODE + 1
        if held:
            yield tree_nodes(held, before, edges[shard][1], shard)
    return build


def conversation_paths(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Each conversation's id, ``path`` (the digests of its turns in a row) and ``sizes``, the bytes of their texts."""
    turns = F.transform(turns_col, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    # The length of the role tells where the text begins.
    code = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    return conversations.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(F.transform(turns, code), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform(turns, lambda t: F.octet_length(t["text"]).cast("long")), F.array().cast("array<bigint>")).alias("sizes"))


def prefix_tree(paths: DataFrame, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``paths``.

    ``paths`` comes from :func:`conversation_paths`.  An opening is the first
    ``depth`` turns (role and text) of one or more conversations; the root has
    depth 0 and no text.  Per opening: ``key``, the MD5 digest of its path;
    ``conv_id``, the smallest conversation that begins with it, and
    ``parent_conv_id``, that of the opening one turn shorter (null for the
    root); ``n_convs`` conversations that begin with it, ``n_children``
    openings one turn longer, ``n_leaves`` longest openings below it or itself,
    and ``saved``: the bytes of text that need not be read again, here and
    below, if each opening is read once for all its conversations.  Repeated
    rows count each time.  A null id counts as the greatest, 2**63 - 1.
    Conversations without turns belong to the root; an empty table has no rows.
    A search tree is closed once it holds ``tree_turns`` turns, which bounds
    the memory of a task.
    """
    spark = paths.sparkSession
    ensure_checkpoint_dir(spark)
    # Equal conversations become one row before any of them are sorted.
    distinct = paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("count"), F.min("conv_id").alias("conv_id"))
    shards = distinct.repartitionByRange(slice_count(distinct), "path").sortWithinPartitions("path") \
        .select(F.spark_partition_id().alias("shard"), "path", "sizes", "count", "conv_id").checkpoint()
    ends = shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()  # one row for each shard
    first, last = [bytes(r[1]) for r in ends], [bytes(r[2]) for r in ends]
    edges = {r.shard: (last[i - 1] if i else None, first[i + 1] if i + 1 < len(ends) else None) for i, r in enumerate(ends)}
    nodes = shards.sortWithinPartitions("shard", "path").mapInArrow(shard_trees(edges, tree_turns), NODES).checkpoint()

    shared = nodes.where("shared")
    merged = shared.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                       *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    known = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    # A parent that several trees share is looked up by shard, so that the children of the root don't meet in one task.
    by_shard = shared.select("shard", F.col("key").alias("parent_key")).distinct().join(known, "parent_key")
    columns = ["key", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved"]
    own = nodes.where("NOT shared")
    return own.where("parent_conv_id IS NOT NULL").select(columns) \
        .unionByName(own.where("parent_conv_id IS NULL").join(by_shard, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("above")).select(columns)) \
        .unionByName(merged.join(known, "parent_key", "left").withColumn("parent_conv_id", F.col("above")).select(columns))


def digest_members(paths: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """For each distinct path its ``key`` and ``ends_sha256``, the digest of its conversations.

    It is the SHA-256 of their decimal ids in ascending order with commas
    between them.  Ids are joined to chunks where they lie sorted; what one
    task reads in order for a path are these chunks, one at a time.
    """
    ids = paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id")

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            out = []
            for key, group in groupby(rows, lambda r: r[0]):
                found = [r[1] for r in group]
                out += [(key, found[i], ",".join(map(str, found[i:i + chunk]))) for i in range(0, len(found), chunk)]
            yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.string()))],
                                  names=["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        done = lambda rows: pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["key", "ends_sha256"])
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key != current:
                    if sha:
                        out.append((current, sha.hexdigest()))
                    current, sha = key, hashlib.sha256(text.encode())
                else:
                    sha.update(b"," + text.encode())
            yield done(out)
        if sha:
            yield done([(current, sha.hexdigest())])

    return ids.repartitionByRange(slice_count(ids), "key", "conv_id").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(join_ids, "key binary, first long, ids string").repartition("key").sortWithinPartitions("key", "first") \
        .mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_report(conversations: DataFrame, tree_turns: int = TREE_TURNS, chunk: int = CHUNK) -> DataFrame:
    """The tree of openings of ``conversations`` (conv_id, turns), with a digest of those that end at each."""
    ensure_checkpoint_dir(conversations.sparkSession)
    paths = conversation_paths(conversations).checkpoint()  # digests only; the texts are read once
    none = hashlib.sha256(b"").hexdigest()
    return prefix_tree(paths, tree_turns).join(digest_members(paths, chunk), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
