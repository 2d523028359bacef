"""What conversations share: a trie of their turns, with the tokens that shared beginnings save.

Conversations sort by the digests of their turns, so those under one node of the
trie stand side by side. Sorted ranges of them are shards, and each shard writes
its part of the trie as balanced parentheses. Nodes that reach into
several shards lie on the border between two, so only those are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import written
from vigil.session import ship_package

#: A turn within a path: digest of role and text, then the bytes of the text.
TURN = np.dtype([("digest", "V16"), ("size", ">i8")])
#: Bytes of one piece of a list of ids.
_PIECE = 1 << 20
_NO_ID = np.iinfo(np.int64).max
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary"


class Excess:
    """The surplus of opening over closing parentheses at each place, with the least of every block of places."""

    def __init__(self, signs: np.ndarray, block: int = 64):
        self.at = np.cumsum(signs)
        self.block = block
        padded = np.full(-(-len(signs) // block) * block, -1, dtype=np.int64)
        padded[: len(signs)] = self.at
        self.rows = padded.reshape(-1, block)
        self.least = [self.rows.min(axis=1)]
        while len(self.least[-1]) > 1:
            below = np.append(self.least[-1], _NO_ID) if len(self.least[-1]) % 2 else self.least[-1]
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def _within(self, blocks: np.ndarray, after: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place of each block beyond ``after`` with an excess of ``goal`` at most; -1 without one."""
        fits = (self.rows[blocks] <= goal[:, None]) & (np.arange(self.block) > after[:, None])
        return np.where(fits.any(axis=1), blocks * self.block + fits.argmax(axis=1), -1)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one; the length of the sequence if it stays open."""
        parts = [self._find_close(opens[i : i + 20_000]) for i in range(0, len(opens), 20_000)]
        return np.minimum(np.concatenate(parts), len(self.at)) if parts else opens

    def _find_close(self, opens: np.ndarray) -> np.ndarray:
        goal = self.at[opens] - 1
        found = self._within(opens // self.block, opens % self.block, goal)
        left = np.flatnonzero(found < 0)
        node, level = opens[left] // self.block, np.full(len(left), -1)
        # Up to the first later block or group of blocks that gets low enough, then down to its first place.
        for k, least in enumerate(self.least):
            beside = np.minimum(node + 1, len(least) - 1)
            hit = (level < 0) & (node % 2 == 0) & (node + 1 < len(least)) & (least[beside] <= goal[left])
            level[hit] = k
            node = np.where(hit, node + 1, np.where(level < 0, node // 2, node))
        found[left[level < 0]] = len(self.at)
        for k in range(len(self.least) - 1, 0, -1):
            down = level == k
            first = 2 * node[down]
            node[down] = first + (self.least[k - 1][first] > goal[left[down]])
            level[down] = k - 1
        inside = level == 0
        found[left[inside]] = self._within(node[inside], np.full(inside.sum(), -1), goal[left[inside]])
        return found


def common_depths(paths: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each conversation has in common with the one before; 0 for the first."""
    common = np.zeros(len(lengths), dtype=np.int64)
    alike, depth = np.arange(1, len(lengths)), 0
    while len(alike):
        alike = alike[(lengths[alike] > depth) & (lengths[alike - 1] > depth)]
        alike = alike[paths[firsts[alike] + depth] == paths[firsts[alike - 1] + depth]]
        common[alike] += 1
        depth += 1
    return common


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from each ``first`` to its ``last``, both included."""
    result, width, step = np.empty(len(first), dtype=values.dtype), last - first + 1, 1
    while len(values):
        here = (width >= step) & (width < 2 * step)
        result[here] = np.minimum(values[first[here]], values[last[here] - step + 1])
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return result


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a path."""
    total = hashlib.blake2b(digest_size=16)
    keys = [total.digest()]
    for at in range(0, depth * TURN.itemsize, TURN.itemsize):
        total.update(path[at : at + TURN.itemsize])
        keys.append(total.digest())
    return keys


def trie_part(paths: list[bytes], conv_ids: np.ndarray, counts: np.ndarray, ends: list[str | None]) -> dict[str, list | np.ndarray]:
    """The nodes that a shard holds, all or in part.

    ``paths`` are distinct and sorted. A count of 0 marks the last path of the
    shard before and the first one of the shard after; they show which nodes
    began earlier or go on. Such nodes carry a digest in ``node``, and those
    below one carry its digest in ``parent``; the rest is complete.
    """
    lengths = np.array([len(path) for path in paths], dtype=np.int64) // TURN.itemsize
    turns = np.frombuffer(b"".join(paths), dtype=TURN)
    firsts = np.cumsum(lengths) - lengths
    common = common_depths(turns["digest"], firsts, lengths)
    rows, real = np.arange(len(paths)), counts > 0

    # Each path closes what it doesn't share with the one before and opens the rest. The root opens first.
    opened = lengths - common
    opened[0] += 1
    closed = np.append(0, lengths[:-1] - common[1:])
    signs = np.repeat(np.tile([-1, 1], len(paths)), np.stack([closed, opened], axis=1).ravel())
    excess = Excess(signs)
    opens = np.flatnonzero(signs > 0)
    closes = excess.find_close(opens)
    row, depth = np.repeat(rows, opened), excess.at[opens] - 1

    # A path opens its last node last, so counting these gives the last path under every node.
    path_ends = np.cumsum(opened) - 1
    last_row = np.searchsorted(opens[path_ends], closes) - 1
    last_node = np.searchsorted(opens, closes) - 1
    leaf = (np.append(signs[1:], -1)[opens] < 0) & real[row]

    size = np.where(depth > 0, turns["size"][np.maximum(firsts[row] + depth - 1, 0)] if len(turns) else 0, 0).astype(np.int64)
    sizes_before = np.append(0, np.cumsum(turns["size"].astype(np.int64)))
    whole = sizes_before[firsts + lengths] - sizes_before[firsts]
    above = sizes_before[firsts[row] + np.maximum(depth - 1, 0)] - sizes_before[firsts[row]]

    def total(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last + 1] - sums[first]

    nodes = np.arange(len(opens))
    n_convs = total(counts, row, last_row)
    saved = total(counts * whole, row, last_row) - n_convs * above - total(size * real[row], nodes, last_node)

    # The parent of a node is the last one before it that is a turn shorter.
    by_depth = np.argsort(depth, kind="stable")
    order = depth[by_depth] * len(nodes) + by_depth
    parent = np.where(depth > 0, by_depth[np.maximum(np.searchsorted(order, (depth - 1) * len(nodes) + nodes) - 1, 0)], -1)
    children = np.bincount(parent[(depth > 0) & real[row]], minlength=len(nodes))

    earlier = ~real[row] & (row == 0)
    later = ~real[last_row] & (last_row > 0)
    held = n_convs > 0
    own = np.flatnonzero(real)
    starts, ends_ = (_keys(paths[own[i]], int(lengths[own[i]])) for i in (0, -1))
    keys = [(starts if before else ends_)[d] if (before or after) and here else None for before, after, here, d in zip(earlier, later, held, depth)]
    least = least_between(np.where(real, conv_ids, _NO_ID), row, last_row)
    ending = [ends[r] if r_depth == lengths[r] else None for r, r_depth in zip(row, depth)]
    kept = np.flatnonzero(held)
    return {
        "conv_id": least[kept], "depth": depth[kept], "parent_conv_id": pa.array(least[parent[kept]], pa.int64(), mask=parent[kept] < 0),
        "n_convs": n_convs[kept], "n_children": children[kept], "n_leaves": total(leaf, nodes, last_node)[kept], "saved_tokens": saved[kept],
        "ends_sha256": pa.array([ending[i] for i in kept], pa.string()), "node": pa.array([keys[i] for i in kept], pa.binary()),
        "parent": pa.array([keys[parent[i]] if parent[i] >= 0 else None for i in kept], pa.binary()),
    }


def conversation_paths(conversations: DataFrame, donors: int = 5, most_taken: int = 8) -> DataFrame:
    """Rebuild every conversation on the beginning of another: ``conv_id`` and ``path``.

    In each run of ``donors`` ids the first is the donor. A conversation takes up to
    ``most_taken`` turns from it, as many as a checksum of its own id says, in
    place of as many of its own. The path holds 24 bytes a turn (:data:`TURN`).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text)), 16, "0")
    turn = F.concat(F.md5(F.concat_ws("\n", F.length(role), role, text).cast("binary")), size)
    # Turns in one place follow by role and text; the digest decides only between texts that begin alike.
    place = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("begin"), turn.alias("path"))
    donor = F.col("conv_id") - F.col("conv_id") % donors
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), place.alias("place"))
    whole = known.withColumn("donor", donor).repartition("donor").groupBy("donor", "conv_id").agg(F.sort_array(F.collect_list("place"))["path"].alias("turns"))
    first = F.max(F.when(F.col("conv_id") == F.col("donor"), F.slice("turns", 1, most_taken))).over(Window.partitionBy("donor"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most_taken + 1)).cast("int")
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns") - taken, F.lit(0)))
    rebuilt = F.concat(F.slice(F.coalesce(first, F.array().cast("array<string>")), F.lit(1), taken), own)
    return whole.select("conv_id", F.unhex(F.array_join(rebuilt, "")).alias("path"))


def _distinct_paths(paths: DataFrame, shards: int) -> DataFrame:
    """Each path once: ``path``, ``conv_id`` (the smallest), ``n``, ``ends`` and ``shard``.

    ``ends`` is the SHA-256 of all its ids in order, joined by commas. Ranges of
    path and id are joined first, so one path may hold any share of all rows:
    the task that hashes it reads joined pieces, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, group in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), key=lambda row: row[0]):
                ids = [conv_id for _, conv_id in group]
                step = _PIECE // 20
                found += [(path, ids[i], len(ids[i : i + step]), ",".join(map(str, ids[i : i + step]))) for i in range(0, len(ids), step)]
            columns = list(zip(*found)) or [()] * 4
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["path", "conv_id", "n", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        pieces = (piece for batch in batches for piece in zip(*(column.to_pylist() for column in batch.columns)))
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int32()
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["path", "conv_id", "n", "ends", "shard"])
            rows.clear()
            return made

        for path, group in groupby(pieces, key=lambda piece: piece[0]):
            total, first, n = hashlib.sha256(), None, 0
            for _, conv_id, more, ids in group:
                total.update(ids.encode() if first is None else b"," + ids.encode())
                first, n = conv_id if first is None else first, n + more
            rows.append((path, first, n, total.hexdigest(), shard))
            if len(rows) == 10_000:
                yield batch()
        if rows:
            yield batch()

    pieces = (
        paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").select("path", "conv_id")
        .mapInArrow(join, "path binary, conv_id long, n long, ids string")
    )
    return (
        pieces.repartitionByRange(shards, "path").sortWithinPartitions("path", "conv_id")
        .mapInArrow(hashed, "path binary, conv_id long, n long, ends string, shard int")
    )


def _with_borders(distinct: DataFrame) -> DataFrame:
    """Give every shard the last path of the shard before and the first one of the shard after, with ``n`` 0."""
    ranges = distinct.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row per shard, so this order can't outgrow a task.
    order = Window.orderBy("shard")
    beside = ranges.select("shard", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("paths"))
    beside = beside.select("shard", F.explode("paths").alias("path")).where("path is not null")
    return distinct.unionByName(beside.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)


def conversation_trie(conversations: DataFrame, donors: int = 5, most_taken: int = 8, turns_per_shard: int = 500_000) -> DataFrame:
    """Every distinct beginning of the rebuilt conversations, with what lies below it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. They are
    first rebuilt on shared beginnings (:func:`conversation_paths`). A node stands for a
    sequence of turns that at least one conversation begins with; the root is the empty one.
    Returns per node, named by its smallest conversation and its depth:

    * ``conv_id``, ``depth`` and ``parent_conv_id`` (null for the root);
    * ``n_convs``, the conversations that begin so, and ``n_children``;
    * ``n_leaves``, the nodes at or below it that nothing continues;
    * ``saved_tokens``: if every node's last text were held once instead of once per
      conversation, the bytes saved at and below it;
    * ``ends_sha256``, of the ids that end here, in order and joined by commas.

    Turns follow by ``turn``, null first; turns with the same number by role
    and text. A null role or text is empty. Rows without a ``conv_id`` are left
    out, repeated rows are further turns, an empty table gives an empty one, and other
    columns are ignored. Texts stay where they are; only digests of them are
    shuffled, 24 bytes a turn. A task holds the digests of one
    conversation, or of a shard of about ``turns_per_shard`` turns.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    paths = written(conversation_paths(conversations, donors, most_taken), "trie-paths")
    turns = paths.agg(F.coalesce(F.sum(F.octet_length("path")), F.lit(0))).first()[0] // TURN.itemsize
    shards = max(-(-turns // turns_per_shard), spark.sparkContext.defaultParallelism)
    distinct = written(_distinct_paths(paths, shards), "trie-shards")

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("path")
        columns = [shard.column(name) for name in ("path", "conv_id", "n", "ends")]
        return pa.table(trie_part(columns[0].to_pylist(), columns[1].fill_null(0).to_numpy(), columns[2].to_numpy(), columns[3].to_pylist()))

    nodes = written(_with_borders(distinct).repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(build, _NODE), "trie-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node is not null").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = written(merged, "trie-borders")
    known = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    every = nodes.where("node is null").drop("node").unionByName(merged.drop("node"), allowMissingColumns=True)
    return every.join(known, "parent", "left").select(
        "conv_id", "depth", F.coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
