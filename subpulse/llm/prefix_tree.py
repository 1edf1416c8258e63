"""Tree of the turn sequences that conversations begin with, from vertical bitmaps.

Conversations are cut into blocks of consecutive ids. A block indexes each turn at
each position by a bitset of its conversations. Starting with all of them, the
conversations of a node are intersected with the postings of the next position: each
non-empty result is a child, its bits count the child's conversations, and its lowest
bit is the smallest id. Conversations that end at a node are listed right there.

Many blocks may hold the same node, so blocks are merged by a digest of the turns on
the path. A node that several blocks hold belongs to the first of them. Sums over all
nodes below a node are then taken inside the blocks, each node counted where it
belongs, and added up. So a first turn that most conversations share costs each block
one row.

Texts don't leave their tasks; only digests and lengths of turns do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subpulse.sources.files import TemporaryTables

BLOCK = 4096
NODES = "block long, place int, parent int, node binary, depth long, conv_id long, n_convs long, chars long, ends string, inner boolean"
SUMS = ("node binary, block long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_chars long")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, list, np.ndarray]]:
    """Ids, turn digests and turn lengths of ``size`` whole conversations at a time; the rows come sorted by conversation."""
    held: list[pa.RecordBatch] = []
    known, last = 0, None

    def joined(parts: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(parts)
        return rows["conv_id"].to_numpy(), rows["turn_digest"].to_pylist(), rows["chars"].to_numpy()

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        first = np.flatnonzero(np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]]))
        begin = 0
        for at in first:
            if known == size:
                held.append(batch.slice(begin, at - begin))
                yield joined(held)
                held, known, begin = [], 0, at
            known += 1
        held.append(batch.slice(begin))
        last = ids[-1]
    if held:
        yield joined(held)


def _grow(ids: np.ndarray, digests: list, chars: np.ndarray) -> dict[str, list]:
    """Nodes of one block in depth-first order, each with the place of its parent."""
    start = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    names = ids[start].tolist()
    turns = [[d for d in digests[a:b] if d is not None] for a, b in zip(start, [*start[1:], len(ids)])]
    sizes = [c.tolist() for c in np.split(chars, start[1:])]
    postings: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns)))]
    longer = [0] * (len(postings) + 1)  # conversations with more turns than this
    for i, turn in enumerate(turns):
        bit = 1 << i
        for depth, digest in enumerate(turn):
            at = postings[depth]
            at[digest] = at.get(digest, 0) | bit
            longer[depth] |= bit

    nodes: dict[str, list] = {name: [] for name in ("parent", "node", "depth", "conv_id", "n_convs", "chars", "ends", "inner")}
    waiting = [((1 << len(turns)) - 1, 0, b"", -1, 0)]
    while waiting:
        members, depth, node, parent, length = waiting.pop()
        place = len(nodes["node"])
        going = members & longer[depth]
        ending, ends = members ^ going, []
        while ending:
            low = ending & -ending
            ends.append(str(names[low.bit_length() - 1]))
            ending ^= low
        for name, value in zip(nodes, (parent, node, depth, names[(members & -members).bit_length() - 1], members.bit_count(), length,
                                       ",".join(ends) or None, going > 0)):
            nodes[name].append(value)
        while going:
            lowest = (going & -going).bit_length() - 1
            digest = turns[lowest][depth]
            child = members & postings[depth][digest]
            # Rows of a conversation without turns have no digest, so turns and lengths keep step from the end.
            size = sizes[lowest][len(sizes[lowest]) - len(turns[lowest]) + depth]
            waiting.append((child, depth + 1, hashlib.md5(node + digest).digest(), place, size))
            going ^= child
    return nodes


def _block_grower(size: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"parent": pa.int32(), "node": pa.binary(), "ends": pa.string(), "inner": pa.bool_()}
        for ids, digests, chars in _blocks(batches, size):
            nodes = _grow(ids, digests, chars)
            n = len(nodes["node"])
            columns = [pa.array(values, types.get(name, pa.int64())) for name, values in nodes.items()]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, ids[0])), pa.array(np.arange(n, dtype=np.int32)), *columns], ["block", "place", *nodes])
    return grow


def _add_up(block: pd.DataFrame) -> pd.DataFrame:
    """This block's part of every sum over a node's children and over all nodes below it."""
    block = block.sort_values("place", ignore_index=True)
    parent, own = block["parent"].to_numpy(), block["own"].to_numpy().astype(np.int64)
    children = np.bincount(parent[1:], own[1:], minlength=len(block)).astype(np.int64)
    leaves = own * ~block["has_child"].to_numpy()
    saved = (block["n_convs"].to_numpy() - own) * block["chars"].to_numpy()
    # Parents stand before their children, so going backwards adds whole subtrees.
    leaves, saved = leaves.tolist(), saved.tolist()
    for place in range(len(block) - 1, 0, -1):
        leaves[parent[place]] += leaves[place]
        saved[parent[place]] += saved[place]
    above = pd.arrays.IntegerArray(block["conv_id"].to_numpy()[np.maximum(parent, 0)], parent < 0)
    return pd.DataFrame({
        "node": block["node"], "block": block["block"], "depth": block["depth"], "conv_id": block["conv_id"],
        "parent_conv_id": above,
        "n_convs": block["n_convs"], "n_children": children, "n_leaves": leaves, "saved_chars": saved})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined lists; the rows come sorted by node and block, so no list is held whole."""
    node, digest = None, None
    for batch in batches:
        done: dict[str, list] = {"node": [], "ends_sha256": []}
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key != node:
                if digest is not None:
                    done["node"].append(node)
                    done["ends_sha256"].append(digest.hexdigest())
                node, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0 to whole conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add conv_ids without any
    turn. Other columns are ignored.

    Columns: ``node`` (digest of the path), ``depth``, ``conv_id`` (smallest conversation that begins so),
    ``parent_conv_id`` (the same of the parent; null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children from here down), ``saved_chars`` (characters that needn't
    be stored or computed again from here down, as conversations share turns) and ``ends_sha256``
    (SHA-256 of the comma-joined ids, ascending, of the conversations that end here).

    A null role or text counts as empty. Turns go by number, null first; equal numbers go by a
    digest of role and text, and repeated rows are turns of their own. Rows without a conv_id are
    left out. Without conversations there is no node, not even a root.

    ``block`` is the number of conversations in a bitset; the result doesn't depend on it. One
    conversation's digests (24 bytes a turn) must fit a task.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), digest.alias("turn_digest"),
                        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long")).distinct())
    rows = rows.filter("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "turn_digest")

    tables = TemporaryTables(spark)
    nodes = tables.store(rows.select("conv_id", "turn_digest", "chars").mapInArrow(_block_grower(block), NODES), "tree-blocks")
    shared = nodes.groupBy("node").agg(F.min("block").alias("first_block"), F.min("conv_id").alias("least"),
                                       F.max("inner").alias("any_child"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    placed = nodes.join(shared, "node", "left").select(
        "block", "place", "parent", "node", "depth", F.coalesce("least", "conv_id").alias("conv_id"), "n_convs", "chars",
        F.coalesce(F.col("block") == F.col("first_block"), F.lit(True)).alias("own"),
        F.coalesce("any_child", "inner").alias("has_child"))
    summed = placed.groupBy("block").applyInPandas(_add_up, SUMS).groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")])
    lists = nodes.select("node", "block", "ends").filter("ends is not null").repartition("node").sortWithinPartitions("node", "block")
    ended = lists.select("node", "ends").mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    return summed.join(ended, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
