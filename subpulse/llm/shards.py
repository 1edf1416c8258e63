"""Shards of nearly equal size by best-fit-decreasing bin packing.

Documents with equal text form a group that is never split. Groups sorted by size
enter the bin with the least room that still holds them. Packing goes up a tree:
leaves of hashed groups pack small groups into bundles, then bundles and large
groups are packed into shards. A bundle is at most 1/256 of a shard, so the last
step sees a few hundred items per shard plus one per leaf, whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import stored
from subpulse.llm.words import table

LEAF_GROUPS = 50_000
BUNDLES_PER_SHARD = 256
SLOT_ROWS = 10_000


class RoomTree:
    """Bins ordered by remaining room, in a two-level balanced tree of sorted blocks."""

    def __init__(self, block: int = 256):
        self.blocks: list[list[tuple[int, int]]] = []
        self.tops: list[tuple[int, int]] = []
        self.block = block

    def add(self, room: int, bin_: int) -> None:
        if not self.blocks:
            self.blocks, self.tops = [[(room, bin_)]], [(room, bin_)]
            return
        i = min(bisect_left(self.tops, (room, bin_)), len(self.blocks) - 1)
        insort(self.blocks[i], (room, bin_))
        if len(self.blocks[i]) > 2 * self.block:
            self.blocks.insert(i + 1, self.blocks[i][self.block:])
            self.blocks[i] = self.blocks[i][:self.block]
            self.tops.insert(i, self.blocks[i][-1])
            i += 1
        self.tops[i] = self.blocks[i][-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room of at least ``size``."""
        i = bisect_left(self.tops, (size, -1))
        if i == len(self.blocks):
            return None
        found = self.blocks[i].pop(bisect_left(self.blocks[i], (size, -1)))
        if self.blocks[i]:
            self.tops[i] = self.blocks[i][-1]
        else:
            del self.blocks[i], self.tops[i]
        return found


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size (given in decreasing order); a size above the capacity has a bin to itself."""
    tree, bins, placed = RoomTree(), 0, []
    for size in sizes:
        found = tree.take(size)
        if found is None:
            found, bins = (capacity, bins), bins + 1
        placed.append(found[1])
        if found[0] > size:
            tree.add(found[0] - size, found[1])
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size (decreasing order) under the smallest capacity with which ``shards`` bins suffice.

    A size above the mean of what is left has a shard to itself, and the rest is spread over the others.
    """
    alone, left = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, bins = sizes[alone:], shards - alone
    low, high = max([left // bins, *rest[:1], 1]), 2 * max([left // bins, *rest[:1], 1]) + 1
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        if max(best_fit(rest, middle), default=0) < bins:
            high = middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in best_fit(rest, high))]


def text_key():
    """Two 64-bit hashes of the column ``text``, which stand for equal texts."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def text_size():
    """UTF-8 bytes of the column ``text`` (null: none) plus 1."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def pack_texts(rows: DataFrame, shards: int) -> DataFrame:
    """text_key, shard: one shard for each distinct text_key of ``rows`` (text_key, size)."""
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "groups")
    total, count = groups.agg(F.sum("bytes"), F.count("*")).first()
    bundle = max(1, (total or 0) // (shards * BUNDLES_PER_SHARD))
    leaves = max(1, -(-count // LEAF_GROUPS))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "a", "b"], ascending=[False, True, True])
        part["item"] = best_fit(part["bytes"].tolist(), bundle)
        return part

    leaf = groups.select("text_key.a", "text_key.b", "bytes", F.pmod("text_key.b", F.lit(leaves)).alias("leaf"))
    packed = stored(leaf.groupBy("leaf").applyInPandas(pack, "a long, b long, bytes long, leaf long, item long"), "bundles")
    items = packed.groupBy("leaf", "item").agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "leaf", "item").collect()
    placed = rows.sparkSession.createDataFrame([(r.leaf, r.item, s) for r, s in zip(items, pack_evenly([r.bytes for r in items], shards))],
                                               "leaf long, item long, shard int")
    return packed.join(placed, ["leaf", "item"]).select(F.struct("a", "b").alias("text_key"), "shard")


def add_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` (text and any other columns) with the number of each row's shard; equal texts share one."""
    homes = stored(pack_texts(docs.select(text_key().alias("text_key"), text_size().alias("size")), shards), "homes")
    names = [c for c in docs.columns if c != "shard"]
    return docs.select(*names, text_key().alias("_key")).join(homes, F.col("_key") == F.col("text_key")).select(*names, "shard")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, text_key, shard, slot for every row of ``docs`` (doc_id, text).

    Size is the text's UTF-8 bytes plus 1; a null text has size 1 and no checksum. Equal
    texts, null ones too, share a shard. Slots count from 0 without gaps. An empty table
    gives an empty result.
    """
    rows = stored(docs.select("doc_id", text_size().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                              text_key().alias("text_key")), "sizes")
    parts = max(4, rows.count() // SLOT_ROWS)
    found = stored(rows.join(pack_texts(rows, shards), "text_key").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), "placed")
    before = found.groupBy("shard", "part").agg(F.count("*").alias("n")).selectExpr(
        "shard", "part", "sum(n) over (partition by shard order by part) - n as before")
    numbered = found.selectExpr("*", "row_number() over (partition by shard, part order by doc_id, text_key) - 1 as place")
    return numbered.join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "text_key", "shard", (F.col("before") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return assign_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
