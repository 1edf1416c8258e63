"""Remove groups of lines that repeat across documents, with overlapping chunks of two lines.

Every line starts a chunk that ends with the next line, so a shared run of two lines or
more is covered to its first and last line, whatever stands around it. Chunks are
compared by the hashes of their lines. Lines are grouped by their full text first, and
a hash that two different lines share removes nothing. The first document with a chunk
keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.words import SAME, bounded_batches, find_words, slices, table

LINE_BYTES = np.ones(256, bool)
LINE_BYTES[[10, 13]] = False


def _shared_hashes(docs: DataFrame) -> DataFrame:
    """Hashes that belong to more than one line text; hardly ever any."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = find_words(part.column("text"), SAME, LINE_BYTES)
            ends = np.concatenate([[0], np.cumsum(lines.end - lines.start)]).astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(lines.row), [None, pa.py_buffer(ends), pa.py_buffer(lines.data[LINE_BYTES[lines.data]])])
            yield pa.RecordBatch.from_arrays([pa.array(lines.hash.view(np.int64)), texts.cast(pa.binary())], ["hash", "line"])

    lines = docs.select("text").mapInArrow(cut, "hash long, line binary").distinct()
    return lines.groupBy("hash").agg(F.count("*").alias("texts")).filter("texts > 1").select("hash")


def _chunks(docs: DataFrame) -> DataFrame:
    """a, b (hashes of two neighbouring lines), doc_id, text_key, line (number of the first), again (also stands earlier in the text, without overlap)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = find_words(part.column("text"), SAME, LINE_BYTES)
            place = np.flatnonzero(lines.row[1:] == lines.row[:-1])
            row, a, b = lines.row[place], lines.hash[place].view(np.int64), lines.hash[place + 1].view(np.int64)
            order = np.lexsort((b, a, row))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(row[order]) != 0) | (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
            earliest = place[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = np.zeros(len(order), bool)
            again[order] = place[order] - earliest >= 2
            owner = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), part.column("doc_id").take(owner), part.column("text_key").take(owner),
                                              pa.array(place - lines.first[row]), pa.array(again)], ["a", "b", "doc_id", "text_key", "line", "again"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        cut, "a long, b long, doc_id long, text_key long, line long, again boolean")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the remaining text of every row of ``docs`` (doc_id, text).

    Lines end at line feeds or carriage returns; empty ones don't count. Two neighbouring
    lines that a document with a smaller doc_id holds, or that stand earlier in the same
    text, go with their line ends. Rows that share a doc_id don't remove each other's
    lines. Null and empty texts have no lines and give an empty text. A null doc_id counts
    as the largest. Should two different lines ever share a 64-bit hash, both stay.
    """
    bounded_batches(docs.sparkSession)
    owner = F.coalesce("doc_id", F.lit(2**63 - 1))
    first = _chunks(docs).groupBy("a", "b").agg(F.min(owner).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = first.join(F.broadcast(_shared_hashes(docs)), F.expr("hash in (a, b)"), "left_anti")
    places = _chunks(docs).join(first, ["a", "b"]).filter(F.col("again") | (owner > F.col("first")))
    cuts = places.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("cuts"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = rows.alias("d").join(cuts.alias("c"), F.expr("d.doc_id <=> c.doc_id and d.text_key = c.text_key"), "left").select("d.doc_id", "text", "cuts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = find_words(part.column("text"), SAME, LINE_BYTES)
            cuts = part.column("cuts")
            chunk = lines.first[pc.list_parent_indices(cuts).to_numpy()] + cuts.flatten().to_numpy()
            gone = np.zeros(len(lines.row), bool)
            gone[chunk] = gone[chunk + 1] = True
            # A line goes with all that stands before the next line of its text.
            until = np.append(lines.start[1:], len(lines.data))
            until = np.minimum(until, lines.at[lines.row + 1])
            change = np.zeros(len(lines.data) + 1, np.int8)
            np.add.at(change, lines.start[gone], 1)
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            left = np.concatenate([[0], np.cumsum(keep)])[lines.at]
            texts = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(lines.data[keep])])
            removed = np.bincount(lines.row[gone], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(lines.first)), pa.array(removed), texts.cast(pa.string())],
                                             ["doc_id", "n_lines", "n_removed", "text"])

    return joined.mapInArrow(remove, "doc_id long, n_lines long, n_removed long, text string")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them repeat earlier documents, and a digest of the rest."""
    return remove_repeated_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
