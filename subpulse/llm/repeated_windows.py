"""Exact removal of repeated word sequences with super-k-mer partitioning.

A window is SIZE consecutive words. Its minimiser is the smallest hash among the
GRAM-word sequences inside it, so equal windows have equal minimisers wherever they
stand. Consecutive windows that share a minimiser travel as one packed piece of
text to the minimiser's bucket, where sorting brings equal windows together.

``_resolve`` does the counting and is applied twice: first to a few megabytes of
documents, then to what reaches a bucket. Whatever repeats an earlier window is
reported at once and goes no further, so a passage that a third of all documents
share reaches its bucket once per few megabytes. For very large inputs buckets are
merged over more levels, FAN_IN senders at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.words import Sequences, bounded_batches, find_words, mix, slices, table

GRAM = 4
BUCKET_BYTES = 4_000_000
FLUSH_BYTES = 48_000_000
FAN_IN = 4096
PACKED = "bucket int, sender int, places binary, texts binary, runs binary"
LAST = np.iinfo(np.int64).max


def _bytes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of all ranges, one after the other."""
    size = end - start
    shift = np.repeat(start - np.cumsum(size) + size, size)
    return data[shift + np.arange(len(shift))]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _runs(first: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (in ``first``) of runs of consecutive numbers on which all of ``same`` stay equal."""
    cut = np.diff(first) != 1
    for values in same:
        cut |= values[1:] != values[:-1]
    edges = np.flatnonzero(cut) + 1
    return np.concatenate([[0], edges]), np.concatenate([edges, [len(first)]])


def _resolve(texts: pa.Array, places: np.ndarray, size: int, buckets: int) -> tuple[np.ndarray, dict]:
    """Find the windows that repeat an earlier one, and pack the others by bucket.

    ``places`` has three rows: the document's id and text key, and the number of the
    text's first word in it. Returns runs (id, key, first window, windows) and, by
    bucket, the places and texts of the super-k-mers.
    """
    words = find_words(texts)
    empty = np.zeros((4, 0), np.int64)
    begin = np.arange(max(len(words.row) - size + 1, 0))
    begin = begin[words.row[begin] == words.row[begin + size - 1]]
    if not len(begin):
        return empty, {}
    sequence = Sequences(words.hash)
    row = words.row[begin]
    owner, key = places[0][row], places[1][row]
    number = places[2][row] + begin - words.first[row]
    hashes = sequence.hash(begin, begin + size)
    rows_repeat = (np.diff(places[0]) == 0) & (np.diff(places[1]) != 0)
    order = np.lexsort((number, owner, hashes)) if rows_repeat.any() else np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (owner[first] != owner[order]) | (number[first] != number[order])

    runs = empty
    if later.any():
        at = np.flatnonzero(later)
        a, b = _runs(begin[at], row[at])
        runs = np.stack([owner[at[a]], key[at[a]], number[at[a]], b - a])
    packed: dict = {}
    at = np.flatnonzero(~later)
    if buckets and len(at):
        grams = mix(sequence.hash(np.arange(len(words.row) - GRAM + 1), np.arange(GRAM, len(words.row) + 1)), 3)
        minimiser = _least(grams, size - GRAM + 1)[begin[at]]
        a, b = _runs(begin[at], row[at], minimiser)
        home = (mix(minimiser[a], 4) % np.uint64(buckets)).astype(np.int64)
        by_home = np.argsort(home, kind="stable")
        a, b, home = a[by_home], b[by_home], home[by_home]
        start, end = words.start[begin[at[a]]], words.end[begin[at[b - 1]] + size - 1]
        text, edge = _bytes_of(words.data, start, end), np.concatenate([[0], np.cumsum(end - start)])
        where = np.stack([owner[at[a]], key[at[a]], number[at[a]], end - start])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(home)) + 1, [len(home)]])
        packed = {int(home[i]): (where[:, i:j], text[edge[i]:edge[j]]) for i, j in zip(cuts, cuts[1:])}
    return runs, packed


def _packed_rows(packed: dict, runs: list, sender: int, buckets: int) -> pa.RecordBatch:
    """One row per bucket with its compressed places and texts, and one with the runs found so far."""
    press = zstandard.ZstdCompressor(level=3).compress
    rows = [(k, sender, press(np.concatenate([w for w, _ in x], axis=1).tobytes()), press(np.concatenate([t for _, t in x]).tobytes()), None)
            for k, x in packed.items()]
    found = np.concatenate([np.zeros((4, 0), np.int64), *runs], axis=1)
    if found.size:
        rows.append((sender % buckets, sender, None, None, press(found.tobytes())))
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["bucket", "sender", "places", "texts", "runs"])


def _unpacked(group: pa.Table) -> tuple[pa.Array, np.ndarray, list]:
    """Texts and places of a bucket in document order, and the runs that came along."""
    open_ = zstandard.ZstdDecompressor().decompress
    runs = [np.frombuffer(open_(x.as_py()), np.int64).reshape(4, -1) for x in group["runs"] if x.is_valid]
    parts = [(np.frombuffer(open_(p.as_py()), np.int64).reshape(4, -1), open_(t.as_py()))
             for p, t in zip(group["places"], group["texts"]) if p.is_valid]
    if not parts:
        return pa.array([], pa.large_string()), np.zeros((3, 0), np.int64), runs
    places = np.concatenate([p for p, _ in parts], axis=1)
    data = np.frombuffer(b"".join(t for _, t in parts), np.uint8)
    end = np.cumsum(places[3])
    order = np.lexsort((places[2], places[1], places[0]))
    data = _bytes_of(data, (end - places[3])[order], end[order])
    offsets = np.concatenate([[0], np.cumsum(places[3][order])])
    texts = pa.Array.from_buffers(pa.large_string(), len(order), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return texts, places[:3, order], runs


def repeated_runs(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, text_key, first, windows: runs of windows whose word sequence also starts earlier.

    Earlier means a smaller doc_id, or the same doc_id and an earlier start; a null
    doc_id counts as the largest. ``text_key`` (a hash of the text) tells apart texts
    that share a doc_id.
    """
    if size < GRAM:
        raise ValueError(f"windows need at least {GRAM} words")
    bounded_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, 3 * total // BUCKET_BYTES)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, runs, held, sender = defaultdict(list), [], 0, 0
        for part in slices(batches, "text"):
            part = part.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
            places = np.stack([part.column("doc_id").fill_null(LAST).to_numpy(), part.column("text_key").to_numpy(), np.zeros(part.num_rows, np.int64)])
            sender = int(places[0][0] % (2**31 - 1))
            found, pieces = _resolve(part.column("text"), places, size, buckets)
            runs.append(found)
            for k, x in pieces.items():
                packed[k].append(x)
                held += len(x[1])
            if held > FLUSH_BYTES:
                yield _packed_rows(packed, runs, sender, buckets)
                packed, runs, held = defaultdict(list), [], 0
        yield _packed_rows(packed, runs, sender, buckets)

    def merge(group: pa.Table) -> pa.Table:
        texts, places, runs = _unpacked(group)
        found, pieces = _resolve(texts, places, size, buckets)
        return pa.Table.from_batches([_packed_rows({k: [x] for k, x in pieces.items()}, [*runs, found],
                                                   group["sender"][0].as_py(), buckets)])

    def finish(group: pa.Table) -> pa.Table:
        texts, places, runs = _unpacked(group)
        found = np.concatenate([*runs, _resolve(texts, places, size, 0)[0]], axis=1)
        owner = pa.array(found[0], mask=found[0] == LAST)
        return pa.table([owner, *[pa.array(x) for x in found[1:]]], ["doc_id", "text_key", "first", "windows"])

    pieces = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(split, PACKED)
    senders = total // FLUSH_BYTES
    while senders > FAN_IN:
        senders //= FAN_IN
        pieces = pieces.groupBy("bucket", F.pmod(F.hash("sender", F.lit(senders)), F.lit(senders + 1)).alias("part")).applyInArrow(merge, PACKED)
    return pieces.groupBy("bucket").applyInArrow(finish, "doc_id long, text_key long, first long, windows long")


def remove_repeated_windows(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining text of every row of ``docs`` (doc_id, text).

    Each word that a repeated window covers goes; the remaining words are joined by one
    space. Null and empty texts have no words and give an empty text. Equal rows with one
    doc_id are one document: neither repeats the other. More columns are ignored.
    """
    runs = repeated_runs(docs, size).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = rows.alias("d").join(runs.alias("r"), F.expr("d.doc_id <=> r.doc_id and d.text_key = r.text_key"), "left").select("d.doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, found in zip(part.column("text").cast(pa.large_binary()), part.column("runs")):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if found.is_valid:
                    first, windows = (found.values.field(x).to_numpy() for x in ("first", "windows"))
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + windows + size - 1, -1)
                    words = [w for w, c in zip(words, np.cumsum(edge)) if not c]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    return remove_repeated_windows(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
