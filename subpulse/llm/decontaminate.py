"""Find benchmark passages in documents by latent semantic retrieval.

1. Document frequencies of hashed words are counted over all documents.
2. A randomised SVD of the benchmark's TF-IDF passages gives a latent space of RANK
   dimensions. Its products are summed over the partitions that hold the passages.
3. Overlapping windows of every document are projected into that space; those whose
   cosine with a passage reaches CANDIDATE are candidates. So are places that hold an
   item's anchor, its sequence of SHORTEST words that the fewest items share. Whatever
   stands around it, a verbatim copy is therefore always a candidate.
4. A candidate counts if the longest common subsequence of words covers most of the
   benchmark item, or a good part of it including its answer, which is its end. So
   reworded passages are found, and texts that only share frequent words are not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import stored
from subpulse.llm.words import LOWER, Sequences, bounded_batches, find_words, slices, table

FEATURES, RANK = 1 << 16, 64
WINDOW, STEP = 24, 8
CANDIDATE = 0.55
SHORTEST = 5
COVERED, COVERED_WITH_ANSWER, ANSWER_COVERED = 0.8, 0.6, 0.75
BLOCK_ITEMS = 20_000


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word, from all rows of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        for part in slices(batches, "text"):
            words = find_words(part.column("text"), LOWER)
            seen = np.unique(words.row * FEATURES + (words.hash % np.uint64(FEATURES)).astype(np.int64))
            total += np.bincount(seen % FEATURES, minlength=FEATURES)
            rows += part.num_rows
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([*held, -1]), pa.array([*total[held], rows])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist()))
    rows = found.pop(-1, 0)
    frequency = np.zeros(FEATURES)
    frequency[list(found)] = list(found.values())
    return np.log((rows + 1) / (frequency + 0.5)).clip(0.01).astype(np.float32)


def cut_passages(words: list[int]) -> list[list[int]]:
    """Windows of WINDOW words, half overlapping; the last one ends with the text."""
    last = max(len(words) - WINDOW, 0)
    return [words[i:i + WINDOW] for i in sorted({*range(0, last, WINDOW // 2), last})]


def latent_space(passages: DataFrame, weights: np.ndarray, used: np.ndarray, passes: int = 3) -> np.ndarray:
    """Main right singular vectors of ``passages`` (words: array of hashed words), one row for each word in ``used`` (sorted)."""
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(used), RANK + 8)))[0].astype(np.float32)
    for _ in range(passes):

        def multiply(parts: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for part in parts:
                for words in part["words"]:
                    at, weight = np.searchsorted(used, words), weights[words] / np.linalg.norm(weights[words])
                    np.add.at(total, at, weight[:, None] * (weight @ basis[at]))
            held = np.flatnonzero(np.abs(total).sum(1))
            if len(held):
                yield pd.DataFrame({"word": held, "values": list(total[held])})

        sums = passages.select("words").mapInPandas(multiply, "word long, values array<float>").select("word", F.posexplode("values").alias("i", "x"))
        summed = sums.groupBy("word", "i").agg(F.sum("x").alias("x")).toArrow()
        product = np.zeros(basis.shape)
        product[summed["word"].to_numpy(), summed["i"].to_numpy()] = summed["x"].to_numpy()
        left, value, _ = np.linalg.svd(product, full_matrices=False)
        basis = (left * (value > 1e-9 * max(value.max(), 1e-30))).astype(np.float32)
    return np.ascontiguousarray(basis[:, :RANK])


def common_length(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        hit = row & places.get(word, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def covers(item: np.ndarray, text: np.ndarray) -> float:
    """Share of ``item`` found in order in ``text``, or 0 if that isn't enough to count as the same passage."""
    share = common_length(item, text) / len(item)
    if share >= COVERED:
        return share
    answer = item[-max(3, len(item) // 5):]
    return share if share >= COVERED_WITH_ANSWER and common_length(answer, text) >= ANSWER_COVERED * len(answer) else 0.0


class WordFilter:
    """Finds in bulk which items have enough of their own words in a stretch of text to be covered by it."""

    CHUNK = 2_000_000

    def __init__(self, texts: list[np.ndarray]):
        self.size = np.array([len(t) for t in texts])
        self.first = np.cumsum(self.size) - self.size
        self.known, self.words = np.unique(np.concatenate(texts), return_inverse=True)
        self.answer = np.maximum(3, self.size // 5)

    def able(self, full: np.ndarray, start: np.ndarray, stop: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether ``full[start:stop]`` holds the words that ``covers`` needs, in any order, for each stretch and item."""
        at = np.minimum(np.searchsorted(self.known, full), len(self.known) - 1)
        held = np.flatnonzero(self.known[at] == full)
        # Every known word with its place as one number, so that one search tells whether it occurs in a stretch.
        span = len(full) + 1
        places = np.append(np.sort(at[held] * span + held), np.iinfo(np.int64).max)
        count = np.concatenate([[0], np.cumsum(self.known[at] == full)])
        able = count[stop] - count[start] >= COVERED_WITH_ANSWER * self.size[item]
        # Stretches of one item search for the same words, so they go one after the other.
        left = np.flatnonzero(able)
        left = left[np.argsort(item[left], kind="stable")]
        for some in np.array_split(left, int(self.size[item[left]].sum()) // self.CHUNK + 1) if len(left) else ():
            size = self.size[item[some]]
            owner = np.repeat(np.arange(len(some)), size)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            word = self.words[self.first[item[some]][owner] + nth] * span
            present = places[np.searchsorted(places, word + start[some][owner])] < word + stop[some][owner]
            share = np.bincount(owner, present, len(some)) / size
            answer = self.answer[item[some]]
            answered = np.bincount(owner, present & (nth >= (size - answer)[owner]), len(some))
            able[some] = (share >= COVERED) | ((share >= COVERED_WITH_ANSWER) & (answered >= ANSWER_COVERED * answer))
        return able


def find_anchors(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash (sorted) and item of one sequence of SHORTEST words per item: the one that the fewest items share."""
    size = np.array([len(t) for t in texts])
    item = np.repeat(np.arange(len(texts)), size - SHORTEST + 1)
    begin = np.arange(len(item)) + item * (SHORTEST - 1)
    hashed = Sequences(np.concatenate(texts).view(np.uint64)).hash(begin, begin + SHORTEST)
    _, same, count = np.unique(hashed, return_inverse=True, return_counts=True)
    order = np.lexsort((count[same], item))
    chosen = order[np.unique(item[order], return_index=True)[1]]
    chosen = chosen[np.argsort(hashed[chosen], kind="stable")]
    return hashed[chosen], item[chosen]


def _matches(docs: DataFrame, items: pd.DataFrame, passages: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, text_key, item_id, covered for one block of benchmark items."""
    texts = [np.asarray(w, np.int64) for w in items["full"]]
    parts = [(i, p) for i, w in enumerate(texts) for p in cut_passages((w % FEATURES).tolist())]
    owner = np.array([i for i, _ in parts])
    used = np.unique([w for _, p in parts for w in p])
    basis = latent_space(passages, weights, used)
    # Row of each hashed word in ``projected``; words that the benchmark lacks share a last row of zeros.
    place_of = np.full(FEATURES, len(used), np.int32)
    place_of[used] = np.arange(len(used))
    projected = np.vstack([weights[used, None] * basis, np.zeros((1, basis.shape[1]), np.float32)])
    latent = np.stack([projected[place_of[p]].sum(0) for _, p in parts])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    ids, size = items["item_id"].to_numpy(), np.array([len(t) for t in texts])
    anchor, anchored = find_anchors(texts)
    enough = WordFilter(texts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = find_words(part.column("text"), LOWER)
            code, full = (words.hash % np.uint64(FEATURES)).astype(np.int64), words.hash.view(np.int64)
            count = np.diff(words.first)
            windows = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STEP), 0) + 1, 0)
            row = np.repeat(np.arange(len(count)), windows)
            number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = words.first[row] + np.minimum(number * STEP, np.maximum(count[row] - WINDOW, 0))
            end = np.minimum(begin + WINDOW, words.first[row + 1])
            # Candidates: begin and end of a run of words, and the item to look for around it.
            place = np.flatnonzero(np.arange(len(code)) + SHORTEST <= words.first[words.row + 1])
            hashed = Sequences(words.hash).hash(place, place + SHORTEST)
            low, high = np.searchsorted(anchor, hashed), np.searchsorted(anchor, hashed, "right")
            place, low, times = np.repeat(place, high - low), np.repeat(low, high - low), high - low
            nth = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times)
            hits = [(place, place + SHORTEST, anchored[low + nth])]
            # Windows overlap, so words are summed by blocks of STEP. Each row is padded with words of no weight.
            word = place_of[code]
            blocks = np.where(count > 0, windows + WINDOW // STEP - 1, 0)
            first_block = np.cumsum(blocks) - blocks
            padded = np.full(int(blocks.sum()) * STEP, len(used), np.int32)
            padded[np.arange(len(word)) + (first_block * STEP - words.first[:-1])[words.row]] = word
            at = first_block[row] + number
            for some in np.array_split(np.arange(len(row)), len(row) // 4000 + 1) if len(row) else ():
                held = padded[at[some[0]] * STEP:(at[some[-1]] + WINDOW // STEP) * STEP]
                sums = projected[held].reshape(-1, STEP, projected.shape[1]).sum(1)
                vector = sum(sums[at[some] - at[some[0]] + i] for i in range(WINDOW // STEP))
                # The last window of a row ends with it and so may begin inside a block.
                inside = np.flatnonzero(begin[some] != words.first[row[some]] + number[some] * STEP)
                vector[inside] = projected[word[begin[some[inside]][:, None] + np.arange(WINDOW)]].sum(1)
                vector /= np.maximum(np.linalg.norm(vector, axis=1, keepdims=True), 1e-9)
                window, passage = np.nonzero(vector @ latent.T >= CANDIDATE)
                hits.append((begin[some[window]], end[some[window]], owner[passage]))
            start, stop, item = (np.concatenate(x) for x in zip(*hits))
            r = words.row[start]
            start, stop = np.maximum(words.first[r], start - size[item]), np.minimum(words.first[r + 1], stop + size[item])
            # Comparing word by word is slow, so stretches that lack the words of their item are left out first:
            # whole runs of overlapping ones, then those in the runs that are left.
            order = np.lexsort((stop, start, item))
            r, start, stop, item = (x[order] for x in (r, start, stop, item))
            before = [x[:-1] for x in (r, start, stop, item)]
            new, opens = np.ones(len(r), bool), np.ones(len(r), bool)
            new[1:] = (start[1:] != before[1]) | (stop[1:] != before[2]) | (item[1:] != before[3])
            opens[1:] = (r[1:] != before[0]) | (item[1:] != before[3]) | (start[1:] > before[2])
            first = np.flatnonzero(opens)
            runs = enough.able(full, start[first], np.maximum.reduceat(stop, first) if len(first) else first, item[first])
            left = np.flatnonzero(new & runs[np.cumsum(opens) - 1])
            r, start, stop, item = (x[left] for x in (r, start, stop, item))
            able = enough.able(full, start, stop, item)
            found: dict = {}
            for r, a, b, i in zip(*(x[able].tolist() for x in (r, start, stop, item))):
                share = covers(texts[i], full[a:b])
                if share > found.get((r, i), 0):
                    found[r, i] = share
            rows = pa.array([r for r, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), part.column("text_key").take(rows),
                                              pa.array(ids[[i for _, i in found]], pa.int64()), pa.array(list(found.values()), pa.float64())],
                                             ["doc_id", "text_key", "item_id", "covered"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(search, "doc_id long, text_key long, item_id long, covered double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, text_key, item_id, covered: every benchmark item (item_id, text) found in a row of ``docs``.

    ``covered`` is the share of the item's words found in order. Letter case is ignored.
    Items with fewer than SHORTEST words can't be told from chance and are left out, as
    are null texts. The benchmark is searched in blocks, so its size has no limit.
    """
    spark = bounded_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = find_words(part.column("text"), LOWER)
            full = [words.hash[a:b].view(np.int64).tolist() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(full, pa.list_(pa.int64()))], ["item_id", "full"])

    items = stored(benchmark.select("item_id", "text").mapInArrow(cut, "item_id long, full array<long>")
                   .filter(F.size("full") >= SHORTEST), "benchmark")
    blocks = -(-items.count() // BLOCK_ITEMS)
    weights, found = word_weights(docs) if blocks else None, None
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = some.toPandas()
        if len(rows):
            last = f"greatest(size(full) - {WINDOW}, 0)"
            starts = F.expr(f"array_distinct(concat(sequence(0, {last}, {WINDOW // 2}), array({last})))")
            passages = some.select("full", F.explode(starts).alias("at")).select(
                F.transform(F.slice("full", F.col("at") + 1, WINDOW), lambda w: F.pmod(w, F.lit(FEATURES))).alias("words"))
            matches = _matches(docs, rows, passages, weights)
            found = matches if found is None else found.union(matches)
    return spark.createDataFrame([], "doc_id long, text_key long, item_id long, covered double") if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    found = stored(benchmark_matches(docs, benchmark).select("doc_id", "text_key").distinct(), "matches").select(F.struct("*").alias("_hit"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_hit.doc_id")) & (F.xxhash64("text") == F.col("_hit.text_key")), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, how many items, the best covered share, and the items as text."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.countDistinct("item_id").cast("int").alias("n_items"), F.max("covered").alias("covered"),
                                       F.array_join(F.array_sort(F.collect_set("item_id")), ",").alias("items"))
