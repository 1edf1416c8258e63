"""Short codes for vectors: each part of a vector is replaced by the number of a similar entry of a codebook.

The codebooks are fitted by ball k-means on integers, so every result is exact. An
entry and the parts assigned to it form a ball. Twice the ball's radius reaches all
entries that could be nearer to any of its parts; they are its neighbours, nearest
first. A part that lies within half the way to the first neighbour belongs to the
stable core and needs no search. The other parts lie in rings: one whose distance
reaches half the way to the k-th neighbour is compared with the first k only.

Vectors never leave their tasks during a round. A round writes every vector with its
present code next to sums over the parts of each entry, and the next round starts
from there. The driver only sees the codebooks, whose size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.hot_keys import hot_keys, join_spread
from subpulse.llm.words import table
from subpulse.sources.files import TemporaryTables

SCALE = 1024
# Larger components can't be squared and summed exactly in 64 bits.
LARGEST = 2.0 ** 16
SEARCH_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has only finite components of at most LARGEST."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of x to all rows of y (integers)."""
    largest = max(np.abs(x).max(initial=0), np.abs(y).max(initial=0))
    # Below this size floating-point sums of integers are exact, and much faster.
    kind = np.float64 if 4 * x.shape[1] * float(largest) ** 2 < 2 ** 53 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return ((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * (x @ y.T)).astype(np.int64)


def nearest_of_all(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Nearest entry of every row of x; ties go to the lower index."""
    return np.concatenate([squared_distances(x[i:i + SEARCH_ROWS], book).argmin(1) for i in range(0, max(len(x), 1), SEARCH_ROWS)])


def nearest_in_balls(x: np.ndarray, entry: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Like ``nearest_of_all``, found from any present entry of each row by balls, stable cores and rings."""
    between = squared_distances(book, book)
    order = np.argsort(between, axis=1, kind="stable")
    away = ((x - book[entry]) ** 2).sum(1)
    found = entry.copy()
    members = np.argsort(entry, kind="stable")
    starts = np.searchsorted(entry[members], np.arange(len(book) + 1))
    for i in range(len(book)):
        ball = members[starts[i]:starts[i + 1]]
        if not len(ball):
            continue
        # An entry farther than twice a part's own distance can't be nearer to it. Equal distances count, for ties.
        reach = np.searchsorted(between[i][order[i]], 4 * away[ball], "right")
        ring = np.frexp(reach - 1)[1]  # 0: the stable core; then rings that hold up to 2, 4, 8, ... entries
        for k in np.unique(ring[ring > 0]):
            parts = ball[ring == k]
            candidates = np.sort(order[i, :reach[ring == k].max()])
            for j in range(0, len(parts), SEARCH_ROWS):
                rows = parts[j:j + SEARCH_ROWS]
                found[rows] = candidates[squared_distances(x[rows], book[candidates]).argmin(1)]
    return found


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)


def _assigner(books: np.ndarray, scale: int, others: list[str]):
    """Task that assigns the parts of its vectors and adds one row with the sums and counts of each entry."""
    parts, size, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)
        copied = [*others, "vector"]
        types = []
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _integers(batch.column("vector"), scale).reshape(-1, parts, width)
            known = "code" in batch.schema.names
            before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64) if known else None
            codes, error = np.zeros((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
            for p in range(parts):
                part = np.ascontiguousarray(x[:, p])
                entry = nearest_in_balls(part, before[:, p], books[p]) if known else nearest_of_all(part, books[p])
                codes[:, p] = entry
                error += ((part - books[p][entry]) ** 2).sum(1)
                np.add.at(sums[p], entry, np.column_stack([part, np.ones(len(part), np.int64)]))
            types = [batch.column(c).type for c in copied]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in copied], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                 pa.nulls(len(x), pa.list_(pa.int64()))], [*copied, "code", "error", "sums"])
        if types:
            yield pa.RecordBatch.from_arrays(
                [*[pa.nulls(1, t) for t in types], pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                 pa.array([sums.ravel()], pa.list_(pa.int64()))], [*copied, "code", "error", "sums"])
    return assign


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after each entry has moved to the rounded-down mean of its parts; entries without parts stay."""
    slots = state.filter("sums is not null").select(F.posexplode("sums").alias("slot", "value"))
    total = np.zeros(books.shape[:2] + (books.shape[2] + 1,), np.int64).ravel()
    for slot, value in slots.groupBy("slot").agg(F.sum("value")).collect():
        total[slot] = value
    total = total.reshape(*books.shape[:2], books.shape[2] + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, key: str, vector: str, keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
             rounds: int = 4, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: integers by part, entry and position.

    The rows hold ``key``, the columns ``keep``, ``code`` (a byte for each part) and
    ``error`` (squared distance to the chosen entries).

    Components become integers, floor(scale * x). The codebooks start as the parts of the
    vectors with the smallest keys. Vectors that ``usable`` rejects have no row, nor have
    those of another length than the first one, or of a length that ``parts`` doesn't divide.
    Repeated keys keep a row each. Without any vector left, the codebooks are empty.
    """
    if entries > 256:
        raise ValueError("a code holds one byte for each part, so a codebook has 256 entries at most")
    tables = TemporaryTables(vectors.sparkSession)
    columns = (key, *keep)
    names = [f"c{i}" for i in range(len(columns))]
    rows = vectors.select(*[F.col(c).alias(n) for c, n in zip(columns, names)], F.col(vector).alias("vector"))
    rows = rows.filter(usable(F.col("vector")) & (F.size("vector") % parts == 0))
    in_order = [F.col(names[0]).asc_nulls_last(), F.col("vector")]
    first = rows.orderBy(*in_order).select(F.size("vector")).first()
    width = first[0] if first else parts
    rows = rows.filter(F.size("vector") == width)
    start = np.array([r[0] for r in rows.orderBy(*in_order).select("vector").limit(entries).collect()], np.float64)
    books = np.floor(start.reshape(-1, parts, width // parts) * scale).astype(np.int64).transpose(1, 0, 2)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields) + ", code binary, error long, sums array<long>"
    coded, written = rows, None
    for step in range(rounds + 1):
        found = coded.mapInArrow(_assigner(books, scale, names), schema)
        before, written = written, tables.store(found if step < rounds else found.drop("vector"), "vector-codes")
        if before is not None:
            tables.drop(before)
        coded = written.filter("code is not null")
        if step < rounds:
            books = _moved(written, books)
    return coded.select(*[F.col(n).alias(c) for c, n in zip(columns, names)], "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with the same label, and a digest of the codebooks."""
    codes, books = compress(table(spark, folder, "embeddings"), "vec_id", "embedding", keep=("label",))
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("none"))
    codes = codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", group.alias("_label"))
    labels = codes.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(labels, "_label", "_rows")
    return join_spread(codes, labels.drop("_rows"), "_label", hot).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
