"""Nearest neighbours by inner product from balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty that keeps clusters of
similar size. Every vector is posted to its nearest centroid, and also to others
about as near, so neighbours just across a boundary are found. A graph over the
centroids, held in memory by every task, finds the lists near a vector; a query
reads those whose distance stays within a ratio of the nearest one's. The ratio is
measured: for some of the table's own queries all vectors are compared, and the lists
that hold the true neighbours tell how far one has to look.

Neighbouring lists are searched together, so a query travels once to each group of lists
and not to every list. Large groups are split, and each part returns its best rows for
each query. A query's few nearest lists are read first. Their k-th score is the least that rows of other
lists must reach, so those return next to nothing. Queries whose lists hold fewer than k rows are
compared with all vectors.

Inner products are turned into distances by one more dimension, which gives all
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import stored
from subpulse.llm.words import table

SAMPLE = 20_000
LIST_ROWS, MOST_LISTS = 200, 4096
COPIES, COPY_RATIO = 2, 1.05
TRIALS, RECALL = 200, 0.97
FIRST_LISTS, BLOCK_QUERIES = 8, 1000
NEIGHBOURS, BEAM = 24, 16
LEAST_GROUPS, PART_ROWS, PART_QUERIES, BLOCK_SCORES = 24, 20_000, 50_000, 250_000


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all rows of y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T, 0)


def fit_centroids(sample: np.ndarray, lists: int, passes: int = 12) -> np.ndarray:
    """k-means in which a cluster that holds more than its share looks farther away."""
    random = np.random.default_rng(3)
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    extra = np.zeros(lists)
    for _ in range(passes):
        near = np.concatenate([(_distances(part, centroids) + extra).argmin(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        count = np.bincount(near, minlength=lists)
        spread = float(np.mean((sample - centroids[near]) ** 2)) * sample.shape[1]
        extra = np.maximum(extra + 0.1 * spread * (count * lists / len(sample) - 1), 0)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def build_graph(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's nearest others, and a few random ones that connect distant regions."""
    n = len(centroids)
    near = np.concatenate([np.argsort(_distances(part, centroids), axis=1)[:, 1:NEIGHBOURS + 1] for part in np.array_split(centroids, n // 1024 + 1)])
    graph = np.sort(np.concatenate([near, np.random.default_rng(4).integers(0, n, (n, 4))], axis=1), axis=1)
    graph[:, 1:][graph[:, 1:] == graph[:, :-1]] = -1
    return np.where(graph < 0, np.arange(n)[:, None], graph)


def _walk(points: np.ndarray, centroids: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each point found from a few entries, always going on from the nearest one not yet left."""
    n, rows = len(centroids), np.arange(len(points))
    length = (centroids * centroids).sum(1)
    entries = np.unique(np.linspace(0, n - 1, min(n, max(2 * int(np.sqrt(n)), width))).astype(int))
    value = length[entries] - 2 * points @ centroids[entries].T
    best = np.argsort(value, axis=1)[:, :width]
    beam, value = entries[best], np.take_along_axis(value, best, 1)
    left, seen = np.zeros(beam.shape, bool), np.zeros((len(points), n), bool)
    seen[:, entries] = True
    while True:
        pick = np.where(left, np.inf, value).argmin(1)
        go = np.flatnonzero(~left[rows, pick])
        if not len(go):
            order = np.argsort(value, axis=1)
            far = np.take_along_axis(value, order, 1) + (points * points).sum(1)[:, None]
            return np.take_along_axis(beam, order, 1), np.sqrt(np.maximum(far, 0))
        left[go, pick[go]] = True
        around = graph[beam[go, pick[go]]]
        fresh = ~seen[go[:, None], around] & (around != beam[go, pick[go]][:, None])
        seen[go[:, None], around] = True
        step = length[around] - 2 * np.matmul(centroids[around], points[go][:, :, None])[:, :, 0]
        ids = np.concatenate([beam[go], around], axis=1)
        far = np.concatenate([value[go], np.where(fresh, step, np.inf)], axis=1)
        gone = np.concatenate([left[go], ~fresh], axis=1)
        best = np.argpartition(far, width - 1, axis=1)[:, :width]
        beam[go], value[go], left[go] = (np.take_along_axis(x, best, 1) for x in (ids, far, gone))


def search_graph(points: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, centroid) pairs: for each point the centroids within ``ratio`` times the nearest one's distance, ``most`` at most.

    Points whose last found centroid is still within the ratio need many; they are compared with all centroids.
    """
    width = min(BEAM, len(centroids))
    near, far = _walk(points, centroids, graph, width)
    within = (far <= ratio * far[:, :1] + 1e-12) & np.isfinite(far)
    done = ~within[:, -1] | (width >= min(most, len(centroids)))
    row, column = np.nonzero(within[:, :most] & done[:, None])
    found, todo = [(row, near[row, column])], np.flatnonzero(~done)
    for some in np.array_split(todo, len(todo) // 1000 + 1):
        far = np.sqrt(_distances(points[some], centroids))
        near = np.argsort(far, axis=1)[:, :most]
        far = np.take_along_axis(far, near, 1)
        row, column = np.nonzero(far <= ratio * far[:, :1] + 1e-12)
        found.append((some[row], near[row, column]))
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _compare_all(rows: DataFrame, queries: list, k: int) -> DataFrame:
    """query_id, vec_id, score, embedding: the k best of all rows for each of a block of queries (rows with vec_id and embedding)."""
    asked, ids = np.array([q.embedding for q in queries]), np.array([q.vec_id for q in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
        held = np.zeros((len(ids), k, asked.shape[1]))
        for batch in batches:
            for begin in range(0, batch.num_rows, 4000):
                part = batch.slice(begin, 4000)
                x, names = _matrix(part.column("embedding")), part.column("vec_id").to_numpy()
                new = asked @ x.T
                row, column = np.nonzero(ids[:, None] == names[None])
                own = (asked[row] == x[column]).all(1)
                new[row[own], column[own]] = -np.inf
                # Only numbers that reach a query's k-th largest can be among its best; all others needn't be put in order.
                keep = np.flatnonzero((new >= np.partition(new, max(new.shape[1] - k, 0), axis=1)[:, [max(new.shape[1] - k, 0)]]).any(0))
                new, x, names = new[:, keep], x[keep], names[keep]
                top = np.argsort(-new, axis=1, kind="stable")[:, :k]
                both = np.concatenate([score, np.take_along_axis(new, top, 1)], axis=1)
                named = np.concatenate([found, names[top]], axis=1)
                best = np.lexsort((named, -both), axis=1)[:, :k]
                held = np.take_along_axis(np.concatenate([held, x[top]], axis=1), best[:, :, None], 1)
                score, found = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)
        query, at = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found[query, at]), pa.array(score[query, at]),
                                          pa.array(list(held[query, at]), pa.list_(pa.float64()))], ["query_id", "vec_id", "score", "embedding"])

    best = rows.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score double, embedding array<double>")
    return best.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) as place").filter(F.col("place") <= k).drop("place")


def needed_ratio(queries: np.ndarray, owner: np.ndarray, row: np.ndarray, lists: np.ndarray, centroids: np.ndarray) -> float:
    """Smallest distance ratio at which queries read lists that hold a share RECALL of their neighbours.

    Neighbour i belongs to query ``owner[i]``; it is posted to the lists ``lists[row == i]``.
    """
    far = np.sqrt(_distances(queries, centroids))
    ratio = np.full(len(owner), np.inf)
    np.minimum.at(ratio, row, far[owner[row], lists] / np.maximum(far.min(1)[owner[row]], 1e-12))
    return max(1.0, float(np.quantile(ratio, RECALL, method="higher"))) + 1e-9 if len(ratio) else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _arrays(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """Arrays of whole numbers that follow one another in ``values`` and end where the next begins."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _by_list(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and lists of all rows, in the order of the lists."""
    row, held = np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate(lists.to_list())
    order = np.argsort(held, kind="stable")
    return row[order], held[order]


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the k rows with the largest inner product found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on vec_id. The
    query's own row is no candidate. Null and zero vectors, and those with null or
    non-finite components, take no part; nor do vectors of another length than most, or
    null ids. Equal scores go to the smaller vec_id. Of many equal vectors only the k + 1
    smallest ids can be among the results, so only those are posted. Scores are exact.
    """
    good = F.expr("""vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))""")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(good)
    rows = stored(rows.dropDuplicates(["vec_id", "embedding"]), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("embedding") == lengths.d)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(norm)).first()[0]
    place = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1_000_003))
    picked = rows.filter(place < min(1.0, SAMPLE / lengths.n) * 1_000_003 + 1).select("embedding").limit(2 * SAMPLE).collect() or [rows.select("embedding").first()]
    sample = _lift(np.array([r[0] for r in picked]), longest)
    lists = int(np.clip(lengths.n // LIST_ROWS, 1, min(MOST_LISTS, max(len(sample) // 4, 1))))
    centroids = fit_centroids(sample, lists)
    graph = build_graph(centroids)

    trials = rows.filter(is_query).orderBy(place, "vec_id").select("vec_id", "embedding").limit(TRIALS).collect()
    if not trials:
        return vectors.sparkSession.createDataFrame([], schema)
    true = _compare_all(rows, trials, k).select("query_id", "embedding").collect()
    probe_ratio = 1.0
    if true:
        number = {t.vec_id: i for i, t in enumerate(trials)}
        held = search_graph(_lift(np.array([n.embedding for n in true]), longest), centroids, graph, COPY_RATIO, COPIES)
        probe_ratio = needed_ratio(_aim(np.array([t.embedding for t in trials]), longest), np.array([number[n.query_id] for n in true]), *held, centroids)

    def post(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        ratio, most = (probe_ratio, lists) if query else (COPY_RATIO, COPIES)
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                x = _matrix(part.column("embedding"))
                row, near = search_graph(_aim(x, longest) if query else _lift(x, longest), centroids, graph, ratio, most)
                # The lists of a point come nearest first.
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(x) + 1))
                yield pa.RecordBatch.from_arrays([*part.columns, _arrays(ends, near[order])], ["vec_id", "embedding", "lists"])

    groups = int(np.clip(COPIES * lengths.n // PART_ROWS, min(LEAST_GROUPS, lists), lists))
    group_of = _distances(centroids, fit_centroids(centroids, groups)).argmin(1)

    def to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each group of lists that a row's lists belong to, with its lists in that group."""
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                held = part.column("lists")
                row, near = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy()), held.flatten().to_numpy()
                order = np.lexsort((group_of[near], row))
                row, near = row[order], near[order]
                begins = np.flatnonzero(np.diff(row * groups + group_of[near], prepend=-1))
                columns = [c for name, c in zip(part.schema.names, part.columns) if name != "lists"]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row[begins])) for c in columns), pa.array(group_of[near[begins]]), _arrays(np.append(begins, len(near)), near)],
                                                 [*(name for name in part.schema.names if name != "lists"), "group", "lists"])

    posted, grouped = "vec_id long, embedding array<double>, lists array<int>", "group long, lists array<int>"
    few = rows.withColumn("copy", F.expr("row_number() over (partition by embedding order by vec_id)")).filter(F.col("copy") <= k + 1).drop("copy")
    postings = stored(few.mapInArrow(lambda b: post(b, False), posted).mapInArrow(to_groups, f"vec_id long, embedding array<double>, {grouped}"), "postings")
    asked = stored(rows.filter(is_query).mapInArrow(lambda b: post(b, True), posted), "queries")
    # Both sides of a group are bounded: its rows are dealt over parts, its queries over blocks.
    parts = postings.groupBy("group").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    blocks = asked.count() // PART_QUERIES + 1
    split = postings.join(F.broadcast(parts), "group").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts")
    split = split.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(left) and len(right):
            (asking, wanted), (holding, filed) = _by_list(left["lists"]), _by_list(right["lists"])
            queries, matrix = np.stack(left["embedding"]), np.stack(right["embedding"])
            names, ids, least = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), left["least"].to_numpy()
            for one in np.intersect1d(wanted, filed):
                own = holding[slice(*np.searchsorted(filed, [one, one + 1]))]
                readers = asking[slice(*np.searchsorted(wanted, [one, one + 1]))]
                for some in np.array_split(readers, len(readers) * len(own) // BLOCK_SCORES + 1):
                    score = queries[some] @ matrix[own].T
                    at = np.flatnonzero(score >= least[some][:, None])
                    if len(at) > (k + 1) * len(some) and len(own) > k + 1:
                        # One more than k, as the query itself may be among them; equal scores all stay.
                        enough = np.partition(score, len(own) - k - 1, axis=1)[:, len(own) - k - 1]
                        at = np.flatnonzero(score >= np.maximum(least[some], enough)[:, None])
                    value, row, column = score.ravel()[at], some[at // len(own)], own[at % len(own)]
                    same = np.flatnonzero(names[row] == ids[column])
                    other = np.ones(len(row), bool)
                    other[same] = (queries[row[same]] != matrix[column[same]]).any(1)
                    found.append(pd.DataFrame({"query_id": names[row], "vec_id": ids[column], "score": value})[other])
        found = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)

    def search(queries: DataFrame) -> DataFrame:
        sent = queries.select("vec_id", "embedding", "least", "lists").mapInArrow(to_groups, f"vec_id long, embedding array<double>, least double, {grouped}")
        sent = sent.join(F.broadcast(parts), "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        keys = ["group", "part", "block"]
        found = sent.groupBy(*keys).cogroup(split.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score double")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    first = asked.withColumn("lists", F.slice("lists", 1, FIRST_LISTS)).withColumn("least", F.lit(float("-inf")))
    nearby = stored(search(first), "nearby")
    ranked = nearby.selectExpr("query_id", "score", "row_number() over (partition by query_id order by score desc) as place")
    least = ranked.filter(F.col("place") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = asked.filter(F.size("lists") > FIRST_LISTS).withColumn("lists", F.expr(f"slice(lists, {FIRST_LISTS + 1}, size(lists))"))
    others = others.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = stored(nearby.union(search(others)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "found")

    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().filter(F.col("count") >= k)
    short = rows.filter(is_query).join(enough, "vec_id", "left_anti").select("vec_id", "embedding").toLocalIterator()
    while block := list(islice(short, BLOCK_QUERIES)):
        found = found.union(stored(_compare_all(rows, block, k).select("query_id", "vec_id", "score"), "compared"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score").filter(F.col("rank") <= k)


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Add the dimension that brings every vector to the length of the longest."""
    return np.concatenate([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))[:, None]], axis=1)


def _aim(x: np.ndarray, longest: float) -> np.ndarray:
    """Queries among lifted vectors: as long as the longest, without a part in the added dimension."""
    return np.pad(x * (longest / np.linalg.norm(x, axis=1, keepdims=True)), ((0, 0), (0, 1)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest embeddings for every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0")
