"""Near-duplicate documents: an inverted join over MinHash coordinates.

Documents with the same set of word shingles form one class, so copies are never
compared. Each class has a signature of COORDINATES minima and is posted under its
(coordinate, value) pairs. Two classes are candidates if they agree on MATCHES
coordinates; sets as similar as 0.8 agree less often a few times in a million.

- Prefix: of a class's n values that any other class shares, two classes with
  MATCHES agreements must meet in the n - MATCHES + 1 least frequent ones. Only
  those are posted, so values that very many documents share are skipped.
- Skip: a class that meets others only in posting lists of a few classes, and agrees with
  none of them often enough, has no link. Its full set is never read. Nor are pairs formed
  whose sets differ too much in size.
- Merging: within a posting list every member is first compared with one pivot.
  Confirmed links join classes to components. Then every class outside a large
  component that might link to it is searched in an index of the component's members,
  and one link is enough. Lists whose other members lie in one component are skipped.
  Where more than FEW components meet in a list, its members are searched in the same way;
  in the rest, every pair from two components is compared.

So no list is expanded to all its pairs, and still no link between components is lost.
Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import connected, stored, stored_by
from subpulse.llm.words import LOWER, Sequences, bounded_batches, find_words, mix, slices, table

COORDINATES, MATCHES = 64, 35
LARGE, PART = 64, 1000
FEW = 16
_SEEDS = np.random.default_rng(5).integers(1, 2**63, (2, COORDINATES), dtype=np.int64).astype(np.uint64)


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, one row after the other, and the rows' n + 1 offsets.

    A text with fewer than ``n`` words, but at least one, has its whole word sequence as one shingle.
    """
    words = find_words(column, LOWER)
    sequence = Sequences(words.hash)
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(shingles)])
    rows = np.repeat(np.arange(len(count)), shingles)
    begin = words.first[rows] + np.arange(len(rows)) - at[rows]
    hashes = sequence.hash(begin, np.minimum(begin + n, words.first[1:][rows]))
    sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _class_keys(values: np.ndarray, at: np.ndarray) -> list[bytes]:
    """128-bit keys of sets: two sums over differently mixed members."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values, seed))]) for seed in (1, 2)]
    return [row.tobytes() for row in np.stack([s[at[1:]] - s[at[:-1]] for s in sums], axis=1)]


def _signatures(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """COORDINATES minima for each non-empty set (rows of empty sets are left out)."""
    begin = at[:-1][np.diff(at) > 0]
    if not len(begin):
        return np.zeros((0, COORDINATES), np.int32)
    minima = [np.minimum.reduceat((values ^ a) * b, begin) >> np.uint64(32) for a, b in _SEEDS.T]
    return np.stack(minima, axis=1).astype(np.uint32).view(np.int32)


def sketch(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, text_key, n_shingles, class_key and signature of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, at = shingle_sets(part.column("text"), n)
            full = iter(_signatures(values, at))
            signature = [next(full) if size else None for size in np.diff(at)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(at)), pa.array(_class_keys(values, at), pa.binary()), pa.array(signature, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "n_shingles", "class_key", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        compute, "doc_id long, text_key long, n_shingles long, class_key binary, signature array<int>")


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) with ``matches``, the coordinates on which they agree, if at least MATCHES."""
    left = classes.select(F.col("node").alias("a"), F.col("signature").alias("s"))
    right = classes.select(F.col("node").alias("b"), F.col("signature").alias("t"))
    same = F.aggregate(F.zip_with("s", "t", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)
    return pairs.join(left, "a").join(right, "b").select("a", "b", same.alias("matches")).filter(F.col("matches") >= MATCHES)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets have 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keep = []
            for s, t in zip(part.column("s"), part.column("t")):
                s, t = np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(t.as_buffer(), np.uint64)
                both = len(np.intersect1d(s, t, assume_unique=True))
                keep.append(100 * both >= percent * (len(s) + len(t) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    size = F.length("s") * 100 >= F.length("t") * percent
    other = F.length("t") * 100 >= F.length("s") * percent
    both = pairs.select("a", "b").join(sets.select(F.col("node").alias("b"), F.col("members").alias("t")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("members").alias("s")), "a").filter(size & other)
    return both.mapInArrow(compare, "a long, b long")


def _full_sets(docs: DataFrame, classes: DataFrame, n: int) -> DataFrame:
    """node and its sorted shingle hashes (eight bytes each), for ``classes`` (node, class_key, first_id)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, at = shingle_sets(part.column("text"), n)
            found = [values[a:b].tobytes() if key == wanted.as_py() else None
                     for key, wanted, a, b in zip(_class_keys(values, at), part.column("class_key"), at, at[1:])]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(found, pa.binary())], ["node", "members"])

    rows = docs.select("doc_id", "text").join(classes.select("node", "class_key", "first_id"), F.expr("doc_id <=> first_id"))
    return rows.select("text", "node", "class_key").mapInArrow(compute, "node long, members binary").filter("members is not null")


def _tokens(classes: DataFrame) -> DataFrame:
    """node, token: the (coordinate, value) pairs of each signature as one number."""
    return classes.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", F.expr("shiftleft(cast(place as long), 32) | (cast(value as long) & 4294967295)").alias("token"))


def _posts(classes: DataFrame) -> DataFrame:
    """token, node, n, shared, holders: each class under the least frequent of its coordinate values, as many as the prefix rule asks for.

    n is the size of the class's set, shared the number of its values that other classes
    have too, and holders the number of classes with this value.
    """
    values = _tokens(classes)
    shared = values.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = values.join(shared, "token").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("x"))
    prefix = F.slice("x", 1, F.size("x") - (MATCHES - 1))
    posts = ordered.filter(F.size("x") >= MATCHES).select("node", F.size("x").alias("shared"), F.explode(prefix).alias("p"))
    return posts.join(classes.select("node", F.col("n_shingles").alias("n")), "node").select("p.token", "node", "n", "shared", "p.holders")


def _linkable(posts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``posts`` of the classes that may have a link.

    Values that few classes hold are paired at once; their classes stay if their signatures
    agree. Classes under a value with more than FEW holders stay unseen.
    """
    few = posts.filter(F.col("holders") <= FEW).select("token", F.struct("node", "n").alias("x"))
    pairs = few.join(few.withColumnRenamed("x", "y"), "token").filter(f"x.node < y.node and {_able(percent)}")
    near = _agreeing(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), classes)
    nodes = near.select(F.explode(F.array("a", "b")).alias("node")).union(posts.filter(F.col("holders") > FEW).select("node"))
    return posts.join(nodes.distinct(), "node", "left_semi").drop("holders")


def _with_roots(frame: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return frame.withColumn("root", F.col("node"))
    return frame.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _able(percent: int) -> str:
    """SQL condition: the sizes of two sets x and y allow the required similarity."""
    return f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"


def _pivot_pairs(posts: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member of a posting list with the list's pivot, if they lie in two components."""
    order = F.struct(-F.col("shared"), F.xxhash64("node", F.col("token") % 8, F.lit(turn)))
    member = F.struct("node", "root", "n")
    pivots = posts.groupBy("token").agg(F.min_by(member, order).alias("y"))
    return (posts.select("token", member.alias("x")).join(pivots, "token").filter(f"x.root <> y.root and {_able(percent)}")
            .select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct())


def _component_links(posted: DataFrame, large: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from other classes into the components ``large`` (root, n), one at most for each part of a component.

    A class can only link to a component whose members together hold MATCHES of its coordinate values.
    """
    parts = large.select("root", F.ceil(F.col("n") / PART).alias("parts"))
    tokens = _with_roots(_tokens(posted), roots)
    held = tokens.join(parts.select("root"), "root", "left_semi").select("token", F.col("root").alias("home")).distinct()
    asks = tokens.join(held, "token").filter("root <> home").groupBy("node", "home").agg(
        F.any_value("root").alias("own"), F.count("*").alias("count")).filter(F.col("count") >= MATCHES)
    asks = asks.join(parts.withColumnRenamed("root", "home"), "home").select(
        "node", "own", F.col("home").alias("root"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(sets, "node")
    members = roots.join(parts, "root").select("node", "root", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")).join(sets, "node")
    return _searched(asks.select("node", "own", F.col("root").alias("home"), "part", "members"),
                     members.select("node", F.col("root").alias("own"), F.col("root").alias("home"), "part", "members"), percent)


def _crowded_links(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components which meet in the posting lists ``crowded`` (token, node, root).

    The classes of a list are searched in an index of its members, so the many pairs of a
    crowded list that are not similar enough never become rows.
    """
    parts = crowded.groupBy("token").agg(F.ceil(F.count("*") / PART).alias("parts"))
    rows = crowded.select("token", "node", F.col("root").alias("own")).join(parts, "token")
    asks = rows.select("node", "own", F.col("token").alias("home"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    members = rows.select("node", "own", F.col("token").alias("home"), F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))
    return _searched(asks.join(sets, "node"), members.join(sets, "node"), percent)


def _searched(asks: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from ``asks`` to ``members`` of the same home and part; both have node, own (its component), home, part and members (its full set).

    Components that a link has joined count as one from then on, so there are fewer links than rows.
    """

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            held = [np.frombuffer(m, np.uint64) for m in right["held"]]
            size, nodes = np.array([len(m) for m in held]), right["member"].to_numpy()
            roots, place = np.unique(right["root"], return_inverse=True)
            joined = np.arange(len(roots))
            index, owner = np.concatenate(held), np.repeat(np.arange(len(held)), size)
            order = np.argsort(index, kind="stable")
            index, owner = index[order], owner[order]
            for node, root, members in zip(left["node"], left["own"], left["members"]):
                own = np.frombuffer(members, np.uint64)
                begin, end = np.searchsorted(index, own, "left"), np.searchsorted(index, own, "right")
                count = end - begin
                at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                both = np.bincount(owner[at], minlength=len(held))
                hits = np.flatnonzero(100 * both >= percent * (len(own) + size - both))
                known = joined[roots == root]
                hits = hits[~np.isin(joined[place[hits]], known)]
                if len(hits):
                    reached, first = np.unique(joined[place[hits]], return_index=True)
                    found += [(node, nodes[hit]) for hit in hits[first]]
                    joined[np.isin(joined, reached)] = known[0] if len(known) else reached[0]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    index = members.select(F.col("home").alias("list"), F.col("part").alias("list_part"), F.col("node").alias("member"),
                           F.col("own").alias("root"), F.col("members").alias("held"))
    return asks.groupBy("home", "part").cogroup(index.groupBy("list", "list_part")).applyInPandas(search, "a long, b long")


def _mixed_pairs(posts: DataFrame, percent: int) -> DataFrame:
    """Every pair from two components that meets in a posting list.

    Members of a list's largest component are never paired with each other, and a pair
    that shares several lists is only formed in that of its smallest common token.
    """
    parts = posts.groupBy("token", "root").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = posts.join(parts.select("token", "main"), "token")
    mixed = mixed.join(mixed.groupBy("node").agg(F.collect_set("token").alias("tokens")), "node").select(
        "token", F.struct("node", "root", "n", "main", "tokens").alias("y"))
    few = mixed.filter("y.root <> y.main").select("token", F.col("y").alias("x"))
    same = F.expr(f"l.token = r.token and x.root <> y.root and (y.root = y.main or x.node < y.node) and {_able(percent)} "
                  "and l.token = array_min(array_intersect(x.tokens, y.tokens))")
    return few.alias("l").join(mixed.alias("r"), same).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept, text_key, leads for every row of ``docs`` (doc_id, text).

    Two texts are linked if 100 * intersection >= percent * union of their sets of
    ``n``-word shingles. component_id is the smallest doc_id reachable over links;
    kept marks its row, and leads does too, but marks one text where several share that
    doc_id. text_key is a hash of the text. More columns are ignored. A null text or one without words has no shingle and is its own
    component. Repeated rows get equal results; a null doc_id never is the smallest.
    """
    bounded_batches(docs.sparkSession)
    rows = stored(sketch(docs, n), "sketches")
    classes = stored(rows.filter("n_shingles > 0").groupBy("class_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n_shingles"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    posts = stored(_linkable(stored(_posts(classes), "posts"), classes, percent), "posts")
    posted = classes.join(posts.select("node").distinct(), "node", "left_semi")
    sets = stored_by(_full_sets(docs, posted, n), "node", "sets")

    roots = None
    for turn in range(2):
        near = _agreeing(_pivot_pairs(_with_roots(posts, roots), turn, percent), classes)
        confirmed = _confirm(near.groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a")), sets, percent)
        roots = stored(connected(confirmed, roots), "roots")
    large = stored(roots.groupBy("root").agg(F.count("*").alias("n")).filter(F.col("n") >= LARGE), "large")
    # Each search is stored by itself: as one query they would all be planned and run at once, in the driver's memory.
    into_large = stored(_component_links(posted, large, roots, sets, percent), "links")
    others = stored(_with_roots(posts, roots).join(large, "root", "left_anti"), "others")
    crowds = stored(others.groupBy("token", "root").count().groupBy("token").count().filter(F.col("count") > FEW).select("token"), "crowds")
    within = stored(_crowded_links(others.join(crowds, "token", "left_semi"), sets, percent), "links")
    mixed = stored(_mixed_pairs(others.join(crowds, "token", "left_anti"), percent), "pairs")
    between = stored(_confirm(_agreeing(mixed, classes), sets, percent), "links")
    roots = stored(connected(into_large.union(within).union(between), roots), "roots")

    placed = _with_roots(classes.select("node", "class_key", "first_id"), roots)
    lead = F.struct(F.col("first_id").isNull(), "first_id", "class_key")
    component = placed.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min_by("class_key", lead).alias("lead"))
    ids = placed.join(component, "root").select("class_key", "component_id", (F.col("class_key") == F.col("lead")).alias("leads"))
    empty = rows.filter("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("leads"))
    full = rows.filter("n_shingles > 0").join(ids, "class_key").select("doc_id", "text_key", "n_shingles", "component_id", "leads")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return full.union(empty).select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_key", (kept & F.col("leads")).alias("leads"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each near-duplicate component.

    Rows that repeat a doc_id with its text count as copies.
    """
    found = near_duplicates(docs, n, percent).filter("leads").groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
    found = stored(found.select(F.struct("doc_id", "text_key", "rows").alias("_keep")), "kept")
    kept = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_keep.doc_id")) & (F.xxhash64("text") == F.col("_keep.text_key"))).select(docs["*"])
    return kept if found.filter("_keep.rows > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of two words."""
    return near_duplicates(table(spark, folder, "documents"), n=2)
