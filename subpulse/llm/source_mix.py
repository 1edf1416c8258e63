"""Mix sources to target weights with pivotal dependent rounding.

Every document of a source should appear target / size times on average. The whole
part is taken as it is; the fractions are rounded together so that a source's total
stays on target: two fractional documents trade words at random, without bias, until
one of them is fully in or out, and the other meets the next document. Each leaf of
at most about LEAF documents leaves one fractional document, and these meet again one
level up, so no task sees a whole source. The last fraction is rounded to the nearer side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.components import stored
from subpulse.llm.words import table

LEAF = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times its size, and the excess is shared again."""
    total, targets, open_ = float(sum(sizes)), [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in set(open_))
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in over or open_:
            targets[i] = most * sizes[i] if over else unit * weights[i]
        open_ = [i for i in open_ if i not in set(over)] if over else []
    return targets


def round_together(share: np.ndarray, mass: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Pivotal rounding in the given order: all shares but one become 0 or 1, and sum(share * mass) stays."""
    share, held = share.copy(), -1
    draws = random.random(len(share))
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        up = min((1 - share[a]) * mass[a], share[b] * mass[b])
        down = min(share[a] * mass[a], (1 - share[b]) * mass[b])
        moved = up if draws[i] * (up + down) < down else -down
        share[a] += moved / mass[a]
        share[b] -= moved / mass[b]
        for k in (a, b):
            if min(share[k], 1 - share[k]) * mass[k] < 1e-6:
                share[k] = round(share[k])
        held = a if 0 < share[a] < 1 else b if 0 < share[b] < 1 else -1
    return share


def finish_rounding(share: np.ndarray, fractional: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Round what is left, then undo its error: from large to small, a document changes sides where that brings the total nearer."""
    rounded = np.round(share)
    gap = float(((share - rounded) * mass).sum())
    for i in np.flatnonzero(fractional)[np.argsort(-mass[fractional], kind="stable")]:
        change = (1 - 2 * rounded[i]) * mass[i]
        if abs(gap - change) < abs(gap):
            rounded[i], gap = 1 - rounded[i], gap - change
    return rounded


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """doc_id, source, size, source_size, target, copies: one row per distinct (doc_id, source, size).

    ``docs`` has doc_id, source and size (words). Sources in code point order, null
    last, take the ``weights`` in turn. Repeated rows share one decision. Documents
    without words are copied by the whole part of the ratio only. The table of sources
    passes through the driver; documents never do.
    """
    spark = docs.sparkSession
    units = stored(docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "units")
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = fill_targets([r.source_size for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    plan = spark.createDataFrame([(r.source, r.source_size, float(t), math.ceil(r.n / LEAF)) for r, t in zip(sources, targets)],
                                 "name string, source_size long, target double, leaves long")
    ratio = F.least(F.lit(float(most)), F.try_divide(F.col("target"), F.col("source_size")))
    rows = (units.join(plan, F.expr("source <=> name")).withColumn("ratio", F.coalesce(ratio, F.lit(1.0)))
            .withColumn("whole", F.floor("ratio")).withColumn("share", F.when(F.col("size") > 0, F.col("ratio") - F.col("whole")).otherwise(0.0))
            .withColumn("leaf", F.pmod(F.xxhash64("doc_id", "size"), F.col("leaves")))
            .select("doc_id", "source", "size", "rows", "source_size", "target", "whole", "share", "leaf"))
    leaves, done = max([1, *(math.ceil(r.n / LEAF) for r in sources)]), None
    while True:
        last = leaves == 1

        def settle(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["size", "doc_id", "rows"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
            random = np.random.default_rng([seed, int(part["leaf"][0]), leaves, len(part), int(part["size"].sum() % 2**31)])
            before, mass = part["share"].to_numpy(float), (part["size"] * part["rows"]).to_numpy(float)
            part["share"] = round_together(before, mass, random)
            if last:
                part["share"] = finish_rounding(part["share"].to_numpy(float), (before > 0) & (before < 1), mass)
            return part

        settled = stored(rows.groupBy("source", "leaf").applyInPandas(settle, rows.schema), "mixed")
        whole = settled.filter("share = 0 or share = 1")
        done = whole if done is None else done.union(whole)
        if last:
            return done.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("int").alias("copies"))
        leaves = math.ceil(leaves / LEAF)
        rows = settled.filter("share > 0 and share < 1").withColumn("leaf", F.pmod("leaf", F.lit(leaves)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, source, text and any other columns), each row as often as the mix takes it."""
    sized = docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    plan = plan_copies(sized.select("doc_id", "source", F.col("_size").alias("size")), weights, most, seed).filter("copies > 0")
    plan = plan.select(F.struct("*").alias("_plan"))
    taken = sized.join(plan, F.expr("doc_id <=> _plan.doc_id and source <=> _plan.source and _size = _plan.size"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_plan.copies"))).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 1:2:3 mix of the sources takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    docs = stored(docs, "sizes")
    plan = plan_copies(docs).select(*[F.col(c).alias(f"p_{c}") for c in ("doc_id", "source", "size", "source_size", "target", "copies")])
    return docs.join(plan, F.expr("doc_id <=> p_doc_id and source <=> p_source and size = p_size")).select(
        "doc_id", "size", F.col("p_source_size").alias("source_size"), F.col("p_target").alias("target"),
        (F.col("size") * F.col("p_copies")).alias("taken"), "source")
