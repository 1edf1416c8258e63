"""Exact order statistics without sorting a whole group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, and a window ordered within a group runs the whole group in
one task.  Here values are first counted per distinct value; each group's
distinct values are cut into ranges at approximate quantiles (a bounded
sketch, used only to balance the work, so answers stay exact); running
totals are taken inside each (group, range) window and shifted by range
offsets from a small frame.  Percentiles then pick the values at ranks
floor((n - 1) p) and the next one and interpolate them the way ``percentile``
and SQL ``quantile_cont`` do; rank tests use the running totals as mid-ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subpulse.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys treating null keys as equal; the right side's key columns are dropped."""
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{i}")) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{i}" for i in range(len(keys))])


def cumulative_below(hist: DataFrame, group: Sequence[str], order: str, sums: Sequence[str],
                     buckets: int = 64) -> DataFrame:
    """Add ``below_<c>``: the total of ``c`` over rows of the same group with a smaller ``order``.

    ``hist`` holds one row per (group, non-null order value).  Each group's
    values are cut into ``buckets`` ranges at approximate quantiles (a bounded
    sketch that only balances the work; the totals stay exact).  Running sums
    are taken inside each (group, range) window, in parallel, and shifted by
    the totals of the lower ranges, which come from a frame of at most
    ``buckets`` rows per group.  No task sorts a whole group.  The histogram
    is read several times, so it is written once to the checkpoint folder
    first and the rows under it are scanned only once.
    """
    g = list(group)
    cols = hist.columns
    hist = materialize(hist)
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = hist.groupBy(*g).agg(F.percentile_approx(order, cut_probs, 10_000).alias("_cuts"))
    keyed = null_safe_join(hist, cuts, g)
    keyed = keyed.select(*cols, F.size(F.filter("_cuts", lambda x: x < F.col(order))).alias("_b"))

    totals = keyed.groupBy(*g, "_b").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    lower = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_b", *[F.coalesce(F.sum(f"_bt_{c}").over(lower), F.lit(0)).alias(f"_off_{c}")
                                        for c in sums])
    inner = Window.partitionBy(*g, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.select(*cols, "_b", *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"_in_{c}") for c in sums])
    ranked = null_safe_join(ranked, offsets, [*g, "_b"])
    return ranked.select(*cols, *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"below_{c}") for c in sums])


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float], names: Sequence[str],
                      group: Sequence[str] = (), weight: str | Column | None = None,
                      buckets: int = 64) -> DataFrame:
    """One row per group holding a non-null value (one row in all when ``group`` is empty).

    ``names[i]`` is the interpolated ``probs[i]`` percentile of ``value`` over
    its non-null rows, each row counted ``weight`` times (a whole number,
    default 1).  Null group keys form their own group.
    """
    g = list(group)
    v = F.col(value) if isinstance(value, str) else value
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    d = (df.select(*g, v.cast("double").alias("_v"), w.cast("long").alias("_w"))
         .filter(F.col("_v").isNotNull() & (F.col("_w") > 0)))
    hist = d.groupBy(*g, "_v").agg(F.sum("_w").alias("_c"))
    ranked = cumulative_below(hist, g, "_v", ["_c"], buckets)
    sizes = ranked.groupBy(*g).agg(F.max(F.col("below__c") + F.col("_c")).alias("_n"))
    ranked = null_safe_join(ranked, sizes, g)
    start = F.col("below__c")
    end = start + F.col("_c")

    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_hi{i}"),
                 F.max(pos - lo).alias(f"_f{i}")]
    out = ranked.groupBy(*g).agg(*aggs)
    cols = []
    for i, name in enumerate(names):
        lo_v, hi_v, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        cols.append(F.when(frac == 0, lo_v).otherwise((F.lit(1.0) - frac) * lo_v + frac * hi_v).alias(name))
    return out.select(*g, *cols)


def medians_by(df: DataFrame, group: Sequence[str], measures: dict[str, str | Column],
               prob: float = 0.5) -> DataFrame:
    """One row per group with the ``prob`` percentile of each measure, one column per measure.

    The measures are stacked into one long column first, so every measure of
    every group is cut in the same distributed pass.  A measure with no
    non-null value in a group is null.
    """
    g = list(group)
    long = df.select(*g, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_measure"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("_value"))
        for name, c in measures.items()])).alias("_m")).select(*g, "_m._measure", "_m._value")
    q = exact_percentiles(long, "_value", [prob], ["_q"], group=[*g, "_measure"])
    return q.groupBy(*g).agg(*[F.max(F.when(F.col("_measure") == name, F.col("_q"))).alias(name) for name in measures])
