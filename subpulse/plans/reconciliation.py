"""Checks that two independent implementations of the same figures agree.

Each check computes one metric two ways over the same tables and compares
them with the keyed reconciliation operator:

* per-feature monthly usage from the Structured Streaming job against the
  batch aggregate;
* the account-mart percentile thresholds and the per-segment medians from
  the range-wise exact percentile against a second exact method that ranks
  every value by a distributed sort (global row positions from partition
  offsets).

The result has one row per check; ``agrees`` is false on any unmatched key
or any difference above the tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.operators.quantiles import exact_percentiles, null_safe_join
from subpulse.operators.ranking import with_row_index
from subpulse.operators.reconcile import reconcile
from subpulse.plans.mart import account_mart
from subpulse.plans.usage import feature_monthly_of
from subpulse.sources.tables import load_tables
from subpulse.streaming.usage_stream import usage_monthly_stream

THRESHOLDS = {"total_usage_count": (0.25, 0.5, 0.75), "distinct_features": (0.25, 0.5, 0.75),
              "error_rate": (0.75,)}


def sorted_percentiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                       group: Sequence[str] = ()) -> DataFrame:
    """Interpolated percentiles from positions in one distributed sort of (group, value)."""
    g = list(group)
    d = df.select(*g, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    idx = with_row_index(d, [*[F.col(k).asc_nulls_first() for k in g], F.col("_v").asc()], "_i")
    first = idx.groupBy(*g).agg(F.min("_i").alias("_s"), F.count(F.lit(1)).alias("_n"))
    pos = null_safe_join(idx, first, g).select(*g, "_v", (F.col("_i") - F.col("_s")).alias("_p"), "_n")
    aggs = []
    for i, p in enumerate(probs):
        at = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, frac = F.floor(at), at - F.floor(at)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [F.max(F.when(F.col("_p") == lo, F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(F.col("_p") == hi, F.col("_v"))).alias(f"_hi{i}"), F.max(frac).alias(f"_f{i}")]
    out = pos.groupBy(*g).agg(*aggs)
    return out.select(*g, *[
        F.when(F.col(f"_f{i}") == 0, F.col(f"_lo{i}"))
        .otherwise((F.lit(1.0) - F.col(f"_f{i}")) * F.col(f"_lo{i}") + F.col(f"_f{i}") * F.col(f"_hi{i}")).alias(n)
        for i, n in enumerate(names)])


def _long_percentiles(mart: DataFrame, method, group: Sequence[str]) -> DataFrame:
    """(group..., measure, value) rows of every threshold percentile, by the given method."""
    parts = []
    for measure, probs in THRESHOLDS.items():
        names = [f"p{int(round(p * 100))}" for p in probs]
        wide = method(mart, measure, probs, names, group)
        parts.append(wide.select(*group, F.explode(F.array(*[
            F.struct(F.lit(f"{measure}_{n}").alias("measure"), F.col(n).alias("value")) for n in names]))
            .alias("x")).select(*group, "x.measure", "x.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _range_wise(df, value, probs, names, group):
    return exact_percentiles(df, value, probs, names, group=group)


def reconciliation_of(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    stream = usage_monthly_stream(spark, data_dir)
    batch = feature_monthly_of(t.usage)
    checks = [reconcile("streaming vs batch monthly feature usage", stream, batch, ["feature_name", "month"],
                        ["usage_events", "total_usage_count", "total_errors"])]
    mart = account_mart(t)
    checks.append(reconcile("account-mart thresholds: range-wise vs sorted percentiles",
                            _long_percentiles(mart, _range_wise, []), _long_percentiles(mart, sorted_percentiles, []),
                            ["measure"], ["value"], tolerance=1e-9))
    seg = ["engagement_segment"]
    checks.append(reconcile("segment percentiles: range-wise vs sorted percentiles",
                            _long_percentiles(mart, _range_wise, seg), _long_percentiles(mart, sorted_percentiles, seg),
                            [*seg, "measure"], ["value"], tolerance=1e-9))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def job_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check that two implementations of the same figures agree."""
    return reconciliation_of(spark, data_dir)
