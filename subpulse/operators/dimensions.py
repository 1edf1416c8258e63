"""Multi-dimension roll-ups in long form: (dimension, segment, aggregates...).

Each row is replicated once per dimension with ``explode(array(struct))``
and then aggregated by a single ``groupBy(dimension, segment)``: one shuffle
for every dimension together, with partial aggregation before it, instead of
one job per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERALL_NAME, OVERALL_SEGMENT = "overall", "All"


def as_segment(c: Column) -> Column:
    """Segment text of a value: booleans become 'true'/'false', nulls stay null."""
    return c.cast("string")


def stack_dimensions(df: DataFrame, dims: Sequence[tuple[str, Column]], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, dimension) with columns dimension, segment and keep."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), as_segment(col).alias("segment"))
                      for name, col in dims])
    return df.select(*keep, F.explode(pairs).alias("_d")).select(
        F.col("_d.dimension").alias("dimension"), F.col("_d.segment").alias("segment"), *keep)


def by_dimensions(df: DataFrame, dims: Sequence[tuple[str, Column]], aggs: Sequence[Column],
                  keep: Sequence[str] | None = None, include_overall: bool = True) -> DataFrame:
    """Aggregate df per segment of each dimension; null segments form their own group."""
    dims = ([(OVERALL_NAME, F.lit(OVERALL_SEGMENT))] if include_overall else []) + list(dims)
    cols = list(keep) if keep is not None else df.columns
    return stack_dimensions(df, dims, cols).groupBy("dimension", "segment").agg(*aggs)


def columns_as_dimensions(names: Sequence[str]) -> list[tuple[str, Column]]:
    return [(n, F.col(n)) for n in names]
