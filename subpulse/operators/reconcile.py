"""Compare two tables that should hold the same numbers under the same keys.

Both sides are stacked and grouped by their typed keys, so one shuffle brings the
rows of a key together and null keys meet like any other. The outcome is one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(name: str, left: DataFrame, right: DataFrame, keys: Sequence[str], values: Sequence[str],
              tolerance: float = 1e-6) -> DataFrame:
    """One row: check, keys_on_both_sides, keys_only_left, keys_only_right, repeated_keys, differences, largest_gap, agrees.

    ``right`` is cast to the types of ``left``. Numbers differ if they are farther apart
    than ``tolerance``; a null differs from everything but a null. ``largest_gap`` is the
    largest distance between two numbers, infinite if a number met a null, and null if no
    number was compared. A key that one
    side holds more than once can't be compared and makes the check fail.
    """
    typed = right.select(*[F.col(c).cast(left.schema[c].dataType).alias(c) for c in [*keys, *values]])
    stacked = left.select(*keys, *values, F.lit(0).alias("_side")).union(typed.select(*keys, *values, F.lit(1).alias("_side")))
    row = F.struct(*values)
    met = stacked.groupBy(*keys).agg(
        F.count_if(F.col("_side") == 0).alias("_n0"), F.count_if(F.col("_side") == 1).alias("_n1"),
        F.max_by(row, -F.col("_side")).alias("_left"), F.max_by(row, "_side").alias("_right"))
    gaps, changed = [], []
    for c in values:
        a, b = F.col(f"_left.{c}"), F.col(f"_right.{c}")
        if left.schema[c].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal"):
            gap = F.when(a.isNull() != b.isNull(), math.inf).otherwise(F.abs(a.cast("double") - b.cast("double")))
            gaps.append(gap)
            changed.append(F.coalesce(gap > tolerance, F.lit(False)))
        else:
            changed.append(~a.eqNullSafe(b))
    both = (F.col("_n0") > 0) & (F.col("_n1") > 0)
    differing = F.size(F.filter(F.array(*changed), lambda x: x))
    report = met.agg(
        F.count_if(both).alias("keys_on_both_sides"), F.count_if(F.col("_n1") == 0).alias("keys_only_left"),
        F.count_if(F.col("_n0") == 0).alias("keys_only_right"), F.count_if(F.greatest("_n0", "_n1") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(both, differing)), F.lit(0)).cast("long").alias("differences"),
        F.max(F.when(both, F.array_max(F.array(*gaps)) if gaps else F.lit(None).cast("double"))).alias("largest_gap"))
    return report.select(F.lit(name).alias("check"), "*",
                         F.expr("keys_only_left + keys_only_right + repeated_keys + differences = 0").alias("agrees"))
