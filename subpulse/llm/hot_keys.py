"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than 1/PARTS of all rows are spread over PARTS tasks; there are fewer than PARTS such keys.
PARTS = 200


def hot_keys(sizes: DataFrame, key: str, rows: str) -> list:
    """Keys of ``sizes`` (one row for each key, with its number of rows) that hold over 1/PARTS of all rows."""
    total = sizes.agg(F.sum(rows)).first()[0] or 0
    return [r[0] for r in sizes.filter(F.col(rows) * PARTS > total).select(key).collect()]


def join_spread(rows: DataFrame, facts: DataFrame, key: str, hot: list) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key; rows of ``hot`` keys go to many tasks."""
    if not hot:
        return rows.join(facts, key)
    is_hot = F.col(key).isin(hot)
    spread = rows.withColumn("_part", F.when(is_hot, F.monotonically_increasing_id() % PARTS).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    return spread.join(facts.withColumn("_part", F.explode(copies)), [key, "_part"]).drop("_part")
