"""Repeated rows and keys in the raw tables, and features whose beta flag varies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse import config
from subpulse.sources.tables import PRIMARY_KEYS, SCHEMAS, canonical, load_raw, strip_ws


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                          *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_affected", "n_checked")])


def duplicates_of(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and check: how many rows (or features) it affects, of how many.

    Rows are grouped whole, so a repeat is told from a different record with the same id:
    an id is shared if more than one group holds it. The groups of the usage table serve both
    of its row checks. Text is trimmed first; letter case counts, and nulls equal each other.
    """
    checks = []
    for table, df in raw.items():
        fields = SCHEMAS[table].fields
        rows = df.select(*[(strip_ws(F.col(f.name)) if f.dataType.typeName() == "string" else F.col(f.name)).alias(f.name) for f in fields])
        groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        extra, total = F.sum(F.col("copies") - 1).alias("n_affected"), F.sum("copies").alias("n_checked")
        checks.append(_check(table, "full-row duplicates", groups.agg(extra, total)))
        if table in PRIMARY_KEYS:
            keys = rows.groupBy(PRIMARY_KEYS[table]).agg(F.count(F.lit(1)).alias("copies"))
            checks.append(_check(table, "duplicate key", keys.agg(extra, total)))
            continue
        ids = groups.groupBy("usage_id").agg(F.count(F.lit(1)).alias("records"), F.sum("copies").alias("copies"))
        shared = F.sum(F.when(F.col("records") > 1, F.col("copies"))).alias("n_affected")
        checks.append(_check(table, "usage_id shared by different records", ids.agg(shared, total)))
        flags = df.groupBy(canonical(F.col("feature_name"), config.FEATURES)).agg(F.min("is_beta_feature").alias("least"), F.max("is_beta_feature").alias("most"))
        checks.append(_check(table, "features whose is_beta_feature varies", flags.agg(
            F.count_if(F.col("least") != F.col("most")).alias("n_affected"), F.count(F.lit(1)).alias("n_checked"))))
    return reduce(DataFrame.unionByName, checks)


def dq_duplicates_and_beta_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and keys of every raw table, and features whose beta flag varies between rows."""
    return duplicates_of(load_raw(spark, data_dir))
