"""Results stored by run, and the comparison of two stored runs.

A run is a folder with one result set per subfolder, as the whole-run entry points and
``store_run`` write them. Result sets may also be CSV extracts, in folders named *.csv.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.operators.reconcile import reconcile
from subpulse.sources.files import exists
from subpulse.sources.sinks import read_csv

WORKERS = 4

# Keys of the result sets that are compared from run to run.
RESULT_KEYS = {
    "kpi_monthly": ["month"],
    "feature_summary": ["feature_name"],
    "feature_usage_monthly": ["feature_name", "month"],
    "churn_reasons": ["reason_code"],
}


def store_run(results: Mapping[str, DataFrame], folder: str) -> None:
    """Write every result set of a run below ``folder``, in place of an earlier run of that name."""
    def write(name: str) -> None:
        results[name].write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")

    with ThreadPoolExecutor(WORKERS) as pool:
        list(pool.map(write, results))


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored result set; every column of a CSV extract is text."""
    path = f"{folder.rstrip('/')}/{name}"
    return read_csv(spark, f"{path}.csv") if exists(spark, f"{path}.csv") else spark.read.parquet(path)


def compare_runs(spark: SparkSession, earlier: str, later: str, keys: Mapping[str, Sequence[str]] = RESULT_KEYS, tolerance: float = 1e-6) -> DataFrame:
    """One row per result set: keys that both runs or only one of them hold, values that differ, and whether the runs agree.

    ``max_abs_diff`` is the largest difference of two numbers: infinite where a number meets a
    null, and 0 where no number is compared. If one run is a CSV extract, its text is read as the
    other's types.
    """
    reports = []
    for name, key in keys.items():
        a, b = read_result(spark, earlier, name), read_result(spark, later, name)
        if exists(spark, f"{earlier.rstrip('/')}/{name}.csv"):
            a, b = b, a
        met = reconcile(name, a, b, key, [c for c in a.columns if c not in key], tolerance)
        unmatched = F.col("keys_only_left") + F.col("keys_only_right")
        reports.append(met.select(
            F.col("check").alias("result_set"), F.col("keys_on_both_sides").alias("rows_compared"), unmatched.alias("unmatched_keys"),
            F.col("differences").alias("value_mismatches"), F.coalesce("largest_gap", F.lit(0.0)).alias("max_abs_diff"), F.col("agrees").alias("passed")))
    return reduce(DataFrame.unionByName, reports)
