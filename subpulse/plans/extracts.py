"""The CSV extracts that dashboards read."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse import config
from subpulse.plans import adoption, churn, funnel, kpis, retention, usage
from subpulse.plans.mart import MART_COLUMNS
from subpulse.plans.runner import WORKERS, stored_inputs
from subpulse.sources.sinks import output_folder, read_csv, write_csv
from subpulse.sources.tables import Tables


def adoption_by_plan_long(t: Tables) -> DataFrame:
    """Adoption rate of every feature on every plan, one row for each pair."""
    wide = adoption.adoption_by_of(t, "plan_tier")
    return wide.select("feature_name", F.explode(F.array(*[
        F.struct(F.lit(plan).alias("plan_tier"), F.col(plan.lower()).alias("adoption_rate")) for plan in config.PLAN_TIERS])).alias("p")).select("feature_name", "p.*")


def extracts(spark: SparkSession, t: Tables, mart: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every extract by name. The stage counts feed two of them, so they are taken from one place."""
    def stages(overall: bool) -> DataFrame:
        return funnel.stage_counts(mart).filter((F.col("dimension") == "overall") == overall)

    return {
        "account_features": lambda: mart.select(*MART_COLUMNS),
        "feature_summary": lambda: adoption.feature_summary_of(t),
        "feature_adoption_by_plan": lambda: adoption_by_plan_long(t),
        "usage_monthly_overall": lambda: usage.usage_monthly_of(t),
        "feature_usage_monthly": lambda: usage.feature_monthly(t),
        "monthly_kpis": lambda: kpis.monthly_kpis(spark, t).select(*kpis.KPI_MONTHLY_COLUMNS),
        "funnel_overall": lambda: stages(True),
        "funnel_by_segment": lambda: stages(False),
        "subscription_retention_windows": lambda: retention.subscription_windows_of(t, mart),
        "account_retention_windows": lambda: retention.account_windows_of(t, mart),
        "subscription_cohort_retention_long": lambda: retention.cohort_retention_of(t.subscriptions),
        "churn_by_segment": lambda: churn.churn_by_segment_of(mart),
        "churn_events_enriched": lambda: churn.enriched_events_of(t, mart),
    }


def publish_bi_extracts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every extract as a folder of CSV files named after it, and return its number of records as read back."""
    root = output_folder(spark, output_dir, "bi_extracts", data_dir)
    t, mart = stored_inputs(spark, data_dir, root)

    def publish(name: str, make: Callable[[], DataFrame]) -> tuple[str, int]:
        write_csv(make(), f"{root}/{name}.csv")
        return name, read_csv(spark, f"{root}/{name}.csv").count()

    with ThreadPoolExecutor(WORKERS) as pool:
        written = [pool.submit(publish, name, make) for name, make in extracts(spark, t, mart).items()]
        return spark.createDataFrame([done.result() for done in written], "extract_name string, n_rows long")
