"""Whole-run entry points: every named result set, and the full analysis run.

Both write the normalised core tables and the account mart once and read
them back, so every result starts from stored tables (short lineage, no
recomputation of the mart per result, and a lost executor only repeats the
step it was running). A result that is derived from another one reads it as
written. Results are small jobs, so several run side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from subpulse import config
from subpulse.plans import (adoption, churn, funnel, headline, insights, kpis, model, quality, retention, segments,
                            statistics, usage)
from subpulse.plans.cleaning import clean_all, clean_feature_usage_of, owned_usage_of
from subpulse.plans.mart import MART_COLUMNS, account_mart, usage_by_account_feature
from subpulse.sources.sinks import COMPRESSION, output_folder, write_metrics_json, write_table
from subpulse.sources.tables import Tables, load_raw, load_tables

Stored = Callable[[str], DataFrame]
Result = Callable[[SparkSession, Tables, DataFrame, Stored], DataFrame]
WORKERS = 6


def stored_inputs(spark: SparkSession, data_dir: str, root: str) -> tuple[Tables, DataFrame]:
    """The normalised core tables and the account mart, written below ``root`` and read back."""
    t = load_tables(spark, data_dir)
    stored = replace(t, **{n: write_table(spark, t.get(n), n, f"{root}/_core") for n in config.TABLES if n != "feature_usage"}, derived={})
    owned = write_table(spark, owned_usage_of(t.feature_usage, stored.subscriptions, stored.accounts), "feature_usage", f"{root}/_core")
    records = owned.filter("one_owner").select("one_copy", *t.feature_usage.columns)
    stored = replace(stored, feature_usage=records.drop("one_copy"), stored_usage=records.filter("one_copy").drop("one_copy"), derived={"owned_usage": owned})
    stored.derived["usage_by_account_feature"] = write_table(spark, usage_by_account_feature(stored), "usage_by_account_feature", f"{root}/_core")
    mart = write_table(spark, account_mart(stored), "account_mart", f"{root}/_core")
    return stored, mart


def named_results() -> dict[str, Result]:
    """Every named result set, as a function of (spark, core tables, stored mart)."""
    return {
        "dq_row_counts": lambda s, t, m, r: quality.row_counts_of(t),
        "dq_referential_integrity": lambda s, t, m, r: quality.referential_integrity_of(t),
        "dq_date_ranges": lambda s, t, m, r: quality.date_ranges_of(t),
        "dq_null_profile": lambda s, t, m, r: quality.null_profile_of(t),
        "dq_business_rule_checks": lambda s, t, m, r: quality.business_rules_of({n: r(f"cleaned_{n}") for n in config.TABLES}),
        "dq_churn_status_crosstab": lambda s, t, m, r: quality.churn_status_crosstab_of(t),
        "account_history_checks": lambda s, t, m, r: quality.account_history_checks_of(t),
        "iqr_outlier_counts": lambda s, t, m, r: quality.iqr_outliers_of(t),
        "kpi_monthly": lambda s, t, m, r: kpis.monthly_kpis(s, t).select(*kpis.KPI_MONTHLY_COLUMNS),
        "kpi_snapshot": lambda s, t, m, r: headline.headline_of(s, t, m, r("kpi_monthly")),
        "kpi_mrr_by_plan_snapshot": lambda s, t, m, r: kpis.mrr_by_plan(t.subscriptions),
        "kpi_mrr_by_channel_snapshot": lambda s, t, m, r: kpis.mrr_by_channel(t),
        "kpi_mrr_growth_quarterly": lambda s, t, m, r: kpis.quarterly_mrr(r("kpi_monthly")),
        "kpi_support_by_priority": lambda s, t, m, r: kpis.support_by_priority(t.support_tickets),
        "usage_monthly": lambda s, t, m, r: usage.usage_monthly_of(t),
        "feature_usage_monthly": lambda s, t, m, r: usage.feature_monthly(t),
        "funnel_stage_counts": lambda s, t, m, r: funnel.stage_counts(m),
        "funnel_bottleneck": lambda s, t, m, r: funnel.bottleneck_of(r("funnel_stage_counts")),
        "trial_conversion_ranking": lambda s, t, m, r: funnel.trial_ranking_of(r("funnel_stage_counts")),
        "funnel_retention_step_by_channel": lambda s, t, m, r: funnel.retention_step_by_channel_of(r("funnel_stage_counts")),
        "trial_conversion_extremes": lambda s, t, m, r: funnel.trial_extremes_of(r("trial_conversion_ranking")),
        "feature_summary": lambda s, t, m, r: adoption.feature_summary_of(t),
        "feature_top_bottom": lambda s, t, m, r: adoption.top_bottom_of(r("feature_summary")),
        "feature_adoption_by_plan": lambda s, t, m, r: adoption.adoption_by_of(t, "plan_tier"),
        "feature_adoption_by_industry": lambda s, t, m, r: adoption.adoption_by_of(t, "industry"),
        "plan_usage_profile": lambda s, t, m, r: adoption.plan_usage_profile_of(t),
        "beta_vs_ga_usage": lambda s, t, m, r: adoption.beta_vs_ga_of(t),
        "feature_usage_quarterly": lambda s, t, m, r: adoption.usage_quarterly_of(t),
        "feature_adoption_by_engagement_segment": lambda s, t, m, r: adoption.adoption_by_segment_of(t, m),
        "segment_thresholds": lambda s, t, m, r: segments.thresholds_of(m),
        "segment_profile": lambda s, t, m, r: segments.profile_of(m),
        "segment_by_plan": lambda s, t, m, r: segments.by_plan_of(m),
        "segment_by_channel": lambda s, t, m, r: segments.by_channel_of(m),
        "segment_friction_churn": lambda s, t, m, r: segments.friction_churn_of(m),
        "top_accounts_per_segment": lambda s, t, m, r: segments.top_accounts_of(m),
        "subscription_retention_windows": lambda s, t, m, r: retention.subscription_windows_of(t, m),
        "cohort_retention": lambda s, t, m, r: retention.cohort_retention_of(t.subscriptions),
        "cohort_retention_matrix": lambda s, t, m, r: retention.cohort_matrix_of(r("cohort_retention")),
        "cohort_comparison_quarterly": lambda s, t, m, r: retention.quarterly_comparison_of(r("subscription_retention_windows")),
        "subscription_d90_by_plan_and_channel": lambda s, t, m, r: retention.d90_by_dimension_of(r("subscription_retention_windows")),
        "account_retention_windows": lambda s, t, m, r: retention.account_windows_of(t, m),
        "account_retention_by_signup_quarter": lambda s, t, m, r: retention.account_by_signup_quarter_of(r("account_retention_windows")),
        "retention_by_feature_breadth": lambda s, t, m, r: retention.breadth_retention_of(t, m, r("account_retention_windows")),
        "churn_overall": lambda s, t, m, r: churn.churn_overall_of(t),
        "churn_by_segment": lambda s, t, m, r: churn.churn_by_segment_of(m),
        "churn_highest_lift_segments": lambda s, t, m, r: churn.highest_lift_of(r("churn_by_segment")),
        "churn_reasons": lambda s, t, m, r: churn.reasons_of(t),
        "churn_reasons_by_plan": lambda s, t, m, r: churn.reasons_by_plan_of(t),
        "churn_reason_vs_feedback": lambda s, t, m, r: churn.reason_vs_feedback_of(t),
        "churn_events_quarterly": lambda s, t, m, r: churn.events_quarterly_of(t),
        "churn_reasons_by_quarter": lambda s, t, m, r: churn.reasons_by_quarter_of(t),
        "churned_vs_retained_profile": lambda s, t, m, r: churn.churned_vs_retained_of(m),
        "insight_trial_funnel_dropoff": lambda s, t, m, r: funnel.trial_dropoff_of(r("funnel_stage_counts")),
        "insight_channel_churn_and_revenue": lambda s, t, m, r: funnel.channel_churn_and_revenue_of(m, r("funnel_stage_counts")),
        "insight_industry_churn": lambda s, t, m, r: insights.industry_churn_of(m),
        "insight_engagement_vs_churn": lambda s, t, m, r: insights.engagement_vs_churn_of(m),
        "insight_revenue_concentration_by_plan": lambda s, t, m, r: insights.revenue_concentration_of(t),
        "insight_feature_adoption_spread": lambda s, t, m, r: adoption.adoption_spread_of(t),
        "insight_support_priority": lambda s, t, m, r: insights.support_priority_of(t.support_tickets),
        "insight_data_integrity": lambda s, t, m, r: insights.data_integrity_of(t),
        "insight_churn_event_intensity": lambda s, t, m, r: insights.churn_event_intensity_of(t),
    }


def analysis_results(spark: SparkSession, mart: DataFrame) -> dict[str, Result]:
    """Results of the full analysis run beyond the named result sets: models, tests and curves.

    The churn models come first, as they take longest; their final fits are shared.
    """
    fits = model.FinalFits(spark, mart)
    models: dict[str, Result] = {
        "churn_model_evaluation": lambda s, t, m, r: model.evaluation_of(s, m, fits=fits),
        "churn_model_permutation_importance": lambda s, t, m, r: model.permutation_importance_of(s, m, fits=fits),
        "churn_model_coefficients": lambda s, t, m, r: model.coefficients_of(s, m, fits=fits),
    }
    return models | {
        "subscription_survival_curve": lambda s, t, m, r: retention.subscription_curve_of(t.subscriptions),
        "account_survival_curve": lambda s, t, m, r: retention.account_curve_of(t),
        "survival_log_rank": lambda s, t, m, r: retention.log_rank_tests_of(s, t, m),
        "churn_dimension_chi_square": lambda s, t, m, r: statistics.chi_square_of(m),
        "numeric_churn_comparison": lambda s, t, m, r: statistics.numeric_comparison_of(m),
        "churn_two_proportion_tests": lambda s, t, m, r: statistics.two_proportion_tests_of(m),
        "escalation_fisher_test": lambda s, t, m, r: statistics.fisher_of(m),
        "beta_error_mann_whitney": lambda s, t, m, r: statistics.beta_mann_whitney_of(t),
        "priority_kruskal_test": lambda s, t, m, r: statistics.kruskal_of(t),
        "usage_median_bootstrap": lambda s, t, m, r: statistics.bootstrap_of(m),
        "sample_size_table": lambda s, t, m, r: statistics.sample_size_of(t, m),
        "hypothesis_test_battery": lambda s, t, m, r: statistics.battery_of(s, t, m),
        "enriched_churn_events": lambda s, t, m, r: churn.enriched_events_of(t, m),
    }


def _write_all(spark: SparkSession, results: dict[str, Result], t: Tables, mart: DataFrame, root: str) -> list[tuple]:
    """Write every result below root, WORKERS at a time; each starts after those listed before it, so none waits for a later one."""
    running: dict[str, Future] = {}

    def stored(name: str) -> DataFrame:
        running[name].result()
        return spark.read.parquet(f"{root}/{name}")

    def write(name: str, make: Result) -> tuple:
        path = f"{root}/{name}"
        make(spark, t, mart, stored).write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(WORKERS) as pool:
        for name, make in results.items():
            running[name] = pool.submit(write, name, make)
        return [done.result() for done in running.values()]


def _report(spark: SparkSession, written: list[tuple]) -> DataFrame:
    return spark.createDataFrame(written, "result string, rows bigint, path string")


def _cleaned_results(spark: SparkSession, data_dir: str) -> dict[str, Result]:
    cleaned = clean_all(load_raw(spark, data_dir), tables=[n for n in config.TABLES if n != "feature_usage"])
    usage_records = {"cleaned_feature_usage": lambda s, t, m, r: clean_feature_usage_of(t.derived["owned_usage"])}
    return usage_records | {f"cleaned_{name}": lambda s, t, m, r, df=df: df for name, df in cleaned.items()}


def run_named_queries(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned tables and every named result set, each as a Parquet folder named after it; returns (result, rows, path)."""
    root = output_folder(spark, output_dir, "named_queries", data_dir)
    t, mart = stored_inputs(spark, data_dir, root)
    return _report(spark, _write_all(spark, _cleaned_results(spark, data_dir) | named_results(), t, mart, root))


def run_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full run: cleaned tables, account mart, every analysis and model, and key metrics.

    Writes each result under output_dir and a ``key_metrics`` JSON document
    built from the headline KPIs, the test battery and the model metrics
    (small result tables, collected once).
    """
    root = output_folder(spark, output_dir, "analysis", data_dir)
    t, mart = stored_inputs(spark, data_dir, root)
    results = {"account_features": lambda s, t, m, r: m.select(*MART_COLUMNS)} | _cleaned_results(spark, data_dir)
    written = _write_all(spark, results | analysis_results(spark, mart) | named_results(), t, mart, root)
    figures = {r["metric"]: r["value"] for r in spark.read.parquet(f"{root}/kpi_snapshot").collect()}
    battery = {r["test_id"]: {"statistic": r["statistic"], "p_value": r["p_value"], "p_holm": r["p_holm"]}
               for r in spark.read.parquet(f"{root}/hypothesis_test_battery").collect()}
    models = {r["model"]: {"cv_roc_auc_mean": r["cv_roc_auc_mean"], "test_roc_auc": r["test_roc_auc"]}
              for r in spark.read.parquet(f"{root}/churn_model_evaluation").collect()}
    write_metrics_json(spark, {"headline": figures, "tests": battery, "models": models}, f"{root}/key_metrics")
    written.append(("key_metrics", 1, f"{root}/key_metrics"))
    return _report(spark, written)
