"""Churn analysis: headline figures, 17-dimension segment rates, reasons, timing and profiles.

Churn events are always taken without repeats of an earlier (account, date)
pair; the 17 dimensions are rolled up in a single stacked aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse import config
from subpulse.functions.common import quarter_label, safe_div, share, wilson_interval
from subpulse.operators.dimensions import by_dimensions
from subpulse.operators.quantiles import medians_by, null_safe_join
from subpulse.plans.cleaning import distinct_events
from subpulse.plans.mart import account_mart
from subpulse.sources.sinks import write_table
from subpulse.sources.tables import Tables, load_tables

CHURN_DIMENSIONS = [
    "plan_tier", "highest_plan_tier", "industry", "country", "referral_source", "signup_quarter", "tenure_bucket",
    "engagement_segment", "breadth_quartile", "usage_quartile", "ticket_bucket", "any_escalation", "high_friction",
    "is_trial", "has_trial_subscription", "any_upgrade", "any_downgrade",
]


def account_events(t: Tables) -> DataFrame:
    """Churn events of existing accounts without repeats, with the account's signup and plan."""
    acc = t.accounts.select("account_id", "signup_date", F.col("plan_tier").alias("account_plan_tier"))
    return distinct_events(t.churn_events).join(acc, "account_id")


def churn_overall_of(t: Tables) -> DataFrame:
    with_event = t.churn_events.select("account_id").distinct().withColumn("_ev", F.lit(True))
    a = t.accounts.join(with_event, "account_id", "left").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("churn_flag")).alias("churned_accounts"),
        share(F.col("_ev").isNotNull()).alias("accounts_with_churn_event_rate"))
    e = account_events(t).agg(F.count(F.lit(1)).alias("churn_events"))
    s = t.subscriptions.agg(share(F.col("end_date").isNotNull()).alias("subscription_churn_rate"))
    return a.crossJoin(e).crossJoin(s).select(
        "accounts", "churned_accounts", safe_div(F.col("churned_accounts"), F.col("accounts")).alias("account_churn_rate"),
        "accounts_with_churn_event_rate", "churn_events", "subscription_churn_rate")


def churn_by_segment_of(mart: DataFrame, dims: list[str] = CHURN_DIMENSIONS, label: str = "churn_flag") -> DataFrame:
    base = mart.select(*dims, F.col(label).alias("_y"))
    g = by_dimensions(base, [(d, F.col(d)) for d in dims],
                      [F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("_y")).alias("churned")],
                      include_overall=False)
    overall = mart.agg(share(F.col(label)).alias("_overall"))
    lo, hi = wilson_interval(F.col("churned"), F.col("accounts"))
    return g.crossJoin(F.broadcast(overall)).select(
        "dimension", "segment", "accounts", "churned", safe_div(F.col("churned"), F.col("accounts")).alias("churn_rate"),
        lo.alias("ci_low"), hi.alias("ci_high"),
        safe_div(safe_div(F.col("churned"), F.col("accounts")), F.col("_overall")).alias("lift_vs_overall"))


def highest_lift_of(by_segment: DataFrame, min_accounts: int = 30, k: int = 12) -> DataFrame:
    big = by_segment.filter(F.col("accounts") >= min_accounts)
    ranked = big.select("dimension", "segment", "accounts", "churned", "churn_rate", "lift_vs_overall",
                        F.rank().over(Window.orderBy(F.col("lift_vs_overall").desc_nulls_last())).cast("int").alias("lift_rank"))
    return ranked.orderBy(F.col("lift_vs_overall").desc_nulls_last(), F.col("dimension").asc(),
                          F.col("segment").asc_nulls_first()).limit(k)


def reasons_of(t: Tables) -> DataFrame:
    e = account_events(t)
    days = F.datediff("churn_date", "signup_date")
    g = e.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("account_id").alias("accounts"),
        share(F.col("refund_amount_usd") > 0).alias("refund_share"),
        F.sum("refund_amount_usd").cast("decimal(20,2)").alias("total_refund_usd"),
        share(F.col("preceding_upgrade_flag")).alias("preceding_upgrade_share"),
        share(F.col("preceding_downgrade_flag")).alias("preceding_downgrade_share"),
        share(F.col("is_reactivation")).alias("reactivation_share"),
        F.percentile(days, 0.5).alias("median_days_since_signup"))
    return g.select("reason_code", "events", "accounts",
                    safe_div(F.col("events"), F.sum("events").over(Window.partitionBy())).alias("share_of_events"),
                    "refund_share", "total_refund_usd", "preceding_upgrade_share", "preceding_downgrade_share",
                    "reactivation_share", "median_days_since_signup")


PLAN_REASON_ORDER = ["features", "support", "budget", "pricing", "competitor", "unknown"]


def reasons_by_plan_of(t: Tables) -> DataFrame:
    e = account_events(t)
    return e.groupBy(F.col("account_plan_tier").alias("plan_tier")).agg(
        F.count(F.lit(1)).alias("events"),
        *[share(F.col("reason_code") == r).alias(r) for r in PLAN_REASON_ORDER])


def reason_vs_feedback_of(t: Tables) -> DataFrame:
    e = account_events(t)
    fb = F.lower(F.col("feedback_text"))
    empty = F.col("feedback_text").isNull() | (F.col("feedback_text") == "")
    canned = [F.coalesce(fb == phrase, F.lit(False)) for phrase in config.FEEDBACK_PHRASES.values()]
    any_canned = canned[0] | canned[1] | canned[2]
    return e.groupBy("reason_code").agg(
        *[F.count_if(c).cast("long").alias(name) for name, c in zip(config.FEEDBACK_PHRASES, canned)],
        F.count_if(empty).cast("long").alias("no_feedback"),
        F.count_if(~empty & ~any_canned).cast("long").alias("other_feedback"))


def events_quarterly_of(t: Tables) -> DataFrame:
    e = account_events(t)
    g = e.groupBy(F.trunc("churn_date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("churn_events"), F.count_distinct("account_id").alias("accounts"),
        share(F.col("is_reactivation")).alias("reactivation_share"))
    w = Window.orderBy("quarter")
    return g.select("quarter", "churn_events", "accounts", "reactivation_share",
                    (F.col("churn_events") - F.lag("churn_events").over(w)).alias("qoq_change"),
                    F.sum("churn_events").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
                    .alias("cumulative_events"))


def reasons_by_quarter_of(t: Tables) -> DataFrame:
    """Zero-filled reason x quarter matrix, via pivot (no cross join of the label sets)."""
    e = account_events(t).select("reason_code", quarter_label(F.col("churn_date")).alias("quarter"))
    wide = e.groupBy("reason_code").pivot("quarter").count().fillna(0)
    quarters = [c for c in wide.columns if c != "reason_code"]
    return wide.select("reason_code", F.explode(F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.col(f"`{q}`").cast("long").alias("events")) for q in quarters]))
        .alias("c")).select("reason_code", "c.quarter", "c.events")


def churned_vs_retained_of(mart: DataFrame) -> DataFrame:
    medians = medians_by(mart, ["churn_flag"], {"median_usage_count": "total_usage_count",
                                                "median_distinct_features": "distinct_features"})
    g = mart.groupBy("churn_flag").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("error_rate").alias("mean_error_rate"), F.avg("n_tickets").cast("double").alias("mean_tickets"),
        share(F.col("any_escalation")).alias("escalation_share"),
        F.avg("avg_satisfaction").alias("mean_account_csat"), F.avg("seats").cast("double").alias("mean_seats"),
        F.avg("n_upgrades").cast("double").alias("mean_upgrades"),
        F.avg("n_downgrades").cast("double").alias("mean_downgrades"))
    g = null_safe_join(g, medians, ["churn_flag"], "left")
    return g.select("churn_flag", "accounts", "median_usage_count", "median_distinct_features", "mean_error_rate",
                    "mean_tickets", "escalation_share", "mean_account_csat", "mean_seats", "mean_upgrades",
                    "mean_downgrades")


def enriched_events_of(t: Tables, mart: DataFrame) -> DataFrame:
    m = mart.select("account_id", "plan_tier", "industry", "referral_source", "engagement_segment",
                    F.col("churn_flag").alias("account_churn_flag"), "signup_date")
    e = distinct_events(t.churn_events).join(m, "account_id")
    return e.select("churn_event_id", "account_id", "churn_date", F.trunc("churn_date", "month").alias("churn_month"),
                    "reason_code", "refund_amount_usd", "is_reactivation", "feedback_text", "plan_tier", "industry",
                    "referral_source", "engagement_segment", "account_churn_flag",
                    F.datediff("churn_date", "signup_date").alias("days_since_signup"))


# ---------------------------------------------------------------- jobs

def churn_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, churned accounts and rates, churn events, subscription churn rate."""
    return churn_overall_of(load_tables(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, Wilson interval and lift for every segment of 17 dimensions."""
    return churn_by_segment_of(account_mart(load_tables(spark, data_dir)))


def churn_highest_lift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve highest-lift segments of at least 30 accounts."""
    return highest_lift_of(churn_by_segment_of(account_mart(load_tables(spark, data_dir))))


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events per reason with refunds, preceding changes and timing."""
    return reasons_of(load_tables(spark, data_dir))


def churn_reasons_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of churn reasons within each account plan."""
    return reasons_by_plan_of(load_tables(spark, data_dir))


def churn_reason_vs_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events per reason by canned feedback answer."""
    return reason_vs_feedback_of(load_tables(spark, data_dir))


def churn_events_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn events per quarter with change and running total."""
    return events_quarterly_of(load_tables(spark, data_dir))


def churn_reasons_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled matrix of churn events by reason and quarter."""
    return reasons_by_quarter_of(load_tables(spark, data_dir))


def churned_vs_retained_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour of churned versus retained accounts."""
    return churned_vs_retained_of(account_mart(load_tables(spark, data_dir)))


def enriched_churn_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Churn events with account attributes, written as an extract for BI tools."""
    t = load_tables(spark, data_dir)
    return write_table(spark, enriched_events_of(t, account_mart(t)), "enriched_churn_events", output_dir)
