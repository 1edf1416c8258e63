"""Account mart: one row per account owning a subscription.

Every child table is aggregated to account grain *before* it is joined, so
no join fans out and each shuffle carries pre-aggregated rows.  Usage is
first collapsed to (subscription, feature) grain with partial aggregation,
which also tames the one very heavily used subscription.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse import config
from subpulse.functions.common import band, lit_date, quarter_label, safe_div
from subpulse.operators.quantiles import exact_percentiles
from subpulse.session import materialize
from subpulse.sources.tables import Tables, load_tables

MART_COLUMNS = [
    "account_id", "plan_tier", "industry", "referral_source", "churn_flag", "signup_quarter",
    "n_subscriptions", "n_paid_subscriptions", "n_active_subscriptions", "mrr_at_snapshot",
    "trial_converted", "total_usage_count", "distinct_features", "error_rate", "n_tickets",
    "n_escalations", "avg_satisfaction", "usage_quartile", "breadth_quartile",
    "engagement_segment", "high_friction",
]


def subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    """Per-account subscription aggregates, trial conversion and highest plan."""
    s = subscriptions
    plan_rank = F.create_map(*[x for k, v in config.PLAN_ORDER.items() for x in (F.lit(k), F.lit(v))])
    rank_plan = F.create_map(*[x for k, v in config.PLAN_ORDER.items() for x in (F.lit(v), F.lit(k))])
    agg = s.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_subscriptions"),
        F.count_if(~F.col("is_trial")).alias("n_paid_subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("n_active_subscriptions"),
        F.sum(F.when(F.col("end_date").isNull(), F.col("mrr_amount"))).cast("long").alias("_mrr"),
        F.min(F.when(F.col("is_trial"), F.col("start_date"))).alias("first_trial_start"),
        F.max(F.when(~F.col("is_trial"), F.col("start_date"))).alias("last_paid_start"),
        F.count_if(F.col("is_trial")).alias("n_trial_subscriptions"),
        F.count_if(F.col("upgrade_flag")).alias("n_upgrades"),
        F.count_if(F.col("downgrade_flag")).alias("n_downgrades"),
        F.max(plan_rank[F.col("plan_tier")]).alias("_plan_rank"),
        F.sum(F.when(F.col("auto_renew_flag"), 1).otherwise(0)).alias("_auto_renew"),
    )
    return agg.select(
        "account_id", "n_subscriptions", "n_paid_subscriptions", "n_active_subscriptions",
        F.coalesce(F.col("_mrr"), F.lit(0)).cast("long").alias("mrr_at_snapshot"),
        # A paid subscription starting on/after the first trial start exists iff the
        # latest paid start is not before it; null when the account never trialled.
        F.when(F.col("first_trial_start").isNotNull(),
               F.coalesce(F.col("last_paid_start") >= F.col("first_trial_start"), F.lit(False)))
        .alias("trial_converted"),
        (F.col("n_trial_subscriptions") > 0).alias("has_trial_subscription"),
        "n_upgrades", "n_downgrades",
        (F.col("n_upgrades") > 0).alias("any_upgrade"),
        (F.col("n_downgrades") > 0).alias("any_downgrade"),
        rank_plan[F.col("_plan_rank")].alias("highest_plan_tier"),
        safe_div(F.col("_auto_renew"), F.col("n_subscriptions")).alias("auto_renew_share"),
    )


def owned_usage(tables: Tables, *by: str | Column, signups: bool = False) -> DataFrame:
    """Sums of usage, exact repeats left out, with the account, plan and dates of the subscription.

    Every row holds usage of one subscription and one value of each of ``by``; a group may have several rows.
    ``has_subscription`` is false where the subscription is unknown. With ``signups``, usage comes with
    the account's signup date, and usage without an account drops. Records that a run has
    stored with their owner are read as they are.
    """
    beta, seconds = F.col("is_beta_feature"), F.col("usage_duration_secs")
    if "owned_usage" in tables.derived:
        stored = tables.derived["owned_usage"].filter(F.col("one_copy") & F.col("has_account" if signups else "one_account"))
        return stored.select(
            "subscription_id", *by, "account_id", "plan_tier", "start_date", "end_date", F.col("owner_signup").alias("signup_date"),
            (~F.col("dq_orphan_subscription")).alias("has_subscription"), F.lit(1).cast("long").alias("events"),
            F.col("usage_count").cast("long"), F.col("error_count").cast("long"), seconds.cast("long").alias("duration_secs"),
            F.when(seconds.isNotNull(), 1).otherwise(0).cast("long").alias("timed_events"), F.when(beta, 1).otherwise(0).cast("long").alias("beta_events"))
    sums = tables.usage.groupBy("subscription_id", *by).agg(
        F.count(F.lit(1)).alias("events"), F.sum("usage_count").cast("long").alias("usage_count"),
        F.sum("error_count").cast("long").alias("error_count"), F.sum(seconds).cast("long").alias("duration_secs"),
        F.count(seconds).alias("timed_events"), F.count_if(beta).alias("beta_events"))
    owners = tables.subscriptions.select("subscription_id", "account_id", "plan_tier", "start_date", "end_date", F.lit(True).alias("_has_sub"))
    if signups:
        owners = owners.join(tables.accounts.select("account_id", "signup_date"), "account_id")
        return sums.join(owners, "subscription_id").withColumnRenamed("_has_sub", "has_subscription")
    return sums.join(owners, "subscription_id", "left").withColumn("has_subscription", F.col("_has_sub").isNotNull()).drop("_has_sub")


def usage_by_account_feature(tables: Tables) -> DataFrame:
    """Usage at (account_id, feature_name) grain via the owning subscription; orphans drop. Read as stored, if a run has stored it."""
    if "usage_by_account_feature" in tables.derived:
        return tables.derived["usage_by_account_feature"]
    return owned_usage(tables, "feature_name").filter("has_subscription").groupBy("account_id", "feature_name").agg(
        F.sum("events").alias("events"), F.sum("usage_count").alias("usage_count"),
        F.sum("error_count").alias("error_count"), F.sum("duration_secs").alias("duration_secs"),
        F.sum("beta_events").alias("beta_events"),
    )


def usage_rollup(tables: Tables) -> DataFrame:
    by_feature = usage_by_account_feature(tables)
    agg = by_feature.groupBy("account_id").agg(
        F.sum("usage_count").cast("long").alias("total_usage_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_features"),
        F.sum("error_count").cast("long").alias("total_errors"),
        F.sum("duration_secs").cast("long").alias("_duration"),
        F.sum("events").cast("long").alias("usage_events"),
        F.sum("beta_events").cast("long").alias("_beta"),
    )
    return agg.select(
        "account_id", "total_usage_count", "distinct_features", "usage_events",
        safe_div(F.col("total_errors"), F.col("total_usage_count")).alias("error_rate"),
        (F.coalesce(F.col("_duration"), F.lit(0)) / F.lit(3600.0)).alias("total_duration_hours"),
        safe_div(F.col("_beta"), F.col("usage_events")).alias("beta_event_share"),
        safe_div(F.col("_duration") / F.lit(60.0), F.col("usage_events")).alias("avg_minutes_per_event"),
    )


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    t = tickets
    valid_response = F.col("first_response_time_minutes") <= F.col("resolution_time_hours") * 60
    score = F.col("satisfaction_score")
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_tickets"),
        F.count_if(F.col("escalation_flag")).cast("long").alias("n_escalations"),
        F.avg(F.when(score.between(1, 5), score)).alias("avg_satisfaction"),
        F.avg(F.col("resolution_time_hours").cast("double")).alias("avg_resolution_hours"),
        F.avg(F.when(valid_response, F.col("first_response_time_minutes"))).alias("avg_first_response_minutes"),
        F.count_if(F.col("priority").isin("high", "urgent")).cast("long").alias("n_high_urgent_tickets"),
        F.count_if(score.isNotNull()).cast("long").alias("csat_responses"),
    )


def mart_thresholds(base: DataFrame) -> DataFrame:
    """Interpolated percentiles that define bands, segments and friction (one row).

    The three measures are stacked into one long column and cut in a single
    distributed pass, so no task holds every account's value.
    """
    measures = {"usage": "total_usage_count", "breadth": "distinct_features", "error_rate": "error_rate"}
    long = base.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("measure"), F.col(c).cast("double").alias("value")) for k, c in measures.items()
    ])).alias("m")).select("m.*")
    q = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], group=["measure"])

    def pick(measure: str, col: str, name: str):
        return F.max(F.when(F.col("measure") == measure, F.col(col))).alias(name)

    return q.agg(
        pick("usage", "p25", "usage_p25"), pick("usage", "p50", "usage_p50"), pick("usage", "p75", "usage_p75"),
        pick("breadth", "p25", "breadth_p25"), pick("breadth", "p50", "breadth_p50"),
        pick("breadth", "p75", "breadth_p75"),
        pick("error_rate", "p75", "error_rate_p75"),
    )


def account_mart(tables: Tables, snapshot=config.SNAPSHOT) -> DataFrame:
    """Wide account mart with every per-account attribute the analyses use.

    The account-grain rows and the one-row thresholds are written once to
    the checkpoint folder and reused by every later call on the same tables,
    so a job that reads the mart several times scans the usage table once.
    """
    key = ("account_mart", str(snapshot))
    if key not in tables.derived:
        tables.derived[key] = _account_mart(tables, snapshot)
    return tables.derived[key]


def _account_mart(tables: Tables, snapshot) -> DataFrame:
    a = tables.accounts.select(
        "account_id", "account_name", "plan_tier", "industry", "country", "referral_source",
        "churn_flag", "signup_date", "seats", "is_trial",
        quarter_label(F.col("signup_date")).alias("signup_quarter"),
        F.datediff(lit_date(snapshot), F.col("signup_date")).alias("tenure_days"),
    )
    subs = subscription_rollup(tables.subscriptions)
    base = (a.join(subs, "account_id")
            .join(usage_rollup(tables), "account_id", "left")
            .join(ticket_rollup(tables.support_tickets), "account_id", "left")
            .withColumn("n_tickets", F.coalesce(F.col("n_tickets"), F.lit(0)).cast("long"))
            .withColumn("n_escalations", F.coalesce(F.col("n_escalations"), F.lit(0)).cast("long"))
            .withColumn("n_high_urgent_tickets", F.coalesce(F.col("n_high_urgent_tickets"), F.lit(0)).cast("long"))
            .withColumn("csat_responses", F.coalesce(F.col("csat_responses"), F.lit(0)).cast("long"))
            .withColumn("total_duration_hours",
                        F.when(F.col("total_usage_count").isNotNull(), F.col("total_duration_hours"))))
    base = materialize(base)
    th = F.broadcast(materialize(mart_thresholds(base)))
    m = base.crossJoin(th)
    usage, breadth = F.col("total_usage_count"), F.col("distinct_features")
    segment = (F.when((usage >= F.col("usage_p75")) & (breadth >= F.col("breadth_p75")), F.lit(config.SEGMENT_POWER))
               .when(usage >= F.col("usage_p50"), F.lit(config.SEGMENT_ENGAGED))
               .when(usage >= F.col("usage_p25"), F.lit(config.SEGMENT_CASUAL))
               .otherwise(F.lit(config.SEGMENT_LOW)))
    m = m.select(
        "*",
        band(usage, F.col("usage_p25"), F.col("usage_p50"), F.col("usage_p75")).alias("usage_quartile"),
        band(breadth, F.col("breadth_p25"), F.col("breadth_p50"), F.col("breadth_p75")).alias("breadth_quartile"),
        segment.alias("engagement_segment"),
        ((F.col("error_rate") >= F.col("error_rate_p75")) | (F.col("n_escalations") > 0)).alias("high_friction"),
        (F.col("n_escalations") > 0).alias("any_escalation"),
        (F.when(F.col("n_tickets") == 0, "0").when(F.col("n_tickets") <= 2, "1-2")
         .when(F.col("n_tickets") <= 4, "3-4").when(F.col("n_tickets") <= 6, "5-6")
         .otherwise("7+")).alias("ticket_bucket"),
        (F.when(F.col("tenure_days") <= 180, "0-6 months").when(F.col("tenure_days") <= 365, "6-12 months")
         .when(F.col("tenure_days") <= 540, "12-18 months").otherwise("18-24 months")).alias("tenure_bucket"),
    )
    return m


def account_features(tables: Tables, snapshot=config.SNAPSHOT) -> DataFrame:
    """The published account-mart columns."""
    return account_mart(tables, snapshot).select(*MART_COLUMNS)


def build_account_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the account mart and write it as a Parquet table; returns the written table."""
    from subpulse.sources.sinks import write_table
    df = account_features(load_tables(spark, data_dir))
    return write_table(spark, df, "account_features", output_dir)
