"""Retention: subscription and account windows, monthly cohorts and survival curves.

Window retention is one pass: each unit is replicated once per dimension
and every window is a conditional count in the same aggregate; the small
wide result is then unpivoted to one row per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse import config
from subpulse.functions.common import bool_text, lit_date, quarter_label, safe_div
from subpulse.operators.dimensions import by_dimensions
from subpulse.operators.survival import kaplan_meier, log_rank
from subpulse.plans.cleaning import distinct_events
from subpulse.plans.mart import account_mart
from subpulse.sources.tables import Tables, load_tables

SUBSCRIPTION_DIMENSIONS = ["plan_tier", "billing_frequency", "referral_source", "is_trial", "start_quarter",
                           "breadth_quartile", "engagement_segment"]
ACCOUNT_DIMENSIONS = ["signup_quarter", "referral_source", "plan_tier", "breadth_quartile", "engagement_segment"]


def window_retention(df: DataFrame, eligible_by: Column, retained_by, windows: list[int],
                     dims: list[str]) -> DataFrame:
    """(dimension, segment, window_days, eligible, retained, retention_rate) for eligible cells.

    eligible_by(N) and retained_by(N) are functions of the window length giving Columns.
    """
    flags = df.select(*dims, *[c for n in windows for c in (eligible_by(n).alias(f"_e{n}"),
                                                           (eligible_by(n) & retained_by(n)).alias(f"_r{n}"))])
    wide = by_dimensions(flags, [(d, F.col(d)) for d in dims],
                         [x for n in windows for x in (F.count_if(F.col(f"_e{n}")).cast("long").alias(f"e{n}"),
                                                       F.count_if(F.col(f"_r{n}")).cast("long").alias(f"r{n}"))])
    long = wide.select("dimension", "segment", F.explode(F.array(*[
        F.struct(F.lit(n).alias("window_days"), F.col(f"e{n}").alias("eligible"), F.col(f"r{n}").alias("retained"))
        for n in windows])).alias("w")).select("dimension", "segment", "w.*")
    return (long.filter(F.col("eligible") > 0)
            .select("dimension", "segment", F.col("window_days").cast("int"), "eligible", "retained",
                    safe_div(F.col("retained"), F.col("eligible")).alias("retention_rate")))


def subscription_frame(t: Tables, mart: DataFrame) -> DataFrame:
    """Subscriptions of existing accounts (end before start excluded) with account and mart dimensions."""
    acc = t.accounts.select("account_id", "referral_source")
    seg = mart.select("account_id", "breadth_quartile", "engagement_segment")
    s = t.subscriptions.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    return (s.join(acc, "account_id").join(seg, "account_id", "left")
            .select("subscription_id", "account_id", "start_date", "end_date", "plan_tier", "billing_frequency",
                    "referral_source", bool_text(F.col("is_trial")).alias("is_trial"),
                    quarter_label(F.col("start_date")).alias("start_quarter"), "breadth_quartile", "engagement_segment"))


def subscription_windows_of(t: Tables, mart: DataFrame, snapshot=config.SNAPSHOT,
                            windows: list[int] = config.SUBSCRIPTION_WINDOWS,
                            dims: list[str] = SUBSCRIPTION_DIMENSIONS) -> DataFrame:
    s = subscription_frame(t, mart)
    snap = lit_date(snapshot)
    return window_retention(
        s, lambda n: F.col("start_date") <= F.date_sub(snap, n),
        lambda n: F.col("end_date").isNull() | (F.datediff("end_date", "start_date") >= n), windows, dims)


def account_frame(t: Tables, mart: DataFrame) -> DataFrame:
    first = distinct_events(t.churn_events).groupBy("account_id").agg(F.min("churn_date").alias("first_churn_date"))
    return mart.join(first, "account_id", "left")


def account_windows_of(t: Tables, mart: DataFrame, snapshot=config.SNAPSHOT,
                       windows: list[int] = config.ACCOUNT_WINDOWS, dims: list[str] = ACCOUNT_DIMENSIONS) -> DataFrame:
    a = account_frame(t, mart)
    snap = lit_date(snapshot)
    return window_retention(
        a, lambda n: F.col("signup_date") <= F.date_sub(snap, n),
        lambda n: F.col("first_churn_date").isNull() | (F.datediff("first_churn_date", "signup_date") >= n),
        windows, dims)


def cohort_retention_of(subs: DataFrame, snapshot=config.SNAPSHOT, max_months: int = 12) -> DataFrame:
    """Monthly start cohorts; retained at k if still subscribed k calendar months after start."""
    s = subs.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    s = s.select(F.trunc("start_date", "month").alias("cohort"), "start_date", "end_date")
    ks = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_months))).alias("k"))
    ks = ks.filter(F.add_months(F.last_day("cohort"), F.col("k")) <= lit_date(snapshot))
    g = ks.groupBy("cohort", "k").agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size"),
        F.count_if(F.col("end_date").isNull() | (F.col("end_date") >= F.add_months("start_date", F.col("k"))))
        .cast("long").alias("retained"))
    return g.select("cohort", F.col("k").cast("int").alias("months_since_start"), "cohort_size", "retained",
                    safe_div(F.col("retained"), F.col("cohort_size")).alias("retention_rate"))


def cohort_matrix_of(cohorts: DataFrame, months: list[int] = (1, 2, 3, 6, 9, 12)) -> DataFrame:
    g = cohorts.groupBy("cohort").agg(F.max("cohort_size").alias("cohort_size"), *[
        F.max(F.when(F.col("months_since_start") == m, F.col("retention_rate"))).alias(f"m{m}") for m in months])
    return g


def quarterly_comparison_of(windows: DataFrame) -> DataFrame:
    w = windows.filter(F.col("dimension") == "start_quarter")
    g = w.groupBy(F.col("segment").alias("start_quarter")).agg(
        F.max(F.when(F.col("window_days") == 30, F.col("eligible"))).alias("eligible_d30"),
        F.max(F.when(F.col("window_days") == 30, F.col("retention_rate"))).alias("d30"),
        F.max(F.when(F.col("window_days") == 90, F.col("eligible"))).alias("eligible_d90"),
        F.max(F.when(F.col("window_days") == 90, F.col("retention_rate"))).alias("d90"))
    ordered = Window.orderBy("start_quarter")
    return g.select("start_quarter", "eligible_d30", "d30", "eligible_d90", "d90",
                    (F.col("d90") - F.lag("d90").over(ordered)).alias("d90_change_vs_prior_quarter"),
                    F.rank().over(Window.orderBy(F.col("d90").asc_nulls_last())).cast("int").alias("d90_rank_worst_first"))


def d90_by_dimension_of(windows: DataFrame, dims=("plan_tier", "referral_source", "billing_frequency", "is_trial")) -> DataFrame:
    w = windows.filter((F.col("window_days") == 90) & F.col("dimension").isin(*dims))
    return w.select("dimension", "segment", "eligible", F.col("retention_rate").alias("d90_retention"),
                    (F.col("retention_rate") - F.avg("retention_rate").over(Window.partitionBy("dimension")))
                    .alias("gap_vs_dimension_mean"))


def account_by_signup_quarter_of(windows: DataFrame) -> DataFrame:
    w = windows.filter(F.col("dimension") == "signup_quarter")
    return w.groupBy(F.col("segment").alias("signup_quarter")).agg(
        F.max(F.when(F.col("window_days") == 90, F.col("retention_rate"))).alias("d90"),
        F.max(F.when(F.col("window_days") == 180, F.col("retention_rate"))).alias("d180"),
        F.max(F.when(F.col("window_days") == 365, F.col("retention_rate"))).alias("d365"),
        F.max(F.when(F.col("window_days") == 90, F.col("eligible"))).alias("accounts"))


def breadth_retention_of(t: Tables, mart: DataFrame, windows: DataFrame) -> DataFrame:
    has_event = distinct_events(t.churn_events).select("account_id").distinct().withColumn("_ev", F.lit(True))
    m = mart.join(has_event, "account_id", "left")
    g = m.groupBy("breadth_quartile").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("distinct_features").alias("min_features"),
        F.max("distinct_features").alias("max_features"),
        F.avg(F.col("churn_flag").cast("int")).cast("double").alias("churn_rate"),
        F.avg(F.col("_ev").isNotNull().cast("int")).cast("double").alias("share_with_churn_event"))
    d180 = (windows.filter((F.col("dimension") == "breadth_quartile") & (F.col("window_days") == 180))
            .select(F.col("segment").alias("_seg"), F.col("retention_rate").alias("account_d180_retention")))
    j = g.join(d180, g["breadth_quartile"].eqNullSafe(d180["_seg"]), "left")
    return j.select("breadth_quartile", "accounts", "min_features", "max_features", "churn_rate",
                    (F.lit(1.0) - F.col("churn_rate")).alias("logo_retention_rate"), "share_with_churn_event",
                    "account_d180_retention")


def subscription_durations(subs: DataFrame, snapshot=config.SNAPSHOT) -> DataFrame:
    """(duration, event) per subscription with end not before start."""
    s = subs.filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    return s.select("*", F.datediff(F.coalesce("end_date", lit_date(snapshot)), "start_date").alias("duration"),
                    F.col("end_date").isNotNull().alias("event"))


def account_durations(t: Tables, accounts: DataFrame | None = None, snapshot=config.SNAPSHOT) -> DataFrame:
    """(duration, event) per account: days to the first churn event on/after signup, else to snapshot."""
    accounts = accounts if accounts is not None else t.accounts
    signup = t.accounts.select("account_id", F.col("signup_date").alias("_signup"))
    ev = (distinct_events(t.churn_events).join(signup, "account_id")
          .filter(F.col("churn_date") >= F.col("_signup"))
          .groupBy("account_id").agg(F.min("churn_date").alias("_first")))
    a = accounts.join(ev, "account_id", "left")
    return a.select("*", F.datediff(F.coalesce("_first", lit_date(snapshot)), "signup_date").alias("duration"),
                    F.col("_first").isNotNull().alias("event"))


SUBSCRIPTION_CURVE_DAYS = list(range(0, 366, 5))
ACCOUNT_CURVE_DAYS = [30, 60, 90, 180, 365]


def subscription_curve_of(subs: DataFrame) -> DataFrame:
    d = subscription_durations(subs)
    stacked = d.select("duration", "event", F.explode(F.array(F.col("plan_tier"), F.lit("All"))).alias("group"))
    return kaplan_meier(stacked, F.col("duration"), F.col("event"), SUBSCRIPTION_CURVE_DAYS, F.col("group"))


def account_curve_of(t: Tables) -> DataFrame:
    d = account_durations(t)
    return kaplan_meier(d, F.col("duration"), F.col("event"), ACCOUNT_CURVE_DAYS).select("day", "km_survival", "n")


def log_rank_tests_of(spark: SparkSession, t: Tables, mart: DataFrame) -> DataFrame:
    acc = account_durations(t, mart.select("account_id", "signup_date", "engagement_segment"))
    subs = subscription_durations(t.subscriptions)
    one = log_rank(spark, acc, F.col("duration"), F.col("event"), F.col("engagement_segment"), "engagement_segment")
    two = log_rank(spark, subs, F.col("duration"), F.col("event"), F.col("plan_tier"), "plan_tier")
    return one.unionByName(two)


# ---------------------------------------------------------------- jobs

def _tm(spark, data_dir):
    t = load_tables(spark, data_dir)
    return t, account_mart(t)


def subscription_retention_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription retention at 1-90 days, overall and by eight dimensions."""
    return subscription_windows_of(*_tm(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly start cohorts retained k = 0..12 months, fully observed cells only."""
    return cohort_retention_of(load_tables(spark, data_dir).subscriptions)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort x month matrix of retention (months 1, 2, 3, 6, 9, 12)."""
    return cohort_matrix_of(cohort_retention_of(load_tables(spark, data_dir).subscriptions))


def cohort_comparison_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """D30 and D90 retention per start quarter, ranked worst first."""
    return quarterly_comparison_of(subscription_windows_of(*_tm(spark, data_dir)))


def subscription_d90_by_plan_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ninety-day retention per plan, channel, billing and trial segment."""
    return d90_by_dimension_of(subscription_windows_of(*_tm(spark, data_dir)))


def account_retention_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account retention at 30-365 days after signup, overall and by five dimensions."""
    return account_windows_of(*_tm(spark, data_dir))


def account_retention_by_signup_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account retention at 90, 180 and 365 days per signup quarter."""
    return account_by_signup_quarter_of(account_windows_of(*_tm(spark, data_dir)))


def retention_by_feature_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and retention by feature-breadth quartile."""
    t, mart = _tm(spark, data_dir)
    return breadth_retention_of(t, mart, account_windows_of(t, mart))


def subscription_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival of subscriptions by plan tier, every fifth day to a year."""
    return subscription_curve_of(load_tables(spark, data_dir).subscriptions)


def account_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival of accounts from signup to first churn event."""
    return account_curve_of(load_tables(spark, data_dir))


def survival_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank tests across engagement segments (accounts) and plan tiers (subscriptions)."""
    t, mart = _tm(spark, data_dir)
    return log_rank_tests_of(spark, t, mart)
