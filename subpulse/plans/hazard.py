"""Monthly churn risk of accounts, explained by what they did the month before."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse import config
from subpulse.functions.common import lit_date
from subpulse.operators.logistic import fit_logistic
from subpulse.plans.kpis import active_month_ends
from subpulse.session import materialize
from subpulse.sources.sinks import output_folder, write_table
from subpulse.sources.tables import Tables, load_tables

BEHAVIOUR = ["usage_count", "distinct_features", "errors", "tickets", "mrr"]
TERMS = ["intercept", "months_since_signup", *BEHAVIOUR]


def _usage_by_month(t: Tables, signups: DataFrame) -> DataFrame:
    """Usage of each account and month since its signup.

    Usage is summed per subscription, day and feature before it meets its subscription, so
    one that holds a large share of all records brings no more rows than days times features.
    """
    daily = t.usage.groupBy("subscription_id", "usage_date", "feature_name").agg(F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors"))
    owned = daily.join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id").join(signups, "account_id").filter("usage_date >= signup_date")
    features = owned.groupBy("account_id", F.trunc("usage_date", "month").alias("month"), "feature_name").agg(F.sum("uses").alias("uses"), F.sum("errors").alias("errors"))
    return features.groupBy("account_id", "month").agg(
        F.sum("uses").alias("usage_count"), F.count(F.lit(1)).alias("distinct_features"), F.sum("errors").alias("errors"))


def account_month_panel_of(t: Tables, snapshot: _dt.date = config.SNAPSHOT) -> DataFrame:
    """One row per account and month from signup until churn or the snapshot.

    Every column but ``churned`` describes the time before the month: behaviour in the
    previous calendar month, revenue on its last day. So each is computed per month and
    then moved one month on.
    """
    signups = t.accounts.filter(F.col("signup_date") <= lit_date(snapshot)).select("account_id", "signup_date")
    exits = t.churn_events.join(signups, "account_id").filter(F.col("churn_date").between(F.col("signup_date"), lit_date(snapshot))).groupBy(
        "account_id").agg(F.trunc(F.min("churn_date"), "month").alias("exit_month"))
    joined = F.trunc("signup_date", "month")
    until = F.coalesce("exit_month", F.trunc(lit_date(snapshot), "month"))
    months = signups.join(exits, "account_id", "left").select(
        "account_id", joined.alias("joined"), "exit_month", F.explode(F.sequence(joined, until, F.expr("INTERVAL 1 MONTH"))).alias("month"))

    tickets = t.support_tickets.join(signups, "account_id").filter(F.to_date("submitted_at") >= F.col("signup_date")).groupBy(
        "account_id", F.trunc(F.to_date("submitted_at"), "month").alias("month")).agg(F.count(F.lit(1)).alias("tickets"))
    earliest = signups.agg(F.min("signup_date")).first()[0] or snapshot
    before = (earliest.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)
    revenue = active_month_ends(t.subscriptions.select("account_id", "start_date", "end_date", "mrr_amount"), before, snapshot.replace(day=1)).groupBy(
        "account_id", "month").agg(F.sum("mrr_amount").alias("mrr"))
    panel = months
    for past in (_usage_by_month(t, signups), tickets, revenue):
        panel = panel.join(past.withColumn("month", F.add_months("month", 1)), ["account_id", "month"], "left")
    since = (F.year("month") - F.year("joined")) * 12 + F.month("month") - F.month("joined")
    return panel.select("account_id", "month", since.cast("int").alias("months_since_signup"),
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in BEHAVIOUR],
                        F.coalesce(F.col("exit_month") == F.col("month"), F.lit(False)).alias("churned"))


def hazard_model_of(panel: DataFrame) -> DataFrame:
    """Odds ratio and 95 % interval of each term; all null if the likelihood has no single maximum."""
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in BEHAVIOUR]
    rows = materialize(panel.select("churned", F.col("months_since_signup").cast("double").alias("months_since_signup"), *logs))
    fit = fit_logistic(rows, "churned", TERMS[1:])
    found = [(term, None, None, None) for term in TERMS]
    if fit:
        def ratio(x: float) -> float:
            return math.exp(x) if x < 709 else math.inf
        found = [(term, ratio(b), ratio(b - config.Z_975 * e), ratio(b + config.Z_975 * e))
                 for term, b, e in zip(TERMS, fit.coefficients.tolist(), fit.errors.tolist())]
    return panel.sparkSession.createDataFrame(found, "term string, odds_ratio double, ci_low double, ci_high double")


# ---------------------------------------------------------------- jobs

def account_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account-by-month table of past behaviour and churn, and return it."""
    return write_table(spark, account_month_panel_of(load_tables(spark, data_dir)), "panel", output_folder(spark, None, "account_month_panel", data_dir))


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of monthly churn for tenure and last month's behaviour, with 95 % intervals."""
    return hazard_model_of(account_month_panel_of(load_tables(spark, data_dir)))
