"""The onboarding experiment: balanced assignment of accounts, and its metrics by arm."""

from __future__ import annotations

import datetime as _dt
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse import config
from subpulse.functions.common import lit_date
from subpulse.functions.distributions import chi2_upper
from subpulse.operators.hypothesis import two_proportion
from subpulse.operators.quantiles import null_safe_join
from subpulse.operators.ranking import with_row_index
from subpulse.plans.churn import account_events
from subpulse.session import materialize
from subpulse.sources.sinks import output_folder, write_table
from subpulse.sources.tables import Tables, load_tables

READOUT_DAYS = 90
STRATA = ["plan_tier", "referral_source"]
RATES = ["churn_event_90d", "churn_flag"]
MEANS = ["features_90d", "mrr_day_90", "tickets", "refunds"]
# An imbalance this unlikely points to a fault in the assignment.
MISMATCH_P = 0.001


def eligible_accounts(t: Tables, snapshot: _dt.date = config.SNAPSHOT) -> DataFrame:
    """Accounts with a paid subscription whose first READOUT_DAYS days lie before the snapshot."""
    paid = t.subscriptions.filter(~F.col("is_trial")).select("account_id").distinct()
    return t.accounts.filter(F.date_add("signup_date", READOUT_DAYS) <= lit_date(snapshot)).join(paid, "account_id", "left_semi")


def assign_alternately(accounts: DataFrame, strata: list[str] = STRATA, key: str = "account_id") -> DataFrame:
    """``accounts`` with ``is_treatment``: within each stratum, every other account in the order of ``key``, the first one included.

    The position in a stratum is the position in one distributed sort of all accounts, less
    that of the stratum's first, so no task sorts a whole stratum. Null is a stratum too.
    """
    order = [*[F.col(c).asc_nulls_first() for c in strata], F.col(key).asc()]
    placed = with_row_index(accounts, order, "_at")
    first = placed.groupBy(*strata).agg(F.min("_at").alias("_first"))
    return null_safe_join(placed, first, strata).withColumn("is_treatment", (F.col("_at") - F.col("_first")) % 2 == 0).drop("_at", "_first")


def arm_sizes(assigned: DataFrame) -> DataFrame:
    """Accounts of both arms, and the p-value of a chi-square test for arms of equal size."""
    n = assigned.agg(F.count_if("is_treatment").alias("n_treatment"), F.count_if(~F.col("is_treatment")).alias("n_control"))
    chi = F.try_divide(F.pow(F.col("n_treatment") - F.col("n_control"), F.lit(2.0)), (F.col("n_treatment") + F.col("n_control")).cast("double"))
    return n.select("*", chi2_upper(chi, F.lit(1.0)).alias("p_value"))


def metrics_by_account(t: Tables, assigned: DataFrame) -> DataFrame:
    """The six metrics of every assigned account, 0 where it has none. Each table is summed per account before it is joined."""
    accounts = assigned.select("account_id", "is_treatment", "signup_date", "churn_flag", F.date_add("signup_date", READOUT_DAYS).alias("until"))
    when = accounts.select("account_id", F.col("signup_date").alias("since"), "until")
    events = account_events(t).join(when, "account_id").groupBy("account_id").agg(
        F.max(F.col("churn_date") < F.col("until")).cast("int").alias("churn_event_90d"), F.sum("refund_amount_usd").cast("double").alias("refunds"))
    days = t.usage.groupBy("subscription_id", "feature_name", "usage_date").agg(F.count(F.lit(1)))
    features = days.join(t.subscriptions.select("subscription_id", "account_id"), "subscription_id").join(when, "account_id").filter(
        (F.col("usage_date") >= F.col("since")) & (F.col("usage_date") < F.col("until"))).groupBy("account_id").agg(
        F.count_distinct("feature_name").alias("features_90d"))
    active = (F.col("start_date") <= F.col("until")) & (F.col("end_date").isNull() | (F.col("end_date") > F.col("until")))
    revenue = t.subscriptions.select("account_id", "start_date", "end_date", "mrr_amount").join(when, "account_id").filter(active).groupBy(
        "account_id").agg(F.sum("mrr_amount").alias("mrr_day_90"))
    tickets = t.support_tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("tickets"))
    joined = reduce(lambda a, b: a.join(b, "account_id", "left"), (events, features, revenue, tickets), accounts)
    return joined.select("account_id", "is_treatment", F.coalesce(F.col("churn_flag").cast("int"), F.lit(0)).alias("churn_flag"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("churn_event_90d", *MEANS)])


def readout_of(metrics: DataFrame) -> DataFrame:
    """One row per metric: means by arm and their difference; for the two rates also the test of equal proportions."""
    in_arm = {"treatment": F.col("is_treatment"), "control": ~F.col("is_treatment")}
    means = metrics.agg(*[F.count_if(arm).alias(f"n_{a}") for a, arm in in_arm.items()],
                        *[F.avg(F.when(arm, F.col(m))).cast("double").alias(f"{m}_{a}") for a, arm in in_arm.items() for m in (*RATES, *MEANS)])
    long = means.select("n_treatment", "n_control", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_treatment").alias("mean_treatment"), F.col(f"{m}_control").alias("mean_control"))
        for m in (*RATES, *MEANS)])).alias("m")).select("m.metric", "n_treatment", "n_control", "m.mean_treatment", "m.mean_control")
    tests = reduce(DataFrame.unionByName, [two_proportion(metrics, F.col("is_treatment"), F.col(m) == 1, m) for m in RATES])
    return long.join(tests.select(F.col("test").alias("metric"), "p_value", "ci_low", "ci_high"), "metric", "left").select(
        "metric", "n_treatment", "n_control", "mean_treatment", "mean_control",
        (F.col("mean_treatment") - F.col("mean_control")).alias("difference"), "p_value", "ci_low", "ci_high")


def onboarding_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every eligible account, write the assignment and the sizes of the arms, and compare the arms.

    Until the experiment starts this is a dry run on past accounts. Arms that differ in size
    by more than chance explains are reported as a warning.
    """
    t = load_tables(spark, data_dir)
    root = output_folder(spark, None, "onboarding_experiment", data_dir)
    columns = ["account_id", *STRATA, "signup_date", "churn_flag"]
    assigned = write_table(spark, assign_alternately(eligible_accounts(t).select(*columns)), "assignment", root)
    sizes = write_table(spark, arm_sizes(assigned), "arms", root).first()
    if sizes["p_value"] is not None and sizes["p_value"] < MISMATCH_P:
        warnings.warn(f"the arms have {sizes['n_treatment']} and {sizes['n_control']} accounts; check the assignment", stacklevel=2)
    return readout_of(materialize(metrics_by_account(t, assigned)))
