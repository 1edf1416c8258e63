"""Repeated rows and keys, and the experiment's assignment and readout, against values worked out by hand."""

import datetime as dt

import pytest

from fixtures import D, account, event, make_tables, sub, ticket, usage
from subpulse.plans.duplicates import duplicates_of
from subpulse.plans.experiment import arm_sizes, assign_alternately, eligible_accounts, metrics_by_account, readout_of
from subpulse.sources.tables import SCHEMAS


def test_repeats_are_told_from_shared_ids(spark):
    day = D(2024, 1, 1)
    rows = {
        "accounts": [account("A"), account("A"), account("A", churn=True), account(" B "), account("b")],
        "subscriptions": [sub("S1", "A", day), sub("S1", " A", day)],
        "feature_usage": [usage("U1", "S1", day), usage("U1", "S1", day), usage("U1", "S1", day, count=9), usage("U2", "S1", day), usage(" U2", "S1", day),
                          usage("U3", "S1", day, "feature_2", beta=True), usage("U4", "S1", day, "FEATURE_2 ")],
        "support_tickets": [], "churn_events": [event("E1", "A", day), event("E1", "A", day), event("E1", "A", day)],
    }
    found = duplicates_of({t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}).collect()
    assert {(r.table_name, r.check_name): (r.n_affected, r.n_checked) for r in found} == {
        ("accounts", "full-row duplicates"): (1, 5), ("accounts", "duplicate key"): (2, 5),
        ("subscriptions", "full-row duplicates"): (1, 2), ("subscriptions", "duplicate key"): (1, 2),
        ("feature_usage", "full-row duplicates"): (2, 7), ("feature_usage", "usage_id shared by different records"): (3, 7),
        ("feature_usage", "features whose is_beta_feature varies"): (1, 2),
        ("support_tickets", "full-row duplicates"): (0, 0), ("support_tickets", "duplicate key"): (0, 0),
        ("churn_events", "full-row duplicates"): (2, 3), ("churn_events", "duplicate key"): (2, 3)}


def test_accounts_alternate_within_their_stratum(spark):
    accounts = spark.createDataFrame([(f"A{i:03}", ["Pro", None, "Basic"][i % 3], "ads") for i in range(100)], "account_id string, plan_tier string, referral_source string")
    found = {r.account_id: r.is_treatment for r in assign_alternately(accounts.repartition(7)).collect()}
    assert found == {f"A{i:03}": i // 3 % 2 == 0 for i in range(100)}


def test_uneven_arms_are_unlikely(spark):
    arms = spark.createDataFrame([(i < 70,) for i in range(100)], "is_treatment boolean")
    row = arm_sizes(arms).first()
    assert (row.n_treatment, row.n_control) == (70, 30) and row.p_value == pytest.approx(6.334e-5, rel=1e-3)
    assert arm_sizes(arms.limit(0)).first().p_value is None


def test_readout_by_arm(spark):
    start, until = D(2024, 1, 10), D(2024, 4, 9)
    t = make_tables(
        spark, [account("A", churn=True), account("B"), account("C"), account("trial"), account("young", signup=D(2024, 10, 3)), account("just", signup=D(2024, 10, 2))],
        [sub("S1", "A", start, until, seats=1), sub("S2", "A", start, seats=2), sub("S3", "B", start, seats=1), sub("S4", "C", start),
         sub("S5", "trial", start, trial=True), sub("S6", "young", start), sub("S7", "just", start)],
        [usage("U1", "S1", start), usage("U2", "S2", D(2024, 4, 8), "feature_2"), usage("U3", "S2", until, "feature_3"), usage("U4", "S2", D(2024, 1, 9), "feature_4")],
        [ticket("T1", "B", dt.datetime(2020, 1, 1))],
        [event("E1", "A", D(2024, 4, 8), refund="10.50"), event("E2", "A", D(2024, 4, 8), refund="99.00"), event("E3", "B", until, refund="1.00")])
    assert sorted(r.account_id for r in eligible_accounts(t).collect()) == ["A", "B", "C", "just"]
    assigned = assign_alternately(eligible_accounts(t).filter("account_id <> 'just'"))
    found = {r.metric: r for r in readout_of(metrics_by_account(t, assigned)).collect()}
    # A and C are treated, B is the control.
    means = {m: (r.mean_treatment, r.mean_control) for m, r in found.items()}
    assert means == {"churn_event_90d": (0.5, 0.0), "churn_flag": (0.5, 0.0), "features_90d": (1.0, 0.0),
                     "mrr_day_90": ((98 + 245) / 2, 49.0), "tickets": (0.0, 1.0), "refunds": (5.25, 1.0)}
    assert found["churn_flag"].p_value is not None and found["refunds"].p_value is None
    assert (found["tickets"].n_treatment, found["tickets"].n_control, found["tickets"].difference) == (2, 1, -1.0)
