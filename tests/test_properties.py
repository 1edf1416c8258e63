"""Properties that must hold on the real tables, and small boundary fixtures."""

import pytest
from pyspark.sql import functions as F

from fixtures import D, account, event, make_tables, sub
from subpulse.plans import churn, cleaning, retention
from subpulse.plans.mart import account_mart
from subpulse.sources.tables import load_raw, load_tables


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def test_retained_never_exceeds_eligible(spark, odd_tables):
    mart = account_mart(odd_tables)
    for df in (retention.subscription_windows_of(odd_tables, mart), retention.account_windows_of(odd_tables, mart)):
        assert df.filter((F.col("retained") > F.col("eligible")) | (F.col("eligible") <= 0)).count() == 0


def test_segments_cover_every_account_per_dimension(spark, odd_tables):
    by_seg = churn.churn_by_segment_of(account_mart(odd_tables))
    totals = {r["dimension"]: r["n"] for r in by_seg.groupBy("dimension").agg(F.sum("accounts").alias("n")).collect()}
    n = account_mart(odd_tables).count()
    assert len(totals) == 17 and set(totals.values()) == {n}


def test_cohort_month_end_clamp(spark):
    t = make_tables(spark, [account("A1", signup=D(2024, 1, 1))],
                    [sub("S1", "A1", D(2024, 1, 31), end=D(2024, 2, 29)), sub("S2", "A1", D(2024, 1, 31), end=D(2024, 2, 28))])
    cells = {r["months_since_start"]: r for r in retention.cohort_retention_of(t.subscriptions).collect()}
    assert cells[1]["retained"] == 1          # Jan 31 + 1 month = Feb 29
    assert cells[1]["cohort_size"] == 2
    assert 11 in cells and 12 not in cells    # Jan 31 + 11 months = Dec 31 is observed, + 12 is not


def test_duplicate_churn_events_keep_first(spark):
    t = make_tables(spark, [account("A1")], [sub("S1", "A1", D(2024, 1, 10))], churn_events=[
        event("C2", "A1", D(2024, 5, 1)), event("C1", "A1", D(2024, 5, 1)), event("C3", "A1", D(2024, 6, 1))])
    flags = {r["churn_event_id"]: r["dq_duplicate_account_date"]
             for r in cleaning.clean_churn_events_of(t.churn_events, t.accounts).collect()}
    assert flags == {"C1": False, "C2": True, "C3": False}
    assert churn.churn_overall_of(t).collect()[0]["churn_events"] == 2


def test_audit_log_lists_every_flag(spark, odd):
    cleaned, normalised = cleaning.clean_all(load_raw(spark, odd), keep_hidden=True)
    log = cleaning.audit_log(cleaned, normalised).collect()
    names = {(r["table_name"], r["check_name"]) for r in log}
    for table, df in cleaned.items():
        for c in df.columns:
            if c.startswith("dq_"):
                assert (table, c) in names
    assert all(0 <= r["n_affected"] <= r["n_rows"] for r in log)


def test_cleaning_keeps_every_row(spark, odd):
    raw = load_raw(spark, odd)
    cleaned = cleaning.clean_all(raw)
    for name, df in cleaned.items():
        assert df.count() == raw[name].count()
    ids = cleaned["feature_usage"].select("usage_row_id")
    assert ids.distinct().count() == ids.count()
