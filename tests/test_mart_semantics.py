import datetime as dt

from fixtures import D, account, make_tables, sub, ticket, usage
from subpulse.plans.mart import account_mart


def _mart(spark):
    accounts = [account(f"A{i}") for i in range(1, 7)]
    subs = [
        sub("S1", "A1", D(2024, 1, 10)), sub("S2", "A2", D(2024, 1, 10)), sub("S3", "A3", D(2024, 1, 10)),
        sub("S4", "A4", D(2024, 1, 10)), sub("S5", "A5", D(2024, 1, 10)),
        # A6 trialled and paid before the trial: not converted.
        sub("S6", "A6", D(2024, 3, 1), trial=True), sub("S7", "A6", D(2024, 2, 1)),
        # A1 trialled, then paid on the trial start day: converted.
        sub("S8", "A1", D(2024, 1, 10), trial=True),
    ]
    rows = []
    for i, n in ((1, 40), (2, 20), (3, 10), (4, 5)):
        for j in range(i):
            rows.append(usage(f"U{i}{j}", f"S{i}", D(2024, 2, 1 + j), feature=f"feature_{j + 1}", count=n // i, errors=i))
    rows.append(rows[0])  # an exact repeat counts once
    tickets = [ticket("T1", "A5", dt.datetime(2024, 2, 1, 10), escalated=True)]
    return account_mart(make_tables(spark, accounts, subs, rows, tickets)).collect()


def test_account_without_usage_falls_to_top_band_but_low_segment(spark):
    m = {r["account_id"]: r for r in _mart(spark)}
    a5 = m["A5"]
    assert a5["total_usage_count"] is None
    assert a5["usage_quartile"] == "Q4 (highest)"
    assert a5["engagement_segment"] == "Low-Engagement Accounts"
    # No usage but an escalation: friction is true; no usage and no escalation: null.
    assert a5["high_friction"] is True
    assert m["A6"]["high_friction"] is None


def test_trial_conversion(spark):
    m = {r["account_id"]: r for r in _mart(spark)}
    assert m["A1"]["trial_converted"] is True
    assert m["A6"]["trial_converted"] is False
    assert m["A2"]["trial_converted"] is None


def test_exact_repeat_counted_once(spark):
    m = {r["account_id"]: r for r in _mart(spark)}
    assert m["A1"]["total_usage_count"] == 40
    assert m["A4"]["distinct_features"] == 4


def test_one_row_per_account_with_subscription(spark):
    rows = _mart(spark)
    assert sorted(r["account_id"] for r in rows) == [f"A{i}" for i in range(1, 7)]
