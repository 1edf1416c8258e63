"""Small hand-built tables for semantic tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from subpulse.sources.tables import SCHEMAS, tables_from

D = dt.date


def account(account_id, signup=D(2024, 1, 10), plan="Pro", channel="organic", industry="FinTech", churn=False,
            seats=5, trial=False, country="US"):
    return (account_id, f"Company {account_id}", industry, country, signup, channel, plan, seats, trial, churn)


def sub(sub_id, account_id, start, end=None, plan="Pro", seats=5, trial=False, upgrade=False, downgrade=False,
        billing="monthly"):
    price = {"Basic": 19, "Pro": 49, "Enterprise": 199}.get(plan, 0)
    mrr = 0 if trial else seats * price
    return (sub_id, account_id, start, end, plan, seats, mrr, mrr * 12, trial, upgrade, downgrade, end is not None,
            billing, True)


def usage(usage_id, sub_id, day, feature="feature_1", count=3, secs=60, errors=0, beta=False):
    return (usage_id, sub_id, day, feature, count, secs, errors, beta)


def ticket(ticket_id, account_id, submitted, hours=2.0, priority="low", first=10, score=4, escalated=False):
    from decimal import Decimal
    closed = submitted + dt.timedelta(hours=hours)
    return (ticket_id, account_id, submitted, closed, Decimal(str(round(hours, 2))), priority, first, score, escalated)


def event(event_id, account_id, day, reason="pricing", refund="0.00", feedback=None, reactivation=False):
    from decimal import Decimal
    return (event_id, account_id, day, reason, Decimal(refund), False, False, reactivation, feedback)


def make_tables(spark, accounts=(), subscriptions=(), feature_usage=(), support_tickets=(), churn_events=()):
    frames = {
        "accounts": spark.createDataFrame(list(accounts), SCHEMAS["accounts"]),
        "subscriptions": spark.createDataFrame(list(subscriptions), SCHEMAS["subscriptions"]),
        "feature_usage": spark.createDataFrame(list(feature_usage), SCHEMAS["feature_usage"]),
        "support_tickets": spark.createDataFrame(list(support_tickets), SCHEMAS["support_tickets"]),
        "churn_events": spark.createDataFrame(list(churn_events), SCHEMAS["churn_events"]),
    }
    return tables_from(frames)
