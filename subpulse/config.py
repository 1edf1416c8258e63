"""Business constants shared by every job: snapshot, calendar, code lists, prices."""

from __future__ import annotations

import datetime as _dt

# Date the data set describes; "active" and "observed" are measured against it.
SNAPSHOT = _dt.date(2024, 12, 31)

# Calendar covered by the monthly KPI series (first days of months, inclusive).
FIRST_MONTH = _dt.date(2023, 1, 1)
LAST_MONTH = _dt.date(2024, 12, 1)

# Canonical spellings of the coded text columns (matched ignoring case).
PLAN_TIERS = ["Basic", "Pro", "Enterprise"]
INDUSTRIES = ["DevTools", "FinTech", "Cybersecurity", "HealthTech", "EdTech"]
COUNTRIES = ["US", "UK", "IN", "AU", "DE", "CA", "FR"]
REFERRAL_SOURCES = ["organic", "ads", "event", "partner", "other"]
BILLING_FREQUENCIES = ["monthly", "annual"]
PRIORITIES = ["low", "medium", "high", "urgent"]
REASON_CODES = ["pricing", "support", "features", "budget", "competitor", "unknown"]

# Product features are named feature_1 .. feature_N.
FEATURE_COUNT = 40
FEATURES = [f"feature_{i}" for i in range(1, FEATURE_COUNT + 1)]

# Monthly list price per seat; trials are billed 0.
LIST_PRICES = {"Basic": 19, "Pro": 49, "Enterprise": 199}

# Plan order used for "highest plan" (Basic < Pro < Enterprise).
PLAN_ORDER = {"Basic": 1, "Pro": 2, "Enterprise": 3}

# Canned churn feedback answers, compared after trimming and lower-casing.
FEEDBACK_PHRASES = {
    "too_expensive": "too expensive",
    "missing_features": "missing features",
    "switched_to_competitor": "switched to competitor",
}

# Standard normal quantiles: 97.5 % (two-sided 95 %) and 80 % (power).
Z_975 = 1.959964
Z_80 = 0.841621

# Retention windows in days.
SUBSCRIPTION_WINDOWS = [1, 7, 14, 30, 60, 90]
ACCOUNT_WINDOWS = [30, 60, 90, 180, 365]

# Quartile band labels, lowest first.
BAND_LABELS = ["Q1 (lowest)", "Q2", "Q3", "Q4 (highest)"]

# Engagement segments, from most to least engaged.
SEGMENT_POWER = "Power Accounts"
SEGMENT_ENGAGED = "Engaged Accounts"
SEGMENT_CASUAL = "Casual Accounts"
SEGMENT_LOW = "Low-Engagement Accounts"

TABLES = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"]
