"""Reference SQL (DuckDB dialect) for checking the Spark jobs.

Each ``<name>.sql`` file beside this module states what one query returns
over the normalised tables ``accounts_n``, ``subscriptions_n``,
``feature_usage_n``, ``support_tickets_n`` and ``churn_events_n``.  The
normalising CTEs are generated here from the same schemas and code lists
the Spark readers use, and the account mart CTE ``mart`` is shared by the
queries built on it.  The raw tables are expected as views under their
own names.
"""

from __future__ import annotations

from pathlib import Path

from subpulse.sources.tables import CANONICAL, SCHEMAS

HERE = Path(__file__).parent

REFERENCE_QUERIES = [
    "kpi_monthly", "kpi_mrr_by_plan_snapshot", "kpi_support_by_priority", "cohort_retention", "usage_monthly",
    "feature_usage_monthly", "feature_summary", "dq_referential_integrity", "dq_row_counts", "churn_overall",
    "churn_reasons", "segment_thresholds", "segment_profile", "segment_friction_churn", "funnel_stage_counts",
    "account_survival_curve", "beta_vs_ga_usage", "plan_usage_profile", "churn_events_quarterly",
    "churn_reasons_by_plan", "churn_reason_vs_feedback", "kpi_mrr_by_channel_snapshot", "dq_churn_status_crosstab",
    "feature_usage_quarterly", "insight_support_priority", "insight_churn_event_intensity", "segment_by_plan",
    "segment_by_channel", "top_accounts_per_segment", "insight_industry_churn",
    "insight_revenue_concentration_by_plan", "churn_reasons_by_quarter", "dq_date_ranges",
    "insight_engagement_vs_churn",
]

# Queries whose SQL reads the account mart CTE.
NEEDS_MART = {"segment_thresholds", "segment_profile", "segment_friction_churn", "funnel_stage_counts",
              "segment_by_plan", "segment_by_channel", "top_accounts_per_segment", "insight_industry_churn",
              "insight_engagement_vs_churn"}


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _canonical(col: str, values: list[str]) -> str:
    t = _strip(col)
    if len(values) > 20:
        return (f"CASE WHEN regexp_full_match(lower({t}), 'feature_([1-9]|[1-3][0-9]|40)') "
                f"THEN lower({t}) ELSE {t} END")
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower({t}) {whens} ELSE {t} END"


def normalised_ctes() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        coded = CANONICAL.get(table, {})
        cols = []
        for f in schema.fields:
            if f.name in coded:
                cols.append(f"{_canonical(f.name, coded[f.name])} AS {f.name}")
            elif f.dataType.simpleString() == "string":
                cols.append(f"{_strip(f.name)} AS {f.name}")
            elif f.dataType.simpleString() == "timestamp":
                cols.append(f"CAST({f.name} AS TIMESTAMP) AS {f.name}")
            else:
                cols.append(f.name)
        parts.append(f"{table}_n AS (SELECT {', '.join(cols)} FROM {table})")
    return ",\n".join(parts)


def _read(name: str) -> str:
    """SQL text of a file without its leading comment lines."""
    lines = (HERE / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one query."""
    ctes = normalised_ctes()
    if name in NEEDS_MART:
        ctes += ",\n" + _read("account_features_cte")
    body = _read(name)
    if body.upper().startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_QUERIES}
