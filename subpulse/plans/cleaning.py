"""Cleaning job: normalised raw tables plus data-quality flags, the audit log
and the constraint-checked load of the core tables.

No row is ever dropped.  Each flag is a boolean ``dq_*`` column; lookups
against parents use one join to a pre-joined parent frame (one row per key),
so the large usage table is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse import config
from subpulse.functions.common import hours_between, lit_date
from subpulse.sources.sinks import output_folder, write_table
from subpulse.sources.tables import (CANONICAL, RAW_TEXT_PREFIX, SCHEMAS, drop_hidden, load_raw,
                                     normalise, temporal_columns)


# Subscriptions with over 1/PARTS of all usage records are spread over PARTS groups.
PARTS = 200
# Repeated usage ids that are sent to every task, at most; some 150 MB of memory.
SENT_IDS = 2_000_000


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def list_price(plan: Column) -> Column:
    pairs = [x for k, v in config.LIST_PRICES.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[plan]


def expected_mrr(plan: Column, seats: Column, is_trial: Column) -> Column:
    return F.when(is_trial, F.lit(0)).otherwise(seats * list_price(plan))


def first_churn_events(events: DataFrame) -> DataFrame:
    """Churn events with dq_duplicate_account_date: a smaller churn_event_id shares (account, date)."""
    w = Window.partitionBy("account_id", "churn_date").orderBy(F.col("churn_event_id").asc())
    return events.withColumn("dq_duplicate_account_date", F.row_number().over(w) > 1)


def distinct_events(events: DataFrame) -> DataFrame:
    """Events that do not repeat an earlier (account_id, churn_date)."""
    return first_churn_events(events).filter(~F.col("dq_duplicate_account_date")).drop("dq_duplicate_account_date")


def account_event_summary(events: DataFrame) -> DataFrame:
    return distinct_events(events).groupBy("account_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_churn_events"),
        F.min("churn_date").alias("first_churn_date"),
        F.max("churn_date").alias("last_churn_date"),
    )


def clean_accounts_of(accounts: DataFrame, events: DataFrame, snapshot=config.SNAPSHOT) -> DataFrame:
    ev = account_event_summary(events)
    a = accounts.join(ev, "account_id", "left")
    domain_bad = None
    for col, values in CANONICAL["accounts"].items():
        bad = F.col(col).isNull() | ~F.col(col).isin(values)
        domain_bad = bad if domain_bad is None else (domain_bad | bad)
    n_ev = F.coalesce(F.col("n_churn_events"), F.lit(0)).cast("int")
    return a.select(
        *[F.col(c) for c in accounts.columns],
        F.trunc("signup_date", "month").alias("signup_month"),
        F.datediff(lit_date(snapshot), F.col("signup_date")).alias("tenure_days"),
        n_ev.alias("n_churn_events"), "first_churn_date", "last_churn_date",
        (n_ev > 0).alias("has_churn_event"),
        (F.col("churn_flag") != (n_ev > 0)).alias("dq_churn_flag_conflict"),
        _false_if_null(F.col("seats") <= 0).alias("dq_nonpositive_seats"),
        domain_bad.alias("dq_bad_domain"),
    )


def clean_subscriptions_of(subs: DataFrame, accounts: DataFrame, snapshot=config.SNAPSHOT) -> DataFrame:
    parents = accounts.select("account_id", F.col("signup_date").alias("_signup"), F.lit(True).alias("_has_account"))
    s = subs.join(parents, "account_id", "left")
    start, end = F.col("start_date"), F.col("end_date")
    return s.select(
        *[F.col(c) for c in subs.columns],
        _false_if_null(end < start).alias("dq_end_before_start"),
        _false_if_null(end == start).alias("dq_zero_duration"),
        _false_if_null(start < F.col("_signup")).alias("dq_start_before_signup"),
        _false_if_null(F.col("churn_flag") != end.isNotNull()).alias("dq_churn_flag_end_date_mismatch"),
        _false_if_null(F.col("mrr_amount") != expected_mrr(F.col("plan_tier"), F.col("seats"), F.col("is_trial")))
        .alias("dq_mrr_pricing_mismatch"),
        _false_if_null(F.col("arr_amount") != F.col("mrr_amount") * 12).alias("dq_arr_mismatch"),
        _false_if_null(F.col("upgrade_flag") & F.col("downgrade_flag")).alias("dq_upgrade_and_downgrade"),
        F.col("_has_account").isNull().alias("dq_orphan_account"),
        (~F.col("is_trial")).alias("is_paid"),
        F.trunc("start_date", "month").alias("start_month"),
        end.isNull().alias("is_active_at_snapshot"),
        F.datediff(F.coalesce(end, lit_date(snapshot)), start).alias("duration_days"),
    )


def _repeated_ids(usage: DataFrame) -> DataFrame:
    """Usage ids of several records, stored. While they are few, every task gets them all, so that no record moves to find them."""
    found = usage.groupBy("usage_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    found = write_table(usage.sparkSession, found.select(F.col("usage_id").alias("_id"), F.lit(True).alias("_repeated_id")), "repeated_usage_ids")
    return F.broadcast(found) if found.count() <= SENT_IDS else found


def owned_usage_of(usage: DataFrame, subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned usage records with the account, plan and dates of their subscription.

    Records move once: those of a subscription are sorted together, and every comparison between
    them and with their subscription follows that order. Records of heavily used subscriptions
    are dealt out by feature and month. A record comes once for each row that the subscription and its account have;
    ``one_owner`` marks the first of these, ``one_account`` the first for each subscription row, and
    ``one_copy`` the first of several equal records. ``first_in_month`` marks one record of each subscription, feature and month.
    """
    raw_cols = [f.name for f in SCHEMAS["feature_usage"].fields]
    heavy = [x for x in usage.select("subscription_id").freqItems(["subscription_id"], 1 / PARTS).first()[0] or [] if x is not None]
    is_heavy = F.col("subscription_id").isin(heavy)
    usage_month = F.trunc("usage_date", "month")
    # File-order row id, assigned at the scan before any shuffle.
    u = usage.select(F.monotonically_increasing_id().alias("usage_row_id"), *raw_cols)
    u = u.join(_repeated_ids(usage), F.col("usage_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    spread = F.pmod(F.hash("feature_name", usage_month), F.lit(PARTS))
    u = u.withColumn("_part", F.when(is_heavy | F.col("subscription_id").isNull(), spread).otherwise(0)).repartition("subscription_id", "_part")
    u = u.withColumn("usage_month", usage_month)
    month = ["subscription_id", "_part", "feature_name", "usage_month"]
    rest = [c for c in raw_cols if c not in month and c != "usage_date"]
    equal = Window.partitionBy(*month, "usage_date", *rest)
    u = (u.withColumn("one_copy", F.row_number().over(equal.orderBy("usage_row_id")) == 1)
         .withColumn("_rep_n", F.count(F.lit(1)).over(equal))
         .withColumn("first_in_month", F.row_number().over(Window.partitionBy(*month).orderBy("usage_date", *rest, "usage_row_id")) == 1)
         .withColumn("_sdf_n", F.count(F.lit(1)).over(Window.partitionBy(*month, "usage_date"))))
    signups = accounts.select("account_id", F.col("signup_date").alias("owner_signup"), F.lit(True).alias("has_account"),
                              (F.row_number().over(Window.partitionBy("account_id").orderBy("signup_date")) == 1).alias("one_account"))
    parts = F.when(F.col("subscription_id").isin(heavy), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    owners = (subs.select("subscription_id", "account_id", "plan_tier", "start_date", "end_date").join(signups, "account_id", "left")
              .withColumn("_part", F.explode(parts)).withColumn("_has_sub", F.lit(True))
              .withColumn("one_owner", F.row_number().over(Window.partitionBy("subscription_id", "_part").orderBy("start_date")) == 1))
    u = u.join(owners, ["subscription_id", "_part"], "left")
    has_sub = F.col("_has_sub").isNotNull()
    before = has_sub & _false_if_null(F.col("usage_date") < F.col("start_date"))
    after = has_sub & _false_if_null(F.col("end_date").isNotNull() & (F.col("usage_date") > F.col("end_date")))
    negative = _false_if_null((F.col("usage_count") < 0) | (F.col("usage_duration_secs") < 0)
                              | (F.col("error_count") < 0))
    return u.select(
        "usage_row_id", *raw_cols,
        F.col("_repeated_id").isNotNull().alias("dq_duplicate_usage_id"),
        (F.col("_rep_n") > 1).alias("dq_exact_repeat"),
        (F.col("_sdf_n") > 1).alias("dq_same_sub_date_feature"),
        _false_if_null(F.col("usage_count") == 0).alias("dq_zero_usage"),
        negative.alias("dq_negative_value"),
        before.alias("dq_before_subscription_start"),
        after.alias("dq_after_subscription_end"),
        (has_sub & _false_if_null(F.col("usage_date") < F.col("owner_signup"))).alias("dq_before_account_signup"),
        (~has_sub).alias("dq_orphan_subscription"),
        (has_sub & ~before & ~after).alias("is_in_subscription_window"),
        "usage_month",
        "account_id", "plan_tier", "start_date", "end_date", "owner_signup", _false_if_null(F.col("has_account")).alias("has_account"),
        "one_copy", "first_in_month", *[F.coalesce(F.col(c), F.lit(True)).alias(c) for c in ("one_owner", "one_account")],
    )


def clean_feature_usage_of(owned: DataFrame) -> DataFrame:
    """Cleaned usage records without the columns of their owner."""
    return owned.select(*owned.columns[:owned.columns.index("usage_month") + 1])


def clean_support_tickets_of(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    parents = accounts.select("account_id", F.col("signup_date").alias("_signup"), F.lit(True).alias("_has_account"))
    t = tickets.join(parents, "account_id", "left")
    res = F.col("resolution_time_hours").cast("double")
    hours = hours_between(F.col("closed_at"), F.col("submitted_at"))
    mismatch = (F.col("closed_at").isNotNull() & res.isNotNull()
                & (F.abs(hours - res) > F.lit(1e-8) + F.lit(1e-5) * F.abs(res)))
    score = F.col("satisfaction_score")
    return t.select(
        *[F.col(c) for c in tickets.columns],
        _false_if_null(F.col("closed_at") < F.col("submitted_at")).alias("dq_closed_before_submitted"),
        _false_if_null(mismatch).alias("dq_resolution_mismatch"),
        _false_if_null(F.col("first_response_time_minutes") > res * 60).alias("dq_first_response_after_resolution"),
        _false_if_null(score.isNotNull() & ~score.between(1, 5)).alias("dq_satisfaction_out_of_range"),
        score.isNotNull().alias("has_satisfaction_response"),
        _false_if_null(F.to_date("submitted_at") < F.col("_signup")).alias("dq_before_account_signup"),
        F.col("_has_account").isNull().alias("dq_orphan_account"),
        F.trunc(F.to_date("submitted_at"), "month").alias("submitted_month"),
    )


def clean_churn_events_of(events: DataFrame, accounts: DataFrame) -> DataFrame:
    parents = accounts.select("account_id", F.col("signup_date").alias("_signup"), F.lit(True).alias("_has_account"))
    e = first_churn_events(events).join(parents, "account_id", "left")
    fb = F.col("feedback_text")
    return e.select(
        *[F.col(c) for c in events.columns],
        "dq_duplicate_account_date",
        _false_if_null(F.col("churn_date") < F.col("_signup")).alias("dq_before_signup"),
        _false_if_null(F.col("refund_amount_usd") < 0).alias("dq_negative_refund"),
        (fb.isNull() | (fb == "")).alias("dq_missing_feedback"),
        _false_if_null(F.col("preceding_upgrade_flag") & F.col("preceding_downgrade_flag")).alias("dq_both_preceding_flags"),
        F.col("_has_account").isNull().alias("dq_orphan_account"),
        F.trunc("churn_date", "month").alias("churn_month"),
    )


def clean_all(raw: dict[str, DataFrame], snapshot=config.SNAPSHOT, keep_hidden: bool = False,
              tables: list[str] = config.TABLES) -> dict[str, DataFrame]:
    """Cleaned versions of the raw tables named in ``tables`` (hidden CSV text columns optional)."""
    n = {t: normalise(df, t) for t, df in raw.items()}
    v = {t: drop_hidden(df) for t, df in n.items()}
    acc, subs = v["accounts"], v["subscriptions"]
    make = {
        "accounts": lambda: clean_accounts_of(acc, v["churn_events"], snapshot),
        "subscriptions": lambda: clean_subscriptions_of(subs, acc, snapshot),
        "feature_usage": lambda: clean_feature_usage_of(owned_usage_of(v["feature_usage"], subs, acc)),
        "support_tickets": lambda: clean_support_tickets_of(v["support_tickets"], acc),
        "churn_events": lambda: clean_churn_events_of(v["churn_events"], acc),
    }
    out = {name: make[name]() for name in tables}
    if keep_hidden:
        return out, n
    return out


def audit_checks(table: str, cleaned: DataFrame, normalised: DataFrame,
                 snapshot=config.SNAPSHOT) -> DataFrame:
    """One-pass audit of one table: every dq_ flag, null per raw column,
    unparseable and after-snapshot counts for temporal columns."""
    raw_cols = [f.name for f in SCHEMAS[table].fields]
    checks: list[tuple[str, Column]] = []
    limit = F.date_add(lit_date(snapshot), 1)
    hidden = set(normalised.columns)
    for c in raw_cols:
        checks.append((f"null_{c}", F.col(c).isNull()))
    for c in temporal_columns(table):
        raw_text = RAW_TEXT_PREFIX + c
        if raw_text in hidden:
            checks.append((f"unparseable_{c}", F.col(raw_text).isNotNull() & F.col(c).isNull()))
        else:
            checks.append((f"unparseable_{c}", F.lit(False)))
        checks.append((f"after_snapshot_{c}", _false_if_null(F.to_date(F.col(c)) > limit)))
    base = normalised.select(*raw_cols, *[c for c in normalised.columns if c.startswith(RAW_TEXT_PREFIX)])
    counts = base.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count_if(cond).alias(name) for name, cond in checks])
    dq_cols = [c for c in cleaned.columns if c.startswith("dq_")]
    flag_counts = cleaned.agg(*[F.count_if(F.col(c)).alias(c) for c in dq_cols])
    names = dq_cols + [n for n, _ in checks]
    wide = counts.crossJoin(flag_counts)
    long = wide.select("n_rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n_affected")) for n in names
    ])).alias("c"))
    return long.select(
        F.lit(table).alias("table_name"), F.col("c.check_name").alias("check_name"),
        F.col("c.n_affected").alias("n_affected"), F.col("n_rows").cast("long").alias("n_rows"),
        F.round(F.lit(100.0) * F.col("c.n_affected") / F.col("n_rows"), 2).alias("pct_affected"),
    )


def audit_log(cleaned: dict[str, DataFrame], normalised: dict[str, DataFrame], snapshot=config.SNAPSHOT) -> DataFrame:
    parts = [audit_checks(t, cleaned[t], normalised[t], snapshot) for t in config.TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def _cleaned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return clean_all(load_raw(spark, data_dir), tables=[table])[table]


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts with calendar columns and churn-flag reconciliation."""
    return _cleaned(spark, data_dir, "accounts")


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subscriptions with consistency flags, state and duration."""
    return _cleaned(spark, data_dir, "subscriptions")


def clean_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned usage records with row id, duplicate and window flags."""
    return _cleaned(spark, data_dir, "feature_usage")


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tickets with timing and satisfaction checks."""
    return _cleaned(spark, data_dir, "support_tickets")


def clean_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned churn events with duplicate, date, refund and feedback flags."""
    return _cleaned(spark, data_dir, "churn_events")


def quality_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long audit log (affected rows and share for every check of every table) and return it."""
    cleaned, normalised = clean_all(load_raw(spark, data_dir), keep_hidden=True)
    return write_table(spark, audit_log(cleaned, normalised), "log", output_folder(spark, None, "quality_audit_log", data_dir))


def clean_raw_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cleaning run: write five cleaned tables and the audit log, return row counts.

    Each table is written with overwrite, so a rerun replaces it with the same content.
    """
    raw = load_raw(spark, data_dir)
    cleaned, normalised = clean_all(raw, keep_hidden=True)
    root = output_folder(spark, output_dir, "cleaned", data_dir)
    rows = []
    for t in config.TABLES:
        path = f"{root}/{t}"
        cleaned[t].write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        flags = [F.col(c) for c in written.columns if c.startswith("dq_")]
        any_flag = F.greatest(*flags) if len(flags) > 1 else flags[0]
        rows.append(written.agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).cast("long").alias("rows_written"),
            F.count_if(any_flag).cast("long").alias("rows_flagged"),
        ).crossJoin(raw[t].agg(F.count(F.lit(1)).cast("long").alias("rows_read"))))
    audit_log(cleaned, normalised).write.mode("overwrite").parquet(f"{root}/quality_audit_log")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "rows_read", "rows_written", "rows_flagged")


# ---------------------------------------------------------------- constraint-checked load

# Columns allowed to be null in the core tables.
NULLABLE = {"end_date", "satisfaction_score", "feedback_text"}

CORE_KEYS = {
    "accounts": "account_id", "subscriptions": "subscription_id", "feature_usage": "usage_row_id",
    "support_tickets": "ticket_id", "churn_events": "churn_event_id",
}

# (child table, child column, parent table, parent key)
REFERENCES = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
]


def _check_rules(table: str) -> list[tuple[str, Column]]:
    """Row-level rules of a table: (constraint name, violation condition; null means not violated)."""
    rules: list[tuple[str, Column]] = []
    for f in SCHEMAS[table].fields:
        if f.name not in NULLABLE:
            rules.append((f"not_null_{f.name}", F.col(f.name).isNull()))
    for col, values in CANONICAL.get(table, {}).items():
        rules.append((f"domain_{col}", ~F.col(col).isin(values)))
    c = F.col
    extra = {
        "accounts": [("seats_positive", c("seats") <= 0)],
        "subscriptions": [
            ("seats_positive", c("seats") <= 0), ("mrr_non_negative", c("mrr_amount") < 0),
            ("arr_is_12x_mrr", c("arr_amount") != c("mrr_amount") * 12),
            ("churn_flag_matches_end_date", c("churn_flag") != c("end_date").isNotNull()),
            ("end_not_before_start", c("end_date") < c("start_date")),
        ],
        "feature_usage": [
            ("usage_count_non_negative", c("usage_count") < 0),
            ("usage_duration_non_negative", c("usage_duration_secs") < 0),
            ("error_count_non_negative", c("error_count") < 0),
        ],
        "support_tickets": [
            ("closed_not_before_submitted", c("closed_at") < c("submitted_at")),
            ("resolution_positive", c("resolution_time_hours") <= 0),
            ("satisfaction_in_range", ~c("satisfaction_score").between(1, 5)),
        ],
        "churn_events": [("refund_non_negative", c("refund_amount_usd") < 0)],
    }
    return rules + extra[table]


def constraint_flags(table: str, df: DataFrame, parents: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Add one boolean violation column per constraint of the table."""
    key = CORE_KEYS[table]
    names = []

    def marked(rows: DataFrame, col: str, bad: DataFrame, name: str) -> DataFrame:
        """Add whether the row's value in ``col`` is one of the few in ``bad``; stored, so that Spark knows how few they are."""
        found = write_table(df.sparkSession, bad.select(F.col(col).alias("_bad"), F.lit(True).alias("_found")), f"{table}_{name}")
        names.append(name)
        return rows.join(found, F.col(col) == F.col("_bad"), "left").withColumn(f"v_{name}", F.col("_found").isNotNull()).drop("_bad", "_found")

    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    out = marked(df, key, repeated, "primary_key").withColumn("v_primary_key", F.col("v_primary_key") | F.col(key).isNull())
    for child, col, parent, pkey in REFERENCES:
        if child != table:
            continue
        keys = parents[parent].select(F.col(pkey).alias("_pk"))
        orphans = df.select(col).filter(F.col(col).isNotNull()).distinct().join(keys, F.col(col) == F.col("_pk"), "left_anti")
        out = marked(out, col, orphans, f"references_{col}_{parent}")
    for name, cond in _check_rules(table):
        out = out.withColumn(f"v_{name}", F.coalesce(cond, F.lit(False)))
        names.append(name)
    return out, names


def load_core_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check cleaned tables against keys, references and domain rules and write them.

    Parents are written before children.  Every table is written in full; the
    rows of a table that break any constraint are also written under
    ``rejected/<table>``.  Returns violations per (table, constraint).
    """
    cleaned = clean_all(load_raw(spark, data_dir))
    root = output_folder(spark, output_dir, "core", data_dir)
    written: dict[str, DataFrame] = {}
    reports = []
    for t in config.TABLES:
        path = f"{root}/{t}"
        cleaned[t].write.mode("overwrite").parquet(path)
        written[t] = spark.read.parquet(path)
        flagged, names = constraint_flags(t, written[t], written)
        counts = flagged.agg(*[F.count_if(F.col(f"v_{n}")).cast("long").alias(n) for n in names]).collect()[0]
        bad = [n for n in names if counts[n] > 0]
        # Written even when empty, so that a rerun leaves no rows that an earlier one rejected.
        any_bad = F.exists(F.array(F.lit(False), *[F.col(f"v_{n}") for n in bad]), lambda x: x)
        flagged.filter(any_bad).drop(*[f"v_{n}" for n in names]).write.mode("overwrite").parquet(f"{root}/rejected/{t}")
        reports += [(t, n, int(counts[n]), counts[n] == 0) for n in names]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("constraint_name", T.StringType()),
                           T.StructField("violating_rows", T.LongType()), T.StructField("passed", T.BooleanType())])
    return spark.createDataFrame(reports, schema)
