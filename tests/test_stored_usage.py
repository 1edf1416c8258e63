"""Steps that keep what is shuffled and written in proportion to the tables."""

import datetime as dt

from pyspark.sql import functions as F
from subpulse.plans.cleaning import clean_all, constraint_flags
from subpulse.plans.mart import usage_by_account_feature
from subpulse.plans.runner import stored_inputs
from subpulse.sources.tables import SCHEMAS, store_usage, tables_from


def made_up_tables(spark):
    """A few usage records, one of them repeated and one without a subscription; the other tables hold one empty row."""
    frames = {name: spark.createDataFrame([(None,) * len(schema)], schema) for name, schema in SCHEMAS.items()}
    day = dt.date(2024, 5, 1)
    rows = [("u1", "s1", day, "feature_1", 3, 60, 0, False)] * 3 + [("u2", "s1", day, "feature_2", 1, None, 0, True), ("u3", None, day, "feature_1", 2, 5, 1, False)]
    return frames | {"feature_usage": spark.createDataFrame(rows, SCHEMAS["feature_usage"])}


def test_stored_usage_holds_repeats_once_and_every_record(spark):
    t = tables_from(made_up_tables(spark))
    stored = store_usage(spark, t)
    for name, rows in (("usage", 3), ("feature_usage", 5)):
        old, new = (getattr(x, name) for x in (t, stored))
        assert new.columns == old.columns and new.count() == rows and new.exceptAll(old).count() == old.exceptAll(new).count() == 0
    assert "Exchange" not in stored.usage._jdf.queryExecution().executedPlan().toString()


def test_constraints_are_checked_without_shuffling_whole_rows(spark):
    usage = made_up_tables(spark)["feature_usage"].withColumn("usage_row_id", F.when(F.col("usage_id") != "u3", F.substring("usage_id", 2, 1).cast("long")))
    parents = {"subscriptions": spark.createDataFrame([("s2",)], "subscription_id string")}
    flagged, names = constraint_flags("feature_usage", usage, parents)
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    found = {(r.usage_id, r.v_primary_key, r.v_references_subscription_id_subscriptions) for r in flagged.collect()}
    assert found == {("u1", True, True), ("u2", False, True), ("u3", True, False)} and names[:2] == ["primary_key", "references_subscription_id_subscriptions"]
    assert flagged.count() == 5


def test_a_whole_run_sums_usage_by_account_once(spark, tmp_path):
    day, blank = dt.date(2024, 5, 1), {name: dict.fromkeys(schema.names) for name, schema in SCHEMAS.items()}
    rows = made_up_tables(spark) | {
        "accounts": spark.createDataFrame([tuple((blank["accounts"] | {"account_id": "a1", "signup_date": day, "churn_flag": False}).values())], SCHEMAS["accounts"]),
        "subscriptions": spark.createDataFrame([tuple((blank["subscriptions"] | {"subscription_id": "s1", "account_id": "a1", "start_date": day, "is_trial": False}).values())],
                                               SCHEMAS["subscriptions"])}
    for name, df in rows.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    t, mart = stored_inputs(spark, str(tmp_path), f"{tmp_path}/out")
    summed = usage_by_account_feature(t)
    assert "Exchange" not in summed._jdf.queryExecution().executedPlan().toString()
    assert {(r.account_id, r.events, r.usage_count) for r in summed.collect()} == {("a1", 1, 3), ("a1", 1, 1)}
    assert [(r.account_id, r.total_usage_count) for r in mart.collect()] == [("a1", 4)]


def owned_tables(spark):
    """Made-up usage of three subscriptions, one unknown and one without an id; a subscription and an account come twice."""
    def table(name, *rows):
        return spark.createDataFrame([tuple((dict.fromkeys(SCHEMAS[name].names) | r).values()) for r in rows], SCHEMAS[name])

    day = dt.date(2024, 5, 1)
    accounts = [dict(account_id=a, signup_date=day + dt.timedelta(days=n), churn_flag=False, industry=i) for n, (a, i) in enumerate([("a1", "FinTech"), ("a2", "EdTech"), ("a2", "EdTech")])]
    subs = [dict(subscription_id=s, account_id=a, start_date=day, is_trial=False, plan_tier=p, end_date=e)
            for s, a, p, e in [("s1", "a1", "Pro", None), ("s2", "a1", "Basic", day), ("s3", "a2", "Pro", None), ("s3", "a2", "Pro", day)]]
    records = [(f"u{n % 50}", ["s1", "s1", "s2", "s3", "s9", None][n % 6], day + dt.timedelta(days=n % 40 - 5), f"feature_{n % 4}", n % 3, None if n % 7 == 0 else n, n % 2, n % 5 == 0) for n in range(60)]
    return {"accounts": table("accounts", *accounts), "subscriptions": table("subscriptions", *subs), "support_tickets": table("support_tickets", {}),
            "churn_events": table("churn_events", {}), "feature_usage": spark.createDataFrame(records + records[:9], SCHEMAS["feature_usage"])}


def test_cleaning_moves_usage_records_once(spark):
    cleaned = clean_all(owned_tables(spark))["feature_usage"]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(subscription_id") <= 2 and "hashpartitioning(usage_id" not in plan
    rows = cleaned.collect()
    # A subscription row and its account's two rows give each record of s3 four times.
    assert len(rows) == 69 + 3 * sum(r[1] == "s3" for r in owned_tables(spark)["feature_usage"].collect())
    ids = {r.usage_id for r in rows if r.dq_duplicate_usage_id}
    assert ids == {f"u{n}" for n in range(10)} and {r.usage_id for r in rows if r.dq_exact_repeat} == {f"u{n}" for n in range(9)}
