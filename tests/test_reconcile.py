"""The keyed reconciliation operator and the sort-based percentile it checks against."""

import datetime
import math
import random

import pytest

from subpulse.operators.reconcile import reconcile
from subpulse.plans.reconciliation import sorted_percentiles


def test_reconcile_reports_each_kind_of_disagreement(spark):
    schema = "month date, feature string, n long, v double, plan string"
    day = [datetime.date(2024, m, 1) for m in range(1, 7)]
    left = spark.createDataFrame([(day[0], "a", 10, 1.0, "x"), (day[1], None, 5, None, "x"), (day[2], "c", 7, 2.0, "x"),
                                  (day[3], "left", 1, 1.0, "x"), (day[4], "twice", 1, 1.0, "x"), (day[4], "twice", 1, 1.0, "x")], schema)
    right = spark.createDataFrame([(day[0], "a", 10, 1.0 + 1e-9, "x"), (day[1], None, 5, None, "x"), (day[2], "c", 9, None, "y"),
                                   (day[4], "twice", 1, 1.0, "x"), (day[5], "right", 1, 1.0, "x")], schema)
    r = reconcile("demo", left, right, ["month", "feature"], ["n", "v", "plan"]).first()
    assert (r.check, r.keys_on_both_sides, r.keys_only_left, r.keys_only_right, r.repeated_keys) == ("demo", 4, 1, 1, 1)
    assert (r.differences, r.largest_gap, r.agrees) == (3, math.inf, False)


def test_reconcile_agrees_within_tolerance(spark):
    a = spark.createDataFrame([("k1", 1.0), ("k2", None)], "k string, v double")
    b = spark.createDataFrame([("k1", 1.0 + 1e-8), ("k2", None)], "k string, v double")
    r = reconcile("ok", a, b, ["k"], ["v"]).first()
    assert r.agrees and r.keys_on_both_sides == 2 and r.largest_gap == pytest.approx(1e-8)


def test_sorted_percentiles_match_sorting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, float(rng.randint(0, 9)), rng.random()]))
            for _ in range(800)] + [("solo", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: r for r in sorted_percentiles(df, "v", [0.0, 0.3, 0.5, 1.0], ["a", "b", "c", "d"], ["g"]).collect()}
    for g in ["a", "b", None, "solo"]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for p, n in zip([0.0, 0.3, 0.5, 1.0], "abcd"):
            pos = (len(vals) - 1) * p
            lo = math.floor(pos)
            hi = min(lo + 1, len(vals) - 1)
            exp = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert got[g][n] == pytest.approx(exp, abs=1e-12)
