"""The account-month panel by hand, and the logistic fit against a direct solution."""

import datetime as dt

import numpy as np
import pytest

from fixtures import D, account, event, make_tables, sub, ticket, usage
from subpulse.operators.logistic import fit_logistic
from subpulse.plans.hazard import TERMS, account_month_panel_of, hazard_model_of


def test_panel_shows_only_the_past(spark):
    repeated = usage("U1", "S1", D(2024, 1, 20), "feature_1", count=3, errors=1)
    t = make_tables(
        spark, [account("A", signup=D(2024, 1, 15)), account("B", signup=D(2024, 11, 30)), account("late", signup=D(2025, 1, 1))],
        [sub("S1", "A", D(2024, 1, 15), D(2024, 2, 29), seats=1), sub("S2", "A", D(2024, 1, 15), seats=1)],
        [repeated, repeated, usage("U2", "S2", D(2024, 1, 31), " FEATURE_1 ", count=4), usage("U3", "S1", D(2024, 2, 1), "feature_2", count=5),
         usage("U4", "S1", D(2024, 1, 14), "feature_9"), usage("U5", "unknown", D(2024, 1, 20))],
        [ticket("T1", "A", dt.datetime(2024, 1, 15, 0)), ticket("T2", "A", dt.datetime(2024, 1, 14, 23))],
        [event("E1", "A", D(2024, 3, 3)), event("E0", "A", D(2024, 1, 14)), event("E2", "A", D(2024, 5, 1)), event("E3", "B", D(2025, 1, 1))])
    found = sorted(tuple(r) for r in account_month_panel_of(t).collect())
    assert found == [
        ("A", D(2024, 1, 1), 0, 0, 0, 0, 0, 0, False), ("A", D(2024, 2, 1), 1, 7, 1, 1, 1, 98, False), ("A", D(2024, 3, 1), 2, 5, 1, 0, 0, 49, True),
        ("B", D(2024, 11, 1), 0, 0, 0, 0, 0, 0, False), ("B", D(2024, 12, 1), 1, 0, 0, 0, 0, 0, False)]


def direct_solution(x, y):
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def frame(spark, x, y):
    return spark.createDataFrame([(bool(b), *map(float, a)) for a, b in zip(x, y)], "y boolean, a double, b double").cache()


def test_fit_matches_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2)) * [1, 100] + [0, 5000]
    y = rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] - (x[:, 1] - 5000) / 50 - 2)))
    fit = fit_logistic(frame(spark, x, y), "y", ["a", "b"])
    coefficients, errors = direct_solution((x - [0, 5000]) / [1, 100], y)
    scaled = fit.coefficients * [1, 1, 100]
    scaled[0] += fit.coefficients[2] * 5000
    assert scaled == pytest.approx(coefficients, rel=1e-6) and fit.errors[1:] * [1, 100] == pytest.approx(errors[1:], rel=1e-6)


@pytest.mark.parametrize("case", ["separated", "partly separated", "one label", "dependent columns", "constant column", "no rows"])
def test_no_single_maximum(spark, case):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2))
    y = rng.random(200) < 0.3
    if case == "separated":
        y = x.sum(1) > 0
    elif case == "partly separated":
        x[:, 1] = y & (np.arange(200) < 100)
    elif case == "one label":
        y[:] = False
    elif case == "dependent columns":
        x[:, 1] = 3 - 2 * x[:, 0]
    elif case == "constant column":
        x[:, 1] = 7
    else:
        x, y = x[:0], y[:0]
    assert fit_logistic(frame(spark, x, y), "y", ["a", "b"]) is None


def test_model_without_a_maximum_reports_every_term(spark):
    panel = spark.createDataFrame([("A", 1, 0, 0, 0, 0, 0, False)] * 3, "account_id string, months_since_signup int, usage_count long, "
                                  "distinct_features long, errors long, tickets long, mrr long, churned boolean")
    assert [tuple(r) for r in hazard_model_of(panel).collect()] == [(term, None, None, None) for term in TERMS]
