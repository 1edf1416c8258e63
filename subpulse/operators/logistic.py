"""Logistic regression by maximum likelihood, with standard errors, as a few aggregations.

Each Newton step is one aggregation of the likelihood, its gradient and the information
matrix over all rows; the driver only solves a system with one unknown per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 35
# Information matrices whose eigenvalues differ more than this count as singular.
SINGULAR = 1e-11


@dataclass
class Fit:
    """Coefficients (the intercept first) and their standard errors."""

    coefficients: np.ndarray
    errors: np.ndarray


def _moments(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean and deviation of each column, and a bound on the length of a standardised row."""
    row = df.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns], *[F.max(c) for c in columns], *[F.min(c) for c in columns]).first()
    if row[0] is None:
        return np.zeros(len(columns)), np.zeros(len(columns)), 0.0
    mean, deviation, largest, smallest = np.array(row, float).reshape(4, -1)
    deviation = np.where(largest > smallest, deviation, 0.0)
    farthest = np.maximum(largest - mean, mean - smallest) / np.where(deviation > 0, deviation, 1)
    return mean, deviation, math.sqrt(1 + float((farthest ** 2).sum()))


def _evaluate(df: DataFrame, label: str, terms: list[Column], at: np.ndarray) -> tuple[bool, float, np.ndarray, np.ndarray]:
    """Whether the coefficients put every row on its label's side, their log-likelihood, its gradient and the information matrix, from one pass."""
    k = len(terms)
    score = sum((F.lit(float(b)) * x for b, x in zip(at, terms)), F.lit(0.0))
    rows = df.select(F.col(label).cast("double").alias("y"), score.alias("s"), *[x.alias(f"x{i}") for i, x in enumerate(terms)])
    tail = F.exp(-F.abs("s"))
    p = F.when(F.col("s") >= 0, 1 / (1 + tail)).otherwise(tail / (1 + tail))
    rows = rows.select("*", (F.col("y") - p).alias("r"), (tail / ((1 + tail) * (1 + tail))).alias("w"))
    likelihood = F.col("y") * F.col("s") - F.greatest("s", F.lit(0.0)) - F.log1p(tail)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = np.array(rows.agg(F.min((2 * F.col("y") - 1) * F.col("s")), F.sum(likelihood), *[F.sum(F.col("r") * F.col(f"x{i}")) for i in range(k)],
                              *[F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first(), float)
    information = np.zeros((k, k))
    for (i, j), value in zip(pairs, found[2 + k:]):
        information[i, j] = information[j, i] = value
    return found[0] > 0, found[1], found[2:2 + k], information


def fit_logistic(df: DataFrame, label: str, columns: Sequence[str]) -> Fit | None:
    """The coefficients that maximise the likelihood of ``label`` (boolean), or None if there is no single maximum.

    There is none if a column never varies or depends on others, if all labels are equal,
    or if some combination of columns separates them; the likelihood then grows for ever.
    Near a point whose Newton step is short against the curvature there, a maximum must
    lie (the derivative of the curvature is bounded by the longest row times the curvature).
    With separated labels the two shrink alike, so no point ever passes this test.

    Rows must have no nulls. They are read once for each step, so give a stored table.
    """
    mean, deviation, longest = _moments(df, columns)
    if not deviation.all():
        return None
    terms = [F.lit(1.0), *[(F.col(c) - F.lit(float(m))) / F.lit(float(d)) for c, m, d in zip(columns, mean, deviation)]]
    at, step = np.zeros(len(terms)), np.zeros(len(terms))
    best, proven = -math.inf, False
    for _ in range(MOST_STEPS):
        separated, value, gradient, information = _evaluate(df, label, terms, at + step)
        if separated:
            return None
        if value < best - 1e-9 * abs(best):
            step = step / 2
            continue
        at, best = at + step, max(value, best)
        curvature = np.linalg.eigvalsh(information)
        if curvature[0] <= SINGULAR * max(curvature[-1], len(terms) * 1e-300) or curvature[-1] < 1e-9:
            return None
        step = np.linalg.solve(information, gradient)
        decrement = math.sqrt(max(float(gradient @ step), 0.0))
        proven = proven or longest * decrement / math.sqrt(curvature[0]) <= 0.5
        if proven and np.abs(step).max() < 1e-9:
            break
    else:
        return None
    # Back from standardised columns to the given ones.
    back = np.diag([1.0, *(1 / deviation)])
    back[0, 1:] = -mean / deviation
    return Fit(back @ (at + step), np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T)))
