"""The distributed exact percentile against a brute-force sort."""

import math
import random

import pytest
from pyspark.sql import functions as F

from subpulse.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.975, 1.0]
NAMES = [f"p{i}" for i in range(len(PROBS))]


def _brute(values, p):
    values = sorted(values)
    pos = (len(values) - 1) * p
    lo = math.floor(pos)
    hi = min(lo + 1, len(values) - 1)
    frac = pos - lo
    return values[lo] if frac == 0 else (1 - frac) * values[lo] + frac * values[hi]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for _ in range(3000):
        g = rng.choice(["a", "b", None, "c"])
        v = rng.choice([None, float(rng.randint(0, 50)), rng.random() * 100])
        out.append((g, v, rng.randint(0, 3)))
    out.append(("solo", 7.0, 1))
    out.append(("only_nulls", None, 2))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 64])
@pytest.mark.parametrize("weighted", [False, True])
def test_grouped_percentiles_match_sorting(spark, rows, buckets, weighted):
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = {r["g"]: r for r in exact_percentiles(df, "v", PROBS, NAMES, group=["g"],
                                                weight="w" if weighted else None, buckets=buckets).collect()}
    assert "only_nulls" not in got
    for g in ["a", "b", None, "c", "solo"]:
        values = [v for gg, v, w in rows if gg == g and v is not None for _ in range(w if weighted else 1)]
        for p, n in zip(PROBS, NAMES):
            assert got[g][n] == pytest.approx(_brute(values, p), abs=1e-9)


def test_whole_table_matches_spark_percentile(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = exact_percentiles(df, "v", PROBS, NAMES, buckets=4).collect()[0]
    ref = df.agg(*[F.percentile("v", p).alias(n) for p, n in zip(PROBS, NAMES)]).collect()[0]
    for n in NAMES:
        assert got[n] == pytest.approx(ref[n], abs=1e-9)


def test_heavy_duplicates_in_one_group(spark):
    rows = [("hot", 5.0)] * 2000 + [("hot", float(i)) for i in range(10)] + [("cold", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "v", [0.001, 0.5], ["lo", "mid"], group=["g"]).collect()}
    values = sorted(v for g, v in rows if g == "hot")
    assert got["hot"]["lo"] == pytest.approx(_brute(values, 0.001))
    assert got["hot"]["mid"] == 5.0
    assert got["cold"]["mid"] == 1.0


def test_cumulative_below_matches_brute_force(spark, rows):
    from subpulse.operators.quantiles import cumulative_below

    df = spark.createDataFrame(rows, "g string, v double, w int").filter("v is not null")
    hist = df.groupBy("g", "v").agg(F.sum("w").alias("s"), F.count(F.lit(1)).alias("n"))
    for buckets in (1, 5):
        got = cumulative_below(hist, ["g"], "v", ["s", "n"], buckets).collect()
        assert len(got) == hist.count()
        for r in got:
            same = [(v, w) for g, v, w in rows if g == r["g"] and v is not None and v < r["v"]]
            assert r["below_s"] == sum(w for _, w in same)
            assert r["below_n"] == len(same)
