"""CSV extracts read back unchanged, and stored runs compared key by key."""

import datetime as dt
import math

from subpulse.plans.stored_runs import compare_runs, store_run
from subpulse.sources.sinks import read_csv, write_csv

# Made-up texts that are hard to keep in CSV.
HARD = ['a "quoted" word', "comma, and; semicolon", "two\nlines", "dos\r\nlines", " padded ", 'ends with "', "back\\slash\\", '\\"', "é 中 😀", "'single'", "#no comment", "-", "null", '"', '""']


def test_hard_texts_read_back_unchanged(spark, tmp_path):
    rows = [(i, text, dt.date(2024, 1, 2), i % 2 == 0) for i, text in enumerate(HARD)] + [(99, None, None, None)]
    df = spark.createDataFrame(rows, "i int, text string, day date, flag boolean")
    write_csv(df, str(tmp_path / "x.csv"))
    write_csv(df, str(tmp_path / "x.csv"))  # a rerun replaces the files
    back = read_csv(spark, str(tmp_path / "x.csv"))
    assert back.count() == len(rows)
    assert {r.i: (r.text, r.day, r.flag) for r in back.collect()} == {
        **{str(i): (text, "2024-01-02", str(i % 2 == 0).lower()) for i, text in enumerate(HARD)}, "99": (None, None, None)}
    header = next((tmp_path / "x.csv").glob("part-*")).read_text().splitlines()[0]
    assert header == "i,text,day,flag"


def test_stored_runs_are_compared_by_key(spark, tmp_path):
    schema = "k string, n long, v double, t string"
    rows = {"old": [("a", 1, 1.0, "x"), ("b", 2, None, "x"), (None, 3, 3.0, None), ("gone", 1, 1.0, "x")],
            "new": [("a", 1, 1.0 + 1e-9, "x"), ("b", 5, None, "y"), (None, 3, 3.0, None)]}
    for run, found in rows.items():
        store_run({"figures": spark.createDataFrame(found, schema), "with_null": spark.createDataFrame([("a", 1 if run == "old" else None)], "k string, n long")}, f"{tmp_path}/{run}")
    keys = {"figures": ["k"], "with_null": ["k"]}
    expected = [("figures", 3, 1, 2, 3.0, False), ("with_null", 1, 0, 1, math.inf, False)]
    for a, b in (("old", "new"), ("new", "old")):
        assert [tuple(r) for r in compare_runs(spark, f"{tmp_path}/{a}", f"{tmp_path}/{b}", keys).collect()] == expected
    assert [tuple(r) for r in compare_runs(spark, f"{tmp_path}/old", f"{tmp_path}/old", keys).collect()] == [("figures", 4, 0, 0, 0.0, True), ("with_null", 1, 0, 0, 0.0, True)]

    # A run may also be kept as extracts.
    for name in keys:
        write_csv(spark.read.parquet(f"{tmp_path}/old/{name}"), f"{tmp_path}/extracts/{name}.csv")
    for a, b in (("extracts", "old"), ("old", "extracts")):
        assert all(r.passed for r in compare_runs(spark, f"{tmp_path}/{a}", f"{tmp_path}/{b}", keys).collect())
