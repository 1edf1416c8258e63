"""The stored history of a table that is delivered whole again and again."""

import datetime as dt

import pytest

from subpulse.operators.history import StoredHistory

SCHEMA = "k string, v int, note string"
DAYS = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
DELIVERIES = [
    [("a", 1, None), ("b", 1, "x"), (None, 5, "null key")],
    [("a", 2, None), ("b", 1, "x"), ("b", 1, "x"), (None, 5, "null key"), ("c", 1, "")],  # b comes twice
    [("a", 2, None), ("b", 1, None)],                                                     # c and the null key are gone
    [("a", 1, None), ("b", 1, None), ("c", 1, "")],
]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_every_delivery_can_be_read_again(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path), ["k"], SCHEMA)
    assert history.read().collect() == []
    for day, rows in zip(DAYS, DELIVERIES):
        history.merge(frame(spark, rows), day)
        before = as_set(history.read())
        history.merge(frame(spark, rows), day)
        assert as_set(history.read()) == before
    for day, rows in zip(DAYS, DELIVERIES):
        assert as_set(history.as_of(day)) == set(rows)
    a, b, c, d = DAYS
    assert as_set(history.read()) == {
        ("a", 1, None, a, b), ("a", 2, None, b, d), ("a", 1, None, d, None), ("b", 1, "x", a, c), ("b", 1, None, c, None),
        (None, 5, "null key", a, c), ("c", 1, "", b, c), ("c", 1, "", d, None)}

    # An old delivery may come again, but not with other content.
    history.merge(frame(spark, DELIVERIES[1]), DAYS[1])
    assert len(as_set(history.read())) == 8
    with pytest.raises(ValueError, match="2024-02-01"):
        history.merge(frame(spark, DELIVERIES[0]), DAYS[1])


def test_a_delivery_without_rows_closes_everything(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path), ["k"], SCHEMA)
    history.merge(frame(spark, [("a", 1, None)]), DAYS[0])
    history.merge(frame(spark, []), DAYS[1])
    history.merge(frame(spark, [("a", 1, None)]), DAYS[2])
    assert as_set(history.read()) == {("a", 1, None, DAYS[0], DAYS[1]), ("a", 1, None, DAYS[2], None)}
