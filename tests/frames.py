"""Helpers to compare result frames in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns), columns


def duck_rows(pdf: pd.DataFrame, columns):
    recs = pdf.astype(object).where(pd.notna(pdf), None).to_dict("records")
    return rows_of(recs, columns)


def assert_same(a: list[tuple], b: list[tuple], columns, rel=1e-9, abs_=1e-9):
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or (x is None and y is None), f"{c}: {x} vs {y}\n{ra}\n{rb}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x} vs {y}\n{ra}\n{rb}"
            else:
                if isinstance(x, dt.datetime) and isinstance(y, dt.date) and not isinstance(y, dt.datetime):
                    x = x.date()
                if isinstance(y, dt.datetime) and isinstance(x, dt.date) and not isinstance(x, dt.datetime):
                    y = y.date()
                assert x == y, f"{c}: {x!r} vs {y!r}\n{ra}\n{rb}"
