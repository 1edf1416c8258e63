"""Column helpers used across the jobs (all JVM-side expressions)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from subpulse import config


def lit_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def safe_div(num, den) -> Column:
    """num / den as double; null when den is 0 or null (ANSI-safe)."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def share(cond: Column) -> Column:
    """Share of rows where cond is true (null conditions are ignored)."""
    return F.avg(cond.cast("int")).cast("double")


def quarter_label(d: Column) -> Column:
    """'2024Q1' style quarter label of a date."""
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def bool_text(c: Column) -> Column:
    """Booleans as 'true' / 'false' (null stays null)."""
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def wilson_interval(k: Column, n: Column, z: float = config.Z_975) -> tuple[Column, Column]:
    """95 % Wilson score interval of k successes in n trials."""
    n_d = n.cast("double")
    p = F.try_divide(k.cast("double"), n_d)
    denom = F.lit(1.0) + F.lit(z * z) / n_d
    centre = (p + F.lit(z * z) / (F.lit(2.0) * n_d)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n_d + F.lit(z * z) / (F.lit(4.0) * n_d * n_d)) / denom
    valid = n > 0
    return F.when(valid, centre - half), F.when(valid, centre + half)


def cohens_h(p1: Column, p2: Column) -> Column:
    return F.lit(2.0) * F.asin(F.sqrt(p1)) - F.lit(2.0) * F.asin(F.sqrt(p2))


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def band(value: Column, p25: Column, p50: Column, p75: Column,
         labels: list[str] = config.BAND_LABELS) -> Column:
    """Quartile band by thresholds: below p25, below p50, below p75, else top.

    A null value falls to the top band, as a CASE ladder does.
    """
    return (F.when(value < p25, F.lit(labels[0]))
            .when(value < p50, F.lit(labels[1]))
            .when(value < p75, F.lit(labels[2]))
            .otherwise(F.lit(labels[3])))
