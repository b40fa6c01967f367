"""Guarded arithmetic and the board's display text.

Divisions by null or zero give null instead of raising (ANSI mode) or
producing infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_price(price: Column | str) -> Column:
    """A price takes part in fits and boards when it is neither null nor NaN."""
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero."""
    return F.when(den != 0, num / den)


def pct_change(actual: Column | str, previous: Column | str) -> Column:
    """(actual - previous) / previous * 100."""
    a, p = _col(actual), _col(previous)
    return safe_div(a - p, p) * 100


def prediction_error(actual: Column | str, predicted: Column | str) -> Column:
    """Signed error relative to the prediction: (actual - predicted) / predicted * 100."""
    a, p = _col(actual), _col(predicted)
    return safe_div(a - p, p) * 100


def format_percent(x: Column | str) -> Column:
    """Two-decimal percent text: '-' when x < 0, |x| rounded half up, then '%'.

    ``-0.001`` gives ``-0.00%``; null gives ``N/A%``.
    """
    v = _col(x)
    k_int = F.floor(F.abs(v) * 100 + F.lit(0.5)).cast("decimal(38,0)")
    cents = F.lpad((k_int - F.floor(k_int / 100) * 100).cast("bigint").cast("string"), 2, "0")
    whole = F.floor(k_int / 100).cast("decimal(38,0)").cast("string")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit("N/A%")).otherwise(F.concat(sign, whole, F.lit("."), cents, F.lit("%")))


def or_na(x: Column | str) -> Column:
    """'N/A' where a forecast is missing, else null (the number is shown as is)."""
    return F.when(_col(x).isNull(), F.lit("N/A"))


def direction(pct: Column | str) -> Column:
    """'negative' when the unrounded change is below zero, else 'positive'."""
    return F.when(_col(pct) < 0, F.lit("negative")).otherwise(F.lit("positive"))
