"""Forecast error measures as aggregate column expressions (use inside ``agg``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_error(actual: Column | str, predicted: Column | str) -> Column:
    d = _c(actual) - _c(predicted)
    return d * d


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Root mean squared error over all rows, zero actuals included."""
    return F.sqrt(F.avg(squared_error(actual, predicted)))


def mape(actual: Column | str, predicted: Column | str, mask_zero: bool = True) -> Column:
    """100 x mean absolute relative error.

    Masked: rows with a zero actual leave both the sum and the count; NULL when
    every actual is zero. Unmasked: a zero actual against a non-zero
    prediction is an infinite term (so the mean is infinite) and 0/0 is
    skipped; NULL when no term is kept.
    """
    a, p = _c(actual), _c(predicted)
    rel = F.abs(F.try_divide(a - p, a))
    if not mask_zero:
        rel = F.when((a == 0) & (p != 0), F.lit(float("inf"))).otherwise(rel)
    return F.lit(100.0) * F.avg(rel)
