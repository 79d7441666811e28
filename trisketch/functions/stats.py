"""Small exact statistics over a fixed number of values.

The estimators take medians over ``R`` runs or ``D`` sketch rows, both small
parameters, so the values are gathered into one array per group and the median
is read off the sorted array.  This is exact for integers, unlike a median
computed in floating point, and needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def median_of_sorted(sorted_values: Column, n: int, integral: bool = True) -> Column:
    """Median of an array of exactly ``n`` values sorted ascending.

    For odd ``n`` the middle value; for even ``n`` the mean of the middle two,
    truncated toward zero when ``integral`` (values of either sign) or floored
    (non-negative decimals).
    """
    if n < 1:
        raise ValueError("a median needs at least one value")
    if n % 2 == 1:
        return F.element_at(sorted_values, n // 2 + 1)
    lo = F.element_at(sorted_values, n // 2)
    hi = F.element_at(sorted_values, n // 2 + 1)
    if integral:
        return _half_toward_zero((lo + hi).cast("bigint"))
    return F.floor((lo + hi) / 2)


def _half_toward_zero(total: Column) -> Column:
    """``total / 2`` truncated toward zero, exactly in BIGINT arithmetic.

    ``total % 2`` keeps the sign of ``total``, so ``total - total % 2`` is even
    and an arithmetic shift halves it exactly.
    """
    return F.shiftright(total - total % 2, 1)


def median_of(values: Column, n: int, integral: bool = True) -> Column:
    """Median of an array of exactly ``n`` values."""
    return median_of_sorted(F.array_sort(values), n, integral)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
