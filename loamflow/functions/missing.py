"""Normalize the missing-value markers used by field instruments to SQL null.

Spark orders NaN above every other number, ``coalesce`` does not skip it, and it propagates through ``avg``.
Every measure therefore passes through one of these functions before it is compared or aggregated.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column

# Sentinel that weather stations write for a missing value.
SENTINEL = -9999.0


def null_double() -> Column:
    """Return a null literal of type double."""
    return F.lit(None).cast("double")


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, null_double())


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def null_if_equal(value: ColumnLike, sentinel: float) -> Column:
    """Replace values equal to ``sentinel`` with null."""
    value = as_column(value)
    return F.when(value != sentinel, value)


def null_if_out_of_range(value: ColumnLike, low: float, high: float) -> Column:
    """Replace values outside the inclusive range from ``low`` to ``high`` with null."""
    value = as_column(value)
    return F.when(value.between(low, high), value)


def plausible_vwc(value: ColumnLike) -> Column:
    """Replace volumetric water content outside (0, 100] percent with null. A failed probe reads exactly 0."""
    value = as_column(value)
    return F.when((value > 0) & (value <= 100), value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Return whether all conditions are true, treating null as false."""
    return F.coalesce(reduce(and_, conditions), F.lit(False))
