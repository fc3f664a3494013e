"""Aggregate and clamping helpers shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column

# A series with a standard deviation below this threshold is treated as constant.
MIN_STDDEV = 1e-6


def pct_missing(value: ColumnLike) -> Column:
    """Aggregate function: return the percentage of rows where the value is null."""
    return F.try_divide(F.count_if(as_column(value).isNull()) * 100.0, F.count("*"))


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate function: return the Pearson correlation of complete pairs, or null if either series is constant."""
    stddev_x = F.stddev_pop(x)
    stddev_y = F.stddev_pop(y)
    return F.when(
        F.least(stddev_x, stddev_y) >= MIN_STDDEV,
        F.covar_pop(x, y) / (stddev_x * stddev_y),
    )


def root_mean_square(value: ColumnLike) -> Column:
    """Aggregate function: return the root mean square."""
    return F.sqrt(F.avg(as_column(value) ** 2))


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp the value to the range from ``low`` to ``high``, preserving nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
