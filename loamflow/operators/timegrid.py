"""Assign dates and time bins to readings, and order daily series."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE, UTC, bin_start, local_date
from loamflow.functions.parsing import parse_utc_time


def parse_timestamps(df: DataFrame, column: str = "time_text") -> DataFrame:
    """Add ``ts`` by parsing an ISO-8601 UTC string column. Unparseable values become null."""
    return df.withColumn("ts", parse_utc_time(column))


def add_local_date(readings: DataFrame, tz: str | Column = LOCAL_ZONE) -> DataFrame:
    """Add ``date``, the calendar date of ``ts`` in the time zone ``tz``."""
    return readings.withColumn("date", local_date("ts", tz))


def add_utc_date(readings: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of ``ts``."""
    return add_local_date(readings, UTC)


def add_time_bin(readings: DataFrame, step: str = "24 hours") -> DataFrame:
    """Add ``bin_start`` by flooring ``ts`` to ``step``. Readings with a null timestamp are dropped."""
    return readings.withColumn("bin_start", bin_start("ts", step))


def collect_distinct_dates(df: DataFrame) -> set[date]:
    """Eagerly collect the distinct non-null dates for scan pruning. The result is small, with one value per day."""
    return {row.date for row in df.select("date").dropna().distinct().collect()}


def date_range_predicate(dates: Collection[date]) -> Column:
    """Build a predicate on ``ts`` with one range per month, covering that month's first to last date in ``dates``.

    Unlike a filter on the derived date, range predicates are pushed down to the Parquet reader for data skipping.
    """

    def build_range_filter(days: list[date]) -> Column:
        start, end = (
            F.lit(str(day)).cast("timestamp_ntz")
            for day in (days[0], days[-1] + timedelta(days=1))
        )
        return (F.col("ts") >= start) & (F.col("ts") < end)

    dates_by_month = groupby(sorted(dates), lambda day: day.replace(day=1))
    return reduce(
        or_,
        [build_range_filter(list(days)) for _, days in dates_by_month],
        F.lit(False),
    )


def date_span_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_date``, ``last_date`` and ``n_days`` (rows with a non-null date)."""
    return [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_days"),
    ]


def compute_series_span(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the date range and day count of each series, including days whose values are all null."""
    return daily.groupBy(*keys).agg(*date_span_aggregates())


def add_missing_dates(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of null values for each date missing between the first and last date of each series."""
    next_date = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    value_columns = [
        column for column in daily.columns if column not in (*keys, "date")
    ]
    return (
        daily.withColumn(
            "_absent", F.coalesce(F.datediff(next_date, "date") - 1, F.lit(0))
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_absent")))
        .select(
            *keys,
            F.date_add("date", "_offset").alias("date"),
            *[
                F.when(F.col("_offset") == 0, F.col(column)).alias(column)
                for column in value_columns
            ],
        )
    )


def row_index(
    daily: DataFrame, keys: Sequence[str], order_by: str = "date"
) -> DataFrame:
    """Add ``row_index``, the zero-based row number within each daily series."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return daily.withColumn("row_index", row_number.cast("bigint") - 1)


def sort_series(
    series: DataFrame, keys: Sequence[str], time_column: str = "date"
) -> DataFrame:
    """Sort by key and time, with nulls last."""
    return series.orderBy(
        *[F.asc_nulls_last(column) for column in (*keys, time_column)]
    )


def take_first_days(
    daily: DataFrame, keys: Sequence[str], n_days: int = 6
) -> DataFrame:
    """Return the earliest ``n_days`` rows of each daily series."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    return (
        daily.withColumn("_number", row_number)
        .filter(F.col("_number") <= n_days)
        .drop("_number")
    )
