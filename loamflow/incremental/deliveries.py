"""Helpers that split a growing table into successive batches of bounded size for incremental loading."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 14


def filter_after_seq(readings: DataFrame, last_seq: int | None) -> DataFrame:
    """Return the readings whose ``seq`` is greater than ``last_seq``, or all readings if it is None."""
    return readings if last_seq is None else readings.filter(F.col("seq") > last_seq)


def split_by_range(df: DataFrame, column: str, num_splits: int) -> dict[int, DataFrame]:
    """Split into at most ``num_splits`` equal-width ranges of an integer column, keyed by ascending upper bound."""
    if num_splits < 1:
        raise ValueError("there must be at least one batch")
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return {}
    boundaries = sorted(
        {low + (high + 1 - low) * i // num_splits for i in range(num_splits + 1)}
    )
    return {
        stop - 1: df.filter(F.col(column).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    }


def find_median_value(df: DataFrame, column: str) -> int:
    """Return a cutoff for a unique integer column such that half of the rows, rounded down, are at or below it.

    To avoid a sort, each pass builds a histogram with a bounded number of buckets and narrows the search to one.
    """
    row_count, low, high = df.agg(F.count("*"), F.min(column), F.max(column)).first()
    target_rank = row_count // 2
    while low != high:
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        buckets = (
            df.filter(F.col(column).between(low, high))
            .groupBy(F.shiftright(column, shift))
            .agg(F.count("*"), F.min(column), F.max(column))
        )
        for _, bucket_count, bucket_min, bucket_max in sorted(buckets.collect()):
            if target_rank < bucket_count:
                low, high = bucket_min, bucket_max
                break
            target_rank -= bucket_count
    return low - 1 if row_count else -(2**63)
