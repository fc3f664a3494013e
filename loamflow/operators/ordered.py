"""Running aggregates over raw readings, without shuffling all rows of a key to one task.

Each row has a ``block`` ID that increases with the sort order. One window runs within each block, a second
runs over one summary row per block, and their results are combined.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike
from loamflow.parallel import repartition_by_row_count
from loamflow.sources.folders import stage

ARRIVALS_PER_BLOCK = 1 << 17
MAX_ARRIVAL_BLOCKS = 1 << 18
SORTED_BLOCK_BITS = 16


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``: ``aggregate`` reduces rows, and ``combine`` merges two nullable results."""

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    combine: Callable[[str, str], Column]


def running_max(value: ColumnLike) -> RunningAggregate:
    """Return a running maximum whose initial value is null."""
    return RunningAggregate(value, F.max, F.greatest)


def total(value: ColumnLike) -> RunningAggregate:
    """Return a running sum whose initial value is 0."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def with_arrival_blocks(readings: DataFrame) -> DataFrame:
    """Add ``block`` IDs in ``seq`` order, with about ``ARRIVALS_PER_BLOCK`` rows each however sparse ``seq`` is.

    Block boundaries are sampled by hashing ``seq``, and their number is capped at ``MAX_ARRIVAL_BLOCKS``.
    """
    seq_hash = F.xxhash64("seq")
    sampled_df = (
        readings.select("seq")
        .filter(seq_hash % ARRIVALS_PER_BLOCK == 0)
        .orderBy(seq_hash)
        .limit(MAX_ARRIVAL_BLOCKS)
    )
    boundaries = sorted(row.seq for row in sampled_df.collect())
    boundary_array = F.from_json(F.lit(str(boundaries)), "array<bigint>")

    def binary_search_step(block: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, block + step - 1) <= F.col("seq"), block + step
        ).otherwise(block)

    step_sizes = [
        1 << bit for bit in reversed(range(max(len(boundaries).bit_length(), 1)))
    ]
    # Coalesce makes block non-nullable. Otherwise, a join would repeat the binary search in its null filter.
    return readings.withColumn(
        "block",
        F.coalesce(
            F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step), F.lit(0)
        ),
    )


def add_sorted_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by``, which must be unique, and add ``block`` IDs of up to 2**SORTED_BLOCK_BITS rows each.

    A sort's partitioning is nondeterministic, so the result is staged to keep the block IDs stable.
    """
    block = F.shiftright(F.monotonically_increasing_id(), SORTED_BLOCK_BITS)
    return stage(df.orderBy(*order_by).withColumn("block", block))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_aggregates(
    df: DataFrame,
    values: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[str],
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each entry in ``values``, aggregated over the key's preceding rows, excluding the current row.

    ``initial`` holds the keys and a starting value for each aggregate, representing rows that precede ``df``.
    """
    block_keys, n_rows = [*keys, "block"], df.count()
    df = repartition_by_row_count(df, n_rows, *block_keys)
    # Including the sort columns makes the summary and row branches read the same columns, so they reuse one shuffle.
    min_sort_keys = {f"_first_{column}": F.min(column) for column in order_by}
    aggregate_exprs = {
        name: spec.aggregate(spec.value) for name, spec in values.items()
    }
    combine_exprs = {
        name: spec.combine(name, f"_{name}") for name, spec in values.items()
    }
    preceding_blocks = _preceding_rows_window(keys, ["block", *min_sort_keys])
    preceding_rows = _preceding_rows_window(block_keys, order_by)

    block_summaries = df.groupBy(*block_keys).agg(
        *[
            value.alias(name)
            for name, value in (aggregate_exprs | min_sort_keys).items()
        ]
    )
    prefix_exprs = {
        f"_{name}": spec.aggregate(name).over(preceding_blocks)
        for name, spec in values.items()
    }
    block_prefixes = (
        repartition_by_row_count(block_summaries, n_rows, *keys)
        .withColumns(prefix_exprs)
        .drop(*values, *min_sort_keys)
    )
    if initial is not None:
        seeded_df = block_prefixes.join(initial, list(keys), "left")
        block_prefixes = seeded_df.withColumns(
            {f"_{name}": value for name, value in combine_exprs.items()}
        ).drop(*values)

    within_block_df = df.withColumns(
        {name: value.over(preceding_rows) for name, value in aggregate_exprs.items()}
    )
    return (
        within_block_df.join(block_prefixes, block_keys)
        .withColumns(combine_exprs)
        .drop(*prefix_exprs)
    )


def add_run_ids(
    df: DataFrame, continues_run: Column, window: WindowSpec, output_column: str = "run"
) -> DataFrame:
    """Add a run ID that increments over ``window`` on each row where ``continues_run`` is false or null."""
    return df.withColumn(
        output_column, ~F.coalesce(continues_run, F.lit(False))
    ).withColumn(
        output_column,
        F.count_if(output_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def add_exact_median(
    df: DataFrame,
    value: Column,
    keys: Sequence[str],
    output_column: str,
    min_values: int = 1,
) -> DataFrame:
    """Add the exact median of ``value`` per group, or null if the group has fewer than ``min_values`` values.

    The median is selected by rank from a sort that can spill to disk, whereas ``F.median`` holds the group in memory.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_value"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = (F.abs(F.col("_rank") - (F.col("_count") + 1) / 2) < 1) & (
        F.col("_count") >= min_values
    )
    return (
        df.withColumn("_value", value)
        .withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "_count": F.count("_value").over(group_window),
            }
        )
        .withColumn(
            output_column,
            F.avg(F.when(is_median_row, F.col("_value"))).over(group_window),
        )
        .drop("_value", "_rank", "_count")
    )
