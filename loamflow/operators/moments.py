"""Deduplicate readings by key and timestamp, in blocks small enough for a single task to sort.

A block is normally one day of one key, which requires a single shuffle. Skewed days, caused by a faulty
logger or heavy duplication, are pre-aggregated and then split into blocks of bounded size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamflow.functions.clock import UTC
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.ordered import add_sorted_blocks
from loamflow.operators.timegrid import add_local_date
from loamflow.parallel import repartition_by_row_count
from loamflow.sources.folders import stage

ROWS_PER_TASK = 250_000

_COUNTED_PER_TASK = 100
_FEW_GROUPS = 1_000
_BLOCKS_PER_DAY = 2**40


def _estimate_sizes(
    readings: DataFrame, keys: Sequence[str]
) -> tuple[int, DataFrame | None]:
    """Return the estimated row count and the skewed groups, as described in ``find_skewed_groups``.

    Sizes are estimated from a small sample. They only affect partitioning, never the results.
    """
    sample_weight = max(ROWS_PER_TASK // _COUNTED_PER_TASK, 1)
    sizes_df = (
        readings.select(*keys)
        .sample(fraction=1 / sample_weight, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(
            (F.grouping_id() > 0).alias("is_total"),
            (F.count("*") * sample_weight).alias("n_rows"),
        )
        .withColumn("n_tasks", F.ceil(F.col("n_rows") / ROWS_PER_TASK))
        .filter(F.col("is_total") | (F.col("n_tasks") > 1))
    )
    skewed_groups = sizes_df.filter(~F.col("is_total")).select(*keys, "n_tasks")
    # Collect the total and the skewed groups in one scan. Rescan to stage the groups only if there are too many.
    collected_sizes = (
        sizes_df.orderBy(F.desc("is_total")).limit(_FEW_GROUPS + 2).toArrow()
    )
    n_rows = sum(collected_sizes["n_rows"][:1].to_pylist())
    collected_groups = collected_sizes.select(skewed_groups.columns)[1:]
    if len(collected_groups) > _FEW_GROUPS:
        return n_rows, stage(skewed_groups)
    return n_rows, (
        readings.sparkSession.createDataFrame(collected_groups, skewed_groups.schema)
        if len(collected_groups)
        else None
    )


def find_skewed_groups(readings: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the groups estimated to exceed ``ROWS_PER_TASK`` rows with the ``n_tasks`` each needs, or None."""
    return _estimate_sizes(readings, keys)[1]


def _filter_to_groups(
    readings: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the readings in ``groups``, pushing down a filter on the first key when there are few groups."""
    key_values = [row[0] for row in groups.select(keys[0]).head(_FEW_GROUPS + 1)]
    filtered_df = (
        readings.filter(F.col(keys[0]).isin(*set(key_values)))
        if len(key_values) <= _FEW_GROUPS
        else readings
    )
    return filtered_df.join(groups, list(keys), "left_semi")


def aggregate_in_partitions(
    df: DataFrame,
    key: str,
    time: str,
    aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate many small groups by ``key`` and ``time``. ``aggregate_fn`` must group by the columns it is given.

    Map-side aggregation saves little for such groups, and holds a whole input split in memory or spills it. Rows are
    therefore repartitioned by key and day, then aggregated in bounded tasks. Only skewed days are aggregated map-side.

    If ``df`` is expensive to compute, pass a cheaper ``sized_like`` table with at least as many rows per key and day.
    """
    key_day_hash = F.hash(key, F.to_date(time))
    group_keys = [key, time, "_day"]
    df = df.withColumn("_day", key_day_hash)
    n_rows, skewed_days = _estimate_sizes(
        df if sized_like is None else sized_like.withColumn("_day", key_day_hash),
        ["_day"],
    )
    unskewed_df = (
        df if skewed_days is None else df.join(skewed_days, "_day", "left_anti")
    )
    aggregated_df = aggregate_fn(
        repartition_by_row_count(unskewed_df, n_rows, "_day"), group_keys
    )
    if skewed_days is not None:
        aggregated_df = aggregated_df.unionByName(
            aggregate_fn(_filter_to_groups(df, skewed_days, ["_day"]), group_keys)
        )
    return aggregated_df.drop("_day")


def deduplicate_readings(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    keep_first: bool = False,
) -> DataFrame:
    """Return one row per key and ``ts``, keeping the last values to arrive, or the first if ``keep_first`` is set.

    Duplicates are combined map-side, before the shuffle.
    """
    agg_fn = F.min_by if keep_first else F.max_by
    return (
        drop_unidentified_readings(readings, keys)
        .groupBy(*keys, "ts")
        .agg(*[agg_fn(name, "seq").alias(name) for name in columns])
    )


def block_window(*keys: str) -> WindowSpec:
    """Return a time-ordered window over each block from ``deduplicate_into_blocks``. It needs no extra shuffle."""
    return Window.partitionBy(*keys, "block").orderBy("ts")


def _estimate_and_add_day_blocks(
    dated_df: DataFrame,
    keys: Sequence[str],
    reduce_skewed: Callable[[DataFrame], DataFrame],
) -> tuple[int, DataFrame]:
    """Return the estimated row count and the readings with ``block`` added, as described in ``add_day_blocks``."""
    day_keys = [*keys, "date"]
    day_offset = F.unix_date("date").cast("bigint") * _BLOCKS_PER_DAY
    blocked_df = dated_df.withColumn("block", day_offset)
    n_rows, skewed_days = _estimate_sizes(dated_df, day_keys)
    if skewed_days is None:
        return n_rows, blocked_df
    skewed_df = reduce_skewed(_filter_to_groups(dated_df, skewed_days, day_keys))
    split_df = add_sorted_blocks(skewed_df, [*keys, "ts", "seq"]).withColumn(
        "block", day_offset + F.col("block")
    )
    return n_rows, blocked_df.join(skewed_days, day_keys, "left_anti").unionByName(
        split_df
    )


def add_day_blocks(
    dated_df: DataFrame,
    keys: Sequence[str],
    reduce_skewed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a ``block`` ID that increases with ``ts`` and ``seq``: one per ``date``, or several for a skewed date.

    Blocks are bounded in size. ``reduce_skewed`` is applied to the readings of skewed days before they are sorted.
    """
    return _estimate_and_add_day_blocks(dated_df, keys, reduce_skewed)[1]


def deduplicate_into_blocks(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    keep_first: bool = False,
    tz: str | Column = UTC,
) -> DataFrame:
    """Deduplicate like ``deduplicate_readings``, add the ``date`` in ``tz``, and partition by key and ``block``.

    Block IDs increase with time, and a block never spans two dates. Larger inputs get more partitions, not larger ones.
    """
    day_keys = [*keys, "date"]
    dated_df = add_local_date(drop_unidentified_readings(readings, keys), tz).select(
        *day_keys, "ts", "seq", *columns
    )
    n_rows, blocked_df = _estimate_and_add_day_blocks(
        dated_df,
        keys,
        lambda df: deduplicate_readings(df, day_keys, ["seq", *columns], keep_first),
    )
    blocked_df = repartition_by_row_count(blocked_df, n_rows, *keys, "block")
    adjacent_ts = F.lead("ts", -1 if keep_first else 1).over(
        block_window(*keys).orderBy("ts", "seq")
    )
    return (
        blocked_df.withColumn("_rival", adjacent_ts)
        .filter(~F.col("_rival").eqNullSafe(F.col("ts")))
        .drop("_rival")
    )
