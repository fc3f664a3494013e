"""Skew-resistant joins for data dominated by a single site, station or timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import hour_number, hours
from loamflow.operators.moments import ROWS_PER_TASK, find_skewed_groups

SALTS = 32
HUB_SHARES = 1_000
BROADCAST_BYTES = 32 << 20
_AS_OF_BLOCK_HOURS = 12


def _salt(hash_column: str, n_salts: Column | int) -> Column:
    return F.pmod(F.xxhash64(hash_column), F.lit(n_salts))


def _explode_salts(n_salts: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_salts) - 1))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hash_column: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting ``df`` into ``SALTS`` buckets and replicating ``lookup_df`` for each bucket.

    Spark's size estimate ignores the replication, so a merge hint prevents a broadcast join.
    """
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(SALTS)).hint("merge")
    return (
        df.withColumn("_salt", _salt(hash_column, SALTS))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(sizes_df: DataFrame, key: str, size: str, n_rows: int) -> list:
    """Return the keys whose ``size`` is too large for one task.

    Each holds more than ``1 / HUB_SHARES`` of all rows, so the collected list is small.
    """
    threshold = max(n_rows // HUB_SHARES, ROWS_PER_TASK)
    return [
        row[key]
        for row in sizes_df.filter(F.col(size) > threshold).select(key).collect()
    ]


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hash_column: str, hot_keys: list
) -> DataFrame:
    """Left-join on ``key``, salting only ``hot_keys`` so that only their ``lookup_df`` rows are replicated."""
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    n_salts = F.when(F.col(key).isin(hot_keys), HUB_SHARES).otherwise(1)
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(n_salts)).hint("merge")
    return (
        df.withColumn("_salt", _salt(hash_column, n_salts))
        .join(replicated_df, [key, "_salt"], "left")
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within ``BROADCAST_BYTES``.

    The size is measured because neither file sizes nor Spark's estimates give an upper bound.
    """
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def join_lookup(
    readings: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join raw readings to a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return readings.join(F.broadcast(lookup_df), key, how)
    return salted_join(readings, lookup_df, key, "seq", how)


def _salt_skewed_keys(
    readings: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, splitting readings and replicating lookup rows for skewed keys only."""
    skewed_groups = find_skewed_groups(readings.dropna(subset=keys), keys)
    if skewed_groups is None:
        return readings.withColumn("_salt", F.lit(0)), lookup_df.withColumn(
            "_salt", F.lit(0)
        )
    n_salts = F.coalesce("n_tasks", F.lit(1))
    salted_df = readings.join(skewed_groups, keys, "left").withColumn(
        "_salt", _salt("seq", n_salts)
    )
    replicated_df = lookup_df.join(skewed_groups, keys, "left").withColumn(
        "_salt", _explode_salts(n_salts)
    )
    return salted_df.drop("n_tasks"), replicated_df.drop("n_tasks")


def adaptive_salted_join(
    readings: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join like ``join_lookup``, but salt only skewed keys, for lookup tables too large to replicate in full.

    Streaming DataFrames are not supported.
    """
    if fits_broadcast(lookup_df):
        return readings.join(F.broadcast(lookup_df), keys)
    salted_df, replicated_df = _salt_skewed_keys(readings, lookup_df, keys)
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def as_of_join(
    readings: DataFrame, states: DataFrame, key: str, tolerance_hours: float
) -> DataFrame:
    """Add ``state``: the key's latest ``states`` row at or before each reading's ``ts``, within the tolerance.

    ``states`` must have one row per key and ``ts``. Both sides are unioned and sorted in time blocks, and each
    state is replicated to every block within its tolerance. Skewed blocks are salted by ``seq``, and
    readings with a null key or ``ts`` are distributed evenly.
    """

    def time_block(ts: Column) -> Column:
        return F.floor(hour_number(ts) / _AS_OF_BLOCK_HOURS)

    ts = F.col("ts")
    tolerance = hours(tolerance_hours)
    block_keys = [key, "_block"]
    is_matchable = F.col(key).isNotNull() & ts.isNotNull()
    covered_blocks = F.explode(F.sequence(time_block(ts), time_block(ts + tolerance)))
    state_rows = states.select(
        key,
        "ts",
        F.struct(*states.drop(key).columns).alias("state"),
        covered_blocks.alias("_block"),
    )
    reading_rows, state_rows = _salt_skewed_keys(
        readings.withColumn("_block", time_block(ts)), state_rows, block_keys
    )
    # States have a null seq, so they sort before readings with the same timestamp.
    running_window = (
        Window.partitionBy(*block_keys, "_salt")
        .orderBy("ts", "seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        reading_rows.withColumn(
            "_salt", F.when(is_matchable, F.col("_salt")).otherwise(F.col("seq"))
        )
        .unionByName(state_rows, allowMissingColumns=True)
        .withColumn("state", F.last("state", ignorenulls=True).over(running_window))
        .filter(F.col("seq").isNotNull())
        .select(
            *readings.columns,
            F.when(ts - F.col("state.ts") <= tolerance, F.col("state")).alias("state"),
        )
    )
