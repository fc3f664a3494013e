"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A key's shard depends only on the key and the shard count, so there is no hash ring or lookup table to store. When
shards are added, each row either stays in its shard or moves to a new one, and data movement is minimal.
"""

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.llm.frames import left_join_lookup, with_row_index, unique_column_name
from loamflow.sources.folders import publishing, stage

ROWS_PER_TASK = 250_000
# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_MODULUS = Decimal(1 << 64)
_CELLS_PER_PARTITION = 16


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Uses decimals, as the unsigned arithmetic overflows ``bigint``."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def build_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        next_seed = F.pmod(
            seed.cast("decimal(20,0)") * _MULTIPLIER + 1, F.lit(_MODULUS)
        ).cast("decimal(20,0)")
        return F.struct(
            next_seed.alias("seed"),
            shard.cast("int").alias("shard"),
            next_shard.cast("bigint").alias("next"),
        )

    def jump(state: Column, _: Column) -> Column:
        top_bits = F.call_function("div", state["seed"], F.lit(1 << 33))
        next_shard = F.floor((state["next"] + 1) * (float(1 << 31) / (top_bits + 1)))
        return F.when(
            state["next"] < num_shards,
            build_state(state["seed"], state["next"], next_shard),
        ).otherwise(state)

    # A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 2**-64.
    max_jumps = min(num_shards, 32 + 3 * num_shards.bit_length())
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(max_jumps)),
        build_state(key, F.lit(0), F.lit(0)),
        jump,
    )["shard"]


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column of any type. Keys hash as strings, so widening an integer moves no rows."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def _rank_within_buckets(
    df: DataFrame, bucket_col: str, order_cols: list[str], skewed_sizes: dict[int, int]
) -> DataFrame:
    """Add ``slot``, each row's zero-based position within its bucket.

    ``skewed_sizes`` maps skewed buckets, in ascending order, to their row counts. These use a range sort instead of a
    window, which can split even identical rows across partitions once staging has materialized a unique id for each.
    """
    skewed_buckets = list(skewed_sizes)
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(*order_cols)
    )
    ranked = df.filter(~F.col(bucket_col).isin(skewed_buckets)).withColumn(
        "slot", row_number.cast("bigint") - 1
    )
    if not skewed_sizes:
        return ranked
    skewed_rows = stage(
        df.filter(F.col(bucket_col).isin(skewed_buckets)).withColumn(
            "slot", F.monotonically_increasing_id()
        )
    )
    offsets = F.map_from_arrays(
        F.lit(skewed_buckets),
        F.lit(list(accumulate(skewed_sizes.values(), initial=0))[:-1]),
    )
    indexed = with_row_index(
        skewed_rows, F.struct(bucket_col, *order_cols, "slot"), "slot"
    )
    return ranked.union(
        indexed.withColumn(
            "slot",
            F.col("slot") - offsets.cast("map<bigint, bigint>")[F.col(bucket_col)],
        )
    )


def assign_shards(docs: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index in the shard ordered by ``doc_id`` hash.

    No task has to hold an entire shard, even under heavy ``key`` or id skew. Shards are split into buckets (cells) by
    the top bits of that hash, and rows are numbered within their bucket, then offset by the row counts of the preceding
    buckets. A bucket larger than one shuffle partition's share of the rows is split further. ``docs`` is read twice,
    the first time for only ``key`` and ``doc_id``, and a third time if any bucket is skewed.

    A null key is hashed like any other. Rows with the same id get consecutive slots, ordered by a hash of all their
    columns. Text passes through unchanged. ``shard`` and ``slot`` overwrite existing columns of the same name; other
    columns are preserved. Empty input returns no rows.
    """
    order_col, tiebreak_col, bucket_col, offset_col = (
        unique_column_name(docs, name) for name in ("order", "tie", "cell", "before")
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        (_CELLS_PER_PARTITION * num_partitions // max(num_shards, 1)).bit_length(), 1
    )
    bucketed = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            order_col: F.xxhash64(F.lit("slot"), F.col("doc_id").cast("string")),
            tiebreak_col: F.xxhash64(F.to_json(F.struct("*"))),
        }
    ).withColumn(
        bucket_col,
        F.shiftleft(F.col("shard").cast("bigint"), bucket_bits)
        + F.shiftright(order_col, 64 - bucket_bits),
    )

    size = F.col("count")
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    buckets = stage(
        bucketed.groupBy("shard", bucket_col)
        .count()
        .select(bucket_col, size, (running_total - size).alias(offset_col))
    )
    skew_threshold = max(
        (buckets.agg(F.sum(size)).first()[0] or 0) // num_partitions, ROWS_PER_TASK
    )
    skewed_sizes = dict(
        sorted(buckets.filter(size > skew_threshold).select(bucket_col, size).collect())
    )
    ranked = left_join_lookup(
        _rank_within_buckets(
            bucketed, bucket_col, [order_col, tiebreak_col], skewed_sizes
        ),
        buckets.select(bucket_col, offset_col),
        [bucket_col],
        "slot",
    )
    return ranked.withColumn("slot", F.col(offset_col) + F.col("slot")).drop(
        order_col, tiebreak_col, bucket_col, offset_col
    )


def find_reassigned_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their old ``shard`` and new ``grown_shard``."""
    assigned = docs.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned.filter(F.col("shard") != F.col("grown_shard"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    sorted_docs = assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    )
    with publishing(docs.sparkSession, path) as temp_path:
        sorted_docs.write.partitionBy("shard").parquet(temp_path)
