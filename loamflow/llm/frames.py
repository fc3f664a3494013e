"""Skew-tolerant join and row-indexing helpers for DataFrames."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamflow.operators.joins import fits_broadcast
from loamflow.sources.folders import stage

SALT_BUCKETS = 2000
_BITMAP_FILTER_WORDS = 1 << 20
_PARTITION_SHIFT = 33


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``content_cols``, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def anti_join_by_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is not in the single-column DataFrame ``excluded_keys``.

    The documents are not shuffled if ``excluded_keys`` is small enough to broadcast, and are shuffled once otherwise.
    """
    key_col = unique_column_name(docs, "unwanted")
    excluded_keys = stage(excluded_keys.toDF(key_col))
    return docs.join(
        excluded_keys.hint("broadcast" if fits_broadcast(excluded_keys) else "merge"),
        key == F.col(key_col),
        "anti",
    )


def prefiltered_join(wide_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join wide rows to a staged lookup table with one row per integer ``key``, minimizing the shuffle.

    If the lookup table is too large to broadcast, a fixed-size bitmap filter of its keys is broadcast instead, which
    drops most non-matching rows before the shuffle.
    """
    if fits_broadcast(lookup_df):
        return wide_df.join(F.broadcast(lookup_df), key)
    word_col = unique_column_name(wide_df, "word")
    bits_col = unique_column_name(wide_df, "bits")
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    filtered = wide_df.join(
        bitmap,
        (word_index == F.col(word_col)) & (F.col(bits_col).bitwiseAND(bit_mask) != 0),
    ).drop(word_col, bits_col)
    return filtered.join(lookup_df.hint("shuffle_hash"), key)


def select_one_per_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one document per ``key`` in the single-column ``keys_df``, chosen by a hash of all its columns.

    ``prefiltered_join`` drops documents with other keys, and each task emits only its top-ranked row per key.
    """
    key_col, hash_col, rank_col = (
        unique_column_name(docs, name) for name in ("wanted", "short", "rank")
    )
    keys_df = stage(keys_df.toDF(key_col).withColumn(hash_col, F.xxhash64(key_col)))
    hashed = docs.withColumns(
        {rank_col: F.xxhash64(F.to_json(F.struct("*"))), hash_col: F.xxhash64(key)}
    )
    matched = prefiltered_join(hashed, keys_df, hash_col).where(key == F.col(key_col))
    ranked = matched.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.where(F.col(rank_col) == 1).drop(key_col, hash_col, rank_col)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, using a null-safe comparison.

    Lookup columns replace columns of the same name in ``df``. The lookup table is broadcast if it is small enough.
    Otherwise, skewed keys are salted by ``salt_by`` into buckets of about ``1 / SALT_BUCKETS`` of the rows each;
    fewer than ``SALT_BUCKETS`` keys can need salting.
    Both sides are read more than once, so stage them if they are expensive to compute.
    """
    key_col, salt_col, n_salts_col = (
        unique_column_name(df, name) for name in ("_key", "_salt", "_salts")
    )
    value_cols = lookup_df.drop(*keys).columns
    can_broadcast = fits_broadcast(lookup_df)
    df = df.withColumn(key_col, F.struct(*keys))
    lookup_df = lookup_df.select(F.struct(*keys).alias(key_col), *value_cols)
    if can_broadcast:
        return (
            df.drop(*value_cols)
            .join(F.broadcast(lookup_df), key_col, "left")
            .drop(key_col)
        )

    rows_per_bucket = max(df.count() // SALT_BUCKETS, 1)
    salt_counts = df.groupBy(F.xxhash64(key_col).alias(salt_col)).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias(n_salts_col)
    )
    skewed_keys = F.broadcast(stage(salt_counts.where(F.col(n_salts_col) > 2)))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined = side_df.withColumn(salt_col, F.xxhash64(key_col)).join(
            skewed_keys, salt_col, "left"
        )
        return joined.withColumn(n_salts_col, F.coalesce(n_salts_col, F.lit(1)))

    salted = (
        with_salt_count(df)
        .withColumn(salt_col, F.pmod(F.xxhash64(salt_by), n_salts_col))
        .drop(n_salts_col, *value_cols)
    )
    replicated = (
        with_salt_count(lookup_df)
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.col(n_salts_col) - 1)))
        .drop(n_salts_col)
    )
    return salted.join(replicated.hint("merge"), [key_col, salt_col], "left").drop(
        key_col, salt_col
    )


def with_row_index(df: DataFrame, order_by: Column, index_col: str) -> DataFrame:
    """Add a zero-based row index in the given order. Only one count per partition is collected to the driver."""
    ordered = stage(
        df.orderBy(order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _PARTITION_SHIFT).cast("int")
    local_index = F.col(index_col) % (1 << _PARTITION_SHIFT)
    counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    return ordered.withColumn(
        index_col,
        F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
        + local_index,
    )


def uniform(*cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``cols``, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
