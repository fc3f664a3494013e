"""Tests for the correctness and skew handling of the shared join and row-indexing helpers."""

from pyspark.sql import functions as F

from loamflow.llm.frames import (
    prefiltered_join,
    left_join_lookup,
    with_row_index,
    select_one_per_key,
    create_literal_df,
    uniform,
)
from tests.llm.corpus import to_sorted_tuples
from tests.support import configured, get_physical_plan


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark, either_plan):
    keys = ["a", None, "b"] * 4
    left_df = create_literal_df(
        spark,
        [(n, key, "old") for n, key in enumerate(keys)],
        "n int, k string, v string",
    )
    lookup_df = create_literal_df(
        spark, [("a", 1), (None, 2), ("c", 3)], "k string, v int"
    )
    expected = [(n, key, {"a": 1, None: 2}.get(key)) for n, key in enumerate(keys)]
    assert to_sorted_tuples(
        left_join_lookup(left_df, lookup_df, ["k"], "n")
    ) == to_sorted_tuples(expected)


def test_lookup_spreads_skewed_key_across_partitions(spark, nothing_fits):
    left_df = spark.range(40_000).withColumn(
        "k", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(40_000).select(
        F.col("id").alias("k"), (F.col("id") + 1).alias("v")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join_lookup(left_df, lookup_df, ["k"], "id").filter(
            "v = k + 1"
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1.3 * min(partition_sizes)


def test_prefiltered_join_bitmap_has_no_false_negatives(spark, either_plan):
    texts_df = spark.range(-5000, 5000).select("id", F.lit("kept").alias("word"))
    keys_df = spark.range(-6000, 6000, 7).select(
        F.col("id").cast("int"), F.lit(1).alias("due")
    )
    assert to_sorted_tuples(
        prefiltered_join(texts_df, keys_df, "id")
    ) == to_sorted_tuples((n, "kept", 1) for n in range(-4999, 5000, 7))


def test_select_one_per_key_filters_keys_and_deduplicates_before_shuffle(
    spark, either_plan
):
    docs_df = spark.range(9000).select(
        (F.col("id") % 3).alias("doc_id"), F.lit("kept").alias("rank")
    )
    selected_df = select_one_per_key(docs_df, F.col("doc_id"), spark.range(1, 5))
    assert get_physical_plan(selected_df).count("WindowGroupLimit") == 2
    assert to_sorted_tuples(selected_df) == [(1, "kept"), (2, "kept")]


def test_row_index_is_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = with_row_index(spark.range(1000), F.desc("id"), "place").collect()
    assert sorted(rows) == [(n, 999 - n) for n in range(1000)]


def test_uniform_values_are_evenly_distributed(spark):
    histogram = (
        spark.range(50_000).groupBy(F.floor(uniform("id") * 10)).count().collect()
    )
    assert sorted(bucket for bucket, _ in histogram) == list(range(10))
    assert all(4700 < count < 5300 for _, count in histogram)
