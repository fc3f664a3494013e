"""Tests that skew-handling operators match their naive equivalents and distribute rows evenly."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loamflow.operators import joins, moments, ordered
from loamflow.plans.catalog import jobs, get_reference_sql
from loamflow.sources.tables import InputTables
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    configured,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def readings(spark, awkward_dir):
    return InputTables(spark, awkward_dir).sensor_readings.dropna(subset=["sensor"])


@pytest.mark.parametrize(
    "cut",
    [ordered.with_arrival_blocks, lambda df: ordered.add_sorted_blocks(df, ["seq"])],
)
def test_blockwise_running_aggregates_match_single_window(readings, cut, monkeypatch):
    monkeypatch.setattr(ordered, "SORTED_BLOCK_BITS", 6)
    monkeypatch.setattr(ordered, "ARRIVALS_PER_BLOCK", 64)
    blocked_df = cut(readings)
    assert blocked_df.select("block").distinct().count() > 4
    aggregates = {
        "clock": ordered.running_max("ts"),
        "position": ordered.total(F.lit(1)),
    }
    window = (
        Window.partitionBy("sensor")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordered.add_running_aggregates(
            blocked_df, aggregates, ["sensor"], ["seq"]
        ).select("seq", *aggregates),
        readings.select(
            "seq",
            F.max("ts").over(window).alias("clock"),
            F.count("*").over(window).alias("position"),
        ),
    )


@pytest.mark.parametrize(
    "seq", ["id", "shiftleft(id, 21)", "IF(id % 1000 = 1, shiftleft(id, 44), -id)"]
)
def test_arrival_block_size_and_count_are_bounded_despite_seq_gaps(
    spark, seq, monkeypatch
):
    monkeypatch.setattr(ordered, "ARRIVALS_PER_BLOCK", 1_000)
    blocks = ordered.with_arrival_blocks(
        spark.range(200_000).selectExpr(f"{seq} AS seq")
    ).groupBy("block")
    _, sizes, min_seqs, max_seqs = zip(
        *sorted(blocks.agg(F.count("*"), F.min("seq"), F.max("seq")).collect()),
        strict=True,
    )
    assert max(sizes) < 10_000
    assert len(sizes) < 300
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_seqs, min_seqs[1:])
    )


def test_sorted_blocks_are_bounded_for_duplicate_readings(spark):
    duplicates_df = spark.range(200_000).select(
        F.col("id").alias("seq"), F.lit("WS-a").alias("sensor"), F.lit(0).alias("ts")
    )
    sizes_df = (
        ordered.add_sorted_blocks(duplicates_df, ["sensor", "ts", "seq"])
        .groupBy("block")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 2**ordered.SORTED_BLOCK_BITS


def test_deduplicated_blocks_are_bounded_for_skewed_day_with_many_duplicates(spark):
    skewed_df = spark.range(900_000).selectExpr(
        "id AS seq",
        "'WS-a' AS sensor",
        "TIMESTAMP_NTZ '2025-03-01' + least(id, 400000) * INTERVAL 1 MICROSECOND AS ts",
    )
    blocks = (
        moments.deduplicate_into_blocks(skewed_df, ["sensor"])
        .groupBy("block")
        .agg(F.count("*"), F.max("seq"))
        .collect()
    )
    _, sizes, max_seqs = zip(*blocks, strict=True)
    assert (sum(sizes), max(max_seqs)) == (400_001, 899_999)
    assert max(sizes) <= 2**ordered.SORTED_BLOCK_BITS


def test_exact_median_handles_odd_even_and_undersized_groups(spark):
    rows = [
        ("odd", 9.0),
        ("odd", 1.0),
        ("odd", None),
        ("odd", 2.0),
        ("few", 1.0),
        ("none", None),
    ]
    df = spark.createDataFrame(
        rows + [("even", value) for value in (4.0, 1.0, 2.0, 9.0)],
        "key string, x double",
    )
    medians_df = ordered.add_exact_median(
        df, F.col("x"), ["key"], "median", min_values=2
    )
    assert_rows(
        medians_df.drop("x").distinct(),
        [("even", 3), ("few", None), ("none", None), ("odd", 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, awkward_dir, readings, how, monkeypatch
):
    lookup_df = InputTables(spark, awkward_dir).sensors
    broadcast_df = joins.join_lookup(readings, lookup_df, "sensor", how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    salted_df = joins.join_lookup(readings, lookup_df, "sensor", how)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)


@pytest.mark.parametrize("rows_per_task", [10**6, 10])
@pytest.mark.parametrize(
    "name",
    [
        "sensor_outages",
        "rain_event_response",
        "readings_with_weather",
        "stream_station_merge",
    ],
)
def test_jobs_match_reference_sql_above_broadcast_threshold(
    spark, awkward_dir, name, rows_per_task, monkeypatch
):
    monkeypatch.setattr(moments, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    job = jobs()[name]
    assert_same_rows(
        job(spark, awkward_dir), run_sql(get_reference_sql(job), awkward_dir)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000).select(
        F.col("id").alias("seq"), (F.col("id") * 0).alias("key")
    )
    joined_df = joins.salted_join(skewed_df, spark.range(1).toDF("key"), "key", "seq")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 4_000
    assert max(sizes) < 1_200


def test_skew_join_salts_only_hot_keys_and_balances_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    counts_df = df.groupBy("key").count()
    hot_keys = joins.find_hot_keys(counts_df, "key", "count", 40_000)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.skew_join(df, counts_df, "key", "id", hot_keys).filter(
            "count = IF(key = 0, 20000, 1)"
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (hot_keys, sum(sizes)) == ([0], 40_000)
    assert max(sizes) < 1.3 * min(sizes)


@pytest.mark.parametrize(("tolerance", "rows_per_task"), [(1, 10**6), (1, 7), (30, 7)])
def test_as_of_join_matches_brute_force_search(
    spark, tolerance, rows_per_task, monkeypatch
):
    monkeypatch.setattr(moments, "ROWS_PER_TASK", rows_per_task)
    rng = Random(3)

    def random_ts():
        return at("03-01") + timedelta(minutes=30 * rng.randrange(200))

    states = sorted({(rng.choice([1, 2]), random_ts()) for _ in range(60)})
    events = [
        (n, rng.choice([1, 2, 3, None]), rng.choice([random_ts(), states[9][1], None]))
        for n in range(900)
    ]
    joined_df = joins.as_of_join(
        spark.createDataFrame(events, "seq bigint, key int, ts timestamp_ntz"),
        spark.createDataFrame(states, "key int, ts timestamp_ntz"),
        "key",
        tolerance,
    )

    def find_latest_state_ts(key, ts):
        matches = [
            state_ts
            for state_key, state_ts in states
            if state_key == key
            and ts
            and ts - timedelta(hours=tolerance) <= state_ts <= ts
        ]
        return max(matches, default=None)

    assert_rows(
        joined_df.select("seq", "state.ts"),
        [(seq, find_latest_state_ts(key, ts)) for seq, key, ts in events],
    )
