"""Tests that larger inputs produce more partitions rather than larger ones, without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from loamflow import parallel
from loamflow.operators import audit, downloads, moments, probes, weather
from loamflow.plans.catalog import jobs, get_reference_sql
from loamflow.schemas import STATION_MEASURES
from tests.support import assert_same_rows, get_physical_plan, run_sql

N_READINGS = 40_000
ROWS_PER_TASK = 1_000


@pytest.fixture
def readings(spark, monkeypatch):
    """Return ten-minute readings from 1,000 sensors, totalling 40 times the target partition size."""
    monkeypatch.setattr(parallel, "ROWS_PER_PARTITION", ROWS_PER_TASK)
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 100)
    return spark.range(N_READINGS).selectExpr(
        "id AS seq",
        "concat('WS-', id % 1000) AS sensor",
        "TIMESTAMP_NTZ '2025-03-01' + (id DIV 1000) * INTERVAL 10 MINUTE AS ts",
        *[f"double(id % 7 + 1) AS {measure}" for measure in ("vwc1", "vwc2", "lux")],
    )


def assert_partitioned_by_size(df, node_pattern: str) -> None:
    """Assert that each matching plan node reads from a shuffle with at least one partition per ROWS_PER_TASK rows."""
    upstream_nodes = re.findall(
        rf"{node_pattern}(?=(?s:.*?)(Exchange .*|Range .*))", get_physical_plan(df)
    )
    assert upstream_nodes
    for node in upstream_nodes:
        partition_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", node)
        assert (
            partition_match and int(partition_match[1]) >= N_READINGS // ROWS_PER_TASK
        ), node


@pytest.mark.parametrize("rows_per_task", [199, 25])
@pytest.mark.parametrize(
    "name",
    [
        "merge_downloads",
        "stuck_probes",
        "chart_envelope",
        "delivery_quality",
        "sample_intervals",
        "ten_minute_weather",
    ],
)
def test_jobs_match_reference_sql_with_small_partitions(
    spark, awkward_dir, name, rows_per_task, monkeypatch
):
    monkeypatch.setattr(parallel, "ROWS_PER_PARTITION", 300)
    monkeypatch.setattr(moments, "ROWS_PER_TASK", rows_per_task)
    job = jobs()[name]
    assert_same_rows(
        job(spark, awkward_dir), run_sql(get_reference_sql(job), awkward_dir)
    )


def test_resolve_conflicts_partitions_by_size_with_single_shuffle(readings):
    resolved_df = downloads.resolve_conflicts(
        downloads.to_candidates(readings, primary=True)
    )
    assert_partitioned_by_size(resolved_df, "partial_max_by")
    assert get_physical_plan(resolved_df).count("Exchange ") == 1


def test_heavily_duplicated_key_is_spread_across_partitions(readings):
    def count_total_and_largest_partition(df, keys):
        counts_df = (
            df.withColumn("task", F.spark_partition_id()).groupBy(*keys, "task").count()
        )
        return counts_df.groupBy(*keys).agg(
            F.sum("count").alias("copies"), F.max("count").alias("share")
        )

    duplicates_df = readings.repartition(4, "seq").withColumns(
        {"sensor": F.substring("sensor", 1, 2), "ts": F.to_date("ts")}
    )
    [row] = moments.aggregate_in_partitions(
        duplicates_df, "sensor", "ts", count_total_and_largest_partition
    ).collect()
    assert row.copies == N_READINGS
    assert row.share < N_READINGS / 3


def test_stuck_probes_sorts_within_sized_partitions_without_extra_shuffle(readings):
    stuck_df = probes.stuck_probes(readings)
    assert_partitioned_by_size(stuck_df, "AS (?:_rival|repeats)#")
    assert get_physical_plan(stuck_df).count("Exchange ") == 2


def test_chart_envelope_sorts_sized_partitions_instead_of_input_splits(readings):
    envelope_df = probes.chart_envelope(readings)
    assert_partitioned_by_size(envelope_df, "partial_min_by")
    assert get_physical_plan(envelope_df).count("Exchange ") == 1


def test_duplicate_and_late_reading_detection_partitions_by_size(readings):
    report_df = audit.delivery_quality(readings)
    assert_partitioned_by_size(
        report_df, r"HashAggregate\(keys=\[sensor#\d+, (?:ts|block)#"
    )
    assert_partitioned_by_size(report_df, "AS _?clock#")


def test_clean_weather_partitions_short_bins_by_size(spark, readings):
    measure_cols = [F.col("lux").alias(measure) for measure in STATION_MEASURES]
    station_readings_df = readings.select(
        "seq", "ts", (F.col("seq") % 1000).alias("station_id"), *measure_cols
    )
    sites_df = spark.range(500).selectExpr(
        "id AS site_id", "id AS preferred_station", "id + 500 AS fallback_station"
    )
    combined_df = weather.clean_weather(station_readings_df, sites_df, "10 minutes")
    assert_partitioned_by_size(combined_df, r"HashAggregate\(keys=\[site_id")
    assert combined_df.count() == N_READINGS // 2
