"""Tests that incremental outputs match a full recompute after every batch, including replays and failed commits."""

import shutil
from contextlib import contextmanager
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamflow.incremental.archive import ReadingArchive
from loamflow.incremental.deliveries import (
    filter_after_seq,
    find_median_value,
    split_by_range,
)
from loamflow.incremental.forcing import IncrementalForcing
from loamflow.incremental.gapfill import IncrementalGapFill
from loamflow.incremental.radiation import IncrementalRadiation
from loamflow.operators.gapfill import gap_fill_sensors
from loamflow.operators.timegrid import date_range_predicate
from loamflow.plans import stored
from loamflow.plans.catalog import jobs, get_reference_sql
from loamflow.plans.deployment import Deployment
from loamflow.plans.product_run import ProductRun
from loamflow.plans.stored_sql import MERGE_DOWNLOADS, RESUMABLE_PRODUCT_RUN
from loamflow.schemas import SchemaError
from loamflow.sources.store import AppendTable
from loamflow.streaming.sensors import StreamingDistinctReadings
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    configured,
    day,
    get_physical_plan,
    make_records,
    run_sql,
    stopped_at_commit,
    table,
    write_tables,
)


def split_into_two_batches(readings):
    median_seq = find_median_value(readings, "seq")
    return readings.filter(F.col("seq") <= median_seq), filter_after_seq(
        readings, median_seq
    )


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [5],
        [-(2**63), -1, 0, 1, 2**63 - 1],
        [1, 2, 10**6, 10**6 + 1, 10**6 + 2, 10**15],
    ],
)
def test_batches_contain_every_row_exactly_once_in_order(spark, numbers):
    df = table(spark, "sensor_readings", [{"seq": number} for number in numbers])

    def collect_seqs(batches):
        return [sorted(row.seq for row in batch.collect()) for batch in batches]

    assert sum(collect_seqs(split_by_range(df, "seq", 3).values()), []) == numbers
    assert collect_seqs(split_into_two_batches(df)) == [
        numbers[: len(numbers) // 2],
        numbers[len(numbers) // 2 :],
    ]


def test_gap_fill_matches_full_recompute_after_every_batch(
    spark, awkward_dir, tmp_path
):
    tables = Deployment(spark, awkward_dir)
    cumulative_df = tables.sensor_readings.limit(0)
    for batch_id, readings in enumerate(
        split_by_range(tables.sensor_readings, "seq", 3).values()
    ):
        gap_fill = IncrementalGapFill(spark, str(tmp_path), tables.backup_readings)
        if batch_id == 1:
            with stopped_at_commit("filled_days"):
                gap_fill.apply(batch_id, readings)
        gap_fill.apply(batch_id, readings)
        gap_fill.apply(batch_id, readings)
        cumulative_df = cumulative_df.union(readings)
        assert_same_rows(
            gap_fill.read(), gap_fill_sensors(cumulative_df, tables.backup_readings)
        )


def test_batch_writes_only_changed_days(spark, tmp_path):
    gap_fill = IncrementalGapFill(
        spark, str(tmp_path), table(spark, "backup_readings", [])
    )
    for batch_id, times in enumerate([["03-01", "03-20"], ["03-05", "03-22"]]):
        gap_fill.apply(
            batch_id,
            table(
                spark,
                "sensor_readings",
                [{"sensor": "WS-a", "ts": at(ts)} for ts in times],
            ),
        )
    changed_df = spark.read.parquet(f"{tmp_path}/filled_days/batch_1_*")
    assert_rows(
        changed_df.select("date"), [(day("03-05"),), (day("03-21"),), (day("03-22"),)]
    )


def test_late_reading_updates_radiation_of_later_day(spark, tmp_path):
    times = ["03-01 12:00", "03-03 12:00", "03-04 12:00", "03-02 12:00"]
    readings = table(
        spark,
        "sensor_readings",
        [{"sensor": "WS-a", "ts": at(ts), "lux": 1200} for ts in times],
    )
    radiation = IncrementalRadiation(spark, str(tmp_path))
    radiation.load(0, readings.filter("seq < 4"))
    for batch_id in (1, 1, 2):
        radiation.apply(batch_id, readings.filter("seq = 4"), history=readings)
    assert_rows(
        radiation.changes_since(1).drop("sensor"),
        [
            (day("03-01"), 0.006, 0.006, "unchanged"),
            (day("03-02"), 0.864, None, "inserted"),
            (day("03-03"), 0.864, 1.728, "updated"),
            (day("03-04"), 0.864, 0.864, "unchanged"),
        ],
    )


def test_forcing_tables_are_reindexed_added_and_retracted(spark, tmp_path):
    sites = table(spark, "sites", [{"site_id": 1, "preferred_station": 7}])
    sensors = table(
        spark, "sensors", make_records("sensor site_id", ("WS-a", 1), ("WS-b", 1))
    )
    forcing = IncrementalForcing(spark, str(tmp_path), sites, sensors)

    def apply_batch(batch_id, rain_dates, lines):
        readings = table(
            spark,
            "station_readings",
            [{"station_id": 7, "ts": at(ts), "rain": 5} for ts in rain_dates],
        )
        soil_lines = table(
            spark,
            "soil_lines",
            make_records("file_name line_no time_text vwc1 vwc2", *lines),
        )
        forcing.apply(batch_id, readings, soil_lines)
        return forcing.read().select(
            "sensor", F.dayofmonth("date").alias("day"), "row_index", "runoff"
        )

    first_lines = [
        ("WS-a.csv", 1, "2025-03-01 00:00:00", 1, 1),
        ("WS-a.csv", 2, "2025-03-02 00:00:00", 2, 2),
    ]
    assert_rows(apply_batch(0, ["03-02"], first_lines), [("WS-a", 2, 0, None)])
    with stopped_at_commit("/forcing/"):
        apply_batch(1, ["03-01", "03-02"], [])
    assert_rows(
        apply_batch(1, ["03-01", "03-02"], []),
        [("WS-a", 1, 0, None), ("WS-a", 2, 1, 8)],
    )
    # The malformed timestamp is synthetic test data.
    last_lines = [
        ("WS-a.csv", 3, "##/##", 1, 1),
        ("WS-b.csv", 1, "2025-01-01 00:00:00", 1, 1),
    ]
    assert_rows(
        apply_batch(2, [], last_lines), [("WS-b", 1, 0, None), ("WS-b", 2, 1, None)]
    )
    assert_rows(forcing.withdrawn(), [("WS-a.csv", 2, 3)])


@pytest.mark.parametrize(
    ("job", "stopped_table"),
    [
        (stored.incremental_gap_fill, "filled_days"),
        (stored.incremental_solar_radiation, "radiation_days"),
        (stored.incremental_sensor_forcing, "soil_totals"),
    ],
)
def test_rerun_processes_newly_arrived_rows(
    spark, awkward_dir, tmp_path, job, stopped_table
):
    def write_partial_input(fraction):
        input_dir = shutil.copytree(awkward_dir, tmp_path / f"in-{fraction}")
        window_specs = {
            "sensor_readings": "ORDER BY seq",
            "station_readings": "ORDER BY seq",
        }
        for name, window_spec in {
            **window_specs,
            "soil_lines": "PARTITION BY file_name ORDER BY line_no",
        }.items():
            subset = run_sql(
                f"FROM {name} QUALIFY cume_dist() OVER ({window_spec}) <= {fraction}",
                awkward_dir,
            )
            pq.write_table(subset, input_dir / f"{name}.parquet")
        return str(input_dir)

    output_dir = str(tmp_path / "out")
    job(spark, write_partial_input(0.4), output_dir)
    with stopped_at_commit(stopped_table):
        job(spark, write_partial_input(0.7), output_dir)
    result = job(spark, awkward_dir, output_dir).drop("srad_before", "outcome")
    assert_same_rows(
        result, run_sql(get_reference_sql(job), awkward_dir).select(result.columns)
    )


def make_incremental_batches(spark, table_name, **values):
    """Return three batches of daily readings: six months of history, 14 July, and 15 July (the batch under test)."""
    times = [at("01-14 12:00") + timedelta(days=offset) for offset in range(183)]
    rows = [
        {"seq": n, "line_no": n, "ts": ts, "time_text": str(ts), **values}
        for n, ts in enumerate(times)
    ]
    return [
        table(spark, table_name, batch_rows)
        for batch_rows in (rows[:-2], rows[-2:-1], rows[-1:])
    ]


@contextmanager
def opening_only_july():
    """Assert that scans of month-partitioned tables read only the July 2025 partition."""
    original_scan = AppendTable._scan
    scanned_months = set()

    def scan_spy(append_table, directories, schema):
        df = original_scan(append_table, directories, schema)
        scanned_months.update(
            path.split("month=")[1][:7] for path in df.inputFiles() if "month=" in path
        )
        return df

    with patch.object(AppendTable, "_scan", scan_spy):
        yield
    assert scanned_months == {"2025-07"}


def test_daily_gap_fill_batch_scans_one_partition_and_writes_one_row(spark, tmp_path):
    *earlier, last = make_incremental_batches(
        spark, "sensor_readings", sensor="WS-a", lux=1200
    )
    gap_fill = IncrementalGapFill(
        spark,
        str(tmp_path),
        make_incremental_batches(spark, "backup_readings", sensor="WS-a", vwc1="20")[0],
    )
    for batch_id, readings in enumerate(earlier):
        gap_fill.apply(batch_id, readings)
    with opening_only_july():
        gap_fill.apply(2, last)
    assert_rows(
        gap_fill.days.read_batches([2]).select("date", "lux"), [(day("07-15"), 1200)]
    )


def test_daily_radiation_batch_scans_one_partition_and_writes_one_row(spark, tmp_path):
    first, second, last = make_incremental_batches(
        spark, "sensor_readings", sensor="WS-a", lux=1200
    )
    radiation = IncrementalRadiation(spark, str(tmp_path))
    radiation.load(0, first)
    radiation.apply(1, second, history=first)
    with opening_only_july():
        radiation.apply(2, last, history=first.union(second))
    assert_rows(
        radiation.days.read_batches([2]).select("date", "srad"), [(day("07-15"), 0.864)]
    )


def test_date_range_predicate_is_pushed_down_to_history_scan(spark, awkward_dir):
    history = Deployment(spark, awkward_dir).sensor_readings.filter(
        date_range_predicate([day("03-02"), day("07-15")])
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "And(GreaterThanOrEqual(ts,2025-07-15T00:00),LessThan(ts,2025-07-16T00:00))"
            in get_physical_plan(history)
        )


def test_daily_forcing_batch_scans_one_partition_and_writes_one_row(spark, tmp_path):
    sites = table(spark, "sites", [{"site_id": 1, "preferred_station": 7}])
    forcing = IncrementalForcing(
        spark,
        str(tmp_path),
        sites,
        table(spark, "sensors", [{"sensor": "WS-a", "site_id": 1}]),
    )
    weather_batches = make_incremental_batches(
        spark, "station_readings", station_id=7, rain=5
    )
    soil_batches = make_incremental_batches(
        spark, "soil_lines", file_name="WS-a.csv", vwc1=20, vwc2=20
    )
    for batch_id in (0, 1):
        forcing.apply(batch_id, weather_batches[batch_id], soil_batches[batch_id])
    with opening_only_july():
        forcing.apply(2, weather_batches[2], soil_batches[2])
    assert_rows(
        forcing.forcing.read_batches([2]).select("date", "row_index", "runoff"),
        [(day("07-15"), 182, 5)],
    )


def test_daily_batch_is_deduplicated_against_one_partition(spark, tmp_path):
    first, second, last = make_incremental_batches(
        spark, "sensor_readings", sensor="WS-a", lux=1200
    )
    job = StreamingDistinctReadings(spark, str(tmp_path))
    job.store(first.union(second), 0)
    with opening_only_july():
        job.store(second.union(last), 1)
    assert_rows(job.table.read_batches([1]).select("date"), [(day("07-15"),)])


def test_archive_merge_is_order_independent_and_recovers_from_failed_commit(
    spark, awkward_dir, tmp_path
):
    tables = Deployment(spark, awkward_dir)
    archive = ReadingArchive(spark, str(tmp_path))
    earlier, later = split_into_two_batches(tables.sensor_readings)
    archive.merge(later, primary=True)
    snapshot_df = archive.read()
    with stopped_at_commit("readings"):
        archive.merge(tables.backup_readings, primary=False)
    assert_same_rows(archive.read(), snapshot_df)
    for download, is_primary in [
        (tables.backup_readings, False),
        (earlier, True),
        (later, True),
    ]:
        archive.merge(download, is_primary)
    assert_same_rows(archive.read(), run_sql(MERGE_DOWNLOADS, awkward_dir))


def test_partially_published_product_is_rebuilt(spark, awkward_dir, tmp_path):
    expected = run_sql(get_reference_sql(jobs()["observation_audit"]), awkward_dir)
    (tmp_path / "observation_audit").mkdir()
    pq.write_table(expected[:3], tmp_path / "observation_audit" / "part-0.parquet")
    run = ProductRun(Deployment(spark, awkward_dir), str(tmp_path))
    with pytest.raises(ValueError, match="in full"):
        run.read("observation_audit")
    run.publish(at_most=3)
    assert_same_rows(run.read("observation_audit"), expected)


def test_product_run_validates_all_input_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    (tmp_path / "in" / "soil_lines.parquet").write_bytes(
        (tmp_path / "in" / "sites.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="soil_lines"):
        stored.resumable_product_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
