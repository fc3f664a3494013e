"""Tests for gap-filling daily series from a backup download, and for the job's output files."""

from datetime import timedelta

import pytest

from loamflow.operators import cleaning, gapfill
from loamflow.plans import series as jobs
from loamflow.plans import steps
from loamflow.schemas import SchemaError
from tests.support import (
    assert_rows,
    at,
    read_csv_rows,
    day,
    make_records,
    table,
    write_tables,
)

COLUMNS = "sensor ts vwc1 vwc2 lux"
PRIMARY_READINGS = make_records(
    COLUMNS,
    ("WS-a", at("03-01"), 20, 30, 100),
    ("WS-a", at("03-02"), 0, 31, 0),
    ("WS-a", at("03-05"), 22, 32, 200),
)
BACKUP_READINGS = make_records(
    COLUMNS,
    ("WS-a", at("02-28"), "1", "1", "1"),
    ("WS-a", at("03-02"), " 21", "99", "99"),
    ("WS-a", at("03-03"), "2.3e1", "NA", "150"),
    ("WS-b", at("03-03"), "1", "1", "1"),
)


def run_gap_fill(spark, primary, backup=(), **options):
    input_dfs = table(spark, "sensor_readings", primary), table(
        spark, "backup_readings", backup
    )
    return gapfill.gap_fill_sensors(*input_dfs, **options)


def test_backup_fills_only_within_primary_date_range(spark):
    filled_df = run_gap_fill(spark, PRIMARY_READINGS, BACKUP_READINGS)
    assert_rows(
        filled_df.select(
            "date",
            "vwc1",
            "vwc2",
            "lux",
            "filled_day",
            "filled_vwc1",
            "filled_vwc2",
            "filled_lux",
        ),
        [
            (day("03-01"), 20, 30, 100, False, False, False, False),
            (day("03-02"), 21, 31, 0, False, True, False, False),
            (day("03-03"), 23, None, 150, True, True, False, True),
            (day("03-04"), None, None, None, False, False, False, False),
            (day("03-05"), 22, 32, 200, False, False, False, False),
        ],
    )
    assert_rows(
        gapfill.missingness_by_sensor(filled_df), [("WS-a", 5, 20, 40, 20, 60, 40, 40)]
    )


def test_daily_aggregation_supports_local_timezone(spark):
    readings = make_records(
        "sensor ts lux",
        ("WS-a", at("04-05 13:00"), 10),
        ("WS-a", at("04-06 13:59"), 30),
    )
    assert_rows(
        run_gap_fill(spark, readings).select("date", "lux"),
        [(day("04-05"), 10), (day("04-06"), 30)],
    )
    assert_rows(
        run_gap_fill(spark, readings, tz="Australia/Sydney").select("date", "lux"),
        [(day("04-06"), 20)],
    )


def test_interpolates_gaps_of_at_most_seven_days(spark):
    readings = [
        {"sensor": "WS-a", "ts": at("03-01") + timedelta(days=n), "lux": 10.0 * n}
        for n in (0, 8, 17)
    ]
    lux_rows = (
        gapfill.interpolate_filled_series(run_gap_fill(spark, readings))
        .filter("variable = 'LUX'")
        .orderBy("date")
        .collect()
    )
    assert [row.source for row in lux_rows] == [
        "primary",
        *["interpolated"] * 7,
        "primary",
        *["missing"] * 8,
        "primary",
    ]
    assert [row.value for row in lux_rows] == [*range(0, 90, 10), *[None] * 8, 170]


def test_job_writes_three_sorted_tables_with_nulls_as_na(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        sensor_readings=PRIMARY_READINGS[::-1],
        backup_readings=BACKUP_READINGS,
    )
    jobs.gap_fill_sensors(spark, data_dir, str(tmp_path))
    assert [row["vwc2"] for row in read_csv_rows(tmp_path / "filled_series")] == [
        "30.0",
        "31.0",
        "NA",
        "NA",
        "32.0",
    ]
    assert [row["lux"] for row in read_csv_rows(tmp_path / "lux_series")] == [
        "100.0",
        "0.0",
        "150.0",
        "NA",
        "200.0",
    ]
    assert [
        row["n_days"] for row in read_csv_rows(tmp_path / "missingness_by_sensor")
    ] == ["5"]


def test_normalize_columns_uses_first_matching_alias(spark):
    aliases = {"VWC 1.0 (%)": "vwc1", "VWC 1.0": "vwc1"}
    df = spark.createDataFrame([(1, 2, 3)], ["VWC 1.0", "Other", "VWC 1.0 (%)"])
    assert cleaning.normalize_columns(df, aliases).first().asDict() == {"vwc1": 3}
    assert cleaning.normalize_columns(
        df.drop("VWC 1.0 (%)"), aliases
    ).first().asDict() == {"vwc1": 1}
    with pytest.raises(SchemaError, match="or VWC 1.0 is absent"):
        cleaning.normalize_columns(df.select("Other"), aliases)


def test_backfill_agreement_compares_overlapping_days(spark, tmp_path):
    primary = make_records(
        "sensor ts lux", ("WS-a", at("03-01"), 100), ("WS-a", at("03-03"), 200)
    )
    backup = make_records(
        "sensor ts lux",
        *[
            ("WS-a", at(f"03-0{n}"), lux)
            for n, lux in enumerate(["107", "5", "199"], 1)
        ],
    )
    report = jobs.backfill_agreement(
        spark, write_tables(tmp_path, sensor_readings=primary, backup_readings=backup)
    )
    assert_rows(
        report.drop("sensor"),
        [("LUX", 1, 2, 3, 5), ("VWC1", 0, 0, None, None), ("VWC2", 0, 0, None, None)],
    )


def test_sort_series_orders_by_sensor_and_date(spark, awkward_dir):
    keys = [
        (row.sensor, row.date)
        for row in steps.sort_series(spark, awkward_dir).collect()
    ]
    assert keys == sorted(keys)
