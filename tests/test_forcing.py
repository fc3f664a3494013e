"""Tests for forcing table calculations and the output files of the forcing jobs."""

import pyarrow.parquet as pq
import pytest

from loamflow.operators import cleaning, forcing, soil
from loamflow.plans import forcing as jobs
from loamflow.schemas import SchemaError
from loamflow.sources.folders import FileSystem
from tests.support import (
    to_arrow_table,
    assert_rows,
    at,
    read_csv_rows,
    day,
    make_records,
    table,
    write_tables,
)

HEADER = (
    ",Date,Precipitation,Runoff,Minimum temperature,Maximum temperature,Soil moisture,"
    "Vegetation growth,Vegetation leaf area,VPeff,Uavg,SRAD"
)
SITES = [{"site_id": 1, "lat": -31.12, "lon": 149.02, "preferred_station": 7}]
READINGS = make_records(
    "station_id ts lat lon temp_primary temp_secondary rain vp wind",
    (7, at("03-01 00:00"), -31.121, 149.019, 10, 12, 1.5, 1.0, 2),
    (7, at("03-01 06:00"), -31.125, 149.025, 25, -9999, 0.5, 1.4, -9999),
    (7, at("03-01 12:00"), -31.121, 149.015, 40, 40, 9, 3, 9),
    (7, at("03-02 00:00"), -31.12, 149.02, -9999, -9999, -9999, -9999, -9999),
    (7, None, -31.12, 149.02, 1, 1, 1, 1, 1),
    (8, at("03-01 00:00"), -31.12, 149.02, 1, 1, 1, 1, 1),
)
SENSORS = make_records(
    "sensor site_id", ("WS-good", 1), ("WS-garbled", 1), ("WS-dead", 1), ("WS-early", 1)
)
# The malformed timestamp is synthetic test data.
SOIL_LINES = make_records(
    "file_name line_no time_text vwc1 vwc2",
    ("WS-good.csv", 1, "2025-03-01 01:00:00", 20, 30),
    ("WS-garbled.csv", 1, "2025-03-01 01:00:00", 20, 30),
    ("WS-garbled.csv", 2, "clock not set", 20, 30),
    ("WS-dead.csv", 1, "2025-03-01 01:00:00", 20, None),
    ("WS-early.csv", 1, "2025-01-01 01:00:00", 20, 30),
)
WEATHER_COLUMNS = [
    "date",
    "precipitation",
    "min_temperature",
    "max_temperature",
    "vpeff",
    "uavg",
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        sites=SITES,
        station_readings=READINGS,
        sensors=SENSORS,
        soil_lines=SOIL_LINES,
    )


def test_station_forcing_rounds_coordinates_half_to_even_and_ignores_sentinels(
    spark, data_dir, tmp_path
):
    daily_df = jobs.station_forcing(spark, data_dir, str(tmp_path))
    assert_rows(
        daily_df.select(WEATHER_COLUMNS),
        [
            (day("03-01"), 2.0, 12, 25, 1.2, 2),
            (day("03-02"), 0, None, None, None, None),
        ],
    )
    (csv_path,) = (tmp_path / "station_forcing" / "site_id=1").glob("*.csv")
    expected = [
        HEADER,
        "0,2025-03-01,2.0,,12.0,25.0,,,,1.2,2.0,",
        "1,2025-03-02,0.0,,,,,,,,,",
    ]
    assert csv_path.read_text().splitlines() == expected


def test_location_override_requires_both_lat_and_lon(spark, data_dir):
    assert_rows(
        jobs.station_forcing(spark, data_dir, lat=-31.12, lon=149.01).select(
            "precipitation"
        ),
        [(9,)],
    )
    assert jobs.station_forcing(spark, data_dir, lat=0.0).count() == 2
    assert cleaning.filter_location(
        table(spark, "station_readings", READINGS), lat=0.0
    ).count() == len(READINGS)


def test_precipitation_can_be_null_for_day_without_rain_values(spark):
    daily_df = forcing.aggregate_daily_weather(
        table(spark, "station_readings", READINGS[3:4]), ["station_id"], empty_sum=None
    )
    assert_rows(daily_df.select("precipitation"), [(None,)])


def test_schema_validation_requires_only_forcing_columns(spark, data_dir, tmp_path):
    readings = to_arrow_table("station_readings", READINGS)
    pq.write_table(readings.drop_columns(["pressure", "rh"]), tmp_path / "lean.parquet")
    pq.write_table(readings.drop_columns(["rain"]), tmp_path / "dry.parquet")
    assert (
        jobs.station_forcing(
            spark, data_dir, station_input=str(tmp_path / "lean.parquet")
        ).count()
        == 2
    )
    with pytest.raises(SchemaError, match="required column rain is absent"):
        jobs.sensor_forcing(
            spark,
            data_dir,
            str(tmp_path / "out"),
            station_input=str(tmp_path / "dry.parquet"),
        )
    assert not (tmp_path / "out").exists()


def test_units_are_normalized_before_range_check(spark):
    lines = make_records(
        "file_name time_text vwc1 vwc1_frac vwc2 vwc2_frac",
        ("WS-a.csv", "2025-03-01T00:00:00.000Z", 20, None, 30, None),
        ("WS-a.csv", "2025-03-01 12:00:00", None, 0.25, None, 0.35),
        ("WS-a.csv", "2025-03-02 00:00:00", 150, 0.25, 30, None),
        ("WS-a.csv", "2025-03-02 12:00:00", 20, None, None, None),
        ("WS-a.csv", "2025-03-03 00:00:00", 0, None, 100, None),
        ("WS-a.csv", "NA", 1, None, 1, None),
    )
    daily_df = soil.compute_daily_soil_moisture(
        soil.aggregate_file_day_totals(
            soil.parse_soil_timestamps(table(spark, "soil_lines", lines))
        )
    )
    assert_rows(
        daily_df,
        [
            ("WS-a", day("03-01"), 55),
            ("WS-a", day("03-02"), None),
            ("WS-a", day("03-03"), 100),
        ],
    )


def test_runoff_is_precipitation_in_excess_of_soil_moisture_gain(spark):
    cases = [
        (day("03-01"), 5.0, 50.0, None, None),
        (day("03-02"), 10.0, 54.0, 4, 6),
        (day("03-03"), 2.0, 60.0, 6, 0),
        (day("03-04"), 3.0, 58.0, -2, 3),
        (day("03-05"), 0.0, 57.0, -1, None),
        (day("03-08"), 4.0, 58.0, 1, 3),
        (day("03-09"), 4.0, None, None, None),
        (day("03-10"), 4.0, 60.0, None, None),
    ]
    schema = "sensor string, date date, precipitation double, soil_moisture double"
    daily_df = spark.createDataFrame([("WS-a", *case[:3]) for case in cases], schema)
    assert_rows(
        forcing.runoff(forcing.add_soil_moisture_gain(daily_df)).drop("sensor"), cases
    )


def test_writes_table_per_valid_sensor_and_reports_skipped_files(
    spark, data_dir, tmp_path
):
    jobs.sensor_forcing(spark, data_dir, str(tmp_path))
    lines_by_partition = {
        path.parent.name: path.read_text().splitlines()
        for path in tmp_path.glob("sensor_forcing/*/*.csv")
    }
    assert sorted(lines_by_partition) == ["sensor=WS-early", "sensor=WS-good"]
    assert lines_by_partition["sensor=WS-good"][:2] == [
        HEADER,
        "0,2025-03-01,2.0,,12.0,25.0,50.0,,,1.2,2.0,",
    ]
    skipped = {
        row["file_name"]: (row["status"], row["first_bad_line"])
        for row in read_csv_rows(tmp_path / "skipped_files")
    }
    assert skipped == {
        "WS-garbled.csv": ("rejected", "2"),
        "WS-dead.csv": ("no_moisture", "NA"),
    }
    coverage = {
        row["sensor"]: (row["n_days"], row["n_soil_days"])
        for row in read_csv_rows(tmp_path / "forcing_coverage")
    }
    assert coverage == {"WS-good": ("2", "1"), "WS-early": ("2", "0")}


def test_reports_unlisted_sensors_and_sensors_missing_file_or_weather(spark, tmp_path):
    sensors = make_records(
        "sensor site_id", ("WS-good", 1), ("WS-spare", 1), ("WS-remote", 2)
    )
    lines = [
        {**SOIL_LINES[0], "file_name": f"WS-{name}.csv"}
        for name in ("good", "remote", "stranger")
    ]
    data_dir = write_tables(
        tmp_path / "in",
        sites=SITES,
        station_readings=READINGS,
        sensors=sensors,
        soil_lines=lines,
    )
    jobs.sensor_forcing(spark, data_dir, str(tmp_path))
    skipped = {
        row["file_name"]: row["status"]
        for row in read_csv_rows(tmp_path / "skipped_files")
    }
    assert skipped == {
        "WS-spare.csv": "no_file",
        "WS-remote.csv": "no_weather",
        "WS-stranger.csv": "unlisted",
    }


def test_dry_run_writes_no_output(spark, data_dir, tmp_path):
    assert (
        jobs.station_forcing(
            spark, data_dir, str(tmp_path / "out"), dry_run=True
        ).count()
        == 2
    )
    assert not (tmp_path / "out").exists()


def test_output_matches_on_local_and_remote_file_systems(
    spark, data_dir, tmp_path, monkeypatch
):
    jobs.station_forcing(spark, data_dir, str(tmp_path / "disk"))
    monkeypatch.setattr(FileSystem, "is_local", lambda fs: False)
    jobs.station_forcing(spark, data_dir, str(tmp_path / "store"))
    local_rows, remote_rows = (
        read_csv_rows(tmp_path / name / "station_forcing" / "site_id=1")
        for name in ("disk", "store")
    )
    assert len(remote_rows) == 2
    assert remote_rows == local_rows


def test_rerun_overwrites_previous_output(spark, data_dir, tmp_path):
    jobs.sensor_forcing(spark, data_dir, str(tmp_path))
    pq.write_table(
        to_arrow_table("soil_lines", SOIL_LINES[:1]), tmp_path / "fewer.parquet"
    )
    jobs.sensor_forcing(
        spark, data_dir, str(tmp_path), sensor_input=str(tmp_path / "fewer.parquet")
    )
    assert [path.parent.name for path in tmp_path.glob("sensor_forcing/*/*.csv")] == [
        "sensor=WS-good"
    ]
