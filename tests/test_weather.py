"""Tests for station merging, imputation from neighbouring sites and evapotranspiration."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamflow.operators import atmosphere, neighbours
from loamflow.operators.weather import gap_fill_weather
from loamflow.plans import series, steps, water, weather
from loamflow.plans.deployment import Deployment
from loamflow.plans.water_sql import DAILY_ET0
from loamflow.plans.weather_sql import NEIGHBOUR_SITE_FILL, WEATHER_FILL_SKILL
from loamflow.schemas import SchemaError
from loamflow.sources.folders import stage
from tests.support import (
    to_arrow_table,
    assert_rows,
    assert_same_rows,
    at,
    read_csv_rows,
    day,
    make_records,
    run_sql,
    write_tables,
)

SITES = [{"site_id": 1, "preferred_station": 7, "fallback_station": 8}]
READINGS = make_records(
    "station_id ts temp_primary temp_secondary rh vp rain",
    (7, at("03-01 05:00"), 20, 21, 50, 1.4, 2),
    (8, at("03-01 06:00"), None, 30, 90, 2, 7),
    (7, at("03-02 05:00"), None, 20, 50, None, None),
    (8, at("03-02 06:00"), None, 30, 90, None, 7),
    (8, at("03-03 06:00"), 99, 10, 90, 1.4, 7),
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", sites=SITES, station_readings=READINGS)


def test_gap_fill_uses_preferred_station_even_when_rain_is_null(
    spark, data_dir, tmp_path
):
    combined_df = weather.gap_fill_weather(spark, data_dir, str(tmp_path))
    assert_rows(
        combined_df.select("bin_start", "air_temp", "vp", "vpd", "rain"),
        [
            (at("03-01"), 20, 1.4, 0.938281, 2),
            (at("03-02"), 20, 1.169141, 1.169141, 0),
            (at("03-03"), 10, 1.4, -0.172037, 7),
        ],
    )
    written_rows = [
        (row["bin_start"][:10], row["wind"])
        for row in read_csv_rows(tmp_path / "combined_weather")
    ]
    assert written_rows == [
        ("2025-03-01", "NA"),
        ("2025-03-02", "NA"),
        ("2025-03-03", "NA"),
    ]
    assert [
        row["pct_missing_wind"]
        for row in read_csv_rows(tmp_path / "weather_missingness")
    ] == ["100.0"]


def test_clean_weather_uses_fallback_station_when_rain_is_null(spark, data_dir):
    daily_rows = weather.clean_daily_weather(spark, data_dir).orderBy("date").collect()
    assert [(row.rain, row.rain_source) for row in daily_rows] == [
        (2, "preferred"),
        (7, "fallback"),
        (7, "fallback"),
    ]


def test_gap_fill_uses_fallback_rain_when_empty_sum_is_none(spark, data_dir):
    tables = Deployment(spark, data_dir)
    daily_df = gap_fill_weather(
        tables.station_readings, tables.sites, tables.stations, empty_sum=None
    )
    assert_rows(daily_df.select("rain"), [(2,), (7,), (7,)])


def test_gap_fill_supports_custom_step_and_missing_measure_columns(spark, data_dir):
    minimal_table = to_arrow_table("station_readings", READINGS).select(
        ["station_id", "ts", "temp_secondary"]
    )
    pq.write_table(minimal_table, f"{data_dir}/station_readings.parquet")
    hourly_rows = (
        weather.gap_fill_weather(spark, data_dir, step="1 hour")
        .orderBy("bin_start")
        .collect()
    )
    assert [(row.air_temp, row.rain) for row in hourly_rows] == [
        (temperature, None) for temperature in (21, 30, 20, 30, 10)
    ]


def test_every_reading_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    invalid_df = weather.quarantine_station_readings(spark, awkward_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/validated/{name}")
        for name in ("accepted", "quarantine")
    )
    union_df = accepted_df.union(quarantined_df.select(accepted_df.columns))
    assert_same_rows(union_df, Deployment(spark, awkward_dir).station_readings)
    assert_same_rows(quarantined_df.select(invalid_df.columns), invalid_df)


def test_multi_resolution_neighbour_search_matches_reference_sql_for_dense_sites(
    spark, tmp_path
):
    rng = Random(2)
    sites = [
        {
            "site_id": site,
            "preferred_station": site,
            "lat": rng.gauss(-35, stddev),
            "lon": rng.gauss(149, stddev),
        }
        for site, stddev in enumerate([0, 0.01, 0.01, 0.5] * 20)
    ]
    readings = [
        {
            "station_id": site,
            "ts": at(f"03-0{day_of_month}"),
            "wind": site if rng.random() < coverage else None,
        }
        for site in range(len(sites))
        for day_of_month, coverage in enumerate([0.9, 0.5, 0.04], 1)
    ]
    data_dir = write_tables(tmp_path, sites=sites, station_readings=readings)
    tables = Deployment(spark, data_dir)
    values_df = stage(
        neighbours.unpivot_site_weather(tables.clean_weather, tables.sites)
    )
    assert len(neighbours.compute_cell_sizes(values_df, 50_000, sites_per_cell=12)) > 2
    imputed_df = neighbours.impute_from_neighbours(values_df, sites_per_cell=12)
    assert_same_rows(imputed_df, run_sql(NEIGHBOUR_SITE_FILL, data_dir))
    assert_same_rows(
        neighbours.cross_validate_fill_methods(values_df, sites_per_cell=12),
        run_sql(WEATHER_FILL_SKILL, data_dir),
    )


def test_resampled_rain_is_null_for_station_without_gauge(spark, tmp_path):
    stations = make_records("station_id has_rain_gauge", (7, True), (8, False))
    readings = make_records("station_id ts", (7, at("03-01")), (8, at("03-01")))
    resampled_df = steps.resample_to_grid(
        spark, write_tables(tmp_path, stations=stations, station_readings=readings)
    )
    assert_rows(resampled_df.select("station_id", "rain"), [(7, 0), (8, None)])


@pytest.fixture
def two_sites(tmp_path):
    """Write data for two sites 11 km apart. The first is missing 2 and 3 March; the second has only 1 and 2 March."""
    sites = make_records(
        "site_id preferred_station lat lon", (1, 1, -35.0, 149.0), (2, 2, -35.1, 149.0)
    )
    readings = [
        (1, "03-01", 1, 0),
        (1, "03-04", 7, 6),
        (1, "03-05", 5, 0),
        (2, "03-01", 2, 1),
        (2, "03-02", 3, 4),
    ]
    readings = make_records(
        "station_id ts wind rain",
        *[(station, at(ts), *values) for station, ts, *values in readings],
    )
    return write_tables(tmp_path, sites=sites, station_readings=readings)


def test_gaps_are_imputed_from_neighbours_first_and_rain_is_never_interpolated(
    spark, two_sites
):
    daily_df = weather.gapless_daily_weather(spark, two_sites)
    assert_rows(
        daily_df.filter(
            "site_id = 1 AND variable IN ('rain', 'wind') AND source <> 'measured'"
        ).drop("site_id"),
        [
            (day("03-02"), "rain", 4, "neighbour"),
            (day("03-02"), "wind", 3, "neighbour"),
            (day("03-03"), "rain", None, "missing"),
            (day("03-03"), "wind", 5, "interpolated"),
        ],
    )


def test_fill_methods_are_scored_on_held_out_days(spark, two_sites):
    assert_rows(
        weather.weather_fill_skill(spark, two_sites)
        .filter("site_id = 1")
        .drop("site_id"),
        [
            ("rain", "assumed_dry", 3, -2, 2, 12**0.5),
            ("rain", "neighbour", 1, 1, 1, 1),
            ("wind", "interpolated", 1, -3, 3, 3),
            ("wind", "neighbour", 1, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("inputs", "duration", "expected"),
    [
        ((20.0, 2.0, 1.4, 30_000.0), 8, (0.001896, 1.488624)),
        ((20.0, 2.0, 1.4, 30_000.0), 86_400, (20.4768, 5.130849)),
        ((20.0, 0.0, 1.4, 30_000.0), 8, (0.001896, 0.000409)),
        ((10.0, 2.0, 1.4, 30_000.0), 8, (0.001896, -0.373624)),
        ((20.0, 2.0, 1.4, None), 8, (None, None)),
        ((-237.3, 2.0, 1.4, 0.0), 8, (0, None)),
        ((-238.0, 2.0, 1.4, 0.0), 8, (0, None)),
        ((-273.0, 2.0, 1.4, 0.0), 8, (0, None)),
    ],
)
def test_evapotranspiration(spark, inputs, duration, expected):
    daily_df = spark.createDataFrame(
        [inputs], "t double, u2 double, ea double, lux double"
    )
    assert_rows(
        atmosphere.evapotranspiration_terms(daily_df, duration).select("rs", "et0"),
        [expected],
    )


STANDARD_DAY_SCHEMA = "lat double, date date, t_min double, t_max double, ea double, u2 double, pressure double, rs double"


def test_standard_et0_matches_fao56_brussels_example(spark):
    daily_df = spark.createDataFrame(
        [(50.8, day("07-06"), 12.3, 21.5, 1.409, 2.078, 100.1, 22.07)],
        STANDARD_DAY_SCHEMA,
    )
    result = atmosphere.standard_evapotranspiration(daily_df).first()
    assert [result.ra, result.rn, result.et0] == pytest.approx(
        [41.09, 13.28, 3.88], abs=0.01
    )


def test_standard_et0_matches_fao56_temperature_only_example(spark):
    daily_df = spark.createDataFrame(
        [(45.72, day("07-15"), 14.8, 26.6, None, None, 99.0, None)], STANDARD_DAY_SCHEMA
    )
    result = atmosphere.standard_evapotranspiration(daily_df).first()
    assert [result.rs, result.et0] == pytest.approx([22.29, 4.56], abs=0.01)


def test_daily_et0_validates_input_schemas_before_writing_output(
    spark, data_dir, tmp_path
):
    pq.write_table(
        to_arrow_table("stations", []).drop_columns("has_rain_gauge"),
        f"{data_dir}/stations.parquet",
    )
    with pytest.raises(SchemaError, match="has_rain_gauge"):
        water.daily_et0(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_daily_et0_runs_from_gap_fill_outputs(spark, awkward_dir, tmp_path):
    series.gap_fill_sensors(spark, awkward_dir, str(tmp_path))
    weather.gap_fill_weather(spark, awkward_dir, str(tmp_path))
    sensors_only_dir = write_tables(
        tmp_path / "in",
        sensors=pq.read_table(f"{awkward_dir}/sensors.parquet").to_pylist(),
    )
    input_paths = {
        "light_input": f"{tmp_path}/lux_series",
        "weather_input": f"{tmp_path}/combined_weather",
    }
    et0_df = water.daily_et0(spark, sensors_only_dir, str(tmp_path), **input_paths)
    assert_same_rows(et0_df, run_sql(DAILY_ET0, awkward_dir))
    assert len(read_csv_rows(tmp_path / "daily_et0")) == et0_df.count()


def test_standard_et0_applies_per_site_settings(spark, tmp_path):
    # One full local day in Perth. It covers 21 hours of a day in the default time zone, and too few hours in UTC.
    timestamps = [at("03-01 16:00") + timedelta(hours=hour) for hour in range(24)]
    readings = [
        {"station_id": 7, "ts": ts, "temp_secondary": 10 + n, "wind": 3.2}
        for n, ts in enumerate(timestamps)
    ]
    sites = [
        {"site_id": site, "lat": -32.0, "preferred_station": 7} for site in (1, 2, 3)
    ]
    settings = make_records(
        "site_id time_zone wind_height_m", (1, "australia/perth", 10), (2, "UTC", 2)
    )
    data_dir = write_tables(
        tmp_path, sites=sites, site_settings=settings, station_readings=readings
    )
    et0_df = water.standard_et0(spark, data_dir)
    # FAO-56 examples: a wind speed of 3.2 m/s at 10 m is 2.4 m/s at 2 m, and the pressure at 1800 m is 81.8 kPa.
    assert_rows(
        et0_df.select("site_id", "t_max", F.round("u2", 1).alias("u2")),
        [(1, 33, 2.4), (3, 30, 3.2)],
    )
    assert spark.range(1).select(atmosphere.pressure_at_elevation(F.lit(1800))).first()[
        0
    ] == pytest.approx(81.8, abs=0.05)
