"""Jobs that build forcing tables for a crop and soil model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.operators import forcing, radiation, soil
from loamflow.parallel import run_concurrently
from loamflow.plans.deployment import Deployment
from loamflow.sources.csv_tables import (
    write_forcing_csv,
    write_forcing_per_sensor,
    write_table_csv,
)
from loamflow.sources.folders import resolve_output_dir, stage, stage_concurrently


def station_forcing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    station_input: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Aggregate each site's raw station readings into a daily forcing table.

    Uses only the preferred station's readings at the site's location; pass both ``lat`` and ``lon`` to
    override that location. Writes one CSV table per site to ``station_forcing`` unless ``dry_run`` is set.
    """
    tables = Deployment(spark, data_dir, station_readings=station_input)
    sites_df = tables.sites
    if lat is not None and lon is not None:
        sites_df = sites_df.withColumns({"lat": F.lit(lat), "lon": F.lit(lon)})
    forcing_df = forcing.station_forcing(tables.forcing_readings, sites_df)
    if not dry_run:
        forcing_df = stage(forcing_df)
        write_forcing_csv(
            forcing_df, f"{resolve_output_dir(spark, output)}/station_forcing"
        )
    return forcing_df


def sensor_forcing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    station_input: str | None = None,
    sensor_input: str | None = None,
) -> DataFrame:
    """Build a forcing table of site weather, soil moisture and runoff for each sensor with valid data.

    Writes one CSV table per sensor to ``sensor_forcing`` and each table's day count to ``forcing_coverage``.
    Files and registered sensors that produce no table are reported in ``skipped_files``.
    """
    tables = Deployment(
        spark, data_dir, station_readings=station_input, soil_lines=sensor_input
    )
    tables.check("sensors")
    weather_df, file_days_df = stage_concurrently(tables.weather_days, tables.file_days)
    forcing_df = stage(
        forcing.sensor_forcing(weather_df, tables.soil_days(file_days_df))
    )
    output_dir = resolve_output_dir(spark, output)
    skipped_df = forcing.find_sensors_without_forcing(
        file_days_df, tables.sensors, weather_df
    )
    run_concurrently(
        spark,
        lambda: write_forcing_per_sensor(forcing_df, f"{output_dir}/sensor_forcing"),
        lambda: write_table_csv(skipped_df, f"{output_dir}/skipped_files"),
        lambda: write_table_csv(
            forcing.forcing_coverage(forcing_df), f"{output_dir}/forcing_coverage"
        ),
    )
    return forcing_df


def forcing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total days and the days with soil moisture in each sensor's forcing table.

    Returns one row per sensor with a table. A sensor whose valid dates never overlap its station's has 0 soil days.
    """
    return forcing.forcing_coverage(Deployment(spark, data_dir).sensor_forcing)


def forcing_with_radiation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each sensor's solar radiation to its forcing table and flag the days with complete model inputs.

    Writes one CSV table per sensor to ``forcing_with_radiation``.
    """
    tables = Deployment(spark, data_dir)
    forcing_df = stage(
        forcing.add_radiation(
            tables.sensor_forcing,
            radiation.daily_solar_radiation(tables.sensor_readings),
        )
    )
    write_forcing_per_sensor(
        forcing_df, f"{resolve_output_dir(spark, output)}/forcing_with_radiation"
    )
    return forcing_df


def daily_soil_moisture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily soil water storage (mm) in a 200 mm profile from per-sensor files with mixed units.

    Files with an unexpected name or an unparseable timestamp are dropped and reported in ``dropped_files``.
    """
    file_days_df = stage(Deployment(spark, data_dir).file_days)
    dropped_df = soil.classify_files(file_days_df).filter(
        F.col("status").isin("ignored", "rejected")
    )
    write_table_csv(dropped_df, f"{resolve_output_dir(spark, output)}/dropped_files")
    return soil.compute_daily_soil_moisture(file_days_df)


def sensor_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each per-sensor file is usable by the forcing job, with the reason if it is not.

    The status is ``ignored`` if the name does not match ``WS-*.csv``, ``rejected`` if any timestamp is
    unparseable, and ``no_moisture`` if no timestamped row is valid at both depths.
    """
    return soil.classify_files(Deployment(spark, data_dir).file_days).withColumnRenamed(
        "n_faults", "n_bad_times"
    )


def unit_switch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each per-sensor file switches from percent to fraction, and the values lost in the overlap.

    Returns one row per file and depth. ``n_hidden`` counts the rows where an out-of-range percentage takes
    precedence over a valid fraction.
    """
    return soil.summarize_unit_switches(Deployment(spark, data_dir).soil_lines)


def validated_export_vwc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-check the soil moisture of each exported reading and convert it to millimetres of water.

    No rows are dropped. A percentage outside 0 to 100 is set to null, which also makes the profile
    total null.
    """
    return soil.add_soil_water_storage(
        Deployment(spark, data_dir).sensor_readings
    ).selectExpr(
        "seq",
        "sensor",
        "ts",
        "vwc1 AS vwc1_pct",
        "vwc2 AS vwc2_pct",
        "layer1_mm",
        "layer2_mm",
        "profile_mm",
    )
