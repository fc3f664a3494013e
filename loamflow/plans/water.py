"""Plans for evapotranspiration, rainfall and soil water."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE
from loamflow.operators import (
    evapotranspiration,
    fleet,
    gapfill,
    probes,
    radiation,
    storms,
    timegrid,
    water,
)
from loamflow.operators.atmosphere import DEFAULT_DURATION
from loamflow.operators.joins import join_lookup
from loamflow.operators.weather import COMBINED_WEATHER_SCHEMA, clean_weather
from loamflow.parallel import run_concurrently
from loamflow.plans.deployment import Deployment
from loamflow.schemas import SENSOR_DAY_SCHEMA, SINGLE_SITE_ID, double_fields
from loamflow.sources.csv_tables import hand_over, read_daily_table, write_table_csv
from loamflow.sources.folders import resolve_output_dir, stage
from loamflow.sources.raw_files import HeaderOverrides

_LIGHT_SCHEMA = {"site_id": "bigint", **SENSOR_DAY_SCHEMA, "lux": "double"}
_WEATHER_SCHEMA = {
    "site_id": "bigint",
    "bin_start": "timestamp_ntz",
    **double_fields(*evapotranspiration.SYMBOLS),
}


def daily_et0(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    light_input: str | None = None,
    weather_input: str | None = None,
    duration: float = DEFAULT_DURATION,
    light_headers: HeaderOverrides | None = None,
    weather_headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Compute each site's daily reference evapotranspiration from the light and weather CSV tables.

    The inputs are ``lux_series`` and ``combined_weather``, as written by the two gap-fill plans; an omitted
    input is generated first. For custom column names, ``light_headers`` maps ``sensor``, ``date`` and ``lux``,
    and ``weather_headers`` maps ``bin_start``, ``air_temp``, ``wind`` and ``vp``. If the light table has no
    ``site_id``, it is looked up in the sensor registry. If the weather table has none, both tables are treated as one site.
    A ``duration`` of 86400 gives radiation in consistent units. Writes the CSV table ``daily_et0``.
    """
    tables = Deployment(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    if light_input:
        read_light = partial(
            read_daily_table,
            spark,
            light_input,
            _LIGHT_SCHEMA,
            light_headers,
            optional=["site_id"],
        )
    else:
        tables.check("sensors")
        read_light = partial(
            hand_over,
            tables.filled_series,
            f"{output_dir}/lux_series",
            gapfill.LUX_SERIES_SCHEMA,
        )
    if weather_input:
        read_weather = partial(
            read_daily_table,
            spark,
            weather_input,
            _WEATHER_SCHEMA,
            weather_headers,
            optional=["site_id"],
        )
    else:
        read_weather = partial(
            hand_over,
            tables.combined_weather(),
            f"{output_dir}/combined_weather",
            COMBINED_WEATHER_SCHEMA,
        )

    light, weather = run_concurrently(spark, read_light, read_weather)
    if "site_id" not in weather.columns:
        weather, light = (
            df.withColumn("site_id", F.lit(SINGLE_SITE_ID).cast("bigint"))
            for df in (weather, light)
        )
    elif "site_id" not in light.columns:
        light = fleet.with_site_id(light, tables.sensors)
    et0_df = stage(evapotranspiration.daily_et0(weather, light, duration))
    write_table_csv(
        et0_df.sortWithinPartitions("site_id", "date"), f"{output_dir}/daily_et0"
    )
    return et0_df


def et0_first_days(spark: SparkSession, data_dir: str, days: int = 6) -> DataFrame:
    """Preview the first days of evapotranspiration at every site.

    Returns each site's earliest rows of ``daily_et0``, including those with a null ``et0``.
    """
    tables = Deployment(spark, data_dir)
    et0_df = evapotranspiration.daily_et0(tables.combined_weather(), tables.site_light)
    return timegrid.take_first_days(
        et0_df.select("site_id", "date", "et0"), ["site_id"], days
    )


def sensor_et0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily evapotranspiration from each sensor's own light readings, with radiation in consistent units.

    Returns one row per registered sensor and date in its gap-filled series for which the site has clean weather.
    """
    return Deployment(spark, data_dir).sensor_et0.drop("rain")


def standard_et0(spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Compute each site's evapotranspiration per local day by the full FAO-56 procedure, comparable with published ET0.

    Unlike ``daily_et0``, this uses the temperature range, measured pressure and net longwave radiation.
    ``site_settings`` provides each site's elevation, anemometer height and time zone, which defaults to ``tz``.
    """
    tables = Deployment(spark, data_dir)
    sites = stage(
        evapotranspiration.with_site_metadata(tables.sites, tables.site_settings, tz)
    )
    sensor_timezones = tables.sensors.join(sites, "site_id").select("sensor", "zone")
    daily_radiation = radiation.capped_solar_radiation(
        join_lookup(tables.sensor_readings, sensor_timezones, "sensor"),
        tz=F.col("zone"),
    )
    hourly_weather = clean_weather(tables.station_readings, tables.sites, "1 hour")
    return evapotranspiration.standard_et0(
        hourly_weather, fleet.with_site_id(daily_radiation, tables.sensors), sites
    )


def monthly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain, runoff, evapotranspiration and the change in soil water storage per sensor and month.

    ``water_loss`` is precipitation minus runoff and the change in storage, for comparison with ``et0``.
    """
    tables = Deployment(spark, data_dir)
    return water.monthly_water_balance(tables.sensor_forcing, tables.sensor_et0)


def soil_water_deficit(
    spark: SparkSession, data_dir: str, capacity_mm: float = 60.0
) -> DataFrame:
    """Compute each sensor's running daily soil water deficit, for irrigation and grazing decisions.

    The deficit starts at 0, increases with the sensor's ET0, decreases with rain, and is capped at
    ``capacity_mm``.
    """
    return water.compute_soil_water_deficit(
        Deployment(spark, data_dir).sensor_et0, capacity_mm
    )


def rolling_dryness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's rolling rainfall and evaporative demand, to identify dry conditions.

    Returns one row per site and date with clean weather. The trailing windows cover 7 and 30 calendar days,
    including that date.
    """
    return water.compute_rolling_dryness(Deployment(spark, data_dir).clean_weather)


def rain_events(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Sessionize each station's rain readings into rain events.

    Returns one row per station and event. An event ends when no rain follows within ``max_gap_hours``.
    """
    return storms.detect_rain_events(
        Deployment(spark, data_dir).station_readings, max_gap_hours
    )


def rain_event_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and timing of each sensor's soil moisture rise after every rain event at its site.

    Returns one row per registered sensor and event at the preferred station. Compares the last shallow moisture
    value in the 6 hours before the event with the peak up to 24 hours after it ends.
    """
    tables = Deployment(spark, data_dir)
    sensor_events = stage(
        storms.join_storms_to_sensors(
            storms.detect_rain_events(tables.station_readings), tables.sensor_stations
        )
    )
    return storms.compute_storm_response(sensor_events, tables.sensor_readings)


def unrecorded_rain(
    spark: SparkSession, data_dir: str, min_rise: float = 2.0
) -> DataFrame:
    """Find days when a site's soil moisture rose with no rain in its forcing table, suggesting a failed gauge."""
    tables = Deployment(spark, data_dir)
    return storms.detect_unrecorded_rain(
        tables.day_values, stage(tables.weather_days), min_rise
    )


def drydown_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential soil moisture decay rate for each sensor and dry spell.

    Returns one row per registered sensor and dry spell with at least four days of moisture data. A
    ``retention`` of 0.97 means that 3% of the water is lost each day.
    """
    tables = Deployment(spark, data_dir)
    return storms.drydown_rates(tables.day_values, tables.clean_weather)


def depth_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many hours water takes to travel from each sensor's shallow probe to its deep probe.

    Cross-correlates six-hour moisture changes at the two depths for lags of up to 12 hours, and returns the
    lag with the highest correlation.
    """
    return probes.estimate_depth_lag(Deployment(spark, data_dir).sensor_readings)
