"""Jobs that expose the intermediate tables of the daily products, for tracing the lineage of published values.

Each job corresponds to one operator and returns the DataFrame immediately after that operator is applied.
"""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators import (
    atmosphere,
    audit,
    cleaning,
    evapotranspiration,
    fleet,
    forcing,
    gapfill,
    radiation,
    reshape,
    soil,
    timegrid,
    weather,
)
from loamflow.operators.joins import join_lookup
from loamflow.plans.deployment import Deployment
from loamflow.schemas import (
    FORCING_SCHEMA,
    SENSOR_MEASURES,
    STATION_MEASURES,
    VWC_MEASURES,
)

_LINE_KEYS = ("file_name", "line_no")
_BIN_KEYS = ("site_id", "bin_start")


def filter_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: filter to the preferred station's readings taken at the site location."""
    tables = Deployment(spark, data_dir)
    joined_df = join_lookup(
        tables.station_readings,
        forcing.select_forcing_stations(tables.sites),
        "station_id",
    )
    return forcing.filter_on_site(joined_df).select(
        "site_id", *tables.station_readings.columns
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: replace missing-value sentinels with null."""
    return cleaning.nullify_sentinels(Deployment(spark, data_dir).station_readings)


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: replace sentinels, NaN and infinite values with null."""
    return cleaning.nullify_non_finite(
        null_sentinels(spark, data_dir), STATION_MEASURES
    )


def fallback_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: coalesce each reading's primary and secondary temperatures."""
    coalesced_df = cleaning.coalesce_temperature(null_non_finite(spark, data_dir))
    return coalesced_df.select("seq", "temp_primary", "temp_secondary", "temperature")


def add_utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: add the UTC date of each reading."""
    return timegrid.add_utc_date(
        Deployment(spark, data_dir).station_readings.select("seq", "station_id", "ts")
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: aggregate daily rainfall, temperature extremes, vapour pressure and wind per site."""
    tables = Deployment(spark, data_dir)
    return forcing.finalize_weather_totals(
        forcing.aggregate_site_weather_totals(tables.station_readings, tables.sites),
        ["site_id"],
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: add a zero-based row index to each site's daily weather."""
    return timegrid.row_index(daily_weather(spark, data_dir), ["site_id"])


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station forcing: add null columns for the forcing variables that stations do not measure."""
    return cleaning.ensure_columns(row_index(spark, data_dir), list(FORCING_SCHEMA))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: parse each line's timestamp, keeping the raw text."""
    return timegrid.parse_timestamps(
        Deployment(spark, data_dir).soil_lines.select(*_LINE_KEYS, "time_text")
    )


def unify_vwc_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: normalize each line's volumetric water content (VWC) to percent."""
    return soil.unify_vwc_units(Deployment(spark, data_dir).soil_lines).select(
        *_LINE_KEYS, *VWC_MEASURES
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: replace out-of-range VWC percentages with null."""
    return cleaning.nullify_out_of_range(unify_vwc_units(spark, data_dir), VWC_MEASURES)


def vwc_to_mm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: convert each line's VWC to millimetres of water per soil layer."""
    return soil.vwc_to_mm(null_out_of_range(spark, data_dir))


def profile_soil_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: add each line's total water in the soil profile, in millimetres."""
    return soil.add_profile_soil_moisture(vwc_to_mm(spark, data_dir))


def drop_dead_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: compute daily soil moisture and drop sensors with no valid values."""
    return soil.drop_dead_sensors(
        soil.compute_daily_soil_moisture(Deployment(spark, data_dir).file_days)
    )


def attach_soil_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: join each remaining sensor's soil moisture to its site's daily weather."""
    tables = Deployment(spark, data_dir)
    return forcing.attach_soil_moisture(
        row_index(spark, data_dir), tables.soil_days(tables.file_days)
    )


def soil_moisture_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: add the soil moisture gain since the previous day with weather data."""
    return forcing.add_soil_moisture_gain(attach_soil_moisture(spark, data_dir))


def runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: derive runoff from rainfall and soil moisture gain, keeping both inputs."""
    return forcing.runoff(soil_moisture_gain(spark, data_dir))


def forcing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor forcing: select the final forcing columns without writing any output."""
    return forcing.select_forcing_columns(
        runoff(spark, data_dir), ["sensor", "site_id"]
    )


def distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar radiation: list the distinct sensors in the export."""
    return fleet.distinct_sensors(Deployment(spark, data_dir).sensor_readings)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: suffix the backup download's daily mean columns to distinguish them from the primary's."""
    return gapfill.add_origin_suffix(
        gapfill.compute_daily_sensor_means(Deployment(spark, data_dir).backup_readings),
        "backup",
    )


def filter_sensor(
    spark: SparkSession, data_dir: str, sensor: str | None = None
) -> DataFrame:
    """Solar radiation: filter to one sensor's raw readings, defaulting to the first sensor in the export."""
    return cleaning.filter_sensor(Deployment(spark, data_dir).sensor_readings, sensor)


def sample_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar radiation: compute each reading's sampling interval in seconds."""
    intervals_df = radiation.sample_intervals(
        radiation.light_readings(Deployment(spark, data_dir).sensor_readings)
    )
    return intervals_df.select("seq", "sensor", "ts", "lux", "row_index", "interval_s")


def interval_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar radiation: compute the energy over each reading's sampling interval."""
    return radiation.interval_energy(sample_intervals(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar radiation: sum interval energy by day, using 0 for days with no energy values."""
    return radiation.daily_energy(
        timegrid.add_utc_date(interval_energy(spark, data_dir))
    )


def add_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation audit: add the local date of each reading."""
    return timegrid.add_local_date(Deployment(spark, data_dir).sensor_readings)


def flag_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation audit: flag which measures have a valid observation in each reading."""
    return audit.flag_observations(add_local_date(spark, data_dir))


def daily_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation audit: count observations per sensor and local date, in wide format."""
    return audit.daily_observation_counts(Deployment(spark, data_dir).sensor_readings)


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation audit: unpivot the counts to long format."""
    counts_df = daily_observation_counts(spark, data_dir)
    return reshape.unpivot_series(
        counts_df, ["sensor", "date"], list(audit.COUNT_LABELS), "n_obs"
    )


def relabel_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation audit: relabel the long-format counts with the short labels used in per-sensor charts."""
    labels = {f"n_{measure}": label for measure, label in reshape.SHORT_LABELS.items()}
    return reshape.relabel_variables(unpivot_series(spark, data_dir), labels)


def null_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: parse the backup download's values as numbers, nullifying invalid values and zero moisture."""
    return cleaning.clean_sensor_values(Deployment(spark, data_dir).backup_readings)


def daily_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: compute daily means from the primary download only."""
    return gapfill.compute_daily_sensor_means(
        Deployment(spark, data_dir).sensor_readings
    )


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: compute the date range to fill for each series."""
    return timegrid.compute_series_span(daily_sensor_means(spark, data_dir), ["sensor"])


def calendar_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: add a row of nulls for each date missing from the primary download's daily means."""
    return timegrid.add_missing_dates(daily_sensor_means(spark, data_dir), ["sensor"])


def backfill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: coalesce the primary and backup daily means, keeping both inputs."""
    backup_df = gapfill.compute_daily_sensor_means(
        Deployment(spark, data_dir).backup_readings
    )
    return gapfill.backfill_series(daily_sensor_means(spark, data_dir), backup_df)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: flag the daily means that were filled from the backup download."""
    return gapfill.add_fill_provenance(backfill_series(spark, data_dir))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor gap fill: sort the filled values into output order."""
    return timegrid.sort_series(
        backfill_series(spark, data_dir).select("sensor", "date", *SENSOR_MEASURES),
        ["sensor"],
    )


def add_time_bin(
    spark: SparkSession, data_dir: str, step: str = "24 hours"
) -> DataFrame:
    """Weather gap fill: assign each reading to a time bin."""
    return timegrid.add_time_bin(
        Deployment(spark, data_dir).station_readings.select("seq", "station_id", "ts"),
        step,
    )


def resample_to_grid(
    spark: SparkSession, data_dir: str, step: str = "24 hours"
) -> DataFrame:
    """Weather gap fill: resample each station to time bins; rainfall is null for stations without a rain gauge."""
    tables = Deployment(spark, data_dir)
    return weather.resample_with_gauge_status(
        tables.station_readings, tables.stations, step
    )


def merge_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gap fill: merge each site's stations per bin, recording the source of temperature and rainfall."""
    tables = Deployment(spark, data_dir)
    resampled_df = weather.resample_with_gauge_status(
        tables.station_readings, tables.stations
    )
    return weather.merge_stations(weather.pair_stations(resampled_df, tables.sites))


def saturation_vapor_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gap fill: add saturation vapour pressure alongside the measured humidity."""
    return atmosphere.saturation_vapor_pressure(
        merge_stations(spark, data_dir).select(*_BIN_KEYS, "air_temp", "rh", "vp")
    )


def impute_vapor_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gap fill: impute missing vapour pressure from relative humidity."""
    return atmosphere.impute_vapor_pressure(saturation_vapor_pressure(spark, data_dir))


def vapor_pressure_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gap fill: add vapour pressure deficit, keeping its input columns."""
    return atmosphere.vapor_pressure_deficit(impute_vapor_pressure(spark, data_dir))


def missingness_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather gap fill: compute the remaining missingness of each variable across all sites."""
    return weather.compute_overall_missingness(
        Deployment(spark, data_dir).combined_weather()
    )


def join_weather_lux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evapotranspiration: join the combined weather with each site's pooled daily light."""
    tables = Deployment(spark, data_dir)
    return evapotranspiration.join_weather_lux(
        tables.combined_weather(), tables.site_light
    )


def daily_met_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evapotranspiration: compute the four daily meteorological inputs."""
    return evapotranspiration.daily_met_inputs(join_weather_lux(spark, data_dir))


def net_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evapotranspiration: add incoming and net radiation to the daily inputs."""
    return atmosphere.net_radiation(daily_met_inputs(spark, data_dir))


def vapor_pressure_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evapotranspiration: add saturation vapour pressure and the slope of its curve."""
    return atmosphere.vapor_pressure_slope(
        atmosphere.saturation_vapor_pressure(net_radiation(spark, data_dir), "t")
    )


def penman_monteith_et0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evapotranspiration: compute Penman-Monteith ET0 with all intermediate terms, skipping the CSV round trip."""
    return atmosphere.penman_monteith_et0(vapor_pressure_slope(spark, data_dir))
