"""Plans for validating, merging and gap-filling weather station data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.operators import fleet, neighbours, stations, weather
from loamflow.operators.neighbours import MAX_DISTANCE_M
from loamflow.parallel import run_concurrently
from loamflow.plans.deployment import Deployment
from loamflow.plans.outputs import write_combined_weather
from loamflow.sources.folders import resolve_output_dir, publishing, stage


def gap_fill_weather(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    step: str = "24 hours",
) -> DataFrame:
    """Combine each site's two stations into one best-available series with vapour pressure deficit.

    This is the legacy method, which treats the -9999 sentinel as a real value; ``clean_daily_weather`` is
    the corrected version. Writes the CSV tables ``combined_weather`` and ``weather_missingness``.
    """
    combined = stage(Deployment(spark, data_dir).combined_weather(step))
    write_combined_weather(combined, resolve_output_dir(spark, output))
    return combined


def weather_missingness(
    spark: SparkSession, data_dir: str, step: str = "24 hours"
) -> DataFrame:
    """Report missingness per site and variable after the site's stations are combined.

    Days on which neither station reported are excluded, and a 0 from a failed gauge counts as rain data.
    """
    return weather.compute_overall_missingness(
        Deployment(spark, data_dir).combined_weather(step), ["site_id"]
    )


def station_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every station's irregular readings to an hourly grid, excluding sentinel values.

    Returns one row per station and UTC hour with a reading. Rain is summed and other measures are averaged.
    """
    return Deployment(spark, data_dir).hourly_grid


def clean_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each site's stations by day, excluding duplicates, sentinel values and failed gauges.

    Returns one row per site and UTC date, with value provenance. Deduplication keeps the last copy of a
    reading, and each variable comes from the preferred station if it has any value that day.
    """
    return Deployment(spark, data_dir).clean_weather


def ten_minute_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each site's stations on a ten-minute grid, so that outages shorter than a day are filled too.

    Applies the same rules as ``clean_daily_weather``. Empty bins are not created, and values are not
    forward-filled.
    """
    tables = Deployment(spark, data_dir)
    return weather.clean_weather(
        tables.station_readings, tables.sites, "10 minutes"
    ).select(*weather.COMBINED_WEATHER_SCHEMA)


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each site's two stations, to assess whether one can fill the other's gaps.

    Returns one row per site and variable, computed over the hours in which both stations have a value.
    """
    tables = Deployment(spark, data_dir)
    return weather.compute_station_agreement(
        weather.pair_stations(tables.hourly_grid, tables.sites)
    )


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's location history, to help choose the location filter for forcing.

    Returns one row per station and 0.01-degree grid cell. ``is_main`` flags the cell with the most
    readings.
    """
    return stations.summarize_station_locations(
        Deployment(spark, data_dir).station_readings
    )


def quarantine_station_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the station readings and return the fault flags of the quarantined rows.

    Valid readings are written unchanged to ``validated/accepted``, and invalid ones with their flags to
    ``validated/quarantine``. The two Parquet tables are published atomically.
    """
    tables = Deployment(spark, data_dir)
    flagged = stations.flag_faults(tables.station_readings, tables.stations)
    accepted = flagged.filter(~F.col("faulty")).select(*tables.station_readings.columns)
    quarantined = flagged.filter("faulty").drop("faulty")
    validated_dir = f"{resolve_output_dir(spark, output)}/validated"
    with publishing(spark, validated_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda: accepted.write.parquet(f"{staging_dir}/accepted"),
            lambda: quarantined.write.parquet(f"{staging_dir}/quarantine"),
        )
    published_df = spark.read.schema(quarantined.schema).parquet(
        f"{validated_dir}/quarantine"
    )
    return published_df.select("seq", "station_id", *stations.FAULT_FLAGS)


def neighbour_site_fill(
    spark: SparkSession, data_dir: str, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Impute daily weather missing at both of a site's stations from the nearest site that has a value.

    Returns one row per missing value in a site's date range, with the donor site and its distance, or nulls
    if there is no donor within ``max_distance_m``. Only measured values are used for imputation.
    """
    tables = Deployment(spark, data_dir)
    unpivoted_df = stage(
        neighbours.unpivot_site_weather(tables.clean_weather, tables.sites)
    )
    return neighbours.impute_from_neighbours(unpivoted_df, max_distance_m)


def gapless_daily_weather(
    spark: SparkSession, data_dir: str, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Build the continuous daily weather that model runs require, from measured, neighbouring or interpolated values.

    Returns one row per site, date and variable. Values that cannot be filled have the source ``missing``.
    """
    tables = Deployment(spark, data_dir)
    unpivoted_df = stage(
        neighbours.unpivot_site_weather(tables.clean_weather, tables.sites)
    )
    return neighbours.fill_weather_gaps(unpivoted_df, max_distance_m)


def weather_fill_skill(
    spark: SparkSession, data_dir: str, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Evaluate each weather gap-fill method with leave-one-out cross-validation over the observed days.

    Returns one row per site, variable and method: nearest neighbour, linear interpolation within the site, or
    zero fill for rain. ``bias`` is the mean of estimated minus observed values.
    """
    tables = Deployment(spark, data_dir)
    return neighbours.cross_validate_fill_methods(
        stage(neighbours.unpivot_site_weather(tables.clean_weather, tables.sites)),
        max_distance_m,
    )


def readings_with_weather(
    spark: SparkSession, data_dir: str, max_age_hours: float = 1.0
) -> DataFrame:
    """As-of join each sensor reading to the latest weather from its site's preferred station.

    All sensor readings are kept. Weather columns are null if the latest station reading is older than ``max_age_hours``.
    """
    tables = Deployment(spark, data_dir)
    return fleet.attach_weather(
        tables.sensor_readings,
        tables.station_readings,
        tables.sensor_stations,
        max_age_hours,
    )
