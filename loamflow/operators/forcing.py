"""Daily forcing tables: the weather, soil moisture and runoff that drive a crop and soil model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.geo import quantize_coordinate
from loamflow.functions.missing import all_of
from loamflow.operators.cleaning import (
    clean_station_values,
    ensure_columns,
    coalesce_temperature,
    filter_location,
)
from loamflow.operators.joins import salted_join
from loamflow.operators.soil import classify_files
from loamflow.operators.timegrid import add_utc_date, row_index
from loamflow.schemas import FORCING_SCHEMA

# Required model inputs. Precipitation is also required, but is never null.
MODEL_INPUTS = (
    "min_temperature",
    "max_temperature",
    "soil_moisture",
    "vpeff",
    "uavg",
    "srad",
)


def select_forcing_columns(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and the forcing columns in schema order, adding missing columns as nulls."""
    return ensure_columns(daily, list(FORCING_SCHEMA)).select(*keys, *FORCING_SCHEMA)


def weather_totals(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mergeable partial aggregates (sums, counts, min and max) of cleaned readings per key and UTC date."""
    cleaned = coalesce_temperature(
        clean_station_values(readings.filter(F.col("ts").isNotNull()))
    )
    return (
        add_utc_date(cleaned)
        .groupBy(*keys, "date")
        .agg(
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            *[
                F.sum(column).alias(f"{column}_sum")
                for column in ("rain", "vp", "wind")
            ],
            *[F.count(column).alias(f"{column}_count") for column in ("vp", "wind")],
        )
    )


def merge_weather_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the partial aggregates from ``weather_totals`` by key and date."""
    additive_columns = [
        column for column in totals.columns if column.endswith(("_sum", "_count"))
    ]
    return totals.groupBy(*keys, "date").agg(
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        *[F.sum(column).alias(column) for column in additive_columns],
    )


def finalize_weather_totals(
    totals: DataFrame, keys: Sequence[str], empty_sum: float | None = 0.0
) -> DataFrame:
    """Convert partial aggregates to daily weather. Precipitation defaults to ``empty_sum`` on days without rain values."""
    return totals.select(
        *keys,
        "date",
        F.coalesce("rain_sum", F.lit(empty_sum)).alias("precipitation"),
        "min_temperature",
        "max_temperature",
        F.try_divide("vp_sum", "vp_count").alias("vpeff"),
        F.try_divide("wind_sum", "wind_count").alias("uavg"),
    )


def aggregate_daily_weather(
    readings: DataFrame, keys: Sequence[str], empty_sum: float | None = 0.0
) -> DataFrame:
    """Compute total rain, min and max temperature, and mean vapour pressure and wind per key and UTC date."""
    return finalize_weather_totals(weather_totals(readings, keys), keys, empty_sum)


def select_forcing_stations(sites: DataFrame) -> DataFrame:
    """Return each site's preferred station and the coordinates where that station is expected to be."""
    return sites.selectExpr(
        "site_id",
        "preferred_station AS station_id",
        "lat AS site_lat",
        "lon AS site_lon",
    )


def filter_on_site(joined: DataFrame) -> DataFrame:
    """Keep rows recorded at the site's coordinates. The input must be joined with ``select_forcing_stations``."""
    return filter_location(joined, F.col("site_lat"), F.col("site_lon"))


def aggregate_site_weather_totals(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute ``weather_totals`` per site, pre-aggregating by station and position before the join to sites."""
    quantized = readings.withColumns(
        {axis: quantize_coordinate(axis) / 100 for axis in ("lat", "lon")}
    )
    position_totals = weather_totals(quantized, ["station_id", "lat", "lon"])
    return merge_weather_totals(
        filter_on_site(
            position_totals.join(select_forcing_stations(sites), "station_id")
        ),
        ["site_id"],
    )


def weather_days(site_totals: DataFrame) -> DataFrame:
    """Build each site's forcing table from its weather totals."""
    return select_forcing_columns(
        row_index(finalize_weather_totals(site_totals, ["site_id"]), ["site_id"]),
        ["site_id"],
    )


def station_forcing(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Build each site's forcing table from its preferred station's on-site readings."""
    return weather_days(aggregate_site_weather_totals(readings, sites))


def attach_soil_moisture(weather: DataFrame, soil_days: DataFrame) -> DataFrame:
    """Expand site weather to one row per date and sensor with soil data, adding its soil moisture where available.

    Soil moisture is attached with a union and window instead of a join, so later per-sensor windows can reuse the
    same shuffle and sort.
    """
    keys = ["site_id", "sensor"]
    valid_soil = soil_days.select(*keys, "date", "soil_moisture").dropna(
        subset="soil_moisture"
    )
    sensor_weather = salted_join(
        weather.drop("soil_moisture"),
        valid_soil.select(*keys).distinct(),
        "site_id",
        "date",
    )
    soil_first_window = Window.partitionBy(*keys).orderBy(
        "date", F.asc_nulls_last("own")
    )
    is_same_day = F.lag("date").over(soil_first_window) == F.col("date")
    return (
        sensor_weather.unionByName(
            valid_soil.withColumnRenamed("soil_moisture", "own"),
            allowMissingColumns=True,
        )
        .withColumn(
            "soil_moisture", F.when(is_same_day, F.lag("own").over(soil_first_window))
        )
        .filter(F.col("own").isNull())
        .select(
            *keys, *weather.drop("site_id", "soil_moisture").columns, "soil_moisture"
        )
    )


def add_soil_moisture_gain(
    forcing: DataFrame, keys: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Add ``gain``, the change in soil moisture since the previous row, regardless of any gap in dates."""
    previous_moisture = F.lag("soil_moisture").over(
        Window.partitionBy(*keys).orderBy("date")
    )
    return forcing.withColumn("gain", F.col("soil_moisture") - previous_moisture)


def runoff(forcing: DataFrame) -> DataFrame:
    """Add ``runoff``, the rain not absorbed by the soil. It is null on dry days and where ``gain`` is null."""
    rain = F.col("precipitation")
    gain = F.col("gain")
    zero = F.lit(0.0)
    excess_rain = F.greatest(zero, rain - F.greatest(gain, zero))
    return forcing.withColumn(
        "runoff", F.when((rain > 0) & gain.isNotNull(), excess_rain)
    )


def sensor_forcing(weather: DataFrame, soil_days: DataFrame) -> DataFrame:
    """Build a forcing table for each sensor with soil data from the site tables. ``soil_days`` must have ``site_id``."""
    with_gain = add_soil_moisture_gain(
        attach_soil_moisture(weather, soil_days), ["site_id", "sensor"]
    )
    return select_forcing_columns(runoff(with_gain), ["sensor", "site_id"])


def forcing_coverage(forcing: DataFrame) -> DataFrame:
    """Count the total days and the days with soil moisture in each sensor's forcing table."""
    return forcing.groupBy("sensor", "site_id").agg(
        F.count("*").alias("n_days"), F.count("soil_moisture").alias("n_soil_days")
    )


def find_sensors_without_forcing(
    file_days: DataFrame, sensors: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the files and registered sensors that produce no forcing table, with the reason in ``status``.

    In addition to the statuses from ``classify_files``, the reason can be ``no_file``, ``unlisted`` (a usable file
    whose sensor has no site) or ``no_weather`` (the site has no weather data).
    """
    expected_files = sensors.select(
        F.concat("sensor", F.lit(".csv")).alias("file_name"), "site_id"
    )
    return find_files_without_forcing(
        classify_files(file_days).join(expected_files, "file_name", "full"), weather
    )


def find_files_without_forcing(statuses: DataFrame, weather: DataFrame) -> DataFrame:
    """Like ``find_sensors_without_forcing``, but for ``classify_files`` rows that already have ``site_id``."""
    sites_with_weather = (
        weather.select("site_id").distinct().withColumn("forced", F.lit(True))
    )
    status = F.coalesce("status", F.lit("no_file"))
    reason = (
        F.when(status != "usable", status)
        .when(F.col("site_id").isNull(), "unlisted")
        .when(F.col("forced").isNull(), "no_weather")
    )
    return (
        statuses.join(sites_with_weather, "site_id", "left")
        .withColumn("status", reason)
        .dropna(subset="status")
        .drop("forced")
    )


def add_radiation(forcing: DataFrame, radiation: DataFrame) -> DataFrame:
    """Join each sensor's ``srad`` and add ``complete``, which is true when all ``MODEL_INPUTS`` are non-null."""
    is_complete = all_of(F.col(column).isNotNull() for column in MODEL_INPUTS)
    joined = forcing.drop("srad").join(radiation, ["sensor", "date"], "left")
    return joined.select(*forcing.columns, is_complete.alias("complete"))
