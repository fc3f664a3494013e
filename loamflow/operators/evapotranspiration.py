"""Daily reference evapotranspiration (ET0) for sites and sensors, from weather and light."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.functions.clock import DAY_SECONDS, HOUR_SECONDS, resolve_timezone
from loamflow.functions.missing import null_if_out_of_range
from loamflow.operators.atmosphere import (
    DEFAULT_DURATION,
    evapotranspiration_terms,
    pressure_at_elevation,
    standard_evapotranspiration,
    wind_at_two_metres,
)
from loamflow.operators.ordered import add_exact_median
from loamflow.operators.timegrid import add_local_date

# Maps weather columns to their symbols in the Penman-Monteith equation.
SYMBOLS = {"air_temp": "t", "wind": "u2", "vp": "ea"}


def join_weather_lux(weather: DataFrame, light: DataFrame) -> DataFrame:
    """Add ``date`` and that day's ``lux``, the unweighted mean over the site's sensors, to each weather bin.

    Light is aggregated before the join so that sites with several sensors do not fan out the weather rows.
    """
    site_lux = light.groupBy("site_id", "date").agg(F.avg("lux").alias("lux"))
    return weather.withColumn("date", F.to_date("bin_start")).join(
        site_lux, ["site_id", "date"], "left"
    )


def daily_met_inputs(weather_lux: DataFrame) -> DataFrame:
    """Average the four ET0 inputs over the bins of each site and date."""
    means = [
        F.avg(column).alias(symbol)
        for column, symbol in {**SYMBOLS, "lux": "lux"}.items()
    ]
    return weather_lux.groupBy("site_id", "date").agg(*means)


def daily_et0(
    weather: DataFrame, light: DataFrame, duration: float = DEFAULT_DURATION
) -> DataFrame:
    """Compute ET0 and its terms per site and weather date. ``light`` holds daily ``lux`` by sensor, with ``site_id``."""
    terms = evapotranspiration_terms(
        daily_met_inputs(join_weather_lux(weather, light)), duration
    )
    return terms.select(
        "site_id",
        "date",
        "t",
        "u2",
        "ea",
        "lux",
        "rs",
        "rn",
        "delta",
        "es",
        "gamma",
        "et0",
    )


def sensor_et0(weather: DataFrame, light: DataFrame) -> DataFrame:
    """Compute ET0 in consistent units per sensor and weather date from the sensor's lux, and include site ``rain``."""
    sensor_lux = light.select("sensor", "site_id", "date", "lux")
    daily_inputs = sensor_lux.join(
        weather.withColumnsRenamed(SYMBOLS), ["site_id", "date"]
    )
    return evapotranspiration_terms(daily_inputs, DAY_SECONDS).select(
        "sensor", "site_id", "date", "rs", "et0", "rain"
    )


def with_site_metadata(sites: DataFrame, settings: DataFrame, tz: str) -> DataFrame:
    """Return each site's range-checked ``lat``, ``elevation_m`` and ``wind_height_m``, and its ``zone`` (default ``tz``)."""
    valid_ranges = {
        "lat": (-90, 90),
        "elevation_m": (-500, 9_000),
        "wind_height_m": (0.5, 100),
    }
    validated_columns = [
        null_if_out_of_range(column, *bounds).alias(column)
        for column, bounds in valid_ranges.items()
    ]
    joined = sites.join(settings, "site_id", "left")
    return joined.select(
        "site_id", *validated_columns, resolve_timezone("time_zone", tz).alias("zone")
    )


def standard_et0(
    hourly_weather: DataFrame,
    radiation: DataFrame,
    sites: DataFrame,
    min_hours: int = 20,
) -> DataFrame:
    """Compute full FAO-56 ET0 for each site and local date with at least ``min_hours`` of temperature data.

    ``sites`` is the output of ``with_site_metadata``. ``radiation`` is capped radiation by sensor, with ``site_id``.
    Site radiation is the median over sensors with at least ``min_hours`` of coverage, which is robust to a shaded
    sensor. ``rs_measured`` indicates whether a measurement was available.
    """
    daily_weather = (
        add_local_date(
            hourly_weather.withColumnRenamed("bin_start", "ts").join(sites, "site_id"),
            F.col("zone"),
        )
        .groupBy("site_id", "date", "lat", "elevation_m", "wind_height_m")
        .agg(
            F.count("air_temp").alias("n_hours"),
            F.min("air_temp").alias("t_min"),
            F.max("air_temp").alias("t_max"),
            F.avg("vp").alias("ea"),
            wind_at_two_metres(F.avg("wind"), F.col("wind_height_m")).alias("u2"),
            F.coalesce(
                F.avg("pressure"), pressure_at_elevation(F.col("elevation_m"))
            ).alias("pressure"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
    valid_radiation = radiation.filter(F.col("covered_s") >= min_hours * HOUR_SECONDS)
    site_radiation = (
        add_exact_median(valid_radiation, F.col("srad"), ["site_id", "date"], "rs")
        .select("site_id", "date", "rs")
        .distinct()
    )
    daily_inputs = daily_weather.join(
        site_radiation, ["site_id", "date"], "left"
    ).withColumn("rs_measured", F.col("rs").isNotNull())
    columns = [
        "site_id",
        "date",
        "t_min",
        "t_max",
        "ea",
        "u2",
        "ra",
        "rs",
        "rs_measured",
        "rn",
        "et0",
    ]
    return standard_evapotranspiration(daily_inputs).select(columns)
