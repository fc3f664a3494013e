"""Fleet-wide operators: site and station lookups, light bias relative to peers, and sketch-based aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.clock import hour_number
from loamflow.functions.missing import finite, plausible_vwc
from loamflow.operators.cleaning import (
    clean_station_values,
    coalesce_temperature,
    drop_unidentified_readings,
)
from loamflow.operators.joins import as_of_join, join_lookup
from loamflow.operators.moments import deduplicate_readings
from loamflow.operators.ordered import add_exact_median
from loamflow.operators.reshape import DEPTH_COLUMNS, stack_aggregates
from loamflow.operators.timegrid import add_utc_date

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# These sizes give a standard error of about 0.1% of the count for ranks, and 0.8% for distinct counts.
_QUANTILE_SKETCH_SIZE = 1_000
_SKETCH_BITS = 14


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Return the distinct non-null sensors in the readings."""
    return readings.select("sensor").dropna().distinct()


def with_site_id(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``site_id`` to daily or hourly rows, dropping unregistered sensors."""
    return df.join(sensors.select("sensor", "site_id"), "sensor")


def sensor_stations(sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each registered sensor to the ``station_id`` of its site's preferred station."""
    return sensors.join(sites, "site_id").select(
        "sensor", F.col("preferred_station").alias("station_id")
    )


def attach_weather(
    readings: DataFrame,
    station_readings: DataFrame,
    station_lookup: DataFrame,
    max_age_hours: float = 1,
) -> DataFrame:
    """As-of join each sensor reading to the latest reading from its station in ``station_lookup``."""
    measures = ["temperature", "rh", "wind"]
    weather = deduplicate_readings(
        coalesce_temperature(clean_station_values(station_readings)),
        ["station_id"],
        measures,
    )
    with_station = join_lookup(
        readings.select("seq", "sensor", "ts"), station_lookup, "sensor", "left"
    )
    return as_of_join(with_station, weather, "station_id", max_age_hours).selectExpr(
        "seq",
        "sensor",
        "ts",
        "state.ts AS station_ts",
        "state.temperature AS air_temp",
        "state.rh",
        "state.wind",
    )


def compute_light_bias(
    readings: DataFrame, sensors: DataFrame, min_sensors: int = 3, min_lux: float = 1000
) -> DataFrame:
    """Compute each sensor's median ratio of hourly lux to the site median, over hours when that is at least ``min_lux``."""
    valid_readings = drop_unidentified_readings(readings).filter(
        finite("lux").isNotNull()
    )
    hourly = with_site_id(
        valid_readings.groupBy("sensor", hour_number("ts").alias("hour")).agg(
            F.avg("lux").alias("lux")
        ),
        sensors,
    )
    return (
        add_exact_median(
            hourly, F.col("lux"), ["site_id", "hour"], "typical", min_sensors
        )
        .filter(F.col("typical") >= min_lux)
        .groupBy("sensor", "site_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.median(F.col("lux") / F.col("typical")).alias("median_ratio"),
        )
    )


def estimate_moisture_quantiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of plausible moisture values per site and depth. Only KLL sketches are shuffled."""
    vwc_by_depth = {
        depth: plausible_vwc(column) for depth, column in DEPTH_COLUMNS.items()
    }
    aggs_by_depth = {
        depth: {
            "n_values": F.count(value),
            "sketch": F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE),
        }
        for depth, value in vwc_by_depth.items()
    }
    with_site = join_lookup(readings, sensors.select("sensor", "site_id"), "sensor")
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    sketches = stack_aggregates(with_site, ["site_id"], "depth", aggs_by_depth)
    return sketches.filter(F.col("n_values") > 0).select(
        "site_id", "depth", "n_values", *quantiles
    )


def estimate_fleet_activity(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sensors, distinct readings and 7-day active sensors per UTC date.

    Each date's HLL sketch of sensors is exploded to the seven dates whose trailing window includes it.
    """

    def hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)

    def same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    daily = (
        add_utc_date(
            drop_unidentified_readings(
                primary.select("sensor", "ts").union(backup.select("sensor", "ts"))
            )
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("n_rows"),
            hll_sketch("sensor").alias("sensors"),
            F.hll_sketch_estimate(hll_sketch("sensor", "ts")).alias("n_readings"),
        )
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            same_day_value(F.col("n_rows")).alias("n_rows"),
            same_day_value(F.hll_sketch_estimate("sensors")).alias("n_sensors"),
            same_day_value(F.col("n_readings")).alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("n_sensors_7d"),
        )
        .filter(F.col("n_rows").isNotNull())
    )
