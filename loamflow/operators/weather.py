"""Build each site's weather series from its preferred station, filling gaps from its fallback station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.clock import HOUR_SECONDS, parse_step_seconds
from loamflow.functions.stats import correlation, pct_missing, root_mean_square
from loamflow.operators.atmosphere import (
    impute_vapor_pressure,
    saturation_vapor_pressure,
    vapor_pressure_deficit,
)
from loamflow.operators.cleaning import (
    clean_station_values,
    ensure_columns,
    nullify_nans,
    nullify_non_finite,
)
from loamflow.operators.joins import join_lookup
from loamflow.operators.moments import deduplicate_into_blocks, aggregate_in_partitions
from loamflow.operators.reshape import stack
from loamflow.operators.timegrid import add_time_bin
from loamflow.schemas import STATION_MEASURES, double_fields

STATION_ROLES = ("preferred", "fallback")
SHARED_MEASURES = ("pressure", "rh", "vp", "wind", "rain")
WEATHER_COLUMNS = ("air_temp", *SHARED_MEASURES, "es", "vpd")
COMBINED_WEATHER_SCHEMA = {
    "site_id": "bigint",
    "bin_start": "timestamp_ntz",
    **double_fields(*WEATHER_COLUMNS),
}


def _aggregate_measure(measure: str, values: Column) -> Column:
    """Return the aggregate expression for a measure: sum for rain, mean for all others."""
    return F.sum(values) if measure == "rain" else F.avg(values)


def resample_to_grid(
    readings: DataFrame,
    step: str = "24 hours",
    keys: Sequence[str] = ("station_id",),
    empty_sum: float | None = 0.0,
) -> DataFrame:
    """Aggregate each measure and ``n_readings`` per key and non-empty time bin. Missing measure columns are null.

    If the rain column exists, bins with no rain values default to ``empty_sum``. Non-finite results become null.
    """
    binned = add_time_bin(
        nullify_nans(ensure_columns(readings, STATION_MEASURES), STATION_MEASURES), step
    )
    aggregates = [
        _aggregate_measure(measure, F.col(measure)).alias(measure)
        for measure in STATION_MEASURES
    ]
    grid = binned.groupBy(*keys, "bin_start").agg(
        F.count("*").alias("n_readings"), *aggregates
    )
    if "rain" in readings.columns:
        grid = grid.withColumn("rain", F.coalesce("rain", F.lit(empty_sum)))
    return nullify_non_finite(grid, STATION_MEASURES)


def clean_and_resample(readings: DataFrame, step: str) -> DataFrame:
    """Set sentinel values to null and apply ``resample_to_grid``, leaving rain null for bins with no rain values."""
    grid = resample_to_grid(clean_station_values(readings), step, empty_sum=None)
    return grid.select(
        "station_id",
        "bin_start",
        "n_readings",
        "temp_primary",
        "temp_secondary",
        *SHARED_MEASURES,
    )


def unpivot_station_roles(sites: DataFrame) -> DataFrame:
    """Unpivot sites to one row per site and assigned station, with the station's ``role``."""
    columns_by_role = {
        role: {"station_id": F.col(f"{role}_station")} for role in STATION_ROLES
    }
    return stack(sites, ["site_id"], "role", columns_by_role).filter(
        F.col("station_id").isNotNull()
    )


def _role_pivot_aggregates() -> list[Column]:
    """Return aggregate expressions that pivot on ``role`` into ``<measure>_preferred`` and ``<measure>_fallback``."""
    return [
        _aggregate_measure(
            measure, F.when(F.col("role") == role, F.col(measure))
        ).alias(f"{measure}_{role}")
        for role in STATION_ROLES
        for measure in STATION_MEASURES
    ]


def pair_stations(
    grid: DataFrame, sites: DataFrame, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Pivot both stations' values into one row per site and time bin for which either station has data."""
    return (
        grid.join(unpivot_station_roles(sites), list(keys))
        .groupBy("site_id", "bin_start")
        .agg(*_role_pivot_aggregates())
    )


def resample_and_pair_stations(
    readings: DataFrame,
    sites: DataFrame,
    step: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Combine ``clean_and_resample`` and ``pair_stations`` in one aggregation, since a streaming query allows only one.

    In batch jobs, pass the DataFrame that ``readings`` was derived from as ``sized_like`` to keep partitions small.
    """

    def bin_and_join_sites(df: DataFrame) -> DataFrame:
        return join_lookup(
            add_time_bin(clean_station_values(df), step),
            unpivot_station_roles(sites),
            "station_id",
        )

    def pivot_by_role(binned: DataFrame, keys: list[str]) -> DataFrame:
        return binned.groupBy(*keys).agg(*_role_pivot_aggregates())

    if sized_like is None:
        return pivot_by_role(bin_and_join_sites(readings), ["site_id", "bin_start"])
    return aggregate_in_partitions(
        bin_and_join_sites(readings),
        "site_id",
        "bin_start",
        pivot_by_role,
        bin_and_join_sites(sized_like),
    )


def merge_stations(paired: DataFrame) -> DataFrame:
    """Coalesce each variable from the preferred and fallback stations, recording the source of temperature and rain.

    Both gauges measure the same rainfall, so their values are never summed. The fallback has no primary thermometer.
    """

    def label_source(preferred_value: Column, fallback_column: str) -> Column:
        return F.when(preferred_value.isNotNull(), "preferred").when(
            F.col(fallback_column).isNotNull(), "fallback"
        )

    preferred_temp = F.coalesce("temp_primary_preferred", "temp_secondary_preferred")
    return paired.select(
        "site_id",
        "bin_start",
        F.coalesce(preferred_temp, "temp_secondary_fallback").alias("air_temp"),
        *[
            F.coalesce(f"{measure}_preferred", f"{measure}_fallback").alias(measure)
            for measure in SHARED_MEASURES
        ],
        label_source(preferred_temp, "temp_secondary_fallback").alias("temp_source"),
        label_source(F.col("rain_preferred"), "rain_fallback").alias("rain_source"),
    )


def merge_stations_with_vapor_terms(paired: DataFrame) -> DataFrame:
    """Apply ``merge_stations``, then derive the vapour pressure terms from the merged values."""
    return vapor_pressure_deficit(
        impute_vapor_pressure(saturation_vapor_pressure(merge_stations(paired)))
    )


def resample_with_gauge_status(
    readings: DataFrame,
    stations: DataFrame,
    step: str = "24 hours",
    keys: Sequence[str] = ("station_id",),
    empty_sum: float | None = 0.0,
) -> DataFrame:
    """Apply ``resample_to_grid`` and set rain to null for stations known to have no rain gauge."""
    gauge_status = stations.select(*keys, "has_rain_gauge")
    grid = resample_to_grid(readings, step, keys, empty_sum).join(
        gauge_status, list(keys), "left"
    )
    has_gauge = F.coalesce("has_rain_gauge", F.lit(True))
    return grid.withColumn("rain", F.when(has_gauge, F.col("rain"))).drop(
        "has_rain_gauge"
    )


def gap_fill_weather(
    readings: DataFrame,
    sites: DataFrame,
    stations: DataFrame,
    step: str = "24 hours",
    keys: Sequence[str] = ("station_id",),
    empty_sum: float | None = 0.0,
) -> DataFrame:
    """Build the legacy combined weather series.

    Duplicates are counted, the -9999 sentinel is treated as data, and a preferred gauge with no values reports 0,
    which overrides the fallback. Pass ``empty_sum=None`` to use the fallback gauge in that case. ``clean_weather``
    fixes all three issues.
    """
    paired = pair_stations(
        resample_with_gauge_status(readings, stations, step, keys, empty_sum),
        sites,
        keys,
    )
    return merge_stations_with_vapor_terms(paired).select(*COMBINED_WEATHER_SCHEMA)


def clean_weather(readings: DataFrame, sites: DataFrame, step: str) -> DataFrame:
    """Build the combined weather series from deduplicated readings, keeping the latest version of each.

    Sentinel values are set to null, and the fallback gauge is used when the preferred gauge has no values.
    """
    deduplicated = deduplicate_into_blocks(readings, ["station_id"], STATION_MEASURES)
    # Sub-hourly bins hold about one reading each, so pre-aggregating before the join would not reduce the data.
    if parse_step_seconds(step) < HOUR_SECONDS:
        paired = resample_and_pair_stations(
            deduplicated, sites, step, sized_like=readings
        )
    else:
        paired = pair_stations(clean_and_resample(deduplicated, step), sites)
    return merge_stations_with_vapor_terms(paired).select(
        *COMBINED_WEATHER_SCHEMA, "temp_source", "rain_source"
    )


def clean_daily_weather(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Apply ``clean_weather`` at daily resolution, keyed by UTC ``date``."""
    daily = clean_weather(readings, sites, "24 hours")
    return daily.withColumn("bin_start", F.to_date("bin_start")).withColumnRenamed(
        "bin_start", "date"
    )


def compute_overall_missingness(
    weather: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the bin count and the percentage of bins missing each variable. Bins with no readings are not counted."""
    short_names = {"air_temp": "temp", "pressure": "press"}
    missing_pcts = [
        pct_missing(column).alias(f"pct_missing_{short_names.get(column, column)}")
        for column in ("air_temp", "pressure", "rh", "vp", "vpd", "wind", "rain")
    ]
    return weather.groupBy(*keys).agg(F.count("*").alias("n"), *missing_pcts)


def compute_station_agreement(paired: DataFrame) -> DataFrame:
    """Compute agreement metrics between the two stations per site and variable, over hours where both have a value."""
    columns_by_measure = {
        measure: {role: F.col(f"{measure}_{role}") for role in STATION_ROLES}
        for measure in ("temp_secondary", *SHARED_MEASURES)
    }
    difference = F.col("preferred") - F.col("fallback")
    return (
        stack(paired, ["site_id"], "variable", columns_by_measure)
        .filter(difference.isNotNull())
        .groupBy("site_id", "variable")
        .agg(
            F.count("*").alias("n_hours"),
            *[F.avg(role).alias(f"mean_{role}") for role in STATION_ROLES],
            F.avg(F.abs(difference)).alias("mae"),
            root_mean_square(difference).alias("rmse"),
            correlation(*STATION_ROLES).alias("correlation"),
        )
    )
