"""Row-level filters and cleaning steps. Jobs define "missing" differently, so each applies the steps it needs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions.geo import quantize_coordinate
from loamflow.functions.missing import (
    SENTINEL,
    finite,
    nan_to_null,
    null_double,
    null_if_equal,
    null_if_out_of_range,
)
from loamflow.functions.parsing import parse_number
from loamflow.schemas import (
    SENSOR_MEASURES,
    STATION_MEASURES,
    VWC_MEASURES,
    SchemaError,
)


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns({column: transform(column) for column in columns})


def normalize_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``.

    If several source names map to one target, the first one present is used. Raises ``SchemaError`` if none is.
    """
    sources = {}
    for source, target in mapping.items():
        if source in df.columns:
            sources.setdefault(target, source)
    if missing := [
        source for source, target in mapping.items() if target not in sources
    ]:
        raise SchemaError(f"required column {' or '.join(missing)} is absent")
    return df.select(
        *[
            F.col(f"`{source.replace('`', '``')}`").alias(target)
            for target, source in sources.items()
        ]
    )


def ensure_columns(df: DataFrame, optional: Sequence[str]) -> DataFrame:
    """Add any missing ``optional`` columns as null doubles."""
    return df.withColumns(
        {column: null_double() for column in optional if column not in df.columns}
    )


def drop_unidentified_readings(
    readings: DataFrame, keys: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Drop readings with a null key or timestamp."""
    return readings.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*keys, "ts"))
    )


def filter_sensor(readings: DataFrame, sensor: str | None = None) -> DataFrame:
    """Keep readings that exactly match ``sensor``. If omitted, look up the first sensor in arrival order."""
    if sensor is None:
        first_row = (
            readings.dropna(subset=["sensor"]).orderBy("seq").select("sensor").first()
        )
        sensor = first_row.sensor if first_row else None
    return readings.filter(F.col("sensor") == sensor)


def filter_location(
    readings: DataFrame,
    lat: Column | float | None = None,
    lon: Column | float | None = None,
    digits: int = 2,
) -> DataFrame:
    """Keep readings at the target coordinates, to ``digits`` decimals, since stations also log while in transit.

    No filter is applied where either target coordinate is missing.
    """
    lat, lon = (finite(F.lit(target).cast("double")) for target in (lat, lon))
    lat_matches = quantize_coordinate("lat", digits) == quantize_coordinate(lat, digits)
    lon_matches = quantize_coordinate("lon", digits) == quantize_coordinate(lon, digits)
    return readings.filter(lat.isNull() | lon.isNull() | (lat_matches & lon_matches))


def nullify_sentinels(
    df: DataFrame, columns: Sequence[str] = STATION_MEASURES, sentinel: float = SENTINEL
) -> DataFrame:
    """Replace the missing-value sentinel with null."""
    return _transform_columns(
        df, columns, lambda column: null_if_equal(column, sentinel)
    )


def nullify_nans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null."""
    return _transform_columns(df, columns, nan_to_null)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return _transform_columns(df, columns, finite)


def nullify_out_of_range(
    df: DataFrame, columns: Sequence[str], low: float = 0, high: float = 100
) -> DataFrame:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return _transform_columns(
        df, columns, lambda column: null_if_out_of_range(column, low, high)
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the string columns among ``columns`` as numbers. Unparseable values become null."""
    dtypes = dict(df.dtypes)
    return _transform_columns(
        df, [column for column in columns if dtypes[column] == "string"], parse_number
    )


def nullify_zeros(df: DataFrame, columns: Sequence[str] = VWC_MEASURES) -> DataFrame:
    """Replace exact zeros with null, since a disconnected soil probe reports zero."""
    return _transform_columns(df, columns, lambda column: null_if_equal(column, 0))


def coalesce_temperature(
    readings: DataFrame, priority: Sequence[str] = ("temp_secondary", "temp_primary")
) -> DataFrame:
    """Add ``temperature``, the first non-null probe value in ``priority`` order."""
    return readings.withColumn("temperature", F.coalesce(*priority))


def clean_station_values(readings: DataFrame) -> DataFrame:
    """Replace sentinel and non-finite station measures with null."""
    measures = [measure for measure in STATION_MEASURES if measure in readings.columns]
    return nullify_non_finite(nullify_sentinels(readings, measures), measures)


def clean_sensor_values(readings: DataFrame) -> DataFrame:
    """Coerce either download's measures to finite numbers or null. Zero moisture is a fault; zero lux is valid (night)."""
    return nullify_zeros(
        nullify_non_finite(coerce_numbers(readings, SENSOR_MEASURES), SENSOR_MEASURES)
    )
