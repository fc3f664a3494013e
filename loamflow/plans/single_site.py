"""Jobs that build a single site's daily products from CSV paths, without a registry or fixed directory layout.

Each path is a file, or a directory or glob of ``*.csv`` files. ``headers`` overrides the expected header of any column
that a download names differently. Nothing is written unless ``output`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE
from loamflow.operators import audit, radiation
from loamflow.plans import file_products
from loamflow.plans.outputs import (
    write_combined_weather,
    write_filled_series,
    write_tables,
)
from loamflow.schemas import INPUT_SCHEMAS, SINGLE_SITE_ID
from loamflow.sources import raw_files
from loamflow.sources.csv_tables import write_forcing_file, write_forcing_files
from loamflow.sources.download_folder import read_files
from loamflow.sources.folders import stage
from loamflow.sources.raw_files import (
    STATION_HEADERS,
    HeaderOverrides,
    build_export_headers,
    apply_header_overrides,
)

_PREFERRED, _FALLBACK = 1, 2


def _create_site_df(
    spark: SparkSession, lat: float | None = None, lon: float | None = None
) -> DataFrame:
    values = zip(
        (SINGLE_SITE_ID, lat, lon, _PREFERRED, _FALLBACK),
        INPUT_SCHEMAS["sites"].items(),
        strict=True,
    )
    columns = [F.lit(value).cast(dtype).alias(name) for value, (name, dtype) in values]
    return spark.range(1, numPartitions=1).select(*columns)


def _files(
    spark: SparkSession, path: str, kind: str, station_id: int = _PREFERRED
) -> DataFrame:
    chunks_df = read_files(spark, path, kind, latin_1=kind in raw_files.EXPORT_KINDS)
    return chunks_df.withColumns(
        {
            "site_id": F.lit(SINGLE_SITE_ID).cast("bigint"),
            "station_id": F.lit(station_id),
        }
    )


def csv_station_forcing(
    spark: SparkSession,
    station_csv: str,
    output: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Build the daily forcing table from one station export and write it to the file ``output``.

    If both ``lat`` and ``lon`` are set, only readings taken at that location are used.
    """
    files_df = _files(spark, station_csv, "station")
    header_map = apply_header_overrides(STATION_HEADERS, headers)
    forcing_df = file_products.weather_days(
        files_df, _create_site_df(spark, lat, lon), header_map
    ).drop("site_id")
    if output:
        forcing_df = stage(forcing_df)
        write_forcing_file(forcing_df, output)
    return forcing_df


def csv_sensor_forcing(
    spark: SparkSession,
    station_csv: str,
    sensor_folder: str,
    output: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    headers: HeaderOverrides | None = None,
    suffix: str = "_forcing",
) -> DataFrame:
    """Build a forcing table for each ``WS-*.csv`` file in a directory, using weather from one station export.

    Writes ``sensor_forcing/<sensor><suffix>.csv`` and lists the input files that produced no table in ``skipped_files``.
    """
    files_df = _files(spark, station_csv, "station")
    header_map = apply_header_overrides(STATION_HEADERS, headers)
    weather_df = file_products.weather_days(
        files_df, _create_site_df(spark, lat, lon), header_map
    )
    forcing_df, skipped_df = file_products.build_sensor_forcing(
        weather_df, _files(spark, sensor_folder, "sensor")
    )
    if output:
        write_forcing_files(
            forcing_df, f"{output}/sensor_forcing", F.concat("sensor", F.lit(suffix))
        )
        write_tables(output, skipped_files=skipped_df.drop("site_id"))
    return forcing_df.drop("site_id")


def csv_solar_radiation(
    spark: SparkSession,
    export_csv: str,
    output: str | None = None,
    headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Integrate the light readings in one multi-sensor export into daily solar radiation.

    Writes the CSV tables ``solar_radiation`` and ``incomplete_exports``.
    """
    files_df = _files(spark, export_csv, "export")
    header_map = apply_header_overrides(build_export_headers(), headers)
    daily_df = radiation.daily_solar_radiation(
        raw_files.parse_export_lines(files_df, header_map)
    )
    if output:
        daily_df = stage(daily_df)
        incomplete_df = raw_files.find_missing_headers(files_df, header_map)
        write_tables(
            output,
            solar_radiation=daily_df.orderBy("sensor", "date"),
            incomplete_exports=incomplete_df,
        )
    return daily_df


def csv_observation_audit(
    spark: SparkSession,
    export_csv: str,
    output: str | None = None,
    headers: HeaderOverrides | None = None,
    count_zeros: bool = False,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Count valid observations in one multi-sensor export per sensor, local date and variable.

    Writes the CSV tables ``observation_audit`` and ``incomplete_exports``.
    """
    files_df = _files(spark, export_csv, "export")
    header_map = apply_header_overrides(build_export_headers(), headers)
    counts_df = audit.observation_audit(
        raw_files.parse_export_lines(files_df, header_map),
        tz,
        zero_is_missing=not count_zeros,
    )
    if output:
        counts_df = stage(counts_df)
        incomplete_df = raw_files.find_missing_headers(files_df, header_map)
        sorted_df = counts_df.orderBy("sensor", "date", "variable")
        write_tables(
            output, observation_audit=sorted_df, incomplete_exports=incomplete_df
        )
    return counts_df


def csv_gap_fill_sensors(
    spark: SparkSession,
    primary_csv: str,
    backup_csv: str,
    output: str | None = None,
    headers: HeaderOverrides | None = None,
    backup_headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Build continuous daily moisture and light series from a multi-sensor export, backfilled from an earlier export.

    ``headers`` applies to both exports unless overridden by ``backup_headers``. Writes the CSV tables
    ``filled_series``, ``lux_series``, ``missingness_by_sensor`` and ``incomplete_exports``.
    """
    files_df = _files(spark, primary_csv, "export").unionByName(
        _files(spark, backup_csv, "backup")
    )
    filled_df, incomplete_df = (
        df.drop("site_id")
        for df in file_products.filled_series(files_df, headers, backup_headers)
    )
    if output:
        filled_df = stage(filled_df)
        write_filled_series(filled_df, output, incomplete_exports=incomplete_df)
    return filled_df


def csv_gap_fill_weather(
    spark: SparkSession,
    preferred_csv: str,
    fallback_csv: str,
    output: str | None = None,
    step: str = "24 hours",
    headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Merge the preferred and fallback station exports into one gap-filled series with vapour pressure deficit.

    Writes the CSV tables ``combined_weather``, ``weather_missingness`` and ``unreadable_times``.
    """
    files_df = _files(spark, preferred_csv, "station").unionByName(
        _files(spark, fallback_csv, "station", _FALLBACK)
    )
    header_map = apply_header_overrides(STATION_HEADERS, headers)
    combined_df = file_products.combined_weather(
        files_df, _create_site_df(spark), step, header_map
    ).drop("site_id")
    if output:
        combined_df = stage(combined_df)
        invalid_times_df = raw_files.unreadable_times(
            raw_files.parse_station_lines(files_df, header_map)
        )
        write_combined_weather(
            combined_df, output, keys=(), unreadable_times=invalid_times_df
        )
    return combined_df
