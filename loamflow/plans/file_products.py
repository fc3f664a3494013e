"""Build daily products from chunks of downloaded files, for either a whole deployment or a single site."""

from pyspark.sql import DataFrame

from loamflow.operators import forcing, gapfill, soil, weather
from loamflow.sources import raw_files
from loamflow.sources.folders import stage, stage_concurrently
from loamflow.sources.raw_files import (
    DEFAULT_PROBE,
    STATION_HEADERS,
    Headers,
    HeaderOverrides,
    apply_header_overrides,
)

SITE_SENSOR_KEYS = ("site_id", "sensor")
SITE_STATION_KEYS = ("site_id", "station_id")


def select_forcing_headers(headers: Headers = STATION_HEADERS) -> Headers:
    """Return the header mappings for the station columns used in forcing."""
    return {
        column: aliases
        for column, aliases in headers.items()
        if column not in ("pressure", "rh")
    }


def weather_days(
    station_files: DataFrame, sites: DataFrame, headers: Headers = STATION_HEADERS
) -> DataFrame:
    """Build each site's forcing table from its preferred station's files."""
    preferred_files = station_files.join(
        forcing.select_forcing_stations(sites), list(SITE_STATION_KEYS)
    )
    on_site_readings = forcing.filter_on_site(
        raw_files.parse_station_lines(preferred_files, headers)
    )
    return forcing.weather_days(forcing.weather_totals(on_site_readings, ["site_id"]))


def build_sensor_forcing(
    site_forcing: DataFrame, sensor_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the forcing table for sensors with soil moisture data, and a status report of the skipped files."""
    file_keys = ["site_id", "file_name"]
    site_forcing, file_day_totals = stage_concurrently(
        site_forcing,
        soil.aggregate_file_day_totals(
            raw_files.parse_sensor_file_lines(sensor_files), file_keys
        ),
    )
    sensor_forcing = stage(
        forcing.sensor_forcing(
            site_forcing, soil.compute_daily_soil_moisture(file_day_totals, ["site_id"])
        )
    )
    # Files with no data lines have no daily totals, so left join to keep them in the report.
    all_files = (
        raw_files.get_file_headers(sensor_files)
        .join(file_day_totals, file_keys, "left")
        .fillna(0, ["n_lines", "n_faults"])
    )
    skipped_files = forcing.find_files_without_forcing(
        soil.classify_files(all_files, ["site_id"]), site_forcing
    )
    return (
        forcing.select_forcing_columns(sensor_forcing, SITE_SENSOR_KEYS),
        skipped_files,
    )


def combined_weather(
    station_files: DataFrame,
    sites: DataFrame,
    step: str = "24 hours",
    headers: Headers = STATION_HEADERS,
) -> DataFrame:
    """Build each site's two-station weather series. A station has a gauge if any of its files has the rain header."""
    readings = raw_files.parse_station_lines(station_files, headers)
    gauge_status = raw_files.detect_rain_gauges(station_files, headers)
    return weather.gap_fill_weather(
        readings, sites, gauge_status, step, SITE_STATION_KEYS
    )


def filled_series(
    exports: DataFrame,
    header_overrides: HeaderOverrides | None = None,
    backup_header_overrides: HeaderOverrides | None = None,
    probe: str = DEFAULT_PROBE,
) -> tuple[DataFrame, DataFrame]:
    """Return each site's gap-filled sensor series, and the required headers missing from its exports."""
    export_headers = apply_header_overrides(
        raw_files.build_export_headers(probe), header_overrides
    )
    sources = [
        (raw_files.of_kind(exports, "export"), export_headers),
        (
            raw_files.of_kind(exports, "backup"),
            apply_header_overrides(export_headers, backup_header_overrides),
        ),
    ]
    filled = gapfill.gap_fill_sensors(
        *[raw_files.parse_export_lines(*source) for source in sources], SITE_SENSOR_KEYS
    )
    return filled, DataFrame.union(
        *[raw_files.find_missing_headers(*source) for source in sources]
    )
