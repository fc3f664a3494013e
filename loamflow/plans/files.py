"""Jobs that read the raw CSV downloads of a whole deployment; see ``single_site`` for jobs that take file paths.

Input comes from the ``raw_files`` table or, if ``downloads`` is set, from a folder with the layout described in
``sources.download_folder``. Jobs that build a data product report unused files in ``passed_over_files``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE
from loamflow.operators import (
    audit,
    evapotranspiration,
    forcing,
    gapfill,
    radiation,
    timegrid,
    weather,
)
from loamflow.parallel import run_concurrently
from loamflow.plans import file_products
from loamflow.plans.deployment import Deployment
from loamflow.plans.file_products import SITE_SENSOR_KEYS, SITE_STATION_KEYS
from loamflow.plans.outputs import (
    write_combined_weather,
    write_filled_series,
    write_tables,
)
from loamflow.schemas import SENSOR_MEASURES, SOIL_FILE_MEASURES, STATION_MEASURES
from loamflow.sources import raw_files
from loamflow.sources.csv_tables import (
    hand_over,
    write_forcing_csv,
    write_forcing_files,
)
from loamflow.sources.download_folder import (
    KINDS,
    list_unrecognized_files,
    read_download_folder,
)
from loamflow.sources.folders import resolve_output_dir, stage
from loamflow.sources.raw_files import (
    DEFAULT_PROBE,
    EXPORT_KINDS,
    FILE_KEYS,
    STATION_HEADERS,
    HeaderOverrides,
    build_export_headers,
    apply_header_overrides,
)


class _Downloads:
    """Load files of the given kinds (default: all) as ``chunks``, using only latest versions unless ``all_copies``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        download_dir: str | None,
        *kinds: str,
        all_copies: bool = False,
    ):
        self.tables = Deployment(spark, data_dir)
        self._folder = download_dir
        if download_dir:
            # No deduplication is needed in a folder: a re-uploaded file overwrites its previous version.
            self.chunks = read_download_folder(spark, download_dir, kinds or KINDS)
        else:
            self._copies = (
                raw_files.of_kind(self.tables.raw_files, *kinds)
                if kinds
                else self.tables.raw_files
            )
            self.chunks = raw_files.chunk_files(
                self._copies
                if all_copies
                else raw_files.get_latest_file_versions(self._copies)
            )

    def of_kind(self, kind: str) -> DataFrame:
        return raw_files.of_kind(self.chunks, kind)

    def passed_over(self, stations_df: DataFrame | None = None) -> DataFrame:
        """Return unused files with a ``reason``, including files of stations not in ``stations_df``, if given."""
        if self._folder:
            unrecognized_df = list_unrecognized_files(self.tables.spark, self._folder)
            skipped_by_reason = {
                "outside_layout": unrecognized_df.withColumnRenamed("path", "file_name")
            }
        else:
            latest_ids_df = raw_files.get_latest_file_versions(self._copies).select(
                "file_id"
            )
            skipped_by_reason = {
                "replaced": self._copies.drop("file_bytes").join(
                    latest_ids_df, "file_id", "left_anti"
                )
            }
        files_df = self.chunks.groupBy("file_id", *FILE_KEYS, "station_id").agg(
            F.max(F.size("lines")).alias("most")
        )
        skipped_by_reason["no_lines"] = files_df.filter(F.col("most") == 0)
        if stations_df is not None:
            non_empty_df = raw_files.of_kind(files_df, "station").filter(
                F.col("most") > 0
            )
            skipped_by_reason["station_not_used"] = non_empty_df.join(
                stations_df, list(SITE_STATION_KEYS), "left_anti"
            )

        report_df = files_df.limit(0)
        for reason, skipped_df in skipped_by_reason.items():
            report_df = report_df.unionByName(
                skipped_df.withColumn("reason", F.lit(reason)), allowMissingColumns=True
            )
        return report_df.select("file_id", *FILE_KEYS, "reason")


def read_station_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Read station exports into one typed table, tolerating header drift.

    Rows without a parseable timestamp are kept and also reported in ``unreadable_times``.
    """
    lines_df = raw_files.parse_station_lines(
        _Downloads(spark, data_dir, downloads, "station", all_copies=True).chunks
    )
    write_tables(
        resolve_output_dir(spark, output),
        unreadable_times=raw_files.unreadable_times(lines_df),
    )
    return lines_df.select(
        "file_id", "line_no", "station_id", "ts", "lat", "lon", *STATION_MEASURES
    )


def read_sensor_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    probe: str = DEFAULT_PROBE,
) -> DataFrame:
    """Read Latin-1 multi-sensor exports in either header version into one typed table.

    ``probe`` is the probe model name used in the moisture headers. Files with missing columns are reported in
    ``incomplete_exports``.
    """
    source = _Downloads(spark, data_dir, downloads, *EXPORT_KINDS, all_copies=True)
    headers = build_export_headers(probe)
    write_tables(
        resolve_output_dir(spark, output),
        incomplete_exports=raw_files.find_missing_headers(source.chunks, headers),
    )
    lines_df = raw_files.parse_export_lines(source.chunks, headers)
    return lines_df.select(
        "file_id", "line_no", "site_id", "kind", "sensor", "ts", *SENSOR_MEASURES
    )


def read_sensor_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Read per-sensor files with differing schemas into one typed table.

    A file with any unparseable value is excluded entirely and reported in ``rejected_files``.
    """
    lines_df = raw_files.parse_sensor_file_lines(
        _Downloads(spark, data_dir, downloads, "sensor", all_copies=True).chunks
    )
    rejected_df = stage(raw_files.rejected_files(lines_df))
    write_tables(resolve_output_dir(spark, output), rejected_files=rejected_df)
    valid_df = raw_files.skip_bad_files(lines_df, rejected_df)
    return valid_df.select(
        "file_id", "line_no", *SITE_SENSOR_KEYS, "ts", *SOIL_FILE_MEASURES
    )


def header_drift_report(
    spark: SparkSession, data_dir: str, downloads: str | None = None
) -> DataFrame:
    """Report the frequency and position of each header in the downloads, to catch schema drift before a job fails.

    Returns one row per file kind and header. A frequency below 100% or a varying position indicates drift.
    """
    return raw_files.summarize_header_drift(
        _Downloads(spark, data_dir, downloads, all_copies=True).chunks
    )


def station_forcing_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Build each site's daily forcing table directly from its downloaded station export.

    Applies the same rules as ``station_forcing``, treating absent columns as missing values. Writes
    ``station_forcing/<site_id>.csv`` for each site and reports absent columns in ``incomplete_files``.
    """
    source = _Downloads(spark, data_dir, downloads, "station")
    resolved_headers = apply_header_overrides(STATION_HEADERS, headers)
    forcing_df = stage(
        file_products.weather_days(source.chunks, source.tables.sites, resolved_headers)
    )
    output_dir = resolve_output_dir(spark, output)
    stations_df = forcing.select_forcing_stations(source.tables.sites)
    used_chunks_df = source.chunks.join(
        stations_df, list(SITE_STATION_KEYS), "left_semi"
    )
    incomplete_df = raw_files.find_missing_headers(
        used_chunks_df, file_products.select_forcing_headers(resolved_headers)
    )
    run_concurrently(
        spark,
        lambda: write_forcing_files(
            forcing_df, f"{output_dir}/station_forcing", F.col("site_id")
        ),
        lambda: write_tables(
            output_dir,
            incomplete_files=incomplete_df,
            passed_over_files=source.passed_over(stations_df),
        ),
    )
    return forcing_df


def sensor_forcing_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Build the per-sensor forcing tables directly from each site's station export and sensor files.

    Writes one CSV table per site and sensor to ``sensor_forcing``. Sensor files that produce no table are reported in
    ``skipped_files``.
    """
    source = _Downloads(spark, data_dir, downloads, "station", "sensor")
    weather_df = file_products.weather_days(
        source.of_kind("station"), source.tables.sites
    )
    forcing_df, skipped_df = file_products.build_sensor_forcing(
        weather_df, source.of_kind("sensor")
    )
    output_dir = resolve_output_dir(spark, output)
    unused_df = source.passed_over(forcing.select_forcing_stations(source.tables.sites))
    run_concurrently(
        spark,
        lambda: write_forcing_csv(
            forcing_df, f"{output_dir}/sensor_forcing", SITE_SENSOR_KEYS
        ),
        lambda: write_tables(
            output_dir, skipped_files=skipped_df, passed_over_files=unused_df
        ),
    )
    return forcing_df


def solar_radiation_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    probe: str = DEFAULT_PROBE,
) -> DataFrame:
    """Compute daily solar radiation directly from each site's recent export.

    Files with missing columns are reported in ``incomplete_exports``.
    """
    source = _Downloads(spark, data_dir, downloads, "export")
    headers = build_export_headers(probe)
    incomplete_df = raw_files.find_missing_headers(source.chunks, headers)
    write_tables(
        resolve_output_dir(spark, output),
        incomplete_exports=incomplete_df,
        passed_over_files=source.passed_over(),
    )
    return radiation.daily_solar_radiation(
        raw_files.parse_export_lines(source.chunks, headers), SITE_SENSOR_KEYS
    )


def observation_audit_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    headers: HeaderOverrides | None = None,
    count_zeros: bool = False,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Count valid observations per sensor, local date and variable directly from each site's recent export.

    Applies the same rules as ``observation_audit``. Files with missing columns are reported in ``incomplete_exports``.
    If ``output`` is set, the counts are also written to ``observation_audit``.
    """
    source = _Downloads(spark, data_dir, downloads, "export")
    resolved_headers = apply_header_overrides(build_export_headers(), headers)
    counts_df = audit.observation_audit(
        raw_files.parse_export_lines(source.chunks, resolved_headers),
        tz,
        not count_zeros,
        SITE_SENSOR_KEYS,
    )
    output_tables = {
        "incomplete_exports": raw_files.find_missing_headers(
            source.chunks, resolved_headers
        )
    }
    if output:
        counts_df = stage(counts_df)
        output_tables["observation_audit"] = counts_df.orderBy(
            *SITE_SENSOR_KEYS, "date", "variable"
        )
    write_tables(
        resolve_output_dir(spark, output),
        passed_over_files=source.passed_over(),
        **output_tables,
    )
    return counts_df


def gap_fill_sensors_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    headers: HeaderOverrides | None = None,
    backup_headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Build gap-filled daily series and a missingness report from each site's primary and backup sensor exports.

    Uses the same rules and CSV outputs as ``gap_fill_sensors``, per site. ``headers`` applies to both exports
    unless overridden by ``backup_headers``. Files with missing columns are reported in ``incomplete_exports``.
    """
    source = _Downloads(spark, data_dir, downloads, *EXPORT_KINDS)
    filled_df, incomplete_df = file_products.filled_series(
        source.chunks, headers, backup_headers
    )
    filled_df = stage(filled_df)
    reports = {
        "incomplete_exports": incomplete_df,
        "passed_over_files": source.passed_over(),
    }
    write_filled_series(
        filled_df, resolve_output_dir(spark, output), ["site_id"], **reports
    )
    return filled_df


def gap_fill_weather_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    step: str = "24 hours",
    headers: HeaderOverrides | None = None,
) -> DataFrame:
    """Merge each site's preferred and fallback station exports into one gap-filled series and report missingness.

    Uses the same rules and CSV outputs as ``gap_fill_weather``. Dropped rows are reported in ``unreadable_times``.
    """
    source = _Downloads(spark, data_dir, downloads, "station")
    resolved_headers = apply_header_overrides(STATION_HEADERS, headers)
    combined_df = stage(
        file_products.combined_weather(
            source.chunks, source.tables.sites, step, resolved_headers
        )
    )
    write_combined_weather(
        combined_df,
        resolve_output_dir(spark, output),
        unreadable_times=raw_files.unreadable_times(
            raw_files.parse_station_lines(source.chunks, resolved_headers)
        ),
        passed_over_files=source.passed_over(
            weather.unpivot_station_roles(source.tables.sites)
        ),
    )
    return combined_df


def et0_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    downloads: str | None = None,
    probe: str = DEFAULT_PROBE,
) -> DataFrame:
    """Gap-fill each site's two station files and two sensor exports, then compute daily ET0.

    Writes the CSV tables ``lux_series``, ``combined_weather`` and ``daily_et0``.
    """
    source = _Downloads(spark, data_dir, downloads, "station", *EXPORT_KINDS)
    combined_df = file_products.combined_weather(
        source.of_kind("station"), source.tables.sites
    )
    filled_df, incomplete_df = file_products.filled_series(source.chunks, probe=probe)

    output_dir = resolve_output_dir(spark, output)
    unused_df = source.passed_over(weather.unpivot_station_roles(source.tables.sites))
    written_weather_df, written_lux_df, _ = run_concurrently(
        spark,
        lambda: hand_over(
            combined_df,
            f"{output_dir}/combined_weather",
            weather.COMBINED_WEATHER_SCHEMA,
        ),
        lambda: hand_over(
            filled_df,
            f"{output_dir}/lux_series",
            {"site_id": "bigint", **gapfill.LUX_SERIES_SCHEMA},
        ),
        lambda: write_tables(
            output_dir, incomplete_exports=incomplete_df, passed_over_files=unused_df
        ),
    )
    et0_df = stage(evapotranspiration.daily_et0(written_weather_df, written_lux_df))
    write_tables(output_dir, daily_et0=timegrid.sort_series(et0_df, ["site_id"]))
    return et0_df
