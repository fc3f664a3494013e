"""Jobs that build, gap-fill and summarize daily sensor time series."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.functions.clock import LOCAL_ZONE, UTC
from loamflow.operators import gapfill, probes
from loamflow.plans.deployment import Deployment
from loamflow.plans.outputs import write_filled_series
from loamflow.sources.csv_tables import hand_over, write_table_csv
from loamflow.sources.folders import resolve_output_dir, stage


def gap_fill_sensors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    primary_input: str | None = None,
    backup_input: str | None = None,
    tz: str = UTC,
) -> DataFrame:
    """Build continuous daily moisture and light series from the primary download, backfilled from the backup.

    Includes provenance flags. Writes the CSV tables ``filled_series``, ``lux_series`` and ``missingness_by_sensor``.
    """
    tables = Deployment(
        spark, data_dir, sensor_readings=primary_input, backup_readings=backup_input
    )
    filled_df = stage(
        gapfill.gap_fill_sensors(tables.sensor_readings, tables.backup_readings, tz=tz)
    )
    write_filled_series(filled_df, resolve_output_dir(spark, output))
    return filled_df


def lux_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the gap-filled daily light series to the CSV table ``lux_series`` and read it back.

    Returns one row per sensor and day of the filled series. The CSV round trip is lossless.
    """
    lux_df = gapfill.lux_series(Deployment(spark, data_dir).filled_series)
    return hand_over(
        lux_df,
        f"{resolve_output_dir(spark, output)}/lux_series",
        gapfill.LUX_SERIES_SCHEMA,
    )


def missingness_by_sensor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each sensor's percentage of missing days before and after gap filling, and write it as a CSV table.

    The denominator is the number of calendar days from the sensor's first reading to its last.
    """
    report_df = stage(
        gapfill.missingness_by_sensor(Deployment(spark, data_dir).filled_series)
    )
    write_table_csv(
        report_df.orderBy("sensor"),
        f"{resolve_output_dir(spark, output)}/missingness_by_sensor",
    )
    return report_df


def backfill_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare primary and backup daily means on overlapping days to assess the reliability of backfilled values.

    Returns one row per sensor and variable. ``bias`` is the mean of backup minus primary.
    """
    return gapfill.compute_backfill_agreement(Deployment(spark, data_dir).filled_series)


def filled_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the filled daily series to long format for charts and downstream analysis.

    Returns three rows per sensor and day, labelled VWC1, VWC2 and LUX. Rows with null values are kept so that gaps
    remain visible.
    """
    return gapfill.unpivot_filled_series(Deployment(spark, data_dir).filled_series)


def interpolate_daily_gaps(
    spark: SparkSession, data_dir: str, max_days: int = 7
) -> DataFrame:
    """Interpolate the short gaps that remain after backfilling, and label each value with its source.

    Returns one row per sensor, day and variable. Gaps longer than ``max_days``, and leading or trailing gaps, stay
    entirely null.
    """
    return gapfill.interpolate_filled_series(
        Deployment(spark, data_dir).filled_series, max_days
    )


def depth_mean_moisture(
    spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compute daily mean moisture averaged over both depths, for comparison with modelled soil moisture.

    Returns one row per sensor and local date with a reading. ``vwc_mean`` is null unless both depths have a value.
    """
    return gapfill.compute_depth_means(Deployment(spark, data_dir).sensor_readings, tz)


def chart_envelope(
    spark: SparkSession, data_dir: str, step: str = "6 hours"
) -> DataFrame:
    """Downsample the raw series to four points per time bin for charting, preserving its shape and spikes.

    Returns one row per sensor, variable and non-empty bin, with the minimum, maximum, first and last values.
    """
    return probes.chart_envelope(Deployment(spark, data_dir).sensor_readings, step)
