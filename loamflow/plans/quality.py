"""Data quality audits for the sensors and their downloads."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.functions.clock import LOCAL_ZONE
from loamflow.operators import audit, downloads, fleet, outages, probes, soil
from loamflow.plans.deployment import Deployment
from loamflow.sources.folders import stage


def observation_audit(
    spark: SparkSession, data_dir: str, count_zeros: bool = False, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Count valid observations per sensor, local date and variable to reveal gaps in a download.

    A moisture value of exactly 0 is treated as missing unless ``count_zeros`` is set.
    """
    return audit.observation_audit(
        Deployment(spark, data_dir).sensor_readings, tz, zero_is_missing=not count_zeros
    )


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor in the registry or either download, with its date range and reading counts.

    A null ``site_id`` indicates an unregistered sensor that is reporting; zero counts indicate a spare sensor.
    """
    tables = Deployment(spark, data_dir)
    return audit.build_sensor_inventory(
        tables.sensors, tables.sensor_readings, tables.backup_readings
    )


def daily_completeness(
    spark: SparkSession, data_dir: str, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare actual and expected reading counts per local date, including days with no readings.

    Returns one row per registered sensor and day in its date range. Duplicate timestamps are counted once, and a
    day may last 23 or 25 hours because of daylight saving time.
    """
    tables = Deployment(spark, data_dir)
    return audit.daily_completeness(tables.sensor_readings, tables.sensors, tz)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing timestamps, duplicates, conflicting values and late arrivals per sensor.

    A reading is late if one with a later timestamp arrived before it.
    """
    return audit.delivery_quality(Deployment(spark, data_dir).sensor_readings)


def clock_resets(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Detect readings misdated by a clock reset, each of which can extend a gap-filled series by months.

    Returns one row per sensor and incorrect date more than ``max_gap_days`` before or after the bulk of the sensor's
    readings. A sensor that resumes normal reporting after a long outage is not flagged.
    """
    return audit.detect_clock_resets(
        Deployment(spark, data_dir).sensor_readings, max_gap_days
    )


def sampling_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's observed sampling intervals with its configured interval.

    Returns one row per sensor with at least two distinct timestamps. The median and 95th percentile are exact.
    """
    tables = Deployment(spark, data_dir)
    return audit.sampling_profile(
        stage(audit.gap_histogram(tables.sensor_readings)), tables.sensors
    )


def download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the primary and backup downloads to find readings that are missing or changed in the primary.

    Returns one row per sensor. Duplicate timestamps are counted once.
    """
    tables = Deployment(spark, data_dir)
    return downloads.reconcile(tables.sensor_readings, tables.backup_readings)


def sensor_outages(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """List sensor outages with the number of readings recoverable from the backup download.

    Returns one row per pair of consecutive readings more than ``min_hours`` apart.
    """
    tables = Deployment(spark, data_dir)
    return outages.count_recoverable(
        stage(outages.find_outages(tables.sensor_readings, min_hours)),
        tables.backup_readings,
    )


def site_wide_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no data from any of a site's sensors and classify them as download faults or outages.

    Returns one row per site and run of consecutive missing days. The cause is ``download`` if the backup download
    covers all of those days, ``outage`` if it covers none, and ``mixed`` otherwise.
    """
    tables = Deployment(spark, data_dir)
    return outages.site_wide_gaps(
        tables.sensor_readings, tables.backup_readings, tables.sensors
    )


def stuck_probes(
    spark: SparkSession, data_dir: str, min_readings: int = 6, min_hours: float = 12.0
) -> DataFrame:
    """Detect runs of identical consecutive values from a soil probe.

    Returns one row per probe and run. Missing values and outages do not end a run.
    """
    return probes.stuck_probes(
        Deployment(spark, data_dir).sensor_readings, min_readings, min_hours
    )


def vwc_spikes(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Detect moisture readings that pass the range check but deviate sharply from neighbouring readings.

    Returns one row per value more than ``threshold`` percentage points from the centred seven-value rolling median.
    """
    return probes.detect_vwc_spikes(
        Deployment(spark, data_dir).sensor_readings, threshold=threshold
    )


def probe_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each probe against co-located soil core samples.

    Returns one row per sensor and depth with a sampled day. ``bias`` is the mean of probe minus core in percentage
    points, and ``drift_per_30_days`` is its rate of change. The calibrated value is ``offset + gain * reading``.
    """
    tables = Deployment(spark, data_dir)
    return soil.fit_probe_calibration(tables.sensor_readings, tables.soil_samples)


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of active sensors and distinct readings across both downloads.

    Row counts are exact. The distinct counts, including one over a trailing seven-day window, are accurate to
    about 1%.
    """
    tables = Deployment(spark, data_dir)
    return fleet.estimate_fleet_activity(tables.sensor_readings, tables.backup_readings)
