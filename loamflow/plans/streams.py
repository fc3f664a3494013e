"""Streaming jobs that process all available files of their input table and then stop.

Reuse the same ``output`` to process only files added since the last run. ``files_per_batch`` limits
the micro-batch size and does not affect results. To run a job continuously, call ``start`` on its class.
"""

from pyspark.sql import DataFrame, SparkSession

from loamflow.sources.folders import resolve_output_dir
from loamflow.sources.tables import InputTables
from loamflow.streaming.files import StreamingFileIngest
from loamflow.streaming.in_order import StreamingDrySoilAlerts, StreamingSolarRadiation
from loamflow.streaming.sensors import (
    StreamingDistinctReadings,
    StreamingObservationCounts,
    StreamingSensorStatus,
)
from loamflow.streaming.weather import StreamingStationForcing, StreamingStationMerge

FILES_PER_BATCH = 10_000


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest downloaded files as they arrive, keeping the latest copy of each, and return the file ledger.

    Returns one row per site, kind and file name. The copy with the highest ``file_id`` is current,
    regardless of arrival order.
    """
    job = StreamingFileIngest(spark, f"{resolve_output_dir(spark, output)}/live_files")
    return job.catch_up(
        InputTables(spark, data_dir).stream("raw_files", files_per_batch)
    )


def stream_station_forcing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each site's daily forcing weather from streaming station readings, with no cutoff for late data.

    The dates and values match ``station_forcing``.
    """
    tables = InputTables(spark, data_dir)
    job = StreamingStationForcing(
        spark, f"{resolve_output_dir(spark, output)}/live_station_forcing", tables.sites
    )
    return job.catch_up(tables.stream("station_readings", files_per_batch))


def stream_station_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge the streams from each site's two stations into best-available hourly weather.

    A value from the preferred station overwrites the fallback station's value, however late it arrives.
    """
    tables = InputTables(spark, data_dir)
    job = StreamingStationMerge(
        spark, f"{resolve_output_dir(spark, output)}/live_station_merge", tables.sites
    )
    return job.catch_up(tables.stream("station_readings", files_per_batch))


def stream_observation_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running counts of valid observations per sensor and local date.

    The counts match ``observation_audit``, in wide format. Late readings are counted by event time, not
    arrival time.
    """
    job = StreamingObservationCounts(
        spark, f"{resolve_output_dir(spark, output)}/live_observation_counts"
    )
    return job.catch_up(
        InputTables(spark, data_dir).stream("sensor_readings", files_per_batch)
    )


def stream_distinct_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate readings resent by devices, and quarantine those missing a sensor ID or timestamp.

    A reading resent with a different value is not a duplicate and is emitted again.
    """
    job = StreamingDistinctReadings(
        spark, f"{resolve_output_dir(spark, output)}/live_distinct_readings"
    )
    return job.catch_up(
        InputTables(spark, data_dir).stream("sensor_readings", files_per_batch)
    )


def stream_silent_sensors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the status of every registered sensor, flagging those that stop sending readings or valid moisture.

    A sensor is ``silent`` (or ``no_moisture``) once its last reading (or last valid moisture value) lags the
    latest reading at its site by more than a day. Status depends on event time only, not the wall clock.
    """
    tables = InputTables(spark, data_dir)
    job = StreamingSensorStatus(
        spark, f"{resolve_output_dir(spark, output)}/live_sensor_status", tables.sensors
    )
    return job.catch_up(tables.stream("sensor_readings", files_per_batch))


def stream_solar_radiation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Integrate streaming light readings into daily solar radiation, skipping out-of-order readings.

    Returns one row per sensor and UTC date. ``n_skipped`` counts the duplicate and late readings that were
    dropped.
    """
    job = StreamingSolarRadiation(
        spark, f"{resolve_output_dir(spark, output)}/live_solar_radiation"
    )
    return job.catch_up(
        InputTables(spark, data_dir).stream("sensor_readings", files_per_batch)
    )


def stream_dry_soil_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Open and close dry-soil alerts per sensor, using hysteresis so that noise does not cause flapping.

    Returns one row per alert. An alert opens when shallow-probe moisture falls below 18% and closes when it
    rises above 22%.
    """
    job = StreamingDrySoilAlerts(
        spark, f"{resolve_output_dir(spark, output)}/live_dry_soil_alerts"
    )
    return job.catch_up(
        InputTables(spark, data_dir).stream("sensor_readings", files_per_batch)
    )
