"""Persisted tables, either published once or updated incrementally. Reuse the same ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.incremental.archive import ReadingArchive
from loamflow.incremental.deliveries import (
    filter_after_seq,
    find_median_value,
    split_by_range,
)
from loamflow.incremental.forcing import IncrementalForcing
from loamflow.incremental.gapfill import IncrementalGapFill
from loamflow.incremental.radiation import IncrementalRadiation
from loamflow.plans.deployment import Deployment
from loamflow.plans.product_run import ProductRun
from loamflow.sources.csv_tables import write_table_csv
from loamflow.sources.folders import resolve_output_dir


def resumable_product_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    products_per_run: int = 5,
) -> DataFrame:
    """Publish the seven daily products as Parquet tables and return a monthly manifest.

    Each run builds up to ``products_per_run`` products concurrently. The next run resumes from the
    contents of the output directory, just as it would after a failure.
    """
    output_dir = resolve_output_dir(spark, output)
    while True:
        run = ProductRun(Deployment(spark, data_dir), output_dir)
        if run.publish(products_per_run):
            return run.manifest()


def merge_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the backup (earlier) and primary (recent) downloads into a deduplicated archive.

    Returns one row per sensor and timestamp. Each measure takes the last value delivered by the primary
    download, falling back to the backup. The merge is idempotent.
    """
    tables = Deployment(spark, data_dir)
    tables.check("backup_readings", "sensor_readings")
    archive = ReadingArchive(spark, f"{resolve_output_dir(spark, output)}/archive")
    archive.merge(tables.backup_readings, primary=False)
    archive.merge(tables.sensor_readings, primary=True)
    return archive.read()


def incremental_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply unprocessed readings to the stored gap-filled series in batches.

    Each batch's ID is its last ``seq``, so the stored series tracks its own high-water mark.
    """
    tables = Deployment(spark, data_dir)
    tables.check("sensor_readings")
    store = IncrementalGapFill(
        spark,
        f"{resolve_output_dir(spark, output)}/stored_gap_fill",
        tables.backup_readings,
    )
    new_readings = filter_after_seq(tables.sensor_readings, store.days.last_batch_id())
    for last_seq, batch_df in split_by_range(new_readings, "seq", batches).items():
        store.apply(last_seq, batch_df)
    return store.read()


def incremental_solar_radiation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply unprocessed readings to the stored daily radiation and report which days changed.

    An empty store is bootstrapped with the first half of the readings, in arrival order.
    """
    readings = Deployment(spark, data_dir).sensor_readings
    store = IncrementalRadiation(
        spark, f"{resolve_output_dir(spark, output)}/stored_radiation"
    )
    high_water_mark = store.days.last_batch_id()
    if high_water_mark is None:
        high_water_mark = find_median_value(readings, "seq")
        store.load(high_water_mark, readings.filter(F.col("seq") <= high_water_mark))
    for last_seq, batch_df in split_by_range(
        filter_after_seq(readings, high_water_mark), "seq", 1
    ).items():
        store.apply(
            last_seq, batch_df, history=readings.filter(F.col("seq") <= high_water_mark)
        )
    return store.changes_since(store.days.last_batch_id())


def incremental_sensor_forcing(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply new station readings and soil lines to the stored per-sensor forcing tables in batches.

    Files whose forcing table was removed by an update are listed in ``withdrawn_files``.
    """
    tables = Deployment(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    store = IncrementalForcing(
        spark, f"{output_dir}/stored_forcing", tables.sites, tables.sensors
    )
    store.catch_up(tables.station_readings, tables.soil_lines, batches)
    write_table_csv(store.withdrawn(), f"{output_dir}/withdrawn_files")
    return store.read()
