"""Jobs that aggregate soil moisture by site, plot and management treatment."""

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators import fleet, plots
from loamflow.plans.deployment import Deployment


def treatment_moisture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise shallow moisture by treatment and terrain, with subtotals, per site and month.

    Sensor-days are weighted equally, so sampling rate does not bias the result. Rolled-up dimensions
    are labelled ``all`` and null labels become ``unknown``.
    """
    return plots.summarize_treatments(Deployment(spark, data_dir).day_values)


def treatment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the paired difference in moisture between rested and grazed plots (rested minus grazed).

    Returns one row per site and terrain, using only dates on which both plots of a replicate have a value.
    """
    return plots.compute_treatment_contrast(Deployment(spark, data_dir).day_values)


def plot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge data from failed sensors and their replacements into one daily moisture series per plot.

    Where sensors overlap, the most recently installed one takes precedence. ``switched`` flags the days on
    which the source sensor changes.
    """
    return plots.build_plot_series(Deployment(spark, data_dir).day_values)


def approx_moisture_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate moisture quantiles per site and depth from all raw readings.

    The 5th, 50th and 95th percentiles are observed values, with a rank error well below 1%.
    """
    tables = Deployment(spark, data_dir)
    return fleet.estimate_moisture_quantiles(tables.sensor_readings, tables.sensors)
