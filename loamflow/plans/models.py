"""Statistical and machine learning jobs. Supervised jobs save the trained model along with its test-set metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loamflow.models import (
    calibration,
    coherence,
    drift,
    faults,
    forecast,
    peers,
    regimes,
    vapor,
)
from loamflow.models.supervised import evaluate_auc, evaluate_rmse
from loamflow.operators.weather import pair_stations
from loamflow.plans.deployment import Deployment
from loamflow.sources.csv_tables import write_table_csv
from loamflow.sources.folders import resolve_output_dir


def peer_effects_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sensor's missing days from other sensors at the same site, adjusting for its typical offset.

    Returns one row per registered sensor and date on which any sensor at its site has a shallow moisture value.
    """
    return peers.fit_peer_effects(Deployment(spark, data_dir).day_values)


def coherent_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby sensors with correlated soil moisture to identify which can substitute for each other.

    Sensors at the same site or within 15 km are linked if their daily shallow moisture has a correlation of
    at least 0.95 over 14 or more overlapping days. Returns one row per sensor, with its connected component
    as the group.
    """
    tables = Deployment(spark, data_dir)
    return coherence.find_coherent_groups(tables.day_values, tables.sites)


def robust_station_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each site's fallback temperature against the preferred station, robust to solar heating outliers.

    The corrected temperature is ``level + slope * (fallback - 20)``.
    """
    tables = Deployment(spark, data_dir)
    return calibration.calibrate_stations(
        pair_stations(tables.hourly_grid, tables.sites)
    )


def moisture_regime_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster all sensors into soil moisture regimes by moisture level and variability at both depths.

    Returns one row per sensor with at least 7 days of data at both depths. Cluster 0 has the lowest shallow moisture.
    """
    return regimes.cluster_profiles(
        regimes.build_moisture_profiles(Deployment(spark, data_dir).sensor_readings),
        clusters,
    )


def probe_drift_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct gradual drift and level shifts in each probe's daily series, relative to its neighbours.

    Returns one row per registered sensor, depth and date. ``corrected`` is ``vwc`` minus ``drift`` and ``shift``,
    both of which are 0 for healthy probes and at sites with too few probes to compare.
    """
    tables = Deployment(spark, data_dir)
    return drift.correct_drift(
        drift.aggregate_probe_days(
            tables.sensor_readings, tables.sensors, tables.clean_weather
        )
    )


def learned_vapor_pressure_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the remaining instruments to impute hourly vapour pressure during long humidity outages.

    Saves the model to ``vapor_pressure_model``. Writes its test RMSE and that of a station-mean
    baseline to ``vapor_pressure_error``.
    """
    output_dir = resolve_output_dir(spark, output)
    predictions_df = vapor.fill_vapor_pressure(
        Deployment(spark, data_dir).hourly_grid, f"{output_dir}/vapor_pressure_model"
    )
    write_table_csv(
        evaluate_rmse(predictions_df, "vp", "predicted", "station_vp"),
        f"{output_dir}/vapor_pressure_error",
    )
    return predictions_df.drop("station_vp")


def moisture_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: str = "2025-04-12",
) -> DataFrame:
    """Forecast each sensor's daily moisture from its history and the weather, for gap filling or validation.

    Trains on dates before ``test_from`` and saves the model to ``moisture_model``. Writes its test RMSE
    and that of a persistence (no-change) baseline to ``moisture_error``.
    """
    tables = Deployment(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    predictions_df = forecast.forecast_moisture(
        tables.day_values,
        tables.clean_weather,
        date.fromisoformat(test_from),
        f"{output_dir}/moisture_model",
    )
    write_table_csv(
        evaluate_rmse(predictions_df, "actual", "predicted", "previous"),
        f"{output_dir}/moisture_error",
    )
    return predictions_df


def probe_fault_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fault classifier on technicians' field check labels and score every sensor-day.

    Saves the model to ``fault_model``. Writes its test ROC AUC and that of a baseline using the
    fraction of missing readings to ``fault_accuracy``.
    """
    tables = Deployment(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    scored_df = faults.score_faults(
        tables.sensor_readings, tables.field_checks, f"{output_dir}/fault_model"
    )
    write_table_csv(
        evaluate_auc(scored_df, "label", "score", "silent_share"),
        f"{output_dir}/fault_accuracy",
    )
    return scored_df.drop("silent_share")
