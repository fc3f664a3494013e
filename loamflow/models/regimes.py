"""Cluster sensors into soil moisture regimes by the mean and variability of moisture at both depths."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.operators.soil import compute_valid_vwc_means
from loamflow.operators.timegrid import add_utc_date
from loamflow.sources.folders import stage

FEATURES = ("mean1", "sd1", "mean2", "sd2")

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_ROUNDING_TOLERANCE = 1e-10
_MAX_ATTEMPTS = 20


def build_moisture_profiles(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Return the mean and standard deviation of daily moisture for sensors with ``min_days`` days at both depths."""
    return (
        compute_valid_vwc_means(add_utc_date(readings), "date")
        .groupBy("sensor")
        .agg(
            F.avg("vwc1").alias("mean1"),
            F.stddev_pop("vwc1").alias("sd1"),
            F.avg("vwc2").alias("mean2"),
            F.stddev_pop("vwc2").alias("sd2"),
            F.least(F.count("vwc1"), F.count("vwc2")).alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features' z-scores. Constant features are set to 0."""
    stats = profiles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (
            (F.col(name) - mean) / stddev
            if (stddev or 0) > _ROUNDING_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    return profiles.withColumn("point", F.array(*z_scores))


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means on the standardised features, numbered by ascending shallow-depth moisture.

    Retries with a different seed if any cluster is empty.
    """
    points = _standardise_features(stage(profiles)).withColumn(
        "features", array_to_vector("point")
    )
    k = points.select("point").distinct().limit(n_clusters).count()
    if k < 2:
        return points.select(*profiles.columns, F.lit(0).alias("cluster"))
    for seed in range(_MAX_ATTEMPTS):
        assigned = (
            KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=300, tol=1e-5)
            .fit(points)
            .transform(points)
        )
        cluster_means = dict(assigned.groupBy("prediction").avg("mean1").collect())
        if len(cluster_means) == k:
            cluster_id = (
                F.array_position(
                    F.lit(sorted(cluster_means, key=cluster_means.get)),
                    F.col("prediction"),
                )
                - 1
            )
            return assigned.select(
                *profiles.columns, cluster_id.cast("int").alias("cluster")
            )
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_MAX_ATTEMPTS} starts"
    )
