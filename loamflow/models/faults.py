"""Daily sensor fault detection, trained on labels from technician checks."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import hour_number
from loamflow.functions.missing import any_of, plausible_vwc
from loamflow.functions.stats import MIN_STDDEV, clamp
from loamflow.models.supervised import fit_and_predict
from loamflow.operators.audit import flag_observations
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.timegrid import add_utc_date
from loamflow.schemas import VWC_MEASURES

TEST_EVERY_DAYS = 3
FAULT_FEATURES = (
    "silent_share",
    "implausible_share",
    "flat_share",
    "zigzag",
    "least_spread",
    "most_spread",
)


def compute_daily_fault_features(readings: DataFrame) -> DataFrame:
    """Compute features for missing, out-of-range, stuck and noisy readings per sensor and UTC date.

    Each feature uses the worse of the two depths. Hourly means make them comparable across logger sampling rates.
    """
    hourly = (
        flag_observations(add_utc_date(drop_unidentified_readings(readings)))
        .groupBy("sensor", "date", hour_number("ts").alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(
                any_of(~F.col(f"has_{column}") for column in VWC_MEASURES)
            ).alias("n_silent"),
            F.count_if(
                any_of(plausible_vwc(column).isNull() for column in VWC_MEASURES)
            ).alias("n_implausible"),
            *[F.avg(plausible_vwc(column)).alias(column) for column in VWC_MEASURES],
        )
    )
    by_hour = Window.partitionBy("sensor").orderBy("hour")
    metrics = {}
    for column in VWC_MEASURES:
        rise, fall = (
            F.col(column) - F.lag(column, offset).over(by_hour) for offset in (1, -1)
        )
        metrics[f"flat_{column}"] = (F.abs(rise) < MIN_STDDEV).cast("double")
        # Rain causes sustained changes in one direction, whereas noise reverses immediately.
        metrics[f"zigzag_{column}"] = F.when(
            rise * fall > 0, F.least(F.abs(rise), F.abs(fall), F.lit(1))
        ).otherwise(0)
    stddevs = [F.stddev_pop(column) for column in VWC_MEASURES]
    return (
        hourly.withColumns(metrics)
        .groupBy("sensor", "date")
        .agg(
            F.count("*").alias("n_hours"),
            (F.sum("n_silent") / F.sum("n")).alias("silent_share"),
            (F.sum("n_implausible") / F.sum("n")).alias("implausible_share"),
            F.greatest(*[F.avg(f"flat_{column}") for column in VWC_MEASURES]).alias(
                "flat_share"
            ),
            F.greatest(*[F.avg(f"zigzag_{column}") for column in VWC_MEASURES]).alias(
                "zigzag"
            ),
            F.least(*stddevs).alias("least_spread"),
            F.greatest(*stddevs).alias("most_spread"),
        )
    )


def score_faults(readings: DataFrame, checks: DataFrame, model_path: str) -> DataFrame:
    """Return ``split``, ``label``, ``score`` and the baseline score ``silent_share`` per sensor and date.

    A random forest regresses the 0/1 label on the day's features and, because faults persist, on their
    three-day rolling means. The score falls back to the baseline when there are no training labels.
    """
    labels = checks.groupBy("sensor", F.col("check_date").alias("date")).agg(
        F.bool_or("faulty").alias("label")
    )
    held_out = F.dayofmonth("date") % TEST_EVERY_DAYS == 0
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )
    rolling_window = (
        Window.partitionBy("sensor").orderBy(F.unix_date("date")).rangeBetween(-1, 1)
    )
    rolling_means = {
        f"lasting_{feature}": F.avg(feature).over(rolling_window)
        for feature in FAULT_FEATURES
    }
    daily_features = compute_daily_fault_features(readings).withColumns(rolling_means)
    dataset = daily_features.join(labels, ["sensor", "date"], "left").withColumn(
        "split", split
    )

    features = {
        column: F.col(column) for column in ("n_hours", *FAULT_FEATURES, *rolling_means)
    }
    keep_cols = ["sensor", "date", "split", "label", "silent_share"]
    estimator = RandomForestRegressor(
        numTrees=40, maxDepth=5, minInstancesPerNode=2, seed=1
    )
    predictions = fit_and_predict(
        dataset, keep_cols, features, F.col("label"), estimator, model_path
    )
    return predictions.withColumn(
        "score", F.coalesce(clamp("estimate", 0, 1), "silent_share")
    ).drop("estimate")
