"""Impute vapour pressure from temperature, wind and rain, whose sensors outlast the humidity sensor."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.stats import clamp
from loamflow.models.supervised import fit_and_predict
from loamflow.operators.atmosphere import saturation_vapor_pressure

TEST_EVERY_DAYS = 5

# Clamp inputs to physically plausible ranges so that outliers cannot distort the fit.
_AIR_TEMP_RANGE_C = (-60, 60)
_VP_RANGE_KPA = (0, 10)
_WIND_RANGE_MS = (0, 40)


def _mean_of_adjacent_days(value: Column) -> Column:
    """Average the station's nearest earlier and later non-null values, falling back to whichever exists."""
    preceding = Window.partitionBy("station_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier, later = (
        F.last(value, True).over(preceding.orderBy(order))
        for order in (F.asc("date"), F.desc("date"))
    )
    return F.coalesce((earlier + later) / 2, earlier, later)


def fill_vapor_pressure(grid: DataFrame, model_path: str) -> DataFrame:
    """Return ``split``, ``vp``, ``predicted`` and the baseline ``station_vp`` per station hour with a temperature.

    Air cools to about its dew point at night, so saturation pressures at the day's temperatures are the main
    predictors. The nearest other days with training data capture local humidity. Whole days are held out for testing.
    """
    held_out = F.dayofmonth("date") % TEST_EVERY_DAYS == 0
    hourly = (
        grid.withColumn(
            "air_temp",
            clamp(F.coalesce("temp_primary", "temp_secondary"), *_AIR_TEMP_RANGE_C),
        )
        .filter(F.col("air_temp").isNotNull())
        .transform(saturation_vapor_pressure)
        .withColumn("date", F.to_date("bin_start"))
        .withColumn(
            "split",
            F.when(F.col("vp").isNull(), "gap")
            .when(held_out, "test")
            .otherwise("train"),
        )
    )
    train_vp = F.when(F.col("split") == "train", clamp("vp", *_VP_RANGE_KPA))
    by_station = Window.partitionBy("station_id")
    daily = (
        hourly.groupBy("station_id", "date")
        .agg(
            F.min("es").alias("es_low"),
            F.avg("es").alias("es_mean"),
            F.max("es").alias("es_high"),
            F.bool_or(F.col("rain") > 0).alias("wet_day"),
            F.sum(train_vp).alias("known_sum"),
            F.count(train_vp).alias("n_known"),
        )
        .withColumns(
            {
                "station_vp": F.sum("known_sum").over(by_station)
                / F.sum("n_known").over(by_station),
                "adjacent_vp": _mean_of_adjacent_days(
                    F.try_divide("known_sum", "n_known")
                ),
                "adjacent_es": _mean_of_adjacent_days(
                    F.when(F.col("n_known") > 0, F.col("es_mean"))
                ),
            }
        )
    )
    es_mean = F.col("es_mean")
    phase = F.hour("bin_start") * (2 * math.pi / 24)
    # Assume 70% relative humidity when no other days have training data.
    default_vp = 0.7 * es_mean
    features = {
        **{column: F.col(column) for column in ("es", "es_low", "es_mean", "es_high")},
        "wet_day": F.when(F.col("wet_day"), es_mean),
        "wet_hour": F.when(F.col("rain") > 0, F.col("es")),
        "wind": clamp("wind", *_WIND_RANGE_MS),
        "hour_sine": F.sin(phase),
        "hour_cosine": F.cos(phase),
        "station_vp": F.coalesce("station_vp", default_vp),
        "adjacent_vp": F.coalesce("adjacent_vp", default_vp),
        "adjacent_es": F.coalesce("adjacent_es", es_mean),
    }
    dataset = hourly.join(daily, ["station_id", "date"])
    keep_cols = ["station_id", "bin_start", "split", "vp", "station_vp"]
    predictions = fit_and_predict(
        dataset,
        keep_cols,
        features,
        train_vp,
        LinearRegression(regParam=1e-4),
        model_path,
    )
    return predictions.withColumn("predicted", clamp("estimate", *_VP_RANGE_KPA)).drop(
        "estimate"
    )
