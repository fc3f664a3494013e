"""Forecast daily soil moisture from each sensor's history and the weather."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.stats import clamp
from loamflow.models.supervised import fit_and_predict

# Rain above the cap runs off the saturated surface. A daily change above the maximum indicates a faulty probe.
_RAIN_CAP_MM = 40
_MAX_DAILY_CHANGE = 20


def forecast_moisture(
    daily_vwc: DataFrame, weather: DataFrame, test_from: date, model_path: str
) -> DataFrame:
    """Return ``split``, ``previous``, ``actual`` and ``predicted`` for each sensor day with a previous-day value.

    Ridge regression predicts the day-over-day change, so weakly supported predictions shrink towards
    "no change". To avoid leakage, no feature uses moisture from the target date or later.
    """
    by_date = Window.partitionBy("sensor").orderBy("date")

    def lag_days(column: str, days: int) -> Column:
        return F.when(
            F.datediff("date", F.lag("date", days).over(by_date)) == days,
            F.lag(column, days).over(by_date),
        )

    dataset = (
        daily_vwc.join(
            weather.select("site_id", "date", "rain", "vpd"),
            ["site_id", "date"],
            "left",
        )
        .withColumns(
            {
                "split": F.when(F.col("date") < test_from, "train").otherwise("test"),
                "actual": F.col("vwc"),
                "previous": lag_days("vwc", 1),
                "before_previous": lag_days("vwc", 2),
                "previous_rain": lag_days("rain", 1),
                "usual": F.avg("vwc").over(
                    by_date.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter(F.col("previous").isNotNull())
    )

    def clamped_diff(later: str, earlier: str) -> Column:
        return clamp(
            F.col(later) - F.col(earlier), -_MAX_DAILY_CHANGE, _MAX_DAILY_CHANGE
        )

    rain, previous_rain = (
        clamp(column, 0, _RAIN_CAP_MM) for column in ("rain", "previous_rain")
    )
    features = {
        "rain": rain,
        "rain_root": F.sqrt(rain),
        "previous_rain_root": F.sqrt(previous_rain),
        "rain_unknown": rain.isNull(),
        "vpd": clamp("vpd", 0, 8),
        "last_change": clamped_diff("previous", "before_previous"),
        "last_wetting": F.when(
            previous_rain > 0, clamped_diff("previous", "before_previous")
        ),
        "surplus": clamped_diff("previous", "usual"),
        "rain_on_surplus": F.sqrt(rain) * clamped_diff("previous", "usual"),
    }
    keep_cols = ["sensor", "date", "split", "previous", "actual"]
    ridge = LinearRegression(regParam=0.1)
    predictions = fit_and_predict(
        dataset,
        keep_cols,
        features,
        clamped_diff("actual", "previous"),
        ridge,
        model_path,
    )
    predicted = clamp(F.col("previous") + F.coalesce("estimate", F.lit(0.0)), 0, 100)
    return predictions.select(*keep_cols, predicted.alias("predicted"))
