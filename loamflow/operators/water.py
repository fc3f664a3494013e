"""Daily and monthly water balances: precipitation, runoff, evapotranspiration and storage."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def compute_rolling_dryness(weather: DataFrame) -> DataFrame:
    """Compute rolling calendar-day rain totals, mean vapour pressure deficit and days since rain, per site and date."""
    site_window = Window.partitionBy("site_id").orderBy("day")

    def trailing_window(days: int) -> WindowSpec:
        return site_window.rangeBetween(1 - days, 0)

    last_wet_day = F.max(F.when(F.col("rain") > 0, F.col("day"))).over(site_window)
    return weather.withColumn("day", F.unix_date("date")).select(
        "site_id",
        "date",
        F.sum("rain").over(trailing_window(7)).alias("rain_7d"),
        F.sum("rain").over(trailing_window(30)).alias("rain_30d"),
        F.avg("vpd").over(trailing_window(7)).alias("vpd_7d"),
        F.count("rain").over(trailing_window(30)).alias("n_days_30d"),
        (F.col("day") - last_wet_day).alias("days_since_rain"),
    )


def compute_soil_water_deficit(
    daily: DataFrame, capacity_mm: float = 60.0
) -> DataFrame:
    """Compute each sensor's running total of ``et0`` minus ``rain``, clamped daily between 0 and ``capacity_mm``.

    If either input is null, the previous deficit is carried forward and the day is flagged ``carried``. Daily clamping
    requires a fold rather than a cumulative sum. However, any sequence of days composes into a single step: add the
    total change, then clamp between the results of starting from a zero deficit and from the maximum deficit. The fold
    therefore runs over whole months first, and then over the days within each month.
    """

    def apply_steps(steps: Column, initial: Column) -> Column:
        return F.aggregate(
            steps,
            initial,
            lambda acc, step: F.least(
                F.greatest(acc + step["change"], step["low"]), step["high"]
            ),
        )

    def make_step(change: Column, low: Column, high: Column) -> Column:
        return F.struct(
            change.alias("change"), low.alias("low"), high.alias("high")
        ).alias("step")

    change = F.col("et0") - F.col("rain")
    zero = F.lit(0.0)
    capacity = F.lit(float(capacity_mm))
    day_struct = F.struct(
        "date",
        change.isNull().alias("carried"),
        make_step(F.coalesce(change, zero), zero, capacity),
    )
    daily_steps = F.col("days.step")
    month_step = make_step(
        F.aggregate("days.step.change", zero, lambda acc, x: acc + x),
        apply_steps(daily_steps, zero),
        apply_steps(daily_steps, capacity),
    )
    prior_months_window = (
        Window.partitionBy("sensor")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.repartition("sensor")
        .groupBy("sensor", F.trunc("date", "month").alias("month"))
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn(
            "opening",
            apply_steps(F.collect_list(month_step).over(prior_months_window), zero),
        )
        .select("*", F.posexplode("days").alias("place", "day"))
        .withColumn(
            "deficit_mm",
            apply_steps(F.slice(daily_steps, 1, F.col("place") + 1), F.col("opening")),
        )
        .select("sensor", "day.date", "deficit_mm", "day.carried")
    )


def monthly_water_balance(forcing: DataFrame, et0: DataFrame) -> DataFrame:
    """Compute the water balance terms per sensor and month of ``forcing``, with ``water_loss`` as the residual."""
    measurement_date = F.when(F.col("soil_moisture").isNotNull(), F.col("date"))
    storage_change = F.col("soil_end") - F.col("soil_start")
    return (
        forcing.join(et0.select("sensor", "date", "et0"), ["sensor", "date"], "left")
        .groupBy("sensor", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("precipitation").alias("precipitation"),
            F.coalesce(F.sum("runoff"), F.lit(0.0)).alias("runoff"),
            F.sum("et0").alias("et0"),
            F.count("et0").alias("n_et0_days"),
            F.min_by("soil_moisture", measurement_date).alias("soil_start"),
            F.max_by("soil_moisture", measurement_date).alias("soil_end"),
        )
        .withColumn(
            "water_loss", F.col("precipitation") - F.col("runoff") - storage_change
        )
    )
