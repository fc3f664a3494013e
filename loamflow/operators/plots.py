"""Soil moisture by experimental plot. Every function takes the output of ``soil.compute_daily_shallow_vwc``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLOT_KEYS = ("site_id", "treatment", "terrain", "replicate")
LABEL_COLUMNS = ("treatment", "terrain")
TREATMENTS = ("rested", "grazed")


def summarize_treatments(daily_vwc: DataFrame) -> DataFrame:
    """Summarize monthly moisture per site: by treatment and terrain, by each separately, and overall.

    Pre-aggregating to one row per sensor and month avoids a distinct count of sensors.
    """
    sensor_months = (
        daily_vwc.fillna("unknown", subset=list(LABEL_COLUMNS))
        .groupBy(
            "site_id", F.trunc("date", "month").alias("month"), *LABEL_COLUMNS, "sensor"
        )
        .agg(
            F.count("*").alias("days"),
            F.sum("vwc").alias("total"),
            F.min("vwc").alias("low"),
            F.max("vwc").alias("high"),
        )
    )
    grouping_sets = [
        ["site_id", "month", *labels]
        for labels in (LABEL_COLUMNS, ["treatment"], ["terrain"], [])
    ]
    summary_df = sensor_months.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("n_sensors"),
        F.sum("days").alias("n_days"),
        (F.sum("total") / F.sum("days")).alias("mean_vwc"),
        F.min("low").alias("min_vwc"),
        F.max("high").alias("max_vwc"),
    )
    by_treatment, by_terrain = (F.col(label).isNotNull() for label in LABEL_COLUMNS)
    level = (
        F.when(by_treatment & by_terrain, "both")
        .when(by_treatment, "treatment")
        .when(by_terrain, "terrain")
    )
    return summary_df.select(
        "site_id",
        "month",
        level.otherwise("site").alias("level"),
        *[F.coalesce(label, F.lit("all")).alias(label) for label in LABEL_COLUMNS],
        *summary_df.drop(*grouping_sets[0]).columns,
    )


def compute_treatment_contrast(daily_vwc: DataFrame) -> DataFrame:
    """Compare rested and grazed plots per site and terrain, paired by replicate and date."""

    def treatment_mean(treatment: str) -> Column:
        return F.avg(F.when(F.col("treatment") == treatment, F.col("vwc"))).alias(
            treatment
        )

    difference = F.col("rested") - F.col("grazed")
    return (
        daily_vwc.dropna(subset=list(PLOT_KEYS))
        .groupBy("site_id", "terrain", "replicate", "date")
        .agg(*map(treatment_mean, TREATMENTS))
        .filter(difference.isNotNull())
        .groupBy("site_id", "terrain")
        .agg(
            F.count("*").alias("n_pairs"),
            *[F.avg(treatment).alias(f"mean_{treatment}") for treatment in TREATMENTS],
            F.avg(difference).alias("mean_diff"),
            F.stddev_samp(difference).alias("sd_diff"),
        )
    )


def build_plot_series(daily_vwc: DataFrame) -> DataFrame:
    """Build a daily series per plot, using the most recently installed sensor with a value on each day."""
    install_day = F.unix_date("installed_on")
    candidate = F.struct(install_day.isNull(), -install_day, "sensor", "vwc")
    previous_sensor = F.lag("sensor").over(
        Window.partitionBy(*PLOT_KEYS).orderBy("date")
    )
    return (
        daily_vwc.dropna(subset=list(PLOT_KEYS))
        .groupBy(*PLOT_KEYS, "date")
        .agg(F.min(candidate).alias("winner"), F.count("*").alias("n_sensors"))
        .select(*PLOT_KEYS, "date", "winner.sensor", "winner.vwc", "n_sensors")
        .withColumn(
            "switched", F.coalesce(F.col("sensor") != previous_sensor, F.lit(False))
        )
    )
