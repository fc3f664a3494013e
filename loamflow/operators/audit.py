"""Per-sensor data quality metrics: observation counts, duplicates, late arrivals and sampling rates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE, local_day_seconds, seconds_between
from loamflow.functions.missing import any_of, nan_to_null, null_if_equal
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.moments import (
    deduplicate_into_blocks,
    block_window,
    aggregate_in_partitions,
)
from loamflow.operators.ordered import (
    running_max,
    add_run_ids,
    add_running_aggregates,
    total,
    with_arrival_blocks,
)
from loamflow.operators.reshape import relabel_variables, unpivot_series
from loamflow.operators.timegrid import (
    add_local_date,
    add_utc_date,
    add_missing_dates,
    date_span_aggregates,
)
from loamflow.schemas import SENSOR_MEASURES, VWC_MEASURES

COUNT_LABELS = {
    "n_vwc1": "VWC 1 (Calibrated)",
    "n_vwc2": "VWC 2 (Calibrated)",
    "n_lux": "LUX",
}


def flag_observations(readings: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Add a ``has_<measure>`` flag marking non-missing values. Zero lux always counts as an observation."""

    def is_observed(measure: str) -> Column:
        value = nan_to_null(measure)
        return (
            null_if_equal(value, 0)
            if zero_is_missing and measure in VWC_MEASURES
            else value
        ).isNotNull()

    return readings.withColumns(
        {f"has_{measure}": is_observed(measure) for measure in SENSOR_MEASURES}
    )


def daily_observation_counts(
    readings: DataFrame,
    keys: Sequence[str] = ("sensor",),
    tz: str = LOCAL_ZONE,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Count each measure's observations and the total rows per key and local date, omitting dates without readings."""
    flagged = flag_observations(
        add_local_date(drop_unidentified_readings(readings, keys), tz), zero_is_missing
    )
    counts = [
        F.count_if(f"has_{measure}").alias(f"n_{measure}")
        for measure in SENSOR_MEASURES
    ]
    return flagged.groupBy(*keys, "date").agg(
        *counts, F.count("*").alias("n_total_rows")
    )


def observation_audit(
    readings: DataFrame,
    tz: str = LOCAL_ZONE,
    zero_is_missing: bool = True,
    keys: Sequence[str] = ("sensor",),
) -> DataFrame:
    """Return ``daily_observation_counts`` in long format, with one labelled row per measure."""
    counts = daily_observation_counts(readings, keys, tz, zero_is_missing)
    long_df = unpivot_series(
        counts, [*keys, "date", "n_total_rows"], list(COUNT_LABELS), "n_obs"
    )
    return relabel_variables(long_df, COUNT_LABELS).select(
        *keys, "date", "variable", "n_obs", "n_total_rows"
    )


def build_sensor_inventory(
    sensors: DataFrame, primary: DataFrame, backup: DataFrame
) -> DataFrame:
    """List every sensor in the registry or either download, with row counts per download and its primary date span."""
    primary_counts = (
        add_utc_date(primary)
        .groupBy("sensor", "date")
        .agg(F.count("*").alias("n_primary"))
    )
    backup_counts = backup.groupBy("sensor").agg(F.count("*").alias("n_backup"))
    return (
        sensors.select("sensor", "site_id")
        .unionByName(primary_counts, allowMissingColumns=True)
        .unionByName(backup_counts, allowMissingColumns=True)
        .filter(F.col("sensor").isNotNull())
        .groupBy("sensor")
        .agg(
            F.max("site_id").alias("site_id"),
            *[
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in ("n_primary", "n_backup")
            ],
            *date_span_aggregates(),
        )
    )


def daily_completeness(
    readings: DataFrame, sensors: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare received and expected distinct timestamps per registered sensor and local date in its date range."""
    has_vwc = F.col("has_vwc1") & F.col("has_vwc2")
    # Sort duplicates that have soil moisture last, so that deduplication keeps them.
    ranked = flag_observations(readings, zero_is_missing=False).withColumns(
        {"has_vwc": has_vwc, "seq": F.struct(has_vwc, "seq")}
    )
    daily_counts = (
        deduplicate_into_blocks(ranked, ["sensor"], ["has_vwc"], tz=tz)
        .groupBy("sensor", "date")
        .agg(F.count("*").alias("n_times"), F.count_if("has_vwc").alias("n_vwc_times"))
    )
    expected_count = F.when(
        F.col("interval_s") > 0, local_day_seconds("date", tz) / F.col("interval_s")
    )
    return (
        add_missing_dates(daily_counts, ["sensor"])
        .fillna(0)
        .join(sensors.select("sensor", "interval_s"), "sensor")
        .withColumn("n_expected", expected_count)
        .withColumn("pct_complete", F.col("n_times") * 100 / F.col("n_expected"))
        .drop("interval_s")
    )


def find_late_readings(readings: DataFrame) -> DataFrame:
    """Return out-of-order readings, with the sensor's latest timestamp so far (``clock``) and the lag (``delay_s``)."""
    with_clock = add_running_aggregates(
        with_arrival_blocks(drop_unidentified_readings(readings)),
        {"clock": running_max("ts")},
        ["sensor"],
        ["seq"],
    )
    return with_clock.filter(F.col("clock") > F.col("ts")).withColumn(
        "delay_s", seconds_between("ts", "clock")
    )


def detect_clock_resets(
    readings: DataFrame, max_gap_days: int = 30, min_readings: int = 24
) -> DataFrame:
    """Count readings from an incorrect clock per sensor and recorded date. ``days_off`` is negative if it was behind.

    A sensor's dates are split into eras at gaps longer than ``max_gap_days``; the era with the most readings is
    the reference. Any other era is flagged if it has fewer than ``min_readings`` (too few for a real deployment)
    or arrived out of order: an earlier era whose first reading arrived after the reference's first, or a later era
    whose last reading arrived before the reference's last.
    """
    date_window = Window.partitionBy("sensor").orderBy("date")
    era_window = Window.partitionBy("sensor", "run")
    sensor_window = Window.partitionBy("sensor")
    daily_counts = (
        add_utc_date(drop_unidentified_readings(readings))
        .groupBy("sensor", "date")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    era_aggs = {
        "size": F.sum("n_readings"),
        "start": F.min("date"),
        "end": F.max("date"),
        "first_seq": F.min("first_seq"),
        "last_seq": F.max("last_seq"),
    }
    era, ref_era = F.col("era"), F.col("true_era")
    is_behind = era["start"] < ref_era["start"]
    is_out_of_order = F.when(
        is_behind, era["first_seq"] > ref_era["first_seq"]
    ).otherwise(era["last_seq"] < ref_era["last_seq"])
    days_off = F.datediff(
        "date", F.when(is_behind, ref_era["start"]).otherwise(ref_era["end"])
    )
    return (
        add_run_ids(
            daily_counts,
            F.datediff("date", F.lag("date").over(date_window)) <= max_gap_days,
            date_window,
        )
        .withColumn(
            "era",
            F.struct(
                *[agg.over(era_window).alias(name) for name, agg in era_aggs.items()]
            ),
        )
        .withColumn("true_era", F.max(era).over(sensor_window))
        .filter((era != ref_era) & (is_out_of_order | (era["size"] < min_readings)))
        .select(*daily_counts.columns, days_off.alias("days_off"))
    )


def delivery_quality(readings: DataFrame) -> DataFrame:
    """Count missing timestamps, duplicates, conflicting duplicates and late arrivals per sensor."""

    def has_conflict(measure: str) -> Column:
        # Spark orders NaN and treats it as equal to itself, so it can substitute for null in min/max.
        value = F.coalesce(measure, F.lit(math.nan))
        return F.min(value) != F.max(value)

    has_ts = F.col("ts").isNotNull()
    row_count = F.col("copies")
    identified = readings.filter(F.col("sensor").isNotNull())
    timestamp_aggs = [
        F.count("*").alias("copies"),
        any_of(map(has_conflict, SENSOR_MEASURES)).alias("disputed"),
    ]
    duplicate_stats = (
        aggregate_in_partitions(
            identified,
            "sensor",
            "ts",
            lambda df, keys: df.groupBy(*keys).agg(*timestamp_aggs),
        )
        .groupBy("sensor")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(has_ts, 0).otherwise(row_count)).alias("n_no_time"),
            F.sum(F.when(has_ts, row_count - 1).otherwise(0)).alias("n_repeats"),
            F.count_if(has_ts & F.col("disputed")).alias("n_conflicts"),
        )
    )
    late_by_sensor = find_late_readings(readings).groupBy("sensor")
    delay_stats = late_by_sensor.agg(
        F.count("*").alias("n_late"), F.max("delay_s").alias("max_delay_s")
    )
    return duplicate_stats.join(delay_stats, "sensor", "left").fillna(0)


def gap_histogram(readings: DataFrame) -> DataFrame:
    """Count the occurrences of each ``gap``, the seconds between consecutive distinct timestamps, per sensor."""
    window = block_window("sensor")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_columns = {
        "gap": seconds_between(F.lag("ts").over(window), "ts"),
        "block_end": F.max("ts").over(full_window),
    }
    # Each block's first row has a null gap. Those rows share a window partition, so lag gives the previous block's end.
    previous_end = F.lag("block_end").over(
        Window.partitionBy("sensor", "gap").orderBy("block")
    )
    return (
        deduplicate_into_blocks(readings, ["sensor"])
        .withColumns(block_columns)
        .groupBy("sensor", "block", "block_end", "gap")
        .agg(F.count("*").alias("count"), F.min("ts").alias("ts"))
        .withColumn("gap", F.coalesce("gap", seconds_between(previous_end, "ts")))
        .dropna(subset=["gap"])
        .groupBy("sensor", "gap")
        .agg(F.sum("count").alias("count"))
    )


def sampling_profile(histogram: DataFrame, sensors: DataFrame) -> DataFrame:
    """Summarize each sensor's ``gap_histogram`` as min, max, exact quantiles and mode, plus its configured interval."""
    summary = histogram.groupBy("sensor").agg(
        F.sum("count").alias("n_gaps"),
        F.min(F.struct(-F.col("count"), "gap"))["gap"].alias("mode_s"),
    )
    # Jitter can make nearly all of a sensor's gaps distinct, so rank them in log-scale buckets about 4% wide.
    bucketed = histogram.withColumn("block", F.floor(F.log2("gap") * 16))
    ranked = add_running_aggregates(
        bucketed, {"shorter": total("count")}, ["sensor"], ["gap"]
    ).join(summary, "sensor")

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(100 * F.col("shorter") < percent * F.col("n_gaps"), F.col("gap"))
        )

    profile = ranked.groupBy("sensor", "n_gaps").agg(
        F.min("gap").alias("min_s"),
        percentile(50).alias("median_s"),
        percentile(95).alias("p95_s"),
        F.max("gap").alias("max_s"),
        F.max("mode_s").alias("mode_s"),
    )
    return profile.join(sensors.select("sensor", "interval_s"), "sensor", "left")
