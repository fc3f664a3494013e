"""Time series diagnostics for soil probes: stuck values, spikes and lag between depths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamflow.functions.clock import hour_number, hours
from loamflow.functions.missing import all_of, any_of, finite, plausible_vwc
from loamflow.functions.stats import correlation
from loamflow.operators.cleaning import drop_unidentified_readings, nullify_non_finite
from loamflow.operators.moments import (
    deduplicate_into_blocks,
    block_window,
    aggregate_in_partitions,
)
from loamflow.operators.ordered import add_run_ids
from loamflow.operators.reshape import SHORT_LABELS, unpivot_depths, stack_aggregates
from loamflow.operators.soil import compute_valid_vwc_means
from loamflow.operators.timegrid import add_time_bin
from loamflow.schemas import SENSOR_MEASURES, VWC_MEASURES

PROBE_KEYS = ("sensor", "depth")


def _probe_values(
    readings: DataFrame, nullify_invalid: Callable[[str], Column]
) -> DataFrame:
    """Return one row per probe and timestamp with a valid ``value``. Depths are unpivoted after the shuffle."""
    deduplicated_df = deduplicate_into_blocks(readings, ["sensor"], VWC_MEASURES)
    return unpivot_depths(
        deduplicated_df.withColumns(
            {column: nullify_invalid(column) for column in VWC_MEASURES}
        ),
        ["sensor", "block", "ts"],
    )


def stuck_probes(
    readings: DataFrame, min_readings: int = 6, min_hours: float = 12
) -> DataFrame:
    """Return runs of identical values that span at least ``min_readings`` readings and ``min_hours`` hours.

    Runs are detected within each block, then merged across block boundaries.
    """
    is_stuck = (F.col("n_readings") >= min_readings) & (
        F.col("end_ts") - F.col("start_ts") >= hours(min_hours)
    )
    value = F.col("value")

    probe_block_window = block_window(*PROBE_KEYS)
    flagged_df = _probe_values(readings, finite).withColumns(
        {
            "repeats": F.lag(value).over(probe_block_window) == value,
            "repeated": F.lead(value).over(probe_block_window) == value,
        }
    )
    # A flag is null at a block boundary, so only values known to differ from both neighbours are dropped.
    run_candidates = flagged_df.filter(
        F.coalesce(F.col("repeats") | F.col("repeated"), F.lit(True))
    )
    partial_runs = (
        add_run_ids(run_candidates, F.col("repeats"), probe_block_window)
        .groupBy(*PROBE_KEYS, "block", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min(value).alias("value"),
            F.count("*").alias("n_readings"),
            F.bool_or(F.col("repeats").isNull()).alias("opens_block"),
            F.bool_or(F.col("repeated").isNull()).alias("closes_block"),
        )
        .filter(is_stuck | F.col("opens_block") | F.col("closes_block"))
    )

    probe_window = Window.partitionBy(*PROBE_KEYS).orderBy("start_ts")
    return (
        add_run_ids(
            partial_runs,
            F.col("opens_block") & (F.lag(value).over(probe_window) == value),
            probe_window,
        )
        .groupBy(*PROBE_KEYS, "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min(value).alias("value"),
            F.sum("n_readings").alias("n_readings"),
        )
        .filter(is_stuck)
        .drop("run")
    )


def detect_vwc_spikes(
    readings: DataFrame, half_window: int = 3, threshold: float = 5.0
) -> DataFrame:
    """Return plausible values that deviate by more than ``threshold`` from their centred rolling median.

    The median covers the value and ``half_window`` neighbours on each side. Values whose neighbours are all in the
    same block are checked there. The rest are checked in a per-probe window, which receives only the rows near
    block boundaries and the spikes already found.
    """

    def deviates_from(column: str) -> Column:
        return F.abs(F.col("value") - F.col(column)) > threshold

    neighbour_offsets = {
        f"neighbour{i}": i - half_window
        for i in range(2 * half_window + 1)
        if i != half_window
    }
    has_full_window = all_of(F.col(name).isNotNull() for name in neighbour_offsets)
    # A value close to all its neighbours is also close to the median, so the sort is skipped for most rows.
    is_candidate = has_full_window & any_of(map(deviates_from, neighbour_offsets))
    median = F.when(
        is_candidate, F.sort_array(F.array("value", *neighbour_offsets))[half_window]
    )

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead("value", offset).over(window)
            for name, offset in neighbour_offsets.items()
        }

    probe_block_window = block_window(*PROBE_KEYS)
    probe_window = Window.partitionBy(*PROBE_KEYS).orderBy("ts")
    near_edge = (
        F.lag("ts", 2 * half_window).over(probe_block_window).isNull()
        | F.lead("ts", 2 * half_window).over(probe_block_window).isNull()
    )
    return (
        _probe_values(readings, plausible_vwc)
        .withColumns({**neighbour_columns(probe_block_window), "near_edge": near_edge})
        .withColumns({"local_median": median, "checked": has_full_window})
        .filter(F.col("near_edge") | deviates_from("local_median"))
        .withColumns(neighbour_columns(probe_window))
        .withColumn(
            "local_median",
            F.when(F.col("checked"), F.col("local_median")).otherwise(median),
        )
        .filter(deviates_from("local_median"))
        .select(*PROBE_KEYS, "ts", "value", "local_median")
    )


def estimate_depth_lag(
    readings: DataFrame, change_hours: int = 6, max_lag: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Return the lag in hours that maximizes the correlation between shallow and deep VWC changes, per sensor."""
    hourly_df = compute_valid_vwc_means(
        readings.withColumn("hour", hour_number("ts")), "hour"
    )
    sensor_window = Window.partitionBy("sensor").orderBy("hour")

    # Pad gaps with null rows so that row offsets equal hour offsets, up to the largest offset used.
    padding = F.least(
        F.lead("hour").over(sensor_window) - F.col("hour") - 1,
        F.lit(max(change_hours, max_lag)),
    )
    padded_df = (
        hourly_df.withColumn("padding", padding)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "padding")))
        .select(
            "sensor",
            (F.col("hour") + F.col("offset")).alias("hour"),
            *[
                F.when(F.col("offset") == 0, F.col(column)).alias(column)
                for column in VWC_MEASURES
            ],
        )
    )
    shallow_change, deep_change = (
        F.col(column) - F.lag(column, change_hours).over(sensor_window)
        for column in VWC_MEASURES
    )
    lag_correlations = (
        padded_df.withColumns({"shallow": shallow_change, "deep": deep_change})
        .withColumn(
            "later",
            F.array(
                *[F.lead("deep", lag).over(sensor_window) for lag in range(max_lag + 1)]
            ),
        )
        .select("sensor", "shallow", F.posexplode("later").alias("lag_hours", "deep"))
        .filter(F.col("shallow").isNotNull() & F.col("deep").isNotNull())
        .groupBy("sensor", "lag_hours")
        .agg(
            correlation("shallow", "deep").alias("correlation"),
            F.count("*").alias("n_pairs"),
        )
        .filter(F.col("correlation").isNotNull() & (F.col("n_pairs") >= min_pairs))
    )
    return (
        lag_correlations.withColumn(
            "highest", F.max("correlation").over(Window.partitionBy("sensor"))
        )
        .filter(F.col("highest") - F.col("correlation") <= 1e-9)
        .groupBy("sensor")
        .agg(
            *[
                F.min_by(column, "lag_hours").alias(column)
                for column in ("lag_hours", "correlation", "n_pairs")
            ]
        )
    )


def chart_envelope(readings: DataFrame, step: str = "6 hours") -> DataFrame:
    """Downsample to the count, min, max, first and last of the finite values per sensor, variable and time bin."""
    aggregates = {}
    for measure, label in SHORT_LABELS.items():
        sort_key = F.when(F.col(measure).isNotNull(), F.struct("ts", "seq"))
        aggregates[label] = {
            "n_values": F.count(measure),
            "low": F.min(measure),
            "high": F.max(measure),
            "opening": F.min_by(measure, sort_key),
            "closing": F.max_by(measure, sort_key),
        }
    binned_df = add_time_bin(
        nullify_non_finite(drop_unidentified_readings(readings), SENSOR_MEASURES), step
    )
    envelope_df = aggregate_in_partitions(
        binned_df,
        "sensor",
        "bin_start",
        lambda df, keys: stack_aggregates(df, keys, "variable", aggregates),
    )
    return envelope_df.filter(F.col("n_values") > 0).select(
        "sensor", "variable", "bin_start", *aggregates["LUX"]
    )
