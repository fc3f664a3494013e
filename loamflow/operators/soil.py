"""Convert volumetric water content (VWC) at two depths to daily soil water storage in millimetres."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.missing import nan_to_null, plausible_vwc
from loamflow.functions.parsing import is_blank_time
from loamflow.functions.stats import MIN_STDDEV, root_mean_square
from loamflow.operators.cleaning import drop_unidentified_readings, nullify_out_of_range
from loamflow.operators.reshape import DEPTH_COLUMNS, stack, stack_aggregates
from loamflow.operators.timegrid import add_utc_date, parse_timestamps
from loamflow.schemas import VWC_MEASURES
from loamflow.sources.raw_files import is_sensor_file, sensor_from_file_name

# Thickness of the soil layer represented by each of the two probes.
LAYER_DEPTH_MM = 100
LAYER_COLUMNS = {"vwc1": "layer1_mm", "vwc2": "layer2_mm"}


def unify_vwc_units(lines: DataFrame) -> DataFrame:
    """Normalize VWC to percent at each depth, falling back to the fraction column because loggers switched units."""
    return lines.withColumns(
        {
            column: F.coalesce(nan_to_null(column), F.col(f"{column}_frac") * 100)
            for column in VWC_MEASURES
        }
    )


def vwc_to_mm(
    readings: DataFrame,
    layer_columns: Mapping[str, str] = LAYER_COLUMNS,
    depth_mm: float = LAYER_DEPTH_MM,
) -> DataFrame:
    """Add each layer's water depth in mm. ``layer_columns`` maps VWC percentage columns to output columns."""
    return readings.withColumns(
        {
            mm_column: F.col(vwc_column) * depth_mm / 100
            for vwc_column, mm_column in layer_columns.items()
        }
    )


def add_profile_soil_moisture(
    readings: DataFrame, layer_columns: Sequence[str] = tuple(LAYER_COLUMNS.values())
) -> DataFrame:
    """Add ``profile_mm``, the total water across all layers. The total is null if any layer is null."""
    return readings.withColumn("profile_mm", F.expr(" + ".join(layer_columns)))


def add_soil_water_storage(readings: DataFrame) -> DataFrame:
    """Set out-of-range percentages to null, then add water storage for each layer and the whole profile."""
    return add_profile_soil_moisture(
        vwc_to_mm(nullify_out_of_range(readings, VWC_MEASURES))
    )


def parse_soil_timestamps(lines: DataFrame) -> DataFrame:
    """Add ``ts`` to sensor file lines, and set ``fault`` where a non-blank timestamp cannot be parsed."""
    is_malformed = F.col("ts").isNull() & ~is_blank_time("time_text")
    return parse_timestamps(lines).withColumn(
        "fault", F.when(is_malformed, "unreadable time")
    )


def aggregate_file_day_totals(
    lines: DataFrame, keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Aggregate lines to sums and counts per file and UTC date. Lines without a timestamp get a null date.

    Units are normalized before the range check, so an out-of-range percentage masks a valid fraction.
    """
    return (
        add_utc_date(add_soil_water_storage(unify_vwc_units(lines)))
        .groupBy(*keys, "date")
        .agg(
            F.sum("profile_mm").alias("profile_sum"),
            F.count("profile_mm").alias("n_totals"),
            F.count("*").alias("n_lines"),
            F.max("line_no").alias("last_line"),
            F.count("fault").alias("n_faults"),
            F.min(F.when(F.col("fault").isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )


def compute_daily_soil_moisture(
    file_day_totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean profile water storage per sensor and date, excluding non-sensor files and files with faults.

    ``extra_keys`` lists additional columns that identify a file together with its name.
    """
    fault_count = F.sum("n_faults").over(Window.partitionBy(*extra_keys, "sensor"))
    return (
        file_day_totals.filter(is_sensor_file())
        .withColumn("sensor", sensor_from_file_name())
        .withColumn("file_faults", fault_count)
        .filter((F.col("file_faults") == 0) & F.col("date").isNotNull())
        .select(
            *extra_keys,
            "sensor",
            "date",
            F.try_divide("profile_sum", "n_totals").alias("soil_moisture"),
        )
    )


def classify_files(
    file_day_totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Assign each file a status of ``usable``, ``ignored``, ``rejected`` or ``no_moisture``."""
    counts = file_day_totals.groupBy(*extra_keys, "file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_faults").alias("n_faults"),
        F.min("first_bad_line").alias("first_bad_line"),
        F.sum(F.when(F.col("date").isNotNull(), F.col("n_totals")).otherwise(0)).alias(
            "n_totals"
        ),
    )
    status = (
        F.when(~is_sensor_file(), "ignored")
        .when(F.col("n_faults") > 0, "rejected")
        .when(F.col("n_totals") == 0, "no_moisture")
        .otherwise("usable")
    )
    return counts.select(
        *extra_keys,
        "file_name",
        status.alias("status"),
        "n_lines",
        "n_faults",
        "first_bad_line",
        "n_totals",
    )


def drop_dead_sensors(
    daily_moisture: DataFrame, keys: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Drop sensors whose soil moisture is null on every day."""
    non_null_count = F.count("soil_moisture").over(Window.partitionBy(*keys))
    return (
        daily_moisture.withColumn("known_days", non_null_count)
        .filter(F.col("known_days") > 0)
        .drop("known_days")
    )


def summarize_unit_switches(lines: DataFrame) -> DataFrame:
    """Report line counts by unit, the switchover lines, and fractions masked by invalid percentages, per file and depth."""
    aggregates_by_depth = {}
    for depth, column in DEPTH_COLUMNS.items():
        percent = nan_to_null(column)
        fraction = nan_to_null(f"{column}_frac")
        has_percent = percent.isNotNull()
        has_fraction = fraction.isNotNull()
        aggregates_by_depth[depth] = {
            "n_percent_only": F.count_if(has_percent & ~has_fraction),
            "n_fraction_only": F.count_if(~has_percent & has_fraction),
            "n_both": F.count_if(has_percent & has_fraction),
            "n_neither": F.count_if(~has_percent & ~has_fraction),
            "last_percent_line": F.max(F.when(has_percent, F.col("line_no"))),
            "first_fraction_line": F.min(F.when(has_fraction, F.col("line_no"))),
            "n_hidden": F.count_if(~percent.between(0, 100) & fraction.between(0, 1)),
        }
    return stack_aggregates(lines, ["file_name"], "depth", aggregates_by_depth)


def compute_valid_vwc_means(readings: DataFrame, period_column: str) -> DataFrame:
    """Average the plausible VWC values at each depth, grouped by sensor and ``period_column``."""
    means = [F.avg(plausible_vwc(column)).alias(column) for column in VWC_MEASURES]
    return (
        drop_unidentified_readings(readings)
        .groupBy("sensor", period_column)
        .agg(*means)
    )


def compute_daily_shallow_vwc(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the shallow probe's mean ``vwc`` per registered sensor and UTC date, joined with sensor metadata."""
    daily_means = compute_valid_vwc_means(
        add_utc_date(readings.filter(plausible_vwc("vwc1").isNotNull())), "date"
    )
    return daily_means.select("sensor", "date", F.col("vwc1").alias("vwc")).join(
        sensors, "sensor"
    )


def fit_probe_calibration(
    readings: DataFrame, samples: DataFrame, min_days: int = 3
) -> DataFrame:
    """Calibrate daily probe means against co-located soil cores from the same day, per sensor and depth.

    ``offset + gain * probe`` is the least-squares estimate of the core value. Both this fit and the drift estimate
    require at least ``min_days`` sampled days. The fit also requires variance in the probe values.
    """
    grouped_samples = samples.groupBy(
        "sensor", F.col("sample_date").alias("date"), "depth"
    )
    core_means = grouped_samples.agg(F.avg(plausible_vwc("vwc")).alias("core"))
    columns_by_depth = {
        depth: {"probe": F.col(column)} for depth, column in DEPTH_COLUMNS.items()
    }
    probe_means = stack(
        compute_valid_vwc_means(add_utc_date(readings), "date"),
        ["sensor", "date"],
        "depth",
        columns_by_depth,
    )
    error = F.col("probe") - F.col("core")
    has_min_days = F.count("*") >= min_days

    def null_if_unreliable(coefficient: Column) -> Column:
        return F.when(has_min_days & (F.stddev_pop("probe") >= MIN_STDDEV), coefficient)

    return (
        probe_means.join(core_means, ["sensor", "date", "depth"])
        .filter(error.isNotNull())
        .groupBy("sensor", "depth")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(error).alias("bias"),
            root_mean_square(error).alias("rmse"),
            F.when(has_min_days, 30 * F.regr_slope(error, F.unix_date("date"))).alias(
                "drift_per_30_days"
            ),
            null_if_unreliable(F.regr_slope("core", "probe")).alias("gain"),
            null_if_unreliable(F.regr_intercept("core", "probe")).alias("offset"),
        )
    )
