"""Build continuous daily sensor series by backfilling the primary download from an earlier backup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamflow.functions.clock import LOCAL_ZONE, UTC
from loamflow.functions.missing import all_of, any_of
from loamflow.functions.stats import pct_missing, root_mean_square
from loamflow.operators.cleaning import (
    clean_sensor_values,
    drop_unidentified_readings,
    normalize_columns,
)
from loamflow.operators.reshape import (
    SHORT_LABELS,
    relabel_variables,
    stack,
    stack_aggregates,
    unpivot_series,
)
from loamflow.operators.timegrid import add_local_date, add_missing_dates
from loamflow.schemas import SENSOR_MEASURES, double_fields

FILLED_VALUES_SCHEMA = {
    **double_fields(
        *[
            f"{column}{suffix}"
            for suffix in ("", "_primary", "_backup")
            for column in SENSOR_MEASURES
        ]
    ),
    **{f"filled_{name}": "boolean" for name in ("day", *SENSOR_MEASURES)},
}
LUX_SERIES_SCHEMA = {
    "sensor": "string",
    "date": "date",
    **double_fields("lux", "lux_primary", "lux_backup"),
    "filled_lux": "boolean",
    "filled_day": "boolean",
}


def compute_daily_sensor_means(
    readings: DataFrame, keys: Sequence[str] = ("sensor",), tz: str = UTC
) -> DataFrame:
    """Average each measure's cleaned values per key and date in ``tz``."""
    cleaned = add_local_date(
        clean_sensor_values(drop_unidentified_readings(readings, keys)), tz
    )
    return cleaned.groupBy(*keys, "date").agg(
        *[F.avg(column).alias(column) for column in SENSOR_MEASURES]
    )


def compute_depth_means(readings: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Compute daily means by local date and add ``vwc_mean``, the average of the two depths."""
    return compute_daily_sensor_means(readings, tz=tz).withColumn(
        "vwc_mean", (F.col("vwc1") + F.col("vwc2")) / 2
    )


def add_origin_suffix(
    df: DataFrame, origin: str, columns: Sequence[str] = SENSOR_MEASURES
) -> DataFrame:
    """Suffix the measure columns with ``origin``, so that two downloads can be combined without name collisions."""
    return normalize_columns(
        df,
        {name: f"{name}_{origin}" if name in columns else name for name in df.columns},
    )


def coalesce_primary_backup(
    paired: DataFrame, columns: Sequence[str] = SENSOR_MEASURES
) -> DataFrame:
    """Add each measure from its primary value, falling back to the backup value."""
    return paired.withColumns(
        {
            column: F.coalesce(f"{column}_primary", f"{column}_backup")
            for column in columns
        }
    )


def backfill_series(
    primary: DataFrame,
    backup: DataFrame,
    keys: Sequence[str] = ("sensor",),
    columns: Sequence[str] = SENSOR_MEASURES,
) -> DataFrame:
    """Return every date in each primary series' range, filling nulls from the backup and keeping both original values.

    Other columns of either daily table are passed through. The tables are unioned rather than joined, so a
    single shuffle by key is enough to align them, find the date range and add the missing dates.
    """
    unioned = (
        add_origin_suffix(primary, "primary", columns)
        .withColumn("_primary_date", F.col("date"))
        .unionByName(
            add_origin_suffix(backup, "backup", columns), allowMissingColumns=True
        )
    )
    aggs = [
        F.max(column).alias(column)
        for column in unioned.columns
        if column not in (*keys, "date")
    ]
    paired = unioned.repartition(*keys).groupBy(*keys, "date").agg(*aggs)

    window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    in_span = F.col("date").between(
        F.min("_primary_date").over(window), F.max("_primary_date").over(window)
    )
    trimmed = (
        paired.withColumn("_in_span", in_span)
        .filter("_in_span")
        .drop("_in_span", "_primary_date")
    )
    return coalesce_primary_backup(add_missing_dates(trimmed, keys), columns)


def add_fill_provenance(
    filled: DataFrame, columns: Sequence[str] = SENSOR_MEASURES
) -> DataFrame:
    """Add ``filled_<measure>`` flags for backfilled values, and ``filled_day`` for days with only backup data."""
    primary_is_null = {
        column: F.col(f"{column}_primary").isNull() for column in columns
    }
    fill_flags = {
        f"filled_{column}": primary_is_null[column]
        & F.col(f"{column}_backup").isNotNull()
        for column in columns
    }
    return filled.withColumns(
        {
            "filled_day": all_of(primary_is_null.values())
            & any_of(fill_flags.values()),
            **fill_flags,
        }
    )


def gap_fill_sensors(
    primary: DataFrame,
    backup: DataFrame,
    keys: Sequence[str] = ("sensor",),
    tz: str = UTC,
) -> DataFrame:
    """Build gap-filled daily series, with provenance flags, from primary and backup readings."""
    filled = backfill_series(
        compute_daily_sensor_means(primary, keys, tz),
        compute_daily_sensor_means(backup, keys, tz),
        keys,
    )
    return add_fill_provenance(filled).select(*keys, "date", *FILLED_VALUES_SCHEMA)


def lux_series(filled: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Select the light columns of the filled series, which are the input to evapotranspiration."""
    return filled.select(*extra_keys, *LUX_SERIES_SCHEMA)


def unpivot_filled_series(filled: DataFrame) -> DataFrame:
    """Unpivot the filled series to long format, with one labelled value per row."""
    return relabel_variables(
        unpivot_series(filled, ["sensor", "date"], SENSOR_MEASURES), SHORT_LABELS
    )


def missingness_by_sensor(
    filled: DataFrame, keys: Sequence[str] = ("sensor",)
) -> DataFrame:
    """Compute each series' day count and the percentage of days missing each measure, before and after filling."""
    columns = [
        f"{column}{suffix}" for suffix in ("", "_primary") for column in SENSOR_MEASURES
    ]
    missing_pcts = [
        pct_missing(column).alias(f"pct_missing_{column}") for column in columns
    ]
    return filled.groupBy(*keys).agg(F.count("*").alias("n_days"), *missing_pcts)


def interpolate_linear(left: Column, right: Column) -> Column:
    """Linearly interpolate the value at the row's ``date`` between two ``(date, value)`` structs."""
    value_diff = right["value"] - left["value"]
    span_days = F.datediff(right["date"], left["date"])
    return left["value"] + F.try_divide(
        value_diff * F.datediff("date", left["date"]), span_days
    )


def interpolate_short_gaps(
    long_df: DataFrame, keys: Sequence[str], max_days: Column | int
) -> DataFrame:
    """Linearly interpolate ``value`` across interior gaps of up to ``max_days`` in a long-format daily table.

    Rows whose value was null get a ``source`` of ``interpolated`` or ``missing``.
    """
    has_value = F.col("value").isNotNull()
    last_valid = F.last(F.when(has_value, F.struct("date", "value")), ignorenulls=True)
    window = Window.partitionBy(*keys, "variable").rowsBetween(
        Window.unboundedPreceding, 0
    )
    endpoints = {
        "left": last_valid.over(window.orderBy("date")),
        "right": last_valid.over(window.orderBy(F.desc("date"))),
    }

    left, right = F.col("left"), F.col("right")
    in_short_gap = ~has_value & (
        F.datediff(right["date"], left["date"]) <= max_days + 1
    )
    output_columns = {
        "value": F.when(in_short_gap, interpolate_linear(left, right)).otherwise(
            F.col("value")
        ),
        "source": F.when(has_value, F.col("source"))
        .when(in_short_gap, "interpolated")
        .otherwise("missing"),
    }
    return long_df.withColumns(endpoints).withColumns(output_columns).drop(*endpoints)


def interpolate_filled_series(filled: DataFrame, max_days: int = 7) -> DataFrame:
    """Return the filled series in long format, with short gaps interpolated and the ``source`` of each value."""
    columns_by_label = {
        label: {
            "value": F.col(column),
            "source": F.when(F.col(f"filled_{column}"), "backup").otherwise("primary"),
        }
        for column, label in SHORT_LABELS.items()
    }
    return interpolate_short_gaps(
        stack(filled, ["sensor", "date"], "variable", columns_by_label),
        ["sensor"],
        max_days,
    )


def compute_backfill_agreement(filled: DataFrame) -> DataFrame:
    """Count backfilled days per sensor and variable, and compute the backup's bias and RMSE on overlapping days."""
    aggs_by_label = {}
    for column, label in SHORT_LABELS.items():
        difference = F.col(f"{column}_backup") - F.col(f"{column}_primary")
        aggs_by_label[label] = {
            "n_filled_days": F.count_if(f"filled_{column}"),
            "n_shared_days": F.count(difference),
            "bias": F.avg(difference),
            "rmse": root_mean_square(difference),
        }
    return stack_aggregates(filled, ["sensor"], "variable", aggs_by_label)
