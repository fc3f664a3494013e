"""Gap-filled daily series, updated incrementally as readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.incremental.calendars import DateRangeIndex
from loamflow.operators.cleaning import clean_sensor_values, drop_unidentified_readings
from loamflow.operators.gapfill import (
    FILLED_VALUES_SCHEMA,
    compute_daily_sensor_means,
    add_fill_provenance,
    add_origin_suffix,
    coalesce_primary_backup,
)
from loamflow.operators.timegrid import add_utc_date, collect_distinct_dates
from loamflow.schemas import SENSOR_DAY_SCHEMA, SENSOR_MEASURES, double_fields
from loamflow.sources.folders import staged
from loamflow.sources.store import AppendTable, UpsertTable

_TOTALS_SCHEMA = {
    **{f"{measure}_sum": "double" for measure in SENSOR_MEASURES},
    **{f"{measure}_count": "bigint" for measure in SENSOR_MEASURES},
}


def _date_range(dates_column: str) -> Column:
    return F.coalesce(
        F.sequence(F.array_min(dates_column), F.array_max(dates_column)), F.array()
    )


class IncrementalGapFill:
    """Stores daily sums and counts alongside the means, so late-arriving readings merge without rereading history."""

    def __init__(self, spark: SparkSession, base_path: str, backup: DataFrame):
        """Open the tables under ``base_path``. The daily means of ``backup`` are written on first use only."""
        means_schema = {**SENSOR_DAY_SCHEMA, **double_fields(*SENSOR_MEASURES)}
        self.backup = AppendTable(
            spark, f"{base_path}/backup_days", means_schema, by_month=True
        )
        self.calendars = DateRangeIndex(
            spark, f"{base_path}/calendars", {"sensor": "string"}
        )
        self.days = UpsertTable(
            spark,
            f"{base_path}/filled_days",
            {**SENSOR_DAY_SCHEMA, **FILLED_VALUES_SCHEMA, **_TOTALS_SCHEMA},
            SENSOR_DAY_SCHEMA,
        )
        self.backup.write(0, compute_daily_sensor_means(backup))

    def apply(self, batch_id: int, readings: DataFrame) -> None:
        """Upsert the days that have new readings, and any days added by extending a sensor's date range."""
        if batch_id in self.days.batch_ids():
            return
        sums = [F.sum(measure).alias(f"{measure}_sum") for measure in SENSOR_MEASURES]
        counts = [
            F.count(measure).alias(f"{measure}_count") for measure in SENSOR_MEASURES
        ]
        by_day = add_utc_date(
            clean_sensor_values(drop_unidentified_readings(readings))
        ).groupBy(*SENSOR_DAY_SCHEMA)
        self.calendars.follow(self.days)
        changed_dates = F.explode(
            F.array_union(
                "touched", F.array_except(_date_range("dates"), _date_range("before"))
            )
        )
        with (
            staged(by_day.agg(*sums, *counts)) as new_totals,
            staged(
                self.calendars.extended(new_totals).select(
                    "sensor", changed_dates.alias("date")
                )
            ) as days,
        ):
            self.days.write(batch_id, self._filled(days, new_totals))

    def read(self) -> DataFrame:
        """Return the gap-filled series for all readings applied so far."""
        return self.days.read().select(*SENSOR_DAY_SCHEMA, *FILLED_VALUES_SCHEMA)

    def _filled(self, days: DataFrame, new_totals: DataFrame) -> DataFrame:
        dates = collect_distinct_dates(days)
        join_keys = list(SENSOR_DAY_SCHEMA)
        primary = (
            self.days.read_dates(dates)
            .join(new_totals, join_keys, "left_semi")
            .select(*new_totals.columns)
            .unionByName(new_totals)
            .groupBy(*join_keys)
            .agg(*[F.sum(column).alias(column) for column in _TOTALS_SCHEMA])
            .withColumns(
                {
                    measure: F.try_divide(f"{measure}_sum", f"{measure}_count")
                    for measure in SENSOR_MEASURES
                }
            )
        )
        joined = days.join(add_origin_suffix(primary, "primary"), join_keys, "left")
        joined = joined.join(
            add_origin_suffix(self.backup.read_dates(dates), "backup"),
            join_keys,
            "left",
        )
        return add_fill_provenance(coalesce_primary_backup(joined))
