"""Daily solar radiation, updated incrementally from new and late-arriving readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.incremental.calendars import DateRangeIndex
from loamflow.operators.radiation import join_light_days, light_days
from loamflow.operators.timegrid import (
    add_utc_date,
    date_range_predicate,
    collect_distinct_dates,
)
from loamflow.schemas import SENSOR_DAY_SCHEMA, double_fields
from loamflow.sources.folders import staged
from loamflow.sources.store import UpsertTable

_DAYS_SCHEMA = {
    **SENSOR_DAY_SCHEMA,
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    **double_fields("first_lux", "inner_energy", "srad"),
}


def _with_adjacent_days(sensor_dates: DataFrame) -> DataFrame:
    """Return the ``touched`` days and their stored neighbours, with their offsets from a touched day as ``steps``."""

    def adjacent_dates(day: Column) -> Column:
        index = F.array_position("dates", day).cast("int") - 1
        steps = F.lit([-1, 0, 1])
        return F.transform(
            steps,
            lambda step: F.struct(
                F.get("dates", index + step).alias("date"), step.alias("step")
            ),
        )

    days = sensor_dates.select(
        "sensor", F.inline(F.flatten(F.transform("touched", adjacent_dates)))
    ).dropna()
    return days.groupBy(*SENSOR_DAY_SCHEMA).agg(F.collect_set("step").alias("steps"))


class IncrementalRadiation:
    """Stores each day's first and last reading, so the day after a change is updated without rereading raw data."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.days = UpsertTable(
            spark, f"{base_path}/radiation_days", _DAYS_SCHEMA, SENSOR_DAY_SCHEMA
        )
        self.calendars = DateRangeIndex(
            spark, f"{base_path}/calendars", {"sensor": "string"}
        )

    def load(self, batch_id: int, readings: DataFrame) -> None:
        """Compute and write the daily radiation for the initial batch."""
        self.days.write(batch_id, join_light_days(light_days(readings)))

    def apply(self, batch_id: int, readings: DataFrame, history: DataFrame) -> None:
        """Upsert the days in an incremental batch, and the next stored day after each if its radiation changes.

        ``history`` contains the earlier batches; only its readings on this batch's days are read.
        """
        if batch_id in self.days.batch_ids():
            return
        self.calendars.follow(self.days)
        join_keys = list(SENSOR_DAY_SCHEMA)
        steps = F.col("steps")
        sensor_dates = self.calendars.extended(
            add_utc_date(readings).select(*join_keys).dropna()
        )
        with staged(_with_adjacent_days(sensor_dates)) as candidate_days:
            batch_days = candidate_days.filter(F.array_contains(steps, 0))
            adjacent_days = candidate_days.filter(~F.array_contains(steps, 0))
            prior_readings = add_utc_date(
                history.filter(date_range_predicate(collect_distinct_dates(batch_days)))
            ).join(batch_days, join_keys, "left_semi")
            recomputed = light_days(readings.unionByName(prior_readings.drop("date")))
            existing = (
                self.days.read_dates(collect_distinct_dates(adjacent_days))
                .join(adjacent_days, join_keys)
                .withColumnRenamed("srad", "stored_srad")
            )
            days = join_light_days(
                recomputed.unionByName(existing, allowMissingColumns=True)
            )
            is_changed_next_day = F.array_contains(steps, 1) & (
                F.col("srad") != F.col("stored_srad")
            )
            self.days.write(batch_id, days.filter(steps.isNull() | is_changed_next_day))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current daily radiation, or the snapshot preceding batch ``before``."""
        return self.days.read(before).select(*SENSOR_DAY_SCHEMA, "srad")

    def changes_since(self, batch_id: int, tolerance: float = 1e-9) -> DataFrame:
        """Return every day with its value before the batch and an ``outcome`` of inserted, updated or unchanged."""
        previous = self.read(before=batch_id).withColumnRenamed("srad", "srad_before")
        outcome = (
            F.when(F.col("srad_before").isNull(), "inserted")
            .when(F.abs(F.col("srad") - F.col("srad_before")) > tolerance, "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous, list(SENSOR_DAY_SCHEMA), "left")
            .withColumn("outcome", outcome)
        )
