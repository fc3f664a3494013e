"""Streaming jobs over sensor readings whose results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.functions.clock import hours
from loamflow.functions.missing import all_of, plausible_vwc
from loamflow.operators.audit import COUNT_LABELS, daily_observation_counts
from loamflow.operators.cleaning import drop_unidentified_readings, nullify_nans
from loamflow.operators.timegrid import add_utc_date, collect_distinct_dates
from loamflow.schemas import (
    INPUT_SCHEMAS,
    SENSOR_DAY_SCHEMA,
    SENSOR_MEASURES,
    VWC_MEASURES,
    double_fields,
)
from loamflow.sources.store import AppendTable, UpsertTable
from loamflow.streaming.job import StreamingAggregationJob, StreamingJob

_COUNTS_SCHEMA = {
    **SENSOR_DAY_SCHEMA,
    **dict.fromkeys([*COUNT_LABELS, "n_total_rows"], "bigint"),
}
_READING_SCHEMA = {
    "sensor": "string",
    "ts": "timestamp_ntz",
    **double_fields(*SENSOR_MEASURES),
}
_LAST_TIMESTAMP_FIELDS = {"last_seen": "timestamp_ntz", "last_valid": "timestamp_ntz"}
_STATUS_SCHEMA = {
    "sensor": "string",
    "site_id": "bigint",
    **_LAST_TIMESTAMP_FIELDS,
    "status": "string",
}


def _null_safe_anti_join(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not in ``existing_df``, using null-safe equality."""
    join_conditions = [
        F.col(f"new.{column}").eqNullSafe(F.col(f"stored.{column}"))
        for column in df.columns
    ]
    return df.alias("new").join(
        existing_df.alias("stored"), join_conditions, "left_anti"
    )


class StreamingObservationCounts(StreamingAggregationJob):
    """Counts usable observations per sensor and local day."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            output_dir,
            UpsertTable(
                spark, f"{output_dir}/counts", _COUNTS_SCHEMA, SENSOR_DAY_SCHEMA
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_observation_counts(stream_df)


class StreamingDistinctReadings(StreamingJob):
    """Deduplicates readings and routes those with a null sensor or timestamp to ``quarantine``.

    A duplicate can arrive arbitrarily late, so streaming state would have to hold every reading ever seen.
    Instead, each batch is anti-joined against the output table, reading only the dates in that batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            output_dir,
            AppendTable(
                spark,
                f"{output_dir}/readings",
                {**_READING_SCHEMA, "date": "date"},
                by_month=True,
            ),
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", INPUT_SCHEMAS["sensor_readings"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(
            batch_id, batch_df.filter(F.col("sensor").isNull() | F.col("ts").isNull())
        )
        readings_df = nullify_nans(
            drop_unidentified_readings(batch_df), SENSOR_MEASURES
        ).select(*_READING_SCHEMA)
        deduplicated_df = readings_df.distinct()
        if self.table.batch_ids():
            deduplicated_df = _null_safe_anti_join(
                deduplicated_df,
                self.table.read_dates(
                    collect_distinct_dates(add_utc_date(readings_df))
                ),
            )
        self.table.write(batch_id, add_utc_date(deduplicated_df))

    def read(self) -> DataFrame:
        return self.table.read().select(*_READING_SCHEMA)


class StreamingSensorStatus(StreamingAggregationJob):
    """Tracks whether each registered sensor is still reporting, relative to the latest timestamp at its site."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        sensors: DataFrame,
        max_hours: float = 24,
    ):
        last_seen_table = UpsertTable(
            spark,
            f"{output_dir}/last_times",
            {"sensor": "string", **_LAST_TIMESTAMP_FIELDS},
            ["sensor"],
        )
        super().__init__(output_dir, last_seen_table)
        self.status = UpsertTable(
            spark, f"{output_dir}/status", _STATUS_SCHEMA, ["sensor"]
        )
        self.sensors = sensors.select("sensor", "site_id")
        self.max_hours = max_hours

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = all_of(plausible_vwc(column).isNotNull() for column in VWC_MEASURES)
        by_sensor = drop_unidentified_readings(stream_df).groupBy("sensor")
        return by_sensor.agg(
            F.max("ts").alias("last_seen"),
            F.max(F.when(is_valid, F.col("ts"))).alias("last_valid"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        registered_df = self.sensors.join(self.table.read(), "sensor", "left")
        deadlines_df = registered_df.groupBy("site_id").agg(
            (F.max("last_seen") - hours(self.max_hours)).alias("deadline")
        )
        status = (
            F.when(F.col("last_seen").isNull(), "never")
            .when(F.col("last_seen") < F.col("deadline"), "silent")
            .when(F.col("last_valid") >= F.col("deadline"), "ok")
            .otherwise("no_moisture")
        )
        status_df = (
            registered_df.join(deadlines_df, "site_id")
            .withColumn("status", status)
            .select(*_STATUS_SCHEMA)
        )
        self.status.write(batch_id, _null_safe_anti_join(status_df, self.status.read()))

    def read(self) -> DataFrame:
        return self.status.read()
