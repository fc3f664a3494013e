"""Streaming jobs that process each sensor's readings in ``seq`` order and skip those with out-of-order timestamps.

Files may arrive in any order. Every batch is retained, and processing normally resumes from each sensor's stored
high watermark (``clock``). If a sensor receives a ``seq`` lower than one already processed, its full history is
replayed instead. The watermarks are stored in a table rather than in keyed streaming state, which would route all
of a high-volume sensor's readings through a single task.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamflow.functions.missing import plausible_vwc
from loamflow.operators.cleaning import drop_unidentified_readings
from loamflow.operators.ordered import (
    running_max,
    add_run_ids,
    add_running_aggregates,
    with_arrival_blocks,
)
from loamflow.operators.radiation import interval_energy, interval_since
from loamflow.operators.timegrid import add_utc_date, collect_distinct_dates
from loamflow.schemas import SENSOR_DAY_SCHEMA
from loamflow.sources.folders import staged
from loamflow.sources.store import AppendTable, UpsertTable
from loamflow.streaming.job import StreamingJob

_READING_SCHEMA = {"seq": "bigint", "sensor": "string", "ts": "timestamp_ntz"}
_WATERMARK_SCHEMA = {"sensor": "string", "clock": "timestamp_ntz", "last_seq": "bigint"}
_RADIATION_TOTAL_FIELDS = {
    "srad": "double",
    "n_accepted": "bigint",
    "n_skipped": "bigint",
}
_ALERT_SCHEMA = {
    "sensor": "string",
    "opened_ts": "timestamp_ntz",
    "closed_ts": "timestamp_ntz",
    "n_readings": "bigint",
    "min_vwc": "double",
}
_INITIAL_STATE_BLOCK = -1


def _is_later(ts_col: str, other_col: str) -> Column:
    """Return whether ``ts_col`` is non-null and ``other_col`` is either null or strictly earlier."""
    return F.coalesce(F.col(ts_col) > F.col(other_col), F.col(ts_col).isNotNull())


class _WatermarkedJob(StreamingJob):
    """Retains the readings of one measure and tracks the highest timestamp and ``seq`` processed per sensor."""

    def __init__(self, output_dir: str, table: UpsertTable, measure_col: str):
        super().__init__(output_dir, table)
        self.landed = AppendTable(
            table.spark,
            f"{output_dir}/landed",
            {**_READING_SCHEMA, measure_col: "double"},
        )
        self.clocks = UpsertTable(
            table.spark, f"{output_dir}/clocks", _WATERMARK_SCHEMA, ["sensor"]
        )
        self._catching_up = self._replay_due = False

    @abstractmethod
    def _upsert(
        self, batch_id: int, readings_df: DataFrame, replay_sensors_df: DataFrame
    ) -> None:
        """Upsert the results for readings annotated with the preceding watermark (``clock``) and an ``accepted`` flag.

        For sensors in ``replay_sensors_df``, ``readings_df`` holds the full history, superseding their stored rows.
        """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return drop_unidentified_readings(stream_df).select(*self.landed.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.write(batch_id, batch_df)
        if not self._replay_due:
            self._apply_landed()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the backlog. Once a batch needs a replay, later ones are only landed, so one replay covers all."""
        self._catching_up = True
        try:
            self.start(stream_df).awaitTermination()
        finally:
            self._catching_up = self._replay_due = False
        self._apply_landed()
        return self.read()

    def _apply_landed(self) -> None:
        # An interrupted run may have left the watermarks ahead of the output table, so catch up to them first.
        for end_batch_id in sorted(
            {self.clocks.last_batch_id(), self.landed.last_batch_id()} - {None}
        ):
            if batch_ids := range(self.table.next_batch_id(), end_batch_id + 1):
                self._apply(batch_ids)

    def _apply(self, batch_ids: range) -> None:
        batch_id = batch_ids[-1]
        readings_df = self.landed.read_batches(batch_ids)
        bound_aggs = (
            F.min("seq").alias("lowest"),
            F.max("seq").alias("highest"),
            F.max("ts").alias("latest"),
        )
        bounds_df = (
            readings_df.groupBy("sensor")
            .agg(*bound_aggs)
            .join(self.clocks.read(before=batch_id), "sensor", "left")
        )
        with staged(bounds_df) as sensors_df:
            needs_replay = F.coalesce(F.col("lowest") < F.col("last_seq"), F.lit(False))
            replay_sensors_df = sensors_df.filter(needs_replay).select("sensor")
            if replay_sensors_df.isEmpty():
                replay_sensors_df = replay_sensors_df.limit(0)
            elif self._catching_up:
                self._replay_due = True
                return

            watermark_updates = {
                "clock": F.greatest("clock", "latest"),
                "last_seq": F.greatest("last_seq", "highest"),
            }
            self.clocks.write(batch_id, sensors_df.withColumns(watermark_updates))
            history_df = self.landed.read(before=batch_ids[0]).join(
                replay_sensors_df, "sensor", "left_semi"
            )
            watermarks_df = sensors_df.filter(~needs_replay).select("sensor", "clock")
            with_blocks_df = with_arrival_blocks(readings_df.unionByName(history_df))
            watermarked_df = add_running_aggregates(
                with_blocks_df,
                {"clock": running_max("ts")},
                ["sensor"],
                ["seq"],
                initial=watermarks_df,
            )
            self._upsert(
                batch_id,
                watermarked_df.withColumn("accepted", _is_later("ts", "clock")),
                replay_sensors_df,
            )


class StreamingSolarRadiation(_WatermarkedJob):
    """Maintains daily solar radiation per sensor, with counts of accepted and skipped readings."""

    def __init__(self, spark: SparkSession, output_dir: str):
        daily_table = UpsertTable(
            spark,
            f"{output_dir}/radiation_days",
            {**SENSOR_DAY_SCHEMA, **_RADIATION_TOTAL_FIELDS},
            SENSOR_DAY_SCHEMA,
        )
        super().__init__(output_dir, daily_table, "lux")

    def _upsert(
        self, batch_id: int, readings_df: DataFrame, replay_sensors_df: DataFrame
    ) -> None:
        with staged(self._day_totals(readings_df)) as delta_df:
            existing_df = self.table.read_dates(collect_distinct_dates(delta_df)).join(
                delta_df, list(SENSOR_DAY_SCHEMA), "left_semi"
            )
            by_day = (
                existing_df.join(replay_sensors_df, "sensor", "left_anti")
                .unionByName(delta_df)
                .groupBy(*SENSOR_DAY_SCHEMA)
            )
            self.table.write(
                batch_id,
                by_day.agg(
                    *[F.sum(column).alias(column) for column in _RADIATION_TOTAL_FIELDS]
                ),
            )

    @staticmethod
    def _day_totals(readings_df: DataFrame) -> DataFrame:
        is_accepted = F.col("accepted")
        return (
            add_utc_date(
                interval_energy(
                    readings_df.withColumn(
                        "interval_s", F.when(is_accepted, interval_since("clock"))
                    )
                )
            )
            .groupBy(*SENSOR_DAY_SCHEMA)
            .agg(
                F.coalesce(F.sum("energy"), F.lit(0.0)).alias("srad"),
                F.count_if(is_accepted).alias("n_accepted"),
                F.count_if(~is_accepted).alias("n_skipped"),
            )
        )


class StreamingDrySoilAlerts(_WatermarkedJob):
    """Opens an alert when shallow moisture falls below ``dry_threshold`` and closes it above ``recovery_threshold``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        dry_threshold: float = 18.0,
        recovery_threshold: float = 22.0,
    ):
        if dry_threshold > recovery_threshold:
            raise ValueError(
                "the level that opens an alert must not be above the one that closes it"
            )
        super().__init__(
            output_dir,
            UpsertTable(
                spark, f"{output_dir}/alerts", _ALERT_SCHEMA, ["sensor", "opened_ts"]
            ),
            "vwc1",
        )
        self.dry = dry_threshold
        self.recovered = recovery_threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(stream_df).filter(plausible_vwc("vwc1").isNotNull())

    def _upsert(
        self, batch_id: int, readings_df: DataFrame, replay_sensors_df: DataFrame
    ) -> None:
        with staged(self._spells(readings_df)) as runs_df:
            existing_df = self.table.read()
            # Carry each open alert forward as a dry run that precedes the batch.
            open_alerts_df = (
                existing_df.join(
                    runs_df.select("sensor").distinct(), "sensor", "left_semi"
                )
                .join(replay_sensors_df, "sensor", "left_anti")
                .filter(F.col("closed_ts").isNull())
                .withColumns(
                    {
                        "ts": F.col("opened_ts"),
                        "level": F.lit("dry"),
                        "block": F.lit(_INITIAL_STATE_BLOCK),
                    }
                )
            )
            alerts_df = self._alerts(
                runs_df.unionByName(open_alerts_df, allowMissingColumns=True)
            )
            self.table.write(
                batch_id,
                alerts_df,
                withdraw=existing_df.join(replay_sensors_df, "sensor", "left_semi"),
            )

    def _spells(self, readings_df: DataFrame) -> DataFrame:
        """Aggregate accepted readings into consecutive runs with the same ``level``: dry, recovered or between."""
        vwc = F.col("vwc1")
        level = (
            F.when(vwc < self.dry, "dry")
            .when(vwc > self.recovered, "recovered")
            .otherwise("between")
        )
        accepted_df = readings_df.filter("accepted").withColumn("level", level)
        block_window = Window.partitionBy("sensor", "block").orderBy("seq")
        return (
            add_run_ids(
                accepted_df,
                F.lag("level").over(block_window) == F.col("level"),
                block_window,
            )
            .groupBy("sensor", "block", "run", "level")
            .agg(
                F.min("ts").alias("ts"),
                F.count("*").alias("n_readings"),
                F.min(vwc).alias("min_vwc"),
            )
        )

    @staticmethod
    def _alerts(runs_df: DataFrame) -> DataFrame:
        """Group runs into alerts, keyed by the last recovery. An alert is open while the last dry run is more recent."""
        ts = F.col("ts")
        is_dry = F.col("level") == "dry"
        is_recovered = F.col("level") == "recovered"
        running_aggs = {
            "last_dry": running_max(F.when(is_dry, ts)),
            "last_recovery": running_max(F.when(is_recovered, ts)),
        }
        return (
            add_running_aggregates(runs_df, running_aggs, ["sensor"], ["ts"])
            .filter(is_dry | _is_later("last_dry", "last_recovery"))
            .groupBy("sensor", "last_recovery")
            .agg(
                F.min(ts).alias("opened_ts"),
                F.min(F.when(is_recovered, ts)).alias("closed_ts"),
                F.sum(F.when(~is_recovered, F.col("n_readings"))).alias("n_readings"),
                F.min(F.when(~is_recovered, F.col("min_vwc"))).alias("min_vwc"),
            )
        )
