"""Per-sensor forcing tables, updated incrementally from new station readings and sensor file lines."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamflow.incremental.calendars import DateRangeIndex
from loamflow.incremental.deliveries import filter_after_seq, split_by_range
from loamflow.operators import forcing
from loamflow.operators.soil import parse_soil_timestamps, aggregate_file_day_totals
from loamflow.operators.timegrid import collect_distinct_dates
from loamflow.parallel import run_concurrently
from loamflow.schemas import (
    FORCING_SCHEMA,
    SENSOR_DAY_SCHEMA,
    SITE_DAY_SCHEMA,
    double_fields,
)
from loamflow.sources.folders import staged
from loamflow.sources.raw_files import is_sensor_file, sensor_from_file_name
from loamflow.sources.store import AppendTable, UpsertTable

_WEATHER_TOTALS_SCHEMA = {
    "last_seq": "bigint",
    **SITE_DAY_SCHEMA,
    **double_fields(
        "min_temperature", "max_temperature", "rain_sum", "vp_sum", "wind_sum"
    ),
    "vp_count": "bigint",
    "wind_count": "bigint",
}
_SOIL_TOTALS_SCHEMA = {
    "batch_id": "bigint",
    "file_name": "string",
    "date": "date",
    "profile_sum": "double",
    "n_totals": "bigint",
    "n_faults": "bigint",
    "first_bad_line": "bigint",
    "last_line": "bigint",
}
# Ingestion state of each sensor's file. table_site is the site its forcing table uses, or null if it has no table.
_FILES_SCHEMA = {
    "sensor": "string",
    **dict.fromkeys(("n_totals", "n_faults", "last_line", "table_site"), "bigint"),
}
_FORCING_SCHEMA = {"sensor": "string", "site_id": "bigint", **FORCING_SCHEMA}


class IncrementalForcing:
    """Stores each batch as daily totals and rebuilds each affected sensor's table from the earliest changed date."""

    def __init__(
        self, spark: SparkSession, base_path: str, sites: DataFrame, sensors: DataFrame
    ):
        self.spark = spark
        self.sites = sites
        self.sensors = sensors.select("sensor", "site_id")
        self.weather = AppendTable(
            spark, f"{base_path}/weather_totals", _WEATHER_TOTALS_SCHEMA, by_month=True
        )
        self.soil = AppendTable(
            spark, f"{base_path}/soil_totals", _SOIL_TOTALS_SCHEMA, by_month=True
        )
        self.calendars = DateRangeIndex(
            spark, f"{base_path}/calendars", {"site_id": "bigint"}
        )
        self.files = UpsertTable(spark, f"{base_path}/files", _FILES_SCHEMA, ["sensor"])
        self.forcing = UpsertTable(
            spark, f"{base_path}/forcing", _FORCING_SCHEMA, SENSOR_DAY_SCHEMA
        )

    def apply(
        self, batch_id: int, station_readings: DataFrame, soil_lines: DataFrame
    ) -> None:
        """Upsert forcing rows for sensors with new soil or weather data, and delete those of rejected files."""
        if batch_id in self.forcing.batch_ids():
            return
        last_seq = station_readings.agg(F.max("seq")).scalar()
        new_weather = forcing.aggregate_site_weather_totals(
            station_readings, self.sites
        ).withColumn("last_seq", last_seq)
        new_soil = aggregate_file_day_totals(
            parse_soil_timestamps(soil_lines.filter(is_sensor_file()))
        )

        def write_weather() -> None:
            self.weather.write(batch_id, new_weather)
            self.calendars.follow(self.weather)

        soil_batch = new_soil.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        run_concurrently(
            self.spark, write_weather, lambda: self.soil.write(batch_id, soil_batch)
        )
        with staged(self._affected(batch_id)) as affected_sensors, staged(
            self._days_to_rebuild(affected_sensors)
        ) as days:
            stale_sensors = affected_sensors.filter(
                ~F.col("site_before").eqNullSafe(F.col("table_site"))
            )
            stale_days = stale_sensors.join(
                self.calendars.read(), F.col("site_before") == F.col("site_id")
            )
            self.files.write(batch_id, affected_sensors)
            self.forcing.write(
                batch_id,
                self._rows_on(days),
                stale_days.withColumn("date", F.explode("dates")),
            )

    def catch_up(
        self, station_readings: DataFrame, soil_lines: DataFrame, max_batches: int
    ) -> None:
        """Apply the unprocessed rows of both append-only input tables in at most ``max_batches`` batches."""
        empty_readings = station_readings.limit(0)
        empty_lines = soil_lines.limit(0)
        pending_batch_id = self.forcing.next_batch_id()
        if pending_batch_id in (
            self.weather.last_batch_id(),
            self.soil.last_batch_id(),
        ):
            self.apply(pending_batch_id, empty_readings, empty_lines)
        if self.forcing.batch_ids():
            station_readings = filter_after_seq(station_readings, self._last_seq())
            sensor_lines = soil_lines.filter(is_sensor_file()).withColumn(
                "sensor", sensor_from_file_name()
            )
            lines_with_state = sensor_lines.join(self.files.read(), "sensor", "left")
            soil_lines = lines_with_state.filter(
                "last_line IS NULL OR line_no > last_line"
            ).select(*soil_lines.columns)

        splits = (
            split_by_range(station_readings, "seq", max_batches).values(),
            split_by_range(soil_lines, "line_no", max_batches).values(),
        )
        for readings, lines in zip_longest(*splits):
            self.apply(
                self.forcing.next_batch_id(),
                readings or empty_readings,
                lines or empty_lines,
            )

    def read(self) -> DataFrame:
        """Return the forcing tables for all input applied so far."""
        return self.forcing.read()

    def withdrawn(self) -> DataFrame:
        """Return the rejected files, each with the batch id and line number of its first unparseable timestamp."""
        errors_by_file = (
            self.soil.read().filter(F.col("n_faults") > 0).groupBy("file_name")
        )
        return errors_by_file.agg(
            F.min("batch_id").alias("batch_id"),
            F.min("first_bad_line").alias("first_bad_line"),
        )

    def _last_seq(self) -> int | None:
        """Return the ``seq`` high-water mark, which is stored on every row of the latest non-empty weather batch."""
        rows = (
            self.weather.read_batches([batch_id]).first()
            for batch_id in reversed(self.weather.batch_ids())
        )
        return next((row.last_seq for row in rows if row), None)

    def _affected(self, batch_id: int) -> DataFrame:
        """Return each affected sensor's updated ``files`` row, ``site_before`` and rebuild start date ``since``."""
        dated_totals = F.when(F.col("date").isNotNull(), F.col("n_totals"))
        new_soil = self.soil.read_batches([batch_id]).withColumns(
            {"sensor": sensor_from_file_name(), "n_totals": dated_totals}
        )
        weather_changes = (
            self.weather.read_batches([batch_id])
            .groupBy("site_id")
            .agg(F.min("date").alias("weather_since"))
        )
        is_valid = (F.col("n_faults") == 0) & (F.col("n_totals") > 0)
        site_changed = ~F.col("table_site").eqNullSafe(F.col("site_before"))
        rebuild_from = F.when(site_changed, F.expr("DATE '0001-01-01'")).otherwise(
            F.least("soil_since", "weather_since")
        )
        return (
            self.files.read(before=batch_id)
            .unionByName(new_soil, allowMissingColumns=True)
            .groupBy("sensor")
            .agg(
                *[F.sum(column).alias(column) for column in ("n_totals", "n_faults")],
                *[F.max(column).alias(column) for column in ("last_line", "batch_id")],
                F.max("table_site").alias("site_before"),
                F.min("date").alias("soil_since"),
            )
            .join(self.sensors, "sensor", "left")
            .join(weather_changes, "site_id", "left")
            .withColumn("table_site", F.when(is_valid, F.col("site_id")))
            .withColumn("since", rebuild_from)
            .filter(F.col("since").isNotNull() | F.col("batch_id").isNotNull())
            .select(*_FILES_SCHEMA, "site_before", "since")
        )

    def _days_to_rebuild(self, affected_sensors: DataFrame) -> DataFrame:
        """Return each valid sensor's indexed weather days from ``since``, plus the preceding one needed for runoff."""
        n_earlier = F.size(F.filter("dates", lambda day: day < F.col("since")))
        exploded_dates = F.posexplode(
            F.slice("dates", F.col("start") + 1, F.size("dates"))
        )
        return (
            affected_sensors.select(
                "sensor", F.col("table_site").alias("site_id"), "since"
            )
            .dropna()
            .join(self.calendars.read(), "site_id")
            .withColumn("start", F.greatest(n_earlier - 1, F.lit(0)))
            .select(
                "sensor",
                "site_id",
                "since",
                "start",
                exploded_dates.alias("offset", "date"),
            )
            .withColumn("row_index", (F.col("start") + F.col("offset")).cast("bigint"))
        )

    def _rows_on(self, days: DataFrame) -> DataFrame:
        dates = collect_distinct_dates(days)
        weather_totals = forcing.merge_weather_totals(
            self.weather.read_dates(dates), ["site_id"]
        )
        soil_days = (
            self.soil.read_dates(dates)
            .groupBy(sensor_from_file_name().alias("sensor"), "date")
            .agg(
                F.try_divide(F.sum("profile_sum"), F.sum("n_totals")).alias(
                    "soil_moisture"
                )
            )
        )
        weather_days = days.join(
            forcing.finalize_weather_totals(weather_totals, ["site_id"]),
            list(SITE_DAY_SCHEMA),
        )
        forcing_rows = forcing.runoff(
            forcing.add_soil_moisture_gain(
                weather_days.join(soil_days, list(SENSOR_DAY_SCHEMA), "left")
            )
        )
        return forcing.select_forcing_columns(
            forcing_rows.filter(F.col("date") >= F.col("since")), ["sensor", "site_id"]
        )
