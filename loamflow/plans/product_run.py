"""Batch run that builds all daily data products and can resume after an interruption at any point."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.operators import audit, evapotranspiration, fleet, forcing, radiation
from loamflow.parallel import run_concurrently
from loamflow.plans.deployment import Deployment
from loamflow.sources.folders import FileSystem, publishing

INPUT_TABLES = (
    "sites",
    "stations",
    "station_readings",
    "sensors",
    "soil_lines",
    "sensor_readings",
    "backup_readings",
)
_COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Product:
    """A data product keyed by ``series`` and ``time``. ``build`` takes the inputs, then the dependencies in ``needs``."""

    build: Callable[..., DataFrame]
    series: str
    time: str = "date"
    needs: tuple[str, ...] = ()


def _build_sensor_forcing(tables: Deployment, weather: DataFrame) -> DataFrame:
    return forcing.sensor_forcing(weather, tables.soil_days(tables.file_days))


def _build_daily_et0(
    tables: Deployment, weather: DataFrame, filled: DataFrame
) -> DataFrame:
    return evapotranspiration.daily_et0(
        weather, fleet.with_site_id(filled, tables.sensors)
    )


PRODUCTS = {
    "station_forcing": Product(lambda tables: tables.weather_days, "site_id"),
    "daily_solar_radiation": Product(
        lambda tables: radiation.daily_solar_radiation(tables.sensor_readings), "sensor"
    ),
    "observation_audit": Product(
        lambda tables: audit.observation_audit(tables.sensor_readings), "sensor"
    ),
    "gap_fill_sensors": Product(lambda tables: tables.filled_series, "sensor"),
    "gap_fill_weather": Product(
        Deployment.combined_weather, "site_id", time="bin_start"
    ),
    "sensor_forcing": Product(
        _build_sensor_forcing, "sensor", needs=("station_forcing",)
    ),
    "daily_et0": Product(
        _build_daily_et0, "site_id", needs=("gap_fill_weather", "gap_fill_sensors")
    ),
}


class ProductRun:
    """Publish each product to ``<output_dir>/<name>``.

    Completion is recorded by a marker file written last, because a rename on an object store is a non-atomic copy.
    """

    def __init__(self, tables: Deployment, output_dir: str):
        tables.check(*INPUT_TABLES)
        self.tables = tables
        self.folder = output_dir
        self._files = FileSystem(tables.spark, output_dir)

    def pending(self) -> list[str]:
        """Return the names of the products that have not been published yet."""
        return [
            name
            for name in PRODUCTS
            if not self._files.exists(f"{self.folder}/{name}/{_COMPLETION_MARKER}")
        ]

    def publish(self, at_most: int) -> bool:
        """Publish up to ``at_most`` products whose dependencies are met, and return whether the run is complete."""
        if at_most < 1:
            raise ValueError("a sitting must publish at least one product")
        pending = self.pending()
        ready = [
            name for name in pending if set(PRODUCTS[name].needs).isdisjoint(pending)
        ]
        run_concurrently(
            self.tables.spark,
            *[partial(self._publish, name) for name in ready[:at_most]],
        )
        return not self.pending()

    def read(self, name: str) -> DataFrame:
        """Read a published product."""
        if name in self.pending():
            raise ValueError(f"{name} has not been published in full")
        return self.tables.spark.read.parquet(f"{self.folder}/{name}")

    def manifest(self) -> DataFrame:
        """Return the row count, distinct series count and date range per published product and month."""
        product_dfs = [
            self.read(name).select(
                F.lit(name).alias("product"),
                F.col(product.series).cast("string").alias("series"),
                F.to_date(product.time).alias("date"),
            )
            for name, product in PRODUCTS.items()
        ]
        return (
            reduce(DataFrame.union, product_dfs)
            .groupBy("product", F.trunc("date", "month").alias("month"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("series").alias("n_series"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )

    def _publish(self, name: str) -> None:
        product = PRODUCTS[name]
        with publishing(self.tables.spark, f"{self.folder}/{name}") as staging_path:
            product.build(self.tables, *map(self.read, product.needs)).write.parquet(
                staging_path
            )
        self._files.touch(f"{self.folder}/{name}/{_COMPLETION_MARKER}")
