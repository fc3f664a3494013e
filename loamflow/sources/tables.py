"""A deployment's input tables, validated against their declared schemas on read."""

from collections.abc import Collection
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loamflow.schemas import INPUT_SCHEMAS, enforce_schema, to_ddl
from loamflow.sources.folders import FileSystem


def _table_property(name: str, optional: Collection[str] = ()) -> cached_property:
    return cached_property(lambda tables: tables.read(name, optional))


class InputTables:
    """Exposes the Parquet tables at ``<data_dir>/<name>.parquet`` as attributes.

    A keyword argument such as ``sensor_readings=path`` overrides that table's location.
    """

    sites = _table_property("sites")
    stations = _table_property("stations")
    sensors = _table_property(
        "sensors",
        optional=["treatment", "terrain", "replicate", "installed_on", "interval_s"],
    )
    station_readings = _table_property("station_readings")
    sensor_readings = _table_property("sensor_readings")
    backup_readings = _table_property("backup_readings")
    soil_lines = _table_property("soil_lines")
    raw_files = _table_property("raw_files")
    field_checks = _table_property("field_checks")
    soil_samples = _table_property("soil_samples")

    def __init__(
        self, spark: SparkSession, data_dir: str, **path_overrides: str | None
    ):
        if unknown_tables := path_overrides.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._data_dir = data_dir
        self._paths = path_overrides

    @cached_property
    def site_settings(self) -> DataFrame:
        """Optional per-site settings beyond coordinates. Empty if the deployment has no such table."""
        if FileSystem(self.spark, path := self.path("site_settings")).exists(path):
            return self.read("site_settings")
        return self.spark.createDataFrame(
            [], to_ddl(INPUT_SCHEMAS["site_settings"])
        ).limit(0)

    def path(self, name: str) -> str:
        """Return the path the table is read from."""
        return self._paths.get(name) or f"{self._data_dir}/{name}.parquet"

    def read(self, name: str, optional: Collection[str] = ()) -> DataFrame:
        """Read a table, requiring every declared column except those in ``optional``."""
        return enforce_schema(
            self.spark.read.parquet(self.path(name)),
            INPUT_SCHEMAS[name],
            name,
            optional,
        )

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` if any of the named tables fails schema validation."""
        for name in names:
            getattr(self, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first. By default a micro-batch includes all available files.

        Existing files must have the declared columns.
        """
        path = self.path(name)
        schema = to_ddl(INPUT_SCHEMAS[name])
        try:
            schema = self.spark.read.parquet(path).schema
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if FileSystem(self.spark, path).is_file(path):
            # The file source requires a directory or a glob, so turn the single file's path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return enforce_schema(reader.parquet(path), INPUT_SCHEMAS[name], name)
