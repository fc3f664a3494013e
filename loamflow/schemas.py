"""Input table schemas and schema validation."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

STATION_MEASURES = (
    "temp_primary",
    "temp_secondary",
    "pressure",
    "rain",
    "rh",
    "vp",
    "wind",
)
VWC_MEASURES = ("vwc1", "vwc2")
SENSOR_MEASURES = (*VWC_MEASURES, "lux")
SOIL_FILE_MEASURES = (*VWC_MEASURES, "vwc1_frac", "vwc2_frac")

SENSOR_DAY_SCHEMA: Schema = {"sensor": "string", "date": "date"}
SITE_DAY_SCHEMA: Schema = {"site_id": "bigint", "date": "date"}
# Default ``site_id`` for single-site input that does not specify one.
SINGLE_SITE_ID = 0


def double_fields(*names: str) -> dict[str, str]:
    """Return schema entries that declare the given columns as ``double``."""
    return dict.fromkeys(names, "double")


FORCING_SCHEMA: Schema = {
    "date": "date",
    "row_index": "bigint",
    **double_fields(
        "precipitation", "runoff", "min_temperature", "max_temperature", "soil_moisture"
    ),
    **double_fields(
        "vegetation_growth", "vegetation_leaf_area", "vpeff", "uavg", "srad"
    ),
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "sites": {
        "site_id": "bigint",
        **double_fields("lat", "lon"),
        "preferred_station": "bigint",
        "fallback_station": "bigint",
    },
    "stations": {"station_id": "bigint", "has_rain_gauge": "boolean"},
    "sensors": {
        "sensor": "string",
        "site_id": "bigint",
        "treatment": "string",
        "terrain": "string",
        "replicate": "int",
        "installed_on": "date",
        "interval_s": "int",
    },
    "station_readings": {
        "seq": "bigint",
        "station_id": "bigint",
        "ts": "timestamp_ntz",
        **double_fields("lat", "lon", *STATION_MEASURES),
    },
    "sensor_readings": {
        "seq": "bigint",
        "sensor": "string",
        "ts": "timestamp_ntz",
        **double_fields(*SENSOR_MEASURES),
    },
    "backup_readings": {
        "sensor": "string",
        "ts": "timestamp_ntz",
        **dict.fromkeys(SENSOR_MEASURES, "string"),
    },
    "soil_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "time_text": "string",
        **double_fields(*SOIL_FILE_MEASURES),
    },
    "raw_files": {
        "file_id": "bigint",
        "site_id": "bigint",
        "kind": "string",
        "station_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "field_checks": {"sensor": "string", "check_date": "date", "faulty": "boolean"},
    "site_settings": {
        "site_id": "bigint",
        "elevation_m": "double",
        "time_zone": "string",
        "wind_height_m": "double",
    },
    "soil_samples": {
        "sensor": "string",
        "sample_date": "date",
        "depth": "int",
        "vwc": "double",
    },
}

# Source types that may be cast to each declared type.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or a column has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())


def _cast_expr(column: str, source_type: str, target_type: str) -> str:
    if source_type == "timestamp":
        # A plain cast would use the session time zone instead of UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL 1 MICROSECOND AS {column}"
    return f"CAST({column} AS {target_type}) AS {column}"


def enforce_schema(
    df: DataFrame, schema: Schema, table_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select the schema's columns and cast them to their declared types.

    Columns in ``optional`` may be missing, and undeclared columns are dropped.
    Raises a ``SchemaError`` listing every violation if validation fails.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for column, dtype in schema.items():
        if column not in actual_types:
            if column not in optional:
                errors.append(f"required column {column} is absent")
        elif actual_types[column] not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ())):
            errors.append(f"column {column} is {actual_types[column]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    present_columns = [column for column in schema if column in actual_types]
    return df.selectExpr(
        *[
            _cast_expr(column, actual_types[column], schema[column])
            for column in present_columns
        ]
    )
