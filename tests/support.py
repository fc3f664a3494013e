"""Helpers for building small test tables and comparing results."""

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loamflow.schemas import INPUT_SCHEMAS, to_ddl
from loamflow.sources.folders import FileSystem

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse a string such as ``03-01 06:00`` as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def day(text: str) -> date:
    """Parse a string such as ``03-01`` as a date in 2025."""
    return at(text).date()


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table in Arrow format. Omitted columns are null, and ``seq`` defaults to the row number."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in INPUT_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(
        [{"seq": row_number, **row} for row_number, row in enumerate(rows, 1)], schema
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``to_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(INPUT_SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def read_csv_rows(table_dir: Path) -> list[dict]:
    """Read the rows of all CSV files in a directory, in file name order."""
    return [
        row
        for path in sorted(table_dir.glob("*.csv"))
        for row in csv.DictReader(io.StringIO(path.read_text()))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(table_path: str, committed: bool = False) -> Iterator[None]:
    """Inject a failure into a batch commit and assert that it is raised.

    Applies to tables whose path contains ``table_path``. The failure occurs just before
    the commit, or just after it if ``committed`` is true.
    """
    original_touch = FileSystem.touch

    def failing_touch(fs: FileSystem, path: str) -> None:
        if committed or table_path not in path:
            original_touch(fs, path)
        if table_path in path:
            raise OSError("stopped")

    with patch.object(FileSystem, "touch", failing_touch), pytest.raises(
        Exception, match="stopped"
    ):
        yield


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within ``tolerance``."""
    left, right = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    sort_fields = sorted(
        left.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    left, right = (
        side.sort_by([(field.name, "ascending") for field in sort_fields])
        for side in (left, right)
    )
    for field in left.schema:
        left_col, right_col = left[field.name], right[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left_col.to_numpy(),
                right_col.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
            matches &= left_col.is_null().to_numpy() == right_col.is_null().to_numpy()
        else:
            matches = np.array(
                left_col.equals(right_col)
                or [a == b for a, b in zip(left_col, right_col, strict=True)]
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            pytest.fail(
                f"{field.name}: {left.slice(row_index, 1).to_pylist()} != {right.slice(row_index, 1).to_pylist()}"
            )


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows, sorted by all columns with nulls first, equal ``expected`` (floats within 1e-6)."""

    def approx_if_float(value):
        return pytest.approx(value, abs=1e-6) if isinstance(value, float) else value

    rows = [tuple(row) for row in actual.orderBy(*actual.columns).collect()]
    assert [tuple(map(approx_if_float, row)) for row in rows] == expected
