"""CSV readers and writers for plain tables, which round-trip losslessly, and model forcing tables."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from loamflow.parallel import spread
from loamflow.schemas import Schema, SchemaError, to_ddl
from loamflow.sources.folders import FileSystem, publishing

NULL_VALUE = "NA"

# Maps forcing table columns to CSV headers, in the order the crop and soil model expects.
FORCING_HEADERS = {
    "row_index": "",
    "date": "Date",
    "precipitation": "Precipitation",
    "runoff": "Runoff",
    "min_temperature": "Minimum temperature",
    "max_temperature": "Maximum temperature",
    "soil_moisture": "Soil moisture",
    "vegetation_growth": "Vegetation growth",
    "vegetation_leaf_area": "Vegetation leaf area",
    "vpeff": "VPeff",
    "uavg": "Uavg",
    "srad": "SRAD",
}

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_VALUE,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may span lines. A multiline CSV file is read by a single task, so cap the size of every file.
_ROWS_PER_FILE = 2_000_000
_MAX_CONCURRENT_RENAMES = 32

# Options for writing many small files. On a local disk, skip Hadoop's per-file checksum files. Elsewhere, tasks
# commit their own files in parallel, which is safe because the staging directory is only published on success.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}


def write_table_csv(table: DataFrame, path: str) -> None:
    """Publish a directory of CSV files with headers and nulls as ``NA``. File name order preserves row order."""
    with publishing(table.sparkSession, path) as staging_path:
        table.write.options(
            **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(staging_path)


def _csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote, which makes the files unsafe to split on line boundaries."""
    return (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )


def read_daily_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the schema's columns from a daily CSV table, failing on a malformed cell or a missing required column.

    Columns are matched by name, or by their header in ``headers``; undeclared columns are dropped. String columns
    in a daily table are non-null keys, so ``NA`` in them is read as a literal value. LF and CRLF line endings are
    both supported. Large files are split across tasks unless a quoted field spans multiple lines.
    """
    if unknown_columns := (headers or {}).keys() - schema.keys():
        raise SchemaError(
            f"headers can be given for {', '.join(schema)}, but not for {', '.join(sorted(unknown_columns))}"
        )
    reader = _csv_reader(spark, _has_multiline_records(spark, path))
    csv_headers = reader.csv(path).columns
    header_to_column = {(headers or {}).get(name, name): name for name in schema}
    if missing := [
        header
        for header, name in header_to_column.items()
        if header not in csv_headers and name not in optional
    ]:
        raise SchemaError(
            f"{path}: CSV header does not conform; it lacks {', '.join(missing)}"
        )
    dtypes = [
        DataType.fromDDL(schema.get(header_to_column.get(header), "string"))
        for header in csv_headers
    ]
    df = reader.schema(StructType(list(map(StructField, csv_headers, dtypes)))).csv(
        path
    )
    renamed_df = df.toDF(
        *[
            header_to_column.get(header, f"_{index}")
            for index, header in enumerate(csv_headers)
        ]
    )
    return renamed_df.select(
        *[name for name in schema if name in renamed_df.columns]
    ).fillna(NULL_VALUE)


def hand_over(table: DataFrame, path: str, schema: Schema) -> DataFrame:
    """Write a daily table to CSV and read it back as the downstream job would."""
    write_table_csv(table.select(*schema), path)
    return (
        _csv_reader(table.sparkSession)
        .schema(to_ddl(schema))
        .csv(path)
        .fillna(NULL_VALUE)
    )


def _write_partitioned_forcing(
    forcing: DataFrame, path: str, keys: Sequence[str]
) -> None:
    """Write one date-sorted file per partition of ``keys``, with a leading unnamed index and nulls as empty fields."""
    sorted_df = (
        (spread(forcing, *keys) if keys else forcing.repartition(1))
        .select(
            *keys,
            *[
                F.col(column).alias(header)
                for column, header in FORCING_HEADERS.items()
            ],
        )
        .sortWithinPartitions(*keys, "Date")
    )
    options = (
        _NO_CHECKSUM_OPTIONS
        if FileSystem(forcing.sparkSession, path).is_local()
        else _TASK_COMMIT_OPTIONS
    )
    sorted_df.write.options(**options).partitionBy(*keys).csv(
        path, header=True, emptyValue=""
    )


def write_forcing_csv(
    forcing: DataFrame, path: str, keys: Sequence[str] = ("site_id",)
) -> None:
    """Publish forcing tables partitioned by ``keys``, with a single file in each ``<path>/<key>=<value>/``."""
    with publishing(forcing.sparkSession, path) as staging_path:
        _write_partitioned_forcing(forcing, staging_path, keys)


@contextmanager
def _stage_forcing_files(
    forcing: DataFrame, path: str, keys: Sequence[str]
) -> Iterator[list[str]]:
    """Write forcing tables to a scratch directory next to ``path`` and yield the part files for renaming."""
    fs = FileSystem(forcing.sparkSession, path)
    scratch_dir, cleanup = fs.new_scratch(dirname(path.rstrip("/")) or ".")
    try:
        _write_partitioned_forcing(forcing, f"{scratch_dir}/tables", keys)
        yield fs.glob(f"{scratch_dir}/tables/{'*/' * len(keys)}part-*")
    finally:
        cleanup()


def write_forcing_files(forcing: DataFrame, path: str, name: Column) -> None:
    """Publish one forcing table per ``name`` as ``<path>/<name>.csv``, escaping characters that are invalid in paths.

    Each file requires a rename, so ``write_forcing_csv`` is faster for millions of tables.
    """
    fs = FileSystem(forcing.sparkSession, path)
    named_df = forcing.withColumn("file", name.cast("string"))
    with _stage_forcing_files(named_df, path, ["file"]) as part_files, publishing(
        forcing.sparkSession, path
    ) as staging_path:
        fs.make_folder(staging_path)
        target_paths = [
            f"{staging_path}/{part_file.split('/')[-2].removeprefix('file=')}.csv"
            for part_file in part_files
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(fs.move, part_files, target_paths))


def write_forcing_file(forcing: DataFrame, path: str) -> None:
    """Publish the forcing table for one site or sensor as a single file at ``path``."""
    with _stage_forcing_files(forcing, path, []) as (part_file,), publishing(
        forcing.sparkSession, path
    ) as staging_path:
        FileSystem(forcing.sparkSession, path).move(part_file, staging_path)


def write_forcing_per_sensor(forcing: DataFrame, path: str) -> None:
    """Publish forcing tables partitioned by sensor."""
    write_forcing_csv(forcing, path, ["sensor"])
