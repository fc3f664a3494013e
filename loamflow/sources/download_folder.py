"""Read raw downloaded CSV files of any size from a file system.

A deployment directory has the following layout for each site::

    <site_id>/station/<station_id>/*.csv    station exports
    <site_id>/export/*.csv                  the recent multi-sensor download
    <site_id>/backup/*.csv                  the earlier multi-sensor download
    <site_id>/sensor/WS-*.csv               one file per sensor

Subdirectories and files with other names, such as a ``.csv.bak`` next to a download, are never treated as data.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamflow.sources import raw_files
from loamflow.sources.folders import FileSystem, stage

# Directory and file name globs per file kind. Misnamed sensor files are also read so their status can be reported.
_PLACES = {
    "station": ("[0-9]*/station/[0-9]*", "*.csv"),
    "export": ("[0-9]*/export", "*.csv"),
    "backup": ("[0-9]*/backup", "*.csv"),
    "sensor": ("[0-9]*/sensor", "*"),
}
KINDS = tuple(_PLACES)
_LAYOUT = (
    r"/(\d+)/(station(?=/\d+/)|(?:export|backup|sensor)(?=/[^/]+$))/(?:(\d+)/)?[^/]+$"
)


def _lines(spark: SparkSession, paths: list[str], names: str) -> DataFrame:
    """Read lines as bytes from the files directly under ``paths`` that match the ``names`` glob."""
    return spark.read.text(paths, lineSep="\n", pathGlobFilter=names).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary"),
    )


def _chunks(raw_lines: DataFrame, is_latin_1: Column) -> DataFrame:
    """Group lines into chunks, each with its file's ``path`` and a hash of that path as ``file_id``.

    Each task reads its own byte range of a file. Line numbers come from a per-file window over chunk metadata only.
    """
    line = F.rtrim(raw_files.decode_text("value", is_latin_1), F.lit("\r"))
    lines_df = raw_lines.withColumn("line", line).filter(F.col("line") != "")
    chunk_keys = ["path", "offset", "part"]
    chunks_df = stage(
        lines_df.withColumn("part", F.expr(f"place DIV {raw_files.LINES_PER_CHUNK}"))
        .groupBy(*chunk_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "line")))["line"].alias(
                "lines"
            )
        )
    )

    file_window = Window.partitionBy("path").orderBy("offset", "part")
    line_offsets_df = chunks_df.select(
        *chunk_keys, F.size("lines").alias("size"), F.get("lines", 0).alias("first")
    ).select(
        *chunk_keys,
        (F.sum("size").over(file_window) - F.col("size")).alias("lines_before"),
        F.first("first").over(file_window).alias("header_line"),
    )
    is_first_chunk = F.col("lines_before") == 0
    return chunks_df.join(line_offsets_df, chunk_keys).select(
        "path",
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        raw_files.parse_header("header_line").alias("header"),
        F.greatest("lines_before", F.lit(1)).alias("first_line"),
        F.slice("lines", F.when(is_first_chunk, 2).otherwise(1), F.size("lines")).alias(
            "lines"
        ),
        is_first_chunk.alias("opens_file"),
    )


def read_files(
    spark: SparkSession, path: str, kind: str, latin_1: bool = False
) -> DataFrame:
    """Read one file of any name, or the ``*.csv`` files in a directory or glob, as chunks for ``raw_files`` to parse."""
    file_glob = "*" if FileSystem(spark, path).is_file(path) else _PLACES[kind][1]
    metadata_columns = {"site_id": F.lit(None).cast("bigint"), "kind": F.lit(kind)}
    return _chunks(_lines(spark, [path], file_glob), F.lit(latin_1)).withColumns(
        metadata_columns
    )


def read_download_folder(
    spark: SparkSession, folder: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Read files of the given kinds from a deployment directory as chunks. No other files are opened."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise ValueError(f"there is no folder {folder}")

    def read_lines(kind: str) -> DataFrame:
        dir_glob, file_glob = _PLACES[kind]
        return _lines(
            spark, list(filter(fs.matches, [f"{folder}/{dir_glob}"])), file_glob
        )

    site_id, kind, station_id = (
        F.regexp_extract("path", _LAYOUT, group) for group in (1, 2, 3)
    )
    metadata_columns = {
        "site_id": site_id.try_cast("bigint"),
        "kind": kind,
        "station_id": station_id.try_cast("bigint"),
    }
    chunk_dfs = [
        _chunks(read_lines(name), F.lit(name in raw_files.EXPORT_KINDS)).filter(
            kind == name
        )
        for name in kinds
    ]
    return reduce(DataFrame.unionByName, chunk_dfs).withColumns(metadata_columns)


def list_unrecognized_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``path`` of each file that ``read_download_folder`` always ignores, without opening any."""
    (root,) = FileSystem(spark, folder).glob(folder)
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    relative_path = F.substr("path", F.lit(len(root) + 1))
    is_recognized = relative_path.rlike(f"^{_LAYOUT}") & (
        relative_path.endswith(".csv") | relative_path.rlike(r"^/\d+/sensor/")
    )
    return files_df.filter(~is_recognized).select(
        F.ltrim(relative_path, F.lit("/")).alias("path")
    )


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load station readings from an export file, directory or glob."""
    return raw_files.parse_station_lines(read_files(spark, path, "station"))


def read_sensor_export(
    spark: SparkSession,
    path: str,
    probe: str = raw_files.DEFAULT_PROBE,
    latin_1: bool = True,
) -> DataFrame:
    """Load readings from a multi-sensor export file, directory or glob. Decodes as UTF-8 if ``latin_1`` is false."""
    return raw_files.parse_export_lines(
        read_files(spark, path, "export", latin_1),
        raw_files.build_export_headers(probe),
    )


def read_sensor_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Load all lines, including malformed ones, from a directory of per-sensor files; see ``raw_files.skip_bad_files``."""
    return raw_files.parse_sensor_file_lines(read_files(spark, folder, "sensor"))
