"""Parse downloaded CSV files into typed readings.

Downloads are subject to schema drift (reordered, dropped and added columns), but Spark's CSV source
maps columns by position for all files in a scan. This module instead resolves column positions from
each file's own header, in a single pass regardless of the number of distinct headers.

Files are parsed in chunks so that a large file is distributed across tasks. A chunk is a row with
its file's ``header`` cells, a batch of data ``lines``, their starting line number (``first_line``)
and a flag marking the file's first chunk (``opens_file``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column
from loamflow.functions.missing import all_of, finite
from loamflow.functions.parsing import (
    cell_text,
    is_blank_number,
    is_blank_time,
    parse_number,
    parse_utc_time,
    split_csv_line,
)
from loamflow.parallel import spread
from loamflow.schemas import SENSOR_MEASURES, SOIL_FILE_MEASURES, STATION_MEASURES

Headers = Mapping[str, Sequence[str]]
# Maps column names to custom headers, for downloads that do not use the defaults.
HeaderOverrides = dict[str, str]

# Accepted source headers for each column, by file kind.
STATION_HEADERS: Headers = {
    "ts": ["Time"],
    "lat": ["Latitude"],
    "lon": ["Longitude"],
    "temp_primary": ["Air Temperature Primary (°C)"],
    "temp_secondary": ["Air Temperature Secondary (°C)"],
    "pressure": ["Atmospheric Pressure (kPa)"],
    "rain": ["Calculated Fallen Rain (mm)"],
    "rh": ["Relative Humidity (%)"],
    "vp": ["Vapor Pressure (kPa)"],
    "wind": ["Wind Speed (m/s)"],
}
SENSOR_FILE_HEADERS: Headers = {
    "vwc1": ["Soil Moisture 1 (VWC)"],
    "vwc2": ["Soil Moisture 2 (VWC)"],
    "vwc1_frac": ["Calibrated Counts VWC 1"],
    "vwc2_frac": ["Calibrated Counts VWC 2"],
}
DEFAULT_PROBE = "Probe"


def build_export_headers(probe: str = DEFAULT_PROBE) -> Headers:
    """Build the header mapping for a multi-sensor export, whose moisture headers are prefixed with the probe model."""
    return {
        "sensor": ["Sensor"],
        "ts": ["Time"],
        "vwc1": [f"{probe}-Calibrated VWC 1 (%)", f"{probe}-Calibrated VWC 1"],
        "vwc2": [f"{probe}-Calibrated VWC 2 (%)", f"{probe}-Calibrated VWC 2"],
        "lux": ["Illuminance (lux)"],
    }


def apply_header_overrides(
    headers: Headers, overrides: HeaderOverrides | None
) -> Headers:
    """Return a copy of ``headers`` with the per-column ``overrides`` applied."""
    if unknown_columns := (overrides or {}).keys() - headers.keys():
        raise ValueError(
            f"headers can be given for {', '.join(headers)}, but not for {', '.join(sorted(unknown_columns))}"
        )
    return {
        **headers,
        **{column: [header] for column, header in (overrides or {}).items()},
    }


# Multi-sensor exports are Latin-1; every other kind is UTF-8.
EXPORT_KINDS = ("export", "backup")
FILE_KEYS = ("site_id", "kind", "file_name")
LINES_PER_CHUNK = 10_000
_CHUNK_COLUMNS = ("first_line", "lines", "opens_file")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def is_sensor_file() -> Column:
    """Return whether ``file_name`` matches ``WS-*.csv``. Other files in a sensor directory are stray copies."""
    return F.col("file_name").like("WS-%.csv")


def sensor_from_file_name() -> Column:
    """Extract the sensor name from ``file_name``."""
    return F.left("file_name", F.length("file_name") - len(".csv"))


def get_latest_file_versions(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by site, kind and name, keeping the version with the highest ``file_id``."""
    latest_ids_df = (
        files_df.groupBy(*FILE_KEYS)
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id")
    )
    return files_df.join(latest_ids_df, "file_id", "left_semi")


def decode_text(raw_bytes: ColumnLike, is_latin_1: Column) -> Column:
    """Decode bytes as Latin-1 or UTF-8, replacing invalid sequences with U+FFFD."""
    raw_bytes = as_column(raw_bytes)
    return F.when(is_latin_1, F.decode(raw_bytes, "ISO-8859-1")).otherwise(
        F.make_valid_utf8(raw_bytes.cast("string"))
    )


def parse_header(line: ColumnLike) -> Column:
    """Parse a header line into an array of header names."""
    return F.transform(split_csv_line(line), cell_text)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``header`` cells and data ``lines``, skipping empty lines."""
    raw_bytes = F.col("file_bytes")
    has_bom = F.substring(raw_bytes, 1, len(_BYTE_ORDER_MARK)) == F.lit(
        _BYTE_ORDER_MARK
    )
    body = F.when(
        has_bom, F.substr(raw_bytes, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(raw_bytes)
    text = F.concat(decode_text(body, F.col("kind").isin(*EXPORT_KINDS)), F.lit("\n"))
    return (
        files_df.withColumn(
            "lines",
            F.array_remove(
                F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
            ),
        )
        .withColumns(
            {
                "header": parse_header(F.get("lines", 0)),
                "lines": F.slice("lines", 2, F.size("lines")),
            }
        )
        .drop("file_bytes")
    )


def chunk_files(files_df: DataFrame) -> DataFrame:
    """Split each file in the ``raw_files`` table into chunks. A file with no data lines produces one empty chunk."""

    def build_chunk(start: Column) -> Column:
        lines = F.slice("all_lines", start, LINES_PER_CHUNK).alias("lines")
        return F.struct(
            start.cast("bigint").alias("first_line"),
            lines,
            (start == 1).alias("opens_file"),
        )

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_lines"), F.lit(1)), F.lit(LINES_PER_CHUNK)
    )
    decoded_df = decode_files(files_df).withColumnRenamed("lines", "all_lines")
    return decoded_df.select(
        "*", F.inline(F.transform(chunk_starts, build_chunk))
    ).drop("all_lines")


def of_kind(chunks_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter chunks to the given file kinds."""
    return chunks_df.filter(F.col("kind").isin(*kinds))


def get_file_headers(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``."""
    return chunks_df.filter("opens_file").drop(*_CHUNK_COLUMNS)


def _find_header_position(aliases: Sequence[str]) -> Column:
    """Return the 1-based position of the first header cell that matches any alias, or null if none does."""
    positions = F.array(*[F.array_position("header", alias) for alias in aliases])
    return F.array_min(F.array_remove(positions, 0)).cast("int")


def _find_header_positions(headers: Headers) -> dict[str, Column]:
    return {
        column: _find_header_position(aliases) for column, aliases in headers.items()
    }


def _extract_cells(
    chunks_df: DataFrame, positions: Mapping[str, Column], require_all: bool = False
) -> DataFrame:
    """Explode chunks into one row per data line and extract the cell text at each of the file's ``positions``."""
    metadata_columns = [
        column
        for column in chunks_df.columns
        if column not in ("header", *_CHUNK_COLUMNS)
    ]
    lines = F.col("lines")
    if require_all:
        lines = F.when(all_of(F.col(column).isNotNull() for column in positions), lines)
    cell_columns = [
        cell_text(F.try_element_at("cells", column)).alias(column)
        for column in positions
    ]
    return (
        spread(chunks_df, "file_id", "first_line")
        .withColumns(dict(positions))
        .select("*", F.posexplode(lines).alias("index", "line"))
        .withColumn("cells", split_csv_line("line"))
        .select(
            *metadata_columns,
            (F.col("first_line") + F.col("index")).alias("line_no"),
            *cell_columns,
        )
    )


def _parse_cells(cells_df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Evaluate the ``values`` expressions once per row.

    The results pass through a single-row generator to block predicate pushdown. Otherwise, Spark would
    inline the expressions into downstream filters and split and parse each line again for every reference.
    """
    passthrough_columns = [
        column for column in cells_df.columns if column not in values
    ]
    return cells_df.withColumns(dict(values)).select(
        *passthrough_columns, F.inline(F.array(F.struct(*values)))
    )


def _parse_numeric_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {column: finite(parse_number(column)) for column in columns}


def parse_station_lines(
    chunks_df: DataFrame, headers: Headers = STATION_HEADERS
) -> DataFrame:
    """Parse station file lines. Missing and unparseable cells become null; ``time_text`` keeps the raw timestamp."""
    cells_df = _extract_cells(
        of_kind(chunks_df, "station"), _find_header_positions(headers)
    )
    values = {
        "time_text": F.col("ts"),
        "ts": parse_utc_time("ts"),
        **_parse_numeric_columns(["lat", "lon", *STATION_MEASURES]),
    }
    return _parse_cells(cells_df, values)


def detect_rain_gauges(
    chunks_df: DataFrame, headers: Headers = STATION_HEADERS
) -> DataFrame:
    """Return ``has_rain_gauge`` per site and station, true if any of the station's files has the rain header."""
    has_rain_header = _find_header_position(headers["rain"]).isNotNull()
    headers_df = get_file_headers(of_kind(chunks_df, "station"))
    return headers_df.groupBy("site_id", "station_id").agg(
        F.bool_or(has_rain_header).alias("has_rain_gauge")
    )


def parse_export_lines(
    chunks_df: DataFrame, headers: Headers = build_export_headers()
) -> DataFrame:
    """Parse lines from the multi-sensor exports that have all five columns. Unparseable cells become null.

    ``seq`` is a struct of ``file_id`` and ``line_no`` that represents arrival order.
    """
    exports_df = of_kind(chunks_df, *EXPORT_KINDS)
    cells_df = _extract_cells(
        exports_df, _find_header_positions(headers), require_all=True
    )
    sensor = F.when(~F.col("sensor").isin("", "NA"), F.col("sensor"))
    parsed_df = _parse_cells(
        cells_df,
        {
            "sensor": sensor,
            "ts": parse_utc_time("ts"),
            **_parse_numeric_columns(SENSOR_MEASURES),
        },
    )
    return parsed_df.withColumn("seq", F.struct("file_id", "line_no"))


def find_missing_headers(chunks_df: DataFrame, headers: Headers) -> DataFrame:
    """Return one row for each expected header that is missing from each file."""
    missing_exprs = [
        F.when(_find_header_position(aliases).isNull(), aliases[0])
        for aliases in headers.values()
    ]
    missing_header = F.explode(F.array_compact(F.array(*missing_exprs)))
    return get_file_headers(chunks_df).select(
        "file_id", *FILE_KEYS, missing_header.alias("missing_header")
    )


def unreadable_times(lines: DataFrame) -> DataFrame:
    """Return the ``parse_station_lines`` rows whose timestamp failed to parse, with the raw timestamp text."""
    return lines.filter(F.col("ts").isNull()).select(
        "file_id", "file_name", "line_no", "time_text"
    )


def parse_sensor_file_lines(chunks_df: DataFrame) -> DataFrame:
    """Parse lines from per-sensor files, reading the timestamp from the first column regardless of its header.

    ``fault`` identifies the line's first non-blank cell that failed to parse.
    """
    sensor_chunks_df = (
        of_kind(chunks_df, "sensor")
        .filter(is_sensor_file())
        .withColumn("sensor", sensor_from_file_name())
    )
    cells_df = _extract_cells(
        sensor_chunks_df,
        {"ts": F.lit(1), **_find_header_positions(SENSOR_FILE_HEADERS)},
    )
    blank_checks = {
        "ts": is_blank_time("ts"),
        **{column: is_blank_number(column) for column in SOIL_FILE_MEASURES},
    }
    presence_flags = {
        f"has_{column}": ~is_blank for column, is_blank in blank_checks.items()
    }
    parsed_df = _parse_cells(
        cells_df,
        {
            "ts": parse_utc_time("ts"),
            **_parse_numeric_columns(SOIL_FILE_MEASURES),
            **presence_flags,
        },
    )
    parse_errors = [
        F.when(
            F.col(f"has_{column}") & F.col(column).isNull(),
            f"unreadable {'time' if column == 'ts' else column}",
        )
        for column in blank_checks
    ]
    return parsed_df.withColumn("fault", F.coalesce(*parse_errors)).drop(
        *presence_flags
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return each file that has malformed lines, with the first such line, its error and the malformed line count."""
    return (
        lines.filter(F.col("fault").isNotNull())
        .groupBy("file_id", *FILE_KEYS)
        .agg(
            F.min_by("fault", "line_no").alias("reason"),
            F.min("line_no").alias("first_bad_line"),
            F.count("*").alias("n_bad_lines"),
        )
    )


def skip_bad_files(lines: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop lines that have no timestamp or belong to a rejected file. One malformed line invalidates the whole file."""
    return lines.filter(F.col("ts").isNotNull()).join(
        rejected_df.select("file_id"), "file_id", "left_anti"
    )


def summarize_header_drift(chunks_df: DataFrame) -> DataFrame:
    """For each file kind and header name, report how many files contain it and its range of column positions."""
    layouts_df = (
        get_file_headers(chunks_df)
        .groupBy("kind", "header")
        .agg(F.count("header").alias("files"))
    )
    file_totals_df = layouts_df.groupBy("kind").agg(F.sum("files").alias("all_files"))
    position = F.col("index") + 1
    is_first_occurrence = F.array_position("header", F.col("cell")) == position
    return (
        layouts_df.select("*", F.posexplode("header").alias("index", "cell"))
        .groupBy("kind", "cell")
        .agg(
            F.sum(F.when(is_first_occurrence, F.col("files"))).alias("n_files"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
        .join(file_totals_df, "kind")
        .withColumns(
            {
                "header": F.col("cell"),
                "pct_files": F.col("n_files") * 100.0 / F.col("all_files"),
            }
        )
        .select(
            "kind", "header", "n_files", "pct_files", "min_position", "max_position"
        )
    )
