"""Strict parsers for text fields in downloaded files.

Spark's casts are lenient: they accept ``21f`` as a number and ``2025`` as a timestamp, and discard
time zone offsets. Text is therefore validated against the expected format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column

_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_UTC_TIME = r"^ *+(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?Z? *\z"
_QUOTED_CELL = r' *+"(?:[^"]++|"")*+" *+(?=,|\z)'


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_utc_time(text: ColumnLike) -> Column:
    """Parse a timestamp as ``YYYY-MM-DD``, ``T`` or space, ``HH:MM:SS[.fraction][Z]``. Return null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_UTC_TIME), F.replace(text, F.lit("Z")).try_cast("timestamp_ntz")
    )


def is_blank_time(text: ColumnLike) -> Column:
    """Return whether a timestamp field is missing (null, empty or ``NA``) rather than malformed."""
    return F.coalesce(F.trim(text), F.lit("")).isin("", "NA")


def is_blank_number(text: ColumnLike) -> Column:
    """Return whether a numeric field is missing (null, empty, or ``NA``/``NaN`` in any case) rather than malformed."""
    return F.coalesce(F.lower(F.trim(text)), F.lit("")).isin("", "na", "nan")


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into any number of cells, preserving quotes. Most lines need only a plain split."""
    line = as_column(line)
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_QUOTED_CELL}|[^,]*)")
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def cell_text(cell: ColumnLike) -> Column:
    """Unquote a CSV cell and trim surrounding spaces."""
    cell = F.trim(cell)
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), F.trim(unquoted)).otherwise(cell)
