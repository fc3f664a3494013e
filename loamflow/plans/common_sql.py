"""SQL fragments shared by the jobs' DuckDB reference queries.

The queries read the input tables through views of the same names. They are written for clarity on
small data, with plain joins and whole-series windows, and share no logic with the Spark code.
"""

TIMED_READINGS = (
    "SELECT * FROM sensor_readings WHERE sensor IS NOT NULL AND ts IS NOT NULL"
)

DEDUPLICATED_SENSOR_READINGS = (
    f"{TIMED_READINGS} QUALIFY seq = max(seq) OVER (PARTITION BY sensor, ts)"
)

DEDUPLICATED_STATION_READINGS = """
SELECT * FROM station_readings WHERE ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY station_id, ts)
"""

SYDNEY_DATE = "timezone('Australia/Sydney', timezone('UTC', ts))::DATE"

DAILY_SHALLOW_VWC = """
SELECT * FROM (
    SELECT sensor, ts::DATE AS date, avg(vwc1) AS vwc FROM sensor_readings
    WHERE ts IS NOT NULL AND vwc1 > 0 AND vwc1 <= 100 GROUP BY ALL
) JOIN sensors USING (sensor)
"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z?"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces non-finite values with NULL."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nan_to_null(value: str) -> str:
    """Return SQL that replaces NaN with NULL."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def measured(value: str) -> str:
    """Return SQL that replaces non-finite station values and the -9999 sentinel with NULL."""
    return f"nullif({finite_or_null(value)}, -9999)"


def valid_vwc_or_null(value: str) -> str:
    """Return SQL that replaces VWC values outside the range (0, 100] with NULL."""
    return f"CASE WHEN {value} > 0 AND {value} <= 100 THEN {value} END"


def parse_number(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or yields NULL if it is invalid."""
    value = finite_or_null(f"try_cast(trim({text}, ' ') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{_NUMBER_PATTERN}') THEN {value} END"


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or yields NULL if it is invalid."""
    value = f"try_cast(rtrim(trim({text}, ' '), 'Z') AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{_TIMESTAMP_PATTERN}') AND year({value}) > 0 THEN {value} END"


def seconds(start_ts: str, end_ts: str) -> str:
    """Return SQL for the elapsed time between two timestamps, in fractional seconds."""
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def tetens_vapor_pressure(temperature: str) -> str:
    """Return SQL for saturation vapour pressure using the Tetens equation."""
    return finite_or_null(
        f"0.6108e0 * exp(17.27e0 * {temperature} / nullif({temperature} + 237.3e0, 0))"
    )
