"""Equivalent DuckDB queries for the jobs in ``files``."""

from loamflow.plans.common_sql import parse_number, parse_utc_timestamp
from loamflow.plans.forcing_sql import (
    LINE_PROFILE_MM,
    sensor_forcing_query,
    station_forcing_query,
)
from loamflow.plans.quality_sql import labelled_counts_query, observation_counts_query
from loamflow.plans.radiation_sql import daily_radiation_query
from loamflow.plans.series_sql import filled_series
from loamflow.plans.water_sql import site_et0_sql
from loamflow.plans.weather_sql import (
    gauge_aware_grid_sql,
    merge_stations_sql,
    vapor_terms_sql,
)

_IS_LATEST_FILE = (
    "file_id IN (SELECT max(file_id) FROM raw_files GROUP BY site_id, kind, file_name)"
)

_UTF8_CHARACTER_PATTERN = "[CD].[89AB].|E.([89AB].){1,2}|F.([89AB].){1,3}|.."

DECODED_FILES = f"""
SELECT * EXCLUDE (digits, characters), list_filter(
    regexp_split_to_array(array_to_string(list_append(characters, chr(10)), ''), '\\r?\\n'),
    lambda line: line <> '') AS lines
FROM (
    SELECT *, regexp_replace(hex(file_bytes), '^EFBBBF', '') AS digits,
        CASE WHEN kind IN ('export', 'backup')
            THEN list_transform(regexp_extract_all(digits, '..'), lambda code: chr(('0x' || code)::INT))
            ELSE list_transform(regexp_extract_all(digits, '{_UTF8_CHARACTER_PATTERN}'),
                lambda code: coalesce(try(decode(unhex(code))), chr(65533)))
        END AS characters
    FROM raw_files)
"""


def _split_csv_line(line_expr: str) -> str:
    return f"""
    list_transform(regexp_extract_all({line_expr} || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1), lambda cell: trim(
        CASE WHEN trim(cell, ' ') LIKE '"%"' THEN replace(trim(cell, ' ')[2:-2], '""', '"') ELSE cell END, ' '))
    """


def _cell(*headers: str) -> str:
    positions = ", ".join(f"list_position(header, '{header}')" for header in headers)
    return f"cells[least({positions})]"


_FILES_WITH_HEADER = f"SELECT * EXCLUDE (file_bytes), {_split_csv_line('lines[1]')} AS header FROM ({DECODED_FILES}) WHERE len(lines) > 0"

_PARSED_LINES = f"""
SELECT *, {_split_csv_line("line")} AS cells FROM (
    SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS line_no FROM ({_FILES_WITH_HEADER}))
"""

READ_STATION_FILES = f"""
SELECT file_id, line_no, station_id, {parse_utc_timestamp(_cell("Time"))} AS ts,
    {parse_number(_cell("Latitude"))} AS lat, {parse_number(_cell("Longitude"))} AS lon,
    {parse_number(_cell("Air Temperature Primary (°C)"))} AS temp_primary,
    {parse_number(_cell("Air Temperature Secondary (°C)"))} AS temp_secondary,
    {parse_number(_cell("Atmospheric Pressure (kPa)"))} AS pressure, {parse_number(_cell("Calculated Fallen Rain (mm)"))} AS rain,
    {parse_number(_cell("Relative Humidity (%)"))} AS rh, {parse_number(_cell("Vapor Pressure (kPa)"))} AS vp,
    {parse_number(_cell("Wind Speed (m/s)"))} AS wind
FROM ({_PARSED_LINES}) WHERE kind = 'station'
"""

_VWC1_HEADERS = ["Probe-Calibrated VWC 1", "Probe-Calibrated VWC 1 (%)"]
_VWC2_HEADERS = ["Probe-Calibrated VWC 2", "Probe-Calibrated VWC 2 (%)"]

READ_SENSOR_EXPORTS = f"""
SELECT file_id, line_no, site_id, kind, nullif(nullif({_cell("Sensor")}, ''), 'NA') AS sensor,
    {parse_utc_timestamp(_cell("Time"))} AS ts, {parse_number(_cell(*_VWC1_HEADERS))} AS vwc1, {parse_number(_cell(*_VWC2_HEADERS))} AS vwc2,
    {parse_number(_cell("Illuminance (lux)"))} AS lux
FROM ({_PARSED_LINES})
WHERE kind IN ('export', 'backup') AND list_has_all(header, ['Sensor', 'Time', 'Illuminance (lux)'])
    AND list_has_any(header, {_VWC1_HEADERS}) AND list_has_any(header, {_VWC2_HEADERS})
"""

SENSOR_FILE_LINES = f"""
SELECT file_id, line_no, site_id, left(file_name, -4) AS sensor, {parse_utc_timestamp("cells[1]")} AS ts,
    {parse_number("texts[1]")} AS vwc1, {parse_number("texts[2]")} AS vwc2,
    {parse_number("texts[3]")} AS vwc1_frac, {parse_number("texts[4]")} AS vwc2_frac,
    ts IS NULL AND cells[1] NOT IN ('', 'NA') OR list_count([vwc1, vwc2, vwc1_frac, vwc2_frac])
        < len(list_filter(texts, lambda text: lower(text) NOT IN ('', 'na', 'nan'))) AS faulty
FROM (
    SELECT *, [{_cell("Soil Moisture 1 (VWC)")}, {_cell("Soil Moisture 2 (VWC)")},
        {_cell("Calibrated Counts VWC 1")}, {_cell("Calibrated Counts VWC 2")}] AS texts
    FROM ({_PARSED_LINES}) WHERE kind = 'sensor' AND file_name LIKE 'WS-%.csv')
"""

READ_SENSOR_FOLDER = f"""
SELECT * EXCLUDE (faulty) FROM ({SENSOR_FILE_LINES})
QUALIFY NOT bool_or(faulty) OVER (PARTITION BY file_id) AND ts IS NOT NULL
"""

HEADER_DRIFT_REPORT = f"""
SELECT kind, cell AS header, count(DISTINCT file_id) AS n_files, 100e0 * n_files / any_value(total) AS pct_files,
    min(place)::INT AS min_position, max(place)::INT AS max_position
FROM (
    SELECT kind, file_id, total, unnest(header) AS cell, generate_subscripts(header, 1) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY kind) AS total FROM ({_FILES_WITH_HEADER})))
GROUP BY kind, cell
"""

_STATION_READINGS = f"""
SELECT site_id, r.* FROM ({READ_STATION_FILES}) r JOIN raw_files USING (file_id) WHERE {_IS_LATEST_FILE}
"""

STATION_FORCING_FROM_FILES = station_forcing_query(
    f"SELECT r.* FROM ({_STATION_READINGS}) r JOIN sites USING (site_id) WHERE station_id = preferred_station"
)

_SOIL_DAYS = f"""
SELECT site_id, sensor, ts::DATE AS date, avg({LINE_PROFILE_MM}) AS soil_moisture
FROM ({READ_SENSOR_FOLDER}) WHERE {_IS_LATEST_FILE} GROUP BY ALL
"""

SENSOR_FORCING_FROM_FILES = f"""
SELECT site_id, * EXCLUDE (site_id) FROM ({sensor_forcing_query(STATION_FORCING_FROM_FILES, _SOIL_DAYS)})
"""

_PRIMARY_READINGS = (
    f"SELECT * FROM ({READ_SENSOR_EXPORTS}) WHERE kind = 'export' AND {_IS_LATEST_FILE}"
)
_BACKUP_READINGS = (
    f"SELECT * FROM ({READ_SENSOR_EXPORTS}) WHERE kind = 'backup' AND {_IS_LATEST_FILE}"
)

SOLAR_RADIATION_FROM_FILES = daily_radiation_query(
    _PRIMARY_READINGS, "site_id, sensor", "ts, file_id, line_no"
)

_GAUGES = f"""
SELECT site_id, station_id, bool_or(list_contains(header, 'Calculated Fallen Rain (mm)')) AS has_rain_gauge
FROM ({_FILES_WITH_HEADER}) WHERE kind = 'station' AND {_IS_LATEST_FILE} GROUP BY ALL
"""

OBSERVATION_AUDIT_FROM_FILES = labelled_counts_query(
    observation_counts_query(_PRIMARY_READINGS, "site_id, sensor"), "site_id, sensor"
)

GAP_FILL_SENSORS_FROM_FILES = filled_series(
    _PRIMARY_READINGS, _BACKUP_READINGS, "site_id, sensor"
)

GAP_FILL_WEATHER_FROM_FILES = vapor_terms_sql(
    merge_stations_sql(
        gauge_aware_grid_sql(_STATION_READINGS, _GAUGES, "site_id, station_id"),
        "g.site_id = s.site_id",
    )
)

ET0_FROM_FILES = site_et0_sql(GAP_FILL_WEATHER_FROM_FILES, GAP_FILL_SENSORS_FROM_FILES)
