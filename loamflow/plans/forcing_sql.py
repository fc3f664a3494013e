"""Equivalent DuckDB queries for the jobs in ``forcing``."""

from loamflow.plans.common_sql import measured, nan_to_null, parse_utc_timestamp
from loamflow.plans.radiation_sql import DAILY_SOLAR_RADIATION


def station_forcing_query(readings_query: str) -> str:
    """Build the daily station forcing query. ``readings_query`` must include ``site_id``."""
    temperature_expr = (
        f"coalesce({measured('temp_secondary')}, {measured('temp_primary')})"
    )
    return f"""
    SELECT site_id, ts::DATE AS date, row_number() OVER (PARTITION BY site_id ORDER BY ts::DATE) - 1 AS row_index,
        coalesce(sum({measured("rain")}), 0) AS precipitation, NULL::DOUBLE AS runoff,
        min({temperature_expr}) AS min_temperature, max({temperature_expr}) AS max_temperature,
        NULL::DOUBLE AS soil_moisture, NULL::DOUBLE AS vegetation_growth, NULL::DOUBLE AS vegetation_leaf_area,
        avg({measured("vp")}) AS vpeff, avg({measured("wind")}) AS uavg, NULL::DOUBLE AS srad
    FROM ({readings_query}) r JOIN sites s USING (site_id)
    WHERE ts IS NOT NULL AND (
        NOT coalesce(isfinite(s.lat) AND isfinite(s.lon), false)
        OR round_even(r.lat * 100, 0) = round_even(s.lat * 100, 0)
            AND round_even(r.lon * 100, 0) = round_even(s.lon * 100, 0))
    GROUP BY site_id, ts::DATE
    """


def sensor_forcing_query(weather_query: str, soil_query: str) -> str:
    """Build the query that joins station forcing to daily soil moisture. Both inputs must include ``site_id``."""
    return f"""
    WITH soil AS ({soil_query}), joined AS (
        SELECT sensor, site_id, date, w.* EXCLUDE (site_id, date) REPLACE (soil.soil_moisture AS soil_moisture),
            soil.soil_moisture - lag(soil.soil_moisture) OVER (PARTITION BY site_id, sensor ORDER BY date) AS gain
        FROM (SELECT DISTINCT site_id, sensor FROM soil WHERE soil_moisture IS NOT NULL)
        JOIN ({weather_query}) w USING (site_id) LEFT JOIN soil USING (site_id, sensor, date))
    SELECT * EXCLUDE (gain) REPLACE (
        CASE WHEN precipitation > 0 AND gain IS NOT NULL THEN greatest(0, precipitation - greatest(gain, 0)) END
        AS runoff)
    FROM joined
    """


def _valid_percent_or_null(percent_expr: str) -> str:
    return f"CASE WHEN {percent_expr} BETWEEN 0 AND 100 THEN {percent_expr} END"


LINE_PROFILE_MM = " + ".join(
    _valid_percent_or_null(f"coalesce({nan_to_null(column)}, {column}_frac * 100)")
    for column in ("vwc1", "vwc2")
)

_PARSED_LINES = f"""
SELECT file_name, line_no, {parse_utc_timestamp("time_text")} AS ts, {LINE_PROFILE_MM} AS total,
    ts IS NULL AND coalesce(trim(time_text, ' '), '') NOT IN ('', 'NA') AS bad
FROM soil_lines
"""

STATION_FORCING = station_forcing_query(
    "SELECT site_id, r.* FROM station_readings r JOIN sites ON station_id = preferred_station"
)

DAILY_SOIL_MOISTURE = f"""
WITH lines AS ({_PARSED_LINES})
SELECT left(file_name, -4) AS sensor, ts::DATE AS date, avg(total) AS soil_moisture FROM lines
WHERE file_name LIKE 'WS-%.csv' AND ts IS NOT NULL AND file_name NOT IN (SELECT file_name FROM lines WHERE bad)
GROUP BY ALL
"""

SENSOR_FORCING = sensor_forcing_query(
    STATION_FORCING,
    f"SELECT site_id, d.* FROM ({DAILY_SOIL_MOISTURE}) d JOIN sensors USING (sensor)",
)

FORCING_COVERAGE = f"""
SELECT sensor, site_id, count(*) AS n_days, count(soil_moisture) AS n_soil_days FROM ({SENSOR_FORCING}) GROUP BY ALL
"""

FORCING_WITH_RADIATION = f"""
SELECT f.* REPLACE (r.srad AS srad),
    min_temperature + max_temperature + soil_moisture + vpeff + uavg + r.srad IS NOT NULL AS complete
FROM ({SENSOR_FORCING}) f LEFT JOIN ({DAILY_SOLAR_RADIATION}) r USING (sensor, date)
"""

SENSOR_FILE_STATUS = f"""
SELECT file_name,
    CASE WHEN file_name NOT LIKE 'WS-%.csv' THEN 'ignored' WHEN n_bad_times > 0 THEN 'rejected'
        WHEN n_totals = 0 THEN 'no_moisture' ELSE 'usable' END AS status,
    n_lines, n_bad_times, first_bad_line, n_totals
FROM (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad_times,
        min(line_no) FILTER (bad) AS first_bad_line, count(total) FILTER (ts IS NOT NULL) AS n_totals
    FROM ({_PARSED_LINES}) GROUP BY ALL)
"""

UNIT_SWITCH_REPORT = f"""
SELECT file_name, depth,
    count(*) FILTER (pct IS NOT NULL AND fraction IS NULL) AS n_percent_only,
    count(*) FILTER (pct IS NULL AND fraction IS NOT NULL) AS n_fraction_only,
    count(*) FILTER (pct IS NOT NULL AND fraction IS NOT NULL) AS n_both,
    count(*) FILTER (pct IS NULL AND fraction IS NULL) AS n_neither,
    max(line_no) FILTER (pct IS NOT NULL) AS last_percent_line,
    min(line_no) FILTER (fraction IS NOT NULL) AS first_fraction_line,
    count(*) FILTER (pct NOT BETWEEN 0 AND 100 AND fraction BETWEEN 0 AND 1) AS n_hidden
FROM (
    SELECT file_name, line_no, 1 AS depth, {nan_to_null("vwc1")} AS pct, {nan_to_null("vwc1_frac")} AS fraction FROM soil_lines
    UNION ALL SELECT file_name, line_no, 2, {nan_to_null("vwc2")}, {nan_to_null("vwc2_frac")} FROM soil_lines)
GROUP BY ALL
"""

VALIDATED_EXPORT_VWC = f"""
SELECT seq, sensor, ts, {_valid_percent_or_null("vwc1")} AS vwc1_pct, {_valid_percent_or_null("vwc2")} AS vwc2_pct,
    vwc1_pct * 100 / 100 AS layer1_mm, vwc2_pct * 100 / 100 AS layer2_mm, layer1_mm + layer2_mm AS profile_mm
FROM sensor_readings
"""
