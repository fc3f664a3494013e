"""Equivalent DuckDB SQL for the plans in ``streams``, after all available input has been processed."""

from loamflow.plans.common_sql import (
    TIMED_READINGS,
    finite_or_null,
    nan_to_null,
    seconds,
)
from loamflow.plans.files_sql import DECODED_FILES
from loamflow.plans.forcing_sql import STATION_FORCING
from loamflow.plans.quality_sql import OBSERVATION_COUNTS
from loamflow.plans.weather_sql import (
    STATION_HOURLY_GRID,
    merge_stations_sql,
    vapor_terms_sql,
)

_WATERMARK = "max(ts) OVER (PARTITION BY sensor ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

STREAM_FILE_INGEST = f"""
SELECT site_id, kind, file_name, max(file_id) AS file_id,
    count(*) AS n_copies, count(DISTINCT file_bytes) AS n_versions,
    arg_max(octet_length(file_bytes), file_id) AS n_bytes, arg_max(greatest(len(lines) - 1, 0), file_id) AS n_lines
FROM ({DECODED_FILES}) GROUP BY site_id, kind, file_name
"""

STREAM_STATION_FORCING = f"""
SELECT site_id, date, precipitation, min_temperature, max_temperature, vpeff, uavg FROM ({STATION_FORCING})
"""

STREAM_STATION_MERGE = vapor_terms_sql(merge_stations_sql(STATION_HOURLY_GRID))

STREAM_OBSERVATION_COUNTS = OBSERVATION_COUNTS

STREAM_DISTINCT_READINGS = f"""
SELECT DISTINCT sensor, ts, {nan_to_null("vwc1")} AS vwc1, {nan_to_null("vwc2")} AS vwc2, {nan_to_null("lux")} AS lux
FROM ({TIMED_READINGS})
"""

STREAM_SILENT_SENSORS = """
SELECT *, CASE WHEN last_seen IS NULL THEN 'never'
    WHEN last_seen + INTERVAL 24 HOUR < max(last_seen) OVER site THEN 'silent'
    WHEN last_valid IS NULL OR last_valid + INTERVAL 24 HOUR < max(last_seen) OVER site THEN 'no_moisture'
    ELSE 'ok' END AS status
FROM (
    SELECT sensor, site_id, max(ts) AS last_seen,
        max(ts) FILTER (vwc1 > 0 AND vwc1 <= 100 AND vwc2 > 0 AND vwc2 <= 100) AS last_valid
    FROM sensors LEFT JOIN sensor_readings USING (sensor) GROUP BY ALL)
WINDOW site AS (PARTITION BY site_id)
"""

STREAM_SOLAR_RADIATION = f"""
SELECT sensor, ts::DATE AS date,
    coalesce(sum({finite_or_null("lux")} / 120 * coalesce({seconds("clock", "ts")}, 600) / 1e6) FILTER (accepted), 0) AS srad,
    count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_skipped
FROM (SELECT *, {_WATERMARK} AS clock, clock IS NULL OR ts > clock AS accepted FROM ({TIMED_READINGS})) GROUP BY ALL
"""

STREAM_DRY_SOIL_ALERTS = f"""
WITH accepted AS (
    SELECT * FROM ({TIMED_READINGS}) WHERE vwc1 > 0 AND vwc1 <= 100 QUALIFY coalesce(ts > {_WATERMARK}, true)
), episodes AS (
    SELECT *, min(ts) FILTER (vwc1 > 22) OVER (PARTITION BY sensor ORDER BY ts DESC) AS closed_ts FROM accepted
), alerting AS (
    SELECT * FROM episodes WHERE vwc1 <= 22 QUALIFY min(vwc1) OVER (PARTITION BY sensor, closed_ts ORDER BY ts) < 18)
SELECT sensor, min(ts) AS opened_ts, closed_ts, count(*) AS n_readings, min(vwc1) AS min_vwc FROM alerting GROUP BY ALL
"""
