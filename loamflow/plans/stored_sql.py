"""Equivalent DuckDB SQL for the plans in ``stored``."""

from loamflow.plans.forcing_sql import SENSOR_FORCING, STATION_FORCING
from loamflow.plans.quality_sql import PAIRED_DOWNLOAD_READINGS, OBSERVATION_AUDIT
from loamflow.plans.radiation_sql import DAILY_SOLAR_RADIATION, daily_radiation_query
from loamflow.plans.series_sql import GAP_FILL_SENSORS
from loamflow.plans.water_sql import DAILY_ET0
from loamflow.plans.weather_sql import GAP_FILL_WEATHER

RESUMABLE_PRODUCT_RUN = f"""
SELECT product, date_trunc('month', date)::DATE AS month, count(*) AS n_rows, count(DISTINCT series) AS n_series,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'station_forcing' AS product, site_id::VARCHAR AS series, date FROM ({STATION_FORCING})
    UNION ALL SELECT 'sensor_forcing', sensor, date FROM ({SENSOR_FORCING})
    UNION ALL SELECT 'daily_solar_radiation', sensor, date FROM ({DAILY_SOLAR_RADIATION})
    UNION ALL SELECT 'observation_audit', sensor, date FROM ({OBSERVATION_AUDIT})
    UNION ALL SELECT 'gap_fill_sensors', sensor, date FROM ({GAP_FILL_SENSORS})
    UNION ALL SELECT 'gap_fill_weather', site_id::VARCHAR, bin_start::DATE FROM ({GAP_FILL_WEATHER})
    UNION ALL SELECT 'daily_et0', site_id::VARCHAR, date FROM ({DAILY_ET0}))
GROUP BY ALL
"""

MERGE_DOWNLOADS = f"""
SELECT sensor, ts, coalesce(vwc1_primary, vwc1_backup) AS vwc1, coalesce(vwc2_primary, vwc2_backup) AS vwc2,
    coalesce(lux_primary, lux_backup) AS lux,
    CASE WHEN in_primary AND in_backup THEN 'both' WHEN in_primary THEN 'primary' ELSE 'backup' END AS source
FROM ({PAIRED_DOWNLOAD_READINGS})
"""

INCREMENTAL_GAP_FILL = GAP_FILL_SENSORS

_FIRST_HALF = "SELECT * FROM sensor_readings QUALIFY row_number() OVER (ORDER BY seq) <= count(*) OVER () // 2"

INCREMENTAL_SOLAR_RADIATION = f"""
SELECT sensor, date, a.srad, b.srad AS srad_before,
    CASE WHEN b.srad IS NULL THEN 'inserted' WHEN abs(a.srad - b.srad) > 1e-9 THEN 'updated' ELSE 'unchanged'
    END AS outcome
FROM ({DAILY_SOLAR_RADIATION}) a LEFT JOIN ({daily_radiation_query(_FIRST_HALF)}) b USING (sensor, date)
"""

INCREMENTAL_SENSOR_FORCING = SENSOR_FORCING
