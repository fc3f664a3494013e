"""Equivalent DuckDB SQL for the plans in ``water``."""

from loamflow.plans.common_sql import (
    DAILY_SHALLOW_VWC,
    DEDUPLICATED_STATION_READINGS,
    TIMED_READINGS,
    finite_or_null,
    valid_vwc_or_null,
    tetens_vapor_pressure,
)
from loamflow.plans.forcing_sql import SENSOR_FORCING, STATION_FORCING
from loamflow.plans.radiation_sql import capped_radiation_query
from loamflow.plans.series_sql import GAP_FILL_SENSORS
from loamflow.plans.weather_sql import (
    CLEAN_DAILY_WEATHER,
    GAP_FILL_WEATHER,
    clean_grid_sql,
    merge_stations_sql,
    vapor_terms_sql,
)

_ET0_EXPR = """
(0.408e0 * delta * rn + gamma * (900 / nullif(t + 273, 0)) * u2 * (es - ea))
/ nullif(delta + gamma * (1 + 0.34e0 * u2), 0)
"""


def et0_terms_sql(input_query: str, duration: int) -> str:
    """Build a query that adds ET0 and its intermediate terms to rows with ``t``, ``u2``, ``ea`` and ``lux``."""
    return f"""
    SELECT *, {finite_or_null(_ET0_EXPR)} AS et0 FROM (
        SELECT * EXCLUDE (es), rs * 0.77e0 AS rn, {finite_or_null("4098 * es / nullif((t + 237.3e0) ** 2, 0)")} AS delta,
            es, 0.066e0 AS gamma
        FROM (SELECT *, {finite_or_null(f"lux * 0.0079e0 * {duration} / 1e6")} AS rs, {tetens_vapor_pressure("t")} AS es FROM ({input_query})))
    """


def site_et0_sql(weather_query: str, light_query: str) -> str:
    """Build a query for daily site ET0 from combined daily weather and gap-filled light data with a ``site_id``."""
    input_query = f"""
    SELECT w.site_id, bin_start::DATE AS date, air_temp AS t, wind AS u2, vp AS ea, avg(lux) AS lux
    FROM ({weather_query}) w LEFT JOIN ({light_query}) l ON l.site_id = w.site_id AND l.date = bin_start::DATE GROUP BY ALL
    """
    return et0_terms_sql(input_query, 8)


SITE_LIGHT = f"SELECT sensor, site_id, date, lux FROM ({GAP_FILL_SENSORS}) JOIN sensors USING (sensor)"

DAILY_ET0 = site_et0_sql(GAP_FILL_WEATHER, SITE_LIGHT)

ET0_FIRST_DAYS = f"""
SELECT site_id, date, et0 FROM ({DAILY_ET0}) QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date) <= 6
"""

_SENSOR_ET0_TERMS = et0_terms_sql(
    f"""
    SELECT sensor, site_id, date, air_temp AS t, wind AS u2, vp AS ea, lux, rain
    FROM ({SITE_LIGHT}) JOIN ({CLEAN_DAILY_WEATHER}) USING (site_id, date)
    """,
    86_400,
)

SENSOR_ET0 = f"SELECT sensor, site_id, date, rs, et0 FROM ({_SENSOR_ET0_TERMS})"

_LOCAL_DATE_EXPR = "timezone(zone, timezone('UTC', ts))::DATE"

_READINGS_WITH_TIMEZONE = "SELECT r.*, zone FROM sensor_readings r JOIN sensors USING (sensor) JOIN described USING (site_id)"

STANDARD_ET0 = f"""
WITH described AS (
    SELECT site_id, coalesce(zones.name, 'Australia/Sydney') AS zone,
        CASE WHEN elevation_m BETWEEN -500 AND 9000 THEN 101.3e0 * (1 - 0.0065e0 * elevation_m / 293) ** 5.26e0
            ELSE 101.3e0 END AS usual_kpa,
        CASE WHEN wind_height_m BETWEEN 0.5 AND 100 AND wind_height_m <> 2
            THEN 4.87e0 / ln(67.8e0 * wind_height_m - 5.42e0) ELSE 1 END AS wind_factor
    FROM sites LEFT JOIN site_settings USING (site_id)
    LEFT JOIN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC') zones
        ON lower(zones.name) = lower(trim(time_zone))
), hourly AS (
    SELECT *, bin_start AS ts FROM ({vapor_terms_sql(merge_stations_sql(clean_grid_sql(DEDUPLICATED_STATION_READINGS, "1 HOUR")))})
), weather AS (
    SELECT site_id, {_LOCAL_DATE_EXPR} AS date, min(air_temp) AS t_min, max(air_temp) AS t_max, (t_min + t_max) / 2 AS t,
        coalesce(avg(vp), {tetens_vapor_pressure("t_min")}) AS ea, coalesce(avg(wind * wind_factor), 2) AS u2,
        coalesce(avg(pressure), any_value(usual_kpa)) AS kpa
    FROM hourly JOIN described USING (site_id) GROUP BY site_id, date HAVING count(air_temp) >= 20
), sunlight AS (
    SELECT site_id, date, median(srad) AS srad
    FROM ({capped_radiation_query(_READINGS_WITH_TIMEZONE, _LOCAL_DATE_EXPR)}) JOIN sensors USING (sensor)
    WHERE covered_s >= 72000 GROUP BY ALL
), sun AS (
    SELECT *, CASE WHEN isfinite(lat) AND abs(lat) <= 90 THEN radians(lat) END AS phi,
        2 * pi() * dayofyear(date) / 365 AS season,
        0.409e0 * sin(season - 1.39e0) AS tilt, acos(greatest(-1, least(1, -tan(phi) * tan(tilt)))) AS omega,
        1440 / pi() * 0.082e0 * (1 + 0.033e0 * cos(season))
            * (omega * sin(phi) * sin(tilt) + cos(phi) * cos(tilt) * sin(omega)) AS ra
    FROM weather JOIN sites USING (site_id) LEFT JOIN sunlight USING (site_id, date)
), terms AS (
    SELECT *, coalesce(srad, 0.16e0 * sqrt(t_max - t_min) * ra) AS rs, 0.000665e0 * kpa AS gamma,
        ({tetens_vapor_pressure("t_min")} + {tetens_vapor_pressure("t_max")}) / 2 AS es,
        4098 * {tetens_vapor_pressure("t")} / (t + 237.3e0) ** 2 AS delta,
        (0.75e0 + 2e-5 * 293 / 0.0065e0 * (1 - (kpa / 101.3e0) ** (1 / 5.26e0))) * ra AS clear_sky,
        CASE WHEN clear_sky <> 0 THEN 0.77e0 * rs - 4.903e-9 * ((t_min + 273.16e0) ** 4 + (t_max + 273.16e0) ** 4) / 2
            * (0.34e0 - 0.14e0 * ea ** 0.5) * (1.35e0 * greatest(0.3e0, least(1, rs / clear_sky)) - 0.35e0) END AS rn
    FROM sun)
SELECT site_id, date, t_min, t_max, ea, u2, ra, rs, srad IS NOT NULL AS rs_measured, {finite_or_null("rn")} AS rn,
    {finite_or_null(_ET0_EXPR)} AS et0
FROM terms
"""

MONTHLY_WATER_BALANCE = f"""
SELECT *, precipitation - runoff - (soil_end - soil_start) AS water_loss FROM (
    SELECT sensor, date_trunc('month', date)::DATE AS month, count(*) AS n_days, sum(precipitation) AS precipitation,
        coalesce(sum(runoff), 0) AS runoff, sum(et0) AS et0, count(et0) AS n_et0_days,
        first(soil_moisture ORDER BY date) FILTER (soil_moisture IS NOT NULL) AS soil_start,
        last(soil_moisture ORDER BY date) FILTER (soil_moisture IS NOT NULL) AS soil_end
    FROM ({SENSOR_FORCING}) LEFT JOIN ({SENSOR_ET0}) USING (sensor, date) GROUP BY ALL)
"""

SOIL_WATER_DEFICIT = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT sensor, date, et0, rain, row_number() OVER (PARTITION BY sensor ORDER BY date) AS place
    FROM ({_SENSOR_ET0_TERMS})
), running AS (
    SELECT DISTINCT sensor, 0::BIGINT AS place, 0::DOUBLE AS deficit_mm FROM numbered
    UNION ALL
    SELECT n.sensor, n.place,
        CASE WHEN et0 + rain IS NULL THEN deficit_mm ELSE least(60, greatest(0, deficit_mm + et0 - rain)) END
    FROM running JOIN numbered n ON n.sensor = running.sensor AND n.place = running.place + 1)
SELECT sensor, date, deficit_mm, et0 + rain IS NULL AS carried FROM numbered JOIN running USING (sensor, place)
"""

ROLLING_DRYNESS = f"""
WITH weather AS ({CLEAN_DAILY_WEATHER})
SELECT d.site_id, d.date, sum(e.rain) FILTER (d.date - e.date < 7) AS rain_7d,
    sum(e.rain) FILTER (d.date - e.date < 30) AS rain_30d, avg(e.vpd) FILTER (d.date - e.date < 7) AS vpd_7d,
    count(e.rain) FILTER (d.date - e.date < 30) AS n_days_30d,
    (min(d.date - e.date) FILTER (e.rain > 0))::INT AS days_since_rain
FROM weather d JOIN weather e ON e.site_id = d.site_id AND e.date <= d.date GROUP BY ALL
"""

RAIN_EVENTS = f"""
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_wet, sum(rain) AS total_mm, max(rain) AS peak_mm
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY ts) AS storm FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 6 HOUR AS opens
        FROM ({DEDUPLICATED_STATION_READINGS}) WHERE isfinite(rain) AND rain > 0))
GROUP BY station_id, storm
"""

RAIN_EVENT_RESPONSE = f"""
SELECT *, vwc_peak - vwc_before AS rise FROM (
    SELECT s.sensor, start_ts, total_mm, last(vwc1 ORDER BY ts, seq) FILTER (ts < start_ts) AS vwc_before,
        max(vwc1) FILTER (ts >= start_ts) AS vwc_peak,
        first(ts ORDER BY vwc1 DESC, ts) FILTER (ts >= start_ts) AS peak_ts
    FROM sensors s JOIN sites USING (site_id) JOIN ({RAIN_EVENTS}) ON station_id = preferred_station
    LEFT JOIN (SELECT * FROM sensor_readings WHERE vwc1 > 0 AND vwc1 <= 100) r
        ON r.sensor = s.sensor AND ts BETWEEN start_ts - INTERVAL 6 HOUR AND end_ts + INTERVAL 24 HOUR
    GROUP BY ALL)
"""

UNRECORDED_RAIN = f"""
WITH days AS ({DAILY_SHALLOW_VWC}), forcing AS ({STATION_FORCING}), wettings AS (
    SELECT a.site_id, a.date, count(*) AS n_sensors, count(*) FILTER (a.vwc - b.vwc >= 2) AS n_wetted,
        avg(a.vwc - b.vwc) AS mean_rise
    FROM days a JOIN days b ON a.sensor = b.sensor AND a.date = b.date + 1 GROUP BY ALL)
SELECT w.*, today.precipitation FROM wettings w
LEFT JOIN forcing today ON today.site_id = w.site_id AND today.date = w.date
LEFT JOIN forcing yesterday ON yesterday.site_id = w.site_id AND yesterday.date = w.date - 1
WHERE n_wetted >= 2 AND n_wetted > n_sensors / 2 AND greatest(today.precipitation, yesterday.precipitation, 0) = 0
"""

DRYDOWN_RATES = f"""
WITH spells AS (
    SELECT site_id, min(date) AS start_date, max(date) AS end_date FROM (
        SELECT site_id, date, date - (row_number() OVER (PARTITION BY site_id ORDER BY date))::INT AS spell
        FROM ({CLEAN_DAILY_WEATHER}) WHERE rain <= 0)
    GROUP BY site_id, spell)
SELECT sensor, start_date, end_date, count(*) AS n_days, first(vwc ORDER BY date) AS vwc_first,
    exp(regr_slope(ln(vwc), date - start_date)) AS retention
FROM ({DAILY_SHALLOW_VWC}) JOIN spells USING (site_id) WHERE date BETWEEN start_date AND end_date
GROUP BY ALL HAVING count(*) >= 4
"""

DEPTH_LAG = f"""
WITH hourly AS (
    SELECT sensor, date_trunc('hour', ts) AS bin_start,
        avg({valid_vwc_or_null("vwc1")}) AS vwc1, avg({valid_vwc_or_null("vwc2")}) AS vwc2
    FROM ({TIMED_READINGS}) GROUP BY ALL
), changes AS (
    SELECT a.sensor, a.bin_start, a.vwc1 - b.vwc1 AS shallow, a.vwc2 - b.vwc2 AS deep
    FROM hourly a JOIN hourly b ON a.sensor = b.sensor AND a.bin_start = b.bin_start + INTERVAL 6 HOUR
), scores AS (
    SELECT a.sensor, lag_hours, corr(a.shallow, b.deep) AS correlation, count(*) AS n_pairs
    FROM (SELECT *, unnest(range(13))::INT AS lag_hours FROM changes) a
    JOIN changes b ON a.sensor = b.sensor AND b.bin_start = a.bin_start + to_hours(lag_hours)
    WHERE a.shallow IS NOT NULL AND b.deep IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 24 AND stddev_pop(a.shallow) >= 1e-6 AND stddev_pop(b.deep) >= 1e-6)
SELECT * FROM (SELECT * FROM scores QUALIFY max(correlation) OVER (PARTITION BY sensor) - correlation <= 1e-9)
QUALIFY lag_hours = min(lag_hours) OVER (PARTITION BY sensor)
"""
