"""Equivalent DuckDB SQL for the plans in ``steps``."""

from loamflow.plans.common_sql import (
    SYDNEY_DATE,
    finite_or_null,
    measured,
    nan_to_null,
    tetens_vapor_pressure,
    parse_utc_timestamp,
)
from loamflow.plans.forcing_sql import (
    DAILY_SOIL_MOISTURE,
    SENSOR_FORCING,
    STATION_FORCING,
)
from loamflow.plans.quality_sql import OBSERVATION_COUNTS
from loamflow.plans.radiation_sql import FIRST_SENSOR, sample_intervals_query
from loamflow.plans.series_sql import (
    BACKUP_VALUES,
    GAP_FILL_SENSORS,
    date_spine_query,
    daily_means_query,
)
from loamflow.plans.water_sql import DAILY_ET0
from loamflow.plans.weather_sql import (
    AVERAGED_MEASURES,
    GAP_FILL_WEATHER,
    MERGED_DAILY_WEATHER,
    MISSINGNESS_AGGREGATES,
    gauge_aware_grid_sql,
)

_MEASURES = (*AVERAGED_MEASURES, "rain")
_WEATHER_COLUMNS = "precipitation, min_temperature, max_temperature, vpeff, uavg"
_MEAN_COLUMNS = "vwc1_primary, vwc2_primary, lux_primary, vwc1_backup, vwc2_backup, lux_backup, vwc1, vwc2, lux"

FILTER_LOCATION = """
SELECT site_id, r.* FROM station_readings r JOIN sites s ON station_id = preferred_station
WHERE NOT coalesce(isfinite(s.lat) AND isfinite(s.lon), false)
    OR round_even(r.lat * 100, 0) = round_even(s.lat * 100, 0)
        AND round_even(r.lon * 100, 0) = round_even(s.lon * 100, 0)
"""

NULL_SENTINELS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, -9999) AS {name}" for name in _MEASURES)}) FROM station_readings
"""

NULL_NON_FINITE = f"""
SELECT * REPLACE ({", ".join(f"{measured(name)} AS {name}" for name in _MEASURES)}) FROM station_readings
"""

FALLBACK_TEMPERATURE = f"""
SELECT seq, temp_primary, temp_secondary, coalesce(temp_secondary, temp_primary) AS temperature FROM ({NULL_NON_FINITE})
"""

ADD_UTC_DATE = "SELECT seq, station_id, ts, ts::DATE AS date FROM station_readings"

DAILY_WEATHER = f"SELECT site_id, date, {_WEATHER_COLUMNS} FROM ({STATION_FORCING})"

ROW_INDEX = (
    f"SELECT site_id, date, {_WEATHER_COLUMNS}, row_index FROM ({STATION_FORCING})"
)

ENSURE_COLUMNS = f"""
SELECT site_id, date, {_WEATHER_COLUMNS}, row_index, runoff, soil_moisture, vegetation_growth, vegetation_leaf_area, srad
FROM ({STATION_FORCING})
"""

PARSE_TIMESTAMPS = f"SELECT file_name, line_no, time_text, {parse_utc_timestamp('time_text')} AS ts FROM soil_lines"

UNIFY_VWC_UNITS = f"""
SELECT file_name, line_no, coalesce({nan_to_null("vwc1")}, vwc1_frac * 100) AS vwc1,
    coalesce({nan_to_null("vwc2")}, vwc2_frac * 100) AS vwc2
FROM soil_lines
"""

NULL_OUT_OF_RANGE = f"""
SELECT file_name, line_no, CASE WHEN vwc1 BETWEEN 0 AND 100 THEN vwc1 END AS vwc1,
    CASE WHEN vwc2 BETWEEN 0 AND 100 THEN vwc2 END AS vwc2
FROM ({UNIFY_VWC_UNITS})
"""

VWC_TO_MM = f"SELECT *, vwc1 * 100 / 100 AS layer1_mm, vwc2 * 100 / 100 AS layer2_mm FROM ({NULL_OUT_OF_RANGE})"

PROFILE_SOIL_MOISTURE = (
    f"SELECT *, layer1_mm + layer2_mm AS profile_mm FROM ({VWC_TO_MM})"
)

DROP_DEAD_SENSORS = f"""
WITH days AS ({DAILY_SOIL_MOISTURE})
SELECT * FROM days WHERE sensor IN (SELECT sensor FROM days WHERE soil_moisture IS NOT NULL)
"""

ATTACH_SOIL_MOISTURE = f"SELECT site_id, sensor, date, {_WEATHER_COLUMNS}, row_index, soil_moisture FROM ({SENSOR_FORCING})"

SOIL_MOISTURE_GAIN = f"""
SELECT *, soil_moisture - lag(soil_moisture) OVER (PARTITION BY sensor ORDER BY date) AS gain
FROM ({ATTACH_SOIL_MOISTURE})
"""

RUNOFF = f"SELECT g.*, runoff FROM ({SOIL_MOISTURE_GAIN}) g JOIN ({SENSOR_FORCING}) USING (sensor, date)"

FORCING_LAYOUT = SENSOR_FORCING

DISTINCT_SENSORS = (
    "SELECT DISTINCT sensor FROM sensor_readings WHERE sensor IS NOT NULL"
)

NORMALIZE_COLUMNS = f"""
SELECT sensor, date, vwc1 AS vwc1_backup, vwc2 AS vwc2_backup, lux AS lux_backup FROM ({daily_means_query(BACKUP_VALUES)})
"""

FILTER_SENSOR = f"SELECT * FROM sensor_readings WHERE sensor = ({FIRST_SENSOR})"

SAMPLE_INTERVALS = sample_intervals_query(
    "SELECT seq, sensor, ts, lux FROM sensor_readings"
)

INTERVAL_ENERGY = f"SELECT *, {finite_or_null('lux')} / 120 * interval_s / 1e6 AS energy FROM ({SAMPLE_INTERVALS})"

DAILY_ENERGY = f"""
SELECT sensor, ts::DATE AS date, coalesce(sum(energy), 0) AS srad FROM ({INTERVAL_ENERGY}) GROUP BY ALL
"""

ADD_LOCAL_DATE = f"SELECT *, {SYDNEY_DATE} AS date FROM sensor_readings"

FLAG_OBSERVATIONS = f"""
SELECT *, nullif({nan_to_null("vwc1")}, 0) IS NOT NULL AS has_vwc1, nullif({nan_to_null("vwc2")}, 0) IS NOT NULL AS has_vwc2,
    {nan_to_null("lux")} IS NOT NULL AS has_lux
FROM ({ADD_LOCAL_DATE})
"""

DAILY_OBSERVATION_COUNTS = OBSERVATION_COUNTS

UNPIVOT_SERIES = f"""
SELECT sensor, date, variable, n_obs FROM ({OBSERVATION_COUNTS}) UNPIVOT (n_obs FOR variable IN (n_vwc1, n_vwc2, n_lux))
"""

RELABEL_VARIABLES = (
    f"SELECT * REPLACE (upper(variable[3:]) AS variable) FROM ({UNPIVOT_SERIES})"
)

NULL_ZEROS = f"SELECT * REPLACE (nullif(vwc1, 0) AS vwc1, nullif(vwc2, 0) AS vwc2) FROM ({BACKUP_VALUES})"

DAILY_SENSOR_MEANS = daily_means_query("FROM sensor_readings")

SERIES_SPAN = f"""
SELECT sensor, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
FROM ({DAILY_SENSOR_MEANS}) GROUP BY sensor
"""

CALENDAR_SCAFFOLD = f"""
WITH days AS ({DAILY_SENSOR_MEANS}) SELECT * FROM ({date_spine_query("FROM days")}) LEFT JOIN days USING (sensor, date)
"""

BACKFILL_SERIES = f"SELECT sensor, date, {_MEAN_COLUMNS} FROM ({GAP_FILL_SENSORS})"

FILL_PROVENANCE = f"""
SELECT sensor, date, {_MEAN_COLUMNS}, filled_day, filled_vwc1, filled_vwc2, filled_lux FROM ({GAP_FILL_SENSORS})
"""

SORT_SERIES = f"SELECT sensor, date, vwc1, vwc2, lux FROM ({GAP_FILL_SENSORS}) ORDER BY sensor, date"

ADD_TIME_BIN = "SELECT seq, station_id, ts, ts::DATE::TIMESTAMP AS bin_start FROM station_readings WHERE ts IS NOT NULL"

RESAMPLE_TO_GRID = f"""
SELECT station_id, bin_start, n_readings, temp_primary, temp_secondary, pressure, rain, rh, vp, wind
FROM ({gauge_aware_grid_sql("FROM station_readings", "FROM stations")})
"""

MERGE_STATIONS = MERGED_DAILY_WEATHER

SATURATION_VAPOR_PRESSURE = f"""
SELECT site_id, bin_start, air_temp, rh, vp, {tetens_vapor_pressure("air_temp")} AS es FROM ({MERGED_DAILY_WEATHER})
"""

IMPUTE_VAPOR_PRESSURE = (
    f"SELECT site_id, bin_start, air_temp, rh, vp, es FROM ({GAP_FILL_WEATHER})"
)

VAPOR_PRESSURE_DEFICIT = (
    f"SELECT site_id, bin_start, air_temp, rh, vp, es, vpd FROM ({GAP_FILL_WEATHER})"
)

MISSINGNESS_OVERALL = f"SELECT {MISSINGNESS_AGGREGATES} FROM ({GAP_FILL_WEATHER})"

JOIN_WEATHER_LUX = f"""
SELECT w.site_id, date, w.* EXCLUDE (site_id), lux
FROM ({GAP_FILL_WEATHER}) w JOIN ({DAILY_ET0}) e ON e.site_id = w.site_id AND date = bin_start::DATE
"""

DAILY_MET_INPUTS = f"SELECT site_id, date, t, u2, ea, lux FROM ({DAILY_ET0})"

NET_RADIATION = f"SELECT site_id, date, t, u2, ea, lux, rs, rn FROM ({DAILY_ET0})"

VAPOR_PRESSURE_SLOPE = (
    f"SELECT site_id, date, t, u2, ea, lux, rs, rn, es, delta FROM ({DAILY_ET0})"
)

PENMAN_MONTEITH_ET0 = f"SELECT site_id, date, t, u2, ea, lux, rs, rn, es, delta, gamma, et0 FROM ({DAILY_ET0})"
