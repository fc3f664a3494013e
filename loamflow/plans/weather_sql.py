"""DuckDB SQL equivalents of the outputs in ``weather``."""

from loamflow.plans.common_sql import (
    DEDUPLICATED_STATION_READINGS,
    finite_or_null,
    measured,
    nan_to_null,
    tetens_vapor_pressure,
)
from loamflow.plans.series_sql import interpolate_gaps_query, date_spine_query

AVERAGED_MEASURES = ("temp_primary", "temp_secondary", "pressure", "rh", "vp", "wind")
_WEATHER_COLUMNS = "air_temp, pressure, rh, vp, wind, rain, es, vpd"


def legacy_grid_sql(readings_query: str, keys: str = "station_id") -> str:
    """Return SQL for daily bins that treat the missing-value sentinel as data and sum all-null rain to 0."""
    avg_exprs = ", ".join(
        f"{finite_or_null(f'avg({nan_to_null(measure)})')} AS {measure}"
        for measure in AVERAGED_MEASURES
    )
    return f"""
    SELECT {keys}, ts::DATE::TIMESTAMP AS bin_start, count(*) AS n_readings, {avg_exprs},
        {finite_or_null(f"coalesce(sum({nan_to_null('rain')}), 0)")} AS rain
    FROM ({readings_query}) WHERE ts IS NOT NULL GROUP BY ALL
    """


def clean_grid_sql(readings_query: str, interval: str) -> str:
    """Return SQL that aggregates only valid measurements into time bins of length ``interval``."""
    avg_exprs = ", ".join(
        f"avg({measured(measure)}) AS {measure}" for measure in AVERAGED_MEASURES
    )
    return f"""
    SELECT station_id, time_bucket(INTERVAL {interval}, ts) AS bin_start, count(*) AS n_readings, {avg_exprs},
        sum({measured("rain")}) AS rain
    FROM ({readings_query}) WHERE ts IS NOT NULL GROUP BY ALL
    """


def merge_stations_sql(grid_query: str, join_condition: str = "true") -> str:
    """Return SQL that coalesces each site's preferred station values with those of its fallback station.

    ``join_condition`` is an additional predicate for joining a grid row ``g`` to a site ``s``.
    """
    select_list = f"s.site_id, bin_start, {', '.join(AVERAGED_MEASURES)}, rain"
    return f"""
    WITH g AS ({grid_query}),
        p AS (SELECT {select_list} FROM sites s JOIN g ON station_id = preferred_station AND {join_condition}),
        f AS (SELECT {select_list} FROM sites s JOIN g ON station_id = fallback_station AND {join_condition})
    SELECT site_id, bin_start, coalesce(p.temp_primary, p.temp_secondary, f.temp_secondary) AS air_temp,
        coalesce(p.pressure, f.pressure) AS pressure, coalesce(p.rh, f.rh) AS rh, coalesce(p.vp, f.vp) AS vp,
        coalesce(p.wind, f.wind) AS wind, coalesce(p.rain, f.rain) AS rain,
        CASE WHEN coalesce(p.temp_primary, p.temp_secondary) IS NOT NULL THEN 'preferred'
            WHEN f.temp_secondary IS NOT NULL THEN 'fallback' END AS temp_source,
        CASE WHEN p.rain IS NOT NULL THEN 'preferred' WHEN f.rain IS NOT NULL THEN 'fallback' END AS rain_source
    FROM p FULL JOIN f USING (site_id, bin_start)
    """


def vapor_terms_sql(
    merged_query: str, columns: str = f"site_id, bin_start, {_WEATHER_COLUMNS}"
) -> str:
    """Return SQL that adds ``es`` and ``vpd`` to the merged weather, estimating ``vp`` where it is null."""
    return f"""
    SELECT {columns} FROM (
        SELECT *, {finite_or_null("es - vp")} AS vpd FROM (
            SELECT * REPLACE (coalesce(vp, {finite_or_null("rh / 100 * es")}) AS vp) FROM (
                SELECT *, {tetens_vapor_pressure("air_temp")} AS es FROM ({merged_query}))))
    """


def gauge_aware_grid_sql(
    readings_query: str, stations_query: str, keys: str = "station_id"
) -> str:
    """Return ``legacy_grid_sql`` with ``rain`` set to null for stations that have no rain gauge."""
    return f"""
    SELECT bins.* REPLACE (CASE WHEN has_rain_gauge IS NOT false THEN rain END AS rain)
    FROM ({legacy_grid_sql(readings_query, keys)}) bins LEFT JOIN ({stations_query}) USING ({keys})
    """


MERGED_DAILY_WEATHER = merge_stations_sql(
    gauge_aware_grid_sql("FROM station_readings", "FROM stations")
)

GAP_FILL_WEATHER = vapor_terms_sql(MERGED_DAILY_WEATHER)

MISSINGNESS_AGGREGATES = """
count(*) AS n, 100 * avg((air_temp IS NULL)::INT) AS pct_missing_temp,
100 * avg((pressure IS NULL)::INT) AS pct_missing_press, 100 * avg((rh IS NULL)::INT) AS pct_missing_rh,
100 * avg((vp IS NULL)::INT) AS pct_missing_vp, 100 * avg((vpd IS NULL)::INT) AS pct_missing_vpd,
100 * avg((wind IS NULL)::INT) AS pct_missing_wind, 100 * avg((rain IS NULL)::INT) AS pct_missing_rain
"""

WEATHER_MISSINGNESS = f"SELECT site_id, {MISSINGNESS_AGGREGATES} FROM ({GAP_FILL_WEATHER}) GROUP BY site_id"

STATION_HOURLY_GRID = clean_grid_sql("FROM station_readings", "1 HOUR")

CLEAN_DAILY_WEATHER = vapor_terms_sql(
    merge_stations_sql(clean_grid_sql(DEDUPLICATED_STATION_READINGS, "1 DAY")),
    f"site_id, bin_start::DATE AS date, {_WEATHER_COLUMNS}, temp_source, rain_source",
)

TEN_MINUTE_WEATHER = vapor_terms_sql(
    merge_stations_sql(clean_grid_sql(DEDUPLICATED_STATION_READINGS, "10 MINUTE"))
)

STATION_AGREEMENT = f"""
WITH hourly AS (
    SELECT station_id, bin_start, variable, value FROM ({STATION_HOURLY_GRID})
    UNPIVOT (value FOR variable IN (temp_secondary, pressure, rh, vp, wind, rain)))
SELECT site_id, p.variable, count(*) AS n_hours, avg(p.value) AS mean_preferred, avg(f.value) AS mean_fallback,
    avg(abs(p.value - f.value)) AS mae, sqrt(avg((p.value - f.value) ** 2)) AS rmse,
    CASE WHEN stddev_pop(p.value) >= 1e-6 AND stddev_pop(f.value) >= 1e-6 THEN corr(p.value, f.value) END AS correlation
FROM sites JOIN hourly p ON p.station_id = preferred_station
JOIN hourly f ON f.station_id = fallback_station AND f.bin_start = p.bin_start AND f.variable = p.variable
GROUP BY ALL
"""

STATION_LOCATIONS = """
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n_readings DESC, lat_cell, lon_cell) = 1 AS is_main
FROM (
    SELECT station_id, round_even(lat * 100, 0)::INT AS lat_cell, round_even(lon * 100, 0)::INT AS lon_cell,
        count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS n_days
    FROM station_readings WHERE ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL)
"""

QUARANTINE_STATION_READINGS = f"""
SELECT * FROM (
    SELECT seq, station_id, ts IS NULL AS no_time,
        station_id NOT IN (SELECT station_id FROM stations) AS unknown_station,
        {measured("lat")} IS NULL OR {measured("lon")} IS NULL AS no_position,
        coalesce(-9999 IN ({", ".join(AVERAGED_MEASURES)}, rain), false) AS sentinel,
        coalesce({" OR ".join(f"NOT isfinite({measure})" for measure in (*AVERAGED_MEASURES, "rain"))}, false) AS non_finite,
        coalesce({measured("rh")} NOT BETWEEN 0 AND 100
            OR least({measured("rain")}, {measured("vp")}, {measured("wind")}) < 0, false) AS impossible
    FROM station_readings)
WHERE no_time OR unknown_station OR no_position OR sentinel OR non_finite OR impossible
"""

SITE_DISTANCES = """
WITH placed AS MATERIALIZED (
    SELECT site_id, radians(lat) AS lat, radians(lon) AS lon FROM sites WHERE isfinite(lat) AND isfinite(lon))
SELECT a.site_id, b.site_id AS other_site_id, 2 * 6371000 * asin(sqrt(least(1, abs(
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS metres
FROM placed a JOIN placed b ON a.site_id <> b.site_id
"""

_SITE_WEATHER_LONG = f"""
WITH weather AS ({CLEAN_DAILY_WEATHER})
SELECT site_id, date, variable, value
FROM (SELECT * FROM ({date_spine_query("FROM weather", "site_id")}) LEFT JOIN weather USING (site_id, date))
UNPIVOT INCLUDE NULLS (value FOR variable IN (air_temp, vp, wind, rain))
"""

NEIGHBOUR_SITE_FILL = f"""
WITH cells AS ({_SITE_WEATHER_LONG}), offers AS (
    SELECT near.site_id, date, variable, other_site_id AS donor_site_id, round(metres)::BIGINT AS distance_m, value
    FROM ({SITE_DISTANCES}) near JOIN cells ON cells.site_id = other_site_id
    WHERE value IS NOT NULL AND round(metres) <= 50000)
SELECT site_id, date, variable, donor_site_id, distance_m, offers.value
FROM cells LEFT JOIN offers USING (site_id, date, variable) WHERE cells.value IS NULL
QUALIFY row_number() OVER (PARTITION BY site_id, date, variable ORDER BY distance_m, donor_site_id) = 1
"""

_NEIGHBOUR_FILLED_WEATHER = f"""
SELECT site_id, date, variable, coalesce(own.value, other.value) AS value,
    if(own.value IS NULL, 'neighbour', 'measured') AS source
FROM ({_SITE_WEATHER_LONG}) own LEFT JOIN ({NEIGHBOUR_SITE_FILL}) other USING (site_id, date, variable)
"""

GAPLESS_DAILY_WEATHER = interpolate_gaps_query(
    _NEIGHBOUR_FILLED_WEATHER, "site_id", "if(d.variable = 'rain', 0, 7)"
)

WEATHER_FILL_SKILL = f"""
WITH known AS (SELECT * FROM ({_SITE_WEATHER_LONG}) WHERE value IS NOT NULL), errors AS (
    (
        SELECT own.site_id, own.variable, 'neighbour' AS method, other.value - own.value AS error
        FROM known own JOIN ({SITE_DISTANCES}) near ON near.site_id = own.site_id AND round(metres) <= 50000
        JOIN known other ON other.site_id = other_site_id AND other.date = own.date AND other.variable = own.variable
        QUALIFY row_number() OVER (
            PARTITION BY own.site_id, own.date, own.variable ORDER BY round(metres), other_site_id) = 1)
    UNION ALL
    SELECT own.site_id, own.variable, 'interpolated',
        a.value + (b.value - a.value) * (own.date - a.date) / (b.date - a.date) - own.value
    FROM known own
    ASOF JOIN known a ON a.site_id = own.site_id AND a.variable = own.variable AND own.date > a.date
    ASOF JOIN known b ON b.site_id = own.site_id AND b.variable = own.variable AND own.date < b.date
    WHERE own.variable <> 'rain'
    UNION ALL
    SELECT site_id, variable, 'assumed_dry', 0 - value FROM known WHERE variable = 'rain')
SELECT site_id, variable, method, count(*) AS n_days, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL
"""

READINGS_WITH_WEATHER = f"""
WITH weather AS ({DEDUPLICATED_STATION_READINGS}), matches AS (
    SELECT r.seq, w.ts AS station_ts, coalesce({measured("temp_secondary")}, {measured("temp_primary")}) AS air_temp,
        {measured("rh")} AS rh, {measured("wind")} AS wind
    FROM sensor_readings r JOIN sensors USING (sensor) JOIN sites USING (site_id)
    ASOF JOIN weather w ON preferred_station = w.station_id AND r.ts >= w.ts
    WHERE r.ts <= w.ts + INTERVAL 60 MINUTE)
SELECT seq, sensor, ts, station_ts, air_temp, rh, wind FROM sensor_readings LEFT JOIN matches USING (seq)
"""
