"""Equivalent DuckDB queries for the jobs in ``series``."""

from loamflow.plans.common_sql import (
    SYDNEY_DATE,
    TIMED_READINGS,
    finite_or_null,
    parse_number,
)

BACKUP_VALUES = f"""
SELECT sensor, ts, {parse_number("vwc1")} AS vwc1, {parse_number("vwc2")} AS vwc2, {parse_number("lux")} AS lux FROM backup_readings
"""


def daily_means_query(
    readings_sql: str, keys: str = "sensor", date: str = "ts::DATE"
) -> str:
    """Build a query for the daily mean moisture and light of each series."""
    return f"""
    SELECT {keys}, {date} AS date, avg(nullif({finite_or_null("vwc1")}, 0)) AS vwc1, avg(nullif({finite_or_null("vwc2")}, 0)) AS vwc2,
        avg({finite_or_null("lux")}) AS lux
    FROM ({readings_sql}) WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    """


def date_spine_query(daily_sql: str, keys: str = "sensor") -> str:
    """Build a query that generates every date from the first to the last of each series."""
    return f"""
    SELECT {keys}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM ({daily_sql}) GROUP BY {keys}
    """


def filled_series(primary_sql: str, backup_sql: str, keys: str = "sensor") -> str:
    """Build a query that backfills the primary download's daily means from the backup download."""
    return f"""
    WITH p AS ({daily_means_query(primary_sql, keys)}), b AS ({daily_means_query(backup_sql, keys)})
    SELECT {keys}, date,
        coalesce(p.vwc1, b.vwc1) AS vwc1, coalesce(p.vwc2, b.vwc2) AS vwc2, coalesce(p.lux, b.lux) AS lux,
        p.vwc1 AS vwc1_primary, p.vwc2 AS vwc2_primary, p.lux AS lux_primary,
        b.vwc1 AS vwc1_backup, b.vwc2 AS vwc2_backup, b.lux AS lux_backup,
        coalesce(p.vwc1, p.vwc2, p.lux) IS NULL AND coalesce(b.vwc1, b.vwc2, b.lux) IS NOT NULL AS filled_day,
        p.vwc1 IS NULL AND b.vwc1 IS NOT NULL AS filled_vwc1, p.vwc2 IS NULL AND b.vwc2 IS NOT NULL AS filled_vwc2,
        p.lux IS NULL AND b.lux IS NOT NULL AS filled_lux
    FROM ({date_spine_query("FROM p", keys)}) LEFT JOIN p USING ({keys}, date) LEFT JOIN b USING ({keys}, date)
    """


def interpolate_gaps_query(long_format_sql: str, key: str, max_days: str) -> str:
    """Build a query that linearly interpolates short gaps in a long-format daily table, aliased as ``d``."""
    is_short_gap = f"b.date - a.date - 1 <= {max_days}"
    return f"""
    WITH days AS ({long_format_sql}), known AS (SELECT * FROM days WHERE value IS NOT NULL)
    SELECT d.{key}, d.date, d.variable,
        CASE WHEN d.value IS NOT NULL THEN d.value
            WHEN {is_short_gap} THEN a.value + (b.value - a.value) * (d.date - a.date) / (b.date - a.date) END AS value,
        CASE WHEN d.value IS NOT NULL THEN d.source WHEN {is_short_gap} THEN 'interpolated' ELSE 'missing' END AS source
    FROM days d
    ASOF LEFT JOIN known a ON d.{key} = a.{key} AND d.variable = a.variable AND d.date >= a.date
    ASOF LEFT JOIN known b ON d.{key} = b.{key} AND d.variable = b.variable AND d.date <= b.date
    """


GAP_FILL_SENSORS = filled_series("FROM sensor_readings", BACKUP_VALUES)

LUX_SERIES = f"SELECT sensor, date, lux, lux_primary, lux_backup, filled_lux, filled_day FROM ({GAP_FILL_SENSORS})"

MISSINGNESS_BY_SENSOR = f"""
SELECT sensor, count(*) AS n_days,
    100 * avg((vwc1 IS NULL)::INT) AS pct_missing_vwc1,
    100 * avg((vwc2 IS NULL)::INT) AS pct_missing_vwc2,
    100 * avg((lux IS NULL)::INT) AS pct_missing_lux,
    100 * avg((vwc1_primary IS NULL)::INT) AS pct_missing_vwc1_primary,
    100 * avg((vwc2_primary IS NULL)::INT) AS pct_missing_vwc2_primary,
    100 * avg((lux_primary IS NULL)::INT) AS pct_missing_lux_primary
FROM ({GAP_FILL_SENSORS}) GROUP BY sensor
"""

_UNPIVOTED_SERIES = f"""
SELECT sensor, date, unnest(['VWC1', 'VWC2', 'LUX']) AS variable, unnest([vwc1, vwc2, lux]) AS value,
    unnest([vwc1_primary, vwc2_primary, lux_primary]) AS recent,
    unnest([vwc1_backup, vwc2_backup, lux_backup]) AS earlier
FROM ({GAP_FILL_SENSORS})
"""

BACKFILL_AGREEMENT = f"""
SELECT sensor, variable, count(value) - count(recent) AS n_filled_days, count(earlier - recent) AS n_shared_days,
    avg(earlier - recent) AS bias, sqrt(avg((earlier - recent) ** 2)) AS rmse
FROM ({_UNPIVOTED_SERIES}) GROUP BY ALL
"""

FILLED_SERIES_LONG = f"SELECT sensor, date, variable, value FROM ({_UNPIVOTED_SERIES})"

INTERPOLATE_DAILY_GAPS = interpolate_gaps_query(
    f"SELECT *, if(recent IS NULL, 'backup', 'primary') AS source FROM ({_UNPIVOTED_SERIES})",
    "sensor",
    max_days="7",
)

DEPTH_MEAN_MOISTURE = f"""
SELECT *, (vwc1 + vwc2) / 2 AS vwc_mean FROM ({daily_means_query("FROM sensor_readings", date=SYDNEY_DATE)})
"""

CHART_ENVELOPE = f"""
WITH timed AS ({TIMED_READINGS})
SELECT sensor, variable, time_bucket(INTERVAL 6 HOUR, ts) AS bin_start, count(*) AS n_values,
    min(value) AS low, max(value) AS high,
    first(value ORDER BY ts, seq) AS opening, last(value ORDER BY ts, seq) AS closing
FROM (
    SELECT sensor, ts, seq, 'VWC1' AS variable, vwc1 AS value FROM timed
    UNION ALL SELECT sensor, ts, seq, 'VWC2', vwc2 FROM timed
    UNION ALL SELECT sensor, ts, seq, 'LUX', lux FROM timed)
WHERE isfinite(value) GROUP BY ALL
"""
