"""Equivalent DuckDB queries for the jobs in ``radiation``."""

from loamflow.plans.common_sql import SYDNEY_DATE, finite_or_null, nan_to_null, seconds


def sample_intervals_query(
    readings_sql: str, keys: str = "sensor", order_by: str = "ts, seq"
) -> str:
    """Build a query that adds each reading's index within its series and the seconds since the previous reading."""
    return f"""
    SELECT *, row_number() OVER series - 1 AS row_index,
        coalesce({seconds("lag(ts) OVER series", "ts")}, 600) AS interval_s
    FROM ({readings_sql}) WHERE sensor IS NOT NULL AND ts IS NOT NULL
    WINDOW series AS (PARTITION BY {keys} ORDER BY {order_by})
    """


def daily_radiation_query(
    readings_sql: str, keys: str = "sensor", order_by: str = "ts, seq"
) -> str:
    """Build a query that integrates light readings into daily solar radiation."""
    return f"""
    SELECT {keys}, ts::DATE AS date, coalesce(sum({finite_or_null("lux")} / 120 * interval_s / 1e6), 0) AS srad
    FROM ({sample_intervals_query(readings_sql, keys, order_by)}) GROUP BY ALL
    """


def capped_radiation_query(readings_sql: str, date: str = SYDNEY_DATE) -> str:
    """Build a query for solar radiation per local date, with sampling intervals capped at one hour."""
    return f"""
    SELECT sensor, {date} AS date,
        sum(lux / 120 * least(interval_s, 3600) / 1e6) FILTER (isfinite(lux) AND lux >= 0) AS srad,
        coalesce(sum(least(interval_s, 3600)) FILTER (isfinite(lux) AND lux >= 0), 0) AS covered_s,
        count(*) FILTER (interval_s > 3600) AS n_capped
    FROM ({sample_intervals_query(readings_sql)}) GROUP BY ALL
    """


DAILY_SOLAR_RADIATION = daily_radiation_query("FROM sensor_readings")

CAPPED_SOLAR_RADIATION = capped_radiation_query("FROM sensor_readings")

FIRST_SENSOR = (
    "SELECT sensor FROM sensor_readings WHERE sensor IS NOT NULL ORDER BY seq LIMIT 1"
)

FIRST_SENSOR_SERIES = f"""
SELECT seq, sensor, ts, row_index, interval_s,
    {nan_to_null("vwc1")} AS vwc1, {nan_to_null("vwc2")} AS vwc2, {nan_to_null("lux")} AS lux
FROM ({sample_intervals_query("FROM sensor_readings")}) WHERE sensor = ({FIRST_SENSOR})
"""

LIGHT_SENSOR_BIAS = """
WITH hourly AS (
    SELECT sensor, site_id, date_trunc('hour', ts) AS bin_start, avg(lux) AS lux
    FROM sensor_readings JOIN sensors USING (sensor) WHERE ts IS NOT NULL AND isfinite(lux) GROUP BY ALL
), usable AS (
    SELECT site_id, bin_start, median(lux) AS typical FROM hourly GROUP BY ALL HAVING count(*) >= 3 AND typical >= 1000)
SELECT sensor, site_id, count(*) AS n_hours, median(lux / typical) AS median_ratio
FROM hourly JOIN usable USING (site_id, bin_start) GROUP BY ALL
"""
