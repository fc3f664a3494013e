"""Equivalent DuckDB queries for the jobs in ``quality``."""

from loamflow.plans.common_sql import (
    DEDUPLICATED_SENSOR_READINGS,
    SYDNEY_DATE,
    TIMED_READINGS,
    nan_to_null,
    seconds,
)
from loamflow.plans.series_sql import BACKUP_VALUES, date_spine_query


def observation_counts_query(readings_sql: str, keys: str = "sensor") -> str:
    """Build a query that counts valid observations per series and local date."""
    return f"""
    SELECT {keys}, {SYDNEY_DATE} AS date, count(nullif({nan_to_null("vwc1")}, 0)) AS n_vwc1,
        count(nullif({nan_to_null("vwc2")}, 0)) AS n_vwc2, count({nan_to_null("lux")}) AS n_lux, count(*) AS n_total_rows
    FROM ({readings_sql}) WHERE sensor IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    """


def labelled_counts_query(counts_sql: str, keys: str = "sensor") -> str:
    """Build a query that unpivots the result of ``observation_counts_query`` to one row per variable."""
    return f"""
    WITH counts AS ({counts_sql})
    SELECT {keys}, date, 'VWC 1 (Calibrated)' AS variable, n_vwc1 AS n_obs, n_total_rows FROM counts
    UNION ALL SELECT {keys}, date, 'VWC 2 (Calibrated)', n_vwc2, n_total_rows FROM counts
    UNION ALL SELECT {keys}, date, 'LUX', n_lux, n_total_rows FROM counts
    """


OBSERVATION_COUNTS = observation_counts_query("FROM sensor_readings")

OBSERVATION_AUDIT = labelled_counts_query(OBSERVATION_COUNTS)

SENSOR_INVENTORY = """
SELECT sensor, site_id, coalesce(n_primary, 0) AS n_primary, coalesce(n_backup, 0) AS n_backup,
    first_date, last_date, coalesce(n_days, 0) AS n_days
FROM sensors
FULL JOIN (
    SELECT sensor, count(*) AS n_primary, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
        count(DISTINCT ts::DATE) AS n_days
    FROM sensor_readings GROUP BY ALL) USING (sensor)
FULL JOIN (SELECT sensor, count(*) AS n_backup FROM backup_readings GROUP BY ALL) USING (sensor)
WHERE sensor IS NOT NULL
"""

DAILY_COMPLETENESS = f"""
WITH days AS (
    SELECT sensor, {SYDNEY_DATE} AS date, count(DISTINCT ts) AS times,
        count(DISTINCT ts) FILTER (NOT isnan(vwc1) AND NOT isnan(vwc2)) AS vwc_times
    FROM ({TIMED_READINGS}) GROUP BY ALL)
SELECT sensor, date, coalesce(times, 0) AS n_times, coalesce(vwc_times, 0) AS n_vwc_times,
    CASE WHEN interval_s > 0 THEN (epoch(timezone('Australia/Sydney', (date + 1)::TIMESTAMP))
        - epoch(timezone('Australia/Sydney', date::TIMESTAMP))) / interval_s END AS n_expected,
    100 * n_times / n_expected AS pct_complete
FROM ({date_spine_query("FROM days")}) JOIN sensors USING (sensor) LEFT JOIN days USING (sensor, date)
"""

DELIVERY_QUALITY = f"""
WITH arrivals AS (
    SELECT sensor, ts, greatest({seconds("ts", "max(ts) OVER (PARTITION BY sensor ORDER BY seq)")}, 0) AS delay,
        count(DISTINCT row({nan_to_null("vwc1")}, {nan_to_null("vwc2")}, {nan_to_null("lux")}))
            OVER (PARTITION BY sensor, ts) AS versions
    FROM sensor_readings WHERE sensor IS NOT NULL)
SELECT sensor, count(*) AS n_rows, count(*) - count(ts) AS n_no_time, count(ts) - count(DISTINCT ts) AS n_repeats,
    count(DISTINCT ts) FILTER (versions > 1) AS n_conflicts, count(*) FILTER (delay > 0) AS n_late,
    max(delay) AS max_delay_s
FROM arrivals GROUP BY sensor
"""

CLOCK_RESETS = f"""
WITH days AS (
    SELECT *, sum(opens) OVER (PARTITION BY sensor ORDER BY date) AS era FROM (
        SELECT *, coalesce(date - lag(date) OVER (PARTITION BY sensor ORDER BY date) > 30, true)::INT AS opens FROM (
            SELECT sensor, ts::DATE AS date, count(*) AS n_readings, min(seq) AS first_seq, max(seq) AS last_seq
            FROM ({TIMED_READINGS}) GROUP BY ALL))
), eras AS (
    SELECT sensor, era, sum(n_readings) AS size, min(date) AS began, max(date) AS ended,
        min(first_seq) AS low, max(last_seq) AS high
    FROM days GROUP BY ALL
), bulk AS (FROM eras QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY size DESC, began DESC) = 1)
SELECT sensor, date, n_readings, first_seq, last_seq, (date - if(e.era < b.era, b.began, b.ended))::INT AS days_off
FROM days JOIN eras e USING (sensor, era) JOIN bulk b USING (sensor)
WHERE e.era < b.era AND (e.size < 24 OR e.low > b.low) OR e.era > b.era AND (e.size < 24 OR e.high < b.high)
"""

SAMPLING_INTERVAL_PROFILE = f"""
WITH gaps AS (
    SELECT sensor, {seconds("lag(ts) OVER (PARTITION BY sensor ORDER BY ts)", "ts")} AS gap
    FROM (SELECT DISTINCT sensor, ts FROM ({TIMED_READINGS})) QUALIFY gap IS NOT NULL)
SELECT sensor, count(*) AS n_gaps, min(gap) AS min_s, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_s,
    list(gap ORDER BY gap)[(19 * count(*) + 19) // 20] AS p95_s, max(gap) AS max_s,
    first(gap ORDER BY frequency DESC, gap) AS mode_s, interval_s
FROM (SELECT *, count(*) OVER (PARTITION BY sensor, gap) AS frequency FROM gaps) LEFT JOIN sensors USING (sensor)
GROUP BY sensor, interval_s
"""

PAIRED_DOWNLOAD_READINGS = f"""
SELECT * FROM (
    SELECT sensor, ts, true AS in_primary,
        last(vwc1 ORDER BY seq) FILTER (isfinite(vwc1) AND vwc1 <> 0) AS vwc1_primary,
        last(vwc2 ORDER BY seq) FILTER (isfinite(vwc2) AND vwc2 <> 0) AS vwc2_primary,
        last(lux ORDER BY seq) FILTER (isfinite(lux)) AS lux_primary
    FROM sensor_readings GROUP BY ALL
) FULL JOIN (
    SELECT sensor, ts, true AS in_backup,
        max(nullif(vwc1, 0)) AS vwc1_backup, max(nullif(vwc2, 0)) AS vwc2_backup, max(lux) AS lux_backup
    FROM ({BACKUP_VALUES}) GROUP BY ALL
) USING (sensor, ts) WHERE sensor IS NOT NULL AND ts IS NOT NULL
"""

DOWNLOAD_RECONCILIATION = f"""
SELECT sensor, count(*) FILTER (in_backup IS NULL) AS n_primary_only,
    count(*) FILTER (in_primary IS NULL) AS n_backup_only, count(*) FILTER (in_primary AND in_backup) AS n_both,
    count(*) FILTER (abs(vwc1_primary - vwc1_backup) > 1e-6 OR abs(vwc2_primary - vwc2_backup) > 1e-6
        OR abs(lux_primary - lux_backup) > 1e-6) AS n_changed,
    count(*) FILTER (in_primary AND (vwc1_primary IS NULL AND vwc1_backup IS NOT NULL
        OR vwc2_primary IS NULL AND vwc2_backup IS NOT NULL
        OR lux_primary IS NULL AND lux_backup IS NOT NULL)) AS n_blanked,
    min(ts) FILTER (in_primary IS NULL) AS first_lost, max(ts) FILTER (in_primary IS NULL) AS last_lost
FROM ({PAIRED_DOWNLOAD_READINGS}) GROUP BY sensor
"""

SENSOR_OUTAGES = f"""
WITH silences AS (
    SELECT sensor, lag(ts) OVER (PARTITION BY sensor ORDER BY ts) AS last_seen, ts AS next_seen
    FROM ({TIMED_READINGS}) QUALIFY next_seen > last_seen + INTERVAL 6 HOUR)
SELECT s.sensor, last_seen, next_seen, {seconds("last_seen", "next_seen")} / 3600 AS hours,
    count(DISTINCT b.ts) AS n_recoverable
FROM silences s LEFT JOIN backup_readings b ON b.sensor = s.sensor AND b.ts > last_seen AND b.ts < next_seen
GROUP BY ALL
"""

SITE_WIDE_GAPS = """
WITH present AS (
    SELECT DISTINCT site_id, ts::DATE AS date FROM sensor_readings JOIN sensors USING (sensor) WHERE ts IS NOT NULL
), gaps AS (
    SELECT site_id, lag(date) OVER (PARTITION BY site_id ORDER BY date) + 1 AS start_date, date - 1 AS end_date
    FROM present QUALIFY start_date <= end_date
), backed AS (SELECT DISTINCT site_id, ts::DATE AS date FROM backup_readings JOIN sensors USING (sensor))
SELECT g.site_id, start_date, end_date, end_date - start_date + 1 AS n_days, count(b.date) AS n_backup_days,
    CASE n_backup_days WHEN n_days THEN 'download' WHEN 0 THEN 'outage' ELSE 'mixed' END AS cause
FROM gaps g LEFT JOIN backed b ON b.site_id = g.site_id AND b.date BETWEEN start_date AND end_date
GROUP BY g.site_id, start_date, end_date
"""

_PROBE_VALUES = f"SELECT sensor, ts, unnest([1, 2]) AS depth, unnest([vwc1, vwc2]) AS value FROM ({DEDUPLICATED_SENSOR_READINGS})"

STUCK_PROBES = f"""
SELECT sensor, depth, min(ts) AS start_ts, max(ts) AS end_ts, value, count(*) AS n_readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor, depth ORDER BY ts)
        - row_number() OVER (PARTITION BY sensor, depth, value ORDER BY ts) AS run
    FROM ({_PROBE_VALUES}) WHERE isfinite(value))
GROUP BY sensor, depth, value, run HAVING count(*) >= 6 AND max(ts) >= min(ts) + INTERVAL 12 HOUR
"""

VWC_SPIKES = f"""
SELECT sensor, depth, ts, value, median(value) OVER around AS local_median
FROM ({_PROBE_VALUES}) WHERE value > 0 AND value <= 100
WINDOW around AS (PARTITION BY sensor, depth ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER around = 7 AND abs(value - local_median) > 5
"""

PROBE_CALIBRATION = f"""
WITH cores AS (
    SELECT sensor, sample_date AS date, depth, avg(vwc) AS core FROM soil_samples
    WHERE isfinite(vwc) AND vwc > 0 AND vwc <= 100 GROUP BY ALL
), probes AS (
    SELECT sensor, ts::DATE AS date, depth, avg(vwc) AS probe
    FROM (SELECT sensor, ts, unnest([1, 2]) AS depth, unnest([vwc1, vwc2]) AS vwc FROM sensor_readings)
    WHERE vwc > 0 AND vwc <= 100 GROUP BY ALL)
SELECT sensor, depth, count(*) AS n_days, avg(probe - core) AS bias, sqrt(avg((probe - core) ** 2)) AS rmse,
    CASE WHEN n_days >= 3 THEN 30 * regr_slope(probe - core, date - DATE '2025-01-01') END AS drift_per_30_days,
    CASE WHEN n_days >= 3 AND stddev_pop(probe) >= 1e-6 THEN regr_slope(core, probe) END AS gain,
    avg(core) - gain * avg(probe) AS "offset"
FROM cores JOIN probes USING (sensor, date, depth) GROUP BY sensor, depth
"""
