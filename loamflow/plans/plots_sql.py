"""Equivalent DuckDB queries for the jobs in ``plots``."""

from loamflow.plans.common_sql import DAILY_SHALLOW_VWC

TREATMENT_MOISTURE_SUMMARY = f"""
SELECT site_id, date_trunc('month', date)::DATE AS month, level,
    CASE WHEN level IN ('both', 'treatment') THEN coalesce(treatment, 'unknown') ELSE 'all' END AS treatment,
    CASE WHEN level IN ('both', 'terrain') THEN coalesce(terrain, 'unknown') ELSE 'all' END AS terrain,
    count(DISTINCT sensor) AS n_sensors, count(*) AS n_days,
    avg(vwc) AS mean_vwc, min(vwc) AS min_vwc, max(vwc) AS max_vwc
FROM (SELECT *, unnest(['both', 'treatment', 'terrain', 'site']) AS level FROM ({DAILY_SHALLOW_VWC})) GROUP BY ALL
"""

TREATMENT_CONTRAST = f"""
WITH plots AS (SELECT site_id, treatment, terrain, replicate, date, avg(vwc) AS vwc FROM ({DAILY_SHALLOW_VWC}) GROUP BY ALL)
SELECT site_id, terrain, count(*) AS n_pairs, avg(r.vwc) AS mean_rested, avg(g.vwc) AS mean_grazed,
    avg(r.vwc - g.vwc) AS mean_diff, stddev_samp(r.vwc - g.vwc) AS sd_diff
FROM plots r JOIN plots g USING (site_id, terrain, replicate, date)
WHERE r.treatment = 'rested' AND g.treatment = 'grazed' GROUP BY ALL
"""

PLOT_SERIES = f"""
SELECT *, coalesce(
    sensor <> lag(sensor) OVER (PARTITION BY site_id, treatment, terrain, replicate ORDER BY date), false) AS switched
FROM (
    SELECT site_id, treatment, terrain, replicate, date,
        first(sensor ORDER BY installed_on DESC NULLS LAST, sensor) AS sensor,
        first(vwc ORDER BY installed_on DESC NULLS LAST, sensor) AS vwc, count(*) AS n_sensors
    FROM ({DAILY_SHALLOW_VWC}) WHERE treatment IS NOT NULL AND terrain IS NOT NULL AND replicate IS NOT NULL GROUP BY ALL)
"""
