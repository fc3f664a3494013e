"""Tests for data quality checks at thresholds and day boundaries, and for sketch error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from loamflow.operators import audit, outages, probes, storms, water
from loamflow.plans import plots, quality
from tests.support import (
    assert_rows,
    at,
    day,
    make_records,
    run_sql,
    table,
    write_tables,
)


def series(spark, values, hours_apart, start="03-01 20:00"):
    times = [
        at(start) + timedelta(hours=hours_apart * step) for step in range(len(values))
    ]
    return table(
        spark,
        "sensor_readings",
        make_records("sensor ts vwc1", *zip(["WS-a"] * len(values), times, values)),
    )


def test_detects_forward_and_backward_clock_jumps_but_not_outages(spark):
    def hourly_range(start, count):
        return [start + timedelta(hours=hour) for hour in range(count)]

    reset = at("01-01").replace(year=2024)
    future = at("01-01").replace(year=2035)
    normal = hourly_range(at("03-01"), 96)
    times_by_sensor = {
        "one ahead": [*normal[:5], future, *normal[5:]],
        "reset first": [reset, *normal],
        "reset for good": [*normal, *hourly_range(reset, 30)],
        "long outage": [*normal, *hourly_range(at("07-01"), 30)],
        "late": [*normal, at("02-10")],
    }
    rows = [
        {"sensor": sensor, "ts": ts}
        for sensor, times in times_by_sensor.items()
        for ts in times
    ]
    assert_rows(
        audit.detect_clock_resets(table(spark, "sensor_readings", rows)).select(
            "sensor", "n_readings", "days_off"
        ),
        [
            ("one ahead", 1, 3590),
            ("reset first", 1, -425),
            ("reset for good", 6, -424),
            ("reset for good", 24, -425),
        ],
    )


def test_detects_wetting_without_rain_on_same_or_previous_day(spark):
    # Two of three probes rise on the 2nd, all on the 4th after rain on the 3rd, and only one on the 5th.
    moisture = {
        "a": [10, 14, 14, 20, 30],
        "b": [10, 12, 12, 20, 20],
        "c": [10, 10, 10, 20, 20],
    }
    rows = [
        (1, sensor, day(f"03-0{n}"), float(vwc))
        for sensor, values in moisture.items()
        for n, vwc in enumerate(values, 1)
    ]
    rain = [(1, day("03-02"), 0.0), (1, day("03-03"), 8.0)]
    result = storms.detect_unrecorded_rain(
        spark.createDataFrame(
            rows, "site_id int, sensor string, date date, vwc double"
        ),
        spark.createDataFrame(rain, "site_id int, date date, precipitation double"),
    )
    assert_rows(result, [(1, day("03-02"), 3, 2, 2, 0)])


def test_water_deficit_matches_sequential_reference_across_months(spark):
    rng, rows, deficits = Random(5), [], [0]
    for day_offset in sorted(rng.sample(range(900), 500)):
        et0 = rng.uniform(0, 4)
        rain = rng.choice([None, *[0.0] * 9, 25.0])
        rows.append(("WS-a", day("01-01") + timedelta(days=day_offset), et0, rain))
        deficits.append(
            deficits[-1] if rain is None else min(max(deficits[-1] + et0 - rain, 0), 60)
        )
    result = water.compute_soil_water_deficit(
        spark.createDataFrame(rows, "sensor string, date date, et0 double, rain double")
    )
    assert [
        row.deficit_mm for row in result.orderBy("date").collect()
    ] == pytest.approx(deficits[1:], abs=1e-9)
    assert {0, 60} < set(deficits[1:])


def test_probe_is_calibrated_against_soil_cores(spark, tmp_path):
    dates = ["03-01", "03-16", "03-31"]
    readings = [
        {"sensor": "WS-a", "ts": at(date_str), "vwc1": vwc, "vwc2": 30}
        for date_str, vwc in zip(dates, [10, 20, 30])
    ]
    cores = [
        ("WS-a", day(date_str), depth, vwc)
        for depth in (1, 2)
        for date_str, vwc in zip(dates, [10, 15, 20])
    ]
    cores += [("WS-a", day("03-01"), 1, -9999), ("WS-a", day("03-02"), 1, 50)]
    samples = make_records("sensor sample_date depth vwc", *cores)
    fits = quality.probe_calibration(
        spark, write_tables(tmp_path, sensor_readings=readings, soil_samples=samples)
    )
    assert_rows(
        fits.drop("sensor", "rmse"),
        [(1, 3, 5, 10, 0.5, 5), (2, 3, 15, -10, None, None)],
    )


def test_zero_moisture_can_count_as_observed(spark):
    readings = series(spark, [0, 5, None], hours_apart=1)
    for zero_is_missing, expected_n_obs in [(True, 1), (False, 2)]:
        counts = audit.observation_audit(readings, zero_is_missing=zero_is_missing)
        assert_rows(
            counts.filter("variable LIKE 'VWC 1%'").select("n_obs", "n_total_rows"),
            [(expected_n_obs, 3)],
        )


def test_stuck_run_spans_day_boundaries_and_nulls(spark):
    runs = probes.stuck_probes(
        series(spark, [1, 7, 7, None, 7, 7, 7, 7, 2, 7, 7, 7, 7, 7], hours_apart=10)
    )
    assert_rows(runs, [("WS-a", 1, at("03-02 06:00"), at("03-04 18:00"), 7, 6)])


def test_single_different_value_splits_stuck_run(spark):
    assert (
        probes.stuck_probes(
            series(spark, [7] * 5 + [8] + [7] * 5, hours_apart=2, start="03-01")
        ).count()
        == 0
    )


@pytest.mark.parametrize("hours_apart", [0.1, 1, 5, 100])
def test_spike_detection_is_independent_of_day_boundaries(spark, hours_apart):
    values = [
        90,
        20,
        20,
        25,
        20,
        40,
        20,
        20,
        20,
        20,
        3,
        20,
        21,
        40,
        40,
        40,
        40,
        40,
        90,
        40,
    ]
    spikes = probes.detect_vwc_spikes(series(spark, values, hours_apart))
    assert_rows(spikes.select("value", "local_median"), [(3, 20), (40, 20)])


def test_six_hour_gap_threshold_is_exclusive_for_rain_events_and_outages(spark):
    times = [at("03-01 05:00"), at("03-01 11:00"), at("03-01 17:00:00.000001")]
    rain = table(
        spark,
        "station_readings",
        [{"station_id": 7, "ts": ts, "rain": 1.5} for ts in times],
    )
    assert_rows(
        storms.detect_rain_events(rain),
        [(7, times[0], times[1], 2, 3, 1.5), (7, times[2], times[2], 1, 1.5, 1.5)],
    )
    readings = table(
        spark, "sensor_readings", [{"sensor": "WS-a", "ts": ts} for ts in times]
    )
    assert_rows(outages.find_outages(readings), [("WS-a", times[1], times[2], 6)])


def test_water_deficit_is_clamped_daily(spark):
    daily_inputs = [
        (50.0, 0.0),
        (50.0, 0.0),
        (None, 9.0),
        (0.0, 10.0),
        (1.0, 99.0),
        (2.0, 0.0),
    ]
    rows = [
        ("WS-a", day(f"03-0{n}"), *values) for n, values in enumerate(daily_inputs, 1)
    ]
    schema = "sensor string, date date, et0 double, rain double"
    deficits = water.compute_soil_water_deficit(
        spark.createDataFrame(rows[::-1], schema)
    )
    sorted_rows = deficits.orderBy("date").collect()
    assert [row.deficit_mm for row in sorted_rows] == [50, 60, 60, 50, 0, 2]
    assert [row.date for row in sorted_rows if row.carried] == [day("03-03")]


def test_approx_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    exact = run_sql(
        """
        SELECT site_id, depth, list(value ORDER BY value) AS ordered FROM (
            SELECT site_id, unnest([1, 2]) AS depth, unnest([vwc1, vwc2]) AS value
            FROM sensor_readings JOIN sensors USING (sensor))
        WHERE value > 0 AND value <= 100 GROUP BY ALL ORDER BY ALL
        """,
        any_dir,
    )
    estimates = (
        plots.approx_moisture_quantiles(spark, any_dir)
        .orderBy("site_id", "depth")
        .collect()
    )
    for row, group in zip(estimates, exact.to_pylist(), strict=True):
        values = group["ordered"]
        assert (row.site_id, row.depth, row.n_values) == (
            group["site_id"],
            group["depth"],
            len(values),
        )
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            rank_tolerance = 0.01 * len(values) + 1
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_approx_fleet_activity_is_within_five_percent(spark, any_dir):
    exact = run_sql(
        """
        WITH pooled AS (
            SELECT sensor, ts, ts::DATE AS date
            FROM (SELECT sensor, ts FROM sensor_readings UNION ALL SELECT sensor, ts FROM backup_readings)
            WHERE sensor IS NOT NULL AND ts IS NOT NULL)
        SELECT date, count(*) AS n_rows,
            count(DISTINCT sensor) AS n_sensors, count(DISTINCT (sensor, ts)) AS n_readings,
            (SELECT count(DISTINCT sensor) FROM pooled WHERE date BETWEEN p.date - 6 AND p.date) AS n_sensors_7d
        FROM pooled p GROUP BY date ORDER BY date
        """,
        any_dir,
    )
    estimates = quality.approx_fleet_activity(spark, any_dir).orderBy("date").collect()
    for row, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert (row.date, row.n_rows) == (expected["date"], expected["n_rows"])
        for column in ("n_sensors", "n_readings", "n_sensors_7d"):
            assert row[column] == pytest.approx(expected[column], rel=0.05)
