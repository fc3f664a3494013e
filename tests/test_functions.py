"""Tests for column expressions: time arithmetic, strict parsing and the geospatial grid."""

import csv
import io
import math
from datetime import UTC, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loamflow.functions import clock, geo, parsing
from tests.awkward import MALFORMED_NUMBERS, MALFORMED_TIMESTAMPS
from tests.support import at, day


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["Australia/Sydney", "America/St_Johns", "UTC"])
def test_local_date_handles_dst_transitions(spark, zone):
    starts = [at("03-08"), at("04-05"), at("10-04"), at("11-01")]
    offsets = [
        timedelta(minutes=30 * step, microseconds=-micros)
        for step in range(96)
        for micros in (0, 1)
    ]
    times = [start + offset for start in starts for offset in offsets]
    expected = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).date() for ts in times
    ]
    assert (
        evaluate(spark, "timestamp_ntz", times, clock.local_date("x", zone)) == expected
    )


def test_local_day_length_is_23_to_25_hours(spark):
    day_hours = clock.local_day_seconds("x", clock.LOCAL_ZONE) / 3600
    assert evaluate(
        spark, "date", [day("04-05"), day("04-06"), day("10-05")], day_hours
    ) == [24, 25, 23]


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    times = [at("10-05 01:45"), at("10-05 02:15:00.5"), at("10-05 03:15")]
    start = F.expr("TIMESTAMP_NTZ '2025-10-05 01:00:00'")
    assert evaluate(
        spark, "timestamp_ntz", times, clock.seconds_between(start, "x")
    ) == [2700, 4500.5, 8100]
    hours = [at("10-05 01:00"), at("10-05 02:00"), at("10-05 03:00")]
    assert (
        evaluate(spark, "timestamp_ntz", times, clock.bin_start("x", "1 hour")) == hours
    )


@pytest.mark.parametrize(
    ("step", "seconds"),
    [("10 mins", 600), ("1 hour", 3600), ("24 Hours", 86_400), ("1 day", 86_400)],
)
def test_parse_step_seconds_accepts_common_formats(step, seconds):
    assert clock.parse_step_seconds(step) == seconds


@pytest.mark.parametrize("step", ["7 mins", "2 days", "0 hours", "hourly"])
def test_parse_step_seconds_rejects_invalid_steps(step):
    with pytest.raises(ValueError, match="divide the day"):
        clock.parse_step_seconds(step)


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid_cases = {
        "1": 1,
        " +2.5 ": 2.5,
        "-.5": -0.5,
        "3.": 3,
        "1.5E+2": 150,
        "1e999": math.inf,
    }
    texts = [*valid_cases, *MALFORMED_NUMBERS, None]
    assert evaluate(spark, "string", texts, parsing.parse_number("x")) == [
        valid_cases.get(text) for text in texts
    ]


def test_parse_utc_time_accepts_only_valid_utc_timestamps(spark):
    valid_cases = {
        "2025-03-09T04:20:00.000Z": at("03-09 04:20"),
        " 2025-10-05 02:30:00 ": at("10-05 02:30"),
        "2024-02-29T23:59:59.99999999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    texts = [*valid_cases, *MALFORMED_TIMESTAMPS, None]
    assert evaluate(spark, "string", texts, parsing.parse_utc_time("x")) == [
        valid_cases.get(text) for text in texts
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a°, "\\', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    rows = [*rows, ['"x,' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    cells = F.transform(parsing.split_csv_line("x"), parsing.cell_text)
    trimmed = [[cell.strip(" ") for cell in row] for row in rows]
    assert evaluate(spark, "string", buffer.getvalue().splitlines(), cells) == trimmed


def test_nearby_points_fall_in_neighbor_cells_including_pole_and_antimeridian(spark):
    rng = Random(0)

    def sample_nearby_point(lat, lon, lon_stddev):
        return (
            lat + rng.uniform(-0.1, 0.1),
            (rng.gauss(lon, lon_stddev) + 180) % 360 - 180,
        )

    areas = [(-35, 149, 0.1), (0, 180, 0.1), (89.9, 0, 90)]
    pairs = [
        (*sample_nearby_point(*area), *sample_nearby_point(*area))
        for area in areas * 200
    ]
    nearby_df = spark.createDataFrame(pairs, list("abcd")).filter(
        geo.great_circle_m(*"abcd") < 9000
    )
    neighbors = geo.neighbor_cells(geo.grid_cell("a", "b", 9000.0), (-1, 0, 1))
    results = nearby_df.select(
        F.array_contains(neighbors, geo.grid_cell("c", "d", 9000.0))
    ).collect()
    assert len(results) > 100
    assert all(row[0] for row in results)
