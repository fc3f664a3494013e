"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loamflow.plans import streams
from loamflow.plans.catalog import get_reference_sql
from loamflow.schemas import SchemaError
from loamflow.sources.tables import InputTables
from loamflow.streaming.files import StreamingFileIngest
from loamflow.streaming.in_order import StreamingDrySoilAlerts, StreamingSolarRadiation
from loamflow.streaming.sensors import StreamingDistinctReadings, StreamingSensorStatus
from tests.support import (
    to_arrow_table,
    assert_rows,
    assert_same_rows,
    at,
    day,
    make_records,
    run_sql,
    stopped_at_commit,
    table,
)


class LandingZone:
    """An input table directory that simulates files arriving one at a time."""

    def __init__(self, data_dir: Path, table_name: str):
        self.data_dir = str(data_dir)
        self.name = table_name
        self.folder = data_dir / f"{table_name}.parquet"
        self.folder.mkdir(parents=True)

    def land(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            to_arrow_table(self.name, rows) if isinstance(rows, list) else rows, path
        )
        os.utime(path, (10**9 + file_index, 10**9 + file_index))

    def stream(self, spark):
        return InputTables(spark, self.data_dir).stream(self.name)


@pytest.mark.parametrize(
    ("job", "source", "result_table"),
    [
        (streams.stream_file_ingest, "raw_files", "ledger"),
        (streams.stream_station_forcing, "station_readings", "weather_days"),
        (streams.stream_station_merge, "station_readings", "weather_hours"),
        (streams.stream_observation_counts, "sensor_readings", "counts"),
        (streams.stream_distinct_readings, "sensor_readings", "readings"),
        (streams.stream_silent_sensors, "sensor_readings", "status"),
        (streams.stream_solar_radiation, "sensor_readings", "radiation_days"),
        (streams.stream_dry_soil_alerts, "sensor_readings", "alerts"),
    ],
)
def test_result_is_independent_of_restarts_and_batch_boundaries(
    spark, awkward_dir, tmp_path, job, source, result_table
):
    landing = LandingZone(tmp_path / "in", source)
    for lookup_table in ("sites", "sensors"):
        shutil.copy(f"{awkward_dir}/{lookup_table}.parquet", landing.data_dir)
    sort_order = [("file_id", "descending")] if source == "raw_files" else "seq"
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet").sort_by(sort_order)
    quarter = rows.num_rows // 4

    def run_job():
        return job(spark, landing.data_dir, str(tmp_path / "out"), files_per_batch=1)

    landing.land(rows[:quarter])
    with stopped_at_commit(f"/{result_table}/", committed=True):
        run_job()
    landing.land(rows[quarter : 2 * quarter])
    with stopped_at_commit(f"/{result_table}/"):
        run_job()
    landing.land(rows[2 * quarter : 3 * quarter])
    landing.land(rows[3 * quarter :])
    assert_same_rows(run_job(), run_sql(get_reference_sql(job), awkward_dir))
    assert len(list(tmp_path.glob(f"out/*/{result_table}/*/_COMMITTED"))) == 4


# In seq order, the timestamps are 10:00, 10:10, 10:05 (skipped), 10:20, 10:40 and the next day. No two files follow that order.
OUT_OF_ORDER_FILES = [
    make_records("seq sensor ts vwc1 lux", *rows)
    for rows in (
        [
            (3, "WS-a", at("03-01 10:05"), 5, 60_000),
            (6, "WS-a", at("03-02 10:40"), 20, 0),
        ],
        [
            (5, "WS-a", at("03-01 10:40"), 25, 12_000),
            (1, "WS-a", at("03-01 10:00"), 20, 12_000),
        ],
        [
            (2, "WS-a", at("03-01 10:10"), 15, 24_000),
            (7, "WS-b", at("03-01 10:00"), 30, 12_000),
        ],
        [(4, "WS-a", at("03-01 10:20"), 12, 36_000)],
    )
]
# 100, 200 and 300 W/m² for ten minutes each, then 100 W/m² for twenty minutes.
EXPECTED_RADIATION = [
    ("WS-a", day("03-01"), 0.48, 4, 1),
    ("WS-a", day("03-02"), 0, 1, 0),
    ("WS-b", day("03-01"), 0.06, 1, 0),
]
EXPECTED_ALERTS = [("WS-a", at("03-01 10:10"), at("03-01 10:40"), 2, 12)]


@pytest.mark.parametrize(
    ("files_per_batch", "stop_after"), [(1, 0), (2, 0), (None, 0), (1, 2)]
)
@pytest.mark.parametrize(
    ("job", "result_table", "expected"),
    [
        (streams.stream_solar_radiation, "radiation_days", EXPECTED_RADIATION),
        (streams.stream_dry_soil_alerts, "alerts", EXPECTED_ALERTS),
    ],
)
def test_handles_out_of_order_files(
    spark, tmp_path, job, result_table, expected, files_per_batch, stop_after
):
    landing = LandingZone(tmp_path / "in", "sensor_readings")
    for file_number, rows in enumerate(OUT_OF_ORDER_FILES, 1):
        landing.land(rows)
        if file_number == stop_after:
            with stopped_at_commit(f"/{result_table}/batch_1_"):
                job(spark, landing.data_dir, str(tmp_path / "out"), files_per_batch)
    assert_rows(
        job(spark, landing.data_dir, str(tmp_path / "out"), files_per_batch), expected
    )


def test_running_query_replays_sensor_when_lower_seq_arrives(spark, tmp_path):
    landing = LandingZone(tmp_path, "sensor_readings")
    job = StreamingSolarRadiation(spark, str(tmp_path / "job"))
    query = job.start(landing.stream(spark), every="100 milliseconds")
    try:
        for rows in (OUT_OF_ORDER_FILES[0], sum(OUT_OF_ORDER_FILES[1:], [])):
            landing.land(rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), EXPECTED_RADIATION)


def test_stream_rejects_missing_required_column(spark, tmp_path):
    landing = LandingZone(tmp_path, "sensor_readings")
    landing.land(
        to_arrow_table("sensor_readings", OUT_OF_ORDER_FILES[0]).drop_columns("lux")
    )
    with pytest.raises(SchemaError, match="required column lux is absent"):
        landing.stream(spark)


def test_alert_is_inserted_on_open_and_updated_on_close(spark, tmp_path):
    landing = LandingZone(tmp_path, "sensor_readings")

    def process_readings(*rows):
        landing.land(
            [
                {"seq": seq, "sensor": "WS-a", "ts": at(ts), "vwc1": vwc}
                for seq, ts, vwc in rows
            ]
        )
        return (
            StreamingDrySoilAlerts(spark, str(tmp_path / "job"))
            .catch_up(landing.stream(spark))
            .drop("sensor")
        )

    assert_rows(
        process_readings((1, "03-01", 18), (2, "03-02", 17), (3, "03-04", 22)),
        [(at("03-02"), None, 2, 17)],
    )
    alerts_df = process_readings(
        (4, "03-03", 30), (5, "03-05", 19), (6, "03-06", 23), (7, "03-07", 5)
    )
    assert_rows(
        alerts_df, [(at("03-02"), at("03-06"), 3, 17), (at("03-07"), None, 1, 5)]
    )


def test_running_query_marks_inactive_sensor_as_silent(spark, tmp_path):
    landing = LandingZone(tmp_path, "sensor_readings")
    sensors_df = table(
        spark, "sensors", make_records("sensor site_id", ("WS-a", 1), ("WS-b", 1))
    )
    job = StreamingSensorStatus(spark, str(tmp_path / "job"), sensors_df)
    query = job.start(landing.stream(spark), every="100 milliseconds")
    try:
        for sensor, ts, expected in [
            ("WS-a", "03-01", ["ok", "never"]),
            ("WS-b", "03-03", ["silent", "ok"]),
        ]:
            landing.land([{"sensor": sensor, "ts": at(ts), "vwc1": 20, "vwc2": 20}])
            query.processAllAvailable()
            assert [
                row.status for row in job.read().orderBy("sensor").collect()
            ] == expected
    finally:
        query.stop()


def test_readings_with_null_sensor_or_timestamp_are_quarantined(spark, tmp_path):
    landing = LandingZone(tmp_path, "sensor_readings")
    landing.land(
        make_records(
            "sensor ts", ("WS-a", at("03-01")), (None, at("03-01")), ("WS-a", None)
        )
    )
    job = StreamingDistinctReadings(spark, str(tmp_path / "job"))
    assert job.catch_up(landing.stream(spark)).count() == 1
    assert_rows(job.quarantine.read().select("seq"), [(2,), (3,)])


def test_file_ingest_keeps_lines_from_latest_version_only(spark, tmp_path):
    landing = LandingZone(tmp_path, "raw_files")
    job = StreamingFileIngest(spark, str(tmp_path / "job"))
    for file_id, content in [
        (2, b"a\n1\n2\n3"),
        (3, b'"b (\xb0C)",c\r\n\r\n4,5\r\n'),
        (1, b"a\n1\n2\n3"),
    ]:
        landing.land(
            [
                {
                    "file_id": file_id,
                    "site_id": 1,
                    "kind": "export",
                    "file_name": "x",
                    "file_bytes": content,
                }
            ]
        )
        ledger_df = job.catch_up(landing.stream(spark))
    assert_rows(
        ledger_df.select("file_id", "n_copies", "n_versions", "n_lines"), [(3, 3, 2, 1)]
    )
    assert_rows(
        job.lines().select("header", "line_no", "line"), [(["b (°C)", "c"], 1, "4,5")]
    )
