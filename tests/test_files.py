"""Tests for ingesting downloaded CSV files from a table or from folders. The malformed content is synthetic."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamflow.cli import main
from loamflow.plans import files as jobs
from loamflow.plans import single_site, water
from loamflow.plans.catalog import get_reference_sql
from loamflow.sources import download_folder, raw_files
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    configured,
    read_csv_rows,
    day,
    make_records,
    run_sql,
    table,
    write_tables,
)

STATION_CSV = (
    '\ufeff\r\nCalculated Fallen Rain (mm),"Remark",Time,Air Temperature Secondary (°C),Time\r\n'
    '2,"lid ""off"", wet",2025-03-01T00:00:00.000Z, -9999 ,ignored\r\n'
    "\r\n"
    '"5",,2025-03-02 00:00:00,20\r\n'
    "x,,soon"
).encode()
EXPORT_CSV = (
    "Sensor,Time,Case (°C),Acme-Calibrated VWC 2,Acme-Calibrated VWC 1 (%),Illuminance (lux)\n"
    "WS-é,2025-03-02T01:00:00Z,15,30,20,12000\n"
    "NA,2025-03-02T01:00:00Z,15,30\n"
).encode("latin-1")
SENSOR_FILES = {
    "WS-a.csv": (
        b",Soil Moisture 2 (VWC),Calibrated Counts VWC 1\n"
        b"2025-03-01 00:00:00,30,0.2\nNA,1,1\n2025-03-02 00:00:00,32,0.2\n"
    ),
    "WS-b.csv": b"Time,Soil Moisture 1 (VWC)\n2025-03-01 00:00:00,20\n2025-03-02 00:00:00,ERR\n",
    "WS-c.csv": b"Time,Soil Moisture 1 (VWC)\n",
    "WS-a.csv.bak": b"Time,Soil Moisture 1 (VWC)\n2025-03-01 00:00:00,20\n",
}


@pytest.fixture
def downloads(tmp_path):
    files = {
        "station/7/weather.csv": STATION_CSV,
        "export/recent.csv": EXPORT_CSV,
        "notes.txt": b"x",
    }
    for name, content in {
        **files,
        **{f"sensor/{name}": content for name, content in SENSOR_FILES.items()},
    }.items():
        path = tmp_path / "downloads" / "1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "downloads")


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", sites=[{"site_id": 1, "preferred_station": 7}])


def test_station_csv_columns_are_mapped_by_header(spark, downloads):
    readings_df = download_folder.read_station_csv(
        spark, f"{downloads}/1/station/7/weather.csv"
    )
    assert_rows(
        readings_df.select("line_no", "ts", "rain", "temp_secondary", "wind"),
        [
            (1, at("03-01"), 2, -9999, None),
            (2, at("03-02"), 5, 20, None),
            (3, None, None, None, None),
        ],
    )


def test_sensor_export_is_read_as_latin_1_with_probe_headers(spark, downloads):
    readings_df = download_folder.read_sensor_export(
        spark, f"{downloads}/1/export", probe="Acme"
    )
    expected = [(1, "WS-é", 20, 30, 12_000), (2, None, None, 30, None)]
    assert_rows(
        readings_df.select("line_no", "sensor", "vwc1", "vwc2", "lux"), expected
    )


def test_one_malformed_value_rejects_entire_sensor_file(spark, downloads):
    lines_df = download_folder.read_sensor_directory(spark, f"{downloads}/1/sensor")
    rejected_df = raw_files.rejected_files(lines_df)
    assert_rows(
        rejected_df.select("file_name", "reason", "first_bad_line"),
        [("WS-b.csv", "unreadable vwc1", 2)],
    )
    valid_df = raw_files.skip_bad_files(lines_df, rejected_df).select(
        "sensor", "line_no", "vwc1", "vwc2", "vwc1_frac"
    )
    assert_rows(valid_df, [("WS-a", 1, None, 30, 0.2), ("WS-a", 3, None, 32, 0.2)])


@pytest.mark.parametrize("source", ["table", "folder"])
def test_line_numbers_are_continuous_across_chunks(spark, tmp_path, source):
    n_lines = 2 * raw_files.LINES_PER_CHUNK + 1
    lines = [
        f"{at('03-01') + timedelta(seconds=line_no)},{line_no}"
        for line_no in range(1, n_lines + 1)
    ]
    content = "\r\n\n".join(["", "Time,Wind Speed (m/s)", *lines]).encode()
    name = "north + south 100%.csv"
    if source == "table":
        files_df = table(
            spark,
            "raw_files",
            [
                {
                    "file_id": 1,
                    "kind": "station",
                    "file_name": name,
                    "file_bytes": content,
                }
            ],
        )
        readings_df = raw_files.parse_station_lines(raw_files.chunk_files(files_df))
    else:
        (tmp_path / name).write_bytes(content)
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
            readings_df = download_folder.read_station_csv(spark, str(tmp_path))
    assert_rows(
        readings_df.groupBy("file_name", F.expr("wind = line_no AS in_place")).count(),
        [(name, True, n_lines)],
    )


def test_readers_report_invalid_input(spark, data_dir, downloads, tmp_path):
    for job in (
        jobs.read_station_files,
        jobs.read_sensor_exports,
        jobs.read_sensor_folder,
    ):
        job(spark, data_dir, str(tmp_path), downloads)
    assert [
        (row["line_no"], row["time_text"])
        for row in read_csv_rows(tmp_path / "unreadable_times")
    ] == [("3", "soon")]
    missing_headers = [
        row["missing_header"] for row in read_csv_rows(tmp_path / "incomplete_exports")
    ]
    assert missing_headers == [
        "Probe-Calibrated VWC 1 (%)",
        "Probe-Calibrated VWC 2 (%)",
    ]
    assert [row["file_name"] for row in read_csv_rows(tmp_path / "rejected_files")] == [
        "WS-b.csv"
    ]


def test_forcing_runs_from_download_folder(spark, data_dir, downloads, tmp_path):
    daily_df = jobs.sensor_forcing_from_files(spark, data_dir, str(tmp_path), downloads)
    assert_rows(
        daily_df.select("date", "soil_moisture", "runoff"),
        [(day("03-01"), 50, None), (day("03-02"), 52, 3)],
    )
    assert [
        row["Runoff"]
        for row in read_csv_rows(tmp_path / "sensor_forcing/site_id=1/sensor=WS-a")
    ] == ["", "3.0"]
    skipped = {
        row["file_name"]: row["status"]
        for row in read_csv_rows(tmp_path / "skipped_files")
    }
    assert skipped == {
        "WS-b.csv": "rejected",
        "WS-c.csv": "no_moisture",
        "WS-a.csv.bak": "ignored",
    }


def test_radiation_and_evapotranspiration_run_from_download_folder(
    spark, data_dir, downloads
):
    radiation_df = jobs.solar_radiation_from_files(
        spark, data_dir, downloads=downloads, probe="Acme"
    )
    assert_rows(radiation_df, [(1, "WS-é", day("03-02"), 0.06)])
    daily_df = jobs.et0_from_files(spark, data_dir, downloads=downloads, probe="Acme")
    assert_rows(
        daily_df.select("date", "t", "lux"),
        [(day("03-01"), -9999, None), (day("03-02"), 20, 12_000)],
    )


def test_unexpected_files_are_ignored_and_reported(
    spark, data_dir, downloads, tmp_path
):
    unexpected_files = {
        "1/station/7/weather.csv.bak": STATION_CSV,
        "1/station/7/old/weather.csv": STATION_CSV,
        "1/station/weather.csv": STATION_CSV,
        "1/sensor/old/WS-a.csv": SENSOR_FILES["WS-a.csv"].replace(b"0.2", b"0.9"),
        "north/station/7/weather.csv": STATION_CSV,
        "1 (copy)/station/7/weather.csv": STATION_CSV,
    }
    for name, content in {
        **unexpected_files,
        "1/station/8/spare.csv": STATION_CSV,
    }.items():
        Path(downloads, name).parent.mkdir(parents=True, exist_ok=True)
        Path(downloads, name).write_bytes(content)
    daily_df = jobs.sensor_forcing_from_files(spark, data_dir, str(tmp_path), downloads)
    assert_rows(daily_df.select("precipitation", "soil_moisture"), [(2, 50), (5, 52)])
    reasons = {
        row["file_name"]: row["reason"]
        for row in read_csv_rows(tmp_path / "passed_over_files")
    }
    outside_layout = dict.fromkeys([*unexpected_files, "1/notes.txt"], "outside_layout")
    assert reasons == {
        **outside_layout,
        "spare.csv": "station_not_used",
        "WS-c.csv": "no_lines",
    }
    assert (
        download_folder.read_station_csv(spark, f"{downloads}/1/station/7").count() == 3
    )
    assert (
        download_folder.read_sensor_directory(spark, f"{downloads}/1/sensor")
        .filter("sensor = 'WS-a'")
        .count()
        == 3
    )


def test_radiation_reads_only_recent_exports(spark, data_dir, downloads, monkeypatch):
    original_chunks = download_folder._chunks
    input_paths = []

    def chunks_spy(lines, is_latin_1):
        input_paths.extend(lines.inputFiles())
        return original_chunks(lines, is_latin_1)

    monkeypatch.setattr(download_folder, "_chunks", chunks_spy)
    jobs.solar_radiation_from_files(spark, data_dir, downloads=downloads, probe="Acme")
    assert [Path(path).name for path in input_paths] == ["recent.csv"]


def test_site_output_file_name_is_stable_across_runs(spark, tmp_path):
    file_versions = [
        (1, 1, "station", 7, "w.csv", STATION_CSV.replace(b'"5"', b"9")),
        (2, 1, "station", 7, "w.csv", STATION_CSV),
    ]
    file_versions = make_records(
        "file_id site_id kind station_id file_name file_bytes", *file_versions
    )
    data_dir = write_tables(
        tmp_path / "in",
        sites=[{"site_id": 1, "preferred_station": 7}],
        raw_files=file_versions,
    )
    for _ in range(2):
        jobs.station_forcing_from_files(spark, data_dir, str(tmp_path / "out"))
        assert [path.name for path in (tmp_path / "out/station_forcing").iterdir()] == [
            "1.csv"
        ]
    assert [
        row["Precipitation"] for row in read_csv_rows(tmp_path / "out/station_forcing")
    ] == ["2.0", "5.0"]
    skipped = read_csv_rows(tmp_path / "out/passed_over_files")
    assert [(row["file_id"], row["reason"]) for row in skipped] == [("1", "replaced")]
    assert "Wind Speed (m/s)" in [
        row["missing_header"]
        for row in read_csv_rows(tmp_path / "out/incomplete_files")
    ]


def test_forcing_reads_csv_paths_and_writes_named_files(spark, downloads, tmp_path):
    station_path = f"{downloads}/1/station/7/weather.csv"
    out_dir = tmp_path / "out"
    assert single_site.csv_station_forcing(spark, station_path).count() == 2
    assert (
        single_site.csv_station_forcing(
            spark, station_path, str(out_dir / "elsewhere.csv"), lat=1.0, lon=2.0
        ).count()
        == 0
    )
    single_site.csv_station_forcing(spark, station_path, str(out_dir / "forcing.csv"))
    _, *data_lines = (out_dir / "forcing.csv").read_text().splitlines()
    assert data_lines == [
        "0,2025-03-01,2.0,,,,,,,,,",
        "1,2025-03-02,5.0,,20.0,20.0,,,,,,",
    ]
    assert sorted(path.name for path in out_dir.iterdir()) == [
        "elsewhere.csv",
        "forcing.csv",
    ]

    single_site.csv_sensor_forcing(
        spark, station_path, f"{downloads}/1/sensor", str(out_dir), suffix="_model"
    )
    assert [path.name for path in (out_dir / "sensor_forcing").iterdir()] == [
        "WS-a_model.csv"
    ]
    assert [row["Runoff"] for row in read_csv_rows(out_dir / "sensor_forcing")] == [
        "",
        "3.0",
    ]


def test_gap_fills_and_evapotranspiration_run_from_csv_paths_with_custom_headers(
    spark, tmp_path
):
    contents = {
        "recent": "Node,Time,Top,Deep,Lux\nWS-é,2025-03-01T01:00:00Z,20,30,30000\nWS-é,2025-03-03T01:00:00Z,0,30,10\n",
        "earlier": "Lux,Time,Node,Deep,Upper\n500,2025-03-02T01:00:00Z,WS-é,31,21\n",
        "north": "Time,T,Wind,Vapor Pressure (kPa)\n2025-03-01T01:00:00Z,20,2,1.4\nnoon,1,1,1\n",
        "south": "Time,T,Calculated Fallen Rain (mm)\n2025-03-01T02:00:00Z,25,4\n2025-03-02T02:00:00Z,26,NA\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode("latin-1"))
    recent_path, earlier_path, north_path, south_path, out_dir = (
        str(tmp_path / name) for name in (*contents, "out")
    )

    headers = {"sensor": "Node", "vwc1": "Top", "vwc2": "Deep", "lux": "Lux"}
    single_site.csv_gap_fill_sensors(
        spark,
        recent_path,
        earlier_path,
        out_dir,
        headers,
        backup_headers={"vwc1": "Upper"},
    )
    filled = [
        (row["sensor"], row["vwc1"], row["filled_day"])
        for row in read_csv_rows(tmp_path / "out/filled_series")
    ]
    assert filled == [
        ("WS-é", "20.0", "false"),
        ("WS-é", "21.0", "true"),
        ("WS-é", "NA", "false"),
    ]
    assert [
        row["pct_missing_lux"]
        for row in read_csv_rows(tmp_path / "out/missingness_by_sensor")
    ] == ["0.0"]

    overrides = ["--headers", "temp_secondary=T", "--headers", "wind=Wind"]
    main(
        [
            "csv_gap_fill_weather",
            north_path,
            south_path,
            "--output",
            out_dir,
            *overrides,
        ]
    )
    combined = [
        (row["air_temp"], row["rain"])
        for row in read_csv_rows(tmp_path / "out/combined_weather")
    ]
    assert combined == [("20.0", "4.0"), ("26.0", "0.0")]
    assert [
        row["pct_missing_wind"]
        for row in read_csv_rows(tmp_path / "out/weather_missingness")
    ] == ["50.0"]
    assert [
        row["time_text"] for row in read_csv_rows(tmp_path / "out/unreadable_times")
    ] == ["noon"]

    daily_df = water.daily_et0(
        spark,
        "unused",
        light_input=f"{out_dir}/lux_series",
        weather_input=f"{out_dir}/combined_weather",
    )
    assert_rows(
        daily_df.select("date", "lux", "et0"),
        [(day("03-01"), 30_000, 1.488624), (day("03-02"), 500, None)],
    )

    single_site.csv_observation_audit(
        spark, recent_path, out_dir, headers, count_zeros=True
    )
    assert [
        row["n_obs"] for row in read_csv_rows(tmp_path / "out/observation_audit")
    ] == ["1"] * 6
    assert_rows(
        single_site.csv_solar_radiation(spark, recent_path, out_dir, headers).select(
            "srad"
        ),
        [(0.0144,), (0.15,)],
    )
    with pytest.raises(ValueError, match="not for light"):
        single_site.csv_observation_audit(spark, recent_path, headers={"light": "Lux"})


def test_evapotranspiration_reads_custom_csv_with_header_mapping(spark, tmp_path):
    (tmp_path / "light.csv").write_text(
        "Node,Day,Note,Lux\nWS-a,2025-03-01,x,20000\nWS-b,2025-03-01,NA,40000\n"
    )
    (tmp_path / "weather.csv").write_text(
        "Ea,bin,wind,T,vp\n1.4,2025-03-01T00:00:00Z,2,20,unused\n"
    )
    daily_df = water.daily_et0(
        spark,
        "unused",
        light_input=str(tmp_path / "light.csv"),
        weather_input=str(tmp_path / "weather.csv"),
        light_headers={"sensor": "Node", "date": "Day", "lux": "Lux"},
        weather_headers={"bin_start": "bin", "air_temp": "T", "vp": "Ea"},
    )
    assert_rows(daily_df.select("lux", "et0"), [(30_000, 1.488624)])


def test_evapotranspiration_reads_file_job_outputs(spark, awkward_dir, tmp_path):
    expected_df = jobs.et0_from_files(spark, awkward_dir, str(tmp_path / "chain"))
    jobs.gap_fill_sensors_from_files(spark, awkward_dir, str(tmp_path / "steps"))
    jobs.gap_fill_weather_from_files(spark, awkward_dir, str(tmp_path / "steps"))
    for out_dir in (tmp_path / "chain", tmp_path / "steps"):
        inputs = {
            "light_input": f"{out_dir}/lux_series",
            "weather_input": f"{out_dir}/combined_weather",
        }
        assert_same_rows(water.daily_et0(spark, awkward_dir, **inputs), expected_df)


@pytest.mark.parametrize(
    "job",
    [jobs.header_drift_report, jobs.sensor_forcing_from_files, jobs.et0_from_files],
)
def test_folder_and_table_sources_match_reference_sql(
    spark, awkward_dir, tmp_path, job, monkeypatch
):
    monkeypatch.setattr(raw_files, "LINES_PER_CHUNK", 7)
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "in"))
    latest_files_sql = "FROM raw_files QUALIFY file_id = max(file_id) OVER (PARTITION BY site_id, kind, file_name)"
    files = run_sql(f"FROM ({latest_files_sql}) WHERE kind <> 'notes'", awkward_dir)
    pq.write_table(files, f"{data_dir}/raw_files.parquet")
    for file in files.to_pylist():
        folder = (
            tmp_path
            / "downloads"
            / str(file["site_id"])
            / file["kind"]
            / str(file["station_id"] or "")
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / file["file_name"]).write_bytes(file["file_bytes"])

    expected = run_sql(get_reference_sql(job), data_dir)
    assert_same_rows(
        job(spark, data_dir, downloads=str(tmp_path / "downloads")), expected
    )
    assert_same_rows(job(spark, data_dir), expected)
